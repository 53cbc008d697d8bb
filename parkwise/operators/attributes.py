"""What is known of each car park apart from its readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_attributes(silver: DataFrame) -> DataFrame:
    """Per car park: last_seen, agency, area, development, zones and lot_types.

    Attributes come from the rows at last_seen; if those differ, from the first by agency,
    area and development in binary order, nulls last. `zones` counts the developments
    at that time, a null as one. Rows are aggregated per development first, so a site
    with many rows is spread over the map tasks and shrinks before the shuffle.
    """
    first = ["agency", "area", "development"]
    order = [x for c in first for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    latest = F.min(F.struct((-F.unix_micros("snapshot_timestamp")).alias("age"), *order)).alias("latest")
    zones = silver.groupBy("carpark_id", "development").agg(F.max("snapshot_timestamp").alias("seen"), latest, F.collect_set("lot_type").alias("lot_types"))
    sites = zones.groupBy("carpark_id").agg(
        F.max("seen").alias("last_seen"), F.min("latest").alias("latest"), F.collect_list("seen").alias("seen"), F.collect_set("lot_types").alias("lot_types")
    )
    now = F.size(F.filter("seen", lambda t: t == F.col("last_seen")))
    return sites.select(
        "carpark_id", "last_seen", *[F.col(f"latest.{c}").alias(c) for c in first], now.cast("long").alias("zones"), F.array_sort(F.array_distinct(F.flatten("lot_types"))).alias("lot_types")
    )
