"""From accepted snapshot files to the flat silver table.

Location-feed records are unnested one row per record; housing-feed records
keep their first lot entry and the last listing per hour folder, slot and car
park number; a left equi-join on (hour_folder, snapshot_timestamp, id) attaches
them, and the housing feed supplies free lots, lot type and total lots on a
match. Both join sides are shuffled on the same key; the last-wins aggregate
on the housing side is partial, so repeated listings shrink before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkwise.functions import jsonchecks as jc
from parkwise.functions.location import parse_location
from parkwise.sources.tables import SILVER_COLUMNS


def _records(parsed: DataFrame, source: str, accepted_only: bool = True) -> DataFrame:
    files = parsed.where(F.col("source") == source)
    if accepted_only:
        files = files.where(F.col("accepted"))
    return files.select(
        F.col("object_key").alias("source_filepath"),
        "hour_folder",
        "folder_day",
        "hour",
        "snapshot_timestamp",
        F.posexplode("records").alias("position", "_r"),
    ).withColumn("position", F.col("position").cast("int"))


def lta_unnest(parsed: DataFrame) -> DataFrame:
    """One typed row per record of every accepted location-feed file."""
    r = F.col("_r")
    return _records(parsed, "lta").select(
        "source_filepath",
        "hour_folder",
        "folder_day",
        "hour",
        "position",
        "snapshot_timestamp",
        jc.text_value(jc.field(r, "CarParkID")).alias("carpark_id"),
        jc.text_value(jc.field(r, "Area")).alias("area"),
        jc.text_value(jc.field(r, "Development")).alias("development"),
        jc.text_value(jc.field(r, "Location")).alias("location"),
        jc.whole_number(jc.field(r, "AvailableLots")).cast("int").alias("lots_available"),
        jc.text_value(jc.field(r, "LotType")).alias("lot_type"),
        jc.text_value(jc.field(r, "Agency")).alias("agency"),
    )


LTA_UNNEST_COLUMNS = [
    "source_filepath",
    "hour_folder",
    "position",
    "snapshot_timestamp",
    "carpark_id",
    "area",
    "development",
    "location",
    "lots_available",
    "lot_type",
    "agency",
]


def location_columns(lta_rows: DataFrame) -> DataFrame:
    """One row per distinct location text with its parsed coordinates."""
    distinct = lta_rows.select("location").distinct()
    lat, lon = parse_location(F.col("location"))
    return distinct.select("location", lat.alias("latitude"), lon.alias("longitude"))


def _info_entry(entry: Column) -> list[Column]:
    return [
        jc.whole_number(jc.field(entry, "lots_available")).cast("int").alias("lots_available"),
        jc.whole_number(jc.field(entry, "total_lots")).cast("int").alias("total_lots"),
        F.coalesce(jc.text_value(jc.field(entry, "lot_type")), F.lit("unknown")).alias("lot_type"),
    ]


def hdb_first_info(parsed: DataFrame) -> DataFrame:
    """One row per record of every accepted housing-feed file, first lot entry only."""
    r = F.col("_r")
    first = F.get(jc.as_array(jc.field(r, "carpark_info")), 0)
    return _records(parsed, "hdb").select(
        "source_filepath",
        "hour_folder",
        "folder_day",
        "hour",
        "position",
        "snapshot_timestamp",
        jc.text_value(jc.field(r, "carpark_number")).alias("carpark_number"),
        jc.text_value(jc.field(r, "update_datetime")).alias("update_datetime"),
        *_info_entry(first),
    )


HDB_KEY = ["hour_folder", "snapshot_timestamp", "carpark_number"]


def hdb_last_wins(first_info: DataFrame) -> DataFrame:
    """The last listing per (hour_folder, slot, number): greatest file key, then position."""
    best = F.max(F.struct("source_filepath", "position", "lots_available", "total_lots", "lot_type"))
    agg = first_info.groupBy(*HDB_KEY).agg(best.alias("_b"), F.count(F.lit(1)).cast("int").alias("versions"))
    return agg.select(
        *HDB_KEY,
        F.col("_b.source_filepath").alias("source_filepath"),
        F.col("_b.position").alias("position"),
        F.col("_b.lots_available").alias("lots_available"),
        F.col("_b.total_lots").alias("total_lots"),
        F.col("_b.lot_type").alias("lot_type"),
        "versions",
    )


def snapshot_left_join(lta: DataFrame, hdb_last: DataFrame) -> DataFrame:
    """Every location-feed row with the housing row of the same hour folder,
    slot and exact id, or NULLs. Row count equals the location side's."""
    h = hdb_last.select(
        F.col("hour_folder").alias("_hf"),
        F.col("snapshot_timestamp").alias("_ts"),
        F.col("carpark_number").alias("_num"),
        F.col("lots_available").alias("hdb_lots_available"),
        F.col("lot_type").alias("hdb_lot_type"),
        F.col("total_lots").alias("hdb_total_lots"),
        F.lit(True).alias("_hit"),
    )
    cond = (
        (F.col("hour_folder") == F.col("_hf"))
        & (F.col("snapshot_timestamp") == F.col("_ts"))
        & (F.col("carpark_id") == F.col("_num"))
    )
    joined = lta.join(h, cond, "left")
    return joined.withColumn("matched", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hf", "_ts", "_num", "_hit")


def source_precedence(joined: DataFrame) -> DataFrame:
    m = F.col("matched")
    return joined.withColumns(
        {
            "lta_lots_available": F.col("lots_available"),
            "lta_lot_type": F.col("lot_type"),
            "lots_available": F.when(m, F.col("hdb_lots_available")).otherwise(F.col("lots_available")),
            "lot_type": F.when(m, F.col("hdb_lot_type")).otherwise(F.col("lot_type")),
            "total_lots": F.when(m, F.col("hdb_total_lots")),
            "value_source": F.when(m, F.lit("hdb")).otherwise(F.lit("lta")),
        }
    )


def silver_rows(parsed: DataFrame, ingestion_timestamp: Column, match_lot_type: bool = False) -> DataFrame:
    """Silver columns for every record of accepted location-feed files, plus
    the folder columns and record position used for ordering."""
    lta = lta_unnest(parsed)
    if match_lot_type:
        joined = lot_type_join(lta, parsed)
    else:
        joined = snapshot_left_join(lta, hdb_last_wins(hdb_first_info(parsed)))
    chosen = source_precedence(joined)
    lat, lon = parse_location(F.col("location"))
    return chosen.select(
        F.col("carpark_id"),
        F.col("snapshot_timestamp"),
        F.col("lot_type"),
        F.col("lots_available").cast("int").alias("lots_available"),
        F.col("total_lots").cast("int").alias("total_lots"),
        lat.alias("location_latitude"),
        lon.alias("location_longitude"),
        F.col("area"),
        F.col("development"),
        F.col("agency"),
        ingestion_timestamp.cast("timestamp").alias("ingestion_timestamp"),
        F.col("source_filepath"),
        "hour_folder",
        "folder_day",
        "hour",
        "position",
    )


def silver_project(parsed: DataFrame, ingestion_timestamp: Column) -> DataFrame:
    return silver_rows(parsed, ingestion_timestamp).select(*SILVER_COLUMNS)


def lot_type_join(lta: DataFrame, parsed: DataFrame) -> DataFrame:
    """Match each location-feed record to the housing entry of the same lot
    type: every carpark_info entry is a candidate; per (hour folder, slot,
    number, lot type) the greatest (file key, record position, entry position)
    wins."""
    r = F.col("_r")
    entries = _records(parsed, "hdb").select(
        "hour_folder",
        "snapshot_timestamp",
        "source_filepath",
        "position",
        jc.text_value(jc.field(r, "carpark_number")).alias("carpark_number"),
        F.posexplode(jc.as_array(jc.field(r, "carpark_info"))).alias("_epos", "_e"),
    )
    entries = entries.select(
        "hour_folder", "snapshot_timestamp", "source_filepath", "position", "_epos", "carpark_number", *_info_entry(F.col("_e"))
    )
    best = F.max(F.struct("source_filepath", "position", "_epos", "lots_available", "total_lots"))
    winners = entries.groupBy(*HDB_KEY, "lot_type").agg(best.alias("_b")).select(
        F.col("hour_folder").alias("_hf"),
        F.col("snapshot_timestamp").alias("_ts"),
        F.col("carpark_number").alias("_num"),
        F.col("lot_type").alias("_lt"),
        F.col("_b.lots_available").alias("hdb_lots_available"),
        F.col("_b.total_lots").alias("hdb_total_lots"),
        F.col("lot_type").alias("hdb_lot_type"),
        F.lit(True).alias("_hit"),
    )
    cond = (
        (F.col("hour_folder") == F.col("_hf"))
        & (F.col("snapshot_timestamp") == F.col("_ts"))
        & (F.col("carpark_id") == F.col("_num"))
        & (F.col("lot_type") == F.col("_lt"))
    )
    joined = lta.join(winners, cond, "left")
    return joined.withColumn("matched", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hf", "_ts", "_num", "_lt", "_hit")


def silver_order(rows: DataFrame) -> DataFrame:
    """Number each day's rows in storage order: hour folder, slot, file key, position.

    Silver holds exactly one row per record of each accepted location-feed
    file, so a row's ordinal is its file's offset within the day plus its
    record position plus one. Offsets come from a running sum over one row per
    file (at most a few hundred per day); the records themselves are never
    ranked by a window."""
    order = ["hour_folder", "snapshot_timestamp", "source_filepath"]
    files = rows.groupBy("folder_day", *order).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("folder_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("folder_day", "source_filepath", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    numbered = rows.join(offsets, ["folder_day", "source_filepath"], "inner")
    return numbered.select(
        F.col("folder_day").alias("run_day"),
        (F.col("_offset") + F.col("position") + 1).cast("long").alias("ordinal"),
        "carpark_id",
        "snapshot_timestamp",
        "lot_type",
        "lots_available",
        "total_lots",
        "source_filepath",
    )
