"""From silver observations to occupancy facts.

observation_dedup gives silver a real key, derive_capacity fills missing
capacity, and occupancy_facts adds the local time-of-week cell, the occupancy
share and the full flag. Every planning question reads these facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkwise.functions import timecells as tc
from parkwise.functions.materialize import materialize
from parkwise.functions.together import bring_together

KEY = ["carpark_id", "lot_type", "snapshot_timestamp"]
SERIES = ["carpark_id", "lot_type"]
DAY = "_day"


# Order in which the kept row of a key is chosen: later ingestion, fewer free
# lots, larger total (NULL last), then coordinates (NaN sorts after numbers,
# NULL last) and text in binary order (NULL last).
_ORDER = {
    "ingestion_timestamp": "desc_nulls_first",
    "lots_available": "asc",
    "total_lots": "desc_nulls_last",
    "location_latitude": "asc_nulls_last",
    "location_longitude": "asc_nulls_last",
    "area": "asc_nulls_last",
    "development": "asc_nulls_last",
    "agency": "asc_nulls_last",
    "source_filepath": "asc_nulls_last",
}
ALL_PAYLOAD = [*_ORDER]


def observation_dedup(silver: DataFrame, payload: Sequence[str] = ALL_PAYLOAD, day: str | None = None) -> DataFrame:
    """One row per (carpark_id, lot_type, snapshot_timestamp) with a duplicates count.

    Nearly all keys occur once or twice, so rows are brought together as they are and the
    first of each key in the kept-row order is taken. Only the ordering columns that can
    change the kept `payload` values are read, so the scan reads no more columns than needed.

    With `day`, the rows of a series and UTC day stay together, and that column has the
    day's number, so that look-backs within a day need no further shuffle.
    """
    ordering = ALL_PAYLOAD[: max([ALL_PAYLOAD.index(c) for c in payload] + [0]) + 1]
    rows, together, key = silver.select(*KEY, *ordering), KEY, KEY
    if day is not None:
        rows = rows.withColumn(day, tc.utc_day_number(F.col("snapshot_timestamp")))
        together, key = [*SERIES, day], [*SERIES, day, "snapshot_timestamp"]
    copies = Window.partitionBy(*key).orderBy(*[getattr(F.col(c), _ORDER[c])() for c in ordering])
    all_copies = copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = bring_together(rows, *together).withColumns({"_place": F.row_number().over(copies), "duplicates": F.count(F.lit(1)).over(all_copies)})
    return ranked.where("_place = 1").select(*key, *payload, "duplicates")


def series_days(obs: DataFrame, day: str) -> DataFrame:
    """Per series and day: its last reported total, its most free lots, and how many
    readings have no total of their own."""
    total, ts = F.col("total_lots"), F.col("snapshot_timestamp")
    return obs.groupBy(*SERIES, day).agg(
        F.max_by(total, F.when(total.isNotNull(), ts)).alias("last_total"),
        F.max("lots_available").alias("most_free"),
        F.count_if(total.isNull()).alias("unreported"),
    )


def carried_over(days: DataFrame, day: str) -> DataFrame:
    """What each day of a series takes from the others: the total last reported before
    it, and the most free lots of the whole series."""
    before = Window.partitionBy(*SERIES).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumns(
        {
            "total_before": F.last("last_total", ignorenulls=True).over(before),
            "observed": F.max("most_free").over(Window.partitionBy(*SERIES)),
        }
    )


def fill_capacity(obs: DataFrame, carried: DataFrame, day: str) -> DataFrame:
    """Add capacity and capacity_source to observations, given what their days take over."""
    total = F.col("total_lots")
    earlier = Window.partitionBy(*SERIES, day).orderBy("snapshot_timestamp").rowsBetween(Window.unboundedPreceding, -1)
    work = obs.withColumn("_in_day", F.last(total, ignorenulls=True).over(earlier))
    out = work.join(carried.select(*SERIES, day, "total_before", "observed"), [*SERIES, day], "left")
    known = F.coalesce("_in_day", "total_before")
    return out.withColumns(
        {
            "capacity": F.coalesce(total, known, F.col("observed")).cast("int"),
            "capacity_source": F.when(total.isNotNull(), "reported").when(known.isNotNull(), "carried").otherwise("observed"),
        }
    ).drop("_in_day", "total_before", "observed")


def derive_capacity(obs: DataFrame) -> DataFrame:
    """Add capacity and capacity_source to deduplicated observations.

    reported: total_lots; carried: the series' latest strictly earlier
    non-NULL total_lots; observed: the series' largest free lots (a lower bound).

    The look-back is windowed per (series, UTC day); one small per-day summary,
    windowed per series, carries the last report and the series maximum across
    days, so no task ever holds a whole series. Both read `obs`; where it comes from
    `observation_dedup` with `day=DAY`, they share its one shuffle, else it is stored.
    """
    if DAY not in obs.columns:
        obs = materialize(obs).withColumn(DAY, tc.utc_day_number(F.col("snapshot_timestamp")))
    # A join leaves out null names on this side, if it can before the shuffle, which both
    # sides could then not share. Names that come out of the window are known too late for that.
    series = Window.partitionBy(*SERIES)
    carried = carried_over(series_days(obs, DAY), DAY).withColumns({c: F.max(c).over(series) for c in SERIES})
    return fill_capacity(obs, carried, DAY).drop(DAY)


def occupancy_columns(df: DataFrame, bucket_minutes: int = 60, offset_hours: int = tc.LOCAL_OFFSET_HOURS) -> DataFrame:
    ts = F.col("snapshot_timestamp")
    cap = F.col("capacity")
    free = F.col("lots_available")
    share = F.lit(1.0) - free.cast("double") / cap.cast("double")
    return df.withColumns(
        {
            "local_date": tc.local_date(ts, offset_hours),
            "weekday": tc.local_weekday(ts, offset_hours),
            "bucket_minute": tc.local_bucket_minute(ts, bucket_minutes, offset_hours),
            "occupancy": F.when(cap != 0, F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0))),
            "is_full": F.when(cap != 0, F.lit(20) * free.cast("long") <= cap.cast("long")),
        }
    )


FACT_COLUMNS = [
    "carpark_id",
    "lot_type",
    "snapshot_timestamp",
    "local_date",
    "weekday",
    "bucket_minute",
    "lots_available",
    "capacity",
    "capacity_source",
    "occupancy",
    "is_full",
]


def occupancy_facts(
    silver: DataFrame,
    bucket_minutes: int = 60,
    offset_hours: int = tc.LOCAL_OFFSET_HOURS,
    extra: Sequence[str] = (),
    as_of: Column | None = None,
) -> DataFrame:
    """Deduplicated readings with capacity, local cell, occupancy and full flag.

    `extra` carries more observation_dedup columns (for example area or agency)
    and `as_of` keeps only silver rows at or before that instant.
    """
    if as_of is not None:
        silver = silver.where(F.col("snapshot_timestamp") <= as_of)
    payload = ["lots_available", "total_lots", *extra]
    obs = observation_dedup(silver, payload, day=DAY)
    facts = occupancy_columns(derive_capacity(obs), bucket_minutes, offset_hours)
    return facts.select(*FACT_COLUMNS, *extra, "duplicates")


def facts_select(facts: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return facts.select(*FACT_COLUMNS, *extra)
