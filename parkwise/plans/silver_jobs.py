"""Bronze and silver questions as runnable jobs over a lake folder.

Each `run_*` takes a session and the folder holding the lake's tables. Where a
job is defined for one day and no day is given, it takes the earliest folder
day present; ingestion times default to the scheduled start of the day's run
(00:00 UTC the next day), so reruns are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwise.operators import audit, silver, validation
from parkwise.plans import silver_daily as daily
from parkwise.session import scratch_dir
from parkwise.sources import lake
from parkwise.sources.tables import SILVER_COLUMNS, read_bronze_objects

FIXED_INGESTION = dt.datetime(2026, 4, 3, tzinfo=dt.timezone.utc)


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return daily.parsed_files(read_bronze_objects(spark, folder))


def folder_days(spark: SparkSession, folder: str) -> list[dt.date]:
    """Distinct folder days of current feed files (one small aggregate)."""
    files = lake.current_files(read_bronze_objects(spark, folder))
    rows = files.where(F.col("folder_day").isNotNull()).select("folder_day").distinct().collect()
    return sorted(r[0] for r in rows)


def _first_day(spark: SparkSession, folder: str) -> dt.date:
    days = folder_days(spark, folder)
    return days[0] if days else dt.date(1970, 1, 1)


def run_bronze_scan(spark: SparkSession, folder: str, prefix: str = lake.BRONZE_PREFIX) -> DataFrame:
    cur = lake.current_objects(read_bronze_objects(spark, folder))
    chosen = cur.where(F.col("object_key").startswith(prefix) & ~lake.is_placeholder(F.col("object_key")))
    return validation.bronze_scan(chosen)


def run_daily_partition_select(spark: SparkSession, folder: str, trigger: str | None = None) -> DataFrame:
    run_day = daily.previous_day(trigger) if trigger else _first_day(spark, folder)
    bronze = read_bronze_objects(spark, folder).where(lake.between_days(F.col("object_key"), run_day, run_day))
    chosen = lake.current_files(bronze).where((F.col("folder_day") == F.lit(run_day)) & F.col("hour").between(0, 23))
    return chosen.select("object_key", F.lit(run_day).alias("run_day"), "source", F.col("hour").cast("int").alias("hour"))


def run_source_lineage(spark: SparkSession, folder: str) -> DataFrame:
    from parkwise.functions import jsonchecks as jc
    from parkwise.functions.timecells import parse_iso_instant

    cur = lake.current_objects(read_bronze_objects(spark, folder))
    cur = cur.where(F.col("object_key").startswith(lake.BRONZE_PREFIX) & ~lake.is_placeholder(F.col("object_key")))
    v = jc.parse_object(F.col("body"))
    with_v = cur.withColumn("_v", v).where(F.col("_v").isNotNull())
    return with_v.select(
        "object_key",
        F.col("object_key").alias("source_filepath"),
        jc.text_value(jc.field(F.col("_v"), "source_filepath")).alias("body_filepath"),
        parse_iso_instant(jc.text_value(jc.field(F.col("_v"), "timestamp"))).alias("snapshot_timestamp"),
    )


def run_validate_envelope(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_envelope(_parsed(spark, folder))


def run_validate_lta_records(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_lta_records(_parsed(spark, folder))


def run_validate_hdb_records(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_hdb_records(_parsed(spark, folder))


def run_records_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return validation.records_count_mismatch(_parsed(spark, folder))


def run_lta_unnest(spark: SparkSession, folder: str) -> DataFrame:
    return silver.lta_unnest(_parsed(spark, folder)).select(*silver.LTA_UNNEST_COLUMNS)


def run_location_columns(spark: SparkSession, folder: str) -> DataFrame:
    return silver.location_columns(silver.lta_unnest(_parsed(spark, folder)))


def run_hdb_first_info(spark: SparkSession, folder: str) -> DataFrame:
    return silver.hdb_first_info(_parsed(spark, folder)).drop("folder_day", "hour")


def run_hdb_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    return silver.hdb_last_wins(silver.hdb_first_info(_parsed(spark, folder)))


def _joined(spark: SparkSession, folder: str) -> DataFrame:
    parsed = _parsed(spark, folder)
    return silver.snapshot_left_join(silver.lta_unnest(parsed), silver.hdb_last_wins(silver.hdb_first_info(parsed)))


def run_snapshot_left_join(spark: SparkSession, folder: str) -> DataFrame:
    j = _joined(spark, folder)
    return j.select(
        "source_filepath",
        "position",
        "carpark_id",
        "snapshot_timestamp",
        F.col("lots_available").alias("lta_lots_available"),
        F.col("lot_type").alias("lta_lot_type"),
        "hdb_lots_available",
        "hdb_lot_type",
        "hdb_total_lots",
        "matched",
    )


def run_source_precedence(spark: SparkSession, folder: str) -> DataFrame:
    p = silver.source_precedence(_joined(spark, folder))
    return p.select("source_filepath", "position", "lots_available", "lot_type", "total_lots", F.col("value_source").alias("source"))


def run_silver_project(spark: SparkSession, folder: str, ingestion: dt.datetime = FIXED_INGESTION) -> DataFrame:
    return silver.silver_project(_parsed(spark, folder), daily._lit_ts(ingestion))


def run_silver_lot_type_match(spark: SparkSession, folder: str, ingestion: dt.datetime = FIXED_INGESTION) -> DataFrame:
    rows = silver.silver_rows(_parsed(spark, folder), daily._lit_ts(ingestion), match_lot_type=True)
    return rows.select(*SILVER_COLUMNS)


def run_silver_order(spark: SparkSession, folder: str, ingestion: dt.datetime = FIXED_INGESTION) -> DataFrame:
    return silver.silver_order(silver.silver_rows(_parsed(spark, folder), daily._lit_ts(ingestion)))


def run_hourly_union(spark: SparkSession, folder: str, run_day: dt.date | None = None, ingestion: dt.datetime | None = None) -> DataFrame:
    run_day = run_day or _first_day(spark, folder)
    ingestion = ingestion or daily.default_ingestion(run_day)
    files = daily.day_files(daily.parsed_files(read_bronze_objects(spark, folder), [run_day]), run_day)
    rows = silver.silver_rows(files, daily._lit_ts(ingestion))
    return rows.select(F.col("hour").cast("int").alias("hour"), *SILVER_COLUMNS)


def run_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.run_counts(_parsed(spark, folder))


def run_silver_daily(
    spark: SparkSession, folder: str, run_day: dt.date | None = None, ingestion: dt.datetime | None = None,
    silver_root: str | None = None,
) -> DataFrame:
    run_day = run_day or _first_day(spark, folder)
    ingestion = ingestion or daily.default_ingestion(run_day)
    silver_root = silver_root or scratch_dir(spark, "silver")
    daily.build_day(read_bronze_objects(spark, folder), run_day, ingestion, silver_root)
    return daily.read_day(spark, silver_root, run_day)


def run_silver_write(spark: SparkSession, folder: str) -> DataFrame:
    return run_silver_daily(spark, folder)


def run_silver_daily_quarantine(
    spark: SparkSession, folder: str, run_day: dt.date | None = None, ingestion: dt.datetime | None = None
) -> DataFrame:
    run_day = run_day or _first_day(spark, folder)
    ingestion = ingestion or daily.default_ingestion(run_day)
    out = scratch_dir(spark, "silver_quarantine")
    _, _, counts = daily.build_day_quarantine(read_bronze_objects(spark, folder), run_day, ingestion, f"{out}/silver", f"{out}/rejects")
    spark.createDataFrame([(run_day, *counts.values())], "run_day date, accepted_files long, rejected_files long").write.parquet(f"{out}/counts")
    return daily.read_day(spark, f"{out}/silver", run_day)


def run_silver_backfill(
    spark: SparkSession, folder: str, first_day: dt.date | None = None, last_day: dt.date | None = None,
    ingestion: dt.datetime = FIXED_INGESTION,
) -> DataFrame:
    days = folder_days(spark, folder)
    if not days:
        return spark.createDataFrame([], "run_day date, " + daily.SILVER_DDL)
    first_day = first_day or days[0]
    last_day = last_day or days[-1]
    out = scratch_dir(spark, "silver_backfill")
    _, failed = daily.build_range(read_bronze_objects(spark, folder), first_day, last_day, ingestion, f"{out}/silver")
    daily.write_failures(spark, failed, f"{out}/failures")
    return daily.read_days(spark, f"{out}/silver")


def run_location_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return audit.location_quality_report(_parsed(spark, folder))


def run_error_summary_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return audit.error_summary_by_day(_parsed(spark, folder))


def run_bronze_rewrites(spark: SparkSession, folder: str) -> DataFrame:
    return audit.bronze_rewrites(read_bronze_objects(spark, folder))


def run_late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return audit.late_file_report(read_bronze_objects(spark, folder))


def run_feed_slot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return audit.feed_slot_gaps(_parsed(spark, folder))


def run_poll_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    return audit.poll_duration_stats(_parsed(spark, folder))


def run_feed_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    return audit.feed_disagreement(_joined(spark, folder))


def run_feed_lag(spark: SparkSession, folder: str) -> DataFrame:
    parsed = _parsed(spark, folder)
    return audit.feed_lag(silver.lta_unnest(parsed), silver.hdb_last_wins(silver.hdb_first_info(parsed)))


def run_hdb_unmatched_records(spark: SparkSession, folder: str) -> DataFrame:
    parsed = _parsed(spark, folder)
    return audit.hdb_unmatched_records(silver.hdb_last_wins(silver.hdb_first_info(parsed)), silver.lta_unnest(parsed))


def run_lta_repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    return audit.lta_repeated_records(silver.lta_unnest(_parsed(spark, folder)))


def run_hdb_duplicate_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return audit.hdb_duplicate_numbers(silver.hdb_first_info(_parsed(spark, folder)))


def run_hdb_update_staleness(spark: SparkSession, folder: str) -> DataFrame:
    return audit.hdb_update_staleness(silver.hdb_first_info(_parsed(spark, folder)))
