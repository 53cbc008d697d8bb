"""Streaming jobs run to completion over a lake folder.

Each `run_*` streams one table file of the folder with an available-now
trigger into a fresh work folder below the shared checkpoint root, waits for
the stream to finish, and returns the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwise.session import scratch_dir
from parkwise.sources.tables import BRONZE_OBJECTS, FEED_PAGES, SILVER_COLUMNS, SILVER_DDL, SILVER_HISTORY
from parkwise.streaming import jobs, store


def _run(spark: SparkSession, folder: str, table: str, job, purpose: str) -> str:
    work = scratch_dir(spark, purpose)
    landing, glob = store.landing_glob(folder, table)
    job(spark, landing, work, file_glob=glob).awaitTermination()
    return work


def run_silver_incremental(spark: SparkSession, folder: str) -> DataFrame:
    work = _run(spark, folder, BRONZE_OBJECTS, jobs.silver_incremental, "silver_incremental")
    root = f"{work}/silver"
    if not store.exists(spark, root):
        return spark.createDataFrame([], SILVER_DDL)
    return spark.read.parquet(root).select(*SILVER_COLUMNS)


def run_live_availability_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = _run(spark, folder, BRONZE_OBJECTS, jobs.live_availability, "live_availability")
    latest = store.table_or_empty(
        spark, f"{work}/latest",
        "carpark_id string, lot_type string, snapshot_timestamp timestamp, lots_available int, total_lots int, "
        "location_latitude double, location_longitude double, source_filepath string",
    )
    return latest.select(
        "carpark_id", "lot_type", "snapshot_timestamp", "lots_available", "total_lots",
        "location_latitude", "location_longitude", "source_filepath",
    )


def run_hourly_area_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = _run(spark, folder, BRONZE_OBJECTS, jobs.hourly_area, "hourly_area")
    out = store.table_or_empty(
        spark, f"{work}/hourly", "area string, window_start timestamp, readings bigint, carparks bigint, mean_lots_available double"
    )
    return out.select("area", "window_start", "readings", "carparks", "mean_lots_available")


def run_feed_health_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = _run(spark, folder, BRONZE_OBJECTS, jobs.feed_health, "feed_health")
    out = store.table_or_empty(
        spark, f"{work}/health",
        "source string, hour_start timestamp, versions bigint, current_files bigint, rejected_files bigint, "
        "late_versions bigint, missing_slots int",
    )
    return out.select("source", "hour_start", "versions", "current_files", "rejected_files", "late_versions", "missing_slots")


def run_bronze_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = _run(spark, folder, FEED_PAGES, jobs.bronze_ingest, "bronze_ingest")
    if not store.exists(spark, f"{work}/winners"):
        return spark.createDataFrame(
            [], "object_key string, source string, snapshot_timestamp timestamp, poll_start timestamp, "
            "poll_end timestamp, pages int, records_count int, replaced_polls int",
        )
    return jobs.winners_table(spark, work)


def run_full_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = _run(spark, folder, SILVER_HISTORY, jobs.full_alerts, "full_alerts")
    out = store.table_or_empty(
        spark, f"{work}/alerts",
        "carpark_id string, lot_type string, snapshot_timestamp timestamp, lots_available int, capacity int",
    )
    return out.select("carpark_id", "lot_type", "snapshot_timestamp", "lots_available", F.col("capacity").cast("int"))
