"""Readers for the lake's tables.

Each table is a Parquet dataset named after the table inside a folder. Column
selection is left to the callers so Catalyst prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_PAGES = "feed_pages"
BRONZE_OBJECTS = "bronze_objects"
SILVER_HISTORY = "silver_history"
DESTINATIONS = "destinations"

SILVER_COLUMNS = [
    "carpark_id",
    "snapshot_timestamp",
    "lot_type",
    "lots_available",
    "total_lots",
    "location_latitude",
    "location_longitude",
    "area",
    "development",
    "agency",
    "ingestion_timestamp",
    "source_filepath",
]

SILVER_DDL = (
    "carpark_id string, snapshot_timestamp timestamp, lot_type string, lots_available int, "
    "total_lots int, location_latitude double, location_longitude double, area string, "
    "development string, agency string, ingestion_timestamp timestamp, source_filepath string"
)

BRONZE_OBJECTS_DDL = "object_key string, landed_at timestamp, body string"
FEED_PAGES_DDL = "source string, poll_start timestamp, poll_end timestamp, page int, status int, body string"
DESTINATIONS_DDL = "target_id bigint, latitude double, longitude double, arrival timestamp"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_silver(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SILVER_HISTORY)


def read_bronze_objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BRONZE_OBJECTS)


def read_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_PAGES)


def read_destinations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DESTINATIONS)
