"""The whole lake as one job: from landed poll responses to snapshot files to silver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwise.functions.materialize import materialize
from parkwise.operators import polls
from parkwise.plans import silver_daily as daily
from parkwise.plans.bronze_jobs import store_polls
from parkwise.plans.silver_jobs import FIXED_INGESTION
from parkwise.session import scratch_dir
from parkwise.sources.snapshot_files import read_snapshot_files
from parkwise.sources.tables import SILVER_COLUMNS, read_feed_pages


def build_silver(spark: SparkSession, lake: str, ingestion: dt.datetime, silver_root: str, failures: str | None = None) -> DataFrame:
    """Build every folder day of a lake's snapshot files, each day judged on its own.

    Returns what is stored then, with run_day. With `failures`, the invalid files of
    failed days and their errors are stored there.
    """
    files = materialize(read_snapshot_files(spark, lake).select("object_key", "landed_at", "body", "folder_day"))
    first, last = files.agg(F.min("folder_day"), F.max("folder_day")).first()
    if first is not None:
        _, failed = daily.build_range(files.drop("folder_day"), first, last, ingestion, silver_root)
        if failures is not None:
            daily.write_failures(spark, failed, failures)
    return daily.read_days(spark, silver_root)


def run_feeds_to_silver(spark: SparkSession, folder: str, ingestion: dt.datetime = FIXED_INGESTION) -> DataFrame:
    """From the landed pages in `folder` to silver rows, through files in a new lake folder."""
    out = scratch_dir(spark, "feeds_to_silver")
    store_polls(polls.snapshot_assemble(read_feed_pages(spark, folder)), f"{out}/lake")
    return build_silver(spark, f"{out}/lake", ingestion, f"{out}/silver", f"{out}/failures").select(*SILVER_COLUMNS)
