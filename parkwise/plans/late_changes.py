"""What files that came late or were written again changed in silver since the daily run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwise.functions import timecells as tc
from parkwise.functions.materialize import materialize
from parkwise.functions.together import bring_together
from parkwise.operators import silver, validation
from parkwise.sources import lake
from parkwise.sources.tables import SILVER_COLUMNS, read_bronze_objects

FOLDERS = ["object_key", "source", "hour_folder", "folder_day", "hour"]
COMPARED = [c for c in SILVER_COLUMNS if c != "ingestion_timestamp"]


def _state(name: str, body: str) -> Column:
    return F.struct(F.lit(name).alias("state"), F.col(body).alias("body"))


def silver_late_changes(bronze: DataFrame) -> DataFrame:
    """Silver rows whose number differs between each day's scheduled build and one of today.

    The scheduled build of a day saw what had landed by 00:00 UTC of the next. Rows
    depend on the files of their own hour folder and slot only, so just the hours with a
    later version are read, and just the slots whose files differ are built, once with each
    state. A file that is the same in both is parsed once. In both, invalid files count for
    nothing. Columns: folder_day, the silver columns but the ingestion time,
    scheduled_copies, final_copies.
    """
    keyed = lake.key_columns(bronze.where(~lake.is_placeholder(F.col("object_key"))))
    keyed = keyed.where(F.col("source").isNotNull() & F.col("folder_day").isNotNull() & F.col("hour").between(0, 23))
    in_time = F.unix_micros("landed_at") < (F.unix_date("folder_day") + 1).cast("long") * tc.US_PER_DAY
    seen = F.when(in_time, F.col("landed_at"))
    late = keyed.where(~in_time).select("hour_folder").distinct()
    versions = bring_together(keyed.join(late, "hour_folder", "left_semi"), "object_key", most=lake.FILES_OF_A_TASK)
    files = versions.groupBy(*FOLDERS).agg(F.max_by("body", "landed_at").alias("final"), F.max_by("body", seen).alias("scheduled"))
    one, each = F.array(_state("both", "final")), F.array(_state("scheduled", "scheduled"), _state("final", "final"))
    states = F.explode(F.when(F.col("scheduled").eqNullSafe(F.col("final")), one).otherwise(each))
    parsed = materialize(validation.parse_files(files.select(*FOLDERS, states.alias("s")).select(*FOLDERS, "s.*").where("body is not null")).drop("body"))
    # A slot is one row, so these are few.
    slots = F.broadcast(parsed.where("accepted and state != 'both'").select("hour_folder", "snapshot_timestamp").distinct())
    differing = parsed.join(slots, ["hour_folder", "snapshot_timestamp"], "left_semi")

    def rows(state: str) -> DataFrame:
        built = silver.silver_rows(differing.where(F.col("state").isin(state, "both")), F.lit(None))
        return built.select("folder_day", *COMPARED, F.lit(int(state == "scheduled")).alias("scheduled"), F.lit(int(state == "final")).alias("final"))

    copies = rows("scheduled").unionByName(rows("final")).groupBy("folder_day", *COMPARED)
    return copies.agg(F.sum("scheduled").alias("scheduled_copies"), F.sum("final").alias("final_copies")).where("scheduled_copies != final_copies")


def run_silver_late_changes(spark: SparkSession, folder: str) -> DataFrame:
    return silver_late_changes(read_bronze_objects(spark, folder))
