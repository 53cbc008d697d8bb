"""The daily silver build, its quarantine and backfill variants, and the sink.

Output layout: `<silver_root>/year=YYYY/month=MM/day=DD/` holding zstd Parquet
with the fixed silver schema and microsecond timestamps. A day is replaced with
dynamic partition overwrite, which stages the new files and swaps partitions
only when the job commits, so a failed write leaves the previous day intact.
Validation always runs as its own action before the output is touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwise.functions.materialize import materialize
from parkwise.operators import silver, validation
from parkwise.session import exists, use_micros_timestamps
from parkwise.sources import lake
from parkwise.sources.tables import SILVER_COLUMNS, SILVER_DDL


class ValidationFailed(RuntimeError):
    """Raised by a strict run when any selected file fails validation."""

    def __init__(self, run_day: dt.date, rejects: list[tuple[str, list[str]]]):
        self.run_day = run_day
        self.rejects = rejects
        super().__init__(f"{len(rejects)} invalid file(s) for {run_day}: {rejects[:5]}")


def previous_day(trigger: str) -> dt.date:
    """The calendar date written in an ISO trigger time, minus one day (no zone conversion)."""
    return dt.date.fromisoformat(trigger[:10]) - dt.timedelta(days=1)


def parsed_files(bronze: DataFrame, days: list[dt.date] | None = None, materialized: bool = True) -> DataFrame:
    """Current feed files parsed and validated once. With `days`, only those
    folder days' hour folders 00 to 23 are read and parsed. The result is
    checkpointed (raw bodies dropped), since the location and housing sides of
    the build, the validation gate and the writer all read it."""
    if days is not None:
        # Conditions on the key itself reach the scan; those on parsed columns don't.
        bronze = bronze.where(lake.between_days(F.col("object_key"), min(days), max(days)) if days else F.lit(False))
    files = lake.current_files(bronze)
    if days is not None:
        files = files.where(F.col("folder_day").isin(days) & F.col("hour").between(0, 23))
    parsed = validation.parse_files(files).drop("body")
    return materialize(parsed) if materialized else parsed


def day_files(parsed: DataFrame, run_day: dt.date) -> DataFrame:
    """Current feed files in the run day's hour folders 00 to 23."""
    return parsed.where(
        (F.col("folder_day") == F.lit(run_day)) & F.col("hour").between(0, 23)
    )


def _lit_ts(value: dt.datetime | str) -> Column:
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def default_ingestion(run_day: dt.date) -> dt.datetime:
    """The scheduled start of a day's run: 00:00 UTC of the next day."""
    return dt.datetime.combine(run_day + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)


def rejected_files(files: DataFrame) -> DataFrame:
    return files.where(~F.col("accepted")).select(
        "object_key", "folder_day", validation.file_error_names(files).alias("errors")
    )


def days_with_rows(files: DataFrame) -> set:
    """Folder days whose accepted location-feed files hold at least one record."""
    rows = files.where((F.col("source") == "lta") & F.col("accepted") & (F.col("n_records") > 0))
    return {r[0] for r in rows.select("folder_day").distinct().collect()}


def day_rows(files: DataFrame, ingestion: Column, match_lot_type: bool = False) -> DataFrame:
    return silver.silver_rows(files, ingestion, match_lot_type=match_lot_type)


def _with_day_folders(df: DataFrame, day_col: str) -> DataFrame:
    d = F.col(day_col)
    return df.withColumns(
        {"year": F.date_format(d, "yyyy"), "month": F.date_format(d, "MM"), "day": F.date_format(d, "dd")}
    )


def day_dir(silver_root: str, run_day: dt.date) -> str:
    return f"{silver_root.rstrip('/')}/year={run_day:%Y}/month={run_day:%m}/day={run_day:%d}"


#: Tasks that write one day, and about how many write all days of a build.
DAY_WRITERS, WRITERS = 24, 960


def in_day_parts(rows: DataFrame, days: list[dt.date]) -> DataFrame:
    """Spread rows over tasks so that the parts of a day follow each other in time.

    A part holds one or more hour folders of a day. Files are numbered by the task that
    writes them, so a day's files, read by name, are in order.
    """
    each = max(1, min(DAY_WRITERS, WRITERS // max(1, len(days))))
    day = F.pmod(F.datediff("folder_day", F.lit(min(days, default=None)).cast("date")), F.lit(max(1, len(days))))
    part = day * each + F.floor(F.col("hour") * each / 24)
    return rows.repartitionById(max(1, len(days)) * each, F.coalesce(part, F.lit(0)).cast("int"))


def write_days(rows: DataFrame, silver_root: str, days: list[dt.date], present: set | None = None) -> None:
    """Replace the given days under silver_root with `rows` (which carry
    folder_day and the ordering columns). Days without rows are replaced by an
    empty file, which dynamic overwrite alone would not do. `present` (days
    known to have rows) saves a pass over `rows`."""
    spark = rows.sparkSession
    use_micros_timestamps(spark)
    ordered = (
        _with_day_folders(in_day_parts(rows, days), "folder_day")
        # Without the folders first, the writer would sort by them once more and lose the rest.
        .sortWithinPartitions("year", "month", "day", "hour_folder", "snapshot_timestamp", "source_filepath", "position")
        .select(*SILVER_COLUMNS, "year", "month", "day")
    )
    (
        ordered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("year", "month", "day")
        .parquet(silver_root)
    )
    if present is None:
        present = {r[0] for r in rows.select("folder_day").distinct().collect()}
    for day in days:
        # A range of days leaves those that were never built without a folder.
        if day not in present and (len(days) == 1 or exists(spark, day_dir(silver_root, day))):
            empty = spark.createDataFrame([], SILVER_DDL)
            empty.coalesce(1).write.mode("overwrite").option("compression", "zstd").parquet(day_dir(silver_root, day))


def read_day(spark: SparkSession, silver_root: str, run_day: dt.date) -> DataFrame:
    return spark.read.schema(SILVER_DDL).parquet(day_dir(silver_root, run_day))


def build_day(
    bronze: DataFrame,
    run_day: dt.date,
    ingestion: dt.datetime,
    silver_root: str | None = None,
    match_lot_type: bool = False,
) -> DataFrame:
    """Strict daily build: fail on any invalid file, else return (and write) the day's rows."""
    files = day_files(parsed_files(bronze, [run_day]), run_day)
    rejects = rejected_files(files).select("object_key", "errors").collect()
    if rejects:
        raise ValidationFailed(run_day, [(r[0], list(r[1])) for r in rejects])
    rows = day_rows(files, _lit_ts(ingestion), match_lot_type)
    if silver_root is not None:
        write_days(rows, silver_root, [run_day], days_with_rows(files))
    return rows.select(*SILVER_COLUMNS)


def build_day_quarantine(
    bronze: DataFrame, run_day: dt.date, ingestion: dt.datetime, silver_root: str | None = None, rejects_dir: str | None = None
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Quarantine build: rows from accepted files only, plus a rejects table."""
    files = day_files(parsed_files(bronze, [run_day]), run_day)
    counts = files.agg(F.count_if(F.col("accepted")).alias("a"), F.count_if(~F.col("accepted")).alias("r")).first()
    report = {"accepted_files": int(counts["a"] or 0), "rejected_files": int(counts["r"] or 0)}
    rows = day_rows(files.where(F.col("accepted")), _lit_ts(ingestion))
    rejects = rejected_files(files).select("object_key", "errors")
    if silver_root is not None:
        write_days(rows, silver_root, [run_day], days_with_rows(files))
    if rejects_dir is not None:
        rejects.write.mode("overwrite").parquet(rejects_dir)
    return rows.select(*SILVER_COLUMNS), rejects, report


def failures_by_day(files: DataFrame) -> dict[dt.date, dict[str, list[str]]]:
    """For each day with invalid files: their keys with what is wrong in each."""
    failed: dict[dt.date, dict[str, list[str]]] = {}
    for row in rejected_files(files).orderBy("folder_day", "object_key").collect():
        failed.setdefault(row["folder_day"], {})[row["object_key"]] = list(row["errors"])
    return failed


def build_range(
    bronze: DataFrame, first_day: dt.date, last_day: dt.date, ingestion: dt.datetime, silver_root: str | None = None
) -> tuple[DataFrame, dict[dt.date, dict[str, list[str]]]]:
    """Backfill: every day in the range judged on its own, in one plan.

    Returns the successful days' rows (with run_day) and, for failed days, the keys of
    their invalid files with the errors in each. Failed days are not written.
    """
    span = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    files = parsed_files(bronze, span)
    failed = failures_by_day(files)
    good = files.where(~F.col("folder_day").isin([*failed])) if failed else files
    rows = day_rows(good, _lit_ts(ingestion))
    ok_days = [day for day in span if day not in failed]
    if silver_root is not None and ok_days:
        write_days(rows, silver_root, ok_days, days_with_rows(good))
    return rows.select(F.col("folder_day").alias("run_day"), *SILVER_COLUMNS), failed


def rebuild_days(bronze: DataFrame, days: list[dt.date], ingestion: dt.datetime, silver_root: str) -> dict[dt.date, dict[str, list[str]]]:
    """Strictly rebuild each given day from `bronze` (all versions of those
    days). A day that fails validation is replaced by zero rows until a later
    version makes it valid. Returns the invalid files of failed days with their errors."""
    files = parsed_files(bronze, days)
    failed = failures_by_day(files)
    good = files.where(~F.col("folder_day").isin([*failed])) if failed else files
    write_days(day_rows(good, _lit_ts(ingestion)), silver_root, days, days_with_rows(good))
    return failed


FAILURES_DDL = "run_day date, object_key string, errors array<string>"


def write_failures(spark: SparkSession, failed: dict[dt.date, dict[str, list[str]]], folder: str) -> None:
    """Store which days failed and why: run_day, object_key, errors."""
    rows = [(day, key, errors) for day, files in failed.items() for key, errors in files.items()]
    spark.createDataFrame(rows, FAILURES_DDL).coalesce(1).write.mode("overwrite").parquet(folder)


def read_days(spark: SparkSession, silver_root: str) -> DataFrame:
    """All stored days with run_day, the day of the folder that holds a row; none if nothing is stored."""
    if not exists(spark, silver_root):
        return spark.createDataFrame([], "run_day date, " + SILVER_DDL)
    written = spark.read.schema(SILVER_DDL + ", year int, month int, day int").parquet(silver_root)
    return written.select(F.make_date("year", "month", "day").alias("run_day"), *SILVER_COLUMNS)
