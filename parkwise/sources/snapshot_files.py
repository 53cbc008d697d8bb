"""A lake folder of snapshot files, one JSON document for each object key.

Keys hold `:` and `+`, and may end in a name that starts with `_` or `.`. Spark's file
readers refuse the first and skip the second, so files are listed and read by tasks
through Arrow's file systems. The folder can lie wherever these reach and all
executors see it.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from parkwise.session import use_micros_timestamps

#: Levels below a source that are listed where the job is started: year, month and day.
LISTED = 3
#: Bytes of file content that a task passes on at once.
AT_ONCE = 32 << 20

FILES = "object_key string, source string, landed_at timestamp, body string"


def open_lake(lake: str) -> tuple[fs.FileSystem, str]:
    system, root = fs.FileSystem.from_uri(lake)
    return system, root.rstrip("/")


def parts_to_list(lake: str, folder: str) -> list[tuple[str, bool]]:
    """Folders below `folder` with all that they hold, and those above with their own files."""
    system, root = open_lake(lake)
    parts, level = [], [f"{root}/{folder}"]
    for _ in range(LISTED):
        parts += [(path, False) for path in level]
        below = [system.get_file_info(fs.FileSelector(path, allow_not_found=True)) for path in level]
        level = [item.path for items in below for item in items if item.type == fs.FileType.Directory]
    return parts + [(path, True) for path in level]


def read_parts(lake: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (source, path, whole) become one row for each file in these folders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_lake(lake)
        schema = pa.schema([("object_key", pa.string()), ("source", pa.string()), ("landed_at", pa.timestamp("us", "UTC")), ("body", pa.string())])
        rows, held = [], 0
        for part in (part for batch in batches for part in batch.to_pylist()):
            for item in system.get_file_info(fs.FileSelector(part["path"], recursive=part["whole"], allow_not_found=True)):
                if item.type != fs.FileType.File:
                    continue
                with system.open_input_stream(item.path) as file:
                    body = file.read().decode("utf-8", "replace")
                rows.append({"object_key": item.path[len(root) + 1 :], "source": part["source"], "landed_at": item.mtime, "body": body})
                held += len(body)
                if held > AT_ONCE:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_snapshot_files(spark: SparkSession, lake: str, level: str = "bronze", sources: tuple[str, ...] = ("lta", "hdb")) -> DataFrame:
    """One row for each file below `level=<level>/source=<source>/`, whatever its name.

    Columns: object_key (the path below `lake`, character for character), source,
    folder_day (the date of the key's year, month and day folders, or null), landed_at
    (when the file was last changed), body (its text; bytes that are no UTF-8 become
    U+FFFD). Folders give no rows. A source without a folder gives none and is no
    error.
    """
    parts = [(source, path, whole) for source in sources for path, whole in parts_to_list(lake, f"level={level}/source={source}")]
    tasks = max(1, min(len(parts), 4 * spark.sparkContext.defaultParallelism))
    listed = spark.createDataFrame(parts, "source string, path string, whole boolean").repartition(tasks, "path")
    day = F.regexp_extract("object_key", r"^[^/]*/[^/]*/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/", 0)
    date = F.try_to_date(F.regexp_replace(day, r"^[^/]*/[^/]*/year=(.*)/month=(.*)/day=(.*)/$", "$1-$2-$3"), "yyyy-MM-dd")
    return listed.mapInArrow(read_parts(lake), FILES).select("object_key", "source", F.when(day != "", date).alias("folder_day"), "landed_at", "body")


def import_snapshot_files(files: DataFrame, table: str) -> None:
    """Store what `read_snapshot_files` found, by source and folder day, as a table of objects."""
    use_micros_timestamps(files.sparkSession)
    files.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd").partitionBy("source", "folder_day").parquet(table)


def write_snapshot_files(documents: DataFrame, lake: str) -> int:
    """Write each row (object_key, body) as one file below `lake`; returns their number.

    A file appears under its key only when it is complete, and replaces an earlier
    one as a whole. So tasks that are lost and run again leave nothing half written.
    """

    def run(files: Iterator[Row]) -> Iterator[int]:
        (system, root), written = open_lake(lake), 0
        for key, body in files:
            path, unfinished = f"{root}/{key}", f"{root}/unfinished/{uuid.uuid4().hex}"
            for folder in (posixpath.dirname(path), posixpath.dirname(unfinished)):
                system.create_dir(folder, recursive=True)
            with system.open_output_stream(unfinished) as file:
                file.write((body or "").encode())
            system.move(unfinished, path)
            written += 1
        yield written

    # Rows go to Python a few at a time, by their size.
    return documents.select("object_key", "body").rdd.mapPartitions(run).sum()
