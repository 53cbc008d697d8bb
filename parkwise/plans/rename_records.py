"""Rename the record list of stored snapshot files from `value` to `values`.

Only the name changes. A file's text is otherwise kept character for character, so
numbers, escapes, unknown fields and the order of everything stay as they were.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwise.functions.materialize import materialize
from parkwise.session import scratch_dir
from parkwise.sources import lake
from parkwise.sources.snapshot_files import write_snapshot_files
from parkwise.sources.tables import read_bronze_objects

OLD, NEW = "value", "values"
SPACE = re.compile(r"[ \t\n\r]*")


def no_number(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


PARSER = json.JSONDecoder(parse_constant=no_number)


def top_fields(text: str) -> list[tuple[str, int, int]]:
    """Name and place of each field name of a text that is known to be a JSON object."""
    fields, at = [], SPACE.match(text).end()
    while text[at] != "}":
        start = SPACE.match(text, at + 1).end()
        if text[start] == "}":
            break
        name, end = PARSER.raw_decode(text, start)
        fields.append((name, start, end))
        colon = SPACE.match(text, end).end()
        _, end = PARSER.raw_decode(text, SPACE.match(text, colon + 1).end())
        at = SPACE.match(text, end).end()
    return fields


def renamed(text: str | None) -> tuple[str, int | None, str | None]:
    """Status, number of records and new text of one file."""
    try:
        content = PARSER.decode(text or "")
    except (ValueError, RecursionError):
        content = None
    if not isinstance(content, dict):
        return "not_json", None, text
    status = "renamed" if OLD in content and NEW not in content else "unchanged"
    records = content.get(OLD if status == "renamed" else NEW)
    n_records = len(records) if isinstance(records, list) else None
    del content, records  # large files are parsed again below
    if status == "renamed":
        for name, start, end in reversed(top_fields(text)):
            if name == OLD:
                text = f'{text[:start]}"{NEW}"{text[end:]}'
    return status, n_records, text


def rename_records(objects: DataFrame) -> DataFrame:
    """Each stored file (object_key, body) with its new text.

    status is `renamed`, `unchanged` (an object without `value`, or with `values`
    already) or `not_json` (all else, such as an empty or truncated file or a null
    body). n_records is the length of the new text's `values`, null if that is no list.
    Renaming the new texts again changes none. Files go to Python a few at a time, by
    their size, since one can have many megabytes.
    """

    files = objects.select("object_key", "body").rdd.map(lambda file: (file.object_key, *renamed(file.body)))
    return objects.sparkSession.createDataFrame(files, "object_key string, status string, n_records int, body string")


def migrate_lake(bronze: DataFrame, target: str) -> DataFrame:
    """Write the current version of every stored file, renamed, at its key below the new folder `target`."""
    current = lake.current_objects(bronze.where(F.col("object_key").startswith(lake.BRONZE_PREFIX) & ~lake.is_placeholder(F.col("object_key"))))
    files = materialize(rename_records(current))
    write_snapshot_files(files, target)
    return files


def run_bronze_values_migration(spark: SparkSession, folder: str) -> DataFrame:
    return migrate_lake(read_bronze_objects(spark, folder), f"{scratch_dir(spark, 'renamed')}/lake")
