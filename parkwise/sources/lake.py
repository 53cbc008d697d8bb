"""The bronze object store as a table of versions.

`bronze_objects(object_key, landed_at, body)` holds one row per version of an
object; the current content of a key is its latest row. Keys follow
`level=bronze/source={lta,hdb}/year=YYYY/month=MM/day=DD/hour=HH/<file>`.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwise.functions.together import bring_together

BRONZE_PREFIX = "level=bronze/"
FILES_OF_A_TASK = 100
SOURCES = ("lta", "hdb")
_SOURCE = r"^level=bronze/source=(lta|hdb)/"
_FOLDERS = r"^level=bronze/source=(lta|hdb)/(year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2}))/"


def current_objects(bronze: DataFrame) -> DataFrame:
    """Latest version of every key.

    Bodies are long and compress well, so a task that read its part of the table and
    looked for repeated keys there would sort far more than it read. Versions are brought
    together first, a bounded number of them to a task.
    """
    return bring_together(bronze, "object_key", most=FILES_OF_A_TASK).groupBy("object_key").agg(
        F.max("landed_at").alias("landed_at"), F.max_by("body", "landed_at").alias("body")
    )


def day_prefix(source: str, day: dt.date) -> str:
    """What the keys of one feed's files of a day start with."""
    return f"{BRONZE_PREFIX}source={source}/year={day:%Y}/month={day:%m}/day={day:%d}/"


def between_days(key: Column, first: dt.date, last: dt.date) -> Column:
    """Whether a key lies in one of the feeds' day folders from `first` to `last`.

    One range of keys for each feed, however many days there are; it reaches the scan.
    """
    after = last + dt.timedelta(days=1)
    return reduce(or_, [(key >= day_prefix(source, first)) & (key < day_prefix(source, after)) for source in SOURCES])


def is_placeholder(key: Column) -> Column:
    return key.endswith("/")


def key_columns(df: DataFrame) -> DataFrame:
    """Add source, hour_folder, folder_day and hour parsed from object_key.

    source is NULL outside the two feed folders; the folder columns are NULL
    when the key lacks well-formed year/month/day/hour folders or names an
    impossible date.
    """
    key = F.col("object_key")
    source = F.regexp_extract(key, _SOURCE, 1)
    has_folders = key.rlike(_FOLDERS)
    year = F.regexp_extract(key, _FOLDERS, 3).try_cast("int")
    month = F.regexp_extract(key, _FOLDERS, 4).try_cast("int")
    day = F.regexp_extract(key, _FOLDERS, 5).try_cast("int")
    hour = F.regexp_extract(key, _FOLDERS, 6).try_cast("int")
    date_text = F.concat_ws(
        "-", F.regexp_extract(key, _FOLDERS, 3), F.regexp_extract(key, _FOLDERS, 4), F.regexp_extract(key, _FOLDERS, 5)
    )
    folder_day = F.try_to_date(date_text, "yyyy-MM-dd")
    return df.withColumns(
        {
            "source": F.when(source != "", source),
            "hour_folder": F.when(has_folders, F.regexp_extract(key, _FOLDERS, 2)),
            "folder_day": F.when(has_folders, folder_day),
            "hour": F.when(has_folders, hour),
            "_year": F.when(has_folders, year),
            "_month": F.when(has_folders, month),
            "_day": F.when(has_folders, day),
        }
    )


def current_files(bronze: DataFrame) -> DataFrame:
    """Current versions of feed files (not folder placeholders) with key columns."""
    cur = current_objects(bronze).where(~is_placeholder(F.col("object_key")))
    return key_columns(cur).where(F.col("source").isNotNull())
