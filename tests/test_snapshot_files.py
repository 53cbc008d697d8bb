"""Snapshot files are read and written under their exact keys."""

import datetime as dt

from parkwise.sources.snapshot_files import import_snapshot_files, read_snapshot_files, write_snapshot_files

DAY = "level=bronze/source=lta/year=2025/month=02/day=18"
FILES = {  # made up; only the first six belong to a named source
    f"{DAY}/hour=07/snapshot_2025-02-18T07:20:00+00:00.json": '{"a": "é"}\r\n\n',
    f"{DAY}/hour=07/_hidden": "x",
    f"{DAY}/.hour/deep/er/.name": "",
    f"{DAY}/loose file.bak": " y ",
    "level=bronze/source=lta/top": "no day",
    "level=bronze/source=lta/year=2025/month=02/day=30/z": "no such day",
    "level=bronze/source=other/year=2025/month=02/day=18/a": "other source",
    "level=silver/source=lta/year=2025/month=02/day=18/a": "other level",
}


def test_files_under_their_keys(spark, tmp_path):
    lake = str(tmp_path / "lake")
    assert write_snapshot_files(spark.createDataFrame([*FILES.items()], "object_key string, body string"), lake) == len(FILES)
    found = read_snapshot_files(spark, lake)
    import_snapshot_files(found, f"{tmp_path}/objects")
    for rows in (found, spark.read.parquet(f"{tmp_path}/objects")):
        assert {r.object_key: r.body for r in rows.collect()} == dict([*FILES.items()][:6])
    days = {r.object_key: (r.source, r.folder_day) for r in found.collect()}
    assert [*days.values()].count(("lta", dt.date(2025, 2, 18))) == 4 and days["level=bronze/source=lta/top"] == ("lta", None)
    assert read_snapshot_files(spark, lake, "silver", ("lta",)).first().body == "other level"


def test_a_rewrite_replaces_the_whole_file(spark, tmp_path):
    for body in ("long text", "short"):
        write_snapshot_files(spark.createDataFrame([(f"{DAY}/a", body)], "object_key string, body string"), str(tmp_path))
    assert [r.body for r in read_snapshot_files(spark, str(tmp_path)).collect()] == ["short"]


def test_no_folder(spark, tmp_path):
    assert read_snapshot_files(spark, f"{tmp_path}/nothing").count() == 0
