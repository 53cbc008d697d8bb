"""The record list of stored files changes its name and nothing else."""

import datetime as dt
import json

from lakedata import at, counted, listed, objects, stored
from parkwise.plans.feed_lake import build_silver
from parkwise.plans.rename_records import migrate_lake, renamed
from parkwise.sources.snapshot_files import read_snapshot_files, write_snapshot_files
from parkwise.sources.tables import SILVER_COLUMNS

RUN = dt.datetime(2025, 2, 19, 1, tzinfo=dt.timezone.utc)


def test_only_the_top_name_changes():
    # Made-up texts, some deliberately broken.
    text = ' { "a\\"}": {"value": [1]}, "value" : [1.10, "105", null, {"value": 1e3}],\n"x":-0.0 } '
    assert renamed(text) == ("renamed", 4, text.replace('"value" :', '"values" :'))
    assert renamed('{"v\\u0061lue":null}') == ("renamed", None, '{"values":null}')
    for kept, n in (('{"value": [1], "values": [1, 2]}', 2), ("{}", None), ('{"values": 7}', None), ("{ }", None)):
        assert renamed(kept) == ("unchanged", n, kept)
    for broken in ("", "[1]", '{"value": [1', '"value"', '{"value": NaN}', '{"value": []} x', "[" * 100_000, None):
        assert renamed(broken) == ("not_json", None, broken)


def test_silver_from_renamed_files(spark, tmp_path):
    files = [
        stored("lta", at("07:50"), listed("Q7", 41), listed("W40", 12)),
        stored("hdb", at("07:50"), counted("Q7", ("C", 39, 260))),
        stored("lta", at("07:50"), listed("Q7", 40), landed_after=9),
        stored("lta", at("08:00"), listed("Q7", 37), name="_odd+name.json"),
    ]
    bronze = objects(spark, [*files, ("level=bronze/source=lta/", at("07:00"), ""), ("elsewhere/x.json", at("07:00"), "{}")])
    found = migrate_lake(bronze, f"file://{tmp_path}/new").collect()
    assert sorted((r.status, r.n_records) for r in found) == [("renamed", 1)] * 3
    assert all("values" in json.loads(r.body) and "value" not in json.loads(r.body) for r in found)
    again = migrate_lake(read_snapshot_files(spark, f"file://{tmp_path}/new"), f"file://{tmp_path}/again")
    assert {r.status for r in again.collect()} == {"unchanged"}
    write_snapshot_files(objects(spark, files[1:]), f"file://{tmp_path}/old")
    silver = [build_silver(spark, f"file://{tmp_path}/{lake}", RUN, f"{tmp_path}/silver_{lake}").select(*SILVER_COLUMNS).collect() for lake in ("old", "new")]
    assert sorted(map(str, silver[0])) == sorted(map(str, silver[1])) and len(silver[0]) == 2
