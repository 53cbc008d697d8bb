"""What each question about polls and files answers on a few made-up ones, worked out by hand."""

import json

import pytest
from lakedata import DAY, PAGES, at, counted, hdb_poll, listed, lta_poll, object_key, objects, stored
from parkwise.plans import silver_jobs


@pytest.fixture(scope="module")
def polls_folder(spark, tmp_path_factory):
    folder, q7, w40 = str(tmp_path_factory.mktemp("polls")), {"CarParkID": "Q7"}, {"CarParkID": "W40"}
    pages = [
        *lta_poll("07:21", [q7, w40], (503, "busy"), [q7], [], [w40]),
        *lta_poll("07:25", [w40], []),
        *lta_poll("07:31", *[[q7]] * 9),
        *lta_poll("07:41", [q7], (200, '{"other": 1}'), []),  # lost: a good page without records
        *lta_poll("07:51", []),
        *hdb_poll("07:22", {"carpark_number": "Q7"}, {"carpark_number": "318"}),
        ("hdb", at("07:32"), at("07:33"), 1, 200, "{}"),
        ("hdb", at("07:42"), at("07:43"), 1, 200, '{"items": []}'),
        ("hdb", at("07:52"), at("07:53"), 1, 500, '{"items": [{}]}'),
    ]
    spark.createDataFrame(pages + pages[:3], PAGES).write.parquet(f"{folder}/feed_pages.parquet")
    return folder


def clocks(df, *columns):
    """Rows as tuples, times as hours and minutes, JSON text as what it stands for."""

    def plain(name, value):
        if hasattr(value, "strftime") and hasattr(value, "hour"):
            return f"{value:%H:%M}"
        return json.loads(value) if name.endswith("json") else value

    return sorted((tuple(plain(c, r[c]) for c in columns) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def files_folder(spark, tmp_path_factory):
    folder, wrong = str(tmp_path_factory.mktemp("files")), object_key("lta", at("08:00"), "moved.json")
    late = json.loads(stored("lta", at("07:40"), listed("W40", 8))[2])
    files = [
        stored("lta", at("07:20"), listed("Q7", 41), listed("Q7", 40), listed("Q7", 41, Location=" x"), listed("W40", 12, Location="nan 1")),
        stored("hdb", at("07:20"), counted("Q7", ("C", 38, 260)), counted("318", ("C", 5, 9)), counted("Q7", ("Y", 39, 260)), counted("318", ("C", 5, 9))),
        stored("hdb", at("07:30"), counted("Q7", ("C", 1, 2), update_datetime="yesterday")),
        stored("lta", at("07:30"), listed("W40", -1)),
        stored("lta", at("07:40"), body=json.dumps(late | {"records_count": 7, "poll_start": at("07:42").isoformat(), "poll_end": at("07:43").isoformat(), "source_filepath": "s3://old/path"})),
        (wrong, at("08:05"), stored("lta", at("07:20"), listed("Q7", 3))[2]),
        stored("hdb", at("09:00"), body="{"),
        (object_key("lta", at("09:00"), "x")[:-1], at("09:01"), ""),  # a folder placeholder
    ]
    objects(spark, files).write.parquet(f"{folder}/bronze_objects.parquet")
    return folder


def test_scan_and_lineage(spark, files_folder):
    found = {r.object_key: r for r in silver_jobs.run_bronze_scan(spark, files_folder).collect()}
    assert len(found) == 7 and [k for k, r in found.items() if not r.parsed] == [object_key("hdb", at("09:00"))]
    row = found[object_key("lta", at("07:40"))]
    assert (row.source, row.pages, row.records_count, row.n_records, f"{row.poll_end:%H:%M}") == ("lta", 1, 7, 1, "07:43")
    lineage = {r.object_key: (r.source_filepath, r.body_filepath) for r in silver_jobs.run_source_lineage(spark, files_folder).collect()}
    assert len(lineage) == 6 and all(path == key for key, (path, _) in lineage.items())
    assert [old for _, old in lineage.values() if old] == ["s3://old/path"]
    only = silver_jobs.run_bronze_scan(spark, files_folder, "level=bronze/source=hdb/year=2025/month=02/day=18/hour=07/")
    assert only.count() == 2


def test_hours_of_a_day(spark, files_folder):
    counts = {r.hour: tuple(r)[2:] for r in silver_jobs.run_run_counts(spark, files_folder).collect()}
    assert len(counts) == 24 and (counts.pop(7), counts.pop(8), counts.pop(9)) == ((2, 2, 1, 5), (1, 0, 0, 1), (0, 0, 1, 0))
    assert set(counts.values()) == {(0, 0, 0, 0)}
    rows = clocks(silver_jobs.run_hourly_union(spark, files_folder), "hour", "carpark_id", "lots_available", "total_lots")
    # The file in the wrong hour folder finds no housing file there.
    assert rows == sorted([(7, "Q7", 39, 260)] * 3 + [(7, "W40", 12, None), (7, "W40", 8, None), (8, "Q7", 3, None)], key=str)


def test_reports_on_files(spark, files_folder):
    mismatch = silver_jobs.run_records_count_mismatch(spark, files_folder).collect()
    assert [(r.object_key, r.records_count, r.n_records, r.difference) for r in mismatch] == [(object_key("lta", at("07:40")), 7, 1, 6)]
    errors = silver_jobs.run_error_summary_by_day(spark, files_folder).collect()
    assert sorted(map(tuple, errors)) == [
        ("hdb", DAY, "", 3, False),
        ("hdb", DAY, "not_json", 1, False),
        ("lta", DAY, "", 4, False),
        ("lta", DAY, "bad_AvailableLots", 1, False),
    ]
    polls = {r.source: tuple(r)[2:] for r in silver_jobs.run_poll_duration_stats(spark, files_folder).collect()}
    assert polls == {"lta": (4, 4.0, 18.0, 60.0, 1), "hdb": (2, 4.0, 4.0, 4.0, 0)}
    places = silver_jobs.run_location_quality_report(spark, files_folder).collect()
    assert sorted(map(tuple, places)) == [("Q7", " x", "unparsed", 1, 1), ("W40", "nan 1", "not_finite", 1, 1)]


def test_reports_on_records(spark, files_folder):
    key = object_key("hdb", at("07:20"))
    assert [tuple(r) for r in silver_jobs.run_feed_disagreement(spark, files_folder).collect()] == [("Q7", 3, 3, pytest.approx(5 / 3), 3)]
    unmatched = clocks(silver_jobs.run_hdb_unmatched_records(spark, files_folder), "snapshot_timestamp", "carpark_number", "lots_available")
    assert unmatched == [("07:20", "318", 5), ("07:30", "Q7", 1)]
    repeated = silver_jobs.run_lta_repeated_records(spark, files_folder).collect()
    assert [tuple(r) for r in repeated] == [(object_key("lta", at("07:20")), "Q7", "C", 3, 2, 2)]
    twice = silver_jobs.run_hdb_duplicate_numbers(spark, files_folder).collect()
    assert sorted(map(tuple, twice)) == [(key, "318", 2, 3, False), (key, "Q7", 2, 2, True)]
    stale = {r.carpark_number: tuple(r)[1:] for r in silver_jobs.run_hdb_update_staleness(spark, files_folder).collect()}
    minutes = pytest.approx(18 + 16 / 60)  # updated at 15:01:44 local time, which is 07:01:44
    assert stale == {"Q7": (3, 1, minutes, minutes), "318": (2, 0, minutes, minutes)}
