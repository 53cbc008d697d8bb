"""Spark bronze jobs agree with the plain-Python statement of the rules."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import bronze_reference as ref
import oracle
from parkwise.plans import silver_jobs


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd", "sf0.1"])
def lake(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, ref.files(os.path.join(folder, "bronze_objects.parquet"))


def test_envelope_errors(spark, lake):
    folder, fs = lake
    got = {r.object_key: list(r.errors) for r in silver_jobs.run_validate_envelope(spark, folder).collect()}
    assert got == {f["object_key"]: f["env_errors"] for f in fs}


def test_record_errors(spark, lake):
    folder, fs = lake
    expected = {}
    for f in fs:
        if f["record_errors"] is not None:
            for i, e in enumerate(f["record_errors"]):
                expected[(f["object_key"], i)] = e
    got = {}
    for fn in (silver_jobs.run_validate_lta_records, silver_jobs.run_validate_hdb_records):
        got.update({(r.object_key, r.position): list(r.errors) for r in fn(spark, folder).collect()})
    assert got == expected


def test_silver_rows(spark, lake):
    folder, fs = lake
    ingestion = silver_jobs.FIXED_INGESTION
    expected = ref.silver_rows(fs, ingestion.replace(tzinfo=None))
    df = silver_jobs.run_silver_project(spark, folder)
    got = oracle.rows_of_spark(df, df.columns)
    only_a, only_b = oracle.diff(got, expected)
    assert not only_a and not only_b, (list(only_a)[:2], list(only_b)[:2])


def test_daily_rows_match_folder_files(spark, lake):
    folder, fs = lake
    days = silver_jobs.folder_days(spark, folder)
    first = days[0]
    day_files = [f for f in fs if f["folder_day"] == first and f["hour"] is not None and 0 <= f["hour"] <= 23]
    if not all(f["accepted"] for f in day_files):
        pytest.skip("first day has invalid files")
    n = sum(len(f["records"]) for f in day_files if f["source"] == "lta")
    assert silver_jobs.run_silver_daily(spark, folder).count() == n


def test_backfill_judges_days_separately(spark, lake):
    folder, fs = lake
    out = silver_jobs.run_silver_backfill(spark, folder)
    counts = {r.run_day: r[1] for r in out.groupBy("run_day").count().collect()}
    for day in {f["folder_day"] for f in fs if f["folder_day"]}:
        chosen = [f for f in fs if f["folder_day"] == day and 0 <= f["hour"] <= 23]
        if chosen and all(f["accepted"] for f in chosen):
            n = sum(len(f["records"]) for f in chosen if f["source"] == "lta")
            assert counts.get(day, 0) == n
        else:
            assert day not in counts


def test_feed_slot_gaps(spark, lake):
    folder, fs = lake
    present = {(f["source"], f["timestamp"]) for f in fs if not f["env_errors"] and f["timestamp"]}
    if not present:
        pytest.skip("no valid files")
    lo, hi = min(t for _, t in present), max(t for _, t in present)
    step = dt.timedelta(minutes=10)
    expected = {}
    for src in ("lta", "hdb"):
        run = []
        t = lo
        while t <= hi + step:
            if t <= hi and (src, t) not in present:
                run.append(t)
            elif run:
                for x in run:
                    expected[(src, x)] = (run[0], len(run))
                run = []
            t += step
    got = {(r.source, r.snapshot_timestamp): (r.run_start, r.run_length) for r in silver_jobs.run_feed_slot_gaps(spark, folder).collect()}
    assert got == expected


def test_silver_order_is_storage_order(spark, lake):
    folder, fs = lake
    files = sorted(
        (f["folder_day"], f["hour_folder"], f["timestamp"], f["object_key"], len(f["records"]))
        for f in fs
        if f["source"] == "lta" and f["accepted"] and f["folder_day"]
    )
    expected, counters = {}, Counter()
    for day, _, _, key, n in files:
        for pos in range(n):
            counters[day] += 1
            expected[(key, pos)] = (day, counters[day])
    got = silver_jobs.run_silver_order(spark, folder).collect()
    by_day = Counter(r.run_day for r in got)
    assert by_day == counters
    seen = {(r.run_day, r.ordinal) for r in got}
    assert seen == set(expected.values())
    order = {v: key for (key, _), v in expected.items()}
    assert all(order[(r.run_day, r.ordinal)] == r.source_filepath for r in got)


def test_silver_by_lot_type(spark, lake):
    folder, fs = lake
    ingestion = silver_jobs.FIXED_INGESTION
    expected = ref.silver_rows_by_lot_type(fs, ingestion.replace(tzinfo=None))
    df = silver_jobs.run_silver_lot_type_match(spark, folder)
    only_a, only_b = oracle.diff(oracle.rows_of_spark(df, df.columns), expected)
    assert not only_a and not only_b, (list(only_a)[:2], list(only_b)[:2])
