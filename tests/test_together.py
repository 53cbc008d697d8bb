"""Readings are brought together in tasks of bounded size, whatever Spark would merge."""

import datetime as dt

from parkwise.functions import together
from parkwise.operators import facts as fx
from parkwise.sources import lake
from parkwise.sources.tables import SILVER_DDL

# Made-up readings: 40 car parks with 100 readings each, every one stored twice.
START = dt.datetime(2025, 2, 18, 7)
ROWS = [
    (f"P{n % 40}", START + dt.timedelta(minutes=10 * (n // 40)), "C", n % 7 + copy, 40, None, None, "", "", "HDB", START, "file")
    for n in range(4000)
    for copy in (0, 1)
]


def test_large_tables_get_tasks_by_their_rows(spark):
    rows = spark.createDataFrame(ROWS, SILVER_DDL)
    parts = together.bring_together(rows, "carpark_id", "snapshot_timestamp", most=400)
    sizes = parts.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert len(sizes) == 20 and sum(sizes) == 8000 and max(sizes) < 800


def test_very_large_tables_are_shuffled_without_a_sort(spark):
    rows = spark.createDataFrame(ROWS, SILVER_DDL)
    parts = together.bring_together(rows, "carpark_id", "snapshot_timestamp", most=10)
    assert parts.rdd.getNumPartitions() == 200 and parts.count() == 8000


def test_deduplication_does_not_merge_large_tasks(spark, monkeypatch):
    monkeypatch.setattr(together.bring_together, "__kwdefaults__", {"most": 400})
    kept = fx.observation_dedup(spark.createDataFrame(ROWS, SILVER_DDL), ["lots_available"])
    assert kept.rdd.getNumPartitions() == 20
    assert {(r.lots_available - r.n, r.duplicates) for r in kept.selectExpr("*", "(cast(substr(carpark_id, 2) as int) + 40 * cast((unix_seconds(snapshot_timestamp) - unix_seconds(timestamp'2025-02-18 07:00:00')) / 600 as int)) % 7 as n").collect()} == {(0, 2)}


def test_snapshot_files_are_dealt_out_before_their_bodies_are_sorted(spark, monkeypatch):
    # Made-up files: 30 keys with an older and a newer version each.
    monkeypatch.setattr(lake, "FILES_OF_A_TASK", 5)
    files = [(f"level=bronze/source=lta/{n}", START + dt.timedelta(hours=version), f"{n} {version}") for n in range(30) for version in (1, 0)]
    current = lake.current_objects(spark.createDataFrame(files, "object_key string, landed_at timestamp, body string"))
    assert current.rdd.getNumPartitions() == 12
    assert {r.body for r in current.collect()} == {f"{n} 1" for n in range(30)}
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" not in plan.split("Exchange")[-1]
