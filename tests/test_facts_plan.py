"""Facts, and the look-backs of the backtest, take one shuffle of the readings."""

import datetime as dt

from parkwise.operators import facts as fx
from parkwise.sources.tables import SILVER_DDL


def test_look_backs_share_the_shuffle_of_the_readings(spark, tmp_path):
    # Made-up readings: a total reported on the first day only, and a copy ingested later.
    start, late = dt.datetime(2025, 2, 18, 7), dt.datetime(2025, 2, 21)
    rows = [
        ("Q7", start + dt.timedelta(days=d), "C", free, total, None, None, "", "", "HDB", made, "file")
        for d, free, total, made in [(0, 9, 40, late), (1, 12, None, late), (1, 50, None, start), (2, 2, None, late)]
    ]
    spark.createDataFrame(rows, SILVER_DDL).write.parquet(f"{tmp_path}/silver")
    facts = fx.occupancy_facts(spark.read.parquet(f"{tmp_path}/silver"))
    got = [(r.lots_available, r.capacity, r.capacity_source, r.duplicates) for r in facts.orderBy("snapshot_timestamp").collect()]
    assert got == [(9, 40, "reported", 1), (12, 40, "carried", 2), (2, 40, "carried", 1)]
    facts.collect()
    plan = facts._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan and "ExistingRDD" not in plan
    assert plan.count("REPARTITION_BY_COL") == plan.count("ReusedExchange") + 1
