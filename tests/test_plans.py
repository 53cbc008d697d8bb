"""Physical plans: no Python evaluation in the hot paths, no Cartesian
products, pruned scans."""

import os

import pytest

from parkwise.plans import gold_jobs, silver_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize(
    "job",
    [
        gold_jobs.run_weekly_profile,
        gold_jobs.run_best_carparks_nearby,
        gold_jobs.run_carpark_neighbours,
        gold_jobs.run_volatility_ranking,
        silver_jobs.run_silver_project,
        silver_jobs.run_validate_lta_records,
    ],
)
def test_no_python_or_cartesian(spark, folder, job):
    text = plan_text(job(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_facts_scan_reads_only_needed_columns(spark, folder):
    from parkwise.operators import facts as fx
    from parkwise.sources.tables import read_silver

    df = fx.observation_dedup(read_silver(spark, folder), ["lots_available", "total_lots"])
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("area" not in line and "source_filepath" not in line for line in scan)
