"""Learned answers: exact fixed points and nearest lists, held-out accuracy."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from parkwise.operators import learning, profiles
from parkwise.operators import facts as fx
from parkwise.plans import gold_jobs
from parkwise.sources.tables import SILVER_DDL, read_silver


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def profile(spark, folder):
    return profiles.weekly_profile(fx.occupancy_facts(read_silver(spark, folder)))


def test_clusters_are_a_fixed_point(spark, profile):
    vectors = learning.week_vectors(profile)
    got = learning.profile_clusters(vectors, k=4).join(vectors, ["carpark_id", "lot_type"]).collect()
    assert got
    vecs = {(r.carpark_id, r.lot_type): np.array(r.vec) for r in got}
    members: dict[int, list] = {}
    for r in got:
        members.setdefault(r.cluster, []).append((r.carpark_id, r.lot_type))
    cents = {c: np.mean([vecs[m] for m in ms], axis=0) for c, ms in members.items()}
    distinct = len({tuple(v) for v in vecs.values()})
    assert len(cents) == min(4, distinct)
    for r in got:
        d = {c: float(np.linalg.norm(vecs[(r.carpark_id, r.lot_type)] - v)) for c, v in cents.items()}
        best = min(d.values())
        assert d[r.cluster] == pytest.approx(best, abs=1e-9)
        assert r.cluster == min(c for c, v in d.items() if abs(v - best) <= 1e-12)
        assert r.distance == pytest.approx(d[r.cluster], abs=1e-9)


def test_similar_carparks_equal_brute_force(spark, profile):
    vectors = learning.week_vectors(profile, require_full=False)
    got = learning.similar_carparks(vectors.where("n_cells >= 84"), k=5, min_shared=84, block_size=8).collect()
    rows = vectors.collect()
    expected = []
    for a in rows:
        cand = []
        for b in rows:
            if (a.carpark_id, a.lot_type) == (b.carpark_id, b.lot_type):
                continue
            pairs = [(x, y) for x, y in zip(a.vec, b.vec) if not (math.isnan(x) or math.isnan(y))]
            if len(pairs) >= 84:
                d = math.sqrt(sum((x - y) ** 2 for x, y in pairs) / len(pairs))
                cand.append((round(d, 9), b.carpark_id, b.lot_type, len(pairs)))
        cand.sort()
        for rank, (d, oc, ol, n) in enumerate(cand[:5], start=1):
            expected.append((a.carpark_id, a.lot_type, rank, oc, ol, round(d, 6), n))
    actual = sorted((r.carpark_id, r.lot_type, r.rank, r.other_carpark_id, r.other_lot_type, round(r.distance, 6), r.shared_cells) for r in got)
    assert actual == sorted(expected)


def test_forecast_beats_last_week(spark, folder):
    _, report = learning.availability_forecast(fx.occupancy_facts(read_silver(spark, folder)))
    r = report.first()
    assert r.rows > 0 and r.model_mae <= r.baseline_mae


def test_full_risk_beats_constant_rate_on_held_out_week(spark, folder):
    facts = fx.occupancy_facts(read_silver(spark, folder))
    train, test, _ = learning.split_last_days(facts, 7)
    model = learning.full_risk_model(train)
    scored = learning.score_full_risk(model, test.where(F.col("is_full").isNotNull())).where(F.col("p_full").isNotNull())
    rate = train.where(F.col("is_full").isNotNull()).agg(F.avg(F.col("is_full").cast("double"))).first()[0]
    r = scored.agg(learning.brier(scored).alias("model"), F.avg(F.pow(F.lit(rate) - F.col("is_full").cast("double"), 2)).alias("const")).first()
    assert r.model < r.const


def test_backtest_outcomes(spark, folder):
    out = gold_jobs.run_time_to_full_backtest(spark, folder)
    statuses = {r[0] for r in out.select("status").distinct().collect()}
    assert statuses <= {"no_capacity", "already_full", "no_recent_pair", "not_filling", "beyond_horizon", "ok"}
    bad = out.where((F.col("status") == "ok") & F.col("projected_full_at").isNull()).count()
    assert bad == 0


def test_nearest_rows_hold_the_nearest_with_exact_distances():
    # Made-up weeks: gaps, two equal rows, and one with too few shared cells.
    rng = np.random.default_rng(4)
    weeks = rng.random((40, 168))
    weeks[rng.random(weeks.shape) < 0.2] = np.nan
    weeks[7], weeks[9, :120] = weeks[3], np.nan
    rows = list(learning.nearest_rows(weeks, weeks, 3, 84, chunk=16))
    assert [i for i, *_ in rows] == list(range(40))
    for i, found, dist, shared in rows:
        diff = weeks[i] - weeks
        n = (~np.isnan(diff)).sum(axis=1)
        exact = np.where(n >= 84, np.sqrt(np.nansum(diff**2, axis=1) / np.maximum(n, 1)), np.inf)
        nearest = [j for j in np.argsort(exact, kind="stable")[:3] if exact[j] < np.inf]
        assert set(nearest) <= set(found.tolist()) and len(found) <= 5
        assert dist == pytest.approx(exact[found], abs=1e-12) and shared.tolist() == n[found].tolist()


def test_forecast_looks_up_earlier_readings_without_joins(spark):
    # Made-up readings: one a day at the same time, for nine days.
    days = [dt.datetime(2025, 2, 10, 7) + dt.timedelta(days=d) for d in range(9)]
    silver = spark.createDataFrame([("Q7", day, "C", 9 + day.day, 40, None, None, "", "", "HDB", day, "file") for day in days], SILVER_DDL)
    predictions, _ = learning.availability_forecast(fx.occupancy_facts(silver))
    assert predictions.count() == 7
    assert "Join" not in predictions._jdf.queryExecution().optimizedPlan().toString()
