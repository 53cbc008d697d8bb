"""Hand-worked cases for the planning questions, on small made-up series."""

import datetime as dt

import pytest

from parkwise.operators import facts as fx
from parkwise.operators import profiles
from parkwise.sources.tables import SILVER_DDL

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 8, 10, 0, 0, tzinfo=UTC)


def silver(spark, rows):
    """rows: (carpark_id, lot_type, ts, free, total[, lat, lon])."""
    full = []
    for r in rows:
        cp, lt, ts, free, total = r[:5]
        lat, lon = (r[5], r[6]) if len(r) > 5 else (1.3, 103.8)
        full.append((cp, ts, lt, free, total, lat, lon, "Area", "Dev", "HDB", T0, "k"))
    return spark.createDataFrame(full, SILVER_DDL)


def test_capacity_reported_carried_observed(spark):
    s = silver(spark, [("A", "C", T0, 10, None), ("A", "C", T0 + dt.timedelta(minutes=10), 40, 100),
                       ("A", "C", T0 + dt.timedelta(minutes=20), 25, None)])
    got = fx.derive_capacity(fx.observation_dedup(s)).orderBy("snapshot_timestamp").collect()
    assert [(r.capacity, r.capacity_source) for r in got] == [(40, "observed"), (100, "reported"), (100, "carried")]


def test_capacity_carries_across_days(spark):
    s = silver(spark, [("A", "C", T0, 10, 80), ("A", "C", T0 + dt.timedelta(days=3), 5, None)])
    got = fx.derive_capacity(fx.observation_dedup(s)).orderBy("snapshot_timestamp").collect()
    assert [(r.capacity, r.capacity_source) for r in got] == [(80, "reported"), (80, "carried")]


def test_local_cell_and_zero_capacity(spark):
    s = silver(spark, [("A", "C", dt.datetime(2026, 8, 9, 16, 0, tzinfo=UTC), 0, 0)])
    r = fx.occupancy_facts(s).first()
    assert (r.weekday, r.bucket_minute, r.local_date) == (0, 0, dt.date(2026, 8, 10))
    assert r.occupancy is None and r.is_full is None


def test_full_flag(spark):
    s = silver(spark, [("A", "C", dt.datetime(2026, 8, 9, 16, 0, tzinfo=UTC), 5, 100)])
    r = fx.occupancy_facts(s).first()
    assert r.is_full is True and r.occupancy == pytest.approx(0.95)


def test_dedup_prefers_later_ingestion(spark):
    rows = [
        ("A", T0, "C", 9, 100, 1.3, 103.8, "x", "d", "HDB", T0, "k1"),
        ("A", T0, "C", 3, 100, 1.3, 103.8, "x", "d", "HDB", T0 + dt.timedelta(days=1), "k2"),
        ("A", T0, "C", 1, 100, 1.3, 103.8, "x", "d", "HDB", T0, "k3"),
    ]
    r = fx.observation_dedup(spark.createDataFrame(rows, SILVER_DDL)).first()
    assert (r.lots_available, r.source_filepath, r.duplicates) == (3, "k2", 3)


def test_weekly_profile_quantiles(spark):
    s = silver(spark, [("A", "C", T0, 20, 100), ("A", "C", T0 + dt.timedelta(days=7), 40, 100)])
    r = profiles.weekly_profile(fx.occupancy_facts(s)).first()
    assert r.samples == 2
    assert r.mean_occupancy == pytest.approx(0.7)
    assert (r.p10_occupancy, r.median_occupancy, r.p90_occupancy) == pytest.approx((0.62, 0.7, 0.78))


def test_variance(spark):
    s = silver(spark, [("A", "C", T0 + dt.timedelta(minutes=10 * i), v, 100) for i, v in enumerate([10, 20, 30])])
    r = profiles.volatility_ranking(fx.occupancy_facts(s)).where("ranking = 'volatile'").first()
    assert r.var_lots_available == pytest.approx(100.0)


def test_chronically_full_share(spark):
    rows = [("A", "C", T0 + dt.timedelta(days=7 * d), free, 100) for d, free in enumerate([5, 0, 3, 4, 50])]
    got = profiles.chronically_full(fx.occupancy_facts(silver(spark, rows))).collect()
    assert len(got) == 1 and got[0].full_share == pytest.approx(0.8) and got[0].days == 5


def test_strict_silver_check_names_broken_rules(spark):
    good = silver(spark, [("A", "C", T0, 5, 10), ("A", "C", T0 + dt.timedelta(minutes=10), 12, None)])
    profiles.require_valid_silver(good)
    bad = silver(spark, [("A", "C", T0, -1, 10), ("B", "X", T0, -2, 10)])
    with pytest.raises(profiles.SilverInvalid) as error:
        profiles.require_valid_silver(good.unionByName(bad))
    assert error.value.violations == {"lots_available_non_negative": 2, "lot_type_allowed": 1}
