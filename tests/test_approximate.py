"""Approximate answers stay within their stated bounds of the exact values."""

import math
import os
from collections import defaultdict

import pytest

import oracle
from parkwise.plans import gold_jobs
from parkwise.reference_sql import with_ctes


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lake(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, oracle.duck(folder)


def within(sorted_vals, q, value):
    n = len(sorted_vals)
    lo = min(max(math.floor(q * (n - 1) - 0.01 * n), 0), n - 1)
    hi = min(max(math.ceil(q * (n - 1) + 0.01 * n), 0), n - 1)
    return sorted_vals[lo] - 1e-12 <= value <= sorted_vals[hi] + 1e-12


def test_carparks_per_day(spark, lake):
    folder, con = lake
    exact = {
        (d, a): (n, c)
        for d, a, n, c in con.sql(
            "SELECT CAST(DATE '1970-01-01' + CAST(floor((epoch_us(snapshot_timestamp) + 28800000000) / 86400000000) AS INTEGER) AS DATE) d, "
            "agency, count(*), count(DISTINCT carpark_id) FROM silver_history GROUP BY ALL"
        ).fetchall()
    }
    got = gold_jobs.run_approx_carparks_per_day(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n, c = exact[(r.local_date, r.agency)]
        assert r.readings == n and abs(r.carparks - c) <= math.ceil(0.02 * c)


def test_area_quantiles(spark, lake):
    folder, con = lake
    values = defaultdict(list)
    rows = con.sql(
        with_ctes(
            "WITH {occupancy_facts_cte} SELECT area, CAST(bucket_minute / 60 AS INTEGER), occupancy FROM facts "
            "WHERE area IS NOT NULL AND area <> '' AND occupancy IS NOT NULL"
        )
    ).fetchall()
    for area, hour, occ in rows:
        values[(area, hour)].append(occ)
    got = gold_jobs.run_approx_area_occupancy_quantiles(spark, folder).collect()
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[(r.area, r.local_hour)])
        assert r.readings == len(vals)
        assert within(vals, 0.5, r.median_occupancy) and within(vals, 0.9, r.p90_occupancy)
