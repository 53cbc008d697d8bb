"""From landed poll responses to silver, worked out by hand for a few made-up polls."""

import datetime as dt
import json

import pytest
from lakedata import DAY, at, object_key
from parkwise.plans.feed_lake import build_silver

RUN = dt.datetime(2025, 2, 19, 1, 30, tzinfo=dt.timezone.utc)


@pytest.fixture
def lake(tmp_path):
    return str(tmp_path / "lake")


def silver(spark, lake, tmp_path):
    rows = build_silver(spark, lake, RUN, f"{tmp_path}/silver", f"{tmp_path}/failures").collect()
    return sorted((f"{r.snapshot_timestamp:%H:%M}", r.carpark_id, r.lots_available, r.total_lots) for r in rows)


def test_nothing_stored(spark, lake, tmp_path):
    assert silver(spark, lake, tmp_path) == []
