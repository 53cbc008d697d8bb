"""Planning questions agree with their reference SQL run by DuckDB."""

import os

import pytest

import oracle
from parkwise.plans import gold_jobs
from parkwise.reference_sql import available, reference_sql

# The keyed observation table merges batch by batch; its own test compares it
# with the same reference SQL on the smallest tables.
MERGED_BY_BATCH = {"observation_upsert"}
NAMES = [n for n in available() if hasattr(gold_jobs, f"run_{n}") and n not in MERGED_BY_BATCH]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lake(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, oracle.duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, lake, name):
    folder, con = lake
    df = getattr(gold_jobs, f"run_{name}")(spark, folder)
    oracle.assert_same(df, con, reference_sql(name))
