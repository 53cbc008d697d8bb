"""Materialise an intermediate result that several branches of a plan reuse.

A reliable checkpoint writes the rows to the shared folder named by
spark.checkpoint.dir and cuts the lineage, so later branches read the written
rows instead of recomputing the shuffle that produced them, and a lost executor
does not force a recomputation from the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from parkwise.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
