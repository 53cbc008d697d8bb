"""Send a table to all tasks only after its size has been counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def if_small(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Mark a narrow table for a broadcast join if it has at most `most` rows.

    Larger ones stay as they are and are joined by a shuffle. `rows` should be
    stored, as it is read once more for the count.
    """
    return F.broadcast(rows) if rows.count() <= most else rows
