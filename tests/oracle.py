"""Compare a Spark result with DuckDB running a query's reference SQL."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["feed_pages", "bronze_objects", "silver_history", "destinations"]


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except Exception:
            return v
    import decimal

    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df, columns) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql: str, columns) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def diff(spark_rows, duck_rows, digits: int = 6) -> tuple[Counter, Counter]:
    a = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    return a - b, b - a


def _close(a, b, rel: float = 2e-6) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > rel * max(1.0, abs(x), abs(y)):
                return False
        elif x != y:
            return False
    return True


def _pair_leftovers(only_a: Counter, only_b: Counter) -> tuple[Counter, Counter]:
    """Match rows that differ only by float noise at the rounding boundary."""
    rest_b = list(only_b.elements())
    unmatched_a = Counter()
    for row in only_a.elements():
        for i, other in enumerate(rest_b):
            if _close(row, other):
                rest_b.pop(i)
                break
        else:
            unmatched_a[row] += 1
    return unmatched_a, Counter(rest_b)


def assert_same(spark_df, con, sql: str, digits: int = 6) -> None:
    columns = spark_df.columns
    only_spark, only_duck = diff(rows_of_spark(spark_df, columns), rows_of_duck(con, sql, columns), digits)
    if only_spark or only_duck:
        only_spark, only_duck = _pair_leftovers(only_spark, only_duck)
    if only_spark or only_duck:
        raise AssertionError(
            f"{sum(only_spark.values())} rows only in Spark, {sum(only_duck.values())} only in the SQL answer\n"
            f"spark: {list(only_spark)[:3]}\nSQL: {list(only_duck)[:3]}"
        )
