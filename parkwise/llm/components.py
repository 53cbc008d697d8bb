"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwise.functions.materialize import materialize
from parkwise.llm.sizes import if_small

PART = 1_000_000


def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links by one from each node to the smallest it reaches.

    Links are taken PART at a time, so memory stays bounded; what parts leave
    apart, the rounds in `components` join.
    """
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    def links() -> pa.RecordBatch:
        pairs = [(x, r) for x in root if (r := find(x)) != x]
        root.clear()
        return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], names=["u", "v"])

    for batch in batches:
        for u, v in zip(batch.column("u").to_pylist(), batch.column("v").to_pylist()):
            u, v = find(u), find(v)
            root[max(u, v)] = min(u, v)
        if len(root) > PART:
            yield links()
    yield links()


def components(links: DataFrame) -> DataFrame:
    """From links (u, v) of longs to (node, component): the smallest node reached.

    Each task first joins its own links by union-find. Then rounds of two steps
    follow until nothing changes: every node ties its larger neighbours to its
    smallest one, then its smaller neighbours. Both keep all connections, and end
    in stars around the smallest nodes. Nodes without a link to another are not
    in the result.

    The first step only needs the nodes that have neighbours on both sides. The
    middle of a star isn't one of them, so its links, however many, stay where they are
    while the few such nodes are sent to all tasks.
    """
    links = materialize(links.filter("u != v").mapInArrow(union_find, "u long, v long"))
    state = None
    while True:
        pairs = links.select(F.least("u", "v").alias("low"), F.greatest("u", "v").alias("high"))
        least = pairs.groupBy("high").agg(F.min("low").alias("m")).select(F.col("high").alias("low"), "m")
        between = materialize(least.join(pairs.select("low").distinct(), "low", "left_semi"))
        links = pairs.join(if_small(between), "low", "left").select(F.col("high").alias("u"), F.coalesce("m", "low").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        tied = links.join(least, "u")
        links = materialize(
            tied.select("u", F.col("m").alias("v")).unionByName(tied.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct()
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
