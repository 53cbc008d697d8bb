"""Approximate nearest neighbours by stable projections and a kd-tree.

Vectors are scaled to length one and projected to a few normally distributed
directions. The squared distance of two projections, over that of the vectors,
follows a chi-square distribution. So vectors can be verified in the order of their
projected distance to a query, which a kd-tree gives, until the test says that a
vector nearer than the best found would most likely have come up already.

The index is dealt over blocks of bounded size, and every query meets every block.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 32
#: Scores this close are compared again by one way of summing, as they may be ties.
NEAR_TIE = 1e-9


def chi_square_quantile(chance: float, degrees: int) -> float:
    """Where the distribution with an even number of degrees reaches `chance`."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        term = total = 1.0
        for i in range(1, degrees // 2):
            term *= middle / 2 / i
            total += term
        low, high = (middle, high) if 1 - math.exp(-middle / 2) * total < chance else (low, middle)
    return high


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Halve the points at the median of their widest direction until LEAF are left."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        inside = points[rows]
        rows = rows[np.argpartition(inside[:, np.ptp(inside, axis=0).argmax()], len(rows) // 2)]
        todo += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return leaves


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Summed row by row, so that equal vectors have equal scores wherever they lie."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


def search(k: int, directions: int, certainty: float, seed: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    limit = chi_square_quantile(certainty, directions)

    def nearest(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(block) and len(queries):
            ids, vectors = block["vec_id"].to_numpy(), np.stack(block["vector"].to_list())
            units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            spread = np.random.default_rng(seed).standard_normal((vectors.shape[1], directions))
            points = units @ spread
            leaves = kd_leaves(points)
            distinct, of = np.unique(ids, return_inverse=True)
            low, high = (np.stack([f(points[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
            for query_id, query in zip(queries["vec_id"], queries["vector"]):
                unit = query / np.linalg.norm(query)
                at = unit @ spread
                gaps = (np.maximum(0, np.maximum(low - at, at - high)) ** 2).sum(axis=1)
                order = np.argsort(gaps)
                rows, scores, seen, step = np.empty(0, np.int64), np.empty(0), 0, 4
                top = np.full(max(k, len(distinct)), -np.inf)  # best score of each id
                while seen < len(order):
                    new = np.concatenate([leaves[i] for i in order[seen : seen + step]])
                    new = new[ids[new] != query_id]
                    new_scores = units[new] @ unit
                    np.maximum.at(top, of[new], new_scores)
                    rows, scores = np.concatenate([rows, new]), np.concatenate([scores, new_scores])
                    seen, step = seen + step, step * 2
                    worst = np.partition(top, -k)[-k]
                    if worst > -np.inf:
                        keep = scores >= worst - NEAR_TIE
                        rows, scores = rows[keep], scores[keep]
                        # The squared distance of two unit vectors is 2 - 2 * cosine.
                        if seen < len(order) and gaps[order[seen]] > limit * max(0.0, 2 - 2 * worst) + NEAR_TIE:
                            break
                exact = cosines(vectors[rows], query)
                best = np.lexsort((ids[rows], -exact))
                best = best[np.sort(np.unique(ids[rows][best], return_index=True)[1])[:k]]
                found.append((np.full(len(best), query_id), ids[rows][best], exact[best]))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    return nearest


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    directions: int = 8,
    certainty: float = 0.99,
    block_rows: int = 4096,
    seed: int = 7,
) -> DataFrame:
    """The `k` rows with the largest cosine to each query, but for the query itself.

    `is_query` is a condition on `vectors`. `certainty` is the chance for a nearer
    vector to be found before the search of a block ends. Columns: query_id, rank
    (from 1), vec_id, score (the cosine in double precision; ties go to the smaller
    vec_id). A query has fewer rows only if there are fewer vectors.

    Vectors that are null, empty, zero, or hold null, NaN or infinity take no part,
    nor do rows with a null id. Vectors of different lengths are not compared. Rows
    that repeat an id count once as a neighbour, with their best score. An empty
    table gives an empty result.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = vectors.filter(F.col(id_col).isNotNull() & F.coalesce(sound, F.lit(False)))
    rows = usable.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"), F.size(vector).alias("length"), is_query.alias("asked"))
    counts = rows.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    blocks, parts = (max(1, -(-n // block_rows)) for n in counts)

    def dealt(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Each row goes to one group of its own side, once for each of the other's."""
        own_group = F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int")
        others = F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))
        return rows.select("vec_id", "vector", "length", own_group.alias(own), others.alias(other))

    keys = ("length", "block", "part")
    met = (
        dealt(rows, "block", blocks, "part", parts)
        .groupBy(*keys)
        .cogroup(dealt(rows.filter("asked"), "part", parts, "block", blocks).groupBy(*keys))
        .applyInPandas(search(k, directions, certainty, seed), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        met.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
