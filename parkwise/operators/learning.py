"""Learned answers: one-hour-ahead forecasts, the chance of finding a car park
full, clusters of weekly shapes and the most alike car parks.

Training and scoring are DataFrame aggregates and joins; only the clustering
keeps its k centroids on the driver between passes, and the similarity search
compares blocks of series with numpy inside tasks that Spark schedules.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkwise.functions import timecells as tc
from parkwise.functions.materialize import materialize
from parkwise.functions.together import bring_together
from parkwise.operators.facts import SERIES

CELL = ["weekday", "bucket_minute"]
N_CELLS = 7 * 24


# -- one-hour-ahead forecast --------------------------------------------------------------------


def split_last_days(facts: DataFrame, test_days: int = 7) -> tuple[DataFrame, DataFrame, object]:
    """Train on readings before the last `test_days` local dates present."""
    dates = facts.select("local_date").distinct().orderBy(F.desc("local_date")).limit(test_days)
    first_test = dates.agg(F.min("local_date")).first()[0]
    train = facts.where(F.col("local_date") < F.lit(first_test))
    test = facts.where(F.col("local_date") >= F.lit(first_test))
    return train, test, first_test


def _slot_of_week(ts: Column) -> list[Column]:
    minute = tc.local_minute_of_day(ts)
    return [tc.local_weekday(ts).alias("_wd"), (minute - F.pmod(minute, F.lit(10))).cast("int").alias("_tod")]


def availability_forecast(
    facts: DataFrame, test_days: int = 7, horizon_min: int = 60, shrink: float = 10.0
) -> tuple[DataFrame, DataFrame]:
    """Forecast each test reading from the series' typical value at that
    10-minute slot of the week plus a learned share of how far the reading
    `horizon_min` earlier was from its own slot's typical value.

    Learned on the training period only: per (series, slot of week) mean free
    lots, and per series the share beta = sum(x y) / (sum(x^2) + shrink) of
    the earlier deviation x that persists into the later deviation y, clamped
    to [0, 1]. Only readings at least `horizon_min` older than the predicted
    one are used at prediction time. Returns (predictions, report); the report
    holds the model's and the baseline's mean absolute error, the baseline
    being the series' reading exactly 7 days earlier, else its training mean in
    the cell, else its training mean.
    """
    base = materialize(
        facts.dropna(subset=SERIES).select(
            *SERIES, "snapshot_timestamp", "local_date", *CELL, "lots_available", *_slot_of_week(F.col("snapshot_timestamp"))
        )
    )
    _, _, first_test = split_last_days(base, test_days)
    # One shuffle by series serves all windows. A series has one reading a slot, so it is small.
    series, trained = Window.partitionBy(*SERIES), F.col("local_date") < F.lit(first_test)
    in_time = series.orderBy(F.unix_micros("snapshot_timestamp"))
    known = F.when(trained, F.col("lots_available"))

    def earlier(minutes: int) -> Window:
        return in_time.rangeBetween(-minutes * tc.US_PER_MINUTE, -minutes * tc.US_PER_MINUTE)

    rows = bring_together(base, *SERIES).withColumns(
        {
            "_slot_mean": F.avg(known).over(Window.partitionBy(*SERIES, "_wd", "_tod")),
            "_cell_mean": F.avg(known).over(Window.partitionBy(*SERIES, *CELL)),
            "_mean": F.avg(known).over(series),
            "_trained": F.count_if(trained).over(series),
            "_week": F.first("lots_available").over(earlier(7 * 24 * 60)),
        }
    )
    rows = rows.withColumn("_y", F.col("lots_available") - F.col("_slot_mean")).withColumn("_x", F.first("_y").over(earlier(horizon_min)))
    fit = trained & F.col("_x").isNotNull() & F.col("_y").isNotNull()
    beta = F.sum(F.when(fit, F.col("_x") * F.col("_y"))).over(series) / (F.sum(F.when(fit, F.col("_x") * F.col("_x"))).over(series) + F.lit(shrink))
    rows = rows.withColumn("_beta", F.least(F.greatest(beta, F.lit(0.0)), F.lit(1.0)))
    scored = rows.where((F.col("local_date") >= F.lit(first_test)) & (F.col("_trained") > 0))
    baseline = F.coalesce(F.col("_week").cast("double"), F.col("_cell_mean"), F.col("_mean"))
    typical = F.coalesce(F.col("_slot_mean"), F.col("_cell_mean"), F.col("_mean"))
    adjust = F.coalesce(F.col("_beta") * F.col("_x"), F.lit(0.0))
    predicted = F.greatest(typical + adjust, F.lit(0.0))
    out = scored.select(
        *SERIES,
        "snapshot_timestamp",
        F.col("lots_available").alias("actual_lots_available"),
        predicted.alias("predicted_lots_available"),
        baseline.alias("baseline_lots_available"),
    )
    report = out.agg(
        F.avg(F.abs(F.col("predicted_lots_available") - F.col("actual_lots_available"))).alias("model_mae"),
        F.avg(F.abs(F.col("baseline_lots_available") - F.col("actual_lots_available"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out, report


# -- chance of finding a car park full ----------------------------------------------------------


def full_risk_model(facts: DataFrame, prior_strength: float = 4.0) -> DataFrame:
    """Per (carpark_id, lot_type, cell): the smoothed share of full readings.

    The share is shrunk towards the series' overall full share with the weight
    of `prior_strength` readings (a beta prior), so sparse cells stay sensible.
    """
    known = facts.where(F.col("is_full").isNotNull())
    per_cell = known.groupBy(*SERIES, *CELL).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_full")).alias("full")
    )
    overall = known.groupBy(*SERIES).agg((F.count_if(F.col("is_full")) / F.count(F.lit(1))).alias("_series_share"))
    model = per_cell.join(overall, SERIES, "inner")
    p = (F.col("full") + F.lit(prior_strength) * F.col("_series_share")) / (F.col("n") + F.lit(prior_strength))
    return model.select(*SERIES, *CELL, "n", p.alias("p_full"), "_series_share")


def score_full_risk(model: DataFrame, readings: DataFrame) -> DataFrame:
    """Attach p_full to readings by series and cell; unseen cells use the series share."""
    series_share = model.groupBy(*SERIES).agg(F.first("_series_share").alias("_s"))
    return (
        readings.join(model.select(*SERIES, *CELL, "p_full"), [*SERIES, *CELL], "left")
        .join(series_share, SERIES, "left")
        .withColumn("p_full", F.coalesce(F.col("p_full"), F.col("_s")))
        .drop("_s")
    )


def brier(scored: DataFrame) -> Column:
    return F.avg(F.pow(F.col("p_full") - F.col("is_full").cast("double"), 2))


# -- clusters of weekly occupancy shape ---------------------------------------------------------


def week_vectors(profile: DataFrame, require_full: bool = True) -> DataFrame:
    """Per series, the 168 mean occupancies ordered by weekday then bucket
    (NaN where a cell has no value). With `require_full`, only series with all
    168 cells present."""
    idx = (F.col("weekday") * 24 + (F.col("bucket_minute") / 60).cast("int")).alias("i")
    cells = profile.where(F.col("mean_occupancy").isNotNull()).select(*SERIES, idx, "mean_occupancy")
    grouped = cells.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_cells"), F.map_from_entries(F.collect_list(F.struct("i", "mean_occupancy"))).alias("_m")
    )
    if require_full:
        grouped = grouped.where(F.col("n_cells") == N_CELLS)
    vec = F.transform(F.sequence(F.lit(0), F.lit(N_CELLS - 1)), lambda i: F.coalesce(F.col("_m")[i], F.lit(float("nan"))))
    return grouped.select(*SERIES, "n_cells", vec.alias("vec"))


def _assign(vectors: DataFrame, centroids: list[list[float]]) -> DataFrame:
    cents = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centroids])
    dists = F.transform(
        cents,
        lambda c: F.sqrt(F.aggregate(F.zip_with(F.col("vec"), c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)),
    )
    best = F.array_min(F.transform(dists, lambda d, i: F.struct(d.alias("d"), i.alias("i"))))
    return vectors.withColumn("_best", best).select(*SERIES, "vec", F.col("_best.i").alias("cluster"), F.col("_best.d").alias("distance"))


def _centroids(assigned: DataFrame) -> dict[int, list[float]]:
    exploded = assigned.select("cluster", F.posexplode("vec").alias("i", "x"))
    rows = exploded.groupBy("cluster", "i").agg(F.avg("x").alias("m")).collect()
    out: dict[int, list[float]] = {}
    for r in rows:
        out.setdefault(r["cluster"], [0.0] * N_CELLS)[r["i"]] = r["m"]
    return out


def profile_clusters(vectors: DataFrame, k: int = 8, max_passes: int = 200) -> DataFrame:
    """Lloyd's k-means run to a fixed point: every series is nearest (ties to
    the smaller number) to the mean of its own cluster.

    Starts from k distinct vectors spread by farthest-point selection; a
    cluster left empty is re-seeded with the series farthest from its centroid,
    so min(k, distinct vectors) clusters are used. Each pass is one distributed
    assignment and one aggregate; only k centroids reach the driver.
    """
    vectors = materialize(vectors.select(*SERIES, "vec"))
    distinct = vectors.select("vec").distinct()
    n_distinct = distinct.count()
    if n_distinct == 0:
        return vectors.select(*SERIES, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).limit(0)
    k_used = min(k, n_distinct)
    first = vectors.orderBy(*SERIES).select("vec").first()[0]
    centroids = [list(first)]
    while len(centroids) < k_used:
        far = _assign(vectors, centroids).orderBy(F.desc("distance"), *SERIES).select("vec").first()[0]
        centroids.append(list(far))
    assigned = materialize(_assign(vectors, centroids))
    for _ in range(max_passes):
        means = _centroids(assigned)
        empty = [c for c in range(k_used) if c not in means]
        if empty:
            far = assigned.groupBy("vec").agg(F.max("distance").alias("d")).orderBy(F.desc("d"), "vec").select("vec").limit(len(empty))
            means |= {c: list(r[0]) for c, r in zip(empty, far.collect())}
        before, assigned = assigned, materialize(_assign(vectors, [means[c] for c in range(k_used)]))
        moved = assigned.join(before.select(*SERIES, F.col("cluster").alias("_before")), SERIES).where("cluster != _before")
        if not empty and not moved.limit(1).count():
            break
    else:
        raise RuntimeError(f"the clusters still change after {max_passes} passes")
    return assigned.select(*SERIES, F.col("cluster").cast("int"), "distance")


# -- most alike car parks -----------------------------------------------------------------------

_SIMILAR_SCHEMA = (
    "carpark_id string, lot_type string, other_carpark_id string, other_lot_type string, distance double, shared_cells int"
)


def _block_pairs(block_count: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(block_count) for j in range(i, block_count)]


def nearest_rows(a: np.ndarray, b: np.ndarray, k: int, min_shared: int, chunk: int = 256) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each row of `a`: its number, and the rows of `b` that may be among its k nearest
    with their distance and shared cells.

    Matrix products give all distances with a small error. Only rows within that error of
    the k-th nearest are compared cell by cell.
    """
    known_a, known_b = (~np.isnan(v) for v in (a, b))
    value_a, value_b = np.nan_to_num(a), np.nan_to_num(b)
    seen_b, square_b = known_b.T.astype(float), (value_b**2).T
    for start in range(0, len(a), chunk):
        rows = slice(start, start + chunk)
        seen = known_a[rows].astype(float)
        shared = seen @ seen_b
        square = value_a[rows] ** 2 @ seen_b + seen @ square_b - 2 * (value_a[rows] @ value_b.T)
        near = np.where(shared >= min_shared, square / np.maximum(shared, 1), np.inf)
        kth = np.partition(near, k - 1, axis=1)[:, k - 1] if near.shape[1] > k else np.full(len(near), np.inf)
        # Distances are compared to 9 decimals; occupancies, and so distances, are 1 at most.
        for i, bound in enumerate(kth + 1e-8):
            found = np.nonzero((near[i] <= bound) & (near[i] < np.inf))[0]
            diff = a[start + i] - b[found]
            ok = ~np.isnan(diff)
            n = ok.sum(axis=1)
            yield start + i, found, np.sqrt(np.where(ok, diff * diff, 0.0).sum(axis=1) / n), n


def similar_carparks(vectors: DataFrame, k: int = 5, min_shared: int = 84, block_size: int = 4096) -> DataFrame:
    """For each series, its k nearest other series by root mean squared
    difference over shared cells (at least `min_shared`).

    Exact: series are split into blocks and every pair of blocks is compared
    in one task with numpy; each task emits only its top k per series, and the
    final top k per series is taken over those candidates. Distances are
    compared rounded to 9 decimals, ties by the other id and lot type. Each block
    is sent once for every other, so larger blocks mean less to send.
    """
    spark, vectors = vectors.sparkSession, materialize(vectors)
    n = vectors.count()
    blocks = max(1, math.ceil(n / block_size))
    with_block = vectors.select(
        *SERIES, "vec", F.pmod(F.xxhash64(*SERIES), F.lit(blocks)).cast("int").alias("block")
    )
    pairs = spark.createDataFrame(_block_pairs(blocks), "bi int, bj int")
    left = with_block.join(pairs, with_block.block == pairs.bi).select(
        F.concat_ws("-", "bi", "bj").alias("pair"), F.lit("a").alias("side"), *SERIES, "vec"
    )
    right = with_block.join(pairs, with_block.block == pairs.bj).where(F.col("bi") != F.col("bj")).select(
        F.concat_ws("-", "bi", "bj").alias("pair"), F.lit("b").alias("side"), *SERIES, "vec"
    )
    tagged = left.unionByName(right)

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        a = pdf[pdf.side == "a"].reset_index(drop=True)
        b = pdf[pdf.side == "b"].reset_index(drop=True)
        same_block = len(b) == 0
        if same_block:
            b = a
        va = np.array(a.vec.tolist(), dtype=float)
        vb = np.array(b.vec.tolist(), dtype=float)
        out = []
        ids_a = list(zip(a.carpark_id, a.lot_type))
        ids_b = list(zip(b.carpark_id, b.lot_type))

        def top(rows_from, vecs_from, rows_to, vecs_to):
            # One more than k, since a series may meet itself.
            for i, found, dist, shared in nearest_rows(vecs_from, vecs_to, k + 1, min_shared):
                me = rows_from[i]
                cand = [(round(d, 9), *rows_to[c], d, n) for c, d, n in zip(found.tolist(), dist.tolist(), shared.tolist()) if rows_to[c] != me]
                out.extend((*me, oc, ol, d, n) for _, oc, ol, d, n in heapq.nsmallest(k, cand))

        top(ids_a, va, ids_b, vb)
        if not same_block:
            top(ids_b, vb, ids_a, va)
        return pd.DataFrame(out, columns=["carpark_id", "lot_type", "other_carpark_id", "other_lot_type", "distance", "shared_cells"])

    cands = tagged.groupBy("pair").applyInPandas(compare, _SIMILAR_SCHEMA)
    w = Window.partitionBy(*SERIES).orderBy(F.round("distance", 9), "other_carpark_id", "other_lot_type")
    ranked = cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*SERIES, F.col("rank").cast("int"), "other_carpark_id", "other_lot_type", "distance", "shared_cells")
