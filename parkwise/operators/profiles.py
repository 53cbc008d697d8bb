"""Aggregate questions over occupancy facts.

All of these are plain grouped aggregates (map-side partial aggregation, one
shuffle on the group key). Choices of "the best row of a group" use min/max
over a struct instead of a ranking window, so they also aggregate partially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkwise.functions.materialize import materialize
from parkwise.operators.facts import SERIES

CELL = ["weekday", "bucket_minute"]


def weekly_profile(facts: DataFrame) -> DataFrame:
    """Per series and observed time-of-week cell: samples, mean free lots and
    mean, p10, median and p90 occupancy (linear interpolation, NULL occupancy
    ignored)."""
    q = F.percentile(F.col("occupancy"), F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)))
    agg = facts.groupBy(*SERIES, *CELL).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("lots_available").alias("mean_lots_available"),
        F.avg("occupancy").alias("mean_occupancy"),
        q.alias("_q"),
    )
    return agg.select(
        *SERIES,
        *CELL,
        "samples",
        "mean_lots_available",
        "mean_occupancy",
        F.col("_q")[0].alias("p10_occupancy"),
        F.col("_q")[1].alias("median_occupancy"),
        F.col("_q")[2].alias("p90_occupancy"),
    )


def approx_weekly_profile(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """weekly_profile with quantiles from percentile_approx (bounded rank error
    of n / accuracy), which keeps a fixed-size sketch per cell instead of all
    values."""
    q = F.percentile_approx(F.col("occupancy"), [0.1, 0.5, 0.9], accuracy)
    agg = facts.groupBy(*SERIES, *CELL).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("lots_available").alias("mean_lots_available"),
        F.avg("occupancy").alias("mean_occupancy"),
        q.alias("_q"),
    )
    return agg.select(
        *SERIES,
        *CELL,
        "samples",
        "mean_lots_available",
        "mean_occupancy",
        F.col("_q")[0].cast("double").alias("p10_occupancy"),
        F.col("_q")[1].cast("double").alias("median_occupancy"),
        F.col("_q")[2].cast("double").alias("p90_occupancy"),
    )


def peak_cell(profile: DataFrame) -> DataFrame:
    """Per series, the cell with the highest mean occupancy (rounded to 9
    decimals; ties to the smallest weekday, then bucket)."""
    best = F.max(
        F.struct(
            F.round("mean_occupancy", 9).alias("m"),
            (-F.col("weekday")).alias("w"),
            (-F.col("bucket_minute")).alias("b"),
            F.col("weekday"),
            F.col("bucket_minute"),
            F.col("mean_occupancy"),
            F.col("samples"),
        )
    )
    agg = profile.where(F.col("mean_occupancy").isNotNull()).groupBy(*SERIES).agg(best.alias("_b"))
    return agg.select(
        *SERIES,
        F.col("_b.weekday").alias("weekday"),
        F.col("_b.bucket_minute").alias("bucket_minute"),
        F.col("_b.mean_occupancy").alias("mean_occupancy"),
        F.col("_b.samples").alias("samples"),
    )


def best_arrival_time(profile: DataFrame) -> DataFrame:
    """Per series and weekday, the bucket with the most free lots on average
    (rounded to 6 decimals; ties to the smallest bucket)."""
    best = F.max(
        F.struct(
            F.round("mean_lots_available", 6).alias("m"),
            (-F.col("bucket_minute")).alias("b"),
            F.col("bucket_minute"),
            F.col("mean_lots_available"),
            F.col("samples"),
        )
    )
    agg = profile.groupBy(*SERIES, "weekday").agg(best.alias("_b"))
    return agg.select(
        *SERIES,
        "weekday",
        F.col("_b.bucket_minute").alias("bucket_minute"),
        F.col("_b.mean_lots_available").alias("mean_lots_available"),
        F.col("_b.samples").alias("samples"),
    )


def weekday_weekend_gap(facts: DataFrame) -> DataFrame:
    occ = F.col("occupancy")
    agg = (
        facts.where(occ.isNotNull())
        .groupBy(*SERIES)
        .agg(
            F.avg(F.when(F.col("weekday") < 5, occ)).alias("weekday_mean"),
            F.avg(F.when(F.col("weekday") >= 5, occ)).alias("weekend_mean"),
            F.count(F.lit(1)).alias("readings"),
        )
    )
    return agg.select(
        *SERIES,
        "weekday_mean",
        "weekend_mean",
        (F.col("weekend_mean") - F.col("weekday_mean")).alias("gap"),
        "readings",
    )


def week_over_week_change(facts: DataFrame) -> DataFrame:
    """Per series and local week (starting Monday): readings, mean occupancy and
    the change from the week exactly seven days earlier."""
    weekly = (
        facts.withColumn("week_start", F.date_sub(F.col("local_date"), F.col("weekday")))
        .groupBy(*SERIES, "week_start")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("occupancy").alias("mean_occupancy"))
    )
    previous = weekly.select(
        *SERIES,
        F.date_add(F.col("week_start"), 7).alias("week_start"),
        F.col("mean_occupancy").alias("previous_mean"),
    )
    out = weekly.join(previous, [*SERIES, "week_start"], "left")
    return out.select(
        *SERIES,
        "week_start",
        "readings",
        "mean_occupancy",
        "previous_mean",
        (F.col("mean_occupancy") - F.col("previous_mean")).alias("change"),
    )


def _named_area(facts_with_area: DataFrame) -> DataFrame:
    return facts_with_area.where(F.col("area").isNotNull() & (F.col("area") != ""))


def area_rank_occupancy(facts_with_area: DataFrame) -> DataFrame:
    """Car parks of each named area ranked by mean occupancy, most occupied first."""
    per = (
        _named_area(facts_with_area)
        .where(F.col("occupancy").isNotNull())
        .groupBy("area", "carpark_id")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("occupancy").alias("mean_occupancy"))
    )
    w = Window.partitionBy("area").orderBy(F.desc(F.round("mean_occupancy", 9)), F.asc("carpark_id"))
    return per.select("area", "carpark_id", F.row_number().over(w).alias("rank"), "readings", "mean_occupancy")


def daily_carpark_summary(facts: DataFrame) -> DataFrame:
    full = F.col("is_full")
    return facts.groupBy(*SERIES, "local_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("lots_available").alias("min_lots_available"),
        F.max("lots_available").alias("max_lots_available"),
        F.avg("lots_available").alias("mean_lots_available"),
        F.avg("occupancy").alias("mean_occupancy"),
        F.count_if(full).alias("full_readings"),
        F.min(F.when(full, F.col("snapshot_timestamp"))).alias("first_full"),
    )


def area_hourly_availability(facts_with_area: DataFrame) -> DataFrame:
    """Per named area, local date and hour: distinct car parks, readings, mean
    free lots and mean occupancy. Distinct car parks come from a first
    aggregation per car park, so no distinct-aggregate expansion is needed."""
    occ = F.col("occupancy")
    per_carpark = (
        _named_area(facts_with_area)
        .withColumn("local_hour", (F.col("bucket_minute") / F.lit(60)).cast("int"))
        .groupBy("area", "local_date", "local_hour", "carpark_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("lots_available").alias("lots"),
            F.sum(occ).alias("occ"),
            F.count(occ).alias("n_occ"),
        )
    )
    agg = per_carpark.groupBy("area", "local_date", "local_hour").agg(
        F.count(F.lit(1)).alias("carparks"),
        F.sum("n").alias("readings"),
        (F.sum("lots") / F.sum("n")).alias("mean_lots_available"),
        (F.sum("occ") / F.sum("n_occ")).alias("mean_occupancy"),
    )
    return agg


def occupancy_rollup(facts_with_agency: DataFrame) -> DataFrame:
    """Occupancy and full share at the four levels of a rollup of agency, lot
    type and weekday (3 = finest, 0 = overall)."""
    agg = facts_with_agency.rollup("agency", "lot_type", "weekday").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("readings"),
        F.avg("occupancy").alias("mean_occupancy"),
        F.avg(F.col("is_full").cast("double")).alias("full_share"),
    )
    level = (
        F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    )
    return agg.select(
        level.cast("int").alias("grouping_level"),
        "agency",
        "lot_type",
        "weekday",
        "readings",
        "mean_occupancy",
        "full_share",
    )


def chronically_full(facts: DataFrame, min_share: float = 0.8, min_days: int = 3) -> DataFrame:
    """Series and cells full in at least `min_share` of samples on at least
    `min_days` local dates. Two-level aggregation: per date, then per cell."""
    from fractions import Fraction

    share = Fraction(str(min_share)).limit_denominator(10**6)
    per_date = (
        facts.where(F.col("is_full").isNotNull())
        .groupBy(*SERIES, *CELL, "local_date")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_full")).alias("f"))
    )
    per_cell = per_date.groupBy(*SERIES, *CELL).agg(
        F.sum("n").alias("samples"), F.sum("f").alias("full_samples"), F.count(F.lit(1)).alias("days")
    )
    keep = (F.lit(share.denominator) * F.col("full_samples") >= F.lit(share.numerator) * F.col("samples")) & (
        F.col("days") >= min_days
    )
    return per_cell.where(keep).select(
        *SERIES,
        *CELL,
        "samples",
        "full_samples",
        "days",
        (F.col("full_samples") / F.col("samples")).alias("full_share"),
    )


def _top_k(df: DataFrame, metric: str, ascending: bool, k: int, label: str) -> DataFrame:
    rounded = F.round(F.col(metric), 9)
    order = [rounded.asc() if ascending else rounded.desc(), F.asc("carpark_id"), F.asc("lot_type")]
    top = df.where(F.col(metric).isNotNull()).orderBy(*order).limit(k)
    # k rows at most: a global window over them is a single tiny task.
    w = Window.orderBy(*order)
    return top.select(F.lit(label).alias("ranking"), F.row_number().over(w).alias("rank"), *df.columns)


def volatility_ranking(facts: DataFrame, min_samples: int = 2, k: int = 10) -> DataFrame:
    """The k series with the largest occupancy variance ('volatile') and the k
    with the smallest mean within-cell variance ('predictable')."""
    occ = F.col("occupancy")
    series = (
        facts.groupBy(*SERIES)
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.var_samp("lots_available").alias("var_lots_available"),
            F.when(F.count(occ) >= 2, F.var_samp(occ)).alias("var_occupancy"),
        )
        .where(F.col("samples") >= min_samples)
    )
    cells = (
        facts.where(occ.isNotNull())
        .groupBy(*SERIES, *CELL)
        .agg(F.count(F.lit(1)).alias("n"), F.var_samp(occ).alias("v"))
        .where(F.col("n") >= 2)
        .groupBy(*SERIES)
        .agg(F.avg("v").alias("within_cell_var"))
    )
    # One row per series, read by both rankings.
    metrics = materialize(series.join(cells, SERIES, "left").select(*SERIES, "samples", "var_lots_available", "var_occupancy", "within_cell_var"))
    volatile = _top_k(metrics, "var_occupancy", False, k, "volatile")
    predictable = _top_k(metrics, "within_cell_var", True, k, "predictable")
    cols = ["ranking", "rank", *SERIES, "samples", "var_lots_available", "var_occupancy", "within_cell_var"]
    return volatile.select(*cols).unionByName(predictable.select(*cols))


def validate_silver(silver: DataFrame) -> DataFrame:
    """Violations of the silver schema rules, one row per rule, all rules present."""
    lot_types = ["C", "H", "S", "Y", "unknown"]
    agencies = ["HDB", "LTA", "URA"]
    rules = [
        ("carpark_id_not_null", F.col("carpark_id").isNull()),
        ("snapshot_timestamp_not_null", F.col("snapshot_timestamp").isNull()),
        ("lot_type_not_null", F.col("lot_type").isNull()),
        ("lots_available_not_null", F.col("lots_available").isNull()),
        ("agency_not_null", F.col("agency").isNull()),
        ("ingestion_timestamp_not_null", F.col("ingestion_timestamp").isNull()),
        ("source_filepath_not_null", F.col("source_filepath").isNull()),
        ("lots_available_non_negative", F.col("lots_available") < 0),
        ("total_lots_non_negative", F.col("total_lots") < 0),
        ("lot_type_allowed", F.col("lot_type").isNotNull() & ~F.col("lot_type").isin(lot_types)),
        ("agency_allowed", F.col("agency").isNotNull() & ~F.col("agency").isin(agencies)),
    ]
    counts = silver.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations")) for name, _ in rules])).alias("r")
    )
    return stacked.select(
        F.col("r.rule").alias("rule"),
        F.col("r.violations").cast("long").alias("violations"),
        (F.col("r.violations") == 0).alias("passed"),
    )


class SilverInvalid(ValueError):
    """Raised by a strict check; `violations` holds the rows that break each broken rule."""

    def __init__(self, violations: dict[str, int]):
        self.violations = violations
        super().__init__(f"silver rows break {len(violations)} rule(s): {violations}")


def require_valid_silver(silver: DataFrame) -> None:
    """Raise SilverInvalid if any row breaks a rule of `validate_silver`."""
    broken = {r.rule: r.violations for r in validate_silver(silver).filter("not passed").collect()}
    if broken:
        raise SilverInvalid(broken)


def slot_carpark_coverage(silver: DataFrame) -> DataFrame:
    """Per car park, the share of all distinct slots in which it reported."""
    per = (
        silver.groupBy("carpark_id", "snapshot_timestamp")
        .count()
        .groupBy("carpark_id")
        .agg(
            F.count(F.lit(1)).alias("slots_seen"),
            F.min("snapshot_timestamp").alias("first_seen"),
            F.max("snapshot_timestamp").alias("last_seen"),
        )
    )
    # One number for the whole table; a single-value aggregate read on the driver.
    slots_total = silver.select(F.count_distinct("snapshot_timestamp")).first()[0]
    return per.select(
        "carpark_id",
        "slots_seen",
        F.lit(slots_total).cast("long").alias("slots_total"),
        (F.col("slots_seen") / F.lit(slots_total)).alias("coverage"),
        "first_seen",
        "last_seen",
    )


def carpark_attribute_history(silver: DataFrame) -> DataFrame:
    keys = ["carpark_id", "agency", "area", "development", "location_latitude", "location_longitude"]
    return silver.groupBy(*keys).agg(
        F.min("snapshot_timestamp").alias("first_seen"),
        F.max("snapshot_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("row_count"),
    )


def approx_carparks_per_day(silver: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Readings and approximate distinct car parks (HyperLogLog++) per local
    date and agency."""
    from parkwise.functions.timecells import local_date

    return (
        silver.withColumn("local_date", local_date(F.col("snapshot_timestamp")))
        .groupBy("local_date", "agency")
        .agg(F.count(F.lit(1)).alias("readings"), F.approx_count_distinct("carpark_id", rsd).alias("carparks"))
    )


def approx_area_occupancy_quantiles(facts_with_area: DataFrame, accuracy: int = 10000) -> DataFrame:
    occ = F.col("occupancy")
    agg = (
        _named_area(facts_with_area)
        .where(occ.isNotNull())
        .withColumn("local_hour", (F.col("bucket_minute") / F.lit(60)).cast("int"))
        .groupBy("area", "local_hour")
        .agg(F.count(F.lit(1)).alias("readings"), F.percentile_approx(occ, [0.5, 0.9], accuracy).alias("_q"))
    )
    return agg.select(
        "area",
        "local_hour",
        "readings",
        F.col("_q")[0].cast("double").alias("median_occupancy"),
        F.col("_q")[1].cast("double").alias("p90_occupancy"),
    )
