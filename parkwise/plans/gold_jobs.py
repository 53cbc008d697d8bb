"""Planning questions as runnable jobs over a lake folder.

Each `run_*` function takes a session and the folder holding the lake's tables
and returns the answer as a DataFrame. Facts are derived from the whole silver
history on every call. To answer several questions, store the facts once, as
`planning_tables` does, or keep them up to date with `facts_table`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwise.functions import timecells as tc
from parkwise.functions.materialize import materialize
from parkwise.operators import facts as fx
from parkwise.operators import availability, learning, nearby, profiles, runs
from parkwise.operators.allocation import allocate_trips
from parkwise.operators.attributes import latest_attributes
from parkwise.plans.facts_table import read_facts, refresh_facts_table, update_facts_table
from parkwise.plans.silver_daily import build_range, default_ingestion, read_days
from parkwise.plans.silver_jobs import folder_days
from parkwise.session import scratch_dir
from parkwise.sources.tables import SILVER_COLUMNS, read_bronze_objects, read_destinations, read_silver


def _facts(spark: SparkSession, lake: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return fx.occupancy_facts(read_silver(spark, lake), extra=extra)


def _facts_of(spark: SparkSession, lake: str, lot_type: str = "C") -> DataFrame:
    """Facts of one lot type at named car parks. Others are left out first: a capacity comes from its own series only."""
    return fx.occupancy_facts(read_silver(spark, lake).dropna(subset=["carpark_id"]).where(F.col("lot_type") == lot_type))


def run_observation_dedup(spark: SparkSession, lake: str) -> DataFrame:
    return fx.observation_dedup(read_silver(spark, lake)).select(
        *fx.KEY,
        "lots_available",
        "total_lots",
        "location_latitude",
        "location_longitude",
        "area",
        "development",
        "agency",
        "ingestion_timestamp",
        "source_filepath",
        "duplicates",
    )


def run_derive_capacity(spark: SparkSession, lake: str) -> DataFrame:
    obs = fx.observation_dedup(read_silver(spark, lake), ["lots_available", "total_lots"], day=fx.DAY)
    return fx.derive_capacity(obs).select(*fx.KEY, "lots_available", "total_lots", "capacity", "capacity_source")


def run_occupancy_facts(spark: SparkSession, lake: str) -> DataFrame:
    return fx.facts_select(_facts(spark, lake))


def run_gold_facts_refresh(spark: SparkSession, lake: str) -> DataFrame:
    out = scratch_dir(spark, "gold_facts")
    report = refresh_facts_table(_facts(spark, lake, ("ingestion_timestamp",)), f"{out}/facts")
    spark.createDataFrame([(report["duplicates_removed"],)], "duplicates_removed long").write.parquet(f"{out}/report")
    return read_facts(spark, f"{out}/facts").select(*fx.FACT_COLUMNS, "duplicates")


def run_gold_daily_update(spark: SparkSession, lake: str) -> DataFrame:
    """Store the facts of the silver history, build all days of the stored snapshots, and merge them."""
    history, bronze, out = read_silver(spark, lake), read_bronze_objects(spark, lake), scratch_dir(spark, "gold_update")
    refresh_facts_table(_facts(spark, lake, ("ingestion_timestamp",)), f"{out}/facts")
    days = folder_days(spark, lake)
    last = history.agg(F.max("ingestion_timestamp")).first()[0]
    if days:
        run_time = default_ingestion(days[-1])
        if last is not None:
            run_time = max(run_time, last.astimezone(dt.timezone.utc) + dt.timedelta(hours=1))
        build_range(bronze, days[0], days[-1], run_time, f"{out}/silver")
    new = read_days(spark, f"{out}/silver").select(*SILVER_COLUMNS)
    return update_facts_table(read_facts(spark, f"{out}/facts"), new, f"{out}/facts")


def run_weekly_profile(spark: SparkSession, lake: str) -> DataFrame:
    return profiles.weekly_profile(_facts(spark, lake))


def run_approx_weekly_profile(spark: SparkSession, lake: str) -> DataFrame:
    return profiles.approx_weekly_profile(_facts(spark, lake))


def run_peak_cell(spark: SparkSession, lake: str) -> DataFrame:
    return profiles.peak_cell(profiles.weekly_profile(_facts(spark, lake)))


def run_best_arrival_time(spark: SparkSession, lake: str) -> DataFrame:
    return profiles.best_arrival_time(profiles.weekly_profile(_facts(spark, lake)))


def run_weekday_weekend_gap(spark: SparkSession, lake: str) -> DataFrame:
    return profiles.weekday_weekend_gap(_facts(spark, lake))


def run_week_over_week_change(spark: SparkSession, lake: str) -> DataFrame:
    return profiles.week_over_week_change(_facts(spark, lake))


def run_area_rank_occupancy(spark: SparkSession, lake: str) -> DataFrame:
    return profiles.area_rank_occupancy(_facts(spark, lake, ("area",)))


def run_daily_carpark_summary(spark: SparkSession, lake: str) -> DataFrame:
    return profiles.daily_carpark_summary(_facts(spark, lake))


def run_area_hourly_availability(spark: SparkSession, lake: str) -> DataFrame:
    return profiles.area_hourly_availability(_facts(spark, lake, ("area",)))


def run_occupancy_rollup(spark: SparkSession, lake: str) -> DataFrame:
    return profiles.occupancy_rollup(_facts(spark, lake, ("agency",)))


def run_chronically_full(spark: SparkSession, lake: str) -> DataFrame:
    return profiles.chronically_full(_facts(spark, lake))


def run_volatility_ranking(spark: SparkSession, lake: str) -> DataFrame:
    return profiles.volatility_ranking(_facts(spark, lake))


def run_validate_silver(spark: SparkSession, lake: str, strict: bool = False) -> DataFrame:
    """Rows that break each rule of the silver table; a strict run fails if there are any."""
    silver = read_silver(spark, lake)
    if strict:
        profiles.require_valid_silver(silver)
    return profiles.validate_silver(silver)


def run_slot_carpark_coverage(spark: SparkSession, lake: str) -> DataFrame:
    return profiles.slot_carpark_coverage(read_silver(spark, lake))


def run_carpark_attribute_history(spark: SparkSession, lake: str) -> DataFrame:
    return profiles.carpark_attribute_history(read_silver(spark, lake))


def run_approx_carparks_per_day(spark: SparkSession, lake: str) -> DataFrame:
    return profiles.approx_carparks_per_day(read_silver(spark, lake))


def run_approx_area_occupancy_quantiles(spark: SparkSession, lake: str) -> DataFrame:
    return profiles.approx_area_occupancy_quantiles(_facts(spark, lake, ("area",)))


def run_carpark_latest_attributes(spark: SparkSession, lake: str) -> DataFrame:
    silver = read_silver(spark, lake)
    sites = latest_attributes(silver).join(nearby.carpark_locations(silver), "carpark_id", "left")
    return sites.select("carpark_id", "last_seen", "agency", "area", "development", "zones", "latitude", "longitude", "lot_types")


def run_full_episodes(spark: SparkSession, lake: str) -> DataFrame:
    return runs.full_episodes(_facts(spark, lake))


def run_frozen_series(spark: SparkSession, lake: str) -> DataFrame:
    obs = fx.observation_dedup(read_silver(spark, lake), ["lots_available"])
    return runs.frozen_series(obs)


def run_capacity_changes(spark: SparkSession, lake: str) -> DataFrame:
    obs = fx.observation_dedup(read_silver(spark, lake), ["lots_available", "total_lots"])
    return runs.capacity_changes(obs)


def run_fill_rate_profile(spark: SparkSession, lake: str) -> DataFrame:
    return runs.fill_rate_profile(_facts(spark, lake))


def run_time_to_full(spark: SparkSession, lake: str, as_of: str | None = None) -> DataFrame:
    silver = read_silver(spark, lake)
    if as_of is None:
        # The newest slot of the history: a single-value aggregate.
        as_of_value = silver.agg(F.max("snapshot_timestamp")).first()[0]
        as_of_col = F.lit(as_of_value).cast("timestamp")
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    facts = fx.occupancy_facts(silver, as_of=as_of_col)
    return runs.time_to_full(facts, as_of_col)


def _locations(spark: SparkSession, lake: str) -> DataFrame:
    """Site locations, one row per car park, checkpointed because the grid
    width and the radius join both read them."""
    return materialize(nearby.carpark_locations(read_silver(spark, lake)))


def _locations_and_targets(spark: SparkSession, lake: str) -> tuple[DataFrame, DataFrame]:
    return _locations(spark, lake), read_destinations(spark, lake)


def _free_lots_in_cells(spark: SparkSession, lake: str, lot_type: str = "C") -> DataFrame:
    """Readings of one lot type with their time-of-week cell, for questions that need no capacity."""
    obs = fx.observation_dedup(read_silver(spark, lake).where(F.col("lot_type") == lot_type), ["lots_available"], day=fx.DAY)
    return obs.withColumns({"weekday": tc.local_weekday("snapshot_timestamp"), "bucket_minute": tc.local_bucket_minute("snapshot_timestamp")})


def run_best_carparks_nearby(spark: SparkSession, lake: str) -> DataFrame:
    locs, targets = _locations_and_targets(spark, lake)
    return nearby.best_carparks_nearby(_free_lots_in_cells(spark, lake), locs, targets)


def run_trip_allocation(spark: SparkSession, lake: str) -> DataFrame:
    """A car park for each planned trip, none with more trips than it usually has room for."""
    locs, targets = _locations_and_targets(spark, lake)
    return allocate_trips(nearby.usual_space_nearby(_free_lots_in_cells(spark, lake), locs, targets), targets)


def run_nearby_now(spark: SparkSession, lake: str) -> DataFrame:
    locs, targets = _locations_and_targets(spark, lake)
    return nearby.nearby_now(_facts_of(spark, lake), locs, targets)


def run_same_slot_last_week(spark: SparkSession, lake: str) -> DataFrame:
    locs, targets = _locations_and_targets(spark, lake)
    return nearby.same_slot_last_week(_facts_of(spark, lake), locs, targets)


def run_carpark_neighbours(spark: SparkSession, lake: str) -> DataFrame:
    return nearby.carpark_neighbours(_locations(spark, lake))


def run_time_to_full_backtest(spark: SparkSession, lake: str) -> DataFrame:
    return runs.time_to_full_backtest(_facts(spark, lake))


def _forecast(spark: SparkSession, lake: str) -> tuple[DataFrame, DataFrame]:
    # Readings without a series have no forecast. Left out here, they don't keep the facts from sharing one shuffle.
    return learning.availability_forecast(fx.occupancy_facts(read_silver(spark, lake).dropna(subset=fx.SERIES)))


def run_availability_forecast(spark: SparkSession, lake: str) -> DataFrame:
    predictions, _ = _forecast(spark, lake)
    return predictions.select(*fx.SERIES, "snapshot_timestamp", "actual_lots_available", "predicted_lots_available")


def run_availability_forecast_report(spark: SparkSession, lake: str) -> DataFrame:
    """Mean absolute error of the forecast and of the same-time-last-week baseline."""
    _, report = _forecast(spark, lake)
    return report


def run_full_risk_classifier(spark: SparkSession, lake: str, radius_m: float = 1000, lot_type: str = "C") -> DataFrame:
    """Per destination with an arrival: car parks within the radius ranked by
    the learned chance of finding them full in the arrival's cell."""
    facts = _facts(spark, lake)
    model = learning.full_risk_model(facts.where(F.col("lot_type") == lot_type))
    locs, targets = _locations_and_targets(spark, lake)
    t = targets.where(F.col("arrival").isNotNull()).select(
        "target_id", "latitude", "longitude", "arrival",
        tc.local_weekday(F.col("arrival")).alias("weekday"), tc.local_bucket_minute(F.col("arrival")).alias("bucket_minute"),
    )
    cand = nearby.within_radius(t, locs, radius_m).withColumn("lot_type", F.lit(lot_type))
    scored = learning.score_full_risk(model, cand).where(F.col("p_full").isNotNull())
    from pyspark.sql import Window

    w = Window.partitionBy("target_id").orderBy("p_full", "distance_m", "carpark_id")
    return scored.select(
        "target_id", "arrival", "carpark_id", "distance_m", "p_full", F.row_number().over(w).alias("rank")
    )


def run_profile_clusters(spark: SparkSession, lake: str, k: int = 8) -> DataFrame:
    vectors = learning.week_vectors(profiles.weekly_profile(_facts(spark, lake)))
    return learning.profile_clusters(vectors, k)


def run_similar_carparks(spark: SparkSession, lake: str, k: int = 5, min_shared: int = 84) -> DataFrame:
    vectors = learning.week_vectors(profiles.weekly_profile(_facts(spark, lake)), require_full=False)
    return learning.similar_carparks(vectors.where(F.col("n_cells") >= min_shared), k, min_shared)


def run_observation_upsert(spark: SparkSession, lake: str) -> DataFrame:
    """Merge every ingestion batch of the silver history into a keyed table."""
    from parkwise.plans import observation_store

    table = scratch_dir(spark, "observations")
    observation_store.merge_silver_batches(spark, read_silver(spark, lake), table)
    return observation_store.read_table(spark, table)


def run_area_free_lots(spark: SparkSession, lake: str) -> DataFrame:
    silver = read_silver(spark, lake)
    return availability.area_free_lots(fx.observation_dedup(silver, ["lots_available"]), latest_attributes(silver))


def run_unusual_days(spark: SparkSession, lake: str) -> DataFrame:
    return availability.unusual_days(_facts(spark, lake))


def run_full_alternatives(spark: SparkSession, lake: str) -> DataFrame:
    """Alternatives to the car parks that are often full. Only what tells when a car park was full is stored on the way."""
    facts = materialize(_facts_of(spark, lake).select(*fx.KEY, *profiles.CELL, "local_date", "is_full"))
    return availability.full_alternatives(facts, profiles.chronically_full(facts), nearby.carpark_neighbours(_locations(spark, lake)))
