"""Free space over areas and moments: what an area holds at each slot, where to go
instead of a full car park, and which days are unlike a typical week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkwise.functions import timecells as tc
from parkwise.operators.facts import SERIES
from parkwise.operators.profiles import CELL

TS = "snapshot_timestamp"
SLOT_US = tc.SLOT_MINUTES * tc.US_PER_MINUTE


def slots_of_readings(obs: DataFrame, max_age_min: int) -> DataFrame:
    """The slots at which each reading is its series' latest, while not older than `max_age_min`.

    A reading holds until the next one. To know that, a window over one series and day
    suffices if readings shortly after midnight are looked at on the day before as well.
    """
    age, time = max_age_min * tc.US_PER_MINUTE, F.unix_micros(TS)
    day, first_day = F.floor(time / tc.US_PER_DAY), F.floor((time - age) / tc.US_PER_DAY)
    seen = obs.select(*SERIES, "lots_available", time.alias("time"), day.alias("own_day"), F.explode(F.sequence(first_day, day)).alias("day"))
    following = F.lead("time").over(Window.partitionBy(*SERIES, "day").orderBy("time"))
    held = seen.withColumn("until", F.least(F.col("time") + age, following - 1)).filter("day = own_day")
    first, last = F.ceil(F.col("time") / SLOT_US), F.floor(F.col("until") / SLOT_US)
    slots = F.when(first <= last, F.sequence(first, last))  # a few at most
    return held.select(*SERIES, "lots_available", "time", F.explode(slots).alias("slot")).withColumn("slot", F.col("slot") * SLOT_US)


def area_free_lots(obs: DataFrame, areas: DataFrame, max_age_min: int = 30) -> DataFrame:
    """Free lots of each named area and lot type at every 10-minute slot.

    `areas` has the area of each carpark_id. A series counts with its latest reading,
    if that is at most `max_age_min` old; `bridged` says how many do so with an older
    one than the slot. Slots end with the last reading of all.
    """
    named = areas.filter("area is not null and area != ''").select("carpark_id", "area")
    end = F.unix_micros(F.lit(obs.agg(F.max(TS)).first()[0]).cast("timestamp"))
    counted = slots_of_readings(obs, max_age_min).filter(F.col("slot") <= end).join(named, "carpark_id")
    return counted.groupBy("area", "lot_type", F.timestamp_micros("slot").alias("slot")).agg(
        F.sum("lots_available").alias("free_lots"), F.count(F.lit(1)).alias("carparks"), F.count_if(F.col("time") < F.col("slot")).alias("bridged")
    )


def unusual_days(facts: DataFrame) -> DataFrame:
    """Each date of a series beside what its cells usually hold, most unusual first.

    What a reading is compared with is the mean of its cell on all other dates: the
    cell's total less the date's own part. Cells seen on one date only are left out.
    """
    dates = facts.filter("occupancy is not null").groupBy(*SERIES, *CELL, "local_date").agg(F.count(F.lit(1)).alias("n"), F.sum("occupancy").alias("held"))
    cell = Window.partitionBy(*SERIES, *CELL)  # one row for each date
    others = dates.withColumns({"other_n": F.sum("n").over(cell) - F.col("n"), "other_held": F.sum("held").over(cell) - F.col("held")}).filter("other_n > 0")
    expected = F.sum(F.col("n") * F.col("other_held") / F.col("other_n")) / F.sum("n")
    days = others.groupBy(*SERIES, "local_date").agg(F.sum("n").alias("readings"), (F.sum("held") / F.sum("n")).alias("mean_occupancy"), expected.alias("expected_occupancy"))
    order = Window.partitionBy(*SERIES).orderBy(F.desc(F.round(F.abs(F.col("mean_occupancy") - F.col("expected_occupancy")), 6)), "local_date")
    return days.withColumn("rank", F.row_number().over(order))


def full_alternatives(facts: DataFrame, chronic: DataFrame, neighbours: DataFrame, lot_type: str = "C") -> DataFrame:
    """For each car park and cell to avoid, the car parks nearby that had space when it was full.

    `chronic` are the cells to avoid, `neighbours` pairs (carpark_a, carpark_b,
    distance_m), each once. Readings are gathered per car park, date and cell, where
    they are few, so places and moments are matched without one row for every moment.
    """
    hour = [*CELL, "local_date"]
    moments = facts.filter((F.col("lot_type") == lot_type) & F.col("is_full").isNotNull()).groupBy("carpark_id", *hour).agg(
        F.collect_list(F.when(F.col("is_full"), F.col(TS))).alias("full"), F.collect_list(F.when(~F.col("is_full"), F.col(TS))).alias("free")
    )
    avoided = chronic.filter(F.col("lot_type") == lot_type).select("carpark_id", *CELL)
    full = moments.join(avoided, ["carpark_id", *CELL]).select("carpark_id", *hour, "full").filter(F.size("full") > 0)
    cells = full.groupBy("carpark_id", *CELL).agg(F.sum(F.size("full")).alias("full_moments"))
    back = neighbours.select(F.col("carpark_b").alias("carpark_id"), F.col("carpark_a").alias("alternative_id"), "distance_m")
    near = neighbours.select(F.col("carpark_a").alias("carpark_id"), F.col("carpark_b").alias("alternative_id"), "distance_m").unionByName(back)
    free = moments.filter(F.size("free") > 0).select(F.col("carpark_id").alias("alternative_id"), *hour, "free")
    both = F.size(F.array_intersect("full", "free"))
    found = (
        full.join(near, "carpark_id").join(free, ["alternative_id", *hour]).groupBy("carpark_id", *CELL, "alternative_id", "distance_m").agg(F.sum(both).alias("free_moments")).filter("free_moments > 0")
    )
    order = Window.partitionBy("carpark_id", *CELL).orderBy(F.desc("free_moments"), "distance_m", "alternative_id")
    ranked = found.withColumn("rank", F.row_number().over(order))
    return cells.join(ranked, ["carpark_id", *CELL], "left").select(
        "carpark_id",
        *CELL,
        "alternative_id",
        "distance_m",
        "full_moments",
        F.coalesce("free_moments", F.lit(0)).cast("long").alias("free_moments"),
        (F.coalesce("free_moments", F.lit(0)) / F.col("full_moments")).alias("free_share"),
        "rank",
    )
