"""Additive punctuality counts per day, airline, route and leg."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.flights import LEGS
from offblock.functions.metrics import minutes_to_micros
from offblock.functions.times import MICROS_PER_MINUTE, day_of

ROLLUP_KEY = ["day", "airline_iata", "route", "leg"]

_COUNT_COLUMNS = ["flights", "eligible", "on_time", "delay_count"]


def build_daily_rollup(base: DataFrame) -> DataFrame:
    """Aggregate flights into daily counts, assigning each leg to the day of its own event time."""
    leg_structs = [
        F.struct(
            day_of(leg.event).alias("day"),
            F.lit(leg.name).alias("leg"),
            F.lit(1).alias("flights"),
            leg.completed().cast("int").alias("eligible"),
            F.when(leg.on_time(), 1).otherwise(0).alias("on_time"),
            leg.timed().cast("int").alias("delay_count"),
            F.col(leg.delay).alias("delay_sum_min"),
            F.col(leg.delay).alias("max_delay_min"),
        )
        for leg in LEGS
    ]
    return merge_rollups(
        base.select("airline_iata", "route", F.inline(F.array(*leg_structs))).dropna(
            subset="day"
        )
    )


def merge_rollups(rollups: DataFrame) -> DataFrame:
    """Re-aggregate rollup rows by key. The result equals a single rollup of all the underlying flights."""
    return rollups.groupBy(*ROLLUP_KEY).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        (F.sum(minutes_to_micros(F.col("delay_sum_min"))) / MICROS_PER_MINUTE).alias(
            "delay_sum_min"
        ),
        F.max("max_delay_min").alias("max_delay_min"),
    )
