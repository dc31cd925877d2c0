"""Delay analytics: distributions, schedule padding, streaks, disruptions, trends and route adjustment."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.flights import ARRIVAL, DEPARTURE
from offblock.functions.metrics import (
    mean_delay,
    merge_leg_stats,
    on_time_pct,
    mean_minutes_from_total,
    percent,
    round_metric,
    leg_stat,
    aggregate_leg_stats,
    minutes_to_micros,
)
from offblock.functions.times import day_of, hour_start, minutes_between
from offblock.operators.base import derive_columns, explode_legs
from offblock.operators.skew import running_total, aggregate_consecutive_runs
from offblock.operators.windows import explode_windows
from offblock.session import materialize

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_HOUR = timedelta(hours=1)
_ITERATIONS_PER_PLAN = 5


def delay_distribution(base: DataFrame, as_of: datetime) -> DataFrame:
    """Compute exact, interpolated delay percentiles per window, airline and leg.

    Spark's exact ``percentile`` buffers all of a group's values in one task. To avoid that, count each distinct
    delay and use the cumulative counts to find the values at the target ranks.
    """
    keys = ["window_type", "airline_iata", "leg"]
    delay = F.col("delay_min")
    legs = explode_windows(
        explode_legs(base).filter(delay.isNotNull()), as_of, F.col("event_at")
    )
    counts = legs.groupBy(*keys, "delay_min").count()
    cumulative_counts = running_total(
        counts, keys, ["delay_min"], F.floor(delay / 5), F.col("count")
    )

    def percentile(fraction: float) -> Column:
        rank = fraction * (F.col("group_total") - 1)
        lower = F.min(F.when(F.col("running_total") > F.floor(rank), delay))
        upper = F.min(F.when(F.col("running_total") > F.ceil(rank), delay))
        return lower + (upper - lower) * (rank - F.floor(rank))

    return (
        cumulative_counts.groupBy(*keys, "group_total")
        .agg(
            F.min(delay).alias("min_delay_min"),
            *[
                percentile(fraction).alias(name)
                for name, fraction in PERCENTILES.items()
            ],
            F.max(delay).alias("max_delay_min"),
        )
        .withColumnRenamed("group_total", "flights")
    )


def block_time_padding(base: DataFrame, min_flights: int = 3) -> DataFrame:
    """Return scheduled vs. actual block time per airline and route, and the on-time arrival rate of late departures."""
    valid_flights = base.filter(
        F.col("route").isNotNull()
        & DEPARTURE.timed()
        & ARRIVAL.timed()
        & (F.col(ARRIVAL.actual) > F.col(DEPARTURE.actual))
    )
    totals = valid_flights.groupBy("airline_iata", "route").agg(
        F.count("*").alias("flights"),
        F.sum(
            minutes_to_micros(minutes_between(DEPARTURE.scheduled, ARRIVAL.scheduled))
        ).alias("planned"),
        F.sum(
            minutes_to_micros(minutes_between(DEPARTURE.actual, ARRIVAL.actual))
        ).alias("flown"),
        F.count_if(DEPARTURE.late()).alias("late_departures"),
        F.count_if(DEPARTURE.late() & ~ARRIVAL.late()).alias("recovered"),
    )

    def mean(total: Column) -> Column:
        return round_metric(mean_minutes_from_total(total, F.col("flights")))

    return totals.filter(F.col("flights") >= min_flights).select(
        "airline_iata",
        "route",
        "flights",
        mean(F.col("planned")).alias("avg_scheduled_min"),
        mean(F.col("flown")).alias("avg_actual_min"),
        mean(F.col("planned") - F.col("flown")).alias("avg_padding_min"),
        "late_departures",
        round_metric(percent(F.col("recovered"), F.col("late_departures"))).alias(
            "recovered_pct"
        ),
    )


def late_streaks(base: DataFrame, min_flights: int = 3) -> DataFrame:
    """Find consecutive late arrivals per flight code. Flights that did not arrive neither extend nor break a streak."""
    arrivals = base.filter(ARRIVAL.timed() & ARRIVAL.completed()).withColumn(
        "late", ARRIVAL.late()
    )
    streaks = aggregate_consecutive_runs(
        arrivals,
        ["flight_iata"],
        ["scheduled_departure", "id"],
        hour_start("scheduled_departure"),
        "late",
        flights=F.lit(1),
        delay_micros=minutes_to_micros(F.col(ARRIVAL.delay)),
    )
    return streaks.filter(F.col("late") & (F.col("flights") >= min_flights)).select(
        "flight_iata",
        F.col("first_at").alias("first_departure"),
        F.col("last_at").alias("last_departure"),
        "flights",
        round_metric(
            mean_minutes_from_total(F.col("delay_micros"), F.col("flights"))
        ).alias("avg_delay_min"),
        F.col("next_at").isNull().alias("ongoing"),
    )


def find_disruption_episodes(
    flights: DataFrame, threshold_pct: float = 70, min_flights: int = 3
) -> DataFrame:
    """Find consecutive hours with an on-time departure rate below ``threshold_pct`` at any airport, not just the hub."""
    disrupted_hours = (
        derive_columns(flights)
        .filter(F.col("dep_iata").isNotNull() & DEPARTURE.completed())
        .groupBy("dep_iata", hour_start("scheduled_departure").alias("hour"))
        .agg(*aggregate_leg_stats(DEPARTURE))
        .filter(
            (leg_stat(DEPARTURE, "completed") >= min_flights)
            & (on_time_pct(DEPARTURE) < threshold_pct)
        )
    )
    # Gaps and islands: hour minus row number is constant across consecutive hours.
    # The window runs over hourly aggregates, not individual flights.
    row_num = F.row_number().over(Window.partitionBy("dep_iata").orderBy("hour"))
    return (
        disrupted_hours.withColumn("episode", F.col("hour") - F.lit(_HOUR) * row_num)
        .groupBy("dep_iata", "episode")
        .agg(
            F.min("hour").alias("episode_start"),
            F.count("*").alias("hours"),
            *merge_leg_stats(DEPARTURE),
        )
        .select(
            "dep_iata",
            "episode_start",
            (F.col("episode_start") + F.lit(_HOUR) * F.col("hours")).alias(
                "episode_end"
            ),
            "hours",
            leg_stat(DEPARTURE, "completed").alias("flights"),
            round_metric(on_time_pct(DEPARTURE)).alias("otd_pct"),
            round_metric(mean_delay(DEPARTURE)).alias("avg_delay_min"),
        )
    )


def rolling_ota(base: DataFrame) -> DataFrame:
    """Compute daily and rolling seven-day on-time arrival rates per airline, filling date gaps between its arrivals."""
    daily_stats = (
        base.filter(ARRIVAL.completed())
        .groupBy("airline_iata", day_of(ARRIVAL.actual).alias("flown_on"))
        .agg(*aggregate_leg_stats(ARRIVAL))
    )
    airline_window = Window.partitionBy("airline_iata")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("flown_on").over(airline_window.orderBy("flown_on")), 1),
        "flown_on",
    )
    has_flights = (F.col("day") == F.col("flown_on")).cast("int")
    gap_filled = (
        daily_stats.withColumn("until", fill_end_date)
        .withColumn("day", F.explode(F.sequence("flown_on", "until")))
        .withColumns(
            {
                "arrived": has_flights * leg_stat(ARRIVAL, "completed"),
                "on_time": has_flights * leg_stat(ARRIVAL, "on_time"),
            }
        )
    )
    window_7d = airline_window.orderBy("day").rowsBetween(-6, 0)
    return gap_filled.select(
        "airline_iata",
        "day",
        "arrived",
        round_metric(percent(F.col("on_time"), F.col("arrived"))).alias("ota_pct"),
        F.sum("arrived").over(window_7d).alias("arrived_7d"),
        round_metric(
            percent(F.sum("on_time").over(window_7d), F.sum("arrived").over(window_7d))
        ).alias("ota_7d_pct"),
    ).withColumn(
        "week_change",
        round_metric(
            F.col("ota_7d_pct")
            - F.lag("ota_7d_pct", 7).over(airline_window.orderBy("day"))
        ),
    )


def route_adjusted_delay(base: DataFrame, num_iterations: int = 20) -> DataFrame:
    """Return each airline's mean arrival delay, both raw and adjusted for its route mix.

    Fits the fixed-effects model ``delay = route level + airline effect`` by backfitting. Flights are scanned once;
    the iterations run over one aggregated row per airline and route.
    """
    route_stats = (
        base.filter(F.col("route").isNotNull() & ARRIVAL.timed())
        .groupBy("airline_iata", "dep_iata", "arr_iata")
        .agg(
            F.count("*").alias("flights"),
            F.sum(ARRIVAL.delay).alias("delay"),
            F.lit(0.0).alias("effect"),
        )
    )

    def mean_residual(fitted_col: str, *partition_cols: str) -> Column:
        window_spec = Window.partitionBy(*partition_cols)
        return F.sum(F.col("delay") - F.col("flights") * F.col(fitted_col)).over(
            window_spec
        ) / F.sum("flights").over(window_spec)

    route_stats = materialize(route_stats, "route-effects")
    global_mean = route_stats.agg(F.sum("delay") / F.sum("flights")).scalar()
    for iteration in range(num_iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            route_stats = materialize(route_stats, "route-effects")
        route_stats = route_stats.withColumn(
            "level", mean_residual("effect", "dep_iata", "arr_iata")
        )
        route_stats = route_stats.withColumn(
            "effect", mean_residual("level", "airline_iata")
        )

    return (
        route_stats.groupBy("airline_iata")
        .agg(
            F.sum("flights").alias("flights"),
            F.sum("delay").alias("delay"),
            F.max("effect").alias("effect"),
        )
        .select(
            "airline_iata",
            "flights",
            (F.col("delay") / F.col("flights")).alias("raw_delay_min"),
            (global_mean + F.col("effect")).alias("adjusted_delay_min"),
        )
    )
