"""Aggregate tables for the operations dashboard.

Unlike in the warehouse ranking, a whole flight is assigned to a window by its latest event time. Each table is
computed for all windows and airline selections at once; ``screens`` filters the results for a single page.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.config import ALL_AIRLINES, DEFAULT_HUB, MIN_RANKED_FLIGHTS
from offblock.functions.flights import ARRIVAL, DEPARTURE, LEGS, latest_event
from offblock.functions.labels import (
    overview_delay_band,
    overview_ota_band,
    peak_label,
    scorecard_band,
)
from offblock.functions.metrics import (
    delay_scale,
    mean_delay,
    mean_minutes,
    merge_leg_stats,
    on_time_pct,
    percent,
    rounded_score_components,
    rounded_score,
    round_metric,
    leg_stat,
    aggregate_leg_stats,
)
from offblock.operators.base import explode_legs
from offblock.operators.windows import explode_windows, build_window_table

SELECTION_KEYS = ["window_type", "airline_choice"]


def list_airlines(base: DataFrame, as_of: datetime) -> DataFrame:
    """Return the airline filter options for each window: ``All Airlines`` first, then the sorted airline codes."""
    option_window = Window.partitionBy("window_type").orderBy(
        F.col("airline_choice") != ALL_AIRLINES, "airline_choice"
    )
    return (
        _explode_selections(base, as_of)
        .select(*SELECTION_KEYS)
        .distinct()
        .select(
            "window_type",
            F.row_number().over(option_window).alias("position"),
            "airline_choice",
        )
    )


def overview(base: DataFrame, as_of: datetime) -> DataFrame:
    """Return the flight count, on-time arrival rate, mean arrival delay and cancellation rate, unrounded, with bands."""
    totals = (
        _explode_selections(base, as_of)
        .groupBy(*SELECTION_KEYS)
        .agg(
            F.count("flight_iata").alias("total_flights"),
            F.count_if(F.col("flight_status") == "cancelled").alias("cancelled"),
            *aggregate_leg_stats(ARRIVAL),
        )
    )
    return totals.select(
        *SELECTION_KEYS,
        "total_flights",
        on_time_pct(ARRIVAL).alias("ota_pct"),
        mean_delay(ARRIVAL).alias("avg_arrival_delay_min"),
        F.zeroifnull(percent(F.col("cancelled"), F.col("total_flights"))).alias(
            "cancellation_rate_pct"
        ),
        overview_ota_band(on_time_pct(ARRIVAL)).alias("ota_band"),
        overview_delay_band(mean_delay(ARRIVAL)).alias("delay_band"),
    )


def airline_scorecard(base: DataFrame, as_of: datetime) -> DataFrame:
    """Rank airlines with at least ``MIN_RANKED_FLIGHTS`` flights in a window by score, breaking ties by airline code.

    The maximum delay is computed across all airlines in ``base``, so filtering ``base`` changes the scores.
    """
    window_spec = Window.partitionBy("window_type")
    position = F.row_number().over(window_spec.orderBy(F.desc("score"), "airline_iata"))
    # Pre-aggregate by airline name: a string max in the same aggregation would force Spark to sort all flights.
    return (
        _aggregate_scorecard_stats(base, as_of, "airline_name")
        .groupBy("window_type", "airline_iata")
        .agg(
            F.max("airline_name").alias("airline_name"),
            *merge_leg_stats(DEPARTURE),
            *merge_leg_stats(ARRIVAL),
        )
        .withColumn(
            "window_max_delay", F.max(leg_stat(ARRIVAL, "max_delay")).over(window_spec)
        )
        .transform(_select_eligible_airlines)
        .withColumn("score", rounded_score(F.col("window_max_delay")))
        .select(
            "window_type",
            position.alias("position"),
            "airline_iata",
            "airline_name",
            "flights",
            *rounded_score_components(),
            "score",
        )
    )


def selected_airline_scorecard(base: DataFrame, as_of: datetime) -> DataFrame:
    """Return each airline's scorecard for the single-airline view, scored against its own maximum delay."""
    max_delay = leg_stat(ARRIVAL, "max_delay")
    return _select_eligible_airlines(_aggregate_scorecard_stats(base, as_of)).select(
        "window_type",
        "airline_iata",
        "flights",
        *rounded_score_components(),
        delay_scale(max_delay).alias("max_delay_min"),
        rounded_score(max_delay).alias("score"),
        scorecard_band(F.col("ota_pct")).alias("band"),
    )


def route_performance(
    base: DataFrame,
    as_of: datetime,
    num_best: int = 10,
    num_worst: int = 5,
    min_flights: int = 3,
) -> DataFrame:
    """Return the best and worst routes by on-time rate for each selection. A route can appear in both lists."""
    routes = (
        _explode_selections(base, as_of)
        .groupBy(*SELECTION_KEYS, "route")
        .agg(F.count("flight_iata").alias("flights"), *aggregate_leg_stats(ARRIVAL))
        .filter(
            (F.col("flights") >= min_flights) & (leg_stat(ARRIVAL, "completed") > 0)
        )
        .withColumns(
            {
                "on_time_pct": round_metric(on_time_pct(ARRIVAL)),
                "avg_delay_min": round_metric(mean_delay(ARRIVAL)),
            }
        )
    )
    is_best = F.col("side") == "best"
    rank_window = Window.partitionBy(*SELECTION_KEYS, "side").orderBy(
        F.when(is_best, -F.col("on_time_pct")).otherwise(F.col("on_time_pct")),
        F.asc_nulls_last("route"),
    )
    return (
        routes.withColumn("side", F.explode(F.lit(["best", "worst"])))
        .withColumn("position", F.row_number().over(rank_window))
        # A literal bound lets Spark apply a window group limit before the shuffle.
        .filter(F.col("position") <= max(num_best, num_worst))
        .filter(F.col("position") <= F.when(is_best, num_best).otherwise(num_worst))
        .select(
            *SELECTION_KEYS,
            "side",
            "position",
            "route",
            "flights",
            "on_time_pct",
            "avg_delay_min",
        )
    )


def congestion_heatmap(
    base: DataFrame, as_of: datetime, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Return the count and mean delay of hub movements with a known delay, on a dense grid of leg by scheduled hour."""
    legs = explode_legs(base).filter(F.col("airport") == hub)
    hourly_stats = (
        _explode_selections(legs.withColumn("hour", F.hour("scheduled_at")), as_of)
        .groupBy(*SELECTION_KEYS, "leg", "hour")
        .agg(
            F.count("delay_min").alias("flights"),
            round_metric(mean_minutes(F.col("delay_min"))).alias("avg_delay_min"),
        )
    )
    map_entry = F.struct(F.struct("leg", "hour"), F.struct("flights", "avg_delay_min"))
    return (
        hourly_stats.groupBy(*SELECTION_KEYS)
        .agg(
            F.map_from_entries(
                F.collect_list(F.when(F.col("flights") > 0, map_entry))
            ).alias("grid")
        )
        .withColumn("leg", F.explode(F.lit([leg.name for leg in LEGS])))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("cell", F.try_element_at("grid", F.struct("leg", "hour")))
        .select(
            *SELECTION_KEYS,
            "leg",
            "hour",
            F.zeroifnull("cell.flights").alias("flights"),
            "cell.avg_delay_min",
        )
    )


def peak_hours(heatmap: DataFrame) -> DataFrame:
    """Return the hour with the highest mean delay per selection and leg, breaking ties by earliest hour."""
    sort_key = F.when(F.col("flights") > 0, F.struct("avg_delay_min", -F.col("hour")))
    return (
        heatmap.groupBy(*SELECTION_KEYS, "leg")
        .agg(
            F.max_by("hour", sort_key).alias("peak_hour"),
            F.max("avg_delay_min").alias("avg_delay_min"),
        )
        .withColumn("label", peak_label(F.col("peak_hour"), F.col("avg_delay_min")))
    )


def _explode_selections(base: DataFrame, as_of: datetime) -> DataFrame:
    """Explode rows by matching window and airline selection. One placeholder row per window preserves empty windows."""
    airline_choices = F.explode(F.array("airline_iata", F.lit(ALL_AIRLINES)))
    placeholders = build_window_table(base.sparkSession, as_of).withColumn(
        "airline_choice", F.lit(ALL_AIRLINES)
    )
    return (
        explode_windows(base, as_of, latest_event())
        .withColumn("airline_choice", airline_choices)
        .unionByName(placeholders, allowMissingColumns=True)
    )


def _aggregate_scorecard_stats(
    base: DataFrame, as_of: datetime, *extra_keys: str
) -> DataFrame:
    return (
        explode_windows(base, as_of, latest_event())
        .groupBy("window_type", "airline_iata", *extra_keys)
        .agg(*aggregate_leg_stats(DEPARTURE), *aggregate_leg_stats(ARRIVAL))
    )


def _select_eligible_airlines(tallies: DataFrame) -> DataFrame:
    """Filter to airlines with enough flights to be ranked and add the scorecard metrics."""
    flight_count = leg_stat(ARRIVAL, "flights")
    return tallies.filter(flight_count >= MIN_RANKED_FLIGHTS).withColumns(
        {"flights": flight_count, **rounded_score_components()}
    )
