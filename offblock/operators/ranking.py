"""Warehouse airline ranking. Departures and arrivals are each assigned to windows by their own event time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.config import MIN_RANKED_FLIGHTS
from offblock.functions.flights import ARRIVAL, DEPARTURE, LEGS, latest_event
from offblock.functions.metrics import (
    rounded_score_components,
    rounded_score,
    leg_stat,
    aggregate_leg_stats,
)
from offblock.operators.base import derive_columns
from offblock.operators.windows import explode_windows

RANKING_COLUMNS = [
    "airline_iata",
    "flight_count",
    "ota_pct",
    "otd_pct",
    "avg_delay_min",
    "score",
    "airline_rank",
]


def window_aggregate_exprs() -> list[Column]:
    """Return both legs' aggregate expressions for ``explode_windows`` rows, each filtered by its own event time."""
    return [
        expr
        for leg in LEGS
        for expr in aggregate_leg_stats(leg, F.col(leg.event) >= F.col("window_start"))
    ]


def aggregate_by_airline(
    base: DataFrame, as_of: datetime, *extra_keys: str
) -> DataFrame:
    """Aggregate departure and arrival stats by window, airline and any ``extra_keys`` in a single scan."""
    flights = explode_windows(base, as_of, latest_event())
    return flights.groupBy(*extra_keys, "window_type", "airline_iata").agg(
        *window_aggregate_exprs()
    )


def add_scores(stats: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Add ``score`` and ``airline_rank`` within each partition; both are null for unranked airlines.

    An airline needs at least five arrivals and one departure of any status in the window to be ranked, and
    the window needs at least one non-null arrival delay. The maximum delay includes unranked airlines. Ties
    on the rounded score share a rank and leave a gap. Partitions hold one row per airline, not per flight.
    """
    ranking_window = Window.partitionBy(*partition_keys)
    max_delay = F.col("scope_max_delay")
    is_ranked = (
        (leg_stat(ARRIVAL, "flights") >= MIN_RANKED_FLIGHTS)
        & (leg_stat(DEPARTURE, "flights") > 0)
        & max_delay.isNotNull()
    )
    rank = F.rank().over(ranking_window.orderBy(F.desc_nulls_last("score")))
    return (
        stats.withColumn(
            "scope_max_delay",
            F.max(leg_stat(ARRIVAL, "max_delay")).over(ranking_window),
        )
        .withColumn("score", F.when(is_ranked, rounded_score(max_delay)))
        .withColumn("airline_rank", F.when(F.col("score").isNotNull(), rank))
    )


def rank_airlines(stats: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Return the ranked airlines in each partition, with their score components."""
    return (
        add_scores(stats, partition_keys)
        .filter(F.col("score").isNotNull())
        .withColumns(
            {"flight_count": leg_stat(ARRIVAL, "flights"), **rounded_score_components()}
        )
        .select(*partition_keys, *RANKING_COLUMNS)
    )


def airline_ranking(base: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the composite score and rank per window and airline."""
    return rank_airlines(aggregate_by_airline(base, as_of), ["window_type"])


def multi_hub_ranking(flights: DataFrame, as_of: datetime) -> DataFrame:
    """Rank airlines with each airport as the hub. A flight counts at both its airports, or once if they are the same."""
    airports = F.array("dep_iata", F.nullif("arr_iata", "dep_iata"))
    hub_flights = (
        derive_columns(flights)
        .withColumn("hub", F.explode(airports))
        .filter(F.col("hub").isNotNull())
    )
    return rank_airlines(
        aggregate_by_airline(hub_flights, as_of, "hub"), ["hub", "window_type"]
    )
