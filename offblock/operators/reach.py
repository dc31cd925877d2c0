"""Airport reachability and earliest arrival times from the hub, based on actual flight times."""

import json
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.config import DEFAULT_HUB
from offblock.functions.times import day_of, hour_start
from offblock.operators.traffic import MIN_CONNECTION_TIME
from offblock.session import materialize


def compute_earliest_arrivals(
    flights: DataFrame,
    hub: str = DEFAULT_HUB,
    min_connection_time: timedelta = MIN_CONNECTION_TIME,
) -> DataFrame:
    """Compute the earliest arrival at every reachable airport for each day with a departure from the hub.

    Each iteration extends the best journeys by one flight until none improves. A traveller who starts earlier
    can wait for a later journey, so only the latest start day that reaches a flight needs to be tracked. Each
    flight therefore matches at most one journey per iteration, and the state is one row per airport and day.
    """
    timetable = materialize(_prune_dominated_flights(flights), "timetable")
    is_from_hub = F.col("origin") == hub
    # Safe to collect to the driver: both lists have at most one entry per calendar day.
    start_days, flight_days = timetable.agg(
        F.collect_set(F.when(is_from_hub, F.col("day"))), F.collect_set("day")
    ).first()

    # Returning to the hub never improves a journey, since the traveller could have departed later instead.
    candidate_flights = timetable.filter(F.col("airport") != hub)
    direct_journeys = candidate_flights.filter(is_from_hub).select(
        "airport", F.col("day").alias("start_day"), "arrival", F.lit(1).alias("flights")
    )
    journeys = materialize(_select_best_journeys(direct_journeys), "journeys")
    num_flights = 1
    while not journeys.filter(F.col("flights") == num_flights).isEmpty():
        extended = _extend_journeys(
            journeys.filter(F.col("flights") == num_flights),
            candidate_flights.filter(~is_from_hub),
            flight_days,
            min_connection_time,
        )
        journeys = materialize(
            _select_best_journeys(journeys.select(*extended.columns).union(extended)),
            "journeys",
        )
        num_flights += 1

    previous_start_day = F.lag("start_day").over(
        Window.partitionBy("airport").orderBy("start_day")
    )
    return journeys.withColumn("since", F.date_add(previous_start_day, 1)).select(
        _explode_days_between(start_days, F.col("since"), F.col("start_day")).alias(
            "start_day"
        ),
        "airport",
        F.col("arrival").alias("earliest_arrival"),
        (F.col("flights") == 1).alias("direct"),
    )


def _prune_dominated_flights(flights: DataFrame) -> DataFrame:
    """Return flown flights, dropping any where another on the same route and departure hour leaves no earlier and arrives no later."""
    fastest_flights = (
        flights.dropna(subset=["dep_iata", "arr_iata"])
        .filter(F.col("actual_arrival") > F.col("actual_departure"))
        .groupBy("dep_iata", "arr_iata", "actual_departure")
        .agg(F.min("actual_arrival"))
        .toDF("origin", "airport", "departure", "arrival")
    )
    later_departures_window = (
        Window.partitionBy("origin", "airport", hour_start("departure"))
        .orderBy(F.desc("departure"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fastest_flights.withColumn(
            "next_arrival", F.min("arrival").over(later_departures_window)
        )
        .filter(
            F.col("next_arrival").isNull() | (F.col("arrival") < F.col("next_arrival"))
        )
        .select(
            "origin",
            "airport",
            day_of("departure").alias("day"),
            "departure",
            "arrival",
        )
    )


def _select_best_journeys(journeys: DataFrame) -> DataFrame:
    """Keep the journeys to each airport that arrive before all later-starting ones, breaking ties by fewest flights."""
    later_starts_window = (
        Window.partitionBy("airport")
        .orderBy(F.desc("start_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        journeys.groupBy("airport", "start_day")
        .agg(F.min(F.struct("arrival", "flights")).alias("best"))
        .select(
            "airport",
            "start_day",
            "best.*",
            F.min("best").over(later_starts_window).alias("rival"),
            "best",
        )
        .filter(F.col("rival").isNull() | (F.col("best") < F.col("rival")))
        .select(
            "airport",
            "start_day",
            "arrival",
            "flights",
            F.col("rival.arrival").alias("next_arrival"),
        )
    )


def _extend_journeys(
    journeys: DataFrame,
    timetable: DataFrame,
    days: list[date],
    min_connection_time: timedelta,
) -> DataFrame:
    """Extend each journey with the flights it can connect to that the next later-starting journey cannot."""
    connection_ranges = journeys.select(
        F.col("airport").alias("origin"),
        "start_day",
        (F.col("flights") + 1).alias("flights"),
        (F.col("arrival") + F.lit(min_connection_time)).alias("ready"),
        (F.col("next_arrival") + F.lit(min_connection_time)).alias("relieved"),
    ).withColumn(
        "day", _explode_days_between(days, day_of("ready"), day_of("relieved"))
    )
    departure = F.col("departure")
    return (
        timetable.join(connection_ranges, ["origin", "day"])
        .filter(
            (departure >= F.col("ready"))
            & (F.col("relieved").isNull() | (departure < F.col("relieved")))
        )
        .select("airport", "start_day", "arrival", "flights")
    )


def _explode_days_between(days: list[date], start: Column, end: Column) -> Column:
    """Explode the ``days`` between ``start`` and ``end``, inclusive. A null bound is treated as unbounded."""
    days_array = F.from_json(
        F.lit(json.dumps([day.isoformat() for day in days])), "array<date>"
    )
    return F.explode(
        F.filter(
            days_array,
            lambda day: day.between(F.coalesce(start, day), F.coalesce(end, day)),
        )
    )
