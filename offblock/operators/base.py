"""The base view: flights enriched with the derived columns used by every KPI."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.config import ALL_AIRLINES, DEFAULT_HUB
from offblock.functions.flights import (
    ARRIVAL,
    DEPARTURE,
    LEGS,
    airline_code,
    operational_status,
    route,
    is_hub_flight,
)

BASE_COLUMNS = [
    "id",
    "flight_iata",
    "airline_iata",
    "airline_name",
    "dep_iata",
    "arr_iata",
    "route",
    "dep_hour",
    "scheduled_departure",
    "actual_departure",
    "scheduled_arrival",
    "actual_arrival",
    "flight_status",
    "ops_status_normalized",
    "departure_delay_min",
    "arrival_delay_min",
    "dep_event_ts",
    "arr_event_ts",
    "ingestion_time",
]


def derive_columns(flights: DataFrame) -> DataFrame:
    """Add airline code, route, departure hour, operational status, delays and event times."""
    return flights.withColumns(
        {
            "airline_iata": airline_code(),
            "route": route(),
            "dep_hour": F.hour("scheduled_departure"),
            "ops_status_normalized": operational_status(),
            **DEPARTURE.derived_columns(),
            **ARRIVAL.derived_columns(),
        }
    )


def enrich_flights(flights: DataFrame, hub: str = DEFAULT_HUB) -> DataFrame:
    """Filter to flights from or to ``hub`` and add derived columns. Other operators take the result as ``base``."""
    return derive_columns(flights.filter(is_hub_flight(hub))).select(*BASE_COLUMNS)


def filter_by_airline(base: DataFrame, airline: str | None) -> DataFrame:
    """Filter to one airline's flights. None, an empty string or ``All Airlines`` disables the filter."""
    return (
        base
        if airline in (None, "", ALL_AIRLINES)
        else base.filter(F.col("airline_iata") == airline)
    )


def explode_legs(base: DataFrame) -> DataFrame:
    """Explode each flight into two rows, one per ``leg``, with that leg's values in shared columns."""
    leg_structs = [
        F.struct(
            F.lit(leg.name).alias("leg"),
            F.col(leg.airport).alias("airport"),
            F.col(leg.scheduled).alias("scheduled_at"),
            F.col(leg.event).alias("event_at"),
            F.col(leg.delay).alias("delay_min"),
        )
        for leg in LEGS
    ]
    return base.select("*", F.inline(F.array(*leg_structs)))


def hub_movements(base: DataFrame, hub: str = DEFAULT_HUB) -> DataFrame:
    """Return the legs scheduled at ``hub``. A flight that both departs from and arrives at the hub yields two rows."""
    return explode_legs(base).filter(
        (F.col("airport") == hub) & F.col("scheduled_at").isNotNull()
    )
