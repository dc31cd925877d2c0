"""Column expressions for a flight's airline, route, status, and departure and arrival legs."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from offblock.config import ON_TIME_MINUTES
from offblock.functions.times import minutes_between


def is_hub_flight(hub: str) -> Column:
    """Return whether the departure or arrival airport code exactly matches ``hub``."""
    return (F.col("dep_iata") == hub) | (F.col("arr_iata") == hub)


def airline_code() -> Column:
    """Return the flight code's first three characters if all are uppercase letters (``AXB12``), else its first two."""
    flight_code = F.col("flight_iata")
    # The third character is usually a digit, so checking it first skips the regex for most rows.
    has_three_letter_prefix = F.substring(flight_code, 3, 1).between(
        "A", "Z"
    ) & flight_code.rlike("^[A-Z]{2}")
    return F.substring(flight_code, 1, F.when(has_three_letter_prefix, 3).otherwise(2))


def route() -> Column:
    """Return the route as ``DEP-ARR``, or null if either airport is null."""
    return F.concat("dep_iata", F.lit("-"), "arr_iata")


def operational_status() -> Column:
    """Normalize the feed status to an operational status. Values with no exact match are only uppercased."""
    status = F.col("flight_status")
    return (
        F.when(status == "landed", "ARRIVED")
        .when(status.isin("active", "diverted"), "DEPARTED")
        .when(status.isNull(), "UNKNOWN")
        .otherwise(F.upper(status))
    )


@dataclass(frozen=True)
class Leg:
    """The departure or arrival side of a flight, with its column names in the base view."""

    name: str
    airport: str
    scheduled: str
    actual: str
    delay: str
    event: str
    completed_statuses: tuple[str, ...]

    def derived_columns(self) -> dict[str, Column]:
        """Return expressions for the leg's delay in minutes and the event time used for windowing."""
        return {
            self.delay: minutes_between(self.scheduled, self.actual),
            self.event: F.coalesce(self.actual, self.scheduled),
        }

    def timed(self) -> Column:
        """Return whether the delay is known, regardless of status. Supports Parquet predicate pushdown."""
        return F.col(self.scheduled).isNotNull() & F.col(self.actual).isNotNull()

    def completed(self) -> Column:
        """Return whether the leg has both an actual time and a completed status."""
        return F.col(self.actual).isNotNull() & F.col("ops_status_normalized").isin(
            *self.completed_statuses
        )

    def on_time(self) -> Column:
        """Return whether the leg completed within the on-time threshold. A null delay does not count as on time."""
        return self.completed() & (F.col(self.delay) <= ON_TIME_MINUTES)

    def late(self) -> Column:
        """Return whether the delay exceeds the on-time threshold, or null if the delay is null."""
        return F.col(self.delay) > ON_TIME_MINUTES


DEPARTURE = Leg(
    name="dep",
    airport="dep_iata",
    scheduled="scheduled_departure",
    actual="actual_departure",
    delay="departure_delay_min",
    event="dep_event_ts",
    completed_statuses=("DEPARTED", "ARRIVED"),
)
ARRIVAL = Leg(
    name="arr",
    airport="arr_iata",
    scheduled="scheduled_arrival",
    actual="actual_arrival",
    delay="arrival_delay_min",
    event="arr_event_ts",
    completed_statuses=("ARRIVED",),
)
LEGS = (DEPARTURE, ARRIVAL)


def latest_event() -> Column:
    """Return the later of the departure and arrival event times, used as the event time throughout the dashboard."""
    return F.greatest(DEPARTURE.event, ARRIVAL.event)
