"""Aircraft rotations and delay propagation between consecutive flights."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.config import DEFAULT_HUB
from offblock.functions.times import floor_time, minutes_between
from offblock.operators.skew import forward_fill, last_per_key
from offblock.schemas import FLIGHT_KEY, TIME_COLUMNS
from offblock.session import materialize

MIN_TURNAROUND = timedelta(minutes=30)


def build_aircraft_legs(flights: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join non-cancelled flights to the ``registration`` in their latest assignment, dropping flights without one.

    Codeshares with the same aircraft and departure time are deduplicated to one leg, keeping the last ingested row.
    """
    latest_assignments = last_per_key(
        assignments, FLIGHT_KEY, ["assigned_at", "assignment_id"]
    )
    registrations = latest_assignments.select(
        *FLIGHT_KEY, F.upper(F.trim("registration")).alias("registration")
    )
    assigned_flights = (
        flights.filter(~F.col("flight_status").eqNullSafe("cancelled"))
        .join(registrations.filter(F.col("registration") != ""), FLIGHT_KEY)
        .select(
            "registration",
            "id",
            "dep_iata",
            "arr_iata",
            *TIME_COLUMNS,
            "ingestion_time"
        )
    )
    return last_per_key(
        assigned_flights,
        ["registration", "scheduled_departure"],
        ["ingestion_time", "id"],
    )


def delay_propagation(
    flights: DataFrame,
    assignments: DataFrame,
    hub: str = DEFAULT_HUB,
    min_turnaround: timedelta = MIN_TURNAROUND,
) -> DataFrame:
    """Compute how much arrival delay propagates to the next departure for each aircraft turnaround at the hub.

    Planned ground time beyond ``min_turnaround`` absorbs delay. The remainder propagates, capped at the actual
    departure delay. Minutes are signed and unrounded, and null if a required timestamp is missing.
    """
    legs = materialize(build_aircraft_legs(flights, assignments), "legs")
    inbound = F.struct("id", "arr_iata", "scheduled_arrival", "actual_arrival")
    departure_day = floor_time("scheduled_departure", timedelta(days=1))
    turnarounds = (
        forward_fill(
            legs, ["registration"], ["scheduled_departure"], departure_day, inbound
        )
        .filter((F.col("previous.arr_iata") == hub) & (F.col("dep_iata") == hub))
        .select(
            "registration",
            F.col("previous.id").alias("inbound_id"),
            F.col("id").alias("outbound_id"),
            minutes_between(
                "previous.scheduled_arrival", "previous.actual_arrival"
            ).alias("arrival_delay_min"),
            minutes_between("scheduled_departure", "actual_departure").alias(
                "departure_delay_min"
            ),
            minutes_between("previous.scheduled_arrival", "scheduled_departure").alias(
                "planned_ground_min"
            ),
        )
    )
    slack = _clip_at_zero(
        F.col("planned_ground_min") - min_turnaround / timedelta(minutes=1)
    )
    residual_delay = F.col("arrival_delay_min") - slack
    departure_delay = F.col("departure_delay_min")
    capped_delay = F.when(residual_delay < departure_delay, residual_delay).when(
        residual_delay >= departure_delay, departure_delay
    )
    return turnarounds.withColumn("passed_on_min", _clip_at_zero(capped_delay))


def _clip_at_zero(minutes: Column) -> Column:
    """Replace negative values with zero. Unlike ``greatest``, this preserves nulls."""
    return F.when(minutes < 0, 0.0).otherwise(minutes)
