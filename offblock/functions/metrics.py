"""KPI names and calculations.

Every KPI is derived from a few mergeable statistics per leg. They support map-side partial aggregation, so a
dominant airline causes no skew, and they can be persisted and re-aggregated later.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offblock.config import ARRIVAL_WEIGHT, DELAY_WEIGHT, DEPARTURE_WEIGHT
from offblock.functions.flights import ARRIVAL, DEPARTURE, Leg
from offblock.functions.times import MICROS_PER_MINUTE

# Names of the six core metrics in the KPI view and the history table.
ON_TIME_ARRIVAL = "on_time_arrival_pct"
ON_TIME_DEPARTURE = "on_time_departure_pct"
ARRIVAL_DELAY = "avg_arrival_delay_min"
DEPARTURE_DELAY = "avg_departure_delay_min"
SCORE = "airline_composite_score"
RANK = "airline_rank"
CORE_METRICS = [
    ON_TIME_ARRIVAL,
    ON_TIME_DEPARTURE,
    ARRIVAL_DELAY,
    DEPARTURE_DELAY,
    SCORE,
    RANK,
]

# Per-leg statistics and their types. Column names are prefixed with the leg name, as in ``arr_on_time``.
LEG_STAT_TYPES = {
    "flights": "bigint",
    "completed": "bigint",
    "on_time": "bigint",
    "delays": "bigint",
    "delay_micros": "double",
    "max_delay": "double",
}


def breakdown_prefix(metric: str, dimension: str) -> str:
    """Return the name prefix for a metric breakdown: ``<metric>|route:`` or ``<metric>|hour:``."""
    return f"{metric}|{dimension}:"


def breakdown_name(metric: str, dimension: str, value_col: str) -> Column:
    """Return the metric name for one route or hour, or null if ``value_col`` is null."""
    return F.concat(
        F.lit(breakdown_prefix(metric, dimension)), F.col(value_col).cast("string")
    )


def round_metric(value: Column | str) -> Column:
    """Round to two decimal places, with ties away from zero (HALF_UP)."""
    return F.round(value, 2)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return F.try_divide(numerator * 100, denominator)


def minutes_to_micros(minutes: Column) -> Column:
    """Convert minutes to whole microseconds.

    Whole numbers sum exactly in any order, so a mean on a rounding boundary rounds deterministically
    across runs. The result is a double because a sum over a very large table would overflow a bigint.
    """
    return F.rint(minutes * MICROS_PER_MINUTE)


def mean_minutes_from_total(total_micros: Column, flight_count: Column) -> Column:
    """Convert a sum of ``minutes_to_micros`` values to mean minutes, or null if there are no flights."""
    return F.try_divide(total_micros, flight_count * float(MICROS_PER_MINUTE))


def mean_minutes(minutes: Column) -> Column:
    """Return an aggregate expression for the mean of the non-null values, independent of row order."""
    return mean_minutes_from_total(F.sum(minutes_to_micros(minutes)), F.count(minutes))


def leg_stat(leg: Leg, name: str) -> Column:
    """Return one of the columns produced by ``aggregate_leg_stats``."""
    return F.col(f"{leg.name}_{name}")


def aggregate_leg_stats(leg: Leg, condition: Column | None = None) -> list[Column]:
    """Return aggregate expressions for a leg's statistics over the base rows matching ``condition``."""
    condition = F.lit(True) if condition is None else condition
    delay = F.when(condition, F.col(leg.delay))
    aggregates = {
        "flights": F.count_if(condition),
        "completed": F.count(F.when(condition & leg.completed(), 1)),
        "on_time": F.count(F.when(condition & leg.on_time(), 1)),
        "delays": F.count(delay),
        "delay_micros": F.sum(minutes_to_micros(delay)),
        "max_delay": F.max(delay),
    }
    return [
        aggregate.alias(f"{leg.name}_{name}") for name, aggregate in aggregates.items()
    ]


def merge_leg_stats(leg: Leg, condition: Column | None = None) -> list[Column]:
    """Return aggregate expressions that merge a leg's pre-aggregated statistics over rows matching ``condition``."""
    condition = F.lit(True) if condition is None else condition
    return [
        (F.max if name == "max_delay" else F.sum)(
            F.when(condition, leg_stat(leg, name))
        ).alias(f"{leg.name}_{name}")
        for name in LEG_STAT_TYPES
    ]


def on_time_pct(leg: Leg) -> Column:
    """Compute the unrounded on-time percentage from aggregated leg statistics."""
    return percent(leg_stat(leg, "on_time"), leg_stat(leg, "completed"))


def mean_delay(leg: Leg) -> Column:
    """Compute the unrounded mean delay in minutes from aggregated leg statistics."""
    return mean_minutes_from_total(
        leg_stat(leg, "delay_micros"), leg_stat(leg, "delays")
    )


def delay_scale(max_delay: Column) -> Column:
    """Return the divisor used to normalize mean delays: the maximum delay, with a lower bound of one minute."""
    return F.greatest(max_delay, F.lit(1.0))


def composite_score(max_delay: Column) -> Column:
    """Compute the unrounded punctuality score from aggregated leg statistics.

    Null rates and delays are treated as zero, so an airline without usable timestamps scores 30. Early arrivals
    can push the score above 100.
    """
    delay_score = 100 * (1 - F.zeroifnull(mean_delay(ARRIVAL)) / delay_scale(max_delay))
    return (
        ARRIVAL_WEIGHT * F.zeroifnull(on_time_pct(ARRIVAL))
        + DEPARTURE_WEIGHT * F.zeroifnull(on_time_pct(DEPARTURE))
        + DELAY_WEIGHT * delay_score
    )


def rounded_score(max_delay: Column) -> Column:
    """Round the score to two decimal places.

    Floating-point error is removed first, as it could change the rounding direction and break a ranking tie.
    """
    return round_metric(F.round(composite_score(max_delay), 10))


def rounded_score_components() -> dict[str, Column]:
    """Return the rounded score components displayed in rankings."""
    return {
        "ota_pct": round_metric(on_time_pct(ARRIVAL)),
        "otd_pct": round_metric(on_time_pct(DEPARTURE)),
        "avg_delay_min": round_metric(mean_delay(ARRIVAL)),
    }
