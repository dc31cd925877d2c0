"""Point-in-time KPIs for many snapshot times (ticks) at once, each based on the flights ingested by that time.

A leg counts toward a window from the first tick at or after its flight's ingestion to the last tick at which
its event time is still inside the window. Flights are aggregated once by these tick indices, and only the
partial aggregates are exploded across ticks, so a month of history takes a single scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.config import WINDOWS, SnapshotSchedule
from offblock.functions.flights import ARRIVAL, DEPARTURE, LEGS, Leg, latest_event
from offblock.functions.metrics import merge_leg_stats, aggregate_leg_stats
from offblock.functions.times import floor_div, micros, micros_since, timestamp
from offblock.operators.kpis import (
    BREAKDOWN_COLUMNS,
    aggregate_with_breakdowns,
    build_unified_kpis,
)
from offblock.operators.ranking import rank_airlines
from offblock.operators.windows import explode_windows

_SNAPSHOT_WINDOW_KEY = ["calculated_at", "window_type"]


def aggregate_by_tick_span(
    base: DataFrame, schedule: SnapshotSchedule, breakdowns: bool = False
) -> DataFrame:
    """Pre-aggregate leg statistics by window, airline and the span of ticks they count toward.

    ``build_unified_timeline`` requires these to be computed with ``breakdowns=True``.
    """
    step_micros = micros(schedule.step)
    window_lengths = F.create_map(
        *[
            F.lit(item)
            for name, length in WINDOWS.items()
            for item in (name, micros(length))
        ]
    )
    ingested_flights = base.filter(
        F.col("ingestion_time") <= timestamp(schedule.times[-1])
    ).withColumns(
        {
            "first_tick": F.greatest(
                -floor_div(
                    -micros_since("ingestion_time", schedule.start), step_micros
                ),
                F.lit(0),
            ),
            **{
                f"{leg.name}_offset": micros_since(leg.event, schedule.start)
                for leg in LEGS
            },
        }
    )

    def compute_last_tick(leg: Leg) -> Column:
        tick = floor_div(
            F.col(f"{leg.name}_offset") + window_lengths[F.col("window_type")],
            step_micros,
        )
        return F.least(
            F.greatest(tick, F.lit(-1)), F.lit(len(schedule.times) - 1)
        ).alias(_last_tick(leg))

    keys = [
        "window_type",
        "airline_iata",
        *(BREAKDOWN_COLUMNS.values() if breakdowns else []),
    ]
    return (
        explode_windows(ingested_flights, schedule.start, latest_event())
        .groupBy(
            *keys,
            "first_tick",
            compute_last_tick(DEPARTURE),
            compute_last_tick(ARRIVAL),
        )
        .agg(*aggregate_leg_stats(DEPARTURE), *aggregate_leg_stats(ARRIVAL))
    )


def build_ranking_timeline(
    span_stats: DataFrame, schedule: SnapshotSchedule
) -> DataFrame:
    """Compute the warehouse airline ranking at every tick."""
    airline_stats = (
        _explode_ticks(span_stats, schedule)
        .groupBy(*_SNAPSHOT_WINDOW_KEY, "airline_iata")
        .agg(*_active_aggregate_exprs())
    )
    return rank_airlines(airline_stats, _SNAPSHOT_WINDOW_KEY)


def build_unified_timeline(
    span_stats: DataFrame, schedule: SnapshotSchedule
) -> DataFrame:
    """Compute the unified KPIs at every tick."""
    tick_stats = _explode_ticks(span_stats, schedule)
    keys = [*_SNAPSHOT_WINDOW_KEY, "airline_iata"]
    return build_unified_kpis(
        aggregate_with_breakdowns(
            tick_stats, keys, list(BREAKDOWN_COLUMNS), _active_aggregate_exprs()
        )
    )


def _last_tick(leg: Leg) -> str:
    return f"{leg.name}_last_tick"


def _explode_ticks(span_stats: DataFrame, schedule: SnapshotSchedule) -> DataFrame:
    first_tick = F.col("first_tick")
    last_tick = F.greatest(*[_last_tick(leg) for leg in LEGS])
    return (
        span_stats.filter(first_tick <= last_tick)
        .withColumn("tick", F.explode(F.sequence(first_tick, last_tick)))
        .withColumn(
            "calculated_at",
            timestamp(schedule.start) + F.lit(schedule.step) * F.col("tick"),
        )
    )


def _active_aggregate_exprs() -> list[Column]:
    return [
        column
        for leg in LEGS
        for column in merge_leg_stats(leg, F.col("tick") <= F.col(_last_tick(leg)))
    ]
