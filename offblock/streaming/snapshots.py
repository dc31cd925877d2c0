"""Scheduled KPI snapshots of the flights table."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.config import (
    DEFAULT_HUB,
    POLL_INTERVAL,
    SNAPSHOT_INTERVAL,
    SnapshotSchedule,
    utc_now,
)
from offblock.jobs.snapshots import store_snapshots
from offblock.jobs.warehouse import Warehouse
from offblock.operators.base import enrich_flights
from offblock.operators.timeline import aggregate_by_tick_span, build_unified_timeline
from offblock.streaming.batches import for_each_batch, publish_idempotently
from offblock.streaming.ingest import ingest_records

logger = logging.getLogger(__name__)

# Maximum number of overdue ticks to backfill in one scan of the flights table, e.g. after a restart.
_TICKS_PER_SCAN = 96


@dataclass(frozen=True)
class Schedule:
    """A schedule that ticks every ``step`` from ``start`` until ``end``, or until the job is stopped."""

    start: datetime
    end: datetime | None = None
    step: timedelta = SNAPSHOT_INTERVAL
    clock: Callable[[], datetime] = utc_now
    wait: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        SnapshotSchedule(self.start, self.end or self.start, self.step)


def keep_snapshots(
    warehouse: Warehouse,
    schedule: Schedule,
    hub: str = DEFAULT_HUB,
    load_fn: Callable[[], object] | None = None,
    every: timedelta = POLL_INTERVAL,
) -> None:
    """Write a KPI snapshot of the flights table at every tick, regardless of which job populates the table.

    Trailing windows advance with time, but an idle stream triggers no micro-batches. The loop is therefore
    clock-driven and snapshots every tick even without new flights. ``load_fn`` runs before each tick and at
    intervals of ``every`` in between.
    """
    warehouse.create()
    while True:
        now = min(schedule.clock(), schedule.end or datetime.max)
        if load_fn:
            load_fn()
        write_due_snapshots(warehouse, schedule, now, hub)
        next_tick = max(
            _tick_at_or_after(schedule, now + timedelta(microseconds=1)), schedule.start
        )
        if schedule.end and next_tick > schedule.end:
            return
        next_run_time = min(next_tick, now + every) if load_fn else next_tick
        schedule.wait(max((next_run_time - schedule.clock()).total_seconds(), 0))


def run_warehouse(
    records: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule,
    hub: str = DEFAULT_HUB,
    every: timedelta = POLL_INTERVAL,
) -> None:
    """Continuously ingest raw records into the flights table and write a KPI snapshot at every tick."""

    def load_available() -> None:
        ingest_records(records, warehouse, hub, every=None).awaitTermination()

    keep_snapshots(warehouse, schedule, hub, load_available, every)


def snapshot_flight_stream(
    flights: DataFrame, warehouse: Warehouse, schedule: Schedule, hub: str = DEFAULT_HUB
) -> None:
    """Continuously append an already deduplicated stream of flights and write a KPI snapshot at every tick."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        publish_idempotently(warehouse.flights, batch_id, batch_df)

    def load_available() -> None:
        for_each_batch(
            flights, warehouse.flights, write_batch, every=None
        ).awaitTermination()

    keep_snapshots(warehouse, schedule, hub, load_available, every=schedule.step)


def write_due_snapshots(
    warehouse: Warehouse, schedule: Schedule, now: datetime, hub: str = DEFAULT_HUB
) -> None:
    """Write the missing snapshots up to ``now``, each from flights with an ``ingestion_time`` at or before its tick.

    If a flight is written late, all snapshots from the first affected tick onward are recomputed.
    """
    kpi_table = warehouse.kpi_metrics
    flights_table = warehouse.flights
    job_id = (
        f"snapshots-{schedule.start:%Y%m%dT%H%M%S}-{schedule.step.total_seconds():g}"
    )
    last_batch = flights_table.last_batch()
    start_tick = schedule.start
    if checkpoint := kpi_table.progress(job_id):
        start_tick = datetime.fromisoformat(checkpoint["tick"]) + schedule.step
        if last_batch > checkpoint["flights"]:
            min_ingestion_time = (
                flights_table.read_batches(checkpoint["flights"] + 1, last_batch)
                .agg(F.min("ingestion_time"))
                .first()[0]
            )
            start_tick = min(
                start_tick,
                _tick_at_or_after(
                    schedule, max(min_ingestion_time or start_tick, schedule.start)
                ),
            )

    while start_tick <= now:
        ticks = SnapshotSchedule(
            start_tick,
            min(now, start_tick + (_TICKS_PER_SCAN - 1) * schedule.step),
            schedule.step,
        )
        base_df = enrich_flights(warehouse.recent_flights(start_tick, last_batch), hub)
        kpis_df = build_unified_timeline(
            aggregate_by_tick_span(base_df, ticks, breakdowns=True), ticks
        )
        progress = {
            job_id: {"tick": ticks.times[-1].isoformat(), "flights": last_batch}
        }
        report = store_snapshots(kpi_table, kpis_df, ticks.times, progress)
        for tick in ticks.times:
            logger.info("snapshot %s: %d rows", tick, report.rows_at.get(tick, 0))
        start_tick = ticks.times[-1] + schedule.step


def _tick_at_or_after(schedule: Schedule, timestamp: datetime) -> datetime:
    return timestamp + (schedule.start - timestamp) % schedule.step
