"""Streaming jobs, each run over the input tables until all available data has been processed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.config import DEFAULT_HUB, SnapshotSchedule
from offblock.functions.times import timestamp
from offblock.jobs.warehouse import Warehouse
from offblock.plans.common import DEFAULT_AS_OF, create_scratch_warehouse
from offblock.schemas import KPI_COLUMNS
from offblock.session import create_scratch_dir
from offblock.sources.inputs import stream_input
from offblock.streaming import alerts, flights, ingest, rates, snapshots


def stream_ingest(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Ingest the record stream and return the resulting flights table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    records = stream_input(spark, data_dir, "feed_records")
    ingest.ingest_records(records, warehouse, hub, every=None).awaitTermination()
    return warehouse.read_flights()


def stream_snapshots(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Compute KPI snapshots from the flight stream at 15-minute intervals over the hour ending at ``as_of``."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    schedule = snapshots.Schedule(as_of - timedelta(hours=1), as_of)
    snapshots.snapshot_flight_stream(
        stream_input(spark, data_dir, "flights"), warehouse, schedule, hub
    )
    return warehouse.kpi_metrics.read().select(*KPI_COLUMNS)


def continuous_warehouse(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Compute KPI snapshots of the stored flights for the hour ending at ``as_of`` while ingesting the record stream."""
    warehouse = create_scratch_warehouse(spark, data_dir, with_history=True)
    schedule = SnapshotSchedule(as_of - timedelta(hours=1), as_of)
    records = stream_input(spark, data_dir, "feed_records")
    snapshots.run_warehouse(
        records, warehouse, snapshots.Schedule(schedule.start, schedule.end), hub
    )
    is_snapshot_time = F.col("calculated_at").isin(*map(timestamp, schedule.times))
    return warehouse.kpi_metrics.read().filter(is_snapshot_time).select(*KPI_COLUMNS)


def stream_dedupe(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Build a deduplicated change feed that emits each status of each flight exactly once."""
    table = flights.status_feed_table(spark, create_scratch_dir(spark, "statuses"))
    flights.announce_statuses(
        stream_input(spark, data_dir, "feed_records"), table, hub
    ).awaitTermination()
    return table.read()


def stream_flight_board(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Build the flight board with each flight's latest known status and times."""
    table = flights.board_table(spark, create_scratch_dir(spark, "board"))
    flights.update_board(
        stream_input(spark, data_dir, "feed_records"), table, hub
    ).awaitTermination()
    return flights.read_board(table)


def stream_takeoff_landing_match(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Match takeoff events to landing events to compute actual flight durations."""
    table = flights.flown_times_table(spark, create_scratch_dir(spark, "flown-times"))
    records = stream_input(spark, data_dir, "feed_records")
    flights.match_takeoffs_and_landings(records, table, hub).awaitTermination()
    return table.read()


def stream_hourly_congestion(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Aggregate the hub's movement count, late movement count and mean delay per hourly window and leg."""
    table = rates.congestion_table(spark, create_scratch_dir(spark, "congestion"))
    rates.track_congestion(
        stream_input(spark, data_dir, "flights"), table, hub
    ).awaitTermination()
    return table.read()


def stream_sliding_ota(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Compute each airline's on-time arrival rate over a 24-hour window that slides every hour."""
    table = rates.sliding_ota_table(spark, create_scratch_dir(spark, "sliding-ota"))
    rates.track_sliding_ota(
        stream_input(spark, data_dir, "flights"), table, hub
    ).awaitTermination()
    return rates.read_sliding_ota(table)


def stream_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever an airline's on-time arrival rate moves to a different colour band."""
    table = alerts.alert_table(spark, create_scratch_dir(spark, "alerts"))
    alerts.alert_on_band_changes(
        stream_input(spark, data_dir, "kpi_metrics"), table
    ).awaitTermination()
    return table.read()
