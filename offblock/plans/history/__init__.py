"""KPI history queries: stored snapshots, backfilled rankings and daily aggregates."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.config import DEFAULT_HUB, SnapshotSchedule
from offblock.functions.metrics import CORE_METRICS
from offblock.jobs import snapshots, summaries
from offblock.operators import delays, history, reports
from offblock.plans.common import DEFAULT_AS_OF, read_base, create_scratch_warehouse
from offblock.session import create_scratch_dir
from offblock.sources.inputs import read_input

_ONE_DAY = timedelta(days=1)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored value of each KPI series."""
    return history.latest_snapshot(read_input(spark, data_dir, "kpi_metrics"))


def latest_kpis_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest stored core KPIs to wide format, without scanning the flights table."""
    return reports.pivot_kpis(latest_snapshot(spark, data_dir), CORE_METRICS)


def rank_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the airlines that moved up, moved down, entered or left the ranking between consecutive snapshots."""
    return history.rank_movements(read_input(spark, data_dir, "kpi_metrics"))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the 15-minute snapshot schedule."""
    return history.find_snapshot_gaps(read_input(spark, data_dir, "kpi_metrics"))


def compact_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the KPI history to one row per interval with an unchanged value, and read it back."""
    table = snapshots.compact_history_table(
        spark, create_scratch_dir(spark, "compact-history")
    )
    snapshots.compact_history(read_input(spark, data_dir, "kpi_metrics"), table)
    return table.read()


def flights_with_known_kpi(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Join each flight to its airline's 30-day on-time arrival rate as of its scheduled departure."""
    flights = history.join_kpi_as_of(
        read_base(spark, data_dir, hub), read_input(spark, data_dir, "kpi_metrics")
    )
    return flights.select(
        "id",
        "flight_iata",
        "airline_iata",
        "scheduled_departure",
        F.col("known_value").alias("known_ota_pct"),
        "known_at",
        "arrival_delay_min",
    )


def backfill_snapshots(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
    days: int = 31,
) -> DataFrame:
    """Backfill point-in-time daily rankings up to ``as_of``, using only the data available on each day."""
    table = snapshots.ranking_history_table(
        spark, create_scratch_dir(spark, "rankings")
    )
    schedule = SnapshotSchedule(as_of - (days - 1) * _ONE_DAY, as_of, _ONE_DAY)
    snapshots.backfill_rankings(
        read_input(spark, data_dir, "flights"), table, schedule, hub
    )
    return table.read()


def daily_rollup_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Build the daily rollup up to one day before ``as_of``, then incrementally refresh it with flights stored since."""
    flights = create_scratch_warehouse(spark, data_dir).flights
    table = summaries.rollup_table(spark, create_scratch_dir(spark, "rollup"))
    summaries.refresh_rollup(flights, table, stored_before=as_of - _ONE_DAY, hub=hub)
    summaries.refresh_rollup(flights, table, hub=hub)
    return table.read()


def rolling_ota(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Compute each airline's daily and rolling seven-day on-time arrival rate, with the week-over-week change."""
    return delays.rolling_ota(read_base(spark, data_dir, hub))
