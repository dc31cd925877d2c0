"""Jobs that write and maintain the KPI snapshot history."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.config import DEFAULT_HUB, SnapshotSchedule
from offblock.functions.times import timestamp
from offblock.jobs.warehouse import Warehouse
from offblock.operators import history
from offblock.operators.base import enrich_flights
from offblock.operators.kpis import unified_kpis
from offblock.operators.timeline import build_ranking_timeline, aggregate_by_tick_span
from offblock.schemas import SERIES_KEY
from offblock.session import cached
from offblock.sources.ids import with_new_ids
from offblock.sources.table import (
    MONTH_PREFIX_LENGTH,
    VersionedTable,
    PartitionedTable,
    WriteResult,
    partition_filter,
)

logger = logging.getLogger(__name__)

_RANKING_HISTORY_SCHEMA = """
    calculated_at timestamp_ntz, window_type string, airline_iata string,
    flight_count bigint, score double, airline_rank int
"""
_COMPACT_HISTORY_SCHEMA = """
    airline_iata string, metric_name string, window_type string, valid_from timestamp_ntz,
    valid_to timestamp_ntz, last_seen timestamp_ntz, metric_value decimal(12,2), snapshots bigint
"""


@dataclass(frozen=True)
class SnapshotReport:
    """Row counts for a snapshot write.

    ``unnamed`` counts rows dropped because an unknown route left their metric name null.
    ``rows_at`` counts the remaining rows by calculation time.
    """

    inserted: int
    unnamed: int
    rows_at: Mapping[datetime, int] = field(
        default_factory=dict, repr=False, compare=False
    )


def snapshot_kpis(
    warehouse: Warehouse, as_of: datetime, hub: str = DEFAULT_HUB
) -> SnapshotReport:
    """Compute the unified KPIs from the stored flights and save them as the snapshot for ``as_of``."""
    kpis_df = unified_kpis(
        enrich_flights(warehouse.create().recent_flights(as_of), hub), as_of
    )
    return store_snapshots(warehouse.kpi_metrics, kpis_df, [as_of])


def store_snapshots(
    table: PartitionedTable,
    kpis_df: DataFrame,
    snapshot_times: list[datetime],
    progress: Mapping[str, dict] | None = None,
) -> SnapshotReport:
    """Write long-format KPI rows as the snapshots for ``snapshot_times``, overwriting any existing ones."""
    with cached(kpis_df):
        counts = (
            kpis_df.groupBy("calculated_at")
            .agg(F.count("*"), F.count("metric_name"))
            .collect()
        )
        unnamed_count = sum(
            total_count - named_count for _, total_count, named_count in counts
        )
        counts_by_time = {
            calculated_at: named_count for calculated_at, _, named_count in counts
        }
        named_df = with_new_ids(
            kpis_df.dropna(subset="metric_name"),
            ["calculated_at", *SERIES_KEY],
            table.create(),
        )
        report = SnapshotReport(
            _overwrite_snapshots(table, named_df, snapshot_times, progress).added,
            unnamed_count,
            counts_by_time,
        )
    logger.info("%s", report)
    return report


def ranking_history_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of historical rankings."""
    return PartitionedTable(
        spark,
        path,
        _RANKING_HISTORY_SCHEMA,
        "calculated_at",
        ["calculated_at"],
        MONTH_PREFIX_LENGTH,
    )


def backfill_rankings(
    flights_df: DataFrame,
    table: PartitionedTable,
    schedule: SnapshotSchedule,
    hub: str = DEFAULT_HUB,
) -> int:
    """Rebuild the ranking at each scheduled time from the flights ingested by then. Other times are unchanged."""
    rankings_df = build_ranking_timeline(
        aggregate_by_tick_span(enrich_flights(flights_df, hub), schedule), schedule
    )
    write_result = _overwrite_snapshots(table.create(), rankings_df, schedule.times)
    logger.info("backfilled %d rankings into %s", len(schedule.times), table.path)
    return write_result.added


def compact_history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of validity intervals during which a KPI value was unchanged."""
    return VersionedTable(
        spark, path, _COMPACT_HISTORY_SCHEMA, "valid_from", unit=MONTH_PREFIX_LENGTH
    )


def compact_history(kpi_metrics_df: DataFrame, table: VersionedTable) -> int:
    """Overwrite ``table`` with the compacted ``kpi_metrics_df`` and return the number of rows written."""
    interval_count = (
        table.create().overwrite(history.compact_snapshots(kpi_metrics_df)).added
    )
    logger.info("compacted the history to %d periods", interval_count)
    return interval_count


def _overwrite_snapshots(
    table: PartitionedTable,
    df: DataFrame,
    snapshot_times: list[datetime],
    progress: Mapping[str, dict] | None = None,
) -> WriteResult:
    """Append ``df``, replacing any existing rows for ``snapshot_times``."""
    read_version = table.last_batch()
    existing_df = table.read(
        partition_filter({*map(table.period_at, snapshot_times)}), read_version
    ).select("calculated_at")
    replaced_times_df = existing_df.filter(
        F.col("calculated_at").isin(*map(timestamp, snapshot_times))
    ).distinct()
    return table.publish(df, read_version, replaced_times_df, progress)
