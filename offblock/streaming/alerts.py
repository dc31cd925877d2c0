"""Streaming alerts on KPI snapshots."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offblock.functions.metrics import ON_TIME_ARRIVAL
from offblock.operators.history import (
    detect_band_changes,
    latest_snapshot,
    get_kpi_readings,
)
from offblock.schemas import KPI_METRICS_SCHEMA
from offblock.session import cached
from offblock.sources.table import MONTH_PREFIX_LENGTH, VersionedTable, PartitionedTable
from offblock.streaming.batches import for_each_batch, publish_idempotently

_ALERT_KEY = ["airline_iata", "window_type"]
_BAND_ALERTS_SCHEMA = """
    airline_iata string, window_type string, calculated_at timestamp_ntz, previous_band string,
    band string, previous_ota_pct decimal(12,2), ota_pct decimal(12,2)
"""


def alert_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of colour-band change alerts at ``path``."""
    return PartitionedTable(
        spark,
        path,
        _BAND_ALERTS_SCHEMA,
        "calculated_at",
        [*_ALERT_KEY, "calculated_at"],
        MONTH_PREFIX_LENGTH,
    )


def alert_on_band_changes(
    kpi_metrics: DataFrame, table: PartitionedTable, every: timedelta | None = None
) -> StreamingQuery:
    """Write an alert whenever an airline's on-time arrival rate moves to a different colour band.

    In-order snapshots need only the latest reading of each series and only append alerts. If a snapshot arrives
    late or is rewritten, the alerts for its series are recomputed from the full history and replaced.
    """
    history_table = PartitionedTable(
        table.spark,
        f"{table.path}/_state/readings",
        KPI_METRICS_SCHEMA,
        "calculated_at",
        unit=MONTH_PREFIX_LENGTH,
    ).create()
    latest_table = VersionedTable(
        table.spark,
        f"{table.path}/_state/latest",
        KPI_METRICS_SCHEMA,
        "calculated_at",
        unit=MONTH_PREFIX_LENGTH,
    ).create()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = latest_table.read()
        earliest_times_df = batch_df.groupBy(*_ALERT_KEY).agg(
            F.min("calculated_at").alias("first")
        )
        with cached(batch_df), cached(
            earliest_times_df.join(latest_df, _ALERT_KEY)
            .filter("first <= calculated_at")
            .select(*_ALERT_KEY)
        ) as late_keys_df:
            metrics_df, stale_alerts_df = batch_df.unionByName(latest_df), None
            if latest_table.last_batch() and not late_keys_df.isEmpty():
                metrics_df = metrics_df.unionByName(
                    history_table.read().join(late_keys_df, _ALERT_KEY, "left_semi")
                )
                stale_alerts_df = table.read().join(
                    late_keys_df, _ALERT_KEY, "left_semi"
                )
            # Commit the state tables last so that a retried micro-batch sees the same starting state.
            publish_idempotently(
                table,
                batch_id,
                detect_band_changes(get_kpi_readings(metrics_df)),
                stale_alerts_df,
            )
            publish_idempotently(history_table, batch_id, batch_df)
            publish_idempotently(
                latest_table, batch_id, latest_snapshot(batch_df.unionByName(latest_df))
            )

    return for_each_batch(
        kpi_metrics.filter(F.col("metric_name") == ON_TIME_ARRIVAL),
        table,
        write_batch,
        every,
    )
