"""The scheduled ETL job, from the feed or its landed pages to a persisted KPI snapshot.

A failing stage raises an exception and aborts the remaining stages. Every stage is idempotent, so the scheduler can
retry the job with the same ``as_of``.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.config import DEFAULT_HUB, PaginationConfig
from offblock.functions.times import timestamp
from offblock.jobs.extract import extracting
from offblock.jobs.load import (
    LoadReport,
    extract_and_load,
    validate_records,
    load_extraction,
)
from offblock.jobs.snapshots import SnapshotReport, store_snapshots
from offblock.jobs.views import KPI_VIEW
from offblock.jobs.warehouse import Warehouse
from offblock.operators.pages import compute_poll_request_stats
from offblock.session import cached
from offblock.sources.feed import PollingConfig, Transport, read_feed
from offblock.sources.table import partition_filter


@dataclass(frozen=True)
class RunReport:
    """Row counts from the load and snapshot stages."""

    load: LoadReport
    snapshot: SnapshotReport


def run_etl(
    warehouse: Warehouse,
    pages: DataFrame,
    as_of: datetime,
    hub: str = DEFAULT_HUB,
    paging: PaginationConfig = PaginationConfig(),
) -> RunReport:
    """Extract and load landed pages, publish the views, and take a snapshot."""
    load_report = extract_and_load(warehouse.create(), pages, hub, paging)
    return RunReport(load_report, _transform_and_snapshot(warehouse, as_of, hub))


def run_live_etl(
    warehouse: Warehouse,
    feed: Transport,
    as_of: datetime,
    polling: PollingConfig = PollingConfig(),
) -> RunReport:
    """Poll the feed, land and load its responses, publish the views, take a snapshot, and log each poll."""
    hub = polling.only_hub()
    responses = read_feed(feed, polling)
    landed_pages = warehouse.create().feed_pages.create().append(responses)
    # The load reuses the cached validated records, so they are cleaned only once for both the load and the poll log.
    with extracting(landed_pages, polling.paging) as extraction, cached(
        validate_records(extraction.records, hub)
    ) as validated_df:
        report = RunReport(
            load_extraction(warehouse, extraction, hub),
            _transform_and_snapshot(warehouse, as_of, hub),
        )
        poll_stats = compute_poll_request_stats(
            extraction.pages, polling.paging, polling.backoff_seconds
        )
        _log_polls(warehouse, poll_stats, validated_df, as_of, report.snapshot)
    return report


def _transform_and_snapshot(
    warehouse: Warehouse, as_of: datetime, hub: str
) -> SnapshotReport:
    warehouse.publish_views(as_of, hub)
    return store_snapshots(
        warehouse.kpi_metrics, warehouse.spark.table(KPI_VIEW), [as_of]
    )


def _log_polls(
    warehouse: Warehouse,
    poll_stats: DataFrame,
    validated_df: DataFrame,
    as_of: datetime,
    snapshot: SnapshotReport,
) -> None:
    """Upsert one poll log entry per poll.

    Inserted flights are counted by their stored ``poll_id``, so a retry logs the same counts as a single clean run.
    """
    flights = warehouse.flights
    poll_log = warehouse.poll_log.create()
    partitions = flights.periods_of(validated_df)
    for count_col, df in {
        "extracted": validated_df,
        "inserted": flights.read(partition_filter(partitions)),
    }.items():
        poll_stats = poll_stats.join(
            df.groupBy("poll_id").agg(F.count("*").alias(count_col)), "poll_id", "left"
        ).fillna(0, count_col)
    run_columns = {
        "calculated_at": timestamp(as_of),
        "snapshot_rows": F.lit(snapshot.inserted),
    }
    with cached(poll_stats.withColumns(run_columns)) as entries:
        last_batch = poll_log.last_batch()
        poll_log.publish(
            entries,
            last_batch,
            replaced=poll_log.matching(
                entries, [poll_log.period_at(as_of)], last_batch
            ),
        )
