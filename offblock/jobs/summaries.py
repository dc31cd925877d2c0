"""Materialized daily aggregates that serve queries without rescanning the flights table."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.config import DEFAULT_HUB
from offblock.functions.flights import LEGS
from offblock.functions.times import day_of, timestamp
from offblock.operators.base import enrich_flights
from offblock.operators.estimates import build_daily_code_sketches
from offblock.operators.rollup import build_daily_rollup
from offblock.sources.table import MONTH_PREFIX_LENGTH, VersionedTable, PartitionedTable

logger = logging.getLogger(__name__)

_DAILY_ROLLUP_SCHEMA = """
    day date, airline_iata string, route string, leg string, flights bigint, eligible bigint,
    on_time bigint, delay_count bigint, delay_sum_min double, max_delay_min double
"""
_CODE_SKETCH_SCHEMA = (
    "day_start timestamp_ntz, airline_iata string, flights bigint, codes binary"
)


def rollup_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of punctuality counts per day, airline, route and leg."""
    return PartitionedTable(
        spark, path, _DAILY_ROLLUP_SCHEMA, "day", ["day"], MONTH_PREFIX_LENGTH
    )


def refresh_rollup(
    flights_table: PartitionedTable,
    target_table: PartitionedTable,
    stored_before: datetime | None = None,
    hub: str = DEFAULT_HUB,
) -> int:
    """Incrementally refresh the rollup from the flights ingested before ``stored_before`` (default: all flights).

    Only days with a flight inserted, updated or deleted since the last refresh are recomputed, and the result
    matches a full rebuild. The checkpoint is committed together with the rows, which prevents double counting.
    Returns the number of rows written.
    """
    source_version = flights_table.last_batch()
    cutoff = stored_before or datetime.max
    ingestion_time = F.col("ingestion_time")
    checkpoint = target_table.create().progress("rollup")
    is_affected_day = pruning_filter = F.lit(True)
    source_path = flights_table.files.absolute(flights_table.path)
    # Batch numbers are table-specific, so a different source (such as a compacted copy) triggers a full rebuild.
    if checkpoint and checkpoint["source"] == source_path:
        changes_df = flights_table.read_batches(
            checkpoint["flights"] + 1, source_version, changes=("add", "remove")
        )
        lower_bound, upper_bound = sorted(
            [datetime.fromisoformat(checkpoint["stored_before"]), cutoff]
        )
        if lower_bound < upper_bound:
            is_between_cutoffs = (ingestion_time >= timestamp(lower_bound)) & (
                ingestion_time < timestamp(upper_bound)
            )
            changes_df = changes_df.union(
                flights_table.read(through=source_version).filter(is_between_cutoffs)
            )
        affected_days = _event_days(enrich_flights(changes_df, hub))
        if not affected_days:
            return 0
        is_affected_day = F.unix_date("day").isin(*affected_days)
        pruning_filter = F.unix_date("last_day") >= min(affected_days)

    flights_df = flights_table.read(pruning_filter, source_version).filter(
        ingestion_time < timestamp(cutoff)
    )
    rollup_df = build_daily_rollup(enrich_flights(flights_df, hub)).filter(
        is_affected_day
    )
    target_version = target_table.last_batch()
    replaced_days_df = (
        target_table.read(through=target_version)
        .filter(is_affected_day)
        .select("day")
        .distinct()
    )
    progress = {
        "rollup": {
            "source": source_path,
            "flights": source_version,
            "stored_before": cutoff.isoformat(),
        }
    }
    rows_written = target_table.publish(
        rollup_df, target_version, replaced_days_df, progress
    ).added
    logger.info("refreshed the rollup; %d rows written", rows_written)
    return rows_written


def code_sketch_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of flight-code sketches per day and airline."""
    return VersionedTable(
        spark, path, _CODE_SKETCH_SCHEMA, "day_start", unit=MONTH_PREFIX_LENGTH
    )


def write_code_sketches(
    flights_df: DataFrame,
    table: VersionedTable,
    day_boundary: datetime,
    hub: str = DEFAULT_HUB,
) -> int:
    """Rebuild the sketches, starting each day at the time of day of ``day_boundary``."""
    return (
        table.create()
        .overwrite(
            build_daily_code_sketches(enrich_flights(flights_df, hub), day_boundary)
        )
        .added
    )


def _event_days(enriched_df: DataFrame) -> list[int]:
    """Return the flights' distinct event dates as epoch days. One value per calendar day is safe to collect."""
    days_df = enriched_df.select(
        F.explode(F.array(*[F.unix_date(day_of(leg.event)) for leg in LEGS])).alias(
            "day"
        )
    )
    return days_df.agg(F.collect_set("day")).first()[0]
