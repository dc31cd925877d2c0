"""Streaming ingestion into the flights table."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offblock.config import DEFAULT_HUB, POLL_INTERVAL
from offblock.jobs.load import LoadReport, extract_and_load
from offblock.jobs.warehouse import Warehouse
from offblock.operators.records import (
    POLL_ORDER,
    OBSERVATION_ORDER,
    clean_records,
    dedupe_observations,
    flatten_records,
    is_valid,
    observation_key,
)
from offblock.operators.skew import first_per_key, skew_safe_join
from offblock.schemas import FEED_COLUMNS, FLIGHT_KEY
from offblock.session import cached, repartition_by_row_count
from offblock.sources.feed import PollingConfig, Transport, read_feed
from offblock.sources.ids import with_new_ids
from offblock.sources.table import partition_filter
from offblock.streaming.batches import for_each_batch

logger = logging.getLogger(__name__)


def log_cycle(cycle: int, report: LoadReport) -> None:
    """Log a cycle's load report. This is the default ``on_cycle`` callback."""
    logger.info("cycle %d: %s", cycle, report)


def ingest_records(
    records: DataFrame,
    warehouse: Warehouse,
    hub: str = DEFAULT_HUB,
    every: timedelta | None = POLL_INTERVAL,
    on_cycle: Callable[[int, LoadReport], object] = log_cycle,
) -> StreamingQuery:
    """Load a stream of raw records into the flights table and pass each cycle's row counts to ``on_cycle``.

    Each flight is stored from its earliest observation by poll time, not by ingestion order. If an earlier poll
    arrives late, the row written by this service is updated. Rows from other writers are never modified.
    """

    def write_batch(batch_df: DataFrame, cycle: int) -> None:
        on_cycle(cycle, load_micro_batch(warehouse, batch_df, hub))

    return for_each_batch(records, warehouse.flights, write_batch, every)


def ingest_polls(
    feed: Transport,
    warehouse: Warehouse,
    polling: PollingConfig = PollingConfig(),
    every: timedelta | None = POLL_INTERVAL,
    on_cycle: Callable[[int, LoadReport], object] = log_cycle,
) -> StreamingQuery:
    """Continuously poll a feed and load the results. A failed poll only affects its own cycle.

    Raw responses are persisted to the warehouse and loaded from there, so the feed is only queried once per poll.
    """
    landing_table = warehouse.feed_pages
    hub = polling.only_hub()

    def write_batch(batch_df: DataFrame, cycle: int) -> None:
        on_cycle(
            cycle,
            extract_and_load(
                warehouse, landing_table.append(batch_df), hub, polling.paging
            ),
        )

    return for_each_batch(read_feed(feed, polling), landing_table, write_batch, every)


def load_micro_batch(
    warehouse: Warehouse, records: DataFrame, hub: str = DEFAULT_HUB
) -> LoadReport:
    """Load one micro-batch of raw records. Batches may arrive out of order, contain partial polls or be replayed."""
    table = warehouse.flights.create()
    deduped_df = dedupe_observations(
        repartition_by_row_count(flatten_records(records), ["record_id"])
    )
    cleaned_df = clean_records(
        deduped_df.withColumn("observation", F.array(*observation_key()))
    )

    with cached(cleaned_df.withColumn("valid", is_valid(hub))) as observations_df:
        total_count, valid_count, days, min_poll_id, max_poll_id = observations_df.agg(
            F.count("*"),
            F.count_if("valid"),
            F.collect_set(table.period()),
            F.min("poll_id"),
            F.max("poll_id"),
        ).first()
        in_poll_range = F.col("poll_id").between(min_poll_id, max_poll_id)
        inserted_count = _log_and_upsert_observations(
            warehouse, observations_df, days, in_poll_range
        )
    return LoadReport(total_count, inserted_count, skipped=valid_count - inserted_count)


def _log_and_upsert_observations(
    warehouse: Warehouse,
    observations_df: DataFrame,
    days: list[str],
    in_poll_range: Column,
) -> int:
    """Log observations of flights owned by this service, then upsert flights that are new or have earlier data.

    Later observations are logged too, because late-arriving records from a poll can still invalidate the first
    one. Duplicate log entries are harmless. Returns the number of inserted flights.
    """
    table = warehouse.flights
    log_table = warehouse.observations.create()
    keyed_df = observations_df.dropna(subset=FLIGHT_KEY)
    last_batch = table.last_batch()
    existing_df = table.matching(
        keyed_df.select(*FLIGHT_KEY).distinct(), days, last_batch
    ).select(
        *FLIGHT_KEY, F.col("id").alias("stored_id"), "ingestion_time", "streamed_from"
    )
    joined_df = skew_safe_join(keyed_df, existing_df, FLIGHT_KEY, "left")
    is_new = F.col("stored_id").isNull()
    owned_df = joined_df.filter(is_new | F.col("streamed_from").isNotNull())
    # New flights depend only on this batch's polls, so Parquet statistics can skip the rest of the log.
    prior_entries_df = log_table.read(partition_filter(days)).filter(in_poll_range)
    logged_df = log_table.append(owned_df.withColumn("contests", _precedes_stored()))

    def resolve_from_log(entries_df: DataFrame, flights_df: DataFrame) -> DataFrame:
        keys_df = flights_df.select(*FLIGHT_KEY, "stored_id").distinct()
        matched_df = skew_safe_join(entries_df.drop("stored_id"), keys_df, FLIGHT_KEY)
        return _get_first_observations(
            first_per_key(matched_df, ["poll_id", "observation"], POLL_ORDER)
        )

    # The batch is already deduplicated. Only split or replayed polls need to be merged with the log.
    if prior_entries_df.isEmpty():
        new_df = _get_first_observations(
            _repartition_by_flight(logged_df.filter(is_new & in_poll_range))
        )
    else:
        new_df = resolve_from_log(
            prior_entries_df.union(logged_df.filter(in_poll_range)),
            logged_df.filter(is_new),
        )
    upserts_df = with_new_ids(new_df, FLIGHT_KEY, table)
    replaced_df = None
    conflicts_df = logged_df.filter("contests")
    if conflict_days := table.periods_of(conflicts_df):
        upserts_df = upserts_df.unionByName(
            resolve_from_log(
                log_table.read(partition_filter(conflict_days)), conflicts_df
            )
        )
        replaced_df = table.matching(conflicts_df, conflict_days, last_batch)
    commit = table.publish(upserts_df, last_batch, replaced_df)
    if replaced_df is None:
        return commit.added
    return (
        table.read_batches(commit.batch, commit.batch)
        .join(replaced_df, "id", "left_anti")
        .count()
    )


def _precedes_stored() -> Column:
    """Check whether an observation precedes the stored row's source record, by poll time or within the same poll."""
    source = F.col("streamed_from")
    is_earlier_in_time = F.struct(*OBSERVATION_ORDER) < F.struct(
        F.col("ingestion_time"), source["record_id"]
    )
    is_earlier_in_poll = F.struct(*POLL_ORDER) < F.struct(
        source["direction"], source["record_id"]
    )
    return source.isNotNull() & (
        is_earlier_in_time
        | (is_earlier_in_poll & (F.col("poll_id") == source["poll_id"]))
    )


def _repartition_by_flight(entries_df: DataFrame) -> DataFrame:
    """Rebalance log entries by flight into evenly sized partitions; a single input split can be too large to sort.

    Spark can only split a skewed flight's partition if the shuffle column differs from the downstream grouping keys.
    """
    return (
        entries_df.withColumn("_flight", F.hash(*FLIGHT_KEY))
        .hint("rebalance", "_flight")
        .drop("_flight")
    )


def _get_first_observations(observations_df: DataFrame) -> DataFrame:
    """Build each flight's row from its first valid observation. The input must be deduplicated within each poll."""
    return first_per_key(
        observations_df.filter("valid"), FLIGHT_KEY, OBSERVATION_ORDER
    ).select(
        F.col("stored_id").alias("id"),
        *FEED_COLUMNS,
        F.col("polled_at").alias("ingestion_time"),
        F.struct("poll_id", *POLL_ORDER).alias("streamed_from"),
    )
