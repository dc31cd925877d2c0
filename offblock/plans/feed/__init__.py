"""Queries over the raw feed: pages, records and flight observations."""

from pyspark.sql import DataFrame, SparkSession

from offblock.config import DEFAULT_HUB, PaginationConfig
from offblock.jobs import extract
from offblock.operators import feed_quality, pages, records, sightings
from offblock.plans.common import read_records
from offblock.schemas import FEED_COLUMNS
from offblock.session import (
    materialize,
    repartition_by_row_count,
    create_scratch_dir,
    ensure_parallelism,
)
from offblock.sources.feed import PollingConfig, RecordedFeed, read_feed
from offblock.sources.inputs import read_input


def extract_feed(
    spark: SparkSession,
    data_dir: str,
    pagination: PaginationConfig = PaginationConfig(),
) -> DataFrame:
    """Extract ordered, deduplicated raw records from each successful poll's paginated and retried responses."""
    extracted, _ = extract.extract_feed(
        read_input(spark, data_dir, "feed_pages"), pagination
    )
    return extracted


def live_feed_read(
    spark: SparkSession, data_dir: str, polling: PollingConfig = PollingConfig()
) -> DataFrame:
    """Replay the recorded pages through the feed reader, with pagination and retries, and return the records."""
    responses = read_feed(
        RecordedFeed(read_input(spark, data_dir, "feed_pages")), polling
    )
    parsed = materialize(
        pages.parse_responses(responses, polling.paging).drop("body"), "responses"
    )
    extracted = pages.extract_records(
        parsed, pages.get_requested_pages(parsed, polling.paging)
    )
    return extracted.select(
        "poll_id", "polled_at", *pages.PAGE_RECORD_ORDER, *FEED_COLUMNS
    )


def unwrap_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid responses into one row per raw record, and quarantine the rest with a failure reason."""
    quarantine = extract.page_quarantine_table(
        spark, create_scratch_dir(spark, "failed-responses")
    )
    parsed = extract.parse_pages(read_input(spark, data_dir, "feed_pages"), quarantine)
    return parsed.select("response_id", "position", *pages.PAGE_KEY, *FEED_COLUMNS)


def poll_outcomes(
    spark: SparkSession,
    data_dir: str,
    pagination: PaginationConfig = PaginationConfig(),
) -> DataFrame:
    """Summarize whether each poll succeeded, with its attempt, page and record counts."""
    responses = pages.validate_responses(
        ensure_parallelism(read_input(spark, data_dir, "feed_pages")), pagination
    )
    return pages.summarize_poll_outcomes(
        materialize(responses.drop("body", "records"), "responses"), pagination
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the feed, and when each was first seen."""
    responses = pages.validate_responses(
        read_input(spark, data_dir, "feed_pages").distinct()
    )
    return feed_quality.detect_schema_drift(responses)


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each poll's records within and across its departure and arrival lists."""
    flattened = records.flatten_records(read_input(spark, data_dir, "feed_records"))
    record_keys = flattened.select(
        "record_id", "poll_id", "direction", *records.OBSERVATION_KEY
    )
    return records.dedupe_observations(
        repartition_by_row_count(record_keys, ["record_id"]).distinct()
    )


def normalize_flights(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Normalize the hub's raw records into clean, typed flight rows."""
    return records.normalize_flights(read_records(spark, data_dir), hub)


def rejected_records(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Quarantine the records that ingestion rejects, and read them back with the rejection reason."""
    quarantine = extract.record_quarantine_table(
        spark, create_scratch_dir(spark, "rejected-records")
    )
    extract.quarantine_records(
        read_input(spark, data_dir, "feed_records"), quarantine, hub
    )
    rejected = records.flatten_records(quarantine.read())
    return rejected.select(
        "record_id", "poll_id", "reason", *records.VALIDATION_COLUMNS
    )


def feed_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how cleaning affects each feed field, per day."""
    return feed_quality.profile_field_quality(read_records(spark, data_dir))


def load_counts(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Count the received, extracted, valid, inserted and skipped records per poll."""
    return sightings.load_counts(
        read_records(spark, data_dir), read_input(spark, data_dir, "flights"), hub
    )


def first_write_bias(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Measure how much first-write-wins ingestion biases each airline's on-time arrival rate."""
    return sightings.compute_first_write_bias(read_records(spark, data_dir), hub)


def flight_status_history(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Build each flight's status history as validity intervals (SCD Type 2)."""
    return sightings.build_flight_status_history(read_records(spark, data_dir), hub)


def reporting_lag(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Measure the lag between an arrival and its appearance in the feed, per airline."""
    return sightings.compute_reporting_lag(read_records(spark, data_dir), hub)


def feed_reconciliation(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Reconcile both feeds against the flights table, reporting missing flights and mismatched fields."""
    with extract.extracting(read_input(spark, data_dir, "feed_pages")) as extraction:
        extracted = materialize(extraction.records, "extracted")
    flights = read_input(spark, data_dir, "flights")
    return sightings.reconcile_flights(
        read_records(spark, data_dir), extracted, flights, hub
    )
