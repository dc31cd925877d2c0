"""Jobs that load the flights table."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.config import DEFAULT_HUB, PaginationConfig
from offblock.jobs.extract import ExtractionResult, extracting
from offblock.jobs.warehouse import Warehouse
from offblock.operators.pages import PAGE_RECORD_ORDER
from offblock.operators.records import (
    VALIDATION_COLUMNS,
    DETAIL_COLUMNS,
    OBSERVATION_ORDER,
    clean_records,
    flatten_records,
    is_valid,
)
from offblock.operators.skew import first_per_key, last_per_key
from offblock.schemas import FEED_COLUMNS, FLIGHT_KEY
from offblock.session import cached, ensure_parallelism
from offblock.sources.ids import with_new_ids
from offblock.sources.table import PartitionedTable

logger = logging.getLogger(__name__)

_EXTRACTION_ORDER = ["polled_at", "poll_id", *PAGE_RECORD_ORDER]


@dataclass(frozen=True)
class LoadReport:
    """Record counts for a load. Each valid ``extracted`` record is either ``inserted`` or ``skipped`` as a duplicate.

    A failed poll is missing a page and yields no records. A truncated poll hit a page limit and yields partial results.
    """

    extracted: int
    inserted: int
    skipped: int
    failed_polls: int = 0
    truncated_polls: int = 0


@dataclass(frozen=True)
class UpsertReport:
    """Counts of flights inserted and of existing flights updated by a later observation."""

    inserted: int
    updated: int


def load_records(
    warehouse: Warehouse, records: DataFrame, hub: str = DEFAULT_HUB
) -> LoadReport:
    """Append the flights in raw ``records`` that are not already in the table.

    Uses first-write-wins semantics: a flight first observed as scheduled never gets its actual times, so it is
    excluded from rate metrics. ``upsert_latest_state`` is the alternative, and ``compute_first_write_bias``
    measures the difference.
    """
    validated_df = validate_records(
        flatten_records(ensure_parallelism(records)), hub, OBSERVATION_ORDER
    )
    return _append_new_flights(warehouse.flights, validated_df, OBSERVATION_ORDER)


def extract_and_load(
    warehouse: Warehouse,
    pages: DataFrame,
    hub: str = DEFAULT_HUB,
    paging: PaginationConfig = PaginationConfig(),
) -> LoadReport:
    """Append new flights from every successful poll in ``pages``, with first-write-wins semantics."""
    with extracting(pages, paging) as extraction:
        return load_extraction(warehouse, extraction, hub)


def load_extraction(
    warehouse: Warehouse, extraction: ExtractionResult, hub: str = DEFAULT_HUB
) -> LoadReport:
    """Append the extracted flights that are not already in the table."""
    report = _append_new_flights(
        warehouse.flights, validate_records(extraction.records, hub), _EXTRACTION_ORDER
    )
    return replace(
        report,
        failed_polls=extraction.failed_polls,
        truncated_polls=extraction.truncated_polls,
    )


def validate_records(
    flattened_df: DataFrame,
    hub: str = DEFAULT_HUB,
    order: list[str] = _EXTRACTION_ORDER,
) -> DataFrame:
    """Return every record with its ``order`` columns and a ``valid`` flag, cleaning only the validation columns."""
    return clean_records(
        flattened_df.select(*order, *FEED_COLUMNS), VALIDATION_COLUMNS
    ).withColumn("valid", is_valid(hub))


def upsert_latest_state(
    warehouse: Warehouse, records: DataFrame, hub: str = DEFAULT_HUB
) -> UpsertReport:
    """Upsert each flight's latest observation if it is new or newer than the stored row, preserving existing ids.

    Only changed flights are written. Flights modified by a concurrent writer are compared again and retried.
    """
    table = warehouse.flights.create()
    valid_df = clean_records(
        flatten_records(ensure_parallelism(records)), VALIDATION_COLUMNS
    ).filter(is_valid(hub))
    write_results = []
    with cached(
        _to_flight_rows(
            last_per_key(valid_df.drop("poll_id"), FLIGHT_KEY, OBSERVATION_ORDER)
        )
    ) as latest_df:
        periods = table.periods_of(latest_df)
        while not write_results or write_results[-1].overtaken:
            read_version = table.last_batch()
            existing_df = table.matching(latest_df, periods, read_version).select(
                *FLIGHT_KEY, "id", F.struct("*").alias("stored")
            )
            is_new_or_updated = F.col("id").isNull() | (
                F.col("ingestion_time") > F.col("stored.ingestion_time")
            )
            with cached(
                latest_df.join(existing_df, FLIGHT_KEY, "left").filter(
                    is_new_or_updated
                )
            ) as changes_df:
                updates_df = changes_df.filter(F.col("id").isNotNull())
                inserts_df = with_new_ids(
                    changes_df.filter(F.col("id").isNull()), FLIGHT_KEY, table
                )
                write_results.append(
                    table.publish(
                        updates_df.unionByName(inserts_df),
                        read_version,
                        replaced=updates_df.select("stored.*"),
                    )
                )
    updated_count = sum(result.removed for result in write_results)
    report = UpsertReport(
        sum(result.added for result in write_results) - updated_count, updated_count
    )
    logger.info("%s", report)
    return report


def _append_new_flights(
    table: PartitionedTable, validated_df: DataFrame, order: list[str]
) -> LoadReport:
    # Include invalid records in the grouping so they are counted in the same pass.
    with cached(
        first_per_key(validated_df, ["valid", *FLIGHT_KEY], order, records=F.count("*"))
    ) as deduped_df:
        extracted_count, valid_count, periods = deduped_df.agg(
            F.zeroifnull(F.sum("records")),
            F.zeroifnull(F.sum(F.when(F.col("valid"), F.col("records")))),
            F.collect_set(F.when(F.col("valid"), table.period())),
        ).first()
        read_version = table.create().last_batch()
        new_flights_df = _to_flight_rows(
            table.unseen(deduped_df.filter("valid"), periods, read_version)
        )
        inserted_count = table.publish(
            with_new_ids(new_flights_df, FLIGHT_KEY, table), read_version
        ).added
    report = LoadReport(
        extracted_count, inserted_count, skipped=valid_count - inserted_count
    )
    logger.info("%s", report)
    return report


def _to_flight_rows(deduped_df: DataFrame) -> DataFrame:
    """Clean the detail columns. This is deferred until after deduplication, which drops most observations."""
    return clean_records(deduped_df, DETAIL_COLUMNS).withColumnRenamed(
        "polled_at", "ingestion_time"
    )
