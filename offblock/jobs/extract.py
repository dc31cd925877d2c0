"""The extract step, and quarantine tables for invalid responses and rejected records."""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock import schemas
from offblock.config import DEFAULT_HUB, PaginationConfig
from offblock.operators.pages import (
    extract_records,
    is_valid_response,
    add_record_sequence,
    build_expected_pages,
    get_requested_pages,
    parse_responses,
    explode_records,
)
from offblock.operators.records import rejected_records
from offblock.session import (
    ROWS_PER_TASK,
    cached,
    materialize,
    repartition_by_row_count,
    ensure_parallelism,
)
from offblock.sources.table import MONTH_PREFIX_LENGTH, PartitionedTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractReport:
    """Extraction counts. ``extracted`` counts distinct records from successful polls, including truncated ones."""

    polls: int
    failed_polls: int
    extracted: int
    truncated_polls: int = 0


@dataclass(frozen=True)
class ExtractionResult:
    """The ``records`` from successful polls, and the ``pages`` requested by all polls."""

    records: DataFrame
    pages: DataFrame
    polls: int
    failed_polls: int
    truncated_polls: int


@contextmanager
def extracting(
    pages: DataFrame, paging: PaginationConfig = PaginationConfig()
) -> Iterator[ExtractionResult]:
    """Yield the extraction result for landed responses, caching so that parsing and pagination run only once."""
    # One small file can hold a full day of responses, so size partitions by record capacity rather than file size.
    pages_per_task = math.ceil(ROWS_PER_TASK / paging.page_size)
    parsed_df = parse_responses(
        repartition_by_row_count(pages, ["response_id"], pages_per_task), paging
    ).drop("body")
    with (
        cached(parsed_df) as responses,
        # The expected pages are joined to their own aggregate. Without caching, both sides would parse concurrently.
        cached(build_expected_pages(responses, paging)),
        cached(get_requested_pages(responses, paging)) as requested_pages,
    ):
        has_failed = F.col("failed").isNotNull()
        sample_failure = F.max(
            F.when(
                has_failed,
                F.struct("poll_id", "failed.direction", "failed.page_offset"),
            )
        )
        first_pages = requested_pages.filter(
            (F.col("direction") == paging.directions[0]) & (F.col("page_offset") == 0)
        )
        count_exprs = F.count("*"), F.count_if(has_failed), F.count_if("truncated")
        poll_count, failed_count, truncated_count, missing_page = first_pages.agg(
            *count_exprs, sample_failure
        ).first()
        if failed_count:
            logger.warning(
                "%d of %d polls lack a page and are skipped, such as %s",
                failed_count,
                poll_count,
                missing_page,
            )
        if truncated_count:
            logger.warning(
                "%d of %d polls are truncated by the page limit and may lack flights",
                truncated_count,
                poll_count,
            )
        yield ExtractionResult(
            extract_records(responses, requested_pages),
            requested_pages,
            poll_count,
            failed_count,
            truncated_count,
        )


def extract_feed(
    pages: DataFrame, paging: PaginationConfig = PaginationConfig()
) -> tuple[DataFrame, ExtractReport]:
    """Extract the deduplicated raw records of each successful poll, numbered in feed order.

    A failed poll does not affect other polls. Failures are counted and logged; use
    ``operators.pages.summarize_poll_outcomes`` to list them all.
    """
    with extracting(pages, paging) as extraction:
        records = materialize(extraction.records, "extracted")
    report = ExtractReport(
        extraction.polls,
        extraction.failed_polls,
        records.count(),
        extraction.truncated_polls,
    )
    logger.info("%s", report)
    return add_record_sequence(records), report


def page_quarantine_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the quarantine table for invalid responses and their failure reasons."""
    return PartitionedTable(
        spark,
        path,
        f"{schemas.FEED_PAGES_SCHEMA}, reason string",
        "polled_at",
        ["response_id"],
        MONTH_PREFIX_LENGTH,
    )


def record_quarantine_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the quarantine table for rejected records and their rejection reasons."""
    return PartitionedTable(
        spark,
        path,
        f"{schemas.FEED_RECORDS_SCHEMA}, reason string",
        "polled_at",
        ["record_id"],
        MONTH_PREFIX_LENGTH,
    )


def parse_pages(
    pages: DataFrame,
    quarantine: PartitionedTable,
    paging: PaginationConfig = PaginationConfig(),
) -> DataFrame:
    """Return the records of all valid responses, ignoring pagination rules. Invalid responses go to ``quarantine``."""
    parsed_df = parse_responses(ensure_parallelism(pages), paging).withColumn(
        "body", F.when(~is_valid_response(), F.col("body"))
    )
    responses = materialize(
        parsed_df.withColumn("row", F.monotonically_increasing_id()), "responses"
    )
    invalid_df = responses.filter(~is_valid_response()).withColumnRenamed(
        "failure", "reason"
    )
    logger.info(
        "%d responses newly quarantined",
        quarantine.create().append_unseen(invalid_df).added,
    )

    # Find duplicates using two narrow columns. If there are few, a broadcast join drops them without shuffling records.
    response_counts = responses.groupBy("response_id").agg(
        F.min("row").alias("first_row"), F.count("*").alias("copies")
    )
    duplicates_df = materialize(response_counts.filter(F.col("copies") > 1), "repeats")
    is_first = F.col("row") == F.coalesce("first_row", "row")
    return explode_records(
        responses.join(duplicates_df, "response_id", "left").filter(is_first)
    )


def quarantine_records(
    records: DataFrame, quarantine: PartitionedTable, hub: str = DEFAULT_HUB
) -> int:
    """Append records rejected by ingestion to ``quarantine``, skipping existing ones. Return the number added."""
    added_count = (
        quarantine.create()
        .append_unseen(rejected_records(ensure_parallelism(records), hub))
        .added
    )
    logger.info("%d records newly quarantined", added_count)
    return added_count
