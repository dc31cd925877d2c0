"""The warehouse: the flights table and the KPI snapshot history, stored under one root directory."""

import logging
from dataclasses import replace
from datetime import datetime
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock import schemas
from offblock.config import DEFAULT_HUB, to_naive_utc
from offblock.functions.times import day_of
from offblock.jobs.views import publish_views
from offblock.operators.windows import get_window_start
from offblock.session import repartition_by_row_count
from offblock.sources.table import PartitionedTable

logger = logging.getLogger(__name__)

# Lineage columns: the source poll for flights from feed pages, and the source record for those from the ingest service.
_STORED_FLIGHTS_SCHEMA = f"""
    {schemas.FLIGHTS_SCHEMA}, poll_id bigint, streamed_from struct<poll_id: bigint, direction: int, record_id: bigint>
"""

_POLL_LOG_SCHEMA = """
    calculated_at timestamp_ntz, poll_id bigint, requests bigint, wait_seconds bigint, succeeded boolean,
    truncated boolean, extracted bigint, inserted bigint, snapshot_rows bigint
"""

# A cleaned record with its raw key, and how it compared with the stored flight when it was logged.
_OBSERVATIONS_SCHEMA = """
    record_id bigint, poll_id bigint, polled_at timestamp_ntz, direction int, observation array<string>,
    flight_iata string, airline_name string, dep_iata string, arr_iata string,
    scheduled_departure timestamp_ntz, actual_departure timestamp_ntz,
    scheduled_arrival timestamp_ntz, actual_arrival timestamp_ntz, flight_status string,
    valid boolean, stored_id bigint, contests boolean
"""


class ConstraintError(ValueError):
    """Raised when a write would violate a warehouse constraint."""


class Warehouse:
    """The tables stored under one root directory.

    ``flights`` has one row per flight code and scheduled departure, and ``kpi_metrics`` holds the snapshots. Polling
    writes the received ``feed_pages`` and a ``poll_log``; the ingest service writes ``observations`` of the flights
    it stored. For a dry run, the two main tables can be seeded with DataFrames, which are not copied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        flights: DataFrame | None = None,
        kpi_metrics: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.path = path = path.rstrip("/")
        # Delays are unbounded, so time-window queries can't prune partitions by scheduled date.
        extra_date_columns = {
            "last_day": F.greatest(*schemas.TIME_COLUMNS).cast("date")
        }
        self.flights = PartitionedTable(
            spark,
            f"{path}/flights",
            _STORED_FLIGHTS_SCHEMA,
            "scheduled_departure",
            schemas.FLIGHT_KEY,
            more_dates=extra_date_columns,
            initial=flights,
        )
        self.kpi_metrics = PartitionedTable(
            spark,
            f"{path}/kpi_metrics",
            schemas.KPI_METRICS_SCHEMA,
            "calculated_at",
            ["calculated_at"],
            initial=kpi_metrics,
        )
        self.feed_pages = PartitionedTable(
            spark, f"{path}/feed_pages", schemas.FEED_PAGES_SCHEMA, "polled_at"
        )
        self.poll_log = PartitionedTable(
            spark,
            f"{path}/poll_log",
            _POLL_LOG_SCHEMA,
            "calculated_at",
            ["calculated_at", "poll_id"],
        )
        self.observations = PartitionedTable(
            spark, f"{path}/observations", _OBSERVATIONS_SCHEMA, "scheduled_departure"
        )

    def create(self) -> Self:
        """Create the flights and KPI snapshot tables if they don't exist."""
        self.flights.create()
        self.kpi_metrics.create()
        return self

    def tables(self) -> list[PartitionedTable]:
        """Return the tables that exist."""
        all_tables = [
            self.flights,
            self.kpi_metrics,
            self.feed_pages,
            self.poll_log,
            self.observations,
        ]
        return [table for table in all_tables if table.exists()]

    def read_flights(self) -> DataFrame:
        """Read all stored flights."""
        return self.flights.read().select(*schemas.FLIGHT_COLUMNS)

    def recent_flights(
        self, as_of: datetime, version: int | None = None, window: str | None = None
    ) -> DataFrame:
        """Read flights from the partitions that may overlap a trailing window (default: the longest window)."""
        may_overlap_window = (
            F.col("last_day") >= get_window_start(to_naive_utc(as_of), window).date()
        )
        return self.flights.read(may_overlap_window, version).select(
            *schemas.FLIGHT_COLUMNS
        )

    def publish_views(self, as_of: datetime, hub: str = DEFAULT_HUB) -> None:
        """Publish the base view over all stored flights, and the unified KPI view over the recent ones."""
        publish_views(self.read_flights(), as_of, hub, self.recent_flights(as_of))

    def copy_to(self, path: str) -> dict[str, int]:
        """Write a compacted copy of the warehouse without superseded rows, and return the row count per table path."""
        relative_paths = {
            table: table.path.removeprefix(self.path) for table in self.tables()
        }
        targets = {
            table: replace(table, path=path.rstrip("/") + relative_path, initial=None)
            for table, relative_path in relative_paths.items()
        }
        if any(target.exists() for target in targets.values()):
            raise ConstraintError(f"{path} already holds a warehouse")
        return {
            target.path: target.create().publish(table.read(), seen=0).added
            for table, target in targets.items()
        }

    def inventory(self) -> DataFrame:
        """Return the daily row count and id range of the flights and KPI snapshot tables."""

        def summarize_by_day(
            table_name: str, table: PartitionedTable, time_column: str
        ) -> DataFrame:
            return (
                table.read()
                .groupBy(
                    F.lit(table_name).alias("table_name"),
                    day_of(time_column).alias("day"),
                )
                .agg(
                    F.count("*").alias("row_count"),
                    F.min("id").alias("min_id"),
                    F.max("id").alias("max_id"),
                )
            )

        flight_stats_df = summarize_by_day(
            "flights", self.flights, "scheduled_departure"
        )
        return flight_stats_df.union(
            summarize_by_day("kpi_metrics", self.kpi_metrics, "calculated_at")
        )


def init_warehouse(
    warehouse: Warehouse,
    flights: DataFrame,
    kpi_metrics: DataFrame,
    as_of: datetime,
    hub: str = DEFAULT_HUB,
) -> dict[str, int]:
    """Bootstrap the warehouse: create the tables, import existing rows and publish the views.

    No rows are written unless both inputs satisfy their constraints. Tables that were already imported are
    skipped, so a rerun either resumes an interrupted import or is a no-op. Returns the rows written per table.
    """
    warehouse.create()
    violation_dfs = [
        _find_duplicate_keys(flights, "flights", ["id"]),
        _find_duplicate_keys(flights, "flights", schemas.FLIGHT_KEY),
        _find_null_violations(flights, "flights", ["id", *schemas.FLIGHT_KEY]),
        _find_duplicate_keys(kpi_metrics, "kpi_metrics", ["id"]),
        _find_null_violations(kpi_metrics, "kpi_metrics", ["id", *schemas.KPI_COLUMNS]),
    ]
    sample_violations = (
        reduce(DataFrame.union, violation_dfs).orderBy("problem").limit(5).collect()
    )
    if sample_violations:
        raise ConstraintError(
            "import refused: " + "; ".join(row.problem for row in sample_violations)
        )

    imported_counts = {
        "flights": _import_once(warehouse.flights, flights),
        "kpi_metrics": _import_once(warehouse.kpi_metrics, kpi_metrics),
    }
    warehouse.publish_views(as_of, hub)
    logger.info("imported into %s: %s", warehouse.path, imported_counts)
    return imported_counts


def _import_once(table: PartitionedTable, df: DataFrame) -> int:
    if table.progress("import") is not None:
        return 0
    if table.last_batch():
        raise ConstraintError(f"import refused: {table.path} already holds other rows")
    return table.publish(df, seen=0, progress={"import": {}}).added


def _find_duplicate_keys(
    df: DataFrame, table_name: str, key_columns: list[str]
) -> DataFrame:
    key_counts_df = (
        repartition_by_row_count(df.select(*key_columns), key_columns)
        .groupBy(*key_columns)
        .count()
    )
    return _format_violations(
        key_counts_df.filter(F.col("count") > 1), f"{table_name} repeats", key_columns
    )


def _find_null_violations(
    df: DataFrame, table_name: str, columns: list[str]
) -> DataFrame:
    has_null = F.greatest(*[F.col(column).isNull() for column in columns])
    return _format_violations(
        df.filter(has_null), f"{table_name} has a null in", columns
    )


def _format_violations(df: DataFrame, message: str, columns: list[str]) -> DataFrame:
    values_json = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return df.select(F.concat_ws(" ", F.lit(message), values_json).alias("problem"))
