"""Warehouse batch jobs, each run against a new temporary warehouse seeded from the tables in ``data_dir``."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.config import DEFAULT_HUB
from offblock.functions.times import timestamp
from offblock.jobs import etl, load, snapshots
from offblock.jobs import warehouse as setup
from offblock.plans.common import DEFAULT_AS_OF, create_scratch_warehouse
from offblock.schemas import FLIGHT_COLUMNS, KPI_COLUMNS
from offblock.session import create_scratch_dir
from offblock.sources.feed import PollingConfig, RecordedFeed
from offblock.sources.inputs import read_input


def init_warehouse(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Import flights and KPI snapshots, enforcing table constraints, and return a daily summary of the written rows."""
    warehouse = setup.Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    flights = read_input(spark, data_dir, "flights")
    kpi_metrics = read_input(spark, data_dir, "kpi_metrics")
    setup.init_warehouse(warehouse, flights, kpi_metrics, as_of, hub)
    return warehouse.inventory()


def extract_and_load(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Append new flights from the landed feed pages and return the flights table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load.extract_and_load(warehouse, read_input(spark, data_dir, "feed_pages"), hub)
    return warehouse.read_flights()


def load_raw_records(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Load the raw feed records and return only the appended flights."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load.load_records(warehouse, read_input(spark, data_dir, "feed_records"), hub)
    return warehouse.flights.read_batches(1, warehouse.flights.last_batch()).select(
        *FLIGHT_COLUMNS
    )


def two_writer_load(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Load the feed pages and raw records concurrently and return the flights table."""
    warehouse = create_scratch_warehouse(spark, data_dir)

    @inheritable_thread_target(spark)
    def run_load(
        job: Callable[..., load.LoadReport], input_name: str
    ) -> load.LoadReport:
        return job(warehouse, read_input(spark, data_dir, input_name), hub)

    with ThreadPoolExecutor(max_workers=2) as executor:
        list(
            executor.map(
                run_load,
                [load.extract_and_load, load.load_records],
                ["feed_pages", "feed_records"],
            )
        )
    return warehouse.read_flights()


def upsert_latest_state(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Upsert the latest record for each flight and return the flights table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load.upsert_latest_state(
        warehouse, read_input(spark, data_dir, "feed_records"), hub
    )
    return warehouse.read_flights()


def snapshot_kpis(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Append a KPI snapshot and return the full KPI history."""
    warehouse = create_scratch_warehouse(spark, data_dir, with_history=True)
    snapshots.snapshot_kpis(warehouse, as_of, hub)
    return warehouse.kpi_metrics.read()


def scheduled_etl_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Run the scheduled ETL once, from feed pages through flights and views, and return the KPI snapshot it writes."""
    warehouse = create_scratch_warehouse(spark, data_dir, with_history=True)
    etl.run_etl(warehouse, read_input(spark, data_dir, "feed_pages"), as_of, hub)
    return (
        warehouse.kpi_metrics.read()
        .filter(F.col("calculated_at") == timestamp(as_of))
        .select(*KPI_COLUMNS)
    )


def live_etl_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Run the live ETL once, replaying the pages in ``data_dir`` as the hub's feed, and return the poll log."""
    warehouse = create_scratch_warehouse(spark, data_dir, with_history=True)
    etl.run_live_etl(
        warehouse,
        RecordedFeed(read_input(spark, data_dir, "feed_pages"), hub),
        as_of,
        PollingConfig((hub,)),
    )
    return warehouse.poll_log.read().drop("calculated_at", "truncated")
