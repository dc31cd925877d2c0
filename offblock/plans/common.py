"""Shared helpers for the predefined queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from offblock.jobs.warehouse import Warehouse
from offblock.operators.base import enrich_flights
from offblock.session import create_scratch_dir, ensure_parallelism
from offblock.sources.inputs import read_input

# Default calculation time, fixed so that results are reproducible.
DEFAULT_AS_OF = datetime(2024, 1, 31, 6)


def read_base(spark: SparkSession, data_dir: str, hub: str) -> DataFrame:
    """Read the input flights and return the enriched base view."""
    return enrich_flights(read_input(spark, data_dir, "flights"), hub)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed records with enough partitions to clean them on all cores."""
    return ensure_parallelism(read_input(spark, data_dir, "feed_records"))


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, with_history: bool = False
) -> Warehouse:
    """Create a warehouse seeded with the input flights and, optionally, the KPI history, without copying them."""
    flights = read_input(spark, data_dir, "flights")
    history = read_input(spark, data_dir, "kpi_metrics") if with_history else None
    return Warehouse(
        spark, create_scratch_dir(spark, "warehouse"), flights, history
    ).create()
