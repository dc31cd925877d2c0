"""The transform step: the two views that analysts query with SQL."""

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from offblock.config import DEFAULT_HUB
from offblock.operators.base import enrich_flights
from offblock.operators.kpis import unified_kpis

BASE_VIEW = "flight_kpi_base"
KPI_VIEW = "v_kpi_metrics_unified"


def publish_views(
    flights_df: DataFrame,
    as_of: datetime,
    hub: str = DEFAULT_HUB,
    recent_df: DataFrame | None = None,
) -> None:
    """Create or replace the base view and the unified KPI view as temporary views.

    ``recent_df`` is an optional pruned input for the KPI view. It must include every flight in the KPI windows.
    """
    base_df = enrich_flights(flights_df, hub)
    base_df.createOrReplaceTempView(BASE_VIEW)
    unified_kpis(
        base_df if recent_df is None else enrich_flights(recent_df, hub), as_of
    ).createOrReplaceTempView(KPI_VIEW)


def query_views(spark: SparkSession, sql: str, /, **parameters: Any) -> DataFrame:
    """Run a Spark SQL query with ``:name`` parameter markers. Parameters are bound as values, never parsed as SQL."""
    return spark.sql(sql, args=parameters)
