"""Warehouse KPIs over trailing windows of 24 hours, 7 days and 30 days.

Long-format reports are unordered. ``ordered_kpi_reports`` returns all of them with row numbers.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from offblock.config import DEFAULT_HUB
from offblock.functions.metrics import CORE_METRICS
from offblock.jobs import views
from offblock.operators import kpis, ranking
from offblock.plans.common import DEFAULT_AS_OF, read_base
from offblock.sources.inputs import read_input

KPIS_WITH_VOLUME_SQL = f"""
    SELECT airline_iata, metric_name, metric_value, window_type, calculated_at, flight_count
    FROM {views.KPI_VIEW}
    JOIN (SELECT airline_iata, count(*) AS flight_count FROM {views.BASE_VIEW} GROUP BY airline_iata)
        USING (airline_iata)
    WHERE array_contains(:metrics, metric_name)
"""


def enrich_flights(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Enrich the hub's flights with airline code, route, hour, operational status, delays and event times."""
    return read_base(spark, data_dir, hub)


def otd_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """On-time departure rate per airline: overall, by route and by hour."""
    return kpis.otd_report(read_base(spark, data_dir, hub), as_of)


def ota_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """On-time arrival rate per airline: overall and by route."""
    return kpis.ota_report(read_base(spark, data_dir, hub), as_of)


def avg_departure_delay(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Compute the mean departure delay per airline."""
    return kpis.avg_departure_delay(read_base(spark, data_dir, hub), as_of)


def avg_arrival_delay(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Compute the mean arrival delay per airline."""
    return kpis.avg_arrival_delay(read_base(spark, data_dir, hub), as_of)


def airline_ranking(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Compute each airline's composite punctuality score and rank."""
    return ranking.airline_ranking(read_base(spark, data_dir, hub), as_of)


def multi_hub_ranking(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank the airlines at each airport."""
    return ranking.multi_hub_ranking(read_input(spark, data_dir, "flights"), as_of)


def ranking_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Return the score, rank and their component metrics in long format."""
    return kpis.ranking_report(read_base(spark, data_dir, hub), as_of)


def unified_kpis(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Return all rates, mean delays, scores and ranks in one long-format table."""
    return kpis.unified_kpis(read_base(spark, data_dir, hub), as_of)


def ordered_kpi_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Return every KPI report in full for analysts, with rows numbered in each report's sort order."""
    return kpis.build_ordered_reports(read_base(spark, data_dir, hub), as_of)


def publish_kpi_views(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Publish the base and KPI views, then query them for the core metrics and each airline's all-time flight count."""
    views.publish_views(read_input(spark, data_dir, "flights"), as_of, hub)
    return views.query_views(spark, KPIS_WITH_VOLUME_SQL, metrics=CORE_METRICS)
