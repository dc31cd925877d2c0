"""Leaderboards and chart tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.config import DEFAULT_HUB, DEFAULT_WINDOW
from offblock.jobs import exports
from offblock.operators import kpis, reports
from offblock.plans.common import DEFAULT_AS_OF, read_base
from offblock.session import create_scratch_dir
from offblock.sources.inputs import read_input


def flight_counts(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Return each airline's all-time flight count, in descending order."""
    return reports.flight_counts(read_base(spark, data_dir, hub)).orderBy(
        F.desc("flight_count"), "airline_iata"
    )


def kpi_wide(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Return the six core KPIs in wide format, with the all-time flight count and a display label."""
    return reports.build_wide_kpis(read_base(spark, data_dir, hub), as_of)


def kpi_coverage(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Count the core KPI values and the airlines they cover."""
    return reports.compute_kpi_coverage(
        kpis.compute_core_kpis(read_base(spark, data_dir, hub), as_of)
    )


def on_time_matrix(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Pivot all on-time metrics to one row per airline and window."""
    return reports.build_on_time_matrix(
        kpis.unified_kpis(read_base(spark, data_dir, hub), as_of)
    )


def export_ranking_csv(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
    window: str = DEFAULT_WINDOW,
) -> DataFrame:
    """Export the leaderboard as a CSV file, and read it back."""
    path = f"{create_scratch_dir(spark, 'export')}/leaderboard_{window}.csv"
    exports.export_leaderboard(
        read_input(spark, data_dir, "flights"), path, as_of, window, hub
    )
    return exports.read_leaderboard(spark, path)


def leaderboards(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Build the full leaderboard for every window."""
    return reports.build_leaderboards(kpi_wide(spark, data_dir, as_of, hub))


def top_per_window(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Return the top 15 airlines in each window."""
    return reports.get_top_per_window(kpi_wide(spark, data_dir, as_of, hub))


def score_trend(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Return the scores in every window for the top 15 airlines of the 30-day ranking."""
    return reports.compute_score_trend(
        kpis.compute_core_kpis(read_base(spark, data_dir, hub), as_of)
    )


def kpi_zscores(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Compute KPI z-scores for the top 15 airlines, standardized within that group."""
    core_kpis = kpis.compute_core_kpis(read_base(spark, data_dir, hub), as_of)
    return reports.compute_kpi_zscores(
        reports.get_leaderboard(core_kpis, top=reports.TOP_AIRLINE_COUNT)
    )


def melt_kpis(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Unpivot the arrival and departure KPIs of the top 15 airlines into labelled long-format rows."""
    wide_kpis = kpi_wide(spark, data_dir, as_of, hub)
    return reports.melt_kpis(
        reports.get_leaderboard(wide_kpis, top=reports.TOP_AIRLINE_COUNT)
    )


def performance_map(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Return each ranked airline's on-time arrival rate and mean arrival delay, with the median rate."""
    return reports.build_performance_map(
        reports.get_leaderboard(kpi_wide(spark, data_dir, as_of, hub))
    )
