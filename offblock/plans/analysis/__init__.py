"""Data quality audits of the flights table, and analyses beyond the standard KPIs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from offblock.config import DEFAULT_HUB
from offblock.jobs import summaries
from offblock.operators import (
    audits,
    codeshares,
    dashboard,
    delays,
    estimates,
    ranking,
    reach,
    rotations,
    traffic,
)
from offblock.plans.common import DEFAULT_AS_OF, read_base
from offblock.session import create_scratch_dir
from offblock.sources.inputs import read_input


def flight_integrity_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Find stored flights with missing or inconsistent values that distort the KPIs."""
    return audits.flight_integrity_audit(read_base(spark, data_dir, hub), as_of)


def ranking_reconciliation(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Find mismatches between the warehouse ranking and the dashboard scorecard."""
    base = read_base(spark, data_dir, hub)
    warehouse_ranking = ranking.airline_ranking(base, as_of)
    scorecard = dashboard.airline_scorecard(base, as_of)
    return audits.reconcile_rankings(warehouse_ranking, scorecard)


def retimed_flights(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Find rescheduled flights that are stored under both their old and new scheduled times."""
    return audits.retimed_flights(read_base(spark, data_dir, hub))


def collapse_codeshares(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Deduplicate codeshares into one row per physical flight, listing all of its flight codes."""
    return codeshares.deduplicate_codeshares(read_base(spark, data_dir, hub))


def codeshare_families(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Group flight codes into connected components linked by shared physical flights."""
    return codeshares.codeshare_families(read_base(spark, data_dir, hub))


def delay_distribution(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Compute exact median and tail delay percentiles per airline, window and leg."""
    return delays.delay_distribution(read_base(spark, data_dir, hub), as_of)


def block_time_padding(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Compare scheduled and actual block times, and report recovered late departures, per airline and route."""
    return delays.block_time_padding(read_base(spark, data_dir, hub))


def late_streaks(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Find streaks of three or more consecutive late arrivals per flight code."""
    return delays.late_streaks(read_base(spark, data_dir, hub))


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of hours in which an airport's on-time departure rate stayed below 70 percent."""
    return delays.find_disruption_episodes(read_input(spark, data_dir, "flights"))


def route_adjusted_delay(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Compute each airline's mean arrival delay, adjusted for its route mix."""
    return delays.route_adjusted_delay(read_base(spark, data_dir, hub))


def hub_load_vs_delay(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Return each hub movement's delay and the number of other movements scheduled around the same time."""
    return traffic.hub_load_vs_delay(read_base(spark, data_dir, hub), hub)


def missed_connections(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Count the planned hub connections missed because of delays, per airline and day."""
    return traffic.missed_connections(read_base(spark, data_dir, hub), hub)


def delay_propagation(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Measure how much of an aircraft's arrival delay at the hub propagates to its next departure."""
    flights, assignments = (
        read_input(spark, data_dir, name)
        for name in ("flights", "aircraft_assignments")
    )
    return rotations.delay_propagation(flights, assignments, hub)


def earliest_arrivals(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Compute the earliest arrival time at every airport reachable from the hub, per departure day."""
    return reach.compute_earliest_arrivals(read_input(spark, data_dir, "flights"), hub)


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Estimate median and tail arrival delay quantiles per route over the full history."""
    return estimates.estimate_delay_quantiles(read_base(spark, data_dir, hub))


def approx_distinct_flight_codes(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Write daily sketches and use them to estimate the distinct flight code count per airline and window."""
    table = summaries.code_sketch_table(
        spark, create_scratch_dir(spark, "code-sketches")
    )
    summaries.write_code_sketches(
        read_input(spark, data_dir, "flights"), table, as_of, hub
    )
    return estimates.estimate_distinct_codes_by_window(table.read(), as_of)


def frequent_feed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent flight codes (heavy hitters) in the feed."""
    return estimates.find_frequent_feed_codes(
        read_input(spark, data_dir, "feed_records")
    )


def score_intervals(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Compute a 90 percent bootstrap confidence interval for each airline's 30-day score."""
    return estimates.bootstrap_score_intervals(read_base(spark, data_dir, hub), as_of)
