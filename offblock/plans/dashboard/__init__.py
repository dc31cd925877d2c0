"""Dashboard tables for every window and airline filter.

See ``operators.screens`` for sorted tables with display headers for a single selection.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from offblock.config import DEFAULT_HUB
from offblock.operators import dashboard, screens, search
from offblock.plans.common import DEFAULT_AS_OF, read_base
from offblock.sources.inputs import read_input


def list_airlines(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """List the airline filter options for each window, in menu order."""
    return dashboard.list_airlines(read_base(spark, data_dir, hub), as_of)


def overview_kpis(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Summarize flight count, on-time arrivals, mean delay and cancellations, with colour bands."""
    return dashboard.overview(read_base(spark, data_dir, hub), as_of)


def airline_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Return each airline's name, flight count, rates, mean delay, score and position."""
    return dashboard.airline_scorecard(read_base(spark, data_dir, hub), as_of)


def selected_airline_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Return each airline's scorecard and colour band as shown when filtering to that airline."""
    return dashboard.selected_airline_scorecard(read_base(spark, data_dir, hub), as_of)


def rankings_page(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Build the rankings page per window and sort order, with row colours and headers mapped back to column names."""
    page = screens.build_sorted_scorecards(
        airline_scorecard(spark, data_dir, as_of, hub)
    )
    header_to_column = {
        header: name for name, header in screens.SCORECARD_HEADERS.items()
    }
    return page.withColumnsRenamed(
        header_to_column | {"Rank": "rank", "line": "position"}
    )


def route_performance(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Return the top ten and bottom five routes by punctuality."""
    return dashboard.route_performance(read_base(spark, data_dir, hub), as_of)


def congestion_heatmap(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Aggregate the hub's departure and arrival counts and mean delays by hour of day."""
    return dashboard.congestion_heatmap(read_base(spark, data_dir, hub), as_of, hub)


def peak_hours(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Return the worst hour of day for departures and for arrivals, with a display label."""
    return dashboard.peak_hours(congestion_heatmap(spark, data_dir, as_of, hub))


def search_flights(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Return the twenty most recent flights that match each search request."""
    requests = read_input(spark, data_dir, "search_requests")
    return search.search_flights(read_base(spark, data_dir, hub), requests, as_of)
