"""Builders for the five dashboard pages. Each returns one selection's tables by title, in display order with display headers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.config import ALL_AIRLINES, DEFAULT_HUB, DEFAULT_WINDOW
from offblock.functions.labels import scorecard_band
from offblock.operators import dashboard
from offblock.operators.base import filter_by_airline
from offblock.operators.search import search_flights, create_search_request
from offblock.operators.windows import filter_window, filter_recent_flights

# Column headers of the dashboard's tables.
SCORECARD_HEADERS = {
    "position": "Rank",
    "airline_name": "Airline Name",
    "flights": "Flights",
    "ota_pct": "OTA %",
    "otd_pct": "OTD %",
    "avg_delay_min": "Avg Delay",
    "score": "Score",
}
ROUTE_HEADERS = {
    "route": "Route",
    "flights": "Flights",
    "on_time_pct": "On-Time %",
    "avg_delay_min": "Avg Delay",
}
SEARCH_HEADERS = {
    "flight_iata": "Flight",
    "airline_name": "Airline",
    "route": "Route",
    "flight_status": "Status",
    "departure_delay_min": "Dep Delay (min)",
    "arrival_delay_min": "Arr Delay (min)",
    "scheduled_departure": "Sched Dep",
    "actual_departure": "Actual Dep",
    "scheduled_arrival": "Sched Arr",
    "actual_arrival": "Actual Arr",
}

SCORECARD_SORT_COLUMNS = ("position", "ota_pct", "flights", "score")


@dataclass(frozen=True)
class DashboardSelection:
    """The user's dashboard filters. ``text`` applies to the search page and ``sort`` to the rankings page."""

    as_of: datetime
    window: str = DEFAULT_WINDOW
    airline: str | None = None
    hub: str = DEFAULT_HUB
    text: str | None = None
    sort: str = "position"


def build_sorted_scorecards(
    scorecard: DataFrame, sort_columns: Sequence[str] = SCORECARD_SORT_COLUMNS
) -> DataFrame:
    """Return one sorted copy of the scorecard for each of ``sort_columns``, with display headers and a colour ``band``.

    ``sort_by`` is the sort column's header, and ``line`` is the row number within each window and sort order. Rank
    sorts ascending; other columns sort descending with nulls last and ties broken by rank.
    """
    if invalid_columns := set(sort_columns) - set(SCORECARD_SORT_COLUMNS):
        raise ValueError(
            f"can't sort the scorecard by {min(invalid_columns)!r}; choose one of {', '.join(SCORECARD_SORT_COLUMNS)}"
        )
    sort_keys = {
        SCORECARD_HEADERS[name]: F.col(name).cast("double")
        * (1 if name == "position" else -1)
        for name in sort_columns
    }
    sort_structs = [
        F.struct(F.lit(header).alias("sort_by"), key.alias("key"))
        for header, key in sort_keys.items()
    ]
    sort_window = Window.partitionBy("window_type", "sort_by").orderBy(
        F.asc_nulls_last("key"), "position"
    )
    return (
        scorecard.select("*", F.inline(F.array(*sort_structs)))
        .withColumns(
            {
                "line": F.row_number().over(sort_window),
                "band": scorecard_band(F.col("ota_pct")),
            }
        )
        .select(
            "window_type",
            "sort_by",
            "line",
            *scorecard.drop("window_type").columns,
            "band",
        )
        .withColumnsRenamed(SCORECARD_HEADERS)
        .orderBy("window_type", "sort_by", "line")
    )


def overview_page(
    base: DataFrame, selection: DashboardSelection
) -> dict[str, DataFrame]:
    """Return the summary KPIs and their status indicators."""
    totals = dashboard.overview(_filter_by_selection(base, selection), selection.as_of)
    return {"Overview": _get_window_totals(totals, selection)}


def rankings_page(
    base: DataFrame, selection: DashboardSelection
) -> dict[str, DataFrame]:
    """Return the airline scorecard. If an airline is selected, it is scored in isolation."""
    scorecard = dashboard.airline_scorecard(
        _filter_by_selection(base, selection), selection.as_of
    )
    sorted_scorecard = build_sorted_scorecards(
        filter_window(scorecard, selection.window), [selection.sort]
    )
    return {"Airline rankings": sorted_scorecard.drop("window_type", "sort_by", "line")}


def routes_page(base: DataFrame, selection: DashboardSelection) -> dict[str, DataFrame]:
    """Return the most and least punctual routes."""
    routes = _get_window_totals(
        dashboard.route_performance(
            _filter_by_selection(base, selection), selection.as_of
        ),
        selection,
    )

    def build_route_table(side: str) -> DataFrame:
        ranked_routes = routes.filter(F.col("side") == side).orderBy("position")
        return ranked_routes.select(*ROUTE_HEADERS).withColumnsRenamed(ROUTE_HEADERS)

    return {
        "Most punctual routes": build_route_table("best"),
        "Least punctual routes": build_route_table("worst"),
    }


def congestion_page(
    base: DataFrame, selection: DashboardSelection
) -> dict[str, DataFrame]:
    """Return hub delays by hour of day and the peak delay hours."""
    heatmap = dashboard.congestion_heatmap(
        _filter_by_selection(base, selection), selection.as_of, selection.hub
    )
    return {
        "Delay by hour": _get_window_totals(heatmap, selection).orderBy("hour", "leg"),
        "Peak hours": _get_window_totals(
            dashboard.peak_hours(heatmap), selection
        ).orderBy("leg"),
    }


def search_page(base: DataFrame, selection: DashboardSelection) -> dict[str, DataFrame]:
    """Return the most recent flights that match the selection's search text."""
    request = create_search_request(
        base.sparkSession, selection.text, selection.window, selection.airline
    )
    results = search_flights(
        _filter_by_selection(base, selection), request, selection.as_of
    ).orderBy("position")
    return {
        "Flights": results.select(*SEARCH_HEADERS).withColumnsRenamed(SEARCH_HEADERS)
    }


PAGE_BUILDERS: dict[
    str, Callable[[DataFrame, DashboardSelection], dict[str, DataFrame]]
] = {
    "overview": overview_page,
    "rankings": rankings_page,
    "routes": routes_page,
    "congestion": congestion_page,
    "search": search_page,
}


def _filter_by_selection(base: DataFrame, selection: DashboardSelection) -> DataFrame:
    """Filter flights to the selected airline and limit the scan to the selected window."""
    return filter_recent_flights(
        filter_by_airline(base, selection.airline), selection.as_of, selection.window
    )


def _get_window_totals(df: DataFrame, selection: DashboardSelection) -> DataFrame:
    """Return the selected window's totals over all flights that passed the airline filter, even if none did."""
    window_df = filter_window(df, selection.window)
    return window_df.filter(F.col("airline_choice") == ALL_AIRLINES).drop(
        *dashboard.SELECTION_KEYS
    )
