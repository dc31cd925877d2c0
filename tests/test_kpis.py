"""Test KPI semantics on small flight datasets against manually calculated values."""

from datetime import timedelta

import pytest

from offblock.config import SnapshotSchedule
from offblock.operators import dashboard, kpis, screens
from offblock.operators.ranking import airline_ranking
from offblock.operators.search import search_flights
from offblock.operators.timeline import aggregate_by_tick_span, build_unified_timeline
from offblock.operators.windows import filter_window
from offblock.plans.common import DEFAULT_AS_OF, read_base
from offblock.sources.inputs import read_input
from tests.building import DAY, HOUR, MINUTE, NOON, make_base_df, flight
from tests.comparing import (
    assert_same_rows,
    run_reference_sql,
    compute_reference_snapshots,
    to_sorted_tuples,
)


def make_airline_flights(
    airline, dep_delays, arr_delays, departure_time=NOON, **columns
):
    delays = enumerate(zip(dep_delays, arr_delays, strict=True))
    return [
        flight(f"{airline}{number}", departure_time, dep, arr, **columns)
        for number, (dep, arr) in delays
    ]


def collect_24h_rows(df, *columns):
    return to_sorted_tuples(filter_window(df, "24h").select(*columns))


@pytest.fixture(scope="module")
def league(spark):
    """Ranking data: two airlines tie, one has no actual times, and the most delayed has too few flights to rank."""
    return make_base_df(
        spark,
        [
            *make_airline_flights("6E", [0] * 5, [-10] * 5),
            *make_airline_flights("AI", [0, 10, 15, 16, 30], [-5, 0, 15, 16, 24]),
            *make_airline_flights("AXB", [0, 10, 15, 16, 30], [-5, 0, 15, 16, 24]),
            *make_airline_flights("SG", [None] * 6, [None] * 6, status="cancelled"),
            *make_airline_flights("ZZ", [100], [100]),
        ],
    )


def test_tied_scores_share_rank_but_not_position(league):
    assert collect_24h_rows(
        airline_ranking(league, DEFAULT_AS_OF), "airline_iata", "score", "airline_rank"
    ) == [
        ("6E", 103.0, 1),
        ("AI", 69.0, 2),
        ("AXB", 69.0, 2),
        ("SG", 30.0, 4),
    ]
    positions = collect_24h_rows(
        dashboard.airline_scorecard(league, DEFAULT_AS_OF), "airline_iata", "position"
    )
    assert positions == [("6E", 1), ("AI", 2), ("AXB", 3), ("SG", 4)]


@pytest.mark.parametrize(("airline", "score"), [("AI", 59.5), ("6E", 400.0)])
def test_airline_filter_changes_score(league, airline, score):
    (rankings_df,) = screens.rankings_page(
        league, screens.DashboardSelection(DEFAULT_AS_OF, airline=airline)
    ).values()
    assert to_sorted_tuples(rankings_df.select("Rank", "Score")) == [(1, score)]


def test_scorecard_sorts_nulls_last_and_uses_display_headers(league):
    (by_rate_df,) = screens.rankings_page(
        league, screens.DashboardSelection(DEFAULT_AS_OF, sort="ota_pct")
    ).values()
    (by_volume_df,) = screens.rankings_page(
        league, screens.DashboardSelection(DEFAULT_AS_OF, sort="flights")
    ).values()
    assert [row["OTA %"] for row in by_rate_df.collect()] == [100, 60, 60, None]
    assert by_volume_df.first().airline_iata == "SG"


def test_report_preview_is_sorted_and_limited(league):
    preview = kpis.sort_kpi_report(
        kpis.ranking_report(league, DEFAULT_AS_OF), by="value", first=4
    ).collect()
    assert [
        (row.window_type, row.airline_iata, row.metric_value) for row in preview
    ] == [
        ("24h", "6E", 103),
        ("24h", "AI", 69),
        ("24h", "AXB", 69),
        ("24h", "SG", 30),
    ]


def test_unknown_airline_has_empty_overview(league):
    (overview_df,) = screens.overview_page(
        league, screens.DashboardSelection(DEFAULT_AS_OF, airline="??")
    ).values()
    assert to_sorted_tuples(overview_df) == [(0, None, None, 0.0, "grey", "grey")]


def test_on_time_includes_15_minute_delay_and_excludes_null_schedule(spark):
    flights = [
        flight("AA1", arr_delay=15),
        flight("BB1", arr_delay=15.01),
        flight("CC1", scheduled_arrival=None),
    ]
    report_df = kpis.ota_report(make_base_df(spark, flights), DEFAULT_AS_OF).filter(
        "metric_name = 'on_time_arrival_pct'"
    )
    assert collect_24h_rows(report_df, "airline_iata", "metric_value") == [
        ("AA", 100),
        ("BB", 0),
        ("CC", 0),
    ]


def test_window_has_inclusive_start_and_no_upper_bound(spark):
    start = DEFAULT_AS_OF - DAY
    flights = [
        flight("AA1", start),
        flight("BB1", start - timedelta(microseconds=1)),
        flight("CC1", DEFAULT_AS_OF + DAY),
    ]
    assert collect_24h_rows(
        kpis.avg_departure_delay(make_base_df(spark, flights), DEFAULT_AS_OF),
        "airline_iata",
    ) == [("AA",), ("CC",)]


@pytest.mark.parametrize(
    "flights",
    [
        make_airline_flights("AA", [0] * 5, [0] * 5, DEFAULT_AS_OF - DAY - HOUR),
        make_airline_flights("AA", [None] * 5, [None] * 5),
    ],
    ids=["no departure in the window", "no arrival delay in the window"],
)
def test_dashboard_scores_airlines_excluded_from_warehouse_ranking(spark, flights):
    base_df = make_base_df(spark, flights)
    assert (
        collect_24h_rows(airline_ranking(base_df, DEFAULT_AS_OF), "airline_iata") == []
    )
    assert collect_24h_rows(
        dashboard.airline_scorecard(base_df, DEFAULT_AS_OF), "airline_iata"
    ) == [("AA",)]


def test_rounds_half_away_from_zero(spark):
    flights = [
        flight("AA1", dep_delay=1.005),
        flight("BB1", dep_delay=-1.005),
        flight("CC1", dep_delay=2.675),
    ]
    report_df = kpis.avg_departure_delay(make_base_df(spark, flights), DEFAULT_AS_OF)
    assert collect_24h_rows(report_df, "airline_iata", "metric_value") == [
        ("AA", 1.01),
        ("BB", -1.01),
        ("CC", 2.68),
    ]


def test_peak_hour_labels(spark):
    flights = [
        flight("AA1", NOON - 5 * HOUR, 12.25),
        flight("AA2", NOON, 12.25),
        flight("BB1", NOON, -0.04),
    ]
    peaks_df = dashboard.peak_hours(
        dashboard.congestion_heatmap(make_base_df(spark, flights), DEFAULT_AS_OF)
    )
    assert collect_24h_rows(
        peaks_df.filter("airline_choice != 'All Airlines'"),
        "airline_choice",
        "leg",
        "label",
    ) == [
        ("AA", "arr", "N/A"),
        ("AA", "dep", "07:00–07:59 (12.3 min avg)"),
        ("BB", "arr", "N/A"),
        ("BB", "dep", "12:00–12:59 (0.0 min avg)"),
    ]


def test_search_folds_case_per_character(spark):
    base_df = make_base_df(
        spark, [flight("AA1", airline_name="ΟΔΟΣΑ İz"), flight("BB1")]
    )
    (matches_df,) = screens.search_page(
        base_df, screens.DashboardSelection(DEFAULT_AS_OF, text="ΔΟΣ_ _Z")
    ).values()
    assert to_sorted_tuples(matches_df.select("Flight")) == [("AA1",)]


def test_search_limit_returns_top_results(spark, awkward_dir):
    base_df = read_base(spark, awkward_dir, "BLR")
    requests_df = read_input(spark, awkward_dir, "search_requests")
    expected = [
        row
        for row in to_sorted_tuples(run_reference_sql(awkward_dir, "search_flights"))
        if row[1] <= 2
    ]
    assert_same_rows(
        search_flights(base_df, requests_df, DEFAULT_AS_OF, limit=2), expected
    )


def test_timeline_supports_step_that_does_not_divide_window_length(spark, awkward_dir):
    schedule = SnapshotSchedule(DEFAULT_AS_OF - 49 * MINUTE, DEFAULT_AS_OF, 7 * MINUTE)
    spans_df = aggregate_by_tick_span(
        read_base(spark, awkward_dir, "BLR"), schedule, breakdowns=True
    )
    timeline_df = build_unified_timeline(spans_df, schedule).dropna()
    actual_df = timeline_df.withColumn(
        "metric_value", timeline_df.metric_value.cast("decimal(12,2)")
    )
    assert_same_rows(
        actual_df, compute_reference_snapshots(awkward_dir, schedule.times)
    )


def test_rejects_unknown_window_and_sort_key(league):
    with pytest.raises(ValueError, match="unknown window"):
        screens.routes_page(
            league, screens.DashboardSelection(DEFAULT_AS_OF, window="1y")
        )
    with pytest.raises(ValueError, match="can't sort"):
        screens.rankings_page(
            league, screens.DashboardSelection(DEFAULT_AS_OF, sort="name")
        )
