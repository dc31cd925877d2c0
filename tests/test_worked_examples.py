"""Test report, history and traffic queries against hand-computed results, covering ties, nulls and boundaries."""

import json
from decimal import Decimal

import pytest

from offblock.operators import (
    audits,
    delays,
    feed_quality,
    history,
    kpis,
    pages,
    reports,
    rotations,
    screens,
    search,
    sightings,
    traffic,
)
from offblock.operators.dashboard import airline_scorecard
from offblock.plans.common import DEFAULT_AS_OF
from tests.building import (
    DAY,
    HOUR,
    MINUTE,
    NOON,
    make_assignment,
    make_base_df,
    flight,
    make_input_df,
    metric,
    make_polled_record,
    record,
    make_response,
)
from tests.comparing import assert_same_rows, to_sorted_tuples

WIDE_SCHEMA = """
    window_type string, airline_iata string, airline_composite_score double, on_time_arrival_pct double,
    on_time_departure_pct double, avg_arrival_delay_min double, avg_departure_delay_min double,
    flight_count long, airline_label string
"""


@pytest.fixture(scope="module")
def wide(spark):
    """Return wide-format KPIs with tied 30d scores (AA/BB, CC/DD), null metrics for CC and DD, and no 30d score for EE."""
    rows = [
        ("30d", "BB", 90.0, 60.0, 75.0, 10.0, None, 6, "b"),
        ("30d", "AA", 90.0, 80.0, 75.0, -2.0, None, 5, "a"),
        ("30d", "CC", 70.0, None, 75.0, None, 3.0, 7, "c"),
        ("30d", "DD", 70.0, None, None, None, None, 8, "d"),
        ("30d", "EE", None, 100.0, 100.0, 0.0, 0.0, 4, "e"),
        ("24h", "BB", 55.0, None, None, None, None, 6, "b"),
        ("24h", "AA", None, None, None, None, None, 5, "a"),
        ("7d", "CC", 99.0, None, None, None, None, 7, "c"),
    ]
    return spark.createDataFrame(rows, WIDE_SCHEMA).cache()


def test_zscores_negate_delays_and_are_zero_for_constant_metrics(wide):
    expected = [
        (1, "AA", 1.0, 1.0, 0.0, 1.0, 0.0, 1.0),
        (2, "BB", 1.0, -1.0, 0.0, -1.0, 0.0, 0.0),
        (3, "CC", -1.0, None, 0.0, None, 0.0, -3.0),
        (4, "DD", -1.0, None, 0.0, None, 0.0, -3.0),
    ]
    assert_same_rows(
        reports.compute_kpi_zscores(reports.get_leaderboard(wide)), expected
    )


def test_performance_map_splits_at_interpolated_median(wide):
    expected = [
        (1, "AA", 5, 90.0, 80.0, -2.0, 70.0, True, True),
        (2, "BB", 6, 90.0, 60.0, 10.0, 70.0, False, True),
    ]
    assert_same_rows(
        reports.build_performance_map(reports.get_leaderboard(wide), labelled=1),
        expected,
    )


def test_score_trend_returns_non_null_window_scores_for_top_airlines(wide):
    expected = [
        ("AA", 1, "30d", 3, 90.0),
        ("BB", 2, "30d", 3, 90.0),
        ("BB", 2, "24h", 1, 55.0),
    ]
    assert_same_rows(reports.compute_score_trend(wide, top=2), expected)


def test_melt_kpis_preserves_nulls(wide):
    melted_df = (
        reports.melt_kpis(reports.get_leaderboard(wide))
        .filter("rank = 3")
        .select("metric", "metric_value")
    )
    expected = {
        "On-time arrival": None,
        "On-time departure": 75.0,
        "Arrival delay": None,
        "Departure delay": 3.0,
    }
    assert_same_rows(melted_df, expected.items())


def test_on_time_matrix_sorts_routes_and_leaves_empty_hours_null(spark):
    flights = [flight("AB1", arr_iata="ZZZ"), flight("AB2", dep_delay=16)]
    flights.append(flight("AB3", NOON + HOUR, 15, 16, arr_iata=None))
    matrix_df = reports.build_on_time_matrix(
        kpis.unified_kpis(make_base_df(spark, flights), DEFAULT_AS_OF)
    ).filter("window_type = '24h'")
    columns = [
        "on_time_arrival_pct",
        "on_time_departure_pct",
        "hour_11",
        "hour_12",
        "hour_13",
        "routes",
        "route_pcts",
    ]
    assert to_sorted_tuples(matrix_df.select(*columns)) == [
        (66.67, 66.67, None, 50.0, 100.0, ["BLR-AAA", "BLR-ZZZ"], [0.0, 100.0])
    ]


@pytest.fixture(scope="module")
def three_airlines(spark):
    """Return base flights where BB ranks first, CC has the most flights, and AA has null arrival delays."""
    airline_specs = {"AA": (5, None), "BB": (5, 0), "CC": (6, 20)}
    flights = [
        flight(f"{code}{n}", NOON, 0, arr_delay)
        for code, (count, arr_delay) in airline_specs.items()
        for n in range(count)
    ]
    return make_base_df(spark, flights)


def test_scorecards_sort_nulls_last_and_break_ties_by_rank(three_airlines):
    scorecards = (
        screens.build_sorted_scorecards(
            airline_scorecard(three_airlines, DEFAULT_AS_OF)
        )
        .filter("window_type = '7d'")
        .collect()
    )
    for sort_key, expected_order in {
        "Rank": "BB AA CC",
        "OTA %": "BB CC AA",
        "Flights": "CC BB AA",
    }.items():
        assert [
            row["airline_iata"] for row in scorecards if row["sort_by"] == sort_key
        ] == expected_order.split()
    display_values = {(row["Rank"], row["Score"], row["band"]) for row in scorecards}
    assert display_values == {(1, 100, "green"), (2, 60, None), (3, 30, "red")}


def test_report_positions_follow_per_report_sort_order(three_airlines):
    report_rows = (
        kpis.build_ordered_reports(three_airlines, DEFAULT_AS_OF)
        .filter("window_type = '24h'")
        .orderBy("position")
        .collect()
    )

    def get_airline_positions(report, metric_name):
        return [
            (row.position, row.airline_iata)
            for row in report_rows
            if (row.report, row.metric_name) == (report, metric_name)
        ]

    assert get_airline_positions("rank_list", "airline_rank") == [
        (1, "BB"),
        (2, "AA"),
        (3, "CC"),
    ]
    assert get_airline_positions("ranking_report", "airline_rank") == [
        (4, "CC"),
        (5, "AA"),
        (6, "BB"),
    ]
    assert get_airline_positions("ranking_report", "on_time_arrival_pct") == [
        (9, "AA"),
        (10, "BB"),
        (11, "CC"),
    ]


def test_rank_movements_deduplicate_by_latest_write(spark):
    ranks = [("AA", 1, NOON), ("BB", 2, NOON), ("CC", 3, NOON), ("EE", 4, NOON)]
    ranks += [
        ("AA", 1, DEFAULT_AS_OF),
        ("AA", 2, DEFAULT_AS_OF),
        ("BB", 1, DEFAULT_AS_OF),
        ("DD", 3, DEFAULT_AS_OF),
        ("EE", 4, DEFAULT_AS_OF),
    ]
    metrics_df = make_input_df(
        spark,
        "kpi_metrics",
        [
            metric(rank, run_time, airline, "airline_rank")
            for airline, rank, run_time in ranks
        ],
    )
    movements_df = history.rank_movements(metrics_df).select(
        "airline_iata", "previous_rank", "new_rank", "movement"
    )
    rank_1, rank_2, rank_3 = map(Decimal, ["1.00", "2.00", "3.00"])
    assert to_sorted_tuples(movements_df) == [
        ("AA", rank_1, rank_2, "down"),
        ("BB", rank_2, rank_1, "up"),
        ("CC", rank_3, None, "left"),
        ("DD", None, rank_3, "entered"),
    ]


def test_snapshot_gaps_are_15_minute_intervals_without_runs(spark):
    metrics_df = make_input_df(
        spark,
        "kpi_metrics",
        [metric(1, NOON + minutes * MINUTE) for minutes in (0, 29.9, 16, 60, 61)],
    )
    gaps_df = history.find_snapshot_gaps(metrics_df)
    assert to_sorted_tuples(gaps_df) == [
        (NOON + 30 * MINUTE, NOON + HOUR, 2, NOON + 29.9 * MINUTE, NOON + HOUR)
    ]


def test_connection_window_bounds_are_inclusive(spark):
    inbound = flight(
        "AB1", NOON - 2 * HOUR, arr_delay=10, dep_iata="AAA", arr_iata="BLR"
    )
    layover_cases = [(44, 60), (45, 9), (45, 10), (180, 0), (181, 0)]
    outbound = [
        flight(f"AB2{n}", NOON + layover * MINUTE, dep_delay)
        for n, (layover, dep_delay) in enumerate(layover_cases)
    ]
    connections_df = traffic.missed_connections(
        make_base_df(spark, [inbound, *outbound, flight("CD1", NOON + HOUR)])
    )
    assert to_sorted_tuples(connections_df) == [("AB", NOON.date(), 3, 1, 33.33)]


def test_hub_load_counts_other_flights_within_15_minutes(spark):
    flights = [
        flight(f"AB{minutes}", NOON + minutes * MINUTE) for minutes in (0, 15, 31)
    ]
    flights.append(
        flight("AB9", NOON - 2 * HOUR, arr_delay=None, dep_iata="AAA", arr_iata="BLR")
    )
    hub_load_df = traffic.hub_load_vs_delay(make_base_df(spark, flights)).drop(
        "scheduled_at"
    )
    expected = [
        (1, "dep", 1, 1, 0.0),
        (2, "dep", 1, 1, 0.0),
        (3, "dep", 0, 0, 0.0),
        (4, "arr", 2, 0, None),
    ]
    assert to_sorted_tuples(hub_load_df) == expected


def test_retimed_flight_matches_nearest_candidate_ingested_later(spark):
    candidates = [(10, NOON), (-60, DEFAULT_AS_OF), (60, DEFAULT_AS_OF)]
    flights = [flight("AB1", dep_delay=None)]
    flights += [
        flight("AB1", NOON + minutes * MINUTE, ingestion_time=ingested_at)
        for minutes, ingested_at in candidates
    ]
    for code, minutes in (("AB2", 360), ("AB3", 361)):
        flights += [flight(code, dep_delay=None), flight(code, NOON + minutes * MINUTE)]
    retimed_df = audits.retimed_flights(make_base_df(spark, flights))
    assert to_sorted_tuples(retimed_df.select("id", "new_id", "shift_min")) == [
        (1, 3, -60.0),
        (5, 6, 360.0),
    ]


def test_rolling_ota_uses_seven_day_window(spark):
    flights = [
        flight("AB1", NOON - days * DAY, arr_delay=delay)
        for days, delay in ((7, 0), (6, 16), (0, 15))
    ]
    (latest_row,) = (
        delays.rolling_ota(make_base_df(spark, flights))
        .filter(f"day = '{NOON.date()}'")
        .collect()
    )
    assert tuple(latest_row)[-2:] == (50.0, -50.0)


def test_reporting_lag_excludes_landings_before_first_poll_and_early_reports(spark):
    observations = [
        ("AB1", "11:00", 0),
        ("AB2", "12:30", 20),
        ("AB3", "12:00", 10),
        ("AB3", "12:00", 50),
        ("AB4", "12:00", 90),
    ]
    raw_records = [
        make_polled_record(
            record(code, status="landed", landed=f"2024-01-30T{landed_at}"), poll, poll
        )
        for code, landed_at, poll in observations
    ]
    lag_df = sightings.compute_reporting_lag(
        make_input_df(spark, "feed_records", raw_records)
    )
    assert_same_rows(lag_df, [("AB", 2, 1, 1, 50.0, 50.0, 82.0, 90.0, 50.0)])


def test_delay_propagation_accounts_for_ground_time_and_uses_latest_assignment(spark):
    def make_inbound_flight(code, offset_hours, arr_delay):
        return flight(
            code,
            NOON + offset_hours * HOUR,
            arr_delay=arr_delay,
            dep_iata="AAA",
            arr_iata="BLR",
        )

    cancelled = flight("AB8", NOON + HOUR, status="cancelled")
    unassigned = flight("AB9", NOON + 2 * HOUR)
    flights = [make_inbound_flight("AB1", 0, 50), flight("AB2", NOON + 3 * HOUR, 25)]
    flights += [
        make_inbound_flight("AB3", 20, None),
        flight("AB4", NOON + 3 * DAY, 5),
        cancelled,
        unassigned,
    ]
    assignments = [make_assignment(row, " q0-abcd ") for row in flights] + [
        make_assignment(unassigned, "")
    ]
    turnarounds_df = rotations.delay_propagation(
        make_input_df(spark, "flights", flights),
        make_input_df(spark, "aircraft_assignments", assignments),
    )
    assert to_sorted_tuples(turnarounds_df) == [
        ("Q0-ABCD", 1, 2, 50.0, 25.0, 60.0, 20.0),
        ("Q0-ABCD", 3, 4, None, 5.0, 3000.0, None),
    ]


def test_search_matches_airline_code_and_treats_underscore_as_single_char_wildcard(
    spark,
):
    base_df = make_base_df(
        spark, [flight("A%12", airline_name=None, arr_iata=None), flight("CD1")]
    )

    def search_flight_codes(query):
        request = search.create_search_request(spark, query, "7d")
        return [
            row.flight_iata
            for row in search.search_flights(base_df, request, DEFAULT_AS_OF).collect()
        ]

    assert (
        search_flight_codes("a\\"),
        search_flight_codes("_" * 11),
        search_flight_codes("_" * 12),
    ) == (["A%12"], ["CD1"], [])


# These response bodies are synthetic and deliberately unusual.
def test_parse_responses_handles_json_edge_cases(spark):
    bodies = [
        '{"data": [{"flight": {"iata": 12345678.0}, "flight_status": "say \\"iata\\": 1.5,"}]}',
        '{"data": [{"speed": NaN}]}',
        '{"data": [{}], "error": "{}"}',
        json.dumps(
            {
                "data": [
                    '{"flight": {"iata": "HIDDEN"}}',
                    {"flight": {"iata": "{AB1"}},
                ],
                "error": [],
            }
        ),
    ]
    parsed_df = pages.parse_responses(
        make_input_df(spark, "feed_pages", [make_response(body) for body in bodies])
    )
    failures_df = parsed_df.select("response_id", "failure")
    assert to_sorted_tuples(failures_df) == [
        (1, None),
        (2, "malformed_body"),
        (3, "feed_error"),
        (4, None),
    ]
    records_df = pages.explode_records(parsed_df).select(
        "response_id", "position", "flight_iata", "flight_status"
    )
    assert to_sorted_tuples(records_df) == [
        (1, 0, "12345678.0", 'say "iata": 1.5,'),
        (4, 0, None, None),
        (4, 1, "{AB1", None),
    ]


def test_schema_drift_counts_objects_with_duplicate_keys_and_ignores_string_records(
    spark,
):
    body = '{"data": [{"a": 1, "a": "x", "b": null}, "{\\"c\\": 1}", "\\u007b\\"d\\": 1}"]}'
    drift_df = feed_quality.detect_schema_drift(
        pages.validate_responses(
            make_input_df(spark, "feed_pages", [make_response(body)])
        )
    )
    assert to_sorted_tuples(drift_df.select("path", "json_type", "records")) == [
        ("a", "string", 1),
        ("b", "null", 1),
    ]
