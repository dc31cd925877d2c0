"""Check iterative and approximate queries against brute-force reference results."""

import math
from collections import Counter, defaultdict
from datetime import datetime, time
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from offblock.functions.times import timestamp
from offblock.operators.codeshares import codeshare_families
from offblock.plans import analysis
from offblock.plans.statements import statement
from offblock.schemas import TIME_COLUMNS
from tests.building import (
    DAY,
    HOUR,
    MINUTE,
    NOON,
    make_arrow_table,
    make_base_df,
    flight,
)
from tests.comparing import (
    assert_same_rows,
    run_duckdb,
    run_reference_sql,
    to_sorted_tuples,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_derived_flights(data_dir, columns, predicate):
    return run_duckdb(
        data_dir,
        f"SELECT {columns} FROM ({statement('derived_flights')}) WHERE {predicate}",
    )


def test_route_adjusted_delay(spark, data_dir):
    columns = "airline_iata, route, arrival_delay_min AS delay"
    predicate = "at_hub AND route || delay IS NOT NULL"
    flights = (
        query_derived_flights(data_dir, columns, predicate)
        .to_pandas()
        .assign(effect=0.0)
    )
    for _ in range(20):
        route_baseline = (
            (flights.delay - flights.effect).groupby(flights.route).transform("mean")
        )
        flights["effect"] = (
            (flights.delay - route_baseline)
            .groupby(flights.airline_iata)
            .transform("mean")
        )
    expected = [
        (
            airline,
            len(group),
            group.delay.mean(),
            flights.delay.mean() + group.effect.mean(),
        )
        for airline, group in flights.groupby("airline_iata")
    ]
    assert_same_rows(analysis.route_adjusted_delay(spark, data_dir), expected)


def test_earliest_arrivals(spark, data_dir):
    predicate = "route IS NOT NULL AND actual_arrival > actual_departure"
    flights = sorted(
        to_sorted_tuples(
            query_derived_flights(
                data_dir,
                "actual_departure, actual_arrival, dep_iata, arr_iata",
                predicate,
            )
        )
    )
    expected = []
    for day in {
        departure.date() for departure, _, origin, _ in flights if origin == "BLR"
    }:
        ready_at, earliest = {"BLR": datetime.combine(day, time())}, {}
        for departure, arrival, origin, destination in flights:
            if destination != "BLR" and ready_at.get(origin, datetime.max) <= departure:
                earliest[destination] = min(
                    earliest.get(destination, (datetime.max, True)),
                    (arrival, origin != "BLR"),
                )
                ready_at[destination] = earliest[destination][0] + 45 * MINUTE
        expected += [
            (day, destination, arrival, not has_connection)
            for destination, (arrival, has_connection) in earliest.items()
        ]
    assert_same_rows(analysis.earliest_arrivals(spark, data_dir), expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_codeshare_families_match_reference_for_random_code_groups(
    spark, empty_dir, seed
):
    rng = Random(seed)
    codes = [f"AB{number}" for number in range(150)]
    code_groups = [
        codes,
        *[
            rng.sample(codes[start : start + 8], 4)
            for start in rng.choices(range(142), k=90)
        ],
    ]
    flights = [
        flight(code, NOON + index * HOUR)
        for index, group in enumerate(code_groups)
        for code in group
    ]
    expected = run_reference_sql(
        empty_dir, "codeshare_families", flights=make_arrow_table("flights", flights)
    )
    assert len(expected["family_size"].unique()) > 3
    assert_same_rows(codeshare_families(make_base_df(spark, flights)), expected)


def test_flights_with_many_codes_avoid_pair_explosion(spark):
    """Twenty flights with 20,000 of 30,000 codes each would generate four billion pairs."""
    flight_codes_df = spark.range(600_000).selectExpr(
        "id", "id % 20 AS day", "id div 20 AS number"
    )
    departure_time = timestamp(NOON) - F.lit(DAY) * F.col("day")
    flights_df = flight_codes_df.where("(day + number) % 3 > 0").withColumns(
        {
            name: F.lit(value)
            for name, value in flight("").items()
            if isinstance(value, str)
        }
        | dict.fromkeys(TIME_COLUMNS, departure_time)
        # On most days, the codes that sort first are one-off codes that appear on no other flight.
        | {
            "flight_iata": F.expr(
                "if(number < 3 AND day > 8, concat('AA', id), concat('AB', number))"
            )
        }
    )
    family_sizes_df = codeshare_families(flights_df).groupBy("family_size").count()
    assert to_sorted_tuples(family_sizes_df) == [(1, 22), (30_000, 30_000)]


def test_three_flights_with_shared_codes_and_different_min_codes_avoid_pair_explosion(
    spark,
):
    flight_codes_df = spark.range(90_003).selectExpr(
        "id", "id % 3 AS day", "id div 3 AS number"
    )
    flights_df = flight_codes_df.withColumns(
        {
            name: F.lit(value)
            for name, value in flight("").items()
            if isinstance(value, str)
        }
        | dict.fromkeys(TIME_COLUMNS, timestamp(NOON) - F.lit(DAY) * F.col("day"))
        | {
            "flight_iata": F.expr(
                "if(number = 0, concat('AA', id), concat('AB', number))"
            )
        }
    )
    assert to_sorted_tuples(
        codeshare_families(flights_df).groupBy("family_size").count()
    ) == [(1, 3), (30_000, 30_000)]


def test_approximate_quantiles_are_within_rank_error(spark, data_dir):
    delays_by_route = defaultdict(list)
    for route, delay in to_sorted_tuples(
        query_derived_flights(
            data_dir, "route, arrival_delay_min", "at_hub AND arrival_delay_min NOTNULL"
        )
    ):
        delays_by_route[route].append(delay)
        delays_by_route["ALL"].append(delay)
    rows = to_sorted_tuples(analysis.approx_delay_quantiles(spark, data_dir))
    assert {route: count for route, count, *_ in rows} == {
        route: len(delays) for route, delays in delays_by_route.items()
    }
    for route, count, *estimates in rows:
        sorted_delays = sorted(delays_by_route[route])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.005) * count) - 1
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                sorted_delays[max(min_rank, 0)] - 1e-9
                <= estimate
                <= sorted_delays[min(max_rank, count - 1)] + 1e-9
            )


def test_approximate_distinct_code_counts_are_within_tolerance(spark, data_dir):
    select_clause = (
        "SELECT window_type, airline_choice, count(*), count(DISTINCT flight_iata)"
    )
    exact = to_sorted_tuples(
        run_duckdb(
            data_dir,
            f"{select_clause} FROM ({statement('selected_flights')}) GROUP BY ALL",
        )
    )
    estimated = to_sorted_tuples(analysis.approx_distinct_flight_codes(spark, data_dir))
    for (*group, estimate), (*expected_group, exact_count) in zip(
        estimated, exact, strict=True
    ):
        assert group == expected_group
        assert estimate >= 1
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_frequent_codes(spark, data_dir):
    raw_codes = run_duckdb(data_dir, "SELECT flight.iata FROM feed_records")[
        0
    ].to_pylist()
    counts = Counter(code.strip() for code in raw_codes if code and code.strip())
    total = counts.total()
    expected = [
        (code, count, total) for code, count in counts.items() if count * 1000 >= total
    ]
    assert_same_rows(analysis.frequent_feed_codes(spark, data_dir), expected)


def test_score_intervals_match_flight_level_bootstrap(spark, data_dir):
    intervals = analysis.score_intervals(spark, data_dir).toArrow()
    scorecard_sql = f"SELECT airline_iata, flights, score FROM ({statement('airline_scorecard')}) WHERE window_type = '30d'"
    assert_same_rows(
        intervals.select(["airline_iata", "flights", "score"]),
        run_duckdb(data_dir, scorecard_sql),
    )

    flights = (
        run_reference_sql(data_dir, "selected_flights")
        .to_pandas()
        .query("window_type == '30d'")
    )
    max_delay = max(flights.arrival_delay_min.max(), 1)
    rng = np.random.default_rng(0)
    within_bounds = []
    for airline, count, _, low, high in to_sorted_tuples(intervals):
        assert low <= high
        if count >= 30:
            airline_flights = flights[flights.airline_choice == airline][
                ["arr_points", "dep_points", "arrival_delay_min"]
            ]
            weights = rng.multinomial(count, np.full(count, 1 / count), size=4000)
            ota, otd, delay = (
                weights
                @ airline_flights.fillna(0).to_numpy()
                / np.maximum(weights @ airline_flights.notna().to_numpy(), 1)
            ).T
            p2, p10, p90, p98 = np.percentile(
                0.4 * ota + 0.3 * otd + 30 * (1 - delay / max_delay), [2, 10, 90, 98]
            )
            within_bounds.append(
                p2 - 0.01 <= low <= p10 + 0.01 and p90 - 0.01 <= high <= p98 + 0.01
            )
    assert within_bounds.count(False) <= math.ceil(0.05 * len(within_bounds))
