"""Test the physical plan properties that determine whether queries scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from offblock.jobs.views import KPI_VIEW
from offblock.jobs.warehouse import Warehouse
from offblock.operators import screens
from offblock.plans import catalog
from offblock.plans.common import DEFAULT_AS_OF, read_base
from tests.building import DAY, NOON, flight, make_input_df, make_polled_record, record
from tests.comparing import to_sorted_tuples

# Maximum number of shuffles allowed for each query that scans its large table once.
SINGLE_SCAN_SHUFFLE_COUNTS = {
    "enrich_flights": 0,
    "flight_integrity_audit": 0,
    "otd_report": 1,
    "ota_report": 1,
    "avg_arrival_delay": 1,
    "overview_kpis": 1,
    "latest_snapshot": 1,
    "airline_ranking": 2,
    "multi_hub_ranking": 2,
    "unified_kpis": 2,
    "route_performance": 2,
    "peak_hours": 2,
    "late_streaks": 2,
    "airline_scorecard": 3,
}
JOIN_QUERIES = [
    "delay_propagation",
    "flights_with_known_kpi",
    "hub_load_vs_delay",
    "missed_connections",
    "rank_movements",
    "retimed_flights",
    "search_flights",
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        catalog()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(("name", "shuffles"), SINGLE_SCAN_SHUFFLE_COUNTS.items())
def test_query_scans_once_within_shuffle_limit(plan_of, name, shuffles):
    operators = parse_plan_operators(plan_of(name))
    assert operators.count("Scan") == 1
    assert operators.count("Exchange") <= shuffles
    assert not [op for op in operators if "Join" in op or "Python" in op]


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_joins_are_equi_joins(plan_of, name):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        parse_plan_operators(plan_of(name))
    )


def test_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("airline_ranking")
    assert "Or(EqualTo(dep_iata,BLR),EqualTo(arr_iata,BLR))" in plan
    assert "GreaterThanOrEqual(actual_arrival,2024-01-01T06:00)" in plan
    assert "airline_name" not in plan


@pytest.mark.parametrize("name", ["missed_connections", "retimed_flights"])
def test_row_level_windows_are_partitioned_by_block(plan_of, name):
    """Each window must be partitioned by block or run over one summary row per block."""
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_of(name)
    )
    assert [window for window in windows if "moment" in window or "age" in window]
    assert all(
        "_block" in window
        for window in windows
        if "moment" in window or "age" in window
    )


@pytest.fixture(scope="module")
def flooded_dir(spark, tmp_path_factory):
    """A skewed dataset: one poll with 1.5 million records of the same observation, each delivered twice."""
    output_dir = tmp_path_factory.mktemp("flooded")
    ids_df = spark.range(3_000_000).select((F.col("id") % 1_500_000).alias("record_id"))
    observation_df = make_input_df(
        spark, "feed_records", [make_polled_record(record(), 0)]
    ).drop("record_id")
    ids_df.crossJoin(F.broadcast(observation_df)).write.parquet(
        f"{output_dir}/feed_records.parquet"
    )
    make_input_df(spark, "flights", []).write.parquet(f"{output_dir}/flights.parquet")
    return str(output_dir)


def parse_record_partition_counts(plan):
    return [
        int(count)
        for count in re.findall(
            r"hashpartitioning\(record_id#\d+L, (\d+)\), REPARTITION_BY_NUM", plan
        )
    ]


def test_deduplication_repartitions_large_input(spark, flooded_dir, capsys):
    deduplicated_df = catalog()["dedupe_observations"](spark, flooded_dir)
    deduplicated_df.explain("formatted")
    plan = capsys.readouterr().out
    assert min(parse_record_partition_counts(plan), default=0) >= 12
    assert parse_plan_operators(plan).count("Exchange") == 2
    assert to_sorted_tuples(deduplicated_df.select("record_id", "copies")) == [
        (0, 1_500_000)
    ]


def test_load_counts_repartitions_large_input(spark, flooded_dir, capsys):
    catalog()["load_counts"](spark, flooded_dir).explain("formatted")
    assert min(parse_record_partition_counts(capsys.readouterr().out), default=0) >= 12


def test_dashboard_page_scans_only_selected_window(spark, sample_dir, capsys):
    page = screens.overview_page(
        read_base(spark, sample_dir, "BLR"),
        screens.DashboardSelection(DEFAULT_AS_OF, "24h"),
    )
    page["Overview"].explain("formatted")
    assert (
        "GreaterThanOrEqual(actual_arrival,2024-01-30T06:00)" in capsys.readouterr().out
    )


def test_warehouse_kpis_prune_partitions_without_dropping_long_delayed_flights(
    spark, tmp_path, capsys
):
    warehouse = Warehouse(spark, str(tmp_path)).create()
    old_departure = NOON - 90 * DAY
    flights = [
        flight("AA1", old_departure),
        flight("BB1", old_departure, arr_delay=90 * 24 * 60),
        flight("CC1"),
    ]
    warehouse.flights.append(make_input_df(spark, "flights", flights))
    warehouse.publish_views(DEFAULT_AS_OF)
    spark.table(KPI_VIEW).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*last_day#\d+ >= 2024-01-01", capsys.readouterr().out
    )
    assert {row.airline_iata for row in spark.table(KPI_VIEW).collect()} == {"BB", "CC"}
    assert warehouse.recent_flights(DEFAULT_AS_OF).count() == 2
