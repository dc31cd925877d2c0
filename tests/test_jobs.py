"""Tests for batch job outputs, reported counts and idempotency."""

from collections import defaultdict
from datetime import timedelta
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from offblock.config import SnapshotSchedule
from offblock.jobs import etl, exports, extract, load, snapshots, summaries, views
from offblock.jobs.warehouse import (
    ConstraintError,
    Warehouse,
    _find_duplicate_keys,
    init_warehouse,
)
from offblock.operators.pages import PAGE_KEY
from offblock.plans import feed
from offblock.plans import warehouse as plans
from offblock.plans.common import DEFAULT_AS_OF, create_scratch_warehouse
from offblock.plans.statements import statement
from offblock.schemas import FEED_COLUMNS, FLIGHT_KEY
from offblock.sources.feed import RecordedFeed
from offblock.sources.inputs import read_input
from offblock.sources.table import PartitionedTable
from tests.building import (
    DAY,
    MINUTE,
    NOON,
    flight,
    make_input_df,
    metric,
    make_polled_record,
    record,
    make_response,
)
from tests.comparing import (
    assert_flight_table,
    assert_same_rows,
    run_duckdb,
    run_reference_sql,
    compute_reference_snapshots,
    to_sorted_tuples,
)

EXTRACTED_AS_RECORDS_SQL = f"""
    SELECT
        row_number() OVER (ORDER BY poll_id, seq) AS record_id, poll_id, polled_at, 0 AS direction, flight_status,
        {{'iata': flight_iata}} AS flight,
        {{'name': airline_name}} AS airline,
        {{'iata': dep_iata, 'scheduled': scheduled_departure, 'actual': actual_departure}} AS departure,
        {{'iata': arr_iata, 'scheduled': scheduled_arrival, 'actual': actual_arrival}} AS arrival
    FROM ({statement("extract_feed")})
"""


def expected_flights_from_pages(data_dir):
    return run_reference_sql(
        data_dir,
        "flights_from_records",
        feed_records=run_duckdb(data_dir, EXTRACTED_AS_RECORDS_SQL),
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_load_pages_matches_reference(spark, data_dir):
    assert_flight_table(
        plans.extract_and_load(spark, data_dir),
        data_dir,
        expected_flights_from_pages(data_dir),
    )


def test_load_records_matches_reference(spark, data_dir):
    assert_same_rows(
        plans.load_raw_records(spark, data_dir).drop("id"),
        run_reference_sql(data_dir, "flights_from_records"),
    )


def test_load_is_first_write_wins_and_idempotent(spark, warehouse):
    raw_records = [
        record(),
        record(status="landed"),
        record(scheduled="2024-01-30T17:30+05:30"),
        record(origin="CCC"),
    ]
    records_df = make_input_df(
        spark,
        "feed_records",
        [
            make_polled_record(raw, record_id)
            for record_id, raw in enumerate(raw_records)
        ],
    )
    assert load.load_records(warehouse, records_df) == load.LoadReport(
        extracted=4, inserted=1, skipped=2
    )
    assert load.load_records(warehouse, records_df) == load.LoadReport(
        extracted=4, inserted=0, skipped=3
    )
    assert to_sorted_tuples(
        warehouse.read_flights().select("flight_status", "ingestion_time")
    ) == [("scheduled", NOON + MINUTE)]


def test_concurrent_writers_store_one_intact_row_per_flight(spark, sample_dir):
    result = plans.two_writer_load(spark, sample_dir).toArrow()
    candidates = pa.concat_tables(
        [
            run_duckdb(sample_dir, "SELECT * EXCLUDE (id) FROM flights"),
            expected_flights_from_pages(sample_dir),
            run_reference_sql(sample_dir, "flights_from_records"),
        ]
    )
    key_columns = ["flight_iata", "scheduled_departure"]
    assert to_sorted_tuples(result.select(key_columns)) == to_sorted_tuples(
        set(to_sorted_tuples(candidates.select(key_columns)))
    )
    assert set(to_sorted_tuples(result.drop("id"))) <= set(to_sorted_tuples(candidates))
    assert len(result["id"].unique()) == len(result)


def test_load_counts_only_its_own_inserts_after_write_conflict(
    spark, warehouse, monkeypatch
):
    records_df = make_input_df(
        spark,
        "feed_records",
        [make_polled_record(record("AB1"), 1), make_polled_record(record("BOTH"), 2)],
    )
    pages_df = make_input_df(
        spark,
        "feed_pages",
        [
            make_response([record("BOTH"), record("CD1")]),
            make_response([], direction=1),
        ],
    )
    reports = []

    def inject_concurrent_load(*args):
        monkeypatch.undo()
        reports.append(load.extract_and_load(warehouse, pages_df))
        return load.with_new_ids(*args)

    monkeypatch.setattr(load, "with_new_ids", inject_concurrent_load)
    reports.append(load.load_records(warehouse, records_df))
    flights = warehouse.read_flights().collect()
    assert [report.inserted for report in reports] == [2, 1]
    assert sorted(row.flight_iata for row in flights) == ["AB1", "BOTH", "CD1"]
    assert len({row.id for row in flights}) == 3


def test_upsert_matches_reference_and_preserves_ids(spark, data_dir):
    result = plans.upsert_latest_state(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop("id"), run_reference_sql(data_dir, "flights_after_upsert")
    )
    key_columns = ["id", "flight_iata", "scheduled_departure"]
    assert set(
        to_sorted_tuples(run_duckdb(data_dir, "FROM flights").select(key_columns))
    ) <= set(to_sorted_tuples(result.select(key_columns)))
    assert len(result["id"].unique()) == len(result)


def test_upsert_reports_changes_and_is_idempotent(spark, warehouse):
    first_poll = [
        make_polled_record(record("AB1"), 1),
        make_polled_record(record("AB2"), 2),
    ]
    load.load_records(warehouse, make_input_df(spark, "feed_records", first_poll))
    second_poll = [
        make_polled_record(record("AB1", status="landed"), 3, poll=2),
        make_polled_record(record("AB3"), 4, poll=2),
    ]
    records_df = make_input_df(spark, "feed_records", first_poll + second_poll)
    assert load.upsert_latest_state(warehouse, records_df) == load.UpsertReport(
        inserted=1, updated=1
    )
    last_batch = warehouse.flights.last_batch()
    assert load.upsert_latest_state(warehouse, records_df) == load.UpsertReport(
        inserted=0, updated=0
    )
    assert warehouse.flights.last_batch() == last_batch


def test_init_warehouse_preserves_values_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    flights_df = read_input(spark, awkward_dir, "flights")
    history_df = read_input(spark, awkward_dir, "kpi_metrics")
    assert init_warehouse(warehouse, flights_df, history_df, DEFAULT_AS_OF) == {
        "flights": flights_df.count(),
        "kpi_metrics": 1200,
    }
    assert init_warehouse(warehouse, flights_df, history_df, DEFAULT_AS_OF) == {
        "flights": 0,
        "kpi_metrics": 0,
    }
    assert_same_rows(warehouse.read_flights(), flights_df)
    assert_same_rows(warehouse.kpi_metrics.read(), history_df)
    assert_same_rows(
        spark.table(views.BASE_VIEW), run_reference_sql(awkward_dir, "enrich_flights")
    )


@pytest.mark.parametrize(
    ("flights", "history", "problem"),
    [
        ([flight("AB1", id=1), flight("AB2", id=1)], [], 'flights repeats {"id":1}'),
        ([flight("AB1"), flight("AB1")], [], 'flights repeats {"flight_iata":"AB1"'),
        (
            [flight("AB1")],
            [metric(1) | {"id": 4}, metric(2) | {"id": 4}],
            "kpi_metrics repeats",
        ),
        ([flight("AB1")], [metric(1, name=None)], "kpi_metrics has a null"),
    ],
)
def test_init_warehouse_writes_nothing_on_constraint_violation(
    spark, warehouse, flights, history, problem
):
    with pytest.raises(ConstraintError, match=problem):
        init_warehouse(
            warehouse,
            make_input_df(spark, "flights", flights),
            make_input_df(spark, "kpi_metrics", history),
            DEFAULT_AS_OF,
        )
    assert warehouse.read_flights().isEmpty()


def test_duplicate_key_check_uses_small_partitions_for_large_input(spark):
    duplicated_ids_df = spark.range(4_000_000).select(
        (F.col("id") % 2_000_000).alias("id")
    )
    partition_counts_df = (
        _find_duplicate_keys(duplicated_ids_df, "flights", ["id"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    duplicates_per_partition = [count for _, count in partition_counts_df.collect()]
    assert sum(duplicates_per_partition) == 2_000_000
    assert max(duplicates_per_partition) < 150_000


def test_snapshot_overwrites_only_rows_with_same_timestamp(spark, data_dir):
    history = plans.snapshot_kpis(spark, data_dir).toArrow()
    other_snapshots_sql = f"FROM kpi_metrics WHERE calculated_at <> '{DEFAULT_AS_OF}'"
    assert_same_rows(
        run_duckdb(data_dir, other_snapshots_sql, kpi_metrics=history),
        run_duckdb(data_dir, other_snapshots_sql),
    )
    snapshot = run_duckdb(
        data_dir,
        f"SELECT * EXCLUDE (id) FROM result WHERE calculated_at = '{DEFAULT_AS_OF}'",
        result=history,
    )
    assert_same_rows(
        snapshot,
        compute_reference_snapshots(
            data_dir, [DEFAULT_AS_OF], run_duckdb(data_dir, "FROM flights")
        ),
    )
    assert len(history["id"].unique()) == len(history)


def test_snapshot_skips_unnamed_metrics_and_is_idempotent(spark, warehouse):
    warehouse.flights.create().append(
        make_input_df(spark, "flights", [flight("AB1", arr_iata=None)])
    )
    for _ in range(2):
        assert snapshots.snapshot_kpis(
            warehouse, DEFAULT_AS_OF
        ) == snapshots.SnapshotReport(inserted=15, unnamed=3)
    assert warehouse.kpi_metrics.read().count() == 15


def test_scheduled_etl_snapshot_includes_newly_loaded_flights(spark, sample_dir):
    all_flights = run_duckdb(
        sample_dir,
        "FROM flights UNION ALL BY NAME FROM added",
        added=expected_flights_from_pages(sample_dir),
    )
    assert_same_rows(
        plans.scheduled_etl_run(spark, sample_dir),
        compute_reference_snapshots(sample_dir, [DEFAULT_AS_OF], all_flights),
    )


def test_live_etl_logs_each_poll(spark, data_dir):
    response_rank_sql = "row_number() OVER (PARTITION BY poll_id, direction, page_offset, attempt ORDER BY response_id)"
    deduplicated_pages = run_duckdb(
        data_dir, f"FROM feed_pages QUALIFY {response_rank_sql} = 1"
    )
    extracted = run_duckdb(
        data_dir, EXTRACTED_AS_RECORDS_SQL, feed_pages=deduplicated_pages
    )
    flights_with_poll_id_sql = statement("flights_from_records").replace(
        "EXCLUDE (record_id, poll_id,", "EXCLUDE (record_id,"
    )
    new_flights = run_duckdb(data_dir, flights_with_poll_id_sql, feed_records=extracted)
    all_flights = run_duckdb(
        data_dir, "FROM flights UNION ALL BY NAME FROM added", added=new_flights
    )
    snapshot = compute_reference_snapshots(data_dir, [DEFAULT_AS_OF], all_flights)
    poll_log_sql = f"""
        SELECT
            poll_id, sum(tries)::BIGINT, sum(tries * (tries - 1))::BIGINT, bool_and(size IS NOT NULL),
            (SELECT count(*) FROM extracted WHERE poll_id = asked.poll_id),
            (SELECT count(*) FROM added WHERE poll_id = asked.poll_id),
            {len(snapshot)}
        FROM (
            SELECT walk.poll_id, size, coalesce(attempt, 5) AS tries
            FROM ({statement("page_walk")}) AS walk LEFT JOIN feed_pages USING (response_id)
        ) AS asked
        GROUP BY poll_id
    """
    expected = run_duckdb(
        data_dir,
        poll_log_sql,
        feed_pages=deduplicated_pages,
        extracted=extracted,
        added=new_flights,
    )
    assert_same_rows(plans.live_etl_run(spark, data_dir), expected)


def get_source_schemas(df):
    """Return a column-to-type mapping for each leaf (cache or table) in the optimized plan of ``df``."""
    leaves = df.select("*")._jdf.queryExecution().optimizedPlan().collectLeaves()
    schemas = [leaves.apply(index).schema() for index in range(leaves.size())]
    return [
        {field.name(): field.dataType().typeName() for field in schema.fields()}
        for schema in schemas
    ]


def capture_source_schemas(monkeypatch, target, attr_name):
    """Patch a function to record ``get_source_schemas`` of its last argument on every call."""
    original_fn = getattr(target, attr_name)
    captured_schemas = []

    def spy(*args):
        captured_schemas.append(get_source_schemas(args[-1]))
        return original_fn(*args)

    monkeypatch.setattr(target, attr_name, spy)
    return captured_schemas


def test_both_pagination_branches_share_one_scan_of_responses(spark, monkeypatch):
    cache_calls = capture_source_schemas(monkeypatch, extract, "cached")
    with extract.extracting(
        make_input_df(
            spark,
            "feed_pages",
            [make_response([record()]), make_response([], direction=1)],
        )
    ):
        assert [list(schema) for schema in cache_calls[-1]] == [
            [*PAGE_KEY, "taken"]
        ] * 2
    assert (
        sum("records" in schema for schemas in cache_calls for schema in schemas) == 1
    )


def test_live_etl_cleans_records_once_for_load_and_poll_log(
    spark, warehouse, monkeypatch
):
    load_schemas = capture_source_schemas(monkeypatch, load, "cached")
    period_schemas = capture_source_schemas(monkeypatch, PartitionedTable, "periods_of")
    pages_df = make_input_df(
        spark, "feed_pages", [make_response([record()]), make_response([], direction=1)]
    )
    etl.run_live_etl(warehouse, RecordedFeed(pages_df), DEFAULT_AS_OF)
    assert load_schemas == period_schemas
    assert [schema["scheduled_departure"] for (schema,) in load_schemas] == [
        "timestamp_ntz"
    ]


def test_live_etl_rerun_logs_edge_case_polls_once(spark, warehouse):
    # These malformed records and responses are synthetic.
    dirty_records = [
        record(),
        record(),
        record(status=None),
        record(None),
        record("AB2", scheduled=None),
        None,
    ]
    pages = [
        make_response(dirty_records),
        make_response([], direction=1),
        make_response([], 2),
        make_response([], 2, 1),
        make_response(None, 3),
    ]
    recorded_feed = RecordedFeed(
        make_input_df(spark, "feed_pages", pages).union(
            make_input_df(spark, "feed_pages", pages)
        )
    )
    for _ in range(2):
        etl.run_live_etl(warehouse, recorded_feed, DEFAULT_AS_OF)
        poll_log_df = warehouse.poll_log.read().select(
            "poll_id", "requests", "succeeded", "extracted", "inserted"
        )
        assert to_sorted_tuples(poll_log_df) == [
            (1, 2, True, 5, 1),
            (2, 2, True, 0, 0),
            (3, 5, False, 0, 0),
        ]


def test_skewed_responses_are_parsed_and_cached_in_small_partitions(spark, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    original_cached = extract.cached
    partition_sizes = []

    def spy_cached(df):
        if "records" in df.columns:
            partition_sizes.extend(
                size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
            )
        return original_cached(df)

    skewed_df = spark.range(30_000 * parallelism, numPartitions=parallelism).filter(
        "id < 30000"
    )
    keys_df = skewed_df.selectExpr(
        "id AS response_id", "id div 2 AS poll_id", "int(id % 2) AS direction"
    )
    page_df = make_input_df(spark, "feed_pages", [make_response([record()])]).drop(
        *keys_df.columns
    )
    monkeypatch.setattr(extract, "cached", spy_cached)
    _, report = extract.extract_feed(keys_df.crossJoin(F.broadcast(page_df)))
    assert report == extract.ExtractReport(
        polls=15_000, failed_polls=0, extracted=15_000
    )
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 3_000


def test_reconciliation_uses_latest_record_per_flight(spark, data_dir):
    get_key = itemgetter(*FLIGHT_KEY)
    stored_by_key = {
        get_key(row): row for row in run_duckdb(data_dir, "FROM flights").to_pylist()
    }
    feeds = {
        "pages": {"feed_records": run_duckdb(data_dir, EXTRACTED_AS_RECORDS_SQL)},
        "records": {},
    }
    records_by_key, expected = defaultdict(list), []
    for key, tables in feeds.items():
        for row in run_reference_sql(
            data_dir, "normalize_flights", **tables
        ).to_pylist():
            records_by_key[get_key(row)].append(row | {"feed": key})
    for key, rows in records_by_key.items():
        latest_row, stored_row = max(
            rows, key=itemgetter("polled_at", "feed", "record_id")
        ), stored_by_key.get(key, {})
        mismatched_columns = [
            column
            for column in FEED_COLUMNS
            if stored_row and stored_row[column] != latest_row[column]
        ]
        seen_in = (
            "both" if len({row["feed"] for row in rows}) == 2 else latest_row["feed"]
        )
        status = (
            "differs" if mismatched_columns else "equal" if stored_row else "missing"
        )
        expected.append(
            (
                *key,
                seen_in,
                latest_row["polled_at"],
                stored_row.get("id"),
                status,
                mismatched_columns,
            )
        )
    assert_same_rows(feed.feed_reconciliation(spark, data_dir), expected)


def test_failed_stage_aborts_etl_and_retry_completes_it(spark, warehouse, monkeypatch):
    pages_df = make_input_df(
        spark,
        "feed_pages",
        [
            make_response([record(left="2024-01-30T12:05Z")]),
            make_response([], direction=1),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "publish_views", lambda *_: 1 / 0)
        etl.run_etl(warehouse, pages_df, DEFAULT_AS_OF)
    assert warehouse.kpi_metrics.read().isEmpty()
    report = etl.run_etl(warehouse, pages_df, DEFAULT_AS_OF)
    assert report == etl.RunReport(
        load.LoadReport(1, 0, 1), snapshots.SnapshotReport(3, 0)
    )
    assert warehouse.read_flights().count() == 1


def test_jobs_accept_empty_input(spark, empty_dir):
    warehouse = create_scratch_warehouse(spark, empty_dir, with_history=True)
    report = etl.run_etl(
        warehouse, read_input(spark, empty_dir, "feed_pages"), DEFAULT_AS_OF
    )
    assert report == etl.RunReport(
        load.LoadReport(0, 0, 0), snapshots.SnapshotReport(0, 0)
    )
    assert load.upsert_latest_state(
        warehouse, read_input(spark, empty_dir, "feed_records")
    ) == load.UpsertReport(0, 0)


def test_quarantine_tables_store_full_rows_without_duplicates(spark, tmp_path):
    records_df = make_input_df(
        spark, "feed_records", [make_polled_record(record(code=None), 1)] * 2
    )
    pages_df = make_input_df(
        spark,
        "feed_pages",
        [make_response([record()], status=503), make_response([record()], attempt=2)],
    )
    record_quarantine = extract.record_quarantine_table(
        spark, str(tmp_path / "records")
    )
    page_quarantine = extract.page_quarantine_table(spark, str(tmp_path / "pages"))
    for _ in range(2):
        extract.quarantine_records(records_df, record_quarantine)
        extract.parse_pages(pages_df, page_quarantine)
    assert_same_rows(
        record_quarantine.read(),
        records_df.limit(1).withColumn("reason", F.lit("no_flight_code")),
    )
    assert_same_rows(
        page_quarantine.read(),
        pages_df.filter("attempt = 1").withColumn("reason", F.lit("http_error")),
    )


def test_query_parameters_prevent_sql_injection(spark):
    views.publish_views(make_input_df(spark, "flights", [flight("AB1")]), DEFAULT_AS_OF)
    sql = f"SELECT flight_iata FROM {views.BASE_VIEW} WHERE airline_iata = :airline"
    assert to_sorted_tuples(views.query_views(spark, sql, airline="AB")) == [("AB1",)]
    # Simulate a SQL injection attempt.
    assert views.query_views(spark, sql, airline="x' OR '1' = '1").isEmpty()


def test_backfill_overwrites_only_days_in_its_range(spark, tmp_path):
    table = snapshots.ranking_history_table(spark, str(tmp_path))
    for airline, schedule in (
        ("AA", SnapshotSchedule(DEFAULT_AS_OF, DEFAULT_AS_OF + 2 * DAY, DAY)),
        ("BB", SnapshotSchedule(DEFAULT_AS_OF + DAY, DEFAULT_AS_OF + DAY, DAY)),
    ):
        flights_df = make_input_df(
            spark, "flights", [flight(f"{airline}{number}") for number in range(5)]
        )
        snapshots.backfill_rankings(flights_df, table, schedule)
    rankings_df = table.read().select("calculated_at", "airline_iata").distinct()
    assert to_sorted_tuples(rankings_df) == [
        (DEFAULT_AS_OF, "AA"),
        (DEFAULT_AS_OF + DAY, "BB"),
        (DEFAULT_AS_OF + 2 * DAY, "AA"),
    ]


def test_repeated_rollup_refreshes_do_not_double_count(spark, awkward_dir, tmp_path):
    rollup_table = summaries.rollup_table(spark, str(tmp_path))
    flights_table = create_scratch_warehouse(spark, awkward_dir).flights
    for ingestion_cutoff in (
        DEFAULT_AS_OF - 2 * DAY,
        DEFAULT_AS_OF - 3 * DAY,
        None,
        None,
        DEFAULT_AS_OF + timedelta(days=9),
    ):
        summaries.refresh_rollup(flights_table, rollup_table, ingestion_cutoff)
    assert_same_rows(
        rollup_table.read(), run_reference_sql(awkward_dir, "daily_rollup_refresh")
    )


def test_rollup_recomputes_only_days_affected_by_late_poll_or_upsert(
    spark, warehouse, tmp_path
):
    table = summaries.rollup_table(spark, str(tmp_path / "rollup"))

    def load_and_refresh(load_fn, poll_id, *raw_records):
        load_fn(
            warehouse,
            make_input_df(
                spark,
                "feed_records",
                [
                    make_polled_record(raw, record_id, poll_id)
                    for record_id, raw in enumerate(raw_records)
                ],
            ),
        )
        return summaries.refresh_rollup(warehouse.flights, table)

    daily_records = [record(scheduled=f"2024-01-{day}T12:00Z") for day in (10, 20, 30)]
    assert load_and_refresh(load.load_records, 5, *daily_records[:2]) == 2
    assert load_and_refresh(load.load_records, 9, daily_records[2]) == 1
    assert (
        load_and_refresh(load.load_records, 1, record("AB2", "2024-01-10T12:00Z")) == 1
    )
    next_day_departure = record("AB1", "2024-01-20T12:00Z", "active", left="2024-01-21")
    assert load_and_refresh(load.upsert_latest_state, 7, next_day_departure) == 1
    assert load_and_refresh(load.load_records, 9, *daily_records) == 0
    assert to_sorted_tuples(
        table.read().select(F.day("day"), "flights", "eligible")
    ) == [(10, 2, 0), (21, 1, 1), (30, 1, 0)]

    warehouse.copy_to(str(tmp_path / "copy"))
    warehouse = Warehouse(spark, str(tmp_path / "copy"))
    assert load_and_refresh(load.load_records, 9, record("AB3")) == 3
    assert to_sorted_tuples(table.read().select(F.day("day"), "flights")) == [
        (10, 2),
        (21, 1),
        (30, 2),
    ]


def test_compact_history_rerun_overwrites_table(spark, tmp_path):
    table = snapshots.compact_history_table(spark, str(tmp_path))
    snapshots.compact_history(
        make_input_df(spark, "kpi_metrics", [metric(1, DEFAULT_AS_OF - 90 * DAY)]),
        table,
    )
    snapshots.compact_history(
        make_input_df(spark, "kpi_metrics", [metric(2, NOON), metric(2)]), table
    )
    assert to_sorted_tuples(
        table.read().select("valid_from", "last_seen", "snapshots")
    ) == [(NOON, DEFAULT_AS_OF, 2)]


def test_export_writes_single_sorted_file_and_overwrites_on_rerun(spark, tmp_path):
    path = str(tmp_path / "board.csv")
    header = (
        "rank,airline_iata,flight_count,airline_composite_score,on_time_arrival_pct,on_time_departure_pct,"
        "avg_arrival_delay_min,avg_departure_delay_min"
    )
    flights = [flight(f"07{n}", NOON, None, None) for n in range(5)] + [
        flight(f'Q"{n}') for n in range(5)
    ]
    exports.export_leaderboard(
        make_input_df(spark, "flights", flights), path, DEFAULT_AS_OF
    )
    assert Path(path).read_text().splitlines() == [
        header,
        '1,"Q""",5,100.0,100.0,100.0,0.0,0.0',
        "2,07,5,30.0,,,,",
    ]
    assert [
        row.airline_iata for row in exports.read_leaderboard(spark, path).collect()
    ] == ['Q"', "07"]

    exports.export_leaderboard(make_input_df(spark, "flights", []), path, DEFAULT_AS_OF)
    assert Path(path).read_text().splitlines() == [header]
    assert exports.read_leaderboard(spark, path).isEmpty()
