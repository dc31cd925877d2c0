"""Test that streaming results match batch results across out-of-order input, micro-batches and crashes."""

import logging
import re
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from offblock.config import SnapshotSchedule
from offblock.jobs.load import LoadReport, load_records
from offblock.jobs.warehouse import Warehouse
from offblock.plans import streams as plans
from offblock.plans.common import DEFAULT_AS_OF, create_scratch_warehouse
from offblock.sources.inputs import input_path, stream_input
from offblock.sources.table import PartitionedTable
from offblock.streaming import alerts, flights, ingest, rates, snapshots
from tests.building import (
    HOUR,
    MINUTE,
    make_arrow_table,
    flight,
    make_input_df,
    make_polled_record,
    record,
)
from tests.comparing import (
    assert_flight_table,
    assert_same_rows,
    run_duckdb,
    run_reference_sql,
    compute_reference_snapshots,
    to_sorted_tuples,
)

LAST_HOUR_TICKS = SnapshotSchedule(DEFAULT_AS_OF - HOUR, DEFAULT_AS_OF).times


class LandingDirectory:
    """A landing directory for one input table's Parquet files, readable as a stream."""

    def __init__(self, spark, base_dir: Path, name: str) -> None:
        self.spark = spark
        self.folder = base_dir
        self.name = name
        self.files = Path(input_path(str(base_dir), name))
        self.files.mkdir(parents=True)

    def land(self, arrow_table) -> None:
        pq.write_table(
            arrow_table, self.files / f"{len(list(self.files.iterdir()))}.parquet"
        )

    def stream(self) -> DataFrame:
        return stream_input(self.spark, str(self.folder), self.name, files_per_batch=1)


def remove_last_checkpoint_commit(output_dir: str) -> None:
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    (commits_dir,) = Path(output_dir).rglob("checkpoint/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in commits_dir.glob(f"*{last_commit.name}*"):
        path.unlink()


def run_batches_with_restart(
    landing: LandingDirectory,
    data_dir: str,
    output_dir: str,
    run_stream: Callable[[DataFrame], object],
) -> None:
    """Run two micro-batches, simulate a crash, then restart to replay the second and process a third."""
    input_table = pq.read_table(input_path(data_dir, landing.name))
    batch_size = len(input_table) // 3
    landing.land(input_table[:batch_size])
    landing.land(input_table[batch_size : 2 * batch_size])
    run_stream(landing.stream())
    remove_last_checkpoint_commit(output_dir)
    landing.land(input_table[2 * batch_size :])
    run_stream(landing.stream())


@pytest.mark.parametrize(
    ("name", "source", "make_table", "start", "read"),
    [
        (
            "stream_dedupe",
            "feed_records",
            flights.status_feed_table,
            flights.announce_statuses,
            PartitionedTable.read,
        ),
        (
            "stream_flight_board",
            "feed_records",
            flights.board_table,
            flights.update_board,
            flights.read_board,
        ),
        (
            "stream_takeoff_landing_match",
            "feed_records",
            flights.flown_times_table,
            flights.match_takeoffs_and_landings,
            PartitionedTable.read,
        ),
        (
            "stream_hourly_congestion",
            "flights",
            rates.congestion_table,
            rates.track_congestion,
            PartitionedTable.read,
        ),
        (
            "stream_sliding_ota",
            "flights",
            rates.sliding_ota_table,
            rates.track_sliding_ota,
            rates.read_sliding_ota,
        ),
        (
            "stream_band_alerts",
            "kpi_metrics",
            alerts.alert_table,
            alerts.alert_on_band_changes,
            PartitionedTable.read,
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_stream_matches_reference_across_batches_and_restart(
    spark, awkward_dir, tmp_path, name, source, make_table, start, read
):
    table = make_table(spark, str(tmp_path / "output"))
    landing = LandingDirectory(spark, tmp_path, source)
    run_batches_with_restart(
        landing,
        awkward_dir,
        table.path,
        lambda stream_df: start(stream_df, table).awaitTermination(),
    )
    assert_same_rows(read(table), run_reference_sql(awkward_dir, name))


def test_ingest_on_sample_data(spark, sample_dir):
    assert_flight_table(
        plans.stream_ingest(spark, sample_dir),
        sample_dir,
        run_reference_sql(sample_dir, "flights_from_stream"),
    )


def test_ingest_across_batches_and_restart(spark, awkward_dir, tmp_path):
    warehouse = create_scratch_warehouse(spark, awkward_dir)

    def run_ingest(stream_df):
        ingest.ingest_records(stream_df, warehouse, every=None).awaitTermination()

    run_batches_with_restart(
        LandingDirectory(spark, tmp_path, "feed_records"),
        awkward_dir,
        warehouse.path.removeprefix("file:"),
        run_ingest,
    )
    assert_flight_table(
        warehouse.read_flights(),
        awkward_dir,
        run_reference_sql(awkward_dir, "flights_from_stream"),
    )


def test_late_records_update_or_delete_only_stream_ingested_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))

    def ingest_and_collect(*records):
        ingest.load_micro_batch(
            warehouse, make_input_df(spark, "feed_records", records)
        )
        return to_sorted_tuples(
            warehouse.read_flights().select("flight_iata", "flight_status")
        )

    load_records(
        warehouse,
        make_input_df(
            spark,
            "feed_records",
            [make_polled_record(record("OWN", status="stored"), 90, poll=9)],
        ),
    )
    first_batch = [
        make_polled_record(record(code, status="first"), 50 + n, poll=5)
        for n, code in enumerate(["AB1", "AB2", "AB3"])
    ]
    ingest_and_collect(*first_batch)
    ingest_and_collect(make_polled_record(record("AB2", status="later"), 70, poll=7))
    assert ingest_and_collect(
        make_polled_record(record("OWN", status="earlier"), 10, poll=1),
        make_polled_record(record("AB1", status="earlier"), 11, poll=1),
        make_polled_record(record("AB2", status="first", origin="CCC"), 40, poll=5),
        make_polled_record(record("AB3", status="first", origin="CCC"), 41, poll=5),
    ) == [("AB1", "earlier"), ("AB2", "later"), ("OWN", "stored")]


def test_complete_polls_are_scanned_once_and_not_deduplicated_again(
    spark, tmp_path, executed
):
    warehouse = Warehouse(spark, str(tmp_path))
    for poll in (1, 2):
        records = [
            make_polled_record(record(f"AB{number}"), 10 * poll + number, poll)
            for number in range(poll)
        ]
        assert (
            ingest.load_micro_batch(
                warehouse, make_input_df(spark, "feed_records", records)
            ).inserted
            == 1
        )
        operators = re.findall(r"^\(\d+\) (\w+)", executed[-1], re.MULTILINE)
        assert (operators.count("Scan"), operators.count("SortAggregate")) == (1, 2)
        assert not [op for op in operators if "Join" in op]
        # Observations are sorted after a shuffle, and those of a hot flight key are partially aggregated before the next.
        operator_order = [op for op in operators if op in ("Exchange", "SortAggregate")]
        assert operator_order[:4] == [
            "Exchange",
            "SortAggregate",
            "Exchange",
            "SortAggregate",
        ]


@pytest.mark.parametrize("is_split", [False, True])
def test_micro_batch_load_handles_nulls_duplicates_and_empty_batches(
    spark, tmp_path, is_split
):
    warehouse = Warehouse(spark, str(tmp_path))
    # These malformed records are synthetic.
    initial_records = [
        make_polled_record(record("AB1", origin="CCC"), 1),
        make_polled_record(record(None), 2),
    ]
    remaining_records = [
        make_polled_record(record("AB1"), 3),
        make_polled_record(record("AB2", status=None), 4),
        make_polled_record(record("AB2", status="active"), 5),
        make_polled_record(record("AB3", scheduled=None), 6),
        make_polled_record(record("AB4"), 7) | {"poll_id": None},
        make_polled_record(record("AB5"), 8) | {"polled_at": None},
    ]
    for batch in (
        ([], initial_records, remaining_records * 2)
        if is_split
        else (initial_records + remaining_records * 2, [])
    ):
        ingest.load_micro_batch(warehouse, make_input_df(spark, "feed_records", batch))
    stored_rows = to_sorted_tuples(
        warehouse.read_flights().select("flight_iata", "flight_status")
    )
    assert stored_rows == [("AB2", None), ("AB5", "scheduled")]


def test_failed_micro_batch_is_retried_and_reported(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing = LandingDirectory(spark, tmp_path, "feed_records")
    landing.land(
        make_arrow_table(
            "feed_records",
            [
                make_polled_record(record(), 1),
                make_polled_record(record(), 2),
                make_polled_record(record(), 3, poll=2),
            ],
        )
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ingest, "with_new_ids", lambda *_: 1 / 0)
        ingest.ingest_records(
            landing.stream(), warehouse, every=None
        ).awaitTermination()
    assert warehouse.read_flights().isEmpty()

    reports = {}
    ingest.ingest_records(
        landing.stream(), warehouse, every=None, on_cycle=reports.__setitem__
    ).awaitTermination()
    assert reports == {0: LoadReport(extracted=2, inserted=1, skipped=1)}


def test_snapshots_on_sample_data(spark, sample_dir):
    expected = compute_reference_snapshots(sample_dir, LAST_HOUR_TICKS)
    assert_same_rows(plans.stream_snapshots(spark, sample_dir), expected)


def test_snapshots_across_batches_and_restart(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    schedule = snapshots.Schedule(DEFAULT_AS_OF - HOUR, DEFAULT_AS_OF)
    landing = LandingDirectory(spark, tmp_path, "flights")
    run_batches_with_restart(
        landing,
        awkward_dir,
        warehouse.path,
        lambda stream_df: snapshots.snapshot_flight_stream(
            stream_df, warehouse, schedule
        ),
    )
    assert_same_rows(
        warehouse.kpi_metrics.read().drop("id"),
        compute_reference_snapshots(awkward_dir, LAST_HOUR_TICKS),
    )


def test_snapshot_row_counts_are_logged_from_single_query(
    spark, tmp_path, executed, caplog
):
    warehouse = Warehouse(spark, str(tmp_path)).create()
    empty_tick = DEFAULT_AS_OF - 15 * MINUTE
    warehouse.flights.append(
        make_input_df(
            spark,
            "flights",
            [flight("AB1", arr_iata=None, ingestion_time=DEFAULT_AS_OF)],
        )
    )
    with caplog.at_level(logging.INFO, "offblock"):
        snapshots.write_due_snapshots(
            warehouse, snapshots.Schedule(empty_tick), DEFAULT_AS_OF
        )
    assert caplog.messages == [
        "SnapshotReport(inserted=15, unnamed=3)",
        f"snapshot {empty_tick}: 0 rows",
        f"snapshot {DEFAULT_AS_OF}: 15 rows",
    ]
    assert (
        len(
            [
                plan
                for plan in executed
                if "InMemoryTableScan" in plan and "CollectMetrics" not in plan
            ]
        )
        == 1
    )


def get_expected_streaming_snapshots(data_dir):
    all_flights = run_duckdb(
        data_dir,
        "FROM flights UNION ALL BY NAME FROM added",
        added=run_reference_sql(data_dir, "flights_from_stream"),
    )
    flights_by_tick = {
        tick: run_duckdb(
            data_dir,
            f"FROM loaded WHERE ingestion_time <= '{tick}'",
            loaded=all_flights,
        )
        for tick in LAST_HOUR_TICKS
    }
    return pa.concat_tables(
        compute_reference_snapshots(data_dir, [tick], rows)
        for tick, rows in flights_by_tick.items()
    )


def test_continuous_warehouse_on_sample_data(spark, sample_dir):
    assert_same_rows(
        plans.continuous_warehouse(spark, sample_dir),
        get_expected_streaming_snapshots(sample_dir),
    )


def test_continuous_warehouse_across_batches_and_restart(spark, awkward_dir, tmp_path):
    warehouse = create_scratch_warehouse(spark, awkward_dir)
    schedule = snapshots.Schedule(DEFAULT_AS_OF - HOUR, DEFAULT_AS_OF)
    landing = LandingDirectory(spark, tmp_path, "feed_records")
    output_dir = warehouse.path.removeprefix("file:")
    run_batches_with_restart(
        landing,
        awkward_dir,
        output_dir,
        lambda stream_df: snapshots.run_warehouse(stream_df, warehouse, schedule),
    )
    assert_same_rows(
        warehouse.kpi_metrics.read().drop("id"),
        get_expected_streaming_snapshots(awkward_dir),
    )


def test_schedule_runs_until_interrupted_and_preserves_earlier_snapshots(
    spark, tmp_path
):
    warehouse, schedule = Warehouse(spark, str(tmp_path)).create(), SnapshotSchedule(
        DEFAULT_AS_OF, DEFAULT_AS_OF + 30 * MINUTE
    )
    warehouse.flights.append(make_input_df(spark, "flights", [flight("AA1")]))
    now, earlier_rows, metrics_table = (
        DEFAULT_AS_OF - MINUTE,
        set(),
        warehouse.kpi_metrics,
    )

    def fake_wait(seconds):
        nonlocal now
        now += seconds / 60 * MINUTE
        if now > schedule.end:
            raise InterruptedError
        if now == schedule.end:
            earlier_rows.update(to_sorted_tuples(metrics_table.read()))
            warehouse.flights.append(
                make_input_df(
                    spark, "flights", [flight("BB1", ingestion_time=now - MINUTE)]
                )
            )

    with pytest.raises(InterruptedError):
        snapshots.keep_snapshots(
            warehouse,
            snapshots.Schedule(DEFAULT_AS_OF, clock=lambda: now, wait=fake_wait),
        )
    airlines = to_sorted_tuples(
        metrics_table.read().select("calculated_at", "airline_iata").distinct()
    )
    assert airlines == [
        *[(tick, "AA") for tick in schedule.times],
        (schedule.end, "BB"),
    ]
    assert set() < earlier_rows < set(to_sorted_tuples(metrics_table.read()))
