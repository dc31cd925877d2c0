"""End-to-end CLI tests, from warehouse initialization to export."""

from pathlib import Path

import pytest

from offblock.cli import build_parser, main
from offblock.config import POLL_INTERVAL, utc_now
from offblock.jobs.warehouse import Warehouse
from offblock.plans.common import DEFAULT_AS_OF
from tests.building import (
    flight,
    metric,
    make_polled_record,
    record,
    make_response,
    write_feed,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a directory with input tables for hub XYZ and a warehouse initialized from them."""
    folder = write_tables(
        tmp_path_factory.mktemp("cli"),
        flights=[flight(f"AB{number}", dep_iata="XYZ") for number in range(5)],
        kpi_metrics=[metric(1)],
        feed_pages=[
            make_response([record("CD1", origin="XYZ")]),
            make_response([], direction=1),
        ],
        feed_records=[make_polled_record(record("EF1", origin="XYZ"), 1)],
    )
    main(
        f"init --warehouse {folder}/w --flights {folder}/flights.parquet --kpi-metrics {folder}/kpi*".split()
    )
    return folder


@pytest.fixture
def run(folder, capsys):
    def run_command(*args):
        main(
            [
                *args,
                "--warehouse",
                f"{folder}/w",
                "--hub",
                "XYZ",
                "--as-of",
                "2024-01-31T11:30+05:30",
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_etl_prints_load_and_snapshot_reports(run, folder):
    output = run("etl", "--pages", f"{folder}/feed_pages.parquet")
    assert (
        "LoadReport(extracted=1, inserted=1, skipped=0, failed_polls=0, truncated_polls=0)"
        in output
    )
    assert "SnapshotReport(inserted=24, unnamed=0)" in output


def test_ingested_flights_can_be_queried_with_parameters(run, folder):
    main(
        f"ingest --once --warehouse {folder}/w --records {folder}/feed_records* --hub XYZ".split()
    )
    output = run(
        "sql",
        "SELECT flight_iata FROM flight_kpi_base WHERE airline_iata = :code",
        "--param",
        "code=EF",
    )
    assert "EF1" in output
    assert "AB1" not in output


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        (["kpis"], str(DEFAULT_AS_OF)),
        (["dashboard", "overview"], "green"),
        (["dashboard", "rankings"], "OTA %"),
        (["dashboard", "routes"], "XYZ-AAA"),
        (["dashboard", "congestion"], "12:00–12:59 (0.0 min avg)"),
        (["dashboard", "search", "--text", "b3"], "AB3"),
    ],
)
def test_tables_are_printed(run, arguments, shown):
    assert shown in run(*arguments)


@pytest.mark.parametrize(
    "command",
    [
        "rollup --hub XYZ",
        "shrink-history",
        "backfill --hub XYZ --start 2024-01-31 --end 2024-02-01",
    ],
)
def test_derived_tables_are_written(folder, tmp_path, capsys, command):
    main(f"{command} --warehouse {folder}/w --output {tmp_path}".split())
    assert int(capsys.readouterr().out.removesuffix(" rows written\n")) > 0


def test_export(run, tmp_path):
    run("export", "--window", "7d", "--output", f"{tmp_path}/board.csv")
    assert (
        Path(tmp_path, "board.csv")
        .read_text()
        .splitlines()[1]
        .startswith("1,AB,5,100.0")
    )
    assert [
        path.name for path in tmp_path.iterdir() if not path.name.startswith(".")
    ] == ["board.csv"]


def test_predefined_query_result_can_be_saved(spark, folder, tmp_path):
    main(
        [
            "query",
            "flight_counts",
            "--data",
            folder,
            "--hub",
            "XYZ",
            "--save",
            f"{tmp_path}/counts",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/counts").collect() == [("AB", 5)]


def test_input_with_wrong_schema_is_rejected(run, folder):
    with pytest.raises(SystemExit, match="no feed_pages table: it lacks response_id"):
        run("etl", "--pages", f"{folder}/flights.parquet")


def test_feed_to_flights_to_snapshots_end_to_end(spark, tmp_path):
    warehouse_arg = f"--warehouse {tmp_path}/w"
    compacted_warehouse = Warehouse(spark, f"{tmp_path}/copy")
    main(f"etl {warehouse_arg} --url {write_feed(tmp_path, ['AB1'])}".split())
    main(
        f"poll --once {warehouse_arg} --url {write_feed(tmp_path, [f'CD{number}' for number in range(700)])}".split()
    )
    snapshot_time = utc_now()
    main(
        f"keep-snapshots {warehouse_arg} --start {snapshot_time.isoformat()} --end {snapshot_time.isoformat()}".split()
    )
    main(f"compact {warehouse_arg} --output {compacted_warehouse.path}".split())
    snapshots = (
        compacted_warehouse.kpi_metrics.read()
        .select("calculated_at", "airline_iata")
        .distinct()
        .collect()
    )
    assert sorted(
        (calculated_at == snapshot_time, airline)
        for calculated_at, airline in snapshots
    ) == [(False, "AB"), (True, "AB"), (True, "CD")]
    assert compacted_warehouse.read_flights().count() == 701


def test_polling_defaults():
    args = build_parser().parse_args(
        ["poll", "--warehouse", "w", "--url", "https://feed.example/flights"]
    )
    assert (args.every, args.max_pages, args.max_attempts) == (POLL_INTERVAL, None, 5)
