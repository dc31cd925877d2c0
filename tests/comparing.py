"""Helpers for comparing Spark results with DuckDB reference results."""

import math
from collections.abc import Iterable
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from offblock.plans.common import DEFAULT_AS_OF
from offblock.plans.statements import statement
from offblock.sources.inputs import INPUT_SCHEMAS, input_path


def run_duckdb(data_dir: str, sql: str, **table_overrides: pa.Table) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``, replacing any that are given in ``table_overrides``."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS.keys() - table_overrides.keys():
            conn.read_parquet(input_path(data_dir, name)).create_view(name)
        for name, table in table_overrides.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def run_reference_sql(
    data_dir: str, name: str, **table_overrides: pa.Table
) -> pa.Table:
    """Run the library's named SQL statement in DuckDB."""
    return run_duckdb(data_dir, statement(name), **table_overrides)


def compute_reference_snapshots(
    data_dir: str, snapshot_times: list[datetime], flights: pa.Table | None = None
) -> pa.Table:
    """Compute the expected KPI snapshot at each of ``snapshot_times``.

    Uses all of ``flights`` if provided, otherwise the flights in ``data_dir`` ingested as of each snapshot time.
    """

    def compute_snapshot(as_of: datetime) -> pa.Table:
        input_flights = (
            run_duckdb(data_dir, f"FROM flights WHERE ingestion_time <= '{as_of}'")
            if flights is None
            else flights
        )
        kpi_sql = statement("unified_kpis").replace(str(DEFAULT_AS_OF), str(as_of))
        select_clause = (
            "SELECT * REPLACE (metric_value::DECIMAL(12, 2) AS metric_value)"
        )
        return run_duckdb(
            data_dir,
            f"{select_clause} FROM ({kpi_sql}) WHERE metric_name IS NOT NULL",
            flights=input_flights,
        )

    return pa.concat_tables(map(compute_snapshot, snapshot_times))


def assert_flight_table(
    flights_df: DataFrame, data_dir: str, expected_inserts: pa.Table
) -> None:
    """Assert that the table holds the flights in ``data_dir`` unchanged, plus ``expected_inserts`` with new IDs.

    All IDs must be unique and non-null.
    """
    actual = flights_df.toArrow()
    existing = run_duckdb(data_dir, "FROM flights")
    is_existing = pc.is_in(actual["id"], existing["id"])
    assert_same_rows(actual.filter(is_existing), existing)
    assert_same_rows(actual.filter(pc.invert(is_existing)).drop("id"), expected_inserts)
    assert len(actual["id"].drop_null().unique()) == len(actual)


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert rows to a sorted list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns], strict=True)
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point rounding error."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if not _is_approx_equal(*pair)
    ]
    assert mismatches[:3] == []
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is not None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _is_approx_equal(one: object, other: object) -> bool:
    if isinstance(one, tuple | list) and isinstance(other, tuple | list):
        return len(one) == len(other) and all(map(_is_approx_equal, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-9)
    return one == other
