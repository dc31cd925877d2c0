"""Builders for small input tables. All airlines, flights and airports other than the hub are fictional."""

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from offblock.config import utc_now
from offblock.operators.base import enrich_flights
from offblock.plans.common import DEFAULT_AS_OF
from offblock.schemas import FLIGHT_KEY
from offblock.sources.inputs import INPUT_SCHEMAS

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
NOON = datetime(2024, 1, 30, 12)

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_ENDPOINT_TYPE = pa.struct({"iata": _TEXT, "scheduled": _TEXT, "actual": _TEXT})
_POLL_FIELDS = {"poll_id": _ID, "polled_at": _TIME, "direction": _INT}

ARROW_SCHEMAS = {
    "flights": {
        "id": _ID,
        "flight_iata": _TEXT,
        "airline_name": _TEXT,
        "dep_iata": _TEXT,
        "arr_iata": _TEXT,
        "scheduled_departure": _TIME,
        "actual_departure": _TIME,
        "scheduled_arrival": _TIME,
        "actual_arrival": _TIME,
        "flight_status": _TEXT,
        "ingestion_time": _TIME,
    },
    "feed_records": {
        "record_id": _ID,
        **_POLL_FIELDS,
        "flight_status": _TEXT,
        "flight": pa.struct({"iata": _TEXT}),
        "airline": pa.struct({"name": _TEXT}),
        "departure": _ENDPOINT_TYPE,
        "arrival": _ENDPOINT_TYPE,
    },
    "feed_pages": {
        "response_id": _ID,
        **_POLL_FIELDS,
        "page_offset": _ID,
        "attempt": _INT,
        "http_status": _INT,
        "body": _TEXT,
    },
    "kpi_metrics": {
        "id": _ID,
        "airline_iata": _TEXT,
        "metric_name": _TEXT,
        "metric_value": pa.decimal128(12, 2),
        "window_type": _TEXT,
        "calculated_at": _TIME,
    },
    "search_requests": {
        "request_id": _ID,
        "window_type": _TEXT,
        "airline_choice": _TEXT,
        "search_text": _TEXT,
    },
    "aircraft_assignments": {
        "assignment_id": _ID,
        "flight_iata": _TEXT,
        "scheduled_departure": _TIME,
        "registration": _TEXT,
        "assigned_at": _TIME,
    },
}


def flight(
    code: str,
    departure_time: datetime = NOON,
    dep_delay: float | None = 0,
    arr_delay: float | None = 0,
    status: str | None = "landed",
    **overrides: object,
) -> dict:
    """Build a row for a two-hour flight departing the hub. A delay of None makes the corresponding actual time null."""
    arrival_time = departure_time + 2 * HOUR
    return {
        "flight_iata": code,
        "airline_name": "Example Air",
        "dep_iata": "BLR",
        "arr_iata": "AAA",
        "scheduled_departure": departure_time,
        "actual_departure": (
            None if dep_delay is None else departure_time + dep_delay * MINUTE
        ),
        "scheduled_arrival": arrival_time,
        "actual_arrival": (
            None if arr_delay is None else arrival_time + arr_delay * MINUTE
        ),
        "flight_status": status,
        "ingestion_time": departure_time,
    } | overrides


def record(
    code: object = "AB1",
    scheduled: str | None = "2024-01-30T12:00:00Z",
    status: str | None = "scheduled",
    origin: str | None = "BLR",
    destination: str | None = "AAA",
    left: str | None = None,
    landed: str | None = None,
) -> dict:
    """Build a raw feed record. ``left`` and ``landed`` are the actual departure and arrival times."""
    return {
        "flight_status": status,
        "flight": {"iata": code},
        "airline": {"name": "Example Air"},
        "departure": {"iata": origin, "scheduled": scheduled, "actual": left},
        "arrival": {"iata": destination, "scheduled": None, "actual": landed},
    }


def make_polled_record(
    raw_record: dict, record_id: int, poll: int = 1, direction: int = 0
) -> dict:
    """Add poll metadata to a raw record. Poll n starts n minutes after noon."""
    return {
        "record_id": record_id,
        "poll_id": poll,
        "polled_at": NOON + poll * MINUTE,
        "direction": direction,
    } | raw_record


def make_response(
    body: list | str | None,
    poll: int = 1,
    direction: int = 0,
    offset: int = 0,
    attempt: int = 1,
    status: int | None = 200,
) -> dict:
    """Build a ``feed_pages`` row. ``body`` is either raw text or a list of records to serialize as JSON."""
    return {
        "poll_id": poll,
        "polled_at": NOON + poll * MINUTE,
        "direction": direction,
        "page_offset": offset,
        "attempt": attempt,
        "http_status": status,
        "body": json.dumps({"data": body}) if isinstance(body, list) else body,
    }


def metric(
    value: float,
    calculated_at: datetime = DEFAULT_AS_OF,
    airline: str = "AB",
    name: str = "on_time_arrival_pct",
    window: str = "30d",
) -> dict:
    """Build a ``kpi_metrics`` row."""
    return {
        "airline_iata": airline,
        "metric_name": name,
        "metric_value": Decimal(f"{value:.2f}"),
        "window_type": window,
        "calculated_at": calculated_at,
    }


def make_assignment(
    flight_row: dict, registration: str | None, assigned_at: datetime = NOON
) -> dict:
    """Build an ``aircraft_assignments`` row for the given flight."""
    return {name: flight_row[name] for name in FLIGHT_KEY} | {
        "registration": registration,
        "assigned_at": assigned_at,
    }


def write_feed(
    feed_dir: Path,
    outbound: Sequence[str],
    inbound: Sequence[str] = (),
    hub: str = "BLR",
    date: str = "",
    key: str = "",
) -> str:
    """Write a mock feed of the given flights, dated today, and return its URL. Each page file is named after its request."""
    today = utc_now().date().isoformat()
    for airport_param, codes in {"dep_iata": outbound, "arr_iata": inbound}.items():
        for offset in range(0, len(codes) + 1, 100):
            query_params = {
                "access_key": key,
                airport_param: hub,
                "flight_date": date,
                "limit": "100",
                "offset": str(offset),
            }
            page_codes = codes[offset : offset + 100]
            records = [
                record(code, today, "active", origin=hub, left=today)
                for code in page_codes
            ]
            query_string = "&".join(
                f"{name}={value}" for name, value in query_params.items() if value
            )
            (feed_dir / f"feed?{query_string}").write_text(
                json.dumps({"data": records})
            )
    return f"file://{feed_dir}/feed"


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing IDs default to the 1-based row number."""
    schema = pa.schema(ARROW_SCHEMAS[name])
    return pa.Table.from_pylist(
        [{schema.names[0]: row_number} | row for row_number, row in enumerate(rows, 1)],
        schema,
    )


def make_input_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def make_base_df(spark: SparkSession, flights: Sequence[dict]) -> DataFrame:
    return enrich_flights(make_input_df(spark, "flights", flights))


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables that aren't provided are written empty."""
    for name in ARROW_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
