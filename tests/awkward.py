"""Generators for small random tables that cover edge cases: hot keys, ties, boundary values, nulls and duplicates.

All data, including the malformed text, is synthetic.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from offblock.plans.common import DEFAULT_AS_OF
from tests.building import (
    DAY,
    HOUR,
    MINUTE,
    make_assignment,
    flight,
    metric,
    make_response,
    write_tables,
)

SECOND = timedelta(seconds=1)
MICROSECOND = timedelta(microseconds=1)

AIRLINES = ["AB"] * 6 + ["6E", "6E", "ABC", "ab", "12", "A ", 'Q"', "Q,", "ÉX", "😀Z"]
NAMES = [
    None,
    "Example Air",
    'Aéro "Blue", Ltd.',
    "航空 100%",
    "under_score",
    "back\\slash",
    "ÉRA",
]
AIRPORTS = ["BLR"] * 7 + ["AAA", "AAA", "AAA", "BBB", "BBB", "CCC", "blr", None]
STATUSES = ["landed"] * 8 + [
    "active",
    "active",
    "scheduled",
    "cancelled",
    "diverted",
    "Landed",
    "Arrived",
    None,
]
DELAYS = [
    -20 * MINUTE,
    0 * MINUTE,
    3 * SECOND,
    15 * MINUTE,
    15 * MINUTE + MICROSECOND,
    30 * MINUTE,
    45 * MINUTE,
]
PADDING = ["", "", "", "", "", "", " ", "\t\n", "\xa0", " "]
INVALID_TIMESTAMPS = [
    "",
    " ",
    "pending",
    "2024",
    "10:00:00",
    "2024-1-5",
    "2024-02-30T10:00:00",
    "2024-01-30T24:00:00Z",
    "2024-01-30T10:00:60Z",
    "2024-01-30T10",
    "2024-01-30Z",
    "2024-01-30+05:30",
    "2024-01-30T10:00+0530",
    "2024-01-30T10:00:00+24:00",
    "2024-01-30t10:00:00z",
    "0000-01-01",
    "٢٠٢٤-01-30",
]
INVALID_BODIES = [
    None,
    "",
    "<html>",
    "null",
    "[]",
    '{"data": [{}',
    '{"data": []} more',
    '{"error": "busy", "data": [{}]}',
]
MALFORMED_RECORDS = [
    {},
    None,
    7,
    [],
    {"flight": {"iata": 12}},
    {"flight": "AB1", "a.b": 1, "a": {"b": 2, "c": {"d": [1.5]}}},
]
PLAIN_SEARCHES = [None, "", " ab1\t", "éra", "-", "r-a", "航", "😀", "o a"]
PATTERN_SEARCHES = ["%", "_", "_z", "a_1", "b%2", "\\%", "\\_", "\\\\", "a\\b", "100\\"]
AIRLINE_CHOICES = [None, "", "All Airlines", "AB", "ab"]

# Falls in the spring-forward DST gap, so this local time doesn't exist in the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    flights = _generate_flights(rng, 1500)
    feed_flights = [*flights[:40], *_generate_flights(rng, 60)]
    requests = [
        {
            "window_type": window,
            "airline_choice": rng.choice(AIRLINE_CHOICES),
            "search_text": text,
        }
        for text in PLAIN_SEARCHES + PATTERN_SEARCHES
        for window in ("24h", "30d", rng.choice(["7d", "1y"]))
    ]
    return write_tables(
        data_dir,
        flights=flights,
        feed_records=_generate_feed_records(rng, feed_flights),
        feed_pages=_generate_feed_pages(rng, feed_flights),
        kpi_metrics=_generate_kpi_metrics(rng),
        search_requests=requests,
        aircraft_assignments=_generate_assignments(rng, flights),
    )


def _generate_flights(rng: Random, count: int) -> list[dict]:
    """Generate skewed flights, about a third of which share one flight code within roughly a day.

    Many are codeshares or fall exactly on a window's start boundary.
    """
    rows_by_key: dict[tuple, dict] = {}
    for hop in range(6):
        origin = f"S{hop}" if hop else "BLR"
        rows_by_key[hop,] = flight(
            f"ZZ{hop}",
            DEFAULT_AS_OF - (9 - hop) * DAY,
            dep_iata=origin,
            arr_iata=f"S{hop + 1}",
        )
    while len(rows_by_key) < count:
        is_hot_key = rng.random() < 0.45
        base_time = rng.choice(
            [
                DEFAULT_AS_OF,
                DEFAULT_AS_OF - DAY,
                DEFAULT_AS_OF - 7 * DAY,
                DEFAULT_AS_OF - 30 * DAY,
                DST_GAP_TIME,
            ]
        )
        departure_time = (
            base_time
            + rng.choice([0, 0, -24, rng.randint(-200, 100), rng.randint(-2000, 0)])
            * 5
            * MINUTE
        )
        if is_hot_key:
            departure_time = (
                DEFAULT_AS_OF
                - rng.randrange(1500) * MINUTE
                + rng.choice([0, 0, 1]) * MICROSECOND
            )
        row = _flight(rng, departure_time)
        flight_number = rng.randrange(12)
        codes = (
            ["AB1"]
            if is_hot_key
            else [
                f"{rng.choice(AIRLINES)}{flight_number + i}"
                for i in range(rng.randint(1, 3))
            ]
        )
        rows_by_key |= {
            (code, departure_time): row
            | {"flight_iata": code, "airline_name": rng.choice(NAMES)}
            for code in codes
        }
    rows = list(rows_by_key.values())
    rng.shuffle(rows)
    return rows


def _flight(rng: Random, departure_time: datetime) -> dict:
    def maybe_null(value: datetime) -> datetime | None:
        return value if rng.random() < 0.85 else None

    def generate_delay() -> timedelta:
        return rng.choice([*DELAYS, rng.randint(-900, 9000) * SECOND])

    arrival_time = departure_time + rng.choice(
        [-HOUR, HOUR, HOUR, 2 * HOUR, 2 * HOUR, 135 * MINUTE, DAY]
    )
    return {
        "dep_iata": rng.choice(AIRPORTS),
        "arr_iata": rng.choice(AIRPORTS),
        "scheduled_departure": departure_time,
        "actual_departure": maybe_null(departure_time + generate_delay()),
        "scheduled_arrival": maybe_null(arrival_time),
        "actual_arrival": maybe_null(arrival_time + generate_delay()),
        "flight_status": rng.choice(STATUSES),
        "ingestion_time": DEFAULT_AS_OF
        - rng.choice([DAY, 15 * MINUTE, 7 * MINUTE]) * rng.randint(-1, 8),
    }


def _generate_raw_record(rng: Random, flights: list[dict]) -> dict:
    row = flights[-1] if rng.random() < 0.33 else rng.choice(flights)

    def fuzz_text(value: str | None) -> str | None:
        if value is None or rng.random() < 0.04:
            return rng.choice([None, "", "\xa0 ", "long " * 30])
        return (
            rng.choice(PADDING) + value + rng.choice(PADDING)
            if rng.random() < 0.3
            else value
        )

    def fuzz_timestamp(value: datetime | None) -> str | None:
        if value is None or rng.random() < 0.06:
            return rng.choice([None, *INVALID_TIMESTAMPS])
        format_variants = [
            *[f"{value.isoformat()}+00:00"] * 8,
            f"{value:%Y-%m-%dT%H:%M:%S.%f}999Z",
            f"{value:%Y-%m-%d %H:%M:%S}",
            f"{value + 330 * MINUTE:%Y-%m-%dT%H:%M}+05:30",
            f"{(value - 30 * MINUTE).isoformat()}-00:30",
            f"{value:%Y-%m-%d}",
        ]
        return fuzz_text(rng.choice(format_variants))

    def generate_endpoint(airport_column: str, leg: str) -> dict:
        actual_time = (
            row[f"actual_{leg}"]
            and row[f"actual_{leg}"] + rng.choice([0, 0, 0, 1]) * MINUTE
        )
        airport_code = (
            row[airport_column] if rng.random() < 0.7 else rng.choice(AIRPORTS)
        )
        return {
            "iata": fuzz_text(airport_code),
            "scheduled": fuzz_timestamp(row[f"scheduled_{leg}"]),
            "actual": fuzz_timestamp(actual_time),
        }

    raw_record = {
        "flight_status": fuzz_text(
            rng.choice(["landed", "landed", "active", "active", "scheduled", None])
        ),
        "flight": {"iata": fuzz_text(row["flight_iata"])},
        "airline": {"name": fuzz_text(row["airline_name"])},
        "departure": generate_endpoint("dep_iata", "departure"),
        "arrival": generate_endpoint("arr_iata", "arrival"),
    }
    return {
        key: value if rng.random() < 0.98 else None for key, value in raw_record.items()
    }


def _generate_feed_records(rng: Random, flights: list[dict]) -> list[dict]:
    poll_times = {
        poll_id: DEFAULT_AS_OF - rng.randrange(12) * 4 * HOUR for poll_id in range(30)
    }
    rows = []
    for record_id in rng.sample(range(400_000), 1500):
        poll_id = rng.choice([0, rng.randrange(30), rng.randrange(30)])
        poll_metadata = {
            "record_id": record_id,
            "poll_id": poll_id,
            "polled_at": poll_times[poll_id],
            "direction": rng.randrange(2),
        }
        rows.append(poll_metadata | _generate_raw_record(rng, flights))
    return _add_duplicates(rng, rows)


def _generate_feed_pages(rng: Random, flights: list[dict]) -> list[dict]:
    def generate_record() -> object:
        return (
            rng.choice(MALFORMED_RECORDS)
            if rng.random() < 0.05
            else _generate_raw_record(rng, flights)
        )

    def generate_body(page_size: int) -> str:
        records = [generate_record() for _ in range(page_size)]
        payload = {
            "data": records or rng.choice([[], None, {"a": 1}]),
            "error": rng.choice([None, {}, ""]),
        }
        return json.dumps(
            payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )

    rows = []
    for poll_id in range(16):
        for direction in (0, 1):
            page_sizes = [
                *rng.choice([[], [], [100], [101, 100]]),
                rng.choice([0, 3, 20]),
                2,
            ]
            for page_index, page_size in enumerate(page_sizes):
                page_kwargs = {
                    "poll": poll_id // 2,
                    "direction": direction,
                    "offset": 100 * page_index,
                }
                attempts = [
                    make_response(rng.choice(INVALID_BODIES), **page_kwargs),
                    make_response(generate_body(1), status=500, **page_kwargs),
                ]
                attempts = rng.sample(attempts, rng.randrange(3))
                for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 2, 2, 2])):
                    attempts.append(
                        make_response(
                            generate_body(page_size),
                            attempt=rng.choice([2, 2, 2, 3, 3, 5, 5, 6]),
                            **page_kwargs,
                        )
                    )
                rows += [attempt | {"poll_id": poll_id} for attempt in attempts]
    rows.append(make_response(generate_body(1), poll=99, offset=50, status=None))
    rng.shuffle(rows)
    return _add_duplicates(
        rng,
        [row | {"response_id": response_id} for response_id, row in enumerate(rows)],
    )


def _generate_kpi_metrics(rng: Random) -> list[dict]:
    snapshot_times = [
        DEFAULT_AS_OF
        - rng.randrange(40) * rng.choice([HOUR, 15 * MINUTE, MINUTE, SECOND])
        for _ in range(90)
    ]
    metric_names = [
        "on_time_arrival_pct",
        "on_time_arrival_pct",
        "airline_rank",
        "on_time_departure_pct|hour:7",
    ]
    return [
        metric(
            rng.choice([69.99, 70, 85, 85, 85, 85.01]),
            rng.choice(
                [*snapshot_times, DEFAULT_AS_OF, DEFAULT_AS_OF - 35 * DAY, DST_GAP_TIME]
            ),
            rng.choice(["AB", "AB", "AB", "6E", "ab"]),
            rng.choice(metric_names),
            rng.choice(["30d", "30d", "24h"]),
        )
        for _ in range(1200)
    ]


def _generate_assignments(rng: Random, flights: list[dict]) -> list[dict]:
    registrations = ["Q0-A", "Q0-A", " q0-a ", "Q0-B", "Q0-C", "\tQ0-C", " ", None]
    sampled_flights = rng.choices(flights, k=3000)
    assignments = [
        make_assignment(
            row, rng.choice(registrations), DEFAULT_AS_OF - rng.randrange(3) * HOUR
        )
        for row in sampled_flights
    ]
    return _add_duplicates(
        rng,
        [
            assignment | {"assignment_id": assignment_id}
            for assignment_id, assignment in enumerate(assignments)
        ],
    )


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = [*rows, *rng.sample(rows, len(rows) // 10), *[rows[0]] * 20]
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates
