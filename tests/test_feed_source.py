"""Tests for the feed reader. Local files named after each request stub the remote feed; the API key is fake."""

import json
import time
import urllib.error
from dataclasses import replace
from datetime import timedelta

import pytest

from offblock.config import PaginationConfig, utc_now
from offblock.jobs.etl import run_live_etl
from offblock.jobs.load import LoadReport
from offblock.jobs.warehouse import Warehouse
from offblock.plans import feed as plans
from offblock.plans.common import DEFAULT_AS_OF
from offblock.sources.feed import (
    FeedResponse,
    FeedClient,
    LiveFeed,
    PollingConfig,
    RecordedFeed,
    http_get,
    paginate,
    read_feed,
)
from offblock.sources.inputs import stream_input
from offblock.streaming.ingest import ingest_polls
from tests.building import (
    make_input_df,
    record,
    make_response,
    write_feed,
    write_tables,
)
from tests.comparing import to_sorted_tuples

NO_WAIT_POLLING = PollingConfig(backoff_seconds=0, page_pause_seconds=0)


def page(*codes):
    return FeedResponse(200, json.dumps({"data": [record(code) for code in codes]}))


def collect_requests_and_waits(
    responses_by_offset, lane=0, lanes=1, **paging_overrides
):
    waits = []
    client = FeedClient(
        lambda request: responses_by_offset[request.page_offset][request.attempt - 1],
        waits.append,
    )
    results = paginate(
        client,
        PollingConfig(
            paging=PaginationConfig(
                **{"page_size": 2, "directions": (0,)} | paging_overrides
            )
        ),
        lane,
        lanes,
    )
    return [request[1:] for request, _ in results], [
        seconds for seconds in waits if seconds
    ]


def test_retries_back_off_and_partial_page_ends_pagination():
    failures = [
        FeedResponse(429),
        FeedResponse(200, '{"data": [NaN]}'),
        FeedResponse(200, '{"error": {"code": "busy"}}'),
    ]
    requests, waits = collect_requests_and_waits(
        {0: [*failures, page("A", "B")], 2: [page("C")], 4: [page("never asked")]}
    )
    assert requests == [(0, 1), (0, 2), (0, 3), (0, 4), (2, 1)]
    assert waits == [2, 4, 6, 1]


def test_poll_aborts_after_five_attempts():
    requests, waits = collect_requests_and_waits(
        {0: [FeedResponse(503)] * 5 + [page("too late")]}, directions=(0, 1)
    )
    assert requests == [(0, attempt) for attempt in range(1, 6)]
    assert waits == [2, 4, 6, 8]


def test_page_limit_is_unset_by_default_and_applies_across_lanes():
    pages = {offset: [page("A", "B")] for offset in range(0, 40, 2)} | {40: [page()]}
    assert len(collect_requests_and_waits(pages)[0]) == 21
    assert collect_requests_and_waits(pages, lane=1, lanes=3, max_pages=5)[0] == [
        (2, 1),
        (8, 1),
    ]


@pytest.mark.parametrize(
    ("fault", "answer"),
    [
        (urllib.error.HTTPError("", 429, "", None, None), FeedResponse(429)),
        (TimeoutError(), FeedResponse()),
    ],
)
def test_network_errors_are_returned_as_responses(monkeypatch, fault, answer):
    def failing_urlopen(*_, **__):
        raise fault

    monkeypatch.setattr("urllib.request.urlopen", failing_urlopen)
    assert http_get("https://feed.example/flights", 1) == answer


def test_live_feed_requests_each_hub_date_and_direction(spark, tmp_path):
    write_feed(tmp_path, ["TODAY"], hub="DEL")
    write_feed(tmp_path, ["OUT"], ["IN"], hub="DEL", date="2024-01-30", key="made-up")
    url = write_feed(tmp_path, ["HOME"], ["BACK"], date="2024-01-30", key="made-up")
    polling = replace(
        NO_WAIT_POLLING,
        hubs=("DEL", "XXX"),
        dates=("2024-01-30",),
        paging=PaginationConfig(max_attempts=2, directions=(1,)),
    )
    responses = read_feed(LiveFeed(spark, url, "made-up"), polling).collect()
    assert [
        json.loads(row.body)["data"][0]["flight"]["iata"]
        for row in responses
        if row.body
    ] == ["IN"]
    assert len({row.response_id for row in responses}) == 3
    assert len({row.poll_id for row in responses}) == 2


@pytest.mark.parametrize(
    ("max_pages", "lanes", "stored", "truncated"),
    [(None, 1, 700, 0), (None, 3, 700, 0), (5, 1, 500, 1)],
)
def test_multi_page_poll_is_fully_loaded_or_reported_as_truncated(
    spark, tmp_path, max_pages, lanes, stored, truncated
):
    feed = LiveFeed(
        spark,
        write_feed(tmp_path, [f"AB{number}" for number in range(700)]),
        lanes=lanes,
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    report = run_live_etl(
        warehouse,
        feed,
        DEFAULT_AS_OF,
        replace(NO_WAIT_POLLING, paging=PaginationConfig(max_pages=max_pages)),
    )
    assert report.load == LoadReport(stored, stored, 0, truncated_polls=truncated)
    assert warehouse.read_flights().count() == stored
    assert to_sorted_tuples(
        warehouse.poll_log.read().select("succeeded", "truncated", "inserted")
    ) == [(True, truncated, stored)]


def test_recorded_feed_replays_first_response_per_attempt(spark):
    responses = [
        make_response("<html>", attempt=2),
        make_response([], attempt=2),
        make_response([], attempt=3),
    ]
    responses.append(make_response([], direction=1, attempt=6))
    replayed_df = read_feed(RecordedFeed(make_input_df(spark, "feed_pages", responses)))
    timeouts = [(1, attempt, None) for attempt in range(1, 6)]
    expected = [(0, 1, None), (0, 2, "<html>"), (0, 3, '{"data": []}'), *timeouts]
    assert (
        to_sorted_tuples(replayed_df.select("direction", "attempt", "body")) == expected
    )


def test_large_recorded_poll_is_split_across_lanes(spark):
    responses = [
        make_response([record()] * (offset < 9), offset=offset) for offset in range(10)
    ]
    responses.append(make_response([], direction=1))
    feed = RecordedFeed(
        make_input_df(spark, "feed_pages", responses), page_size=1, responses_per_lane=4
    )
    polling = PollingConfig(paging=PaginationConfig(page_size=1))
    assert feed.lanes_of(polling).select("lane").distinct().count() == 3
    assert to_sorted_tuples(
        read_feed(feed, polling).dropna().drop("response_id")
    ) == to_sorted_tuples(feed.pages.drop("response_id"))


def test_recorded_feed_filters_by_direction_and_rejects_mismatched_config(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        feed_pages=[
            make_response([record("OUT")]),
            make_response([record("IN")], direction=1),
        ],
    )
    arrivals_df = plans.live_feed_read(
        spark, data_dir, PollingConfig(paging=PaginationConfig(directions=(1,)))
    )
    assert to_sorted_tuples(arrivals_df.select("flight_iata")) == [("IN",)]
    for polling in (
        PollingConfig(hubs=("XXX",)),
        PollingConfig(dates=("1999-01-01",)),
        PollingConfig(paging=PaginationConfig(page_size=5)),
    ):
        with pytest.raises(ValueError, match="was recorded for"):
            plans.live_feed_read(spark, data_dir, polling)


def test_recorded_feed_supports_streaming(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        feed_pages=[
            make_response([record("OUT")]),
            make_response([record("IN")], direction=1),
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    ingest_polls(
        RecordedFeed(stream_input(spark, data_dir, "feed_pages")), warehouse, every=None
    ).awaitTermination()
    assert to_sorted_tuples(warehouse.read_flights().select("flight_iata")) == [
        ("IN",),
        ("OUT",),
    ]


def test_polling_loads_each_flight_once(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    reports = {}
    started_at = utc_now()
    feed = LiveFeed(
        spark, write_feed(tmp_path, ["A1", "A2", "A3"], ["A1"]), streaming=True
    )
    query = ingest_polls(
        feed, warehouse, NO_WAIT_POLLING, timedelta(seconds=1), reports.__setitem__
    )
    deadline = time.monotonic() + 180
    try:
        while len(reports) < 2 and time.monotonic() < deadline:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert (reports[0], reports[1]) == (LoadReport(3, 3, 0), LoadReport(3, 0, 3))
    stored_flights = to_sorted_tuples(
        warehouse.read_flights().select("flight_iata", "ingestion_time")
    )
    assert [
        code
        for code, ingestion_time in stored_flights
        if started_at <= ingestion_time <= utc_now()
    ] == ["A1", "A2", "A3"]
