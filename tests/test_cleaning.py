"""Tests for raw record cleaning and pagination rules. The malformed inputs are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from offblock.config import PaginationConfig
from offblock.functions.text import clean_text
from offblock.functions.times import parse_utc
from offblock.jobs.extract import ExtractReport, extract_feed
from offblock.operators import pages, records
from tests.building import make_input_df, make_polled_record, record, make_response
from tests.comparing import to_sorted_tuples

TEN_AM = datetime(2024, 1, 30, 10)


def evaluate(spark, column_fn, texts):
    df = spark.range(1).select(F.explode(F.lit(list(texts))).alias("text"))
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_timestamps_parse_to_utc_or_null(spark):
    expected = {
        "2024-01-30T10:00:00Z": TEN_AM,
        "2024-01-30T10:00:00+00:00": TEN_AM,
        "2024-01-30T15:30+05:30": TEN_AM,
        "2024-01-30T09:30:00-00:30": TEN_AM,
        "2024-01-31T09:59:00+23:59": TEN_AM,
        "\xa02024-01-30 10:00\n": TEN_AM,
        "2024-01-30T10:00:00.1234569Z": TEN_AM.replace(microsecond=123456),
        "2024-01-30": datetime(2024, 1, 30),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        None,
        "",
        "junk",
        "2024",
        "10:00:00",
        "2024-02-30T10:00:00",
        "2024-01-30T24:00",
        "2024-01-30Z",
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate(spark, parse_utc, expected) == expected


def test_text_is_trimmed_then_truncated(spark):
    expected = {
        "\tab ": "ab",
        " \xa0\n": None,
        "": None,
        None: None,
        "  abc def": "abc ",
        "航空😀éx": "航空😀é",
    }
    assert evaluate(spark, lambda text: clean_text(text, 4), expected) == expected


def test_records_are_valid_or_rejected_with_first_failed_check(spark):
    raw_records = [
        record(origin=" BLR\t"),
        record() | {"airline": None, "arrival": None},
        record(origin="blr", code=None),
        record(code=" ", scheduled="junk"),
        record(scheduled="2024-02-30"),
    ]
    records_df = make_input_df(
        spark,
        "feed_records",
        [
            make_polled_record(raw, record_id)
            for record_id, raw in enumerate(raw_records)
        ]
        * 2,
    )
    assert to_sorted_tuples(
        records.normalize_flights(records_df).select("record_id")
    ) == [(0,), (1,)]
    assert to_sorted_tuples(
        records.rejected_records(records_df).select("record_id", "reason")
    ) == [
        (2, "off_hub"),
        (3, "no_flight_code"),
        (4, "bad_scheduled_departure"),
    ]
    assert to_sorted_tuples(
        records.normalize_flights(records_df, hub="AAA").select("record_id")
    ) == [(0,)]


def test_response_reports_first_failure_reason(spark):
    cases = [
        (make_response([], attempt=6), "too_many_attempts"),
        (make_response([], status=None), "no_response"),
        (make_response([record()], status=429), "http_error"),
        *[
            (make_response(body), "malformed_body")
            for body in (None, "", "[{}]", "null", '{"data": [', "{} {}", "{}] ")
        ],
        (make_response("{'data': []}"), "malformed_body"),
        (make_response('{"data": [{}], "error": {"code": null}}'), "feed_error"),
        *[
            (make_response(body), None)
            for body in ("{}", ' {"error": { }, "data": 5}\n', '{"error": null}')
        ],
    ]
    parsed_df = pages.parse_responses(
        make_input_df(spark, "feed_pages", [response for response, _ in cases])
    )
    assert [row.failure for row in parsed_df.orderBy("response_id").collect()] == [
        failure for _, failure in cases
    ]


@pytest.mark.parametrize(
    "odd", [7, "text", [1], None, {"flight": ""}, {"flight": [{"iata": "XX1"}]}]
)
def test_malformed_element_becomes_empty_record_without_failing_page(spark, odd):
    responses_df = make_input_df(
        spark, "feed_pages", [make_response([record("AB1"), odd, record(1234)])]
    )
    exploded_df = pages.explode_records(pages.parse_responses(responses_df))
    assert to_sorted_tuples(exploded_df.select("position", "flight_iata")) == [
        (0, "AB1"),
        (1, None),
        (2, "1234"),
    ]


@pytest.mark.parametrize(
    ("max_pages", "codes", "report"),
    [
        (
            None,
            ["A1", "A2", "A3", "A4", "A5", "A6"],
            ExtractReport(polls=2, failed_polls=1, extracted=6),
        ),
        (
            1,
            ["A1", "A2", "A6", "B1", "B2"],
            ExtractReport(polls=2, failed_polls=0, extracted=5, truncated_polls=2),
        ),
    ],
)
def test_pagination_continues_after_full_pages_and_skips_failed_polls(
    spark, max_pages, codes, report
):
    def make_page(*flight_codes, **kwargs):
        return make_response([record(code) for code in flight_codes], **kwargs)

    responses = [
        make_page("A1", "A2"),
        make_page("late", "again", offset=2, attempt=3),
        make_page("A3", "A4", offset=2, attempt=2),
        make_page("A5", offset=4),
        make_page("past the end", offset=6),
        make_page("A1", "A6", direction=1),
        make_page(direction=1, offset=2),
        make_page("B1", "B2", poll=2),
        make_page(poll=2, direction=1),
    ]
    extracted_df, actual_report = extract_feed(
        make_input_df(spark, "feed_pages", responses),
        PaginationConfig(page_size=2, max_pages=max_pages),
    )
    assert [
        row.flight_iata for row in extracted_df.orderBy("poll_id", "seq").collect()
    ] == codes
    assert actual_report == report
