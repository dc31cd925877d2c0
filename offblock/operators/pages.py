"""Extract raw flight records from landed HTTP responses.

A poll paginates through two lists, departures (direction 0) and arrivals (1), and retries failed pages.
The feed table stores every attempt, so these operators determine which responses each poll actually used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.config import PaginationConfig
from offblock.operators.records import dedupe_observations, flatten_records
from offblock.operators.skew import skew_safe_join, running_total
from offblock.schemas import FEED_COLUMNS, FEED_FIELD_PATHS, RAW_RECORD_SCHEMA

DIRECTIONS = (0, 1)
PAGE_KEY = ["poll_id", "direction", "page_offset"]
PAGE_RECORD_ORDER = ["direction", "page_offset", "position"]

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON values of ``error`` that are treated as no error.
_EMPTY_ERROR_VALUES = ("null", '""', "{}", "[]")

# Matches a known field whose value is a number with a fraction or exponent, which Spark would reformat as a double.
_LEAF_NAMES_PATTERN = "|".join(
    sorted({path.rpartition(".")[2] for path in FEED_FIELD_PATHS.values()})
)
_FRACTIONAL_LEAF_PATTERN = rf'("(?:{_LEAF_NAMES_PATTERN})"\s*:\s*)(-?(?:0|[1-9]\d*)(?=[.eE])(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}}])'

# Matches the start of a JSON string that begins with a literal or escaped opening brace.
_OBJECT_IN_STRING_PATTERN = r'"(?:\{|\\u007[bB])'


def validate_responses(
    pages: DataFrame, pagination: PaginationConfig = PaginationConfig()
) -> DataFrame:
    """Add ``failure`` (null if valid) and, for valid responses, ``size`` and ``records`` as JSON strings.

    Elements that are not JSON objects become null records.
    """
    validated = _parse_envelopes(pages, F.col("body"), pagination, "string")
    return validated.withColumns(
        {
            "size": F.array_size("records"),
            "records": _keep_json_objects(F.col("records")),
        }
    )


def parse_responses(
    pages: DataFrame, pagination: PaginationConfig = PaginationConfig()
) -> DataFrame:
    """Like ``validate_responses``, but parse ``records`` with the feed schema. Numbers keep their original formatting."""
    body = F.regexp_replace("body", _FRACTIONAL_LEAF_PATTERN, '$1"$2"')
    # A single non-object element nulls the whole typed array. Fall back to per-element parsing only for those pages.
    fallback_records = F.transform(
        _keep_json_objects(_parse_data_array(body)),
        lambda text: F.from_json(text, RAW_RECORD_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    return (
        _parse_envelopes(pages, body, pagination, f"struct<{RAW_RECORD_SCHEMA}>")
        .withColumn(
            "records",
            F.coalesce("records", F.when(is_valid_response(), fallback_records)),
        )
        .withColumn("size", F.array_size("records"))
    )


def is_valid_response() -> Column:
    """Return whether a validated or parsed response has no failure."""
    return F.col("failure").isNull()


def explode_records(responses: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per record, with its ``position`` and its leaf fields as raw strings."""
    page_columns = ["response_id", "polled_at", *PAGE_KEY]
    records = responses.select(
        *page_columns, F.posexplode("records").alias("position", "record")
    )
    return flatten_records(records.select(*page_columns, "position", "record.*"))


def build_expected_pages(
    responses: DataFrame, pagination: PaginationConfig = PaginationConfig()
) -> DataFrame:
    """Return every page a poll may have needed, with its first successful attempt, if any, as ``taken``.

    This includes the first page of each list and the page after every successful response.
    """
    direction = F.col("direction")
    offset = F.col("page_offset")
    is_valid_page = (
        is_valid_response()
        & direction.isin(*pagination.directions)
        & (offset >= 0)
        & (offset % pagination.page_size == 0)
    )
    attempt = F.struct("attempt", "response_id", F.zeroifnull("size").alias("size"))

    def page_struct(
        direction: Column, offset: Column, response: Column | None = None
    ) -> Column:
        return F.struct(
            direction.alias("direction"),
            offset.alias("page_offset"),
            F.lit(response).alias("answer"),
        )

    candidate_pages = [
        F.when(is_valid_page, page_struct(direction, offset, attempt)),
        F.when(is_valid_page, page_struct(direction, offset + pagination.page_size)),
        *[
            page_struct(F.lit(direction_id), F.lit(0))
            for direction_id in pagination.directions
        ],
    ]
    return (
        responses.select("poll_id", F.inline(F.array(*candidate_pages)))
        .dropna(subset="direction")
        .groupBy(*PAGE_KEY)
        .agg(F.min("answer").alias("taken"))
    )


def find_poll_stop_offsets(
    expected_pages: DataFrame, pagination: PaginationConfig = PaginationConfig()
) -> DataFrame:
    """Return each poll's stop offsets, its first missing page, and whether the page limit truncated it.

    Pagination stops at the lowest offset whose page is missing, partial, or the last one allowed. This is
    computed with an aggregation instead of iterating over the pages.
    """
    is_missing = F.col("taken").isNull()
    is_full = F.coalesce(F.col("taken.size") >= pagination.page_size, F.lit(False))
    is_stop = ~is_full
    if pagination.max_pages is not None:
        is_stop |= (
            F.col("page_offset") >= (pagination.max_pages - 1) * pagination.page_size
        )
    page_status = F.struct(
        "page_offset", "direction", is_missing.alias("missing"), is_full.alias("full")
    )
    stop_pages = [
        F.min(F.when(is_stop & (F.col("direction") == direction), page_status))
        for direction in DIRECTIONS
    ]
    failed_page = F.coalesce(*[F.when(page["missing"], page) for page in stop_pages])
    return expected_pages.groupBy("poll_id").agg(
        F.array(*[page["page_offset"] for page in stop_pages]).alias("stops"),
        failed_page.alias("failed"),
        (
            failed_page.isNull() & F.greatest(*[page["full"] for page in stop_pages])
        ).alias("truncated"),
    )


def get_requested_pages(
    responses: DataFrame, pagination: PaginationConfig = PaginationConfig()
) -> DataFrame:
    """Return the expected pages up to where each poll finished or failed, joined with ``find_poll_stop_offsets``."""
    expected_pages = build_expected_pages(responses, pagination)
    before_stop = F.col("page_offset") <= F.get("stops", "direction")
    before_failure = F.col("failed").isNull() | (
        F.col("direction") <= F.col("failed.direction")
    )
    return skew_safe_join(
        expected_pages, find_poll_stop_offsets(expected_pages, pagination), ["poll_id"]
    ).filter(before_stop & before_failure)


def compute_poll_request_stats(
    requested_pages: DataFrame, pagination: PaginationConfig, backoff_seconds: float
) -> DataFrame:
    """Return each poll's outcome, number of ``requests`` and total retry backoff as ``wait_seconds``."""
    attempts = F.coalesce("taken.attempt", F.lit(pagination.max_attempts))
    return requested_pages.groupBy(
        "poll_id", F.col("failed").isNull().alias("succeeded"), "truncated"
    ).agg(
        F.sum(attempts).alias("requests"),
        F.ceil(F.sum(attempts * (attempts - 1)) * backoff_seconds / 2).alias(
            "wait_seconds"
        ),
    )


def summarize_poll_outcomes(
    responses: DataFrame, pagination: PaginationConfig = PaginationConfig()
) -> DataFrame:
    """Return each poll's outcome and its response, page and record counts. A poll fails at its first missing page."""
    response_counts = (
        responses.select("poll_id", "response_id", "polled_at", "failure")
        .distinct()
        .groupBy("poll_id")
        .agg(
            F.min("polled_at").alias("polled_at"),
            F.count("*").alias("responses"),
            F.count("failure").alias("failed_responses"),
        )
    )
    outcomes = (
        get_requested_pages(responses, pagination)
        .groupBy("poll_id", "failed")
        .agg(
            F.count("taken").alias("pages_read"),
            F.zeroifnull(F.sum("taken.size")).alias("records_read"),
            F.col("failed").isNull().alias("succeeded"),
            F.col("failed.direction").alias("failed_direction"),
            F.col("failed.page_offset").alias("failed_offset"),
        )
    )
    return response_counts.join(outcomes, "poll_id").drop("failed")


def extract_records(responses: DataFrame, requested_pages: DataFrame) -> DataFrame:
    """Return the deduplicated raw records of successful polls. ``PAGE_RECORD_ORDER`` gives their order within a poll."""
    accepted_ids = requested_pages.filter(F.col("failed").isNull()).select(
        "taken.response_id"
    )
    return dedupe_observations(
        explode_records(responses.join(accepted_ids, "response_id", "left_semi")),
        PAGE_RECORD_ORDER,
    )


def add_record_sequence(records: DataFrame) -> DataFrame:
    """Add ``seq``, the 1-based row number of each extracted record within its poll, in page order."""
    numbered = running_total(
        records,
        ["poll_id"],
        ["position"],
        F.struct("direction", "page_offset"),
        F.lit(1),
    )
    seq = F.col("running_total").cast("int").alias("seq")
    return numbered.select("poll_id", seq, "polled_at", *FEED_COLUMNS)


def _parse_envelopes(
    pages: DataFrame, body: Column, pagination: PaginationConfig, record_type: str
) -> DataFrame:
    # from_json ignores trailing text after the first value. Wrap the body in an array followed by a sentinel,
    # which is only parsed if the body is exactly one complete JSON value.
    wrapped_body = F.concat(
        F.lit("["), body, F.format_string(',{"end_of":%d}]', "response_id")
    )
    schema = (
        f"array<struct<data: array<{record_type}>, error: variant, end_of: bigint>>"
    )
    envelope = F.get("_parsed", 0)
    sentinel = F.get("_parsed", 1)
    failure = (
        F.when(F.col("attempt") > pagination.max_attempts, "too_many_attempts")
        .when(F.col("http_status").isNull(), "no_response")
        .when(F.col("http_status") >= 400, "http_error")
        .when(
            envelope.isNull() | ~sentinel["end_of"].eqNullSafe(F.col("response_id")),
            "malformed_body",
        )
        .when(~F.to_json(envelope["error"]).isin(*_EMPTY_ERROR_VALUES), "feed_error")
    )
    return (
        # The generator stops the optimizer from inlining from_json into every downstream filter.
        pages.withColumn(
            "_parsed",
            F.explode(F.array(F.from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS))),
        )
        .withColumn("failure", failure)
        .withColumn("records", F.when(is_valid_response(), envelope["data"]))
        .drop("_parsed")
    )


def _parse_data_array(body: Column) -> Column:
    return F.from_json(body, "data array<string>", _STRICT_JSON_OPTIONS)["data"]


def _keep_json_objects(elements: Column) -> Column:
    """Replace non-object elements of the body's ``data`` array with null.

    Parsing unquotes strings, so one that starts with a brace looks like an object. If the body contains such
    strings, it is parsed again with their first character masked, so that only real objects start with a brace.
    """
    masked_elements = _parse_data_array(
        F.regexp_replace("body", _OBJECT_IN_STRING_PATTERN, '"_')
    )
    elements_to_check = F.when(
        F.col("body").rlike(_OBJECT_IN_STRING_PATTERN) & elements.isNotNull(),
        masked_elements,
    ).otherwise(elements)
    return F.zip_with(
        elements,
        elements_to_check,
        lambda original, masked: F.when(masked.startswith("{"), original),
    )
