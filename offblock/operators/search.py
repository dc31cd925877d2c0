"""Flight search for a single request or a batch of requests.

A request's text is a case-insensitive LIKE pattern that may match anywhere in the flight code, the airline
name, the airline code or the route.

The search avoids a cross join of requests and flights. Flights with the same searchable values are grouped
into a service, and an inverted index maps each value to only its most recent services. Requests are
equi-joined to the index on an n-gram that every match must contain. A blank or wildcard-only request only
imposes a minimum text length, so it is answered from the most recent services of each length. Only the
resulting candidate services are joined back to their flights.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offblock.config import ALL_AIRLINES
from offblock.functions.flights import LEGS, latest_event
from offblock.functions.text import fold_case, strip
from offblock.operators.windows import filter_recent_flights, window_start
from offblock.schemas import TIME_COLUMNS
from offblock.session import materialize

SEARCH_LIMIT = 20

_SEARCH_COLUMNS = ["flight_iata", "airline_name", "route"]
_NGRAM_LENGTH = 3


def create_search_request(
    spark: SparkSession, text: str | None, window: str, airline: str | None = None
) -> DataFrame:
    """Create a single-row DataFrame for one search request."""
    request = {"window_type": window, "airline_choice": airline, "search_text": text}
    columns = {name: F.lit(value).cast("string") for name, value in request.items()}
    return spark.range(1, 2, numPartitions=1).toDF("request_id").withColumns(columns)


def search_flights(
    base: DataFrame, requests: DataFrame, as_of: datetime, limit: int = SEARCH_LIMIT
) -> DataFrame:
    """Return the ``limit`` most recent flights that match each request's text, window and airline filter."""
    flights = filter_recent_flights(base, as_of).withColumns(
        {"service": F.struct(*_SEARCH_COLUMNS), "time": latest_event()}
    )
    in_window = F.col("time") >= F.col("window_start")
    services = flights.groupBy("service", "airline_iata").agg(
        F.max("time").alias("time")
    )
    prepared_requests = _prepare_requests(requests, as_of)
    has_literal = F.col("literal").isNotNull()
    text_matches = _match_by_text(
        _build_search_index(services, limit), prepared_requests.filter(has_literal)
    )
    length_matches = _match_by_length(
        services, prepared_requests.filter(~has_literal), limit
    )
    candidates = (
        text_matches.select("request_id", "window_start", F.inline("services"))
        .union(length_matches)
        .filter(in_window)
    )
    top_candidates = materialize(
        _get_latest_services(candidates, ["request_id"], limit).drop("time").distinct(),
        "search",
    )

    recency_window = Window.partitionBy("request_id").orderBy(
        F.desc("time"), "flight_iata", "scheduled_departure"
    )
    return (
        flights.join(top_candidates, "service")
        .filter(in_window)
        .withColumn("position", F.row_number().over(recency_window))
        .filter(F.col("position") <= limit)
        .withColumns({leg.delay: F.round(leg.delay, 1) for leg in LEGS})
        .select(
            "request_id",
            "position",
            *_SEARCH_COLUMNS,
            "flight_status",
            *[leg.delay for leg in LEGS],
            *TIME_COLUMNS,
        )
    )


def _get_latest_services(df: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Keep the top ``limit`` services per group by latest flight. These contain all of the group's most recent flights.

    Spark applies the limit within each task before the shuffle, so a broad request doesn't cause skew.
    """
    recency_window = Window.partitionBy(*keys).orderBy(
        F.desc("time"), "service.flight_iata"
    )
    return (
        df.withColumn("place", F.dense_rank().over(recency_window))
        .filter(F.col("place") <= limit)
        .drop("place")
    )


def _searchable_texts() -> Column:
    return F.array("airline_iata", *[f"service.{name}" for name in _SEARCH_COLUMNS])


def _build_search_index(services: DataFrame, limit: int) -> DataFrame:
    """Build an inverted index from each searchable ``text`` and airline to the only ``services`` a match can return."""
    index_keys = ["text", "airline_iata"]
    service_texts = services.withColumn("text", F.explode(_searchable_texts()))
    return (
        _get_latest_services(service_texts.dropna(subset="text"), index_keys, limit)
        .groupBy(*index_keys)
        .agg(F.collect_list(F.struct("service", "time")).alias("services"))
        .withColumn("text", fold_case("text"))
    )


def _prepare_requests(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Derive each request's LIKE ``pattern``, its longest ``literal`` substring, and that literal's leading n-gram (``gram``)."""
    raw_pattern = F.concat(
        F.lit("%"), fold_case(strip(F.coalesce("search_text", F.lit("")))), F.lit("%")
    )
    # A request may escape any character with a backslash, but Spark only allows escaping %, _ and the backslash itself.
    pattern = F.regexp_replace(raw_pattern, r"(\\[%_\\])|\\", "$1")
    escaped_literals = F.regexp_extract_all(pattern, F.lit(r"(?:[^%_\\]++|\\.)++"), 0)
    literals = F.transform(
        escaped_literals, lambda text: F.regexp_replace(text, r"\\(.)", "$1")
    )
    longest_literal = F.array_max(
        F.transform(literals, lambda text: F.struct(F.length(text), text.alias("text")))
    )["text"]
    return requests.select(
        "request_id",
        window_start(as_of).alias("window_start"),
        F.when(
            ~F.col("airline_choice").isin("", ALL_AIRLINES), F.col("airline_choice")
        ).alias("airline"),
        pattern.alias("pattern"),
        longest_literal.alias("literal"),
        F.substring(longest_literal, 1, _NGRAM_LENGTH).alias("gram"),
    )


def _match_by_text(index: DataFrame, requests: DataFrame) -> DataFrame:
    ngram_sizes = range(1, _NGRAM_LENGTH + 1)
    ngram_arrays = [
        F.regexp_extract_all("text", F.lit(f"(?s)(?=({'.' * size}))"), 1)
        for size in ngram_sizes
    ]
    ngrams = F.explode(F.array_distinct(F.concat(*ngram_arrays)))
    matches_airline = F.col("airline").isNull() | (
        F.col("airline") == F.col("airline_iata")
    )
    # LIKE recompiles its pattern for every row, so skip it when a substring check is sufficient.
    is_substring_search = F.col("pattern") == F.concat(
        F.lit("%"), "literal", F.lit("%")
    )
    matches_text = F.contains("text", "literal") & (
        is_substring_search | F.like("text", "pattern")
    )
    return (
        index.withColumn("gram", ngrams)
        .join(requests, "gram")
        .filter(matches_airline & matches_text)
    )


def _match_by_length(services: DataFrame, requests: DataFrame, limit: int) -> DataFrame:
    """Find services for wildcard-only requests, which match any text with at least one character per ``_``."""
    candidates = services.withColumn(
        "length", F.array_max(F.transform(_searchable_texts(), F.length))
    ).withColumn("choice", F.explode(F.array("airline_iata", F.lit(None))))
    is_long_enough = F.col("length") >= F.length(F.replace("pattern", F.lit("%")))
    return (
        _get_latest_services(candidates, ["choice", "length"], limit)
        .join(requests, F.col("choice").eqNullSafe(F.col("airline")) & is_long_enough)
        .select("request_id", "window_start", "service", "time")
    )
