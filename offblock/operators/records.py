"""Clean and validate raw feed records into typed observations of hub flights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.config import DEFAULT_HUB
from offblock.functions.flights import is_hub_flight
from offblock.functions.text import clean_text
from offblock.functions.times import parse_utc
from offblock.operators.skew import first_per_key
from offblock.schemas import FEED_COLUMNS, FEED_FIELD_PATHS, MAX_TEXT_LENGTHS

# Deduplication key: records in the same poll with equal raw values in these columns are one observation.
OBSERVATION_KEY = ["flight_iata", "scheduled_departure", "arr_iata", "flight_status"]

# Sort orders for records within a poll and for a flight's observations across polls.
POLL_ORDER = ["direction", "record_id"]
OBSERVATION_ORDER = ["polled_at", "record_id"]

# The columns used to validate a record, and the remaining feed columns.
VALIDATION_COLUMNS = ["flight_iata", "dep_iata", "arr_iata", "scheduled_departure"]
DETAIL_COLUMNS = [column for column in FEED_COLUMNS if column not in VALIDATION_COLUMNS]


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten nested fields into the nine feed columns as raw strings. A null parent struct yields nulls."""
    nested_columns = {path.partition(".")[0] for path in FEED_FIELD_PATHS.values()}
    passthrough_columns = [
        column for column in records.columns if column not in nested_columns
    ]
    return records.select(
        *passthrough_columns,
        *[F.col(path).alias(column) for column, path in FEED_FIELD_PATHS.items()]
    )


def observation_key() -> list[Column]:
    """Return the key that identifies an observation within a poll, before cleaning. Nulls are treated as empty strings."""
    return [F.coalesce(column, F.lit("")) for column in OBSERVATION_KEY]


def dedupe_observations(
    flat_records: DataFrame, order_by: list[str] = POLL_ORDER
) -> DataFrame:
    """Keep the first record per poll and observation key, and add the number of occurrences as ``copies``."""
    return first_per_key(
        flat_records, ["poll_id", *observation_key()], order_by, copies=F.count("*")
    )


def clean_value(column: str, raw_value: Column) -> Column:
    """Convert a raw feed value to its stored form: cleaned text or a UTC timestamp."""
    return (
        clean_text(raw_value, MAX_TEXT_LENGTHS[column])
        if column in MAX_TEXT_LENGTHS
        else parse_utc(raw_value)
    )


def clean_records(
    flat_records: DataFrame, columns: list[str] = FEED_COLUMNS
) -> DataFrame:
    """Clean the given ``columns`` where present: trim and truncate strings, and parse timestamps to UTC or null."""
    columns_to_clean = [column for column in columns if column in flat_records.columns]
    passthrough_columns = [
        column for column in flat_records.columns if column not in columns_to_clean
    ]
    cleaned = F.struct(
        *[
            clean_value(column, F.col(column)).alias(column)
            for column in columns_to_clean
        ]
    )
    # The generator stops the optimizer from inlining the cleaning expressions into every downstream filter.
    return flat_records.select(*passthrough_columns, F.inline(F.array(cleaned)))


def rejection_reason(hub: str = DEFAULT_HUB) -> Column:
    """Return the reason a cleaned record is rejected, or null if it is valid."""
    return (
        F.when(~F.coalesce(is_hub_flight(hub), F.lit(False)), "off_hub")
        .when(F.col("flight_iata").isNull(), "no_flight_code")
        .when(F.col("scheduled_departure").isNull(), "bad_scheduled_departure")
    )


def is_valid(hub: str = DEFAULT_HUB) -> Column:
    """Return whether a cleaned record is a flight to or from the hub and has a flight key. Never null."""
    return rejection_reason(hub).isNull()


def get_valid_observations(
    records: DataFrame, hub: str = DEFAULT_HUB, columns: list[str] = FEED_COLUMNS
) -> DataFrame:
    """Clean nested records and keep the valid ones, without deduplicating.

    Cleaning is the expensive step of ingestion, so only ``columns`` and the validation columns are cleaned.
    """
    unused_columns = set(FEED_COLUMNS) - {*VALIDATION_COLUMNS, *columns}
    return clean_records(
        flatten_records(records).drop("direction", *unused_columns)
    ).filter(is_valid(hub))


def normalize_flights(records: DataFrame, hub: str = DEFAULT_HUB) -> DataFrame:
    """Return one typed row per valid record, dropping exact duplicates."""
    return get_valid_observations(records, hub).distinct()


def rejected_records(records: DataFrame, hub: str = DEFAULT_HUB) -> DataFrame:
    """Return the original records that ``normalize_flights`` rejects, each with its ``reason``."""
    validation_fields = [
        F.col(FEED_FIELD_PATHS[column]).alias(column) for column in VALIDATION_COLUMNS
    ]
    return (
        clean_records(records.select(F.struct("*").alias("record"), *validation_fields))
        .filter(~is_valid(hub))
        .select("record.*", rejection_reason(hub).alias("reason"))
        .distinct()
    )
