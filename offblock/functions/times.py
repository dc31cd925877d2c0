"""Parsing and arithmetic for timezone-naive UTC timestamps.

Unlike ``date_trunc`` and ``timestamp_diff``, these functions never cast to Spark's timezone-aware timestamp
type, so results don't depend on the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from offblock.config import to_naive_utc

MICROS_PER_MINUTE = 60_000_000

_EPOCH = datetime(1970, 1, 1)

# Group 1 is the local date and time. Group 2 is the numeric UTC offset, allowed only after a time component.
_ISO_TIMESTAMP_PATTERN = (
    r"^\p{IsWhite_Space}*"
    r"((?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?|(?![Z+-])))"
    r"(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?"
    r"\p{IsWhite_Space}*\z"
)

# Fast path: nearly all feed timestamps use this format, which needs no offset conversion.
_COMMON_TIMESTAMP_PATTERN = r"^[1-9]\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\+00:00|Z|)\z"


def timestamp(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; ``lit`` would interpret a naive ``datetime`` in the system time zone."""
    return F.lit(to_naive_utc(moment).isoformat()).cast("timestamp_ntz")


def parse_utc(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp and convert it to UTC. Values without an offset are treated as UTC.

    Malformed strings and invalid dates return null. The regexes are needed because a plain cast would accept
    ``2024`` and ignore the offset.
    """
    local_ts = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    offset = F.rpad(
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2), 6, "+00:00"
    ).cast("interval hour to minute")
    fast_path_ts = F.substring(text, 1, len("yyyy-MM-ddTHH:mm:ss")).try_cast(
        "timestamp_ntz"
    )
    return F.when(text.rlike(_COMMON_TIMESTAMP_PATTERN), fast_path_ts).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), local_ts - offset
    )


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the signed, fractional minutes from ``start_col`` to ``end_col``."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(18,6)").cast("double") / 60


def micros_since(time_col: str, origin: datetime = _EPOCH) -> Column:
    """Return the exact number of microseconds from ``origin`` to a timestamp column."""
    return (
        (F.col(time_col) - timestamp(origin)).cast("decimal(18,6)") * 1_000_000
    ).cast("bigint")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def floor_time(time_col: str, step: timedelta, origin: datetime = _EPOCH) -> Column:
    """Floor a timestamp column to the start of its bucket, for buckets of length ``step`` aligned to ``origin``."""
    remainder_micros = F.pmod(micros_since(time_col, origin), F.lit(micros(step)))
    return F.col(time_col) - F.lit(timedelta(microseconds=1)) * remainder_micros


def hour_start(time_col: str) -> Column:
    """Truncate a timestamp column to the hour."""
    return day_of(time_col).cast("timestamp_ntz") + F.lit(timedelta(hours=1)) * F.hour(
        time_col
    )


def day_of(time_col: str) -> Column:
    """Return the date of a timestamp column."""
    return F.col(time_col).cast("date")
