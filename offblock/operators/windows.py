"""Trailing time windows.

A window has an inclusive start and no upper bound, so flights scheduled after ``as_of`` fall in every
window. Rows are assigned to windows by exploding a three-element literal array, which avoids a join.
"""

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.config import WINDOWS
from offblock.functions.times import timestamp
from offblock.schemas import TIME_COLUMNS


def build_window_table(spark: SparkSession, as_of: datetime) -> DataFrame:
    """Return one row per window, with columns ``window_type`` and ``window_start``."""
    return spark.range(1, numPartitions=1).select(_inline_windows(as_of))


def get_window_start(as_of: datetime, window: str | None = None) -> datetime:
    """Return the start time of ``window``, defaulting to the longest window."""
    return as_of - (
        WINDOWS[_validate_window(window)] if window else max(WINDOWS.values())
    )


def filter_recent_flights(
    flights: DataFrame, as_of: datetime, window: str | None = None
) -> DataFrame:
    """Keep flights in ``window`` (default: any window), using a predicate that can be pushed down to Parquet."""
    cutoff = timestamp(get_window_start(as_of, window))
    return flights.filter(
        reduce(operator.or_, [F.col(column) >= cutoff for column in TIME_COLUMNS])
    )


def explode_windows(
    flights: DataFrame, as_of: datetime, event_time: Column
) -> DataFrame:
    """Emit each row once per window containing ``event_time``, which must be one of the flight's timestamps."""
    return (
        filter_recent_flights(flights, as_of)
        .select("*", _inline_windows(as_of))
        .filter(event_time >= F.col("window_start"))
    )


def filter_window(df: DataFrame, window: str) -> DataFrame:
    """Keep the rows whose ``window_type`` is ``window``."""
    return df.filter(F.col("window_type") == _validate_window(window))


def window_order() -> Column:
    """Return a 1-based sort key that orders ``window_type`` by duration; as strings, 30d would sort before 7d."""
    return F.array_position(F.lit(list(WINDOWS)), F.col("window_type")).cast("int")


def window_start(as_of: datetime) -> Column:
    """Return the start time of the row's ``window_type``, or null if the window is unknown."""
    return F.coalesce(
        *[
            F.when(F.col("window_type") == name, timestamp(as_of - duration))
            for name, duration in WINDOWS.items()
        ]
    )


def _validate_window(window: str) -> str:
    if window not in WINDOWS:
        raise ValueError(
            f"unknown window {window!r}; choose one of {', '.join(WINDOWS)}"
        )
    return window


def _inline_windows(as_of: datetime) -> Column:
    window_structs = [
        F.struct(
            F.lit(name).alias("window_type"),
            timestamp(as_of - duration).alias("window_start"),
        )
        for name, duration in WINDOWS.items()
    ]
    return F.inline(F.array(*window_structs))
