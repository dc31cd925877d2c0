"""Real-time flight-level views built from the stream of raw feed records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offblock.config import DEFAULT_HUB
from offblock.functions.times import floor_div, micros, micros_since, minutes_between
from offblock.operators.records import OBSERVATION_ORDER, get_valid_observations
from offblock.operators.skew import explode_overlapping_blocks
from offblock.schemas import FLIGHT_KEY
from offblock.session import cached, ensure_parallelism
from offblock.sources.table import PartitionedTable
from offblock.streaming.batches import for_each_batch, publish_idempotently

MAX_FLIGHT_DURATION = timedelta(hours=24)

_FLIGHT_KEY_SCHEMA = "flight_iata string, scheduled_departure timestamp_ntz"
_BOARD_COLUMN_TYPES = {
    "flight_status": "string",
    "dep_iata": "string",
    "arr_iata": "string",
    "actual_departure": "timestamp_ntz",
    "scheduled_arrival": "timestamp_ntz",
    "actual_arrival": "timestamp_ntz",
}
_ACTUAL_TIMES_SCHEMA = "actual_departure timestamp_ntz, actual_arrival timestamp_ntz"


def status_feed_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of distinct statuses observed for each flight."""
    return PartitionedTable(
        spark,
        path,
        f"{_FLIGHT_KEY_SCHEMA}, flight_status string",
        "scheduled_departure",
        [*FLIGHT_KEY, "flight_status"],
    )


def announce_statuses(
    records: DataFrame,
    table: PartitionedTable,
    hub: str = DEFAULT_HUB,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each (flight, status) pair exactly once, deduplicating across polls."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        table.append_unseen(
            get_valid_observations(ensure_parallelism(batch_df), hub, ["flight_status"])
        )

    return for_each_batch(records, table, write_batch, every)


def board_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the flight board table, which holds the latest state of each flight per micro-batch.

    Each value is stored with its observation order, so late-arriving data can't override a newer value.
    """
    value_fields = [
        f"{column} struct<polled_at: timestamp_ntz, record_id: bigint, value: {data_type}>"
        for column, data_type in _BOARD_COLUMN_TYPES.items()
    ]
    schema = ", ".join(
        [
            _FLIGHT_KEY_SCHEMA,
            *value_fields,
            "first_seen timestamp_ntz, last_seen timestamp_ntz",
        ]
    )
    return PartitionedTable(spark, path, schema, "scheduled_departure")


def read_board(table: PartitionedTable) -> DataFrame:
    """Return the latest non-null status, airports and times for each flight."""
    return _aggregate_latest_state(table.read()).withColumns(
        {column: F.col(f"{column}.value") for column in _BOARD_COLUMN_TYPES}
    )


def update_board(
    records: DataFrame,
    table: PartitionedTable,
    hub: str = DEFAULT_HUB,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each micro-batch's latest flight state to the board table.

    Writes don't read existing rows, and a null in a newer observation never overwrites a known value.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        value_columns = {
            column: F.when(
                F.col(column).isNotNull(),
                F.struct(*OBSERVATION_ORDER, F.col(column).alias("value")),
            )
            for column in _BOARD_COLUMN_TYPES
        }
        timestamp_columns = {
            "first_seen": F.col("polled_at"),
            "last_seen": F.col("polled_at"),
        }
        latest_df = _aggregate_latest_state(
            get_valid_observations(
                ensure_parallelism(batch_df), hub, list(_BOARD_COLUMN_TYPES)
            ).withColumns(value_columns | timestamp_columns)
        )
        publish_idempotently(table, batch_id, latest_df)

    return for_each_batch(records, table, write_batch, every)


def flown_times_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of matched takeoffs and landings."""
    return PartitionedTable(
        spark,
        path,
        f"{_FLIGHT_KEY_SCHEMA}, {_ACTUAL_TIMES_SCHEMA}, flown_min double",
        "scheduled_departure",
    )


def match_takeoffs_and_landings(
    records: DataFrame,
    table: PartitionedTable,
    hub: str = DEFAULT_HUB,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append a row once a flight's takeoff and landing events have both been received, in either order.

    A corrected timestamp produces an additional row; duplicate events are ignored.
    """
    event_key = [*FLIGHT_KEY, "actual_departure", "actual_arrival"]
    state_table = PartitionedTable(
        table.spark,
        f"{table.path}/_state/reports",
        f"{_FLIGHT_KEY_SCHEMA}, {_ACTUAL_TIMES_SCHEMA}",
        "scheduled_departure",
        event_key,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            _extract_flight_events(ensure_parallelism(batch_df), hub)
        ) as events_df:
            days = state_table.periods_of(events_df)
            last_batch = state_table.create().last_batch()
            # Only emit pairs that include a new event. State is committed last, so a retry still sees those events as new.
            with cached(state_table.unseen(events_df, days, last_batch)) as new_df:
                with cached(
                    state_table.matching(new_df, days, last_batch, FLIGHT_KEY)
                ) as existing_df:
                    publish_idempotently(
                        table,
                        batch_id,
                        _join_takeoffs_to_landings(
                            new_df, existing_df.union(new_df)
                        ).union(_join_takeoffs_to_landings(existing_df, new_df)),
                    )
                publish_idempotently(state_table, batch_id, new_df)

    return for_each_batch(records, table, write_batch, every)


def _aggregate_latest_state(df: DataFrame) -> DataFrame:
    return df.groupBy(*FLIGHT_KEY).agg(
        *[F.max(column).alias(column) for column in _BOARD_COLUMN_TYPES],
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _extract_flight_events(records: DataFrame, hub: str) -> DataFrame:
    """Return the distinct takeoff and landing events, each with exactly one of the two actual times set."""
    status_by_time_column = {"actual_departure": "active", "actual_arrival": "landed"}
    status = F.col("flight_status")
    event_times = [
        F.when(status == required_status, F.col(column)).alias(column)
        for column, required_status in status_by_time_column.items()
    ]
    observations_df = get_valid_observations(
        records, hub, ["flight_status", *status_by_time_column]
    )
    return (
        observations_df.select(*FLIGHT_KEY, *event_times)
        .dropna(how="all", subset=list(status_by_time_column))
        .distinct()
    )


def _join_takeoffs_to_landings(
    takeoffs_df: DataFrame, landings_df: DataFrame
) -> DataFrame:
    """Range join on the flight key and a time block, so each takeoff is only compared with landings close in time."""
    max_duration_micros = micros(MAX_FLIGHT_DURATION)
    left_df = takeoffs_df.dropna(subset="actual_departure").select(
        *FLIGHT_KEY,
        "actual_departure",
        explode_overlapping_blocks(
            micros_since("actual_departure"),
            max_duration_micros,
            0,
            max_duration_micros,
        ).alias("block"),
    )
    right_df = landings_df.dropna(subset="actual_arrival").select(
        *FLIGHT_KEY,
        "actual_arrival",
        floor_div(micros_since("actual_arrival"), max_duration_micros).alias("block"),
    )
    duration = F.col("actual_arrival") - F.col("actual_departure")
    return (
        left_df.join(right_df, [*FLIGHT_KEY, "block"])
        .filter(
            (duration > F.lit(timedelta(0))) & (duration <= F.lit(MAX_FLIGHT_DURATION))
        )
        .withColumn("flown_min", minutes_between("actual_departure", "actual_arrival"))
        .drop("block")
    )
