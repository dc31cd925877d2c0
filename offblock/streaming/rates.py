"""Real-time rates over hourly windows, computed from the stream of stored flights. Late data is never dropped."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offblock.config import DEFAULT_HUB, ON_TIME_MINUTES
from offblock.functions.flights import ARRIVAL
from offblock.functions.metrics import mean_minutes, percent, round_metric
from offblock.functions.times import hour_start
from offblock.operators.base import enrich_flights, hub_movements
from offblock.session import cached, setting
from offblock.sources.table import MONTH_PREFIX_LENGTH, PartitionedTable
from offblock.streaming.batches import for_each_batch, publish_idempotently

_HOURLY_CONGESTION_SCHEMA = "hour_start timestamp_ntz, leg string, flights bigint, late_flights bigint, avg_delay_min double"
_WINDOW_COUNTS_SCHEMA = """
    window_start timestamp_ntz, window_end timestamp_ntz, airline_iata string, arrived bigint, on_time bigint
"""


def congestion_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of hub movements per clock hour and leg."""
    return PartitionedTable(
        spark,
        path,
        _HOURLY_CONGESTION_SCHEMA,
        "hour_start",
        ["hour_start", "leg"],
        MONTH_PREFIX_LENGTH,
    )


def track_congestion(
    flights: DataFrame,
    table: PartitionedTable,
    hub: str = DEFAULT_HUB,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Continuously upsert the movement count, late movement count and mean delay per scheduled hour and leg.

    State grows by only two rows per hour, so a few state store partitions can hold it without a watermark.
    """
    delay = F.col("delay_min")
    hourly_df = (
        hub_movements(enrich_flights(flights, hub), hub)
        .filter(delay.isNotNull())
        .groupBy(hour_start("scheduled_at").alias("hour_start"), "leg")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(delay > ON_TIME_MINUTES).alias("late_flights"),
            round_metric(mean_minutes(delay)).alias("avg_delay_min"),
        )
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        with cached(updates_df):
            replaced_df = table.matching(
                updates_df, table.periods_of(updates_df), table.last_batch()
            )
            publish_idempotently(table, batch_id, updates_df, replaced_df)

    with setting(flights.sparkSession, "spark.sql.shuffle.partitions", "4"):
        return for_each_batch(hourly_df, table, upsert_batch, every, mode="update")


def sliding_ota_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of per-batch partial arrival counts by airline and sliding window."""
    return PartitionedTable(
        spark, path, _WINDOW_COUNTS_SCHEMA, "window_start", unit=MONTH_PREFIX_LENGTH
    )


def read_sliding_ota(table: PartitionedTable) -> DataFrame:
    """Return the arrival counts and on-time rate per airline and window."""
    return _sum_window_counts(table.read()).withColumn(
        "ota_pct", round_metric(percent(F.col("on_time"), F.col("arrived")))
    )


def track_sliding_ota(
    flights: DataFrame,
    table: PartitionedTable,
    hub: str = DEFAULT_HUB,
    every: timedelta | None = None,
    hours: int = 24,
) -> StreamingQuery:
    """Track each airline's on-time arrival rate over windows of ``hours`` hours that slide by one hour.

    Each batch is pre-aggregated by hour, and only those counts are expanded into windows and appended to the
    table. Applying the sliding window directly to the flights would replicate each row ``hours`` times.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_df = (
            enrich_flights(batch_df, hub)
            .filter(ARRIVAL.completed())
            .groupBy("airline_iata", hour_start(ARRIVAL.actual).alias("hour"))
            .agg(
                F.count("*").alias("arrived"),
                F.count_if(~ARRIVAL.late()).alias("on_time"),
            )
        )
        window = F.window("hour", f"{hours} hours", "1 hour")
        windowed_df = hourly_df.withColumn("window", window).withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        publish_idempotently(table, batch_id, _sum_window_counts(windowed_df))

    return for_each_batch(flights, table, write_batch, every)


def _sum_window_counts(windowed_df: DataFrame) -> DataFrame:
    return windowed_df.groupBy("window_start", "window_end", "airline_iata").agg(
        F.sum("arrived").alias("arrived"), F.sum("on_time").alias("on_time")
    )
