"""Queries over KPI snapshot history. A series is keyed by airline, metric and window."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.config import DEFAULT_WINDOW, SNAPSHOT_INTERVAL
from offblock.functions.labels import scorecard_band
from offblock.functions.metrics import ON_TIME_ARRIVAL, RANK
from offblock.functions.times import floor_time, hour_start
from offblock.operators.skew import (
    forward_fill,
    last_per_key,
    skew_safe_join,
    aggregate_consecutive_runs,
)
from offblock.operators.windows import filter_window
from offblock.schemas import SERIES_KEY


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Return the latest row of each series, including series missing from the most recent run."""
    return last_per_key(history, SERIES_KEY, ["calculated_at", "id"])


def get_kpi_readings(history: DataFrame, metric: str | None = None) -> DataFrame:
    """Deduplicate to one value per series and timestamp, keeping the highest ``id``. Optionally filter by ``metric``."""
    filtered = (
        history if metric is None else history.filter(F.col("metric_name") == metric)
    )
    return filtered.groupBy(*SERIES_KEY, "calculated_at").agg(
        F.max_by("metric_value", "id").alias("metric_value")
    )


def compact_snapshots(history: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots with the same value into one validity period per series."""
    hour_bucket = hour_start("calculated_at")
    periods = aggregate_consecutive_runs(
        get_kpi_readings(history),
        SERIES_KEY,
        ["calculated_at"],
        hour_bucket,
        "metric_value",
        snapshots=F.lit(1),
    )
    return periods.select(
        *SERIES_KEY,
        F.col("first_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        F.col("last_at").alias("last_seen"),
        "metric_value",
        "snapshots",
    )


def rank_movements(history: DataFrame) -> DataFrame:
    """Return the airlines that moved up, moved down, entered or left between consecutive rankings of a window."""
    ranks = get_kpi_readings(history, RANK)
    calculated_at = F.col("calculated_at")
    run_times = ranks.select("window_type", "calculated_at").distinct()
    run_pairs = (
        forward_fill(
            run_times,
            ["window_type"],
            ["calculated_at"],
            hour_start("calculated_at"),
            calculated_at,
        )
        .filter(F.col("previous").isNotNull())
        .select("window_type", "calculated_at", F.col("previous").alias("previous_at"))
        .withColumn("read_at", F.explode(F.array("previous_at", "calculated_at")))
    )
    previous_rank = F.col("previous_rank")
    new_rank = F.col("new_rank")
    movement = (
        F.when(previous_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < previous_rank, "up")
        .otherwise("down")
    )
    return (
        ranks.withColumnRenamed("calculated_at", "read_at")
        .join(run_pairs, ["window_type", "read_at"])
        .groupBy("window_type", "calculated_at", "airline_iata", "previous_at")
        .agg(
            F.max(
                F.when(F.col("read_at") != calculated_at, F.col("metric_value"))
            ).alias("previous_rank"),
            F.max(
                F.when(F.col("read_at") == calculated_at, F.col("metric_value"))
            ).alias("new_rank"),
        )
        .filter(~previous_rank.eqNullSafe(new_rank))
        .withColumn("movement", movement)
    )


def find_snapshot_gaps(
    history: DataFrame, interval: timedelta = SNAPSHOT_INTERVAL
) -> DataFrame:
    """Return the ranges of scheduled intervals with no snapshot, between the first and last run."""
    slots = history.groupBy(floor_time("calculated_at", interval).alias("slot")).agg(
        F.min("calculated_at").alias("first_run"),
        F.max("calculated_at").alias("last_run"),
    )
    # An unpartitioned window is safe here: there are only about 35,000 15-minute slots per year.
    slot_window = Window.orderBy("slot")
    gaps = slots.select(
        (F.lag("slot").over(slot_window) + F.lit(interval)).alias("gap_start"),
        F.col("slot").alias("gap_end"),
        F.lag("last_run").over(slot_window).alias("last_run_before"),
        F.col("first_run").alias("first_run_after"),
    )
    missed_runs = (F.col("gap_end") - F.col("gap_start")).cast(
        "bigint"
    ) / interval.total_seconds()
    return gaps.filter(F.col("gap_start") < F.col("gap_end")).select(
        "gap_start",
        "gap_end",
        missed_runs.cast("bigint").alias("missed_runs"),
        "last_run_before",
        "first_run_after",
    )


def join_kpi_as_of(
    base: DataFrame,
    history: DataFrame,
    metric: str = ON_TIME_ARRIVAL,
    window: str = DEFAULT_WINDOW,
) -> DataFrame:
    """Add the airline's latest KPI as of each scheduled departure, as ``known_value`` and ``known_at``.

    The value is forward-filled over the airline's distinct departure times and then joined back, so each
    flight matches at most one snapshot.
    """
    join_keys = ["airline_iata", "scheduled_departure"]
    kpi_events = get_kpi_readings(filter_window(history, window), metric).select(
        "airline_iata",
        F.col("calculated_at").alias("scheduled_departure"),
        F.lit(False).alias("is_departure"),
        F.struct(
            F.col("metric_value").alias("known_value"),
            F.col("calculated_at").alias("known_at"),
        ).alias("kpi"),
    )
    departures = base.select(*join_keys, F.lit(True).alias("is_departure")).distinct()
    events = forward_fill(
        kpi_events.unionByName(departures, allowMissingColumns=True),
        ["airline_iata"],
        ["scheduled_departure", "is_departure"],
        hour_start("scheduled_departure"),
        F.col("kpi"),
    )
    departure_kpis = events.filter(
        F.col("is_departure") & F.col("previous").isNotNull()
    ).select(*join_keys, "previous.*")
    return skew_safe_join(base, departure_kpis, join_keys, "left")


def detect_band_changes(ota_readings: DataFrame) -> DataFrame:
    """Return the on-time arrival rows from ``get_kpi_readings`` whose scorecard band differs from the previous reading's."""
    series_keys = ["airline_iata", "window_type"]
    value = F.col("metric_value")
    return (
        forward_fill(
            ota_readings,
            series_keys,
            ["calculated_at"],
            hour_start("calculated_at"),
            value,
        )
        .select(
            *series_keys,
            "calculated_at",
            scorecard_band(F.col("previous")).alias("previous_band"),
            scorecard_band(value).alias("band"),
            F.col("previous").alias("previous_ota_pct"),
            value.alias("ota_pct"),
        )
        .filter(F.col("previous_band") != F.col("band"))
    )
