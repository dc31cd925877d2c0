"""Anomaly detection on the KPI snapshot history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.config import SNAPSHOT_INTERVAL
from offblock.functions.times import floor_time
from offblock.operators.history import get_kpi_readings
from offblock.operators.skew import skew_safe_join
from offblock.schemas import SERIES_KEY
from offblock.session import materialize

# Smallest change representable at the precision of the stored values.
_RESOLUTION = 0.01


def detect_kpi_anomalies(
    history: DataFrame, threshold: float = 8.0, half_window: int = 2
) -> DataFrame:
    """Return the readings that deviate from their expected value by more than ``threshold`` typical steps.

    KPIs drift, so ``expected_value`` is a centred rolling median over ``half_window`` schedule slots on either
    side, which tracks level shifts but ignores spikes. ``typical_step`` is the median non-zero absolute change
    in that rolling median. This estimate is unreliable for a nearly constant series, so it is floored at the
    median step for the same metric and window type across airlines.
    """
    slot = floor_time("calculated_at", SNAPSHOT_INTERVAL)
    slot_stats = materialize(
        _resample_series(history.withColumn("slot", slot), half_window), "kpi-levels"
    )
    peer_steps = slot_stats.groupBy("metric", "window_type").agg(
        F.percentile_approx("step", 0.5).alias("peer_step")
    )

    def scaled_deviation(column: str) -> Column:
        return (F.col(column) - F.col("expected_value")) / F.col("typical_step")

    # Only the few slots whose min or max deviates beyond the threshold are joined back to the readings.
    candidate_slots = (
        skew_safe_join(slot_stats, peer_steps, ["metric", "window_type"])
        .withColumn(
            "typical_step", F.greatest("own_step", "peer_step", F.lit(_RESOLUTION))
        )
        .filter(
            F.greatest(scaled_deviation("highest"), -scaled_deviation("lowest"))
            > threshold
        )
    )
    return (
        skew_safe_join(
            get_kpi_readings(history).withColumn("slot", slot),
            candidate_slots,
            [*SERIES_KEY, "slot"],
        )
        .select(
            *SERIES_KEY,
            "calculated_at",
            "metric_value",
            "expected_value",
            "typical_step"
        )
        .withColumn("deviation", scaled_deviation("metric_value"))
        .filter(F.abs("deviation") > threshold)
    )


def _resample_series(history: DataFrame, half_window: int) -> DataFrame:
    """Resample to one row per series and slot, so series length is bounded by elapsed time rather than job runs."""
    value = F.col("metric_value").cast("double")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("slot")
    window_values = F.array(
        *[
            F.lag("level", offset).over(series_window)
            for offset in range(-half_window, half_window + 1)
        ]
    )
    count = F.array_size("around")
    median = (
        F.get("around", F.shiftright(count - 1, 1))
        + F.get("around", F.shiftright(count, 1))
    ) / 2
    step = F.abs(F.col("expected_value") - F.lag("expected_value").over(series_window))
    return (
        history.groupBy(*SERIES_KEY, "slot")
        .agg(
            F.avg(value).alias("level"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
        .withColumn("around", F.sort_array(F.array_compact(window_values)))
        .withColumn("expected_value", median)
        .drop("level", "around")
        .withColumn("step", F.when(step >= _RESOLUTION / 2, step))
        .withColumn("own_step", F.median("step").over(Window.partitionBy(*SERIES_KEY)))
        .withColumn("metric", F.substring_index("metric_name", "|", 1))
    )
