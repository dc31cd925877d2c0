"""Hourly forecast of hub movements and delays based on daily seasonality."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.config import DEFAULT_HUB
from offblock.functions.flights import LEGS
from offblock.functions.metrics import mean_minutes
from offblock.functions.times import floor_time, timestamp
from offblock.operators.base import hub_movements

_HOUR = timedelta(hours=1)


def forecast_congestion(
    base: DataFrame, start: datetime, horizon_hours: int = 168, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Forecast each leg for ``horizon_hours`` from ``start``, alongside actuals where available.

    Forecast movements are the hour of day's share of historical traffic times the typical daily volume. That
    volume is a traffic-weighted mean, so isolated old flights and partial days don't bias it downward. The
    forecast delay is the median of that hour's historical daily means, which is robust to a few disrupted days.
    """
    is_historical = F.col("hour_start") < timestamp(start)
    forecast_grid = base.sparkSession.range(horizon_hours, numPartitions=1).select(
        (timestamp(start) + F.lit(_HOUR) * F.col("id")).alias("hour_start"),
        F.explode(F.lit([leg.name for leg in LEGS])).alias("leg"),
    )
    # Aggregate to one row per hour and leg; all later steps run at this grain.
    hourly = (
        hub_movements(base, hub)
        .filter(F.col("scheduled_at") < timestamp(start + horizon_hours * _HOUR))
        .select(
            floor_time("scheduled_at", _HOUR, start).alias("hour_start"),
            "leg",
            "delay_min",
            "id",
        )
        .unionByName(forecast_grid, allowMissingColumns=True)
        .groupBy("hour_start", "leg")
        .agg(
            F.count("id").alias("flights"),
            mean_minutes(F.col("delay_min")).alias("avg_delay_min"),
        )
    )
    leg_window = Window.partitionBy("leg")
    hour_window = Window.partitionBy("leg", F.hour("hour_start"))
    day_window = Window.partitionBy(
        "leg", floor_time("hour_start", timedelta(days=1), start)
    )
    past_flights = F.when(is_historical, F.col("flights").cast("double"))
    past_delay = F.when(is_historical, F.col("avg_delay_min"))

    hourly_share = F.try_divide(F.sum(past_flights).over(hour_window), "total")
    typical_daily_flights = F.try_divide(
        F.sum(past_flights * F.col("day_total")).over(leg_window), "total"
    )
    median_delay = F.coalesce(
        F.median(past_delay).over(hour_window),
        F.median(past_delay).over(leg_window),
        F.lit(0.0),
    )
    return (
        hourly.withColumn("total", F.sum(past_flights).over(leg_window))
        .withColumn("day_total", F.sum(past_flights).over(day_window))
        .select(
            *hourly.columns,
            F.zeroifnull(hourly_share * typical_daily_flights).alias(
                "forecast_flights"
            ),
            median_delay.alias("forecast_delay_min"),
        )
        .filter(~is_historical)
    )
