"""Model queries. Predictive models train on historical data and hold out the last week before ``as_of``."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from offblock.config import DEFAULT_HUB
from offblock.models import (
    anomalies,
    arrival_delay,
    congestion,
    late_arrival,
    route_clusters,
)
from offblock.plans.common import DEFAULT_AS_OF, read_base
from offblock.session import create_scratch_dir
from offblock.sources.inputs import read_input

HOLDOUT_PERIOD = timedelta(days=7)


def late_arrival_model(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Predict each holdout flight's probability of arriving late from its schedule features."""
    base = read_base(spark, data_dir, hub)
    cutoff = as_of - HOLDOUT_PERIOD
    model_path = f"{create_scratch_dir(spark, 'late-arrival')}/model"
    late_arrival.train(base, cutoff, model_path)
    predictions = late_arrival.predict(base, cutoff, model_path)
    late_arrival.evaluate(predictions)
    return predictions


def arrival_delay_model(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Predict the arrival delay of each holdout flight that has departed."""
    base = read_base(spark, data_dir, hub)
    cutoff = as_of - HOLDOUT_PERIOD
    model_path = f"{create_scratch_dir(spark, 'arrival-delay')}/model"
    arrival_delay.train(base, cutoff, model_path)
    predictions = arrival_delay.predict(base, cutoff, model_path)
    arrival_delay.evaluate(predictions)
    return predictions


def congestion_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Forecast the hub's hourly movements and mean delay for the holdout week, alongside the actuals."""
    return congestion.forecast_congestion(
        read_base(spark, data_dir, hub), as_of - HOLDOUT_PERIOD, hub=hub
    )


def route_profile_clusters(
    spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Group routes into four clusters by their time-of-day departure delay profile."""
    return route_clusters.cluster_routes(
        route_clusters.route_profiles(read_base(spark, data_dir, hub))
    )


def kpi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stored KPI values that are outliers within their series."""
    return anomalies.detect_kpi_anomalies(read_input(spark, data_dir, "kpi_metrics"))
