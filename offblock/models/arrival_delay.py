"""Arrival delay prediction for flights that have departed.

Schedule padding varies by route, so the model is a ridge regression on the change in delay between departure
and arrival, in minutes. The predicted arrival delay is the departure delay plus this change.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.flights import ARRIVAL, DEPARTURE
from offblock.models.timetable import fit_and_save, scheduled_before

logger = logging.getLogger(__name__)

FEATURES = ["airline_iata", "route"]

# Larger delay changes come from diversions and incorrect dates, so labels are clipped to this many minutes.
_MAX_TYPICAL_DELAY_CHANGE_MIN = 60


@dataclass(frozen=True)
class EvaluationMetrics:
    """Median absolute errors in minutes for the model and for a baseline that predicts the departure delay."""

    flights: int
    model_error: float | None
    baseline_error: float | None


def train(base: DataFrame, cutoff: datetime, path: str) -> None:
    """Train on flights scheduled before ``cutoff`` that have both departure and arrival delays, and save the model."""
    delay_change = F.col(ARRIVAL.delay) - F.col(DEPARTURE.delay)
    clipped_change = F.greatest(
        F.least(delay_change, F.lit(_MAX_TYPICAL_DELAY_CHANGE_MIN)),
        F.lit(-_MAX_TYPICAL_DELAY_CHANGE_MIN),
    )
    training_df = (
        base.filter(scheduled_before(cutoff) & DEPARTURE.timed() & ARRIVAL.timed())
        .groupBy(*FEATURES)
        .agg(F.avg(clipped_change).alias("label"), F.count("*").alias("weight"))
    )
    # Two pseudo-observations (-1 and +1 minute) keep the fit well defined when the data is empty or has constant labels.
    prior_df = base.sparkSession.range(-1, 2, 2, 1).select(
        F.col("id").alias("label"), F.lit(1).alias("weight")
    )
    estimator = LinearRegression(solver="l-bfgs", maxIter=30, tol=1e-4)
    fit_and_save(
        training_df.unionByName(prior_df, allowMissingColumns=True),
        FEATURES,
        estimator,
        penalty=3,
        path=path,
    )


def predict(base: DataFrame, cutoff: datetime, path: str) -> DataFrame:
    """Return the saved model's predictions and actual delays for departed flights scheduled at or after ``cutoff``."""
    departed = base.filter(
        ~scheduled_before(cutoff)
        & DEPARTURE.timed()
        & F.col(ARRIVAL.scheduled).isNotNull()
    )
    predicted_delay = (F.col(DEPARTURE.delay) + F.col("prediction")).alias(
        "predicted_delay_min"
    )
    return (
        PipelineModel.load(path)
        .transform(departed)
        .select("id", DEPARTURE.delay, ARRIVAL.delay, predicted_delay)
    )


def evaluate(predictions: DataFrame) -> EvaluationMetrics:
    """Compute and log error metrics for flights that have arrived."""
    errors = [
        F.abs(F.col(prediction_col) - F.col(ARRIVAL.delay))
        for prediction_col in ("predicted_delay_min", DEPARTURE.delay)
    ]
    metrics = EvaluationMetrics(
        *predictions.agg(
            F.count(ARRIVAL.delay), *[F.percentile_approx(e, 0.5) for e in errors]
        ).first()
    )
    logger.info("arrival delay model on held-out flights: %s", metrics)
    return metrics
