"""Logistic regression model that predicts late arrivals from schedule features only."""

import logging
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.flights import ARRIVAL
from offblock.models.timetable import fit_and_save, scheduled_before

logger = logging.getLogger(__name__)

FEATURES = ["airline_iata", "route", "dep_hour"]


@dataclass(frozen=True)
class EvaluationMetrics:
    """Evaluation metrics over flights with a known outcome. Undefined metrics are None."""

    flights: int
    area_under_roc: float | None = None
    mean_probability: float | None = None
    late_share: float | None = None


def train(base: DataFrame, cutoff: datetime, path: str) -> None:
    """Train on arrived flights scheduled before ``cutoff`` and save the model to ``path``."""
    training_data = (
        base.filter(scheduled_before(cutoff) & ARRIVAL.timed() & ARRIVAL.completed())
        .groupBy(*FEATURES, ARRIVAL.late().cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    # One pseudo-observation per class keeps the odds finite when the training data is empty or has a single class.
    prior = base.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("label"), F.lit(1).alias("weight")
    )
    estimator = LogisticRegression(family="binomial", maxIter=30, tol=1e-4)
    fit_and_save(
        training_data.unionByName(prior, allowMissingColumns=True),
        FEATURES,
        estimator,
        penalty=10,
        path=path,
    )


def predict(base: DataFrame, cutoff: datetime, path: str) -> DataFrame:
    """Return the predicted ``late_probability`` and actual outcome of flights scheduled at or after ``cutoff``."""
    scored = PipelineModel.load(path).transform(base.filter(~scheduled_before(cutoff)))
    return scored.select(
        "id",
        _late_arrival_label().alias("late"),
        vector_to_array("probability")[1].alias("late_probability"),
    )


def evaluate(predictions: DataFrame) -> EvaluationMetrics:
    """Compute and log evaluation metrics. Probabilities are grouped into 1,000 bins to avoid a global sort."""
    bins = (
        predictions.filter(F.col("late").isNotNull())
        .groupBy(F.floor(F.col("late_probability") * 1000))
        .agg(F.count_if("late"), F.count_if(~F.col("late")), F.sum("late_probability"))
        .collect()
    )
    metrics = EvaluationMetrics(0)
    if bins:
        _, late, on_time, probability_sums = np.array(sorted(bins), dtype=float).T
        num_flights = late.sum() + on_time.sum()
        num_pairs = late.sum() * on_time.sum()
        concordant_pairs = late @ (on_time.cumsum() - on_time / 2)
        auc = float(concordant_pairs / num_pairs) if num_pairs else None
        metrics = EvaluationMetrics(
            int(num_flights),
            auc,
            float(probability_sums.sum() / num_flights),
            float(late.sum() / num_flights),
        )
    logger.info("late arrival model on held-out flights: %s", metrics)
    return metrics


def _late_arrival_label() -> Column:
    return F.when(ARRIVAL.completed(), ARRIVAL.late())
