"""What the two arrival models share: features from the timetable, and the way a model is stored."""

from datetime import datetime

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.times import timestamp
from offblock.session import cached

_NUM_HASHED_FEATURES = 1 << 15
_CELLS_PER_TASK = 100_000


def scheduled_before(cutoff: datetime) -> Column:
    """Whether a flight belongs to the past that a model may learn from."""
    return F.col("scheduled_departure") < timestamp(cutoff)


def fit_and_save(
    cells: DataFrame, features: list[str], learner: Estimator, penalty: float, path: str
) -> None:
    """Fit a linear ``learner`` to cells of alike flights, each with a ``label`` and a ``weight``.

    Features are hashed categories, so an unseen airline or route simply has no effect of its own. The ridge
    ``penalty`` is absolute: it pulls rare categories to the average and hardly moves busy ones. ``path``
    must be new; a saved model is never overwritten.
    """
    hasher = FeatureHasher(
        inputCols=features,
        categoricalCols=features,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    with cached(cells):
        count, weight = cells.agg(F.count("*"), F.sum("weight")).first()
        learner.setWeightCol("weight").setStandardization(False).setRegParam(
            penalty / weight
        )
        # Every iteration is a job, so the cells shouldn't be spread more thinly than is worth a task.
        Pipeline(stages=[hasher, learner]).fit(
            cells.coalesce(count // _CELLS_PER_TASK + 1)
        ).save(path)
