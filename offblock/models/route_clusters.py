"""K-means clustering of routes by their time-of-day departure delay profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.flights import DEPARTURE
from offblock.functions.metrics import mean_minutes
from offblock.session import materialize

# Maps each profile column to the start hour of its six-hour bucket.
PROFILE_START_HOURS = {"excess_00": 0, "excess_06": 6, "excess_12": 12, "excess_18": 18}

_MAX_STARTS = 10


def route_profiles(base: DataFrame, min_flights: int = 30) -> DataFrame:
    """Return each route's mean departure delay per six-hour bucket, minus the route's overall mean."""
    delay = F.col(DEPARTURE.delay)
    bucket_delays = {
        name: F.when(F.col("dep_hour").between(hour, hour + 5), delay)
        for name, hour in PROFILE_START_HOURS.items()
    }
    excess_cols = [
        F.zeroifnull(mean_minutes(col) - mean_minutes(delay)).alias(name)
        for name, col in bucket_delays.items()
    ]
    return (
        base.filter(F.col("route").isNotNull() & DEPARTURE.timed())
        .groupBy("route")
        .agg(F.count("*").alias("flights"), *excess_cols)
        .filter(F.col("flights") >= min_flights)
    )


def cluster_routes(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add each route's k-means ``cluster``. All clusters are used if there are enough distinct profiles."""
    points = materialize(profiles, "route-profiles").withColumn(
        "features", array_to_vector(F.array(*PROFILE_START_HOURS))
    )
    k = points.select(*PROFILE_START_HOURS).distinct().limit(num_clusters).count()
    if k < 2:
        return points.select(*profiles.columns, F.lit(0).alias("cluster"))

    # A poor initialization can leave a cluster empty, so retry with a different seed.
    for seed in range(_MAX_STARTS):
        model = KMeans(k=k, seed=seed, maxIter=100, predictionCol="cluster").fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    return model.transform(points).drop("features")
