"""Approximate quantiles and distinct counts from sketches, and bootstrap confidence intervals."""

import itertools
import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.config import ALL_AIRLINES, DEFAULT_WINDOW, MIN_RANKED_FLIGHTS, WINDOWS
from offblock.functions.flights import ARRIVAL, DEPARTURE, latest_event
from offblock.functions.metrics import (
    composite_score,
    rounded_score,
    leg_stat,
    aggregate_leg_stats,
    minutes_to_micros,
)
from offblock.functions.text import strip
from offblock.functions.times import floor_time
from offblock.operators.delays import PERCENTILES
from offblock.operators.windows import filter_window, explode_windows, window_start
from offblock.session import ensure_parallelism

ALL_ROUTES = "ALL"

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Each HyperLogLog sketch has 2 ** 14 registers: about 8 KB, for a standard error of 0.8 percent.
SKETCH_PRECISION = 14

# Poisson(1) cumulative probabilities P(X <= k) for k = 0, 1, 2, ...
_POISSON_CDF = list(
    itertools.accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
)


def estimate_delay_quantiles(base: DataFrame) -> DataFrame:
    """Estimate median and tail arrival delays per route, including the null route and an ``ALL`` rollup."""
    quantiles = F.percentile_approx(
        ARRIVAL.delay, list(PERCENTILES.values()), QUANTILE_ACCURACY
    )
    return (
        base.filter(ARRIVAL.timed())
        .select(
            F.explode(F.array("route", F.lit(ALL_ROUTES))).alias("route"), ARRIVAL.delay
        )
        .groupBy("route")
        .agg(
            F.count("*").alias("flights"),
            *[quantiles[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )
    )


def build_daily_code_sketches(base: DataFrame, day_boundary: datetime) -> DataFrame:
    """Return the flight count and a HyperLogLog sketch of flight codes per airline and day.

    Daily buckets are aligned to the time of day of ``day_boundary``, so windows starting at that time cover whole buckets.
    """
    day_start = floor_time("latest_event", timedelta(days=1), day_boundary)
    return (
        base.withColumn("latest_event", latest_event())
        .groupBy(day_start.alias("day_start"), "airline_iata")
        .agg(
            F.count("*").alias("flights"),
            # Hash the code first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("flight_iata"), SKETCH_PRECISION).alias(
                "codes"
            ),
        )
    )


def estimate_distinct_codes_by_window(
    sketches: DataFrame, as_of: datetime
) -> DataFrame:
    """Merge daily sketches into flight counts and approximate distinct code counts per window and airline selection."""
    windowed_sketches = (
        sketches.withColumn("window_type", F.explode(F.lit(list(WINDOWS))))
        .filter(F.col("day_start") >= window_start(as_of))
        .withColumn(
            "airline_choice", F.explode(F.array("airline_iata", F.lit(ALL_AIRLINES)))
        )
    )
    return windowed_sketches.groupBy("window_type", "airline_choice").agg(
        F.sum("flights").alias("flights"),
        F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("distinct_codes"),
    )


def find_frequent_feed_codes(records: DataFrame, one_in_n: int = 1_000) -> DataFrame:
    """Find heavy hitters: codes in at least ``1 / one_in_n`` of the feed's rows, such as a repeatedly resent record.

    Map-side partial aggregation keeps the shuffle small enough to compute exact counts.
    """
    counts = (
        records.groupBy(strip(F.col("flight.iata")).alias("flight_iata"))
        .agg(F.count("*").alias("estimated_rows"))
        .filter(F.col("flight_iata") != "")
    )
    total_rows = counts.agg(F.sum("estimated_rows")).scalar()
    return counts.withColumn("total_rows", total_rows).filter(
        F.col("estimated_rows") * one_in_n >= F.col("total_rows")
    )


def bootstrap_score_intervals(
    base: DataFrame,
    as_of: datetime,
    window: str = DEFAULT_WINDOW,
    num_resamples: int = 400,
    tail_prob: float = 0.05,
) -> DataFrame:
    """Return each airline's scorecard score with a bootstrap confidence interval excluding ``tail_prob`` in each tail.

    Uses the Poisson bootstrap: each flight gets a Poisson(1) weight per resample. Weights do not depend on other
    flights, so resamples are partially aggregated before the shuffle. Draws are hash-based, so results are reproducible.
    """
    flights = filter_window(explode_windows(base, as_of, latest_event()), window)
    airline_scores = (
        flights.groupBy("window_type", "airline_iata")
        .agg(*aggregate_leg_stats(DEPARTURE), *aggregate_leg_stats(ARRIVAL))
        .withColumn(
            "max_delay",
            F.max(leg_stat(ARRIVAL, "max_delay")).over(
                Window.partitionBy("window_type")
            ),
        )
        .withColumns(
            {
                "flights": leg_stat(ARRIVAL, "flights"),
                "score": rounded_score(F.col("max_delay")),
            }
        )
        .filter(F.col("flights") >= MIN_RANKED_FLIGHTS)
        .select("airline_iata", "flights", "score", "max_delay")
    )
    score_inputs = {
        "dep_completed": DEPARTURE.completed(),
        "dep_on_time": DEPARTURE.on_time(),
        "arr_completed": ARRIVAL.completed(),
        "arr_on_time": ARRIVAL.on_time(),
        "arr_delays": ARRIVAL.timed(),
        "arr_delay_micros": minutes_to_micros(F.col(ARRIVAL.delay)),
    }
    input_cols = [
        F.zeroifnull(expr.cast("double")).alias(name)
        for name, expr in score_inputs.items()
    ]
    resampled = (
        ensure_parallelism(flights.select("id", "airline_iata", *input_cols))
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(num_resamples))))
        .withColumn("weight", _poisson_from_hash(F.xxhash64("id", "resample")))
        .filter(F.col("weight") > 0)
        .groupBy("airline_iata", "resample")
        .agg(
            *[F.sum(F.col("weight") * F.col(name)).alias(name) for name in score_inputs]
        )
    )
    bounds = F.percentile(
        composite_score(F.col("max_delay")), [tail_prob, 1 - tail_prob]
    )
    grouped = resampled.join(airline_scores, "airline_iata").groupBy(
        "airline_iata", "flights", "score"
    )
    return grouped.agg(bounds[0].alias("score_low"), bounds[1].alias("score_high"))


def _poisson_from_hash(hash_col: Column) -> Column:
    """Convert a 64-bit hash to a Poisson(1) sample using the inverse CDF."""
    cases = [
        F.when(hash_col < int((cum_prob - 0.5) * 2**64), k)
        for k, cum_prob in enumerate(_POISSON_CDF)
    ]
    return F.coalesce(*cases, F.lit(len(cases)))
