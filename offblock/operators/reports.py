"""Leaderboards and the chart tables derived from them. All operate on one row per window and airline."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.config import DEFAULT_WINDOW
from offblock.functions.labels import airline_label
from offblock.functions.metrics import (
    ARRIVAL_DELAY,
    CORE_METRICS,
    DEPARTURE_DELAY,
    ON_TIME_ARRIVAL,
    ON_TIME_DEPARTURE,
    SCORE,
    breakdown_prefix,
)
from offblock.operators.kpis import compute_core_kpis
from offblock.operators.windows import filter_window, window_order

TOP_AIRLINE_COUNT = 15

LEADERBOARD_COLUMNS = [
    "rank",
    "airline_iata",
    "flight_count",
    SCORE,
    ON_TIME_ARRIVAL,
    ON_TIME_DEPARTURE,
    ARRIVAL_DELAY,
    DEPARTURE_DELAY,
]

# Chart label and unit of the metrics that are compared between arrival and departure.
METRIC_LABELS = {
    ON_TIME_ARRIVAL: ("On-time arrival", "pct"),
    ON_TIME_DEPARTURE: ("On-time departure", "pct"),
    ARRIVAL_DELAY: ("Arrival delay", "minutes"),
    DEPARTURE_DELAY: ("Departure delay", "minutes"),
}


def flight_counts(base: DataFrame) -> DataFrame:
    """Count each airline's flights over all time, regardless of status."""
    return base.groupBy("airline_iata").agg(F.count("*").alias("flight_count"))


def build_wide_kpis(base: DataFrame, as_of: datetime) -> DataFrame:
    """Return the core metrics in wide format, with each airline's all-time flight count and display label."""
    core_kpis = compute_core_kpis(base, as_of)
    label = airline_label(F.col("airline_iata"), F.col("flight_count"))
    return core_kpis.join(flight_counts(base), "airline_iata", "left").select(
        *core_kpis.columns, "flight_count", label.alias("airline_label")
    )


def pivot_kpis(kpis: DataFrame, metrics: list[str]) -> DataFrame:
    """Pivot long-format KPIs into one column for each of ``metrics``. Expects at most one row per series."""
    return (
        kpis.filter(F.col("metric_name").isin(metrics))
        .groupBy("window_type", "airline_iata")
        .agg(*[_metric_value(metric).alias(metric) for metric in metrics])
    )


def build_on_time_matrix(kpis: DataFrame) -> DataFrame:
    """Pivot all on-time metrics into one row per window and airline.

    The set of routes isn't fixed, so routes and their rates are collected into two parallel arrays.
    """
    metric_name = F.col("metric_name")
    hour_prefix = breakdown_prefix(ON_TIME_DEPARTURE, "hour")
    route_prefix = breakdown_prefix(ON_TIME_DEPARTURE, "route")
    route_metric = F.struct(
        F.substr(metric_name, F.lit(len(route_prefix) + 1)).alias("route"),
        "metric_value",
    )
    return (
        kpis.filter(metric_name.contains("on_time"))
        .groupBy("window_type", "airline_iata")
        .agg(
            *[
                _metric_value(metric).alias(metric)
                for metric in (ON_TIME_ARRIVAL, ON_TIME_DEPARTURE)
            ],
            *[
                _metric_value(f"{hour_prefix}{hour}").alias(f"hour_{hour}")
                for hour in range(24)
            ],
            F.sort_array(
                F.collect_list(
                    F.when(metric_name.startswith(route_prefix), route_metric)
                )
            ).alias("by_route"),
        )
        .withColumns(
            {
                "routes": F.col("by_route.route"),
                "route_pcts": F.col("by_route.metric_value"),
            }
        )
        .drop("by_route")
    )


def compute_kpi_coverage(core_kpis: DataFrame) -> DataFrame:
    """Count the non-null values and distinct airlines per window in the output of ``compute_core_kpis``.

    The ``all`` row totals every window and is present even if the input is empty.
    """
    value_count = F.array_size(F.array_compact(F.array(*CORE_METRICS)))
    window_types = F.explode(F.array("window_type", F.lit("all")))
    default_row = core_kpis.sparkSession.range(1, numPartitions=1).select(
        F.lit("all"), F.lit(None), F.lit(0)
    )
    return (
        core_kpis.select(
            window_types.alias("window_type"),
            "airline_iata",
            value_count.alias("values"),
        )
        .union(default_row)
        .groupBy("window_type")
        .agg(
            F.sum("values").alias("kpi_rows"),
            F.count_distinct("airline_iata").alias("airlines"),
        )
    )


def build_leaderboards(wide_kpis: DataFrame) -> DataFrame:
    """Rank the airlines that have a score within each window, breaking ties by airline code."""
    rank_window = Window.partitionBy("window_type").orderBy(
        F.desc(SCORE), "airline_iata"
    )
    rank_columns = {
        "window_order": window_order(),
        "rank": F.row_number().over(rank_window),
    }
    return wide_kpis.filter(F.col(SCORE).isNotNull()).withColumns(rank_columns)


def get_leaderboard(
    wide_kpis: DataFrame, window: str = DEFAULT_WINDOW, top: int | None = None
) -> DataFrame:
    """Return one window's leaderboard, optionally limited to the first ``top`` ranks."""
    leaderboard = build_leaderboards(filter_window(wide_kpis, window))
    return leaderboard if top is None else leaderboard.filter(F.col("rank") <= top)


def get_top_per_window(wide_kpis: DataFrame, top: int = TOP_AIRLINE_COUNT) -> DataFrame:
    """Return the ``top`` highest-ranked airlines in each window."""
    return (
        build_leaderboards(wide_kpis)
        .filter(F.col("rank") <= top)
        .select("window_type", "window_order", *LEADERBOARD_COLUMNS)
    )


def compute_score_trend(
    wide_kpis: DataFrame, window: str = DEFAULT_WINDOW, top: int = TOP_AIRLINE_COUNT
) -> DataFrame:
    """Return the scores across all windows for the ``top`` highest-ranked airlines in ``window``."""
    reference_rank = F.max(F.when(F.col("window_type") == window, F.col("rank")))
    return (
        build_leaderboards(wide_kpis)
        .withColumn(
            f"rank_{window}", reference_rank.over(Window.partitionBy("airline_iata"))
        )
        .filter(F.col(f"rank_{window}") <= top)
        .select("airline_iata", f"rank_{window}", "window_type", "window_order", SCORE)
    )


def compute_kpi_zscores(leaderboard: DataFrame) -> DataFrame:
    """Compute z-scores within a leaderboard (higher is better) and min-max scale the on-time arrival rate."""
    leaderboard_window = Window.partitionBy("window_type")

    def z_score(value: Column) -> Column:
        is_constant = F.min(value).over(leaderboard_window) == F.max(value).over(
            leaderboard_window
        )
        standardized = F.try_divide(
            value - F.avg(value).over(leaderboard_window),
            F.stddev_pop(value).over(leaderboard_window),
        )
        return F.when(is_constant, 0.0).otherwise(standardized)

    min_ota = F.min(ON_TIME_ARRIVAL).over(leaderboard_window)
    max_ota = F.max(ON_TIME_ARRIVAL).over(leaderboard_window)
    scaled_ota = F.try_divide(
        F.zeroifnull(ON_TIME_ARRIVAL) - min_ota, max_ota - min_ota
    )
    return leaderboard.select(
        "rank",
        "airline_iata",
        z_score(F.col(SCORE)).alias("z_score"),
        z_score(F.col(ON_TIME_ARRIVAL)).alias("z_ota"),
        z_score(F.col(ON_TIME_DEPARTURE)).alias("z_otd"),
        z_score(-F.col(ARRIVAL_DELAY)).alias("z_arrival_delay"),
        z_score(-F.col(DEPARTURE_DELAY)).alias("z_departure_delay"),
        F.when(min_ota == max_ota, 0.0).otherwise(scaled_ota).alias("ota_scaled"),
    )


def melt_kpis(leaderboard: DataFrame) -> DataFrame:
    """Unpivot a leaderboard's on-time rates and mean delays into labelled rows, keeping null values."""
    metrics = [
        F.struct(
            F.lit(label).alias("metric"),
            F.lit(unit).alias("unit"),
            F.col(name).alias("metric_value"),
        )
        for name, (label, unit) in METRIC_LABELS.items()
    ]
    return leaderboard.select(
        "rank", "airline_iata", "airline_label", F.inline(F.array(*metrics))
    )


def build_performance_map(
    leaderboard: DataFrame, labelled: int = 12, summary_limit: int = 25
) -> DataFrame:
    """Return each ranked airline's on-time arrival rate and mean arrival delay, with the median rate that divides the chart."""
    leaderboard_window = Window.partitionBy("window_type")
    position = F.row_number().over(leaderboard_window.orderBy("rank"))
    return leaderboard.dropna(subset=[ON_TIME_ARRIVAL, ARRIVAL_DELAY]).select(
        "rank",
        "airline_iata",
        "flight_count",
        SCORE,
        ON_TIME_ARRIVAL,
        ARRIVAL_DELAY,
        F.median(ON_TIME_ARRIVAL).over(leaderboard_window).alias("median_ota"),
        (position <= labelled).alias("labelled"),
        (position <= summary_limit).alias("in_summary"),
    )


def _metric_value(metric: str) -> Column:
    return F.max(F.when(F.col("metric_name") == metric, F.col("metric_value")))
