"""KPI reports in long format: one row per window, airline and metric name."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.flights import ARRIVAL, DEPARTURE, Leg, latest_event
from offblock.functions.metrics import (
    ARRIVAL_DELAY,
    DEPARTURE_DELAY,
    ON_TIME_ARRIVAL,
    ON_TIME_DEPARTURE,
    RANK,
    SCORE,
    breakdown_name,
    mean_delay,
    on_time_pct,
    round_metric,
    aggregate_leg_stats,
)
from offblock.functions.times import timestamp
from offblock.operators.ranking import (
    add_scores,
    airline_ranking,
    aggregate_by_airline,
    window_aggregate_exprs,
)
from offblock.operators.skew import running_total
from offblock.operators.windows import explode_windows
from offblock.schemas import KPI_COLUMNS
from offblock.session import materialize

# Breakdown dimensions for on-time rates, mapped to their base table columns.
BREAKDOWN_COLUMNS = {"route": "route", "hour": "dep_hour"}

# Supported sort orders within each window. Metric values sort descending.
REPORT_SORT_ORDERS = {
    "airline": ["airline_iata", "metric_name"],
    "metric": ["metric_name", "airline_iata"],
    "value": ["metric_name", "metric_value", "airline_iata"],
}


def otd_report(base: DataFrame, as_of: datetime) -> DataFrame:
    """On-time departure rate per airline: overall, by route and by scheduled hour."""
    return _build_on_time_report(
        base, as_of, DEPARTURE, ON_TIME_DEPARTURE, ["route", "hour"]
    )


def ota_report(base: DataFrame, as_of: datetime) -> DataFrame:
    """On-time arrival rate per airline: overall and by route."""
    return _build_on_time_report(base, as_of, ARRIVAL, ON_TIME_ARRIVAL, ["route"])


def avg_departure_delay(base: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the mean signed departure delay per airline, over flights of any status."""
    return _build_mean_delay_report(base, as_of, DEPARTURE, DEPARTURE_DELAY)


def avg_arrival_delay(base: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the mean signed arrival delay per airline, over flights of any status."""
    return _build_mean_delay_report(base, as_of, ARRIVAL, ARRIVAL_DELAY)


def ranking_report(base: DataFrame, as_of: datetime) -> DataFrame:
    """Return the score, rank and score components for each ranked airline.

    Rows with a null rate are kept; rows with a null mean delay are dropped.
    """
    metric_names = {
        "score": SCORE,
        "airline_rank": RANK,
        "ota_pct": ON_TIME_ARRIVAL,
        "otd_pct": ON_TIME_DEPARTURE,
        "avg_delay_min": ARRIVAL_DELAY,
    }
    unpivoted = (
        airline_ranking(base, as_of)
        .withColumnsRenamed(metric_names)
        .unpivot(
            ["window_type", "airline_iata"],
            list(metric_names.values()),
            "metric_name",
            "metric_value",
        )
        .filter(
            (F.col("metric_name") != ARRIVAL_DELAY) | F.col("metric_value").isNotNull()
        )
    )
    return _to_kpi_rows(unpivoted, as_of)


def compute_core_kpis(base: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the six core metrics as columns per window and airline, dropping rows where all are null."""
    metric_exprs = _core_metric_exprs()
    return (
        add_scores(aggregate_by_airline(base, as_of), ["window_type"])
        .select(
            "window_type",
            "airline_iata",
            *[expr.alias(name) for name, expr in metric_exprs.items()],
        )
        .dropna(how="all", subset=list(metric_exprs))
    )


def unified_kpis(base: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the core metrics, plus on-time departure by route and hour, in one scan and one aggregation."""
    flights = explode_windows(base, as_of, latest_event())
    stats = aggregate_with_breakdowns(
        flights,
        ["window_type", "airline_iata"],
        list(BREAKDOWN_COLUMNS),
        window_aggregate_exprs(),
    )
    return build_unified_kpis(stats.withColumn("calculated_at", timestamp(as_of)))


def aggregate_with_breakdowns(
    df: DataFrame, keys: list[str], dimensions: list[str], agg_exprs: list[Column]
) -> DataFrame:
    """Aggregate by ``keys``, and by ``keys`` plus each dimension, using grouping sets in one shuffle.

    ``breakdown`` holds the row's dimension name, or null for a total. This distinguishes totals from unknown routes.
    """
    columns = [BREAKDOWN_COLUMNS[dimension] for dimension in dimensions]
    breakdown = F.coalesce(
        *[F.when(F.grouping(BREAKDOWN_COLUMNS[name]) == 0, name) for name in dimensions]
    )
    grouping_sets = [keys, *[[*keys, column] for column in columns]]
    return df.groupingSets(grouping_sets, *keys, *columns).agg(
        breakdown.alias("breakdown"), *agg_exprs
    )


def build_unified_kpis(stats: DataFrame) -> DataFrame:
    """Convert aggregates with breakdowns into unified KPI rows, for one or more ``calculated_at`` values."""
    is_total = F.col("breakdown").isNull()
    # Partition breakdown rows by airline so that only the totals are ranked against each other.
    with_partition_key = stats.withColumn(
        "apart", F.when(~is_total, F.col("airline_iata"))
    )
    scored = add_scores(with_partition_key, ["calculated_at", "window_type", "apart"])
    metric_exprs = _core_metric_exprs()
    total_metrics = F.array(
        *[_metric_struct(F.lit(name), expr) for name, expr in metric_exprs.items()]
    )
    breakdown_metrics = F.array(
        _metric_struct(
            _metric_name(ON_TIME_DEPARTURE, list(BREAKDOWN_COLUMNS)),
            metric_exprs[ON_TIME_DEPARTURE],
        )
    )
    return (
        scored.select(
            "*", F.inline(F.when(is_total, total_metrics).otherwise(breakdown_metrics))
        )
        .filter(F.col("metric_value").isNotNull())
        .select(*KPI_COLUMNS)
    )


def sort_kpi_report(
    kpis: DataFrame, by: str = "airline", first: int | None = None
) -> DataFrame:
    """Sort long-format KPI rows by one of ``REPORT_SORT_ORDERS``, optionally limited to the ``first`` rows."""
    if by not in REPORT_SORT_ORDERS:
        raise ValueError(
            f"unknown report order {by!r}; choose one of {', '.join(REPORT_SORT_ORDERS)}"
        )
    sort_exprs = [
        (F.desc_nulls_last if name == "metric_value" else F.asc_nulls_last)(name)
        for name in REPORT_SORT_ORDERS[by]
    ]
    ordered = kpis.orderBy("window_type", *sort_exprs)
    return ordered if first is None else ordered.limit(first)


def build_ordered_reports(base: DataFrame, as_of: datetime) -> DataFrame:
    """Union all reports and add each row's sort ``position`` within its ``report``.

    All reports sort by window first. Unified KPIs then sort by metric, the ranking report by metric and descending
    value with nulls first, its rank list by rank, and the others by airline. Null metric names sort last.
    """
    builders = (
        unified_kpis,
        otd_report,
        ota_report,
        avg_departure_delay,
        avg_arrival_delay,
        ranking_report,
    )
    reports = (
        builder(base, as_of).withColumn("report", F.lit(builder.__name__))
        for builder in builders
    )
    combined = reduce(DataFrame.union, reports)
    report, metric, value, airline = map(
        F.col, ["report", "metric_name", "metric_value", "airline_iata"]
    )
    is_ranking = report == ranking_report.__name__
    report_names = F.when(
        is_ranking & (metric == RANK), F.array(report, F.lit("rank_list"))
    ).otherwise(F.array(report))

    sorts_by_metric = report.isin(
        unified_kpis.__name__, ranking_report.__name__, "rank_list"
    )
    section = F.when(sorts_by_metric, metric).otherwise(airline)
    sort_keys = {
        "section": F.struct("window_type", section.isNull(), section),
        "by_value": F.when(is_ranking, -value).when(report == "rank_list", value),
        "by_name": F.struct(airline, metric.isNull(), metric),
    }
    report_rows = (
        materialize(combined, "reports")
        .withColumn("report", F.explode(report_names))
        .withColumns(sort_keys)
    )
    numbered = running_total(
        report_rows, ["report"], ["by_value", "by_name"], F.col("section"), F.lit(1)
    )
    return numbered.select(
        "report", F.col("running_total").alias("position"), *KPI_COLUMNS
    )


def _build_on_time_report(
    base: DataFrame, as_of: datetime, leg: Leg, metric: str, dimensions: list[str]
) -> DataFrame:
    flights = explode_windows(base.filter(leg.completed()), as_of, F.col(leg.actual))
    stats = aggregate_with_breakdowns(
        flights, ["window_type", "airline_iata"], dimensions, aggregate_leg_stats(leg)
    )
    metric_columns = {
        "metric_name": _metric_name(metric, dimensions),
        "metric_value": round_metric(on_time_pct(leg)),
    }
    return _to_kpi_rows(stats.withColumns(metric_columns), as_of)


def _build_mean_delay_report(
    base: DataFrame, as_of: datetime, leg: Leg, metric: str
) -> DataFrame:
    flights = explode_windows(base.filter(leg.timed()), as_of, F.col(leg.actual))
    stats = flights.groupBy("window_type", "airline_iata").agg(
        *aggregate_leg_stats(leg)
    )
    metric_columns = {
        "metric_name": F.lit(metric),
        "metric_value": round_metric(mean_delay(leg)),
    }
    return _to_kpi_rows(stats.withColumns(metric_columns), as_of)


def _core_metric_exprs() -> dict[str, Column]:
    return {
        SCORE: F.col("score"),
        ON_TIME_ARRIVAL: round_metric(on_time_pct(ARRIVAL)),
        ON_TIME_DEPARTURE: round_metric(on_time_pct(DEPARTURE)),
        ARRIVAL_DELAY: round_metric(mean_delay(ARRIVAL)),
        DEPARTURE_DELAY: round_metric(mean_delay(DEPARTURE)),
        RANK: F.col("airline_rank"),
    }


def _metric_name(metric: str, dimensions: list[str]) -> Column:
    name = F.when(F.col("breakdown").isNull(), metric)
    for dimension in dimensions:
        name = name.when(
            F.col("breakdown") == dimension,
            breakdown_name(metric, dimension, BREAKDOWN_COLUMNS[dimension]),
        )
    return name


def _metric_struct(name: Column, value: Column) -> Column:
    return F.struct(
        name.alias("metric_name"), value.cast("double").alias("metric_value")
    )


def _to_kpi_rows(df: DataFrame, as_of: datetime) -> DataFrame:
    return df.withColumn("calculated_at", timestamp(as_of)).select(*KPI_COLUMNS)
