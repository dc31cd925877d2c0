"""Data quality checks for stored flights and reconciliation of the two airline rankings."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.metrics import round_metric
from offblock.functions.times import (
    floor_div,
    floor_time,
    micros,
    micros_since,
    minutes_between,
    timestamp,
)
from offblock.operators.skew import (
    halves,
    explode_overlapping_blocks,
    add_running_min_max,
)
from offblock.schemas import FLIGHT_KEY

# Status values listed in the feed's documentation.
FEED_STATUSES = ("scheduled", "active", "landed", "cancelled", "diverted", "incident")


def flight_integrity_audit(
    base: DataFrame, as_of: datetime, grace_period: timedelta = timedelta(days=1)
) -> DataFrame:
    """Return one row per flight and issue, for missing or inconsistent values that silently distort the KPIs."""
    status = F.col("flight_status")
    arrival = F.col("actual_arrival")
    is_overdue = F.col("scheduled_departure") < timestamp(as_of - grace_period)
    checks = {
        "missing_airport": F.col("dep_iata").isNull() | F.col("arr_iata").isNull(),
        "odd_status": status.isNull() | ~status.isin(*FEED_STATUSES),
        "landed_without_arrival": (status == "landed") & arrival.isNull(),
        "arrival_without_schedule": arrival.isNotNull()
        & F.col("scheduled_arrival").isNull(),
        "arrival_before_departure": arrival < F.col("actual_departure"),
        "never_finished": status.isin("scheduled", "active") & is_overdue,
    }
    issue_col = F.explode(
        F.array(*[F.when(condition, issue) for issue, condition in checks.items()])
    )
    return base.select("id", issue_col.alias("issue"), *FLIGHT_KEY).filter(
        F.col("issue").isNotNull()
    )


def reconcile_rankings(ranking: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Compare the warehouse ranking with the dashboard scorecard. Their windowing differs, so scores can too."""
    join_keys = ["window_type", "airline_iata"]
    warehouse = ranking.select(
        *join_keys,
        F.col("flight_count").alias("warehouse_flights"),
        F.col("score").alias("warehouse_score"),
        F.col("airline_rank").alias("warehouse_rank"),
    )
    dashboard = scorecard.select(
        *join_keys,
        F.col("flights").alias("dashboard_flights"),
        F.col("score").alias("dashboard_score"),
        F.col("position").alias("dashboard_position"),
    )
    match_status = (
        F.when(F.col("dashboard_score").isNull(), "warehouse_only")
        .when(F.col("warehouse_score").isNull(), "dashboard_only")
        .when(F.col("score_gap") == 0, "same")
        .otherwise("differs")
    )
    return (
        warehouse.join(dashboard, join_keys, "full")
        .withColumn(
            "score_gap",
            round_metric(F.col("dashboard_score") - F.col("warehouse_score")),
        )
        .withColumn("verdict", match_status)
    )


def retimed_flights(
    base: DataFrame, max_shift: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Match each flight that never departed to the nearest later-ingested record scheduled within ``max_shift``.

    The nearest successor in either direction is found by binary range partitioning (see ``skew.halves``) instead
    of a self-join, so a flight code with thousands of departures a day stays cheap to process.
    """
    service_keys = ["flight_iata", "dep_iata", "arr_iata"]
    span = explode_overlapping_blocks(
        micros_since("scheduled_departure"), 2 * micros(max_shift), micros(max_shift), 0
    )
    flights = base.dropna(subset=service_keys).select(
        "id",
        *service_keys,
        "scheduled_departure",
        F.col("actual_departure").isNull().alias("never_left"),
        (-micros_since("ingestion_time")).alias("age"),
        span.alias("span"),
    )

    def candidate_when(condition: Column) -> Column:
        new_departure = F.col("scheduled_departure").alias("new_scheduled_departure")
        return F.when(condition, F.struct(new_departure, F.col("id").alias("new_id")))

    is_upper = F.col("upper")
    minute = timedelta(minutes=1)
    departure_minute = floor_time("scheduled_departure", minute)
    partitioned = halves(
        flights,
        [*service_keys, "span"],
        ["scheduled_departure", "id"],
        departure_minute,
    )
    age_block = floor_div(F.col("age"), micros(minute))
    abs_shift = F.abs(
        F.col("successor.new_scheduled_departure") - F.col("scheduled_departure")
    )
    return (
        add_running_min_max(
            partitioned,
            ["cell", "span", *service_keys],
            "age",
            age_block,
            candidate_when(is_upper),
            candidate_when(~is_upper),
        )
        .withColumn(
            "successor", F.when(is_upper, F.col("greatest")).otherwise(F.col("least"))
        )
        .filter(F.col("never_left") & (abs_shift <= F.lit(max_shift)))
        .groupBy("id", *FLIGHT_KEY)
        .agg(F.min_by("successor", F.struct(abs_shift, "successor")).alias("successor"))
        .select(
            "id", *FLIGHT_KEY, "successor.new_id", "successor.new_scheduled_departure"
        )
        .withColumn(
            "shift_min",
            minutes_between("scheduled_departure", "new_scheduled_departure"),
        )
    )
