"""Hub congestion and missed connection metrics, both computed without a pairwise self-join of flights."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.config import DEFAULT_HUB
from offblock.functions.flights import ARRIVAL, DEPARTURE, LEGS, Leg
from offblock.functions.metrics import percent, round_metric
from offblock.functions.times import day_of, floor_div, micros, micros_since
from offblock.operators.base import hub_movements
from offblock.operators.skew import (
    halves,
    skew_safe_join,
    explode_overlapping_blocks,
    running_total,
)

MIN_CONNECTION_TIME = timedelta(minutes=45)
MAX_CONNECTION_TIME = timedelta(minutes=180)

# Width of the time buckets that partition an airline's flights. Each bucket is sorted by a single task.
_BUCKET_MICROS = micros(timedelta(minutes=5))


def hub_load_vs_delay(
    base: DataFrame, hub: str = DEFAULT_HUB, radius: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Return each movement's delay and the number of other departures and arrivals scheduled within ``radius``."""
    movements = hub_movements(
        base.filter(~F.col("flight_status").eqNullSafe("cancelled")), hub
    )
    counts_by_time = (
        movements.groupBy("scheduled_at")
        .agg(*[F.count_if(F.col("leg") == leg.name).alias(leg.name) for leg in LEGS])
        .withColumn("at", micros_since("scheduled_at"))
    )
    # Overlap the time blocks by the margin so that each partition can be aggregated independently.
    margin = micros(radius)
    block_width = 8 * micros(radius)
    block_window = Window.partitionBy("block").orderBy("at")

    def count_nearby(leg: Leg) -> Column:
        # Subtracting two cumulative sums takes linear time; a sliding frame would be recomputed for every row.
        sum_through_end = F.sum(leg.name).over(
            block_window.rangeBetween(Window.unboundedPreceding, margin)
        )
        sum_before_start = F.sum(leg.name).over(
            block_window.rangeBetween(Window.unboundedPreceding, -margin - 1)
        )
        return (sum_through_end - F.zeroifnull(sum_before_start)).alias(
            f"{leg.name}_nearby"
        )

    def count_excluding_self(leg: Leg) -> Column:
        return F.col(f"{leg.name}_nearby") - (F.col("leg") == leg.name).cast("int")

    nearby_counts = (
        counts_by_time.withColumn(
            "block",
            explode_overlapping_blocks(F.col("at"), block_width, margin, margin),
        )
        .select("scheduled_at", "at", "block", *map(count_nearby, LEGS))
        .filter(F.col("block") == floor_div(F.col("at"), block_width))
    )
    return skew_safe_join(movements, nearby_counts, ["scheduled_at"]).select(
        "id",
        "leg",
        "scheduled_at",
        count_excluding_self(DEPARTURE).alias("nearby_departures"),
        count_excluding_self(ARRIVAL).alias("nearby_arrivals"),
        "delay_min",
    )


def missed_connections(
    base: DataFrame,
    hub: str = DEFAULT_HUB,
    min_layover: timedelta = MIN_CONNECTION_TIME,
    max_layover: timedelta = MAX_CONNECTION_TIME,
) -> DataFrame:
    """Count planned hub connections per airline and day, and those whose actual layover fell below ``min_layover``.

    Time is partitioned into blocks exactly as wide as the connection window. An inbound flight therefore
    connects to the outbound flights from its own offset onward in one block and before that offset in the next.
    Bisecting each block (see ``skew.halves``) lets running totals count both these and the missed connections.
    """
    block_keys = ["block", "airline_iata"]
    is_outbound = F.col("outbound")
    is_upper_half = F.col("upper")
    endpoints = _count_connection_endpoints(base, hub, min_layover, max_layover)
    cells = (
        halves(
            endpoints,
            block_keys,
            ["place", "outbound"],
            floor_div(F.col("place"), _BUCKET_MICROS),
        )
        .filter(is_outbound | (F.col("looks_ahead") != is_upper_half))
        .withColumn("half", is_outbound == is_upper_half)
    )
    departure_count = F.when(is_outbound, F.col("flights")).otherwise(0)
    time_bucket = floor_div(F.col("moment"), _BUCKET_MICROS)
    pair_counts = running_total(
        cells,
        ["cell", *block_keys, "half"],
        ["moment", "outbound"],
        time_bucket,
        departure_count,
    ).select(
        "airline_iata",
        "day",
        "outbound",
        (F.col("flights") * F.col("running_total")).alias("missed"),
        (F.col("flights") * F.col("group_total")).alias("connections"),
    )
    return (
        pair_counts.filter(~is_outbound)
        .drop("outbound")
        .unionByName(_self_connection_corrections(base, hub, min_layover, max_layover))
        .groupBy("airline_iata", "day")
        .agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
        .filter(F.col("connections") > 0)
        .withColumn(
            "missed_pct", round_metric(percent(F.col("missed"), F.col("connections")))
        )
    )


def _is_timed_at_hub(leg: Leg, hub: str) -> Column:
    return (F.col(leg.airport) == hub) & leg.timed()


def _count_connection_endpoints(
    base: DataFrame, hub: str, min_layover: timedelta, max_layover: timedelta
) -> DataFrame:
    """Count flights by time block, scheduled offset within the block (``place``) and actual time (``moment``).

    Scheduled and actual arrival times are shifted by ``min_layover``, to when passengers are ready to depart.
    """
    block_width = micros(max_layover - min_layover) + 1

    def build_endpoint(
        leg: Leg, shift_micros: int, layover: timedelta, looks_ahead: bool
    ) -> Column:
        planned_micros = micros_since(leg.scheduled) + micros(layover) + shift_micros
        endpoint = F.struct(
            F.lit(leg is DEPARTURE).alias("outbound"),
            F.lit(looks_ahead).alias("looks_ahead"),
            planned_micros.alias("planned"),
            (micros_since(leg.actual) + micros(layover)).alias("moment"),
            day_of(leg.scheduled).alias("day"),
        )
        return F.when(_is_timed_at_hub(leg, hub), endpoint)

    endpoints = [
        build_endpoint(DEPARTURE, 0, timedelta(0), looks_ahead=False),
        build_endpoint(ARRIVAL, 0, min_layover, looks_ahead=True),
        build_endpoint(ARRIVAL, block_width, min_layover, looks_ahead=False),
    ]
    return (
        base.select("airline_iata", F.inline(F.array(*endpoints)))
        .filter(F.col("planned").isNotNull())
        .groupBy("airline_iata", "outbound", "looks_ahead", "planned", "moment", "day")
        .agg(F.count("*").alias("flights"))
        .withColumns(
            {
                "block": floor_div(F.col("planned"), block_width),
                "place": F.pmod("planned", F.lit(block_width)),
            }
        )
    )


def _self_connection_corrections(
    base: DataFrame, hub: str, min_layover: timedelta, max_layover: timedelta
) -> DataFrame:
    """Return negative counts to offset hub-to-hub flights whose inconsistent times make them connect to themselves."""
    planned_layover = F.col(DEPARTURE.scheduled) - F.col(ARRIVAL.scheduled)
    actual_layover = F.col(DEPARTURE.actual) - F.col(ARRIVAL.actual)
    return base.filter(
        _is_timed_at_hub(DEPARTURE, hub)
        & _is_timed_at_hub(ARRIVAL, hub)
        & planned_layover.between(min_layover, max_layover)
    ).select(
        "airline_iata",
        day_of(ARRIVAL.scheduled).alias("day"),
        F.when(actual_layover < F.lit(min_layover), -1).otherwise(0).alias("missed"),
        F.lit(-1).alias("connections"),
    )
