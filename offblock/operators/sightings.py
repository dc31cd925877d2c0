"""History and data quality reports based on all observations of a flight. The flight table keeps only the first."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.config import DEFAULT_HUB
from offblock.functions.flights import ARRIVAL, airline_code, operational_status
from offblock.functions.metrics import (
    mean_minutes_from_total,
    percent,
    round_metric,
    minutes_to_micros,
)
from offblock.functions.times import minutes_between
from offblock.operators.pages import PAGE_RECORD_ORDER
from offblock.operators.records import (
    VALIDATION_COLUMNS,
    DETAIL_COLUMNS,
    OBSERVATION_ORDER,
    clean_records,
    dedupe_observations,
    flatten_records,
    is_valid,
    get_valid_observations,
)
from offblock.operators.skew import (
    first_per_key,
    last_per_key,
    aggregate_consecutive_runs,
)
from offblock.schemas import FEED_COLUMNS, FLIGHT_KEY
from offblock.session import repartition_by_row_count


def build_flight_status_history(
    records: DataFrame, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Build each flight's status history as versioned validity periods (SCD Type 2). A recurring status starts a new version."""
    observations = get_valid_observations(records, hub, ["flight_status"]).select(
        *FLIGHT_KEY, *OBSERVATION_ORDER, "flight_status"
    )
    # Partition by record ID range as well as poll time, so a flight that is a hot key within one poll is still split.
    block = F.struct("polled_at", F.shiftright("record_id", 16))
    periods = aggregate_consecutive_runs(
        observations.distinct(),
        FLIGHT_KEY,
        OBSERVATION_ORDER,
        block,
        "flight_status",
        sightings=F.lit(1),
    )
    return periods.select(
        *FLIGHT_KEY,
        F.col("run").alias("version"),
        "flight_status",
        F.col("first_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        "sightings",
    )


def compute_first_write_bias(records: DataFrame, hub: str = DEFAULT_HUB) -> DataFrame:
    """Compare each airline's on-time arrival rate between the first and last observations of its flights."""
    observations = _with_arrival_leg(records, hub)
    state = F.struct(
        "flight_status",
        ARRIVAL.completed().alias("arrived"),
        ARRIVAL.on_time().alias("on_time"),
    )
    flights = observations.groupBy(*FLIGHT_KEY).agg(
        F.min_by(state, F.struct(*OBSERVATION_ORDER)).alias("first"),
        F.max_by(state, F.struct(*OBSERVATION_ORDER)).alias("last"),
    )

    def aggregate_arrivals(state_col: str) -> list[Column]:
        arrived = F.count_if(f"{state_col}.arrived")
        on_time = F.count_if(f"{state_col}.on_time")
        return [
            arrived.alias(f"{state_col}_arrived"),
            round_metric(percent(on_time, arrived)).alias(f"{state_col}_ota_pct"),
        ]

    is_stale = ~F.col("first.flight_status").eqNullSafe(F.col("last.flight_status"))
    return flights.groupBy(airline_code().alias("airline_iata")).agg(
        F.count("*").alias("flights"),
        F.count_if(is_stale).alias("stale_flights"),
        *aggregate_arrivals("first"),
        *aggregate_arrivals("last"),
    )


def compute_reporting_lag(records: DataFrame, hub: str = DEFAULT_HUB) -> DataFrame:
    """Measure data freshness per airline as the lag between a flight's arrival and the first poll that reported it.

    Arrivals that predate polling (``before_first_poll``) or were reported before their arrival time (``reported_early``)
    have no meaningful lag and are counted separately. Percentiles are in minutes, rounded up.
    """
    report = F.struct(
        F.col(ARRIVAL.actual).alias("landed"),
        minutes_between(ARRIVAL.actual, "polled_at").alias("lag"),
    )
    is_before_first_poll = F.col("landed") < records.agg(F.min("polled_at")).scalar()
    category = (
        F.when(is_before_first_poll, "before_first_poll")
        .when(F.col("lag") < 0, "reported_early")
        .otherwise("arrivals")
    )
    lag = F.when(F.col("kind") == "arrivals", F.col("lag"))
    lag_bucket = F.col("minute")
    flight_count = F.col("flights")
    lag_histogram = (
        _with_arrival_leg(records, hub)
        .filter(ARRIVAL.completed())
        .groupBy(*FLIGHT_KEY)
        .agg(F.min_by(report, F.struct(*OBSERVATION_ORDER)).alias("report"))
        .select(airline_code().alias("airline_iata"), "report.*")
        .withColumn("kind", category)
        .groupBy("airline_iata", "kind", F.ceil(lag).alias("minute"))
        .agg(
            F.count("*").alias("flights"),
            F.sum(minutes_to_micros(lag)).alias("micros"),
            F.max(lag).alias("longest"),
        )
    )

    def count_flights_where(condition: Column) -> Column:
        return F.sum(F.when(condition, flight_count).otherwise(0))

    counts = {
        name: count_flights_where(F.col("kind") == name)
        for name in ("arrivals", "before_first_poll", "reported_early")
    }
    percentiles = F.percentile(lag_bucket, [0.5, 0.9], flight_count)
    return lag_histogram.groupBy("airline_iata").agg(
        *[count.alias(name) for name, count in counts.items()],
        round_metric(
            mean_minutes_from_total(F.sum("micros"), counts["arrivals"])
        ).alias("avg_lag_min"),
        percentiles[0].alias("p50_lag_min"),
        percentiles[1].alias("p90_lag_min"),
        F.max("longest").alias("max_lag_min"),
        round_metric(
            percent(count_flights_where(lag_bucket <= 60), counts["arrivals"])
        ).alias("within_hour_pct"),
    )


def reconcile_flights(
    records: DataFrame,
    page_records: DataFrame,
    flights: DataFrame,
    hub: str = DEFAULT_HUB,
) -> DataFrame:
    """Reconcile each flight in the raw ``records`` or extracted ``page_records`` against the stored flight.

    The ``verdict`` is missing, differs or equal, based on the flight's latest observation. When poll times tie,
    raw records take precedence over page records.
    """
    is_record = F.col("is_record")

    def to_observations(df: DataFrame, from_records: bool, *order_by: str) -> DataFrame:
        sort_key = F.array(*[F.col(name).cast("bigint") for name in order_by])
        return df.select(
            "polled_at",
            F.lit(from_records).alias("is_record"),
            sort_key.alias("place"),
            *FEED_COLUMNS,
        )

    page_observations = to_observations(
        page_records, False, "poll_id", *PAGE_RECORD_ORDER
    )
    observations = to_observations(flatten_records(records), True, "record_id").union(
        page_observations
    )
    valid_observations = clean_records(observations, VALIDATION_COLUMNS).filter(
        is_valid(hub)
    )
    seen_in = (
        F.when(F.every(is_record), "records")
        .when(F.some(is_record), "both")
        .otherwise("pages")
    )
    latest_observations = last_per_key(
        valid_observations,
        FLIGHT_KEY,
        ["polled_at", "is_record", "place"],
        seen_in=seen_in,
    )

    is_stored = F.col("stored").isNotNull()
    compare_cols = [name for name in FEED_COLUMNS if name not in FLIGHT_KEY]
    differences = [
        F.when(is_stored & ~F.col(name).eqNullSafe(F.col("stored")[name]), name)
        for name in compare_cols
    ]
    match_status = (
        F.when(~is_stored, "missing")
        .when(F.coalesce(*differences).isNull(), "equal")
        .otherwise("differs")
    )
    stored_flights = flights.select(
        *FLIGHT_KEY, F.struct("id", *compare_cols).alias("stored")
    )
    return (
        clean_records(latest_observations, DETAIL_COLUMNS)
        .join(stored_flights, FLIGHT_KEY, "left")
        .select(
            *FLIGHT_KEY,
            "seen_in",
            F.col("polled_at").alias("last_seen"),
            F.col("stored.id").alias("stored_id"),
            match_status.alias("verdict"),
            F.array_compact(F.array(*differences)).alias("differing_columns"),
        )
    )


def load_counts(
    records: DataFrame, flights: DataFrame, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Build the load log, with counts of received, extracted, valid, inserted and skipped records per poll."""
    required_cols = [
        "record_id",
        "poll_id",
        "polled_at",
        "direction",
        "flight_status",
        *VALIDATION_COLUMNS,
    ]
    flat_records = repartition_by_row_count(
        flatten_records(records).select(*required_cols), ["record_id"]
    )
    received_counts = flat_records.groupBy("poll_id").agg(
        F.min("polled_at").alias("polled_at"),
        F.count_distinct("record_id").alias("received"),
    )
    extracted_records = clean_records(
        dedupe_observations(flat_records).drop("flight_status", "copies")
    )
    validation_counts = extracted_records.groupBy("poll_id").agg(
        F.count("*").alias("extracted"), F.count_if(is_valid(hub)).alias("valid")
    )
    observations = extracted_records.filter(is_valid(hub)).select(
        *FLIGHT_KEY, *OBSERVATION_ORDER, "poll_id"
    )
    inserted_counts = (
        first_per_key(observations, FLIGHT_KEY, OBSERVATION_ORDER)
        .join(flights, FLIGHT_KEY, "left_anti")
        .groupBy("poll_id")
        .agg(F.count("*").alias("inserted"))
    )
    return (
        received_counts.join(validation_counts, "poll_id")
        .join(inserted_counts, "poll_id", "left")
        .fillna(0, "inserted")
        .withColumn("skipped", F.col("valid") - F.col("inserted"))
    )


def _with_arrival_leg(records: DataFrame, hub: str) -> DataFrame:
    """Return valid observations with the base view's derived arrival columns."""
    observations = get_valid_observations(
        records, hub, ["flight_status", ARRIVAL.scheduled, ARRIVAL.actual]
    )
    return observations.withColumns(
        {"ops_status_normalized": operational_status(), **ARRIVAL.derived_columns()}
    )
