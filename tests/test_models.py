"""Test model accuracy on holdout flights and check for data leakage."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from offblock.models import late_arrival
from offblock.models.anomalies import detect_kpi_anomalies
from offblock.models.route_clusters import (
    PROFILE_START_HOURS,
    cluster_routes,
    route_profiles,
)
from offblock.plans import models
from offblock.plans.common import DEFAULT_AS_OF
from offblock.sources.inputs import input_path
from tests.building import DAY, HOUR, NOON, make_base_df, flight, make_input_df, metric
from tests.comparing import run_duckdb, run_reference_sql, to_sorted_tuples

HOLDOUT_CUTOFF = DEFAULT_AS_OF - models.HOLDOUT_PERIOD


@pytest.fixture(scope="module")
def altered_dir(awkward_dir, tmp_path_factory):
    """A copy of the edge-case flights with the outcomes of all holdout flights changed."""
    output_dir = str(tmp_path_factory.mktemp("altered"))
    altered_sql = f"""
        SELECT * REPLACE (
            if(scheduled_departure >= '{HOLDOUT_CUTOFF}', actual_arrival + INTERVAL 5 HOUR, actual_arrival) AS actual_arrival,
            if(scheduled_departure >= '{HOLDOUT_CUTOFF}', 'diverted', flight_status) AS flight_status
        )
        FROM flights
    """
    pq.write_table(
        run_duckdb(awkward_dir, altered_sql), input_path(output_dir, "flights")
    )
    return output_dir


def load_holdout_flights(data_dir):
    flights = run_reference_sql(data_dir, "derived_flights").to_pandas()
    return (
        flights[flights.at_hub & (flights.scheduled_departure >= HOLDOUT_CUTOFF)]
        .set_index("id")
        .sort_index()
    )


def test_late_arrival_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    predictions_df = models.late_arrival_model(spark, sample_dir)
    predictions = predictions_df.toArrow().to_pandas().set_index("id").sort_index()
    flights = load_holdout_flights(sample_dir)
    assert predictions.index.equals(flights.index)
    assert predictions.late_probability.between(0, 1).all()
    assert predictions.late.notna().equals(
        flights.arr_points.notna() & flights.scheduled_arrival.notna()
    )

    labeled = predictions.dropna().astype({"late": bool})
    assert labeled.late.equals(flights.arr_points[labeled.index] == 0)
    pairwise_diffs = np.subtract.outer(
        labeled.late_probability[labeled.late].values,
        labeled.late_probability[~labeled.late].values,
    )
    auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert auc >= 0.65
    assert abs(labeled.late_probability.mean() - labeled.late.mean()) <= 0.08
    assert late_arrival.evaluate(predictions_df).area_under_roc == pytest.approx(
        auc, abs=0.002
    )


def test_arrival_delay_model_beats_departure_delay_baseline(spark, sample_dir):
    predictions = (
        models.arrival_delay_model(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .set_index("id")
        .sort_index()
    )
    assert predictions.index.equals(
        load_holdout_flights(sample_dir)
        .dropna(subset=["actual_departure", "scheduled_arrival"])
        .index
    )
    model_error = (
        (predictions.predicted_delay_min - predictions.arrival_delay_min).abs().median()
    )
    baseline_error = (
        (predictions.departure_delay_min - predictions.arrival_delay_min).abs().median()
    )
    assert model_error <= 0.8 * baseline_error


@pytest.mark.parametrize(
    ("query", "prediction"),
    [
        (models.late_arrival_model, "late_probability"),
        (models.arrival_delay_model, "predicted_delay_min"),
    ],
)
def test_predictions_are_finite_and_ignore_holdout_outcomes(
    spark, awkward_dir, altered_dir, query, prediction
):
    before = dict(query(spark, awkward_dir).select("id", prediction).collect())
    after = dict(query(spark, altered_dir).select("id", prediction).collect())
    assert all(map(math.isfinite, before.values()))
    assert after == pytest.approx(before)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (models.late_arrival_model, 0),
        (models.arrival_delay_model, 0),
        (models.route_profile_clusters, 0),
        (models.kpi_anomalies, 0),
        (models.congestion_forecast, 336),
    ],
)
def test_models_handle_empty_input(spark, empty_dir, query, rows):
    assert len(query(spark, empty_dir).collect()) == rows


def test_congestion_forecast_beats_global_mean_baseline(spark, sample_dir):
    forecast = models.congestion_forecast(spark, sample_dir).toArrow().to_pandas()
    movements = run_reference_sql(sample_dir, "hub_movements").to_pandas()
    for leg, leg_movements in movements.groupby("leg"):
        hourly = forecast[forecast.leg == leg].set_index("hour_start").sort_index()
        actuals = (
            leg_movements.groupby(leg_movements.scheduled_at.dt.floor("h"))
            .delay_min.agg(["size", "mean"])
            .reindex(hourly.index)
        )
        assert list(hourly.index) == [
            HOLDOUT_CUTOFF + offset * HOUR for offset in range(168)
        ]
        np.testing.assert_allclose(
            hourly[["flights", "avg_delay_min"]], actuals.fillna({"size": 0}), atol=1e-9
        )

        history = leg_movements[leg_movements.scheduled_at < HOLDOUT_CUTOFF]
        mean_count = len(history) / (
            (HOLDOUT_CUTOFF - history.scheduled_at.min().floor("h")) / HOUR
        )
        assert (hourly.forecast_flights - hourly.flights).abs().sum() <= 0.75 * (
            mean_count - hourly.flights
        ).abs().sum()
        model_error, baseline_error = (
            ((predicted - hourly.avg_delay_min).abs() * hourly.flights).sum()
            for predicted in (hourly.forecast_delay_min, history.delay_min.mean())
        )
        assert model_error < baseline_error


def test_route_clusters_are_compact(spark, sample_dir):
    routes = (
        models.route_profile_clusters(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .set_index("route")
        .sort_index()
    )
    flights = (
        run_reference_sql(sample_dir, "enrich_flights")
        .to_pandas()
        .dropna(subset=["route", "actual_departure"])
    )
    flights = flights.groupby("route").filter(lambda group: len(group) >= 30)
    excess_delay = flights.departure_delay_min - flights.groupby(
        "route"
    ).departure_delay_min.transform("mean")
    features = routes[list(PROFILE_START_HOURS)].to_numpy()
    expected = (
        excess_delay.groupby([flights.route, flights.dep_hour // 6])
        .mean()
        .unstack(fill_value=0)
    )
    np.testing.assert_allclose(features, expected, atol=1e-9)

    centroids = routes.groupby("cluster")[list(PROFILE_START_HOURS)].mean()
    squared_distances = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == routes.cluster).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(routes)), routes.cluster].sum()
        <= 0.8 * ((features - features.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    ("noon_delays", "clusters"),
    [([0, 0], 1), ([0, 9, 9], 2), ([0, 0, 0.1, 0.2, 5000], 4)],
)
def test_distinct_profiles_get_separate_clusters_up_to_k(spark, noon_delays, clusters):
    flights = [
        flight(
            f"AB{route}",
            NOON - day * DAY - is_early * 6 * HOUR,
            0 if is_early else delay,
            arr_iata=f"R{route}",
        )
        for route, delay in enumerate(noon_delays)
        for day in range(15)
        for is_early in (0, 1)
    ]
    routes = to_sorted_tuples(
        cluster_routes(route_profiles(make_base_df(spark, flights))).select(
            "cluster", "excess_12"
        )
    )
    assert len(routes) == len(noon_delays)
    assert sorted(cluster for cluster, _ in set(routes)) == list(range(clusters))


def test_anomaly_detection_flags_spikes_but_not_drift_or_level_shifts(spark):
    series = {
        "drifts": [70 + 0.5 * step for step in range(30)],
        "shifts": [70.0] * 15 + [90.0] * 15,
        "spikes": [70 + 0.5 * step + 20 * (step == 12) for step in range(30)],
        "wakes": [80.0] * 29 + [40.0],
    }
    history = [
        metric(value, NOON + step * HOUR, name)
        for name in series
        for step, value in enumerate(series[name])
    ]
    anomalies_df = detect_kpi_anomalies(
        make_input_df(spark, "kpi_metrics", history)
    ).select("airline_iata", "calculated_at")
    assert to_sorted_tuples(anomalies_df) == [
        ("spikes", NOON + 12 * HOUR),
        ("wakes", NOON + 29 * HOUR),
    ]
