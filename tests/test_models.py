"""Tests that models outperform simple baselines on held-out data without data leakage."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from kerbside.plans.models import demand, queries, ratings, routes
from kerbside.plans.models.queries import FORECAST_WEEK, SCORE_FROM
from kerbside.sources.dataset import Dataset
from kerbside.statements import expand_statements
from tests.comparing import assert_same_rows, run_sql
from tests.rows import make_event, make_df

# Labelled examples per model: ride ID, train/test split timestamp, any other columns, then label.
LABEL_QUERIES = {
    "fare_model": """
        SELECT ride_id, event_time, fare FROM ($distinct_events)
        WHERE status = 'completed' AND fare BETWEEN 8 AND 120 AND from_city AND to_city""",
    "trip_time_model": """
        SELECT ride_id, started_at,
               (epoch_us(completed_at) - epoch_us(started_at)) / 6e7 AS trip_minutes
        FROM ($plausible_trips) WHERE km IS NOT NULL""",
    "cancellation_model": """
        SELECT ride_id, event_time AS requested_at, cancelled
        FROM ($first_requests) WHERE from_city""",
    "rating_model": """
        SELECT ride_id, event_time, driver_id, passenger_id, rating FROM ($distinct_events)
        WHERE status = 'completed' AND rating BETWEEN 1 AND 5
          AND driver_id IS NOT NULL AND passenger_id IS NOT NULL""",
}
PREDICTION_RANGES = {
    "fare_model": (8, 120),
    "trip_time_model": (0.1, 360),
    "cancellation_model": (0, 1),
    "rating_model": (1, 5),
}
KM_PER_DEGREE = [111.2, 101.9]


def _get_labels_and_predictions(
    spark, data_dir: str, name: str
) -> tuple[pd.Series, pd.Series, pd.Series]:
    """Validate the scored rows and return training labels, held-out labels and predictions."""
    examples = run_sql(expand_statements(LABEL_QUERIES[name]), data_dir)
    is_holdout = (examples.column(1).to_pandas() >= SCORE_FROM).to_numpy()
    result = getattr(queries, name)(spark, data_dir).toArrow()
    assert_same_rows(result.select(examples.column_names), examples.filter(is_holdout))
    scored_pdf = result.to_pandas()
    assert scored_pdf.iloc[:, -1].between(*PREDICTION_RANGES[name]).all()
    train_pdf = examples.filter(~is_holdout).to_pandas()
    return train_pdf.iloc[:, -1], scored_pdf.iloc[:, -2], scored_pdf.iloc[:, -1]


@pytest.mark.parametrize(
    "name, ratio", [("fare_model", 0.25), ("trip_time_model", 0.4)]
)
def test_route_models_beat_median_baseline(spark, sample_dir, name, ratio):
    train_labels, actual, predicted = _get_labels_and_predictions(
        spark, sample_dir, name
    )
    assert (actual - predicted).abs().mean() <= ratio * (
        actual - train_labels.median()
    ).abs().mean()


def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    _, cancelled, probabilities = _get_labels_and_predictions(
        spark, sample_dir, "cancellation_model"
    )
    concordance = np.sign(
        np.subtract.outer(
            probabilities[cancelled].to_numpy(), probabilities[~cancelled].to_numpy()
        )
    )
    assert (concordance.mean() + 1) / 2 >= 0.63
    assert abs(probabilities.mean() - cancelled.mean()) <= 0.05


def test_rating_model_beats_mean_baseline(spark, sample_dir):
    train_labels, actual, predicted = _get_labels_and_predictions(
        spark, sample_dir, "rating_model"
    )
    assert np.linalg.norm(actual - predicted) <= 0.85 * np.linalg.norm(
        actual - train_labels.mean()
    )


@pytest.mark.parametrize("name", LABEL_QUERIES)
def test_models_score_edge_case_rows(spark, awkward_dir, name):
    assert len(_get_labels_and_predictions(spark, awkward_dir, name)[2]) > 0


def _make_ride_events(ride_id: str, day: str, **overrides) -> list[dict]:
    route = {
        "origin_lat": -23.5,
        "origin_lon": -46.6,
        "dest_lat": -23.6,
        "dest_lon": -46.5,
    }
    fields = (
        route
        | {"driver_id": ride_id, "passenger_id": ride_id, "fare": 20.0, "rating": 4.0}
        | overrides
    )
    status_times = {"requested": "08:00", "in_progress": "08:10", "completed": "08:30"}
    return [
        make_event(ride_id, status, f"{day}T{time}", **fields)
        for status, time in status_times.items()
    ]


@pytest.mark.parametrize("earlier_rides", [0, 1])
def test_predictions_are_finite_with_little_or_no_training_data(spark, earlier_rides):
    events_df = make_df(
        spark,
        _make_ride_events("old", "2026-01-01") * earlier_rides
        + _make_ride_events("new", "2026-01-20"),
    )
    route_models = (
        routes.estimate_fares,
        routes.estimate_trip_times,
        routes.estimate_cancellations,
    )
    for model in (*route_models, ratings.predict_ratings):
        (scored_row,) = model(events_df, SCORE_FROM).collect()
        assert np.isfinite(scored_row[-1])


def test_fare_model_has_no_target_leakage(spark, sample_dir):
    events_df = Dataset(spark, sample_dir).events()
    fare = col("fare")
    perturbed_fare = when(col("event_time") >= SCORE_FROM, 128 - fare).otherwise(fare)
    original_df, perturbed_df = (
        routes.estimate_fares(df, SCORE_FROM).drop("fare")
        for df in (events_df, events_df.withColumn("fare", perturbed_fare))
    )
    assert_same_rows(original_df, perturbed_df)


@pytest.mark.parametrize(
    "folder, ratio", [("large_sample_dir", 0.75), ("awkward_dir", 1.5)]
)
def test_forecast_meets_relative_mae_threshold_without_leakage(
    spark, request, folder, ratio
):
    data_dir = request.getfixturevalue(folder)
    sql = expand_statements("SELECT event_time FROM ($first_requests)")
    request_times = run_sql(sql, data_dir)["event_time"].to_pandas()
    hour_offsets = ((request_times - FORECAST_WEEK) // dt.timedelta(hours=1)).to_numpy()
    actual = np.bincount(
        hour_offsets[(0 <= hour_offsets) & (hour_offsets < 168)], minlength=168
    )
    baseline = ((-672 <= hour_offsets) & (hour_offsets < 0)).sum() / 672

    forecast_df = queries.demand_forecast(spark, data_dir)
    forecast_pdf = forecast_df.toArrow().sort_by("hour_start").to_pandas()
    assert list(forecast_pdf.request_count) == list(actual)
    assert (
        np.abs(forecast_pdf.forecast_count - actual).mean()
        <= ratio * np.abs(baseline - actual).mean()
    )

    history_df = (
        Dataset(spark, data_dir).events().where(col("event_time") < FORECAST_WEEK)
    )
    history_only_forecast_df = demand.forecast_week(history_df, FORECAST_WEEK)
    assert_same_rows(
        history_only_forecast_df.drop("request_count"),
        forecast_df.drop("request_count"),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_pickup_clusters_are_compact_converged_and_use_nearest_centroid(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    result = queries.pickup_clusters(spark, data_dir).toArrow()
    sql = expand_statements(
        "SELECT ride_id, origin_lat, origin_lon FROM ($first_requests) WHERE from_city"
    )
    assert_same_rows(result.select([0, 1, 2]), run_sql(sql, data_dir))

    pickups_pdf = result.to_pandas()
    points = pickups_pdf[["origin_lat", "origin_lon"]].to_numpy() * KM_PER_DEGREE
    assigned_centroids = (
        pickups_pdf[["centre_lat", "centre_lon"]].to_numpy() * KM_PER_DEGREE
    )
    centroids = np.unique(assigned_centroids, axis=0)
    assert (
        len(centroids)
        == pickups_pdf.cluster_id.nunique()
        == min(20, len(np.unique(points, axis=0)))
    )

    squared_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
    updated_centroids = (
        pd.DataFrame(points)
        .groupby(pickups_pdf.cluster_id)
        .transform("mean")
        .to_numpy()
    )
    assert np.allclose(
        squared_distances, ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert squared_distances.sum() <= 0.08 * ((points - points.mean(axis=0)) ** 2).sum()
    assert (
        (points - updated_centroids) ** 2
    ).sum() >= 0.95 * squared_distances.sum() - 1e-12
