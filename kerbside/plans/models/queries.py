"""Entry points that train and score each model on the event history in a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.models import demand, ratings, routes
from kerbside.sources.dataset import Dataset

# Models train on events before this cutoff and score events at or after it.
SCORE_FROM = dt.datetime(2026, 1, 12, tzinfo=dt.timezone.utc)
FORECAST_WEEK = dt.datetime(2026, 1, 19, tzinfo=dt.timezone.utc)


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted fares for rides in the scoring period."""
    return routes.estimate_fares(Dataset(spark, data_dir).events(), SCORE_FROM)


def trip_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted durations for trips in the scoring period."""
    return routes.estimate_trip_times(Dataset(spark, data_dir).events(), SCORE_FROM)


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted cancellation probability for each request in the scoring period."""
    return routes.estimate_cancellations(Dataset(spark, data_dir).events(), SCORE_FROM)


def adjusted_driver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's rating, adjusted for passenger bias and sample size."""
    return ratings.adjusted_ratings(Dataset(spark, data_dir).events())


def rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted ratings for rides in the scoring period."""
    return ratings.predict_ratings(Dataset(spark, data_dir).events(), SCORE_FROM)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one week of hourly request counts with forecasts based on the preceding weeks."""
    return demand.forecast_week(Dataset(spark, data_dir).events(), FORECAST_WEEK)


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request to the nearest of 20 waiting points found by clustering origins."""
    return demand.assign_waiting_points(Dataset(spark, data_dir).events())
