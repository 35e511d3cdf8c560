"""Entry points that run each report on the event history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.analytics import (
    activity,
    drivers,
    geography,
    lifecycle,
    passengers,
    revenue,
    supply,
)
from kerbside.sources.dataset import Dataset
from kerbside.sources.scratch import scratch_folder


def ride_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ride, with its stage timestamps and latest state."""
    return lifecycle.ride_lifecycle(Dataset(spark, data_dir).events())


def status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides that reach each funnel stage, by request date."""
    return lifecycle.status_funnel(Dataset(spark, data_dir).events())


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of each status transition."""
    return lifecycle.status_transitions(Dataset(spark, data_dir).events())


def pickup_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pickup wait time percentiles by weekday and hour."""
    return lifecycle.pickup_wait_percentiles(Dataset(spark, data_dir).events())


def active_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per hour, which gives the required fleet size."""
    return lifecycle.active_trips(Dataset(spark, data_dir).events())


def rebooking_after_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each cancellation was rebooked and whether the new ride was completed."""
    return lifecycle.rebookings(Dataset(spark, data_dir).events())


def demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request counts and cancellation rates by grid cell and hour of day."""
    return geography.demand_heatmap(Dataset(spark, data_dir).events())


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, passengers, revenue and distance by origin and destination zone."""
    return geography.trip_flows(Dataset(spark, data_dir).events())


def nearby_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the drivers with a recent drop-off near each request."""
    return supply.nearby_supply(Dataset(spark, data_dir).events())


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arbitrarily shaped clusters of cells with high request density."""
    return geography.pickup_hotspots(Dataset(spark, data_dir).events())


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cells by PageRank over trip flows to show where vehicles accumulate in the long run."""
    return geography.cell_flow_rank(Dataset(spark, data_dir).events())


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, rides, drivers and passengers by day, month, year and overall."""
    return revenue.rollup(Dataset(spark, data_dir).events())


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with seven-day and month-to-date totals and a week-over-week ratio."""
    return revenue.trend(Dataset(spark, data_dir).events())


def driver_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten drivers by revenue."""
    return drivers.leaderboard(Dataset(spark, data_dir).events())


def driver_rolling_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's rolling and lifetime mean rating over time."""
    return drivers.rolling_ratings(Dataset(spark, data_dir).events())


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's shifts and the revenue per shift."""
    return drivers.shifts(Dataset(spark, data_dir).events())


def driver_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping trips by the same driver, which suggest a shared account."""
    return drivers.overlapping_trips(Dataset(spark, data_dir).events())


def repeat_pair_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of drivers and passengers linked by repeated rides."""
    return drivers.repeat_pair_rings(Dataset(spark, data_dir).events())


def passenger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's activity, spending and most frequent driver."""
    return passengers.passenger_summary(Dataset(spark, data_dir).events())


def passenger_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passenger retention rates by weekly cohort."""
    return passengers.retention(Dataset(spark, data_dir).events())


def ride_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events for a deterministic 10% sample of rides."""
    return activity.sample_rides(Dataset(spark, data_dir).events())


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate active rides, drivers and passengers."""
    events = Dataset(spark, data_dir).events()
    path = scratch_folder(spark, "daily-sketches")
    return activity.active_counts(activity.upsert_daily_sketches(events, path))
