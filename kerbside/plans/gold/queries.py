"""Queries that build and maintain the gold tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.clock import partition_date_in
from kerbside.plans.gold import incremental, refresh, tables
from kerbside.plans.maintenance import changes
from kerbside.sources.dataset import Dataset
from kerbside.sources.frames import replace_table
from kerbside.sources.scratch import scratch_folder


def completed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue fact table: completion events with a driver and a fare."""
    return tables.completed_rides(Dataset(spark, data_dir).events())


def cancelled_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cancellation fact table, with one row per cancellation event."""
    return tables.cancelled_rides(Dataset(spark, data_dir).events())


def driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride count, revenue, mean fare and mean rating per driver."""
    return tables.driver_summary(completed_rides(spark, data_dir))


def driver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated drivers in descending order of mean rating."""
    return tables.driver_ratings(completed_rides(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts by hour of day."""
    return tables.hourly_demand(Dataset(spark, data_dir).events())


def daily_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cancellations as a percentage of rides."""
    return tables.daily_cancellation_rate(Dataset(spark, data_dir).events())


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all six gold tables and report each one's row count and source row coverage."""
    events = Dataset(spark, data_dir).events()
    return refresh.compute_coverage(
        refresh.refresh_gold(events, scratch_folder(spark, "gold"))
    )


def driver_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each driver's running totals as of each active day."""
    versions = tables.driver_summary_history(Dataset(spark, data_dir).events())
    return replace_table(versions, scratch_folder(spark, "driver-history"))


def daily_rate_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily cancellation rate, then recompute only the dates with new outbox events."""
    dataset = Dataset(spark, data_dir)
    history = dataset.as_silver().read()
    daily_rate = incremental.DailyCancellationRateTable(
        spark, scratch_folder(spark, "summaries")
    )
    daily_rate.rebuild(history)
    refreshed_dates = daily_rate.update(
        history, changes.new_events(history, dataset.outbox())
    )
    return daily_rate.table.read().withColumn(
        "refreshed", partition_date_in(refreshed_dates)
    )


def driver_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the driver dimension, then upsert the drivers affected by outbox changes."""
    dataset = Dataset(spark, data_dir)
    history = dataset.as_silver(distinct=True).read()
    dimension = incremental.DriverSummaryTable(
        spark, scratch_folder(spark, "summaries")
    )
    dimension.rebuild(history)
    dimension.update(history, changes.changed_events(history, dataset.outbox()))
    return dimension.table.read()
