"""Definitions of the six gold tables.

Silver rows are counted without deduplication. Duplicate events and rides with multiple terminal
events are left for the uniqueness checks to report.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lead,
    try_divide,
)

from kerbside.functions.clock import date_parts, utc_date, utc_hour
from kerbside.functions.events import has_status, is_paid_completion
from kerbside.functions.exact import (
    finite_or_null,
    rounded_mean,
    rounded_percent,
    rounded_sum,
    partial_aggregates,
)
from kerbside.operators.dedup import all_not_null
from kerbside.schemas import DATE_PARTS, ROUTE_FIELDS


def completed_rides(events: DataFrame, *more: Column) -> DataFrame:
    """Build the revenue fact table: completion events with a driver and a fare.

    ``more`` specifies additional columns to select.
    """
    is_billable = has_status("completed") & all_not_null(
        ["ride_id", "driver_id", "fare"]
    )
    return events.filter(is_billable).select(
        "ride_id",
        "driver_id",
        "passenger_id",
        col("event_time").alias("completed_at"),
        "fare",
        "rating",
        *ROUTE_FIELDS,
        *date_parts(utc_date("event_time"), "bigint"),
        *more,
    )


def cancelled_rides(events: DataFrame) -> DataFrame:
    """Build the cancellation fact table, including cancellations before driver assignment."""
    return events.filter(has_status("cancelled") & all_not_null(["ride_id"])).select(
        "ride_id",
        "driver_id",
        "passenger_id",
        col("event_time").alias("cancelled_at"),
        "origin_lat",
        "origin_lon",
        *date_parts(utc_date("event_time"), "bigint"),
    )


def driver_summary(completed: DataFrame) -> DataFrame:
    """Build the driver dimension: ride count, revenue, mean fare and mean rating.

    Supports batch and streaming DataFrames.
    """
    ride_count = count("*").alias("ride_count")
    return completed.groupBy("driver_id").agg(
        ride_count, *_driver_metrics(from_subtotals=False)
    )


def aggregate_driver_days(completed: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute exact subtotals per driver and day, which roll up into the driver dimension."""
    by_day = completed.groupBy("driver_id", *DATE_PARTS)
    return by_day.agg(
        *partial_aggregates("fare"), *partial_aggregates("rating"), *aggregates
    )


def driver_summary_from_days(
    daily_subtotals: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute the same result as ``driver_summary`` from ``aggregate_driver_days`` output."""
    ride_count = F.sum("fare_count").alias("ride_count")
    return daily_subtotals.groupBy("driver_id").agg(
        ride_count, *_driver_metrics(from_subtotals=True), *aggregates
    )


def _driver_metrics(from_subtotals: bool) -> list[Column]:
    return [
        rounded_sum("fare", from_subtotals).alias("revenue"),
        rounded_mean("fare", from_subtotals).alias("avg_fare"),
        rounded_mean("rating", from_subtotals).alias("avg_rating"),
    ]


def driver_ratings(completed: DataFrame) -> DataFrame:
    """Return each rated driver's rating count, mean, min and max, highest mean first."""
    return (
        completed.filter(all_not_null(["rating"]))
        .groupBy("driver_id")
        .agg(
            count("*").alias("rating_count"),
            rounded_mean("rating").alias("avg_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .orderBy(desc("avg_rating"), "driver_id")
    )


def hourly_demand(events: DataFrame) -> DataFrame:
    """Count events, completions and cancellations by hour of day across all dates."""
    return (
        events.filter(all_not_null(["event_time"]))
        .groupBy(utc_hour("event_time").cast("bigint").alias("hour_of_day"))
        .agg(
            count("*").alias("event_count"),
            count_if(has_status("completed")).alias("completed_count"),
            count_if(has_status("cancelled")).alias("cancelled_count"),
        )
        .orderBy("hour_of_day")
    )


def daily_cancellation_rate(events: DataFrame) -> DataFrame:
    """Compute daily event, distinct ride and cancellation counts, and the cancellation percentage.

    A ride that spans midnight counts on both days, and duplicate cancellations can push the rate
    above 100%.
    """
    daily = events.groupBy(utc_date("event_time").alias("date")).agg(
        count("*").alias("event_count"),
        count_distinct("ride_id").alias("ride_count"),
        count_if(has_status("cancelled")).alias("cancelled_count"),
    )
    rate = rounded_percent("cancelled_count", "ride_count")
    return daily.select(
        *date_parts("date", "bigint"),
        *daily.columns[1:],
        rate.alias("cancellation_pct"),
    ).orderBy(*DATE_PARTS)


def driver_summary_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 driver dimension with running totals as of each active day.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the
    current version). The window processes one row per driver and day, regardless of ride volume.
    """
    rating = finite_or_null("rating")
    driver_window = Window.partitionBy("driver_id").orderBy("valid_from")
    daily = (
        events.filter(is_paid_completion())
        .groupBy("driver_id", utc_date("event_time").alias("valid_from"))
        .agg(
            count("*").alias("rides"),
            F.sum("fare").alias("fares"),
            F.sum(rating).alias("stars"),
            count(rating).alias("ratings"),
        )
    )
    ride_count, revenue, rating_sum, rating_count = (
        F.sum(name).over(driver_window) for name in daily.columns[2:]
    )
    return daily.select(
        "driver_id",
        "valid_from",
        lead("valid_from").over(driver_window).alias("valid_to"),
        ride_count.alias("ride_count"),
        revenue.alias("revenue"),
        try_divide(rating_sum, rating_count).alias("avg_rating"),
    )
