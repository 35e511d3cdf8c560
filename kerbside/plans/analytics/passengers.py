"""Passenger reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    first,
    lit,
    struct,
    when,
)

from kerbside.functions.clock import utc_date, week_start
from kerbside.functions.events import earned, any_has_status, has_status
from kerbside.functions.exact import percent
from kerbside.operators.dedup import all_not_null
from kerbside.plans.rides import distinct_events


def passenger_summary(events: DataFrame) -> DataFrame:
    """Build the passenger dimension: activity, cancellations, spending and most frequent driver."""
    passenger_events = events.filter(all_not_null(["passenger_id"]))
    rides = passenger_events.groupBy("passenger_id", "ride_id").agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        any_has_status("completed").alias("completed"),
        any_has_status("cancelled").alias("cancelled"),
    )
    activity = rides.groupBy("passenger_id").agg(
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        count("*").alias("ride_count"),
        count_if("completed").alias("completed_count"),
        count_if("cancelled").alias("cancelled_count"),
    )

    completions = distinct_events(
        passenger_events.filter(has_status("completed")),
        "passenger_id",
        "driver_id",
        earned().alias("paid"),
    )
    by_driver = completions.groupBy("passenger_id", "driver_id").agg(
        count("*").alias("rides"), F.sum("paid").alias("paid")
    )
    driver_sort_key = when(
        all_not_null(["driver_id"]), struct(-col("rides"), "driver_id")
    )
    spending = by_driver.groupBy("passenger_id").agg(
        F.sum("paid").alias("spend"),
        F.min(driver_sort_key)["driver_id"].alias("top_driver_id"),
    )
    summary = activity.join(spending, "passenger_id", "left")
    return summary.withColumn("spend", coalesce("spend", lit(0.0)))


def retention(events: DataFrame) -> DataFrame:
    """Compute weekly passenger retention, with cohorts based on the first completed ride's week."""
    # collect_set is bounded to one date per week for each passenger, regardless of ride count.
    active_weeks = (
        events.filter(has_status("completed") & all_not_null(["passenger_id"]))
        .groupBy("passenger_id")
        .agg(collect_set(week_start(utc_date("event_time"))).alias("weeks"))
        .select(array_min("weeks").alias("cohort_week"), explode("weeks").alias("week"))
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    cohort_window = Window.partitionBy("cohort_week").orderBy("weeks_since")
    return (
        active_weeks.groupBy("cohort_week", weeks_since)
        .agg(count("*").alias("active_count"))
        .withColumn("cohort_size", first("active_count").over(cohort_window))
        .withColumn("retention_pct", percent("active_count", "cohort_size"))
    )
