"""Driver reports. A single fleet account can cause heavy skew, so work is partitioned by time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    substr,
    try_divide,
    when,
)

from kerbside.functions.clock import HOUR, elapsed_micros, slot, utc_date, week_start
from kerbside.functions.events import (
    first_value_for_status,
    has_status,
    is_paid_completion,
    is_rated_completion,
)
from kerbside.functions.exact import cents, strict_integer_sum
from kerbside.operators.dedup import all_not_null, with_dedup_weight
from kerbside.operators.graph import connected_components
from kerbside.operators.intervals import overlap_counts
from kerbside.operators.joins import lookup_join
from kerbside.operators.ordered import label_sessions, running_totals, trailing_mean
from kerbside.operators.slices import time_slices
from kerbside.plans.rides import distinct_events, build_trips
from kerbside.schemas import EVENT_KEY
from kerbside.sources.scratch import materialize


def leaderboard(events: DataFrame, places: int = 10) -> DataFrame:
    """Return each week's top drivers by revenue, with their revenue share. Ties share a rank.

    Spark applies the rank limit in every task before the shuffle, so only top-N candidates reach
    each week's task. Revenue in cents that overflows a 64-bit integer is null and ranks last.
    """
    weekly_revenue = materialize(
        events.filter(is_paid_completion())
        .groupBy(week_start(utc_date("event_time")).alias("week_start"), "driver_id")
        .agg(
            count("*").alias("ride_count"),
            strict_integer_sum(cents("fare")).alias("revenue_cents"),
        )
    )
    rank = F.rank().over(
        Window.partitionBy("week_start").orderBy(desc("revenue_cents"))
    )
    top_drivers = weekly_revenue.withColumn("week_rank", rank).filter(
        col("week_rank") <= places
    )
    totals = weekly_revenue.groupBy("week_start").agg(
        strict_integer_sum(col("revenue_cents")).alias("week_cents")
    )
    return lookup_join(top_drivers, totals, ["week_start"]).select(
        "week_start",
        "driver_id",
        "week_rank",
        "ride_count",
        "revenue_cents",
        try_divide("revenue_cents", "week_cents").alias("revenue_share"),
    )


def rolling_ratings(events: DataFrame, length: int = 50) -> DataFrame:
    """Return each rating with the driver's cumulative mean and mean of the last ``length`` ratings."""
    ratings = distinct_events(
        events.filter(is_rated_completion()), "driver_id", "rating"
    )
    cumulative_ratings = running_totals(
        ratings,
        ["driver_id"],
        ["event_time", "ride_id"],
        time_slices(ratings, ["driver_id"], "event_time"),
        {"rating_number": lit(1), "stars": col("rating")},
    )
    lifetime_mean = col("stars") / col("rating_number")
    return (
        trailing_mean(
            cumulative_ratings,
            ["driver_id"],
            "rating_number",
            "rating",
            length,
            "rolling_rating",
        )
        .withColumn("lifetime_rating", lifetime_mean)
        .drop("stars")
    )


def shifts(events: DataFrame, longest_break: int = 2 * HOUR) -> DataFrame:
    """Sessionize each driver's events into shifts, with ride count, revenue and revenue per hour."""
    driver_events = events.filter(all_not_null(["driver_id"]))
    fares = distinct_events(
        driver_events.filter(is_paid_completion()),
        "driver_id",
        col("fare").alias("earned"),
    )
    join_keys = ["driver_id", "slot"]
    ride_slot_totals = (
        with_dedup_weight(driver_events, [*EVENT_KEY, "driver_id"])
        .unionByName(fares, allowMissingColumns=True)
        .withColumn("slot", slot("event_time", longest_break))
        .groupBy(*join_keys, "ride_id")
        .agg(F.sum("weight").alias("events"), F.sum("earned").alias("earned"))
    )
    activity_intervals = driver_events.groupBy(
        "driver_id", slot("event_time", longest_break).alias("slot")
    ).agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    sessions = label_sessions(
        activity_intervals, ["driver_id"], "first", "last", longest_break
    )

    shift_hours = elapsed_micros("shift_start", "shift_end") / HOUR
    return (
        lookup_join(ride_slot_totals, sessions, join_keys)
        .groupBy("driver_id", col("session").alias("shift_start"))
        .agg(
            F.max("last").alias("shift_end"),
            F.sum("events").alias("event_count"),
            count_distinct("ride_id").alias("ride_count"),
            coalesce(F.sum("earned"), lit(0.0)).alias("revenue"),
        )
        .withColumn("revenue_per_hour", try_divide("revenue", shift_hours))
    )


def overlapping_trips(events: DataFrame) -> DataFrame:
    """Return trips that overlap other trips by the same driver, with the overlap count."""
    trips = build_trips(
        events, first_value_for_status("completed", "driver_id")
    ).filter(all_not_null(["driver_id"]))
    trip_intervals = materialize(
        trips.select("ride_id", "driver_id", "started_at", "completed_at")
    )
    return overlap_counts(trip_intervals, ["driver_id"], "started_at", "completed_at")


def repeat_pair_rings(events: DataFrame, fewest_rides: int = 4) -> DataFrame:
    """Group drivers and passengers who repeatedly ride together into rings (connected components).

    Each ring is identified by its smallest driver ID.
    """
    # Node IDs are prefixed with the member type; "d" makes drivers sort before passengers.
    edges = materialize(
        events.filter(
            has_status("completed") & all_not_null(["driver_id", "passenger_id"])
        )
        .groupBy("driver_id", "passenger_id")
        .agg(count_distinct("ride_id").alias("rides"))
        .filter(col("rides") >= fewest_rides)
        .selectExpr("concat('d', driver_id) as src", "concat('p', passenger_id) as dst")
    )
    is_driver = col("node").startswith("d")
    member_id = substr("node", lit(2))
    components = connected_components(edges)
    rings = components.groupBy("component").agg(
        F.min(when(is_driver, member_id)).alias("ring_id"),
        count_if(is_driver).alias("driver_count"),
        count_if(~is_driver).alias("passenger_count"),
    )
    degrees = (
        edges.select(explode(array("src", "dst")).alias("node")).groupBy("node").count()
    )
    return lookup_join(components.join(degrees, "node"), rings, ["component"]).select(
        when(is_driver, "driver").otherwise("passenger").alias("member_kind"),
        member_id.alias("member_id"),
        "ring_id",
        "driver_count",
        "passenger_count",
        col("count").alias("link_count"),
    )
