"""Ride lifecycle reports: status progression and the duration of each stage."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    struct,
    weekday,
    when,
)

from kerbside.functions.clock import MINUTE, SECOND, elapsed_micros, utc_date, utc_hour
from kerbside.functions.events import (
    first_value_for_status,
    first_time,
    has_status,
    last_non_null,
    last_time,
)
from kerbside.functions.exact import percent
from kerbside.operators.dedup import with_dedup_weight
from kerbside.operators.intervals import hourly_concurrency
from kerbside.operators.joins import lookup_join, asof_join_other_owner
from kerbside.operators.ordered import pair_with_previous
from kerbside.operators.percentiles import exact_percentiles
from kerbside.operators.slices import time_slices
from kerbside.plans.rides import distinct_events, build_trips
from kerbside.schemas import EVENT_KEY, ACTIVE_STATUSES, STATUSES
from kerbside.sources.scratch import materialize

FUNNEL_STAGES = [*ACTIVE_STATUSES, "completed"]

# Maps each status to the column holding the time a ride first reached it.
_STATUS_TIME_COLUMNS = {
    "requested": "requested_at",
    "accepted": "accepted_at",
    "arrived": "arrived_at",
    "in_progress": "started_at",
    "completed": "completed_at",
    "cancelled": "cancelled_at",
}


def ride_lifecycle(events: DataFrame) -> DataFrame:
    """Return each ride's first timestamp per status, latest state, and wait and trip durations."""
    rides = (
        with_dedup_weight(events, EVENT_KEY)
        .groupBy("ride_id")
        .agg(
            *[
                first_time(status).alias(name)
                for status, name in _STATUS_TIME_COLUMNS.items()
            ],
            last_non_null("status").alias("last_status"),
            *[
                last_non_null(name).alias(name)
                for name in ("driver_id", "passenger_id", "fare")
            ],
            F.sum("weight").alias("event_count"),
        )
    )
    return rides.withColumns(
        {
            "wait_seconds": elapsed_micros("requested_at", "arrived_at") / SECOND,
            "trip_seconds": elapsed_micros("started_at", "completed_at") / SECOND,
        }
    )


def status_funnel(events: DataFrame) -> DataFrame:
    """Count the rides that reach each funnel stage in order, by request date.

    If no two consecutive stages of a ride interleave in time, each stage's first and last
    timestamps determine the funnel depth. This resolves nearly all rides in one aggregation. Only
    the remaining rides need event-level joins.
    """
    stage_times = (
        events.filter(has_status(*FUNNEL_STAGES))
        .groupBy("ride_id")
        .agg(
            *[first_time(stage).alias(stage) for stage in FUNNEL_STAGES],
            *[last_time(stage).alias(f"last_{stage}") for stage in FUNNEL_STAGES[1:]],
        )
        .filter(col("requested").isNotNull())
    )
    unresolved_ride = when(col("depth").isNull(), struct("ride_id", "requested"))
    depth_counts = materialize(
        stage_times.withColumn("depth", _infer_funnel_depth())
        .groupBy(
            utc_date("requested").alias("request_date"),
            "depth",
            unresolved_ride.alias("unsettled"),
        )
        .agg(F.count("*").alias("rides"))
    )
    resolved_depths = _compute_funnel_depth(
        depth_counts.filter(col("depth").isNull()).select("unsettled.*"), events
    )
    stage_counts = [
        F.sum(when(col("depth") >= min_depth, col("rides")).otherwise(0)).alias(
            f"{stage}_count"
        )
        for min_depth, stage in enumerate(FUNNEL_STAGES, start=1)
    ]
    return (
        depth_counts.drop("unsettled")
        .unionByName(resolved_depths)
        .groupBy("request_date")
        .agg(*stage_counts)
        .withColumn("completion_pct", percent("completed_count", "requested_count"))
    )


def _infer_funnel_depth() -> Column:
    """Infer the number of stages reached from first and last timestamps; null if ambiguous."""
    depth = lit(len(FUNNEL_STAGES))
    for prev_depth, (prev_stage, stage) in reversed(
        list(enumerate(pairwise(FUNNEL_STAGES), start=1))
    ):
        depth = (
            when(col(stage) > col(prev_stage), depth)
            .when(col(f"last_{stage}") > col(prev_stage), None)
            .otherwise(prev_depth)
        )
    return depth


def _compute_funnel_depth(rides: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the funnel ``depth`` of the given rides by joining their events stage by stage."""
    stage_events = events.filter(has_status(*FUNNEL_STAGES[1:])).select(
        "ride_id", "status", "event_time"
    )
    stage_events = materialize(
        lookup_join(stage_events, rides, ["ride_id"], "left_semi")
    )
    rides_at_stage = rides.withColumns({"depth": lit(1), "since": col("requested")})
    stage_history = rides_at_stage
    for depth, stage in enumerate(FUNNEL_STAGES[1:], start=2):
        rides_at_stage = (
            lookup_join(
                stage_events.filter(has_status(stage)), rides_at_stage, ["ride_id"]
            )
            .filter(col("event_time") > col("since"))
            .groupBy("ride_id", "requested")
            .agg(lit(depth).alias("depth"), F.min("event_time").alias("since"))
        )
        stage_history = stage_history.unionByName(rides_at_stage)
    return (
        stage_history.groupBy("ride_id", utc_date("requested").alias("request_date"))
        .agg(F.max("depth").alias("depth"), lit(1).cast("long").alias("rides"))
        .drop("ride_id")
    )


def status_transitions(events: DataFrame) -> DataFrame:
    """Compute the frequency and duration of each status transition within rides."""
    # Encode statuses as integers for the shuffle: their lifecycle position, or 0 if unknown.
    status_names = lit(["other", *STATUSES])
    status_code = array_position(lit(STATUSES), col("status")).cast("int").alias("code")
    encoded_events = distinct_events(events, status_code)
    slice_index = time_slices(events.select(*EVENT_KEY), ["ride_id"], "event_time")
    event_pairs = pair_with_previous(
        encoded_events, ["ride_id"], "event_time", slice_index
    )
    transitions = event_pairs.select(
        col("previous.code").alias("from_code"),
        "code",
        elapsed_micros("previous.event_time", "event_time").alias("micros"),
    )
    group_cols = ["from_code", "code"]
    sum_exprs = {"seconds": col("micros") / SECOND}
    summary = exact_percentiles(
        transitions, group_cols, "micros", {"median": 50}, sum_exprs, few_groups=True
    )
    count = col("row_count")
    return summary.select(
        get(status_names, "from_code").alias("from_status"),
        get(status_names, "code").alias("to_status"),
        count.alias("transition_count"),
        (count / F.sum(count).over(Window.partitionBy("from_code"))).alias("share"),
        (col("seconds") / count).alias("mean_seconds"),
        (col("median") / SECOND).alias("median_seconds"),
    )


def pickup_wait_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of the time from request to driver arrival, by weekday and hour."""
    requested_at = first_time("requested")
    wait_times = (
        events.filter(has_status("requested", "arrived"))
        .groupBy("ride_id")
        .agg(
            (weekday(utc_date(requested_at)) + 1).alias("iso_weekday"),
            utc_hour(requested_at).alias("hour_of_day"),
            elapsed_micros(requested_at, first_time("arrived")).alias("wait"),
        )
        .filter(col("wait") >= 0)
    )
    group_cols = ["iso_weekday", "hour_of_day"]
    percentiles = {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}
    return exact_percentiles(
        wait_times, group_cols, "wait", percentiles, few_groups=True
    ).select(
        *group_cols,
        col("row_count").alias("ride_count"),
        *[(col(name) / SECOND).alias(name) for name in percentiles],
    )


def active_trips(events: DataFrame) -> DataFrame:
    """Compute the active trip count, peak concurrency and total trip time for each hour."""
    return hourly_concurrency(build_trips(events), "started_at", "completed_at").select(
        "hour_start",
        col("interval_count").alias("trip_count"),
        col("peak").alias("peak_trips"),
        (col("busy_micros") / SECOND).alias("trip_seconds"),
    )


def rebookings(events: DataFrame, within: int = 30 * MINUTE) -> DataFrame:
    """Match each cancelled ride to the passenger's next request within the time limit.

    ``recovered`` indicates whether the matched ride was completed.
    """
    cancellations = (
        events.filter(has_status("cancelled"))
        .groupBy("ride_id")
        .agg(
            first_value_for_status("cancelled", "passenger_id"),
            F.min("event_time").alias("event_time"),
        )
    )
    requests = distinct_events(events.filter(has_status("requested")), "passenger_id")
    with_next_request = asof_join_other_owner(
        cancellations, requests, "passenger_id", "event_time", "ride_id", within
    )

    # Unmatched cancellations use their own ride ID as the join key to avoid null-key skew.
    with_join_key = with_next_request.withColumn(
        "sought", coalesce("match.ride_id", "ride_id")
    )
    completions = events.filter(has_status("completed"))
    completed_ids = completions.selectExpr(
        "ride_id as sought", "true as found"
    ).distinct()
    return lookup_join(with_join_key, completed_ids, ["sought"], "left").select(
        "ride_id",
        "passenger_id",
        col("event_time").alias("cancelled_at"),
        col("match.ride_id").alias("next_ride_id"),
        col("match.event_time").alias("next_requested_at"),
        (col("match").isNotNull() & col("found").isNotNull()).alias("recovered"),
    )
