"""Streaming ride and driver tables that stay correct when events arrive out of order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by, unix_micros

from kerbside.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    elapsed_micros,
    add_duration,
    slot,
    time_buckets_between,
)
from kerbside.functions.events import any_has_status, has_status
from kerbside.plans.gold.incremental import DriverSummaryTable
from kerbside.plans.layers.silver import filter_valid_events
from kerbside.schemas import TERMINAL_STATUSES, EVENT_KEY
from kerbside.sources.dated import DatePartitionedTable, collect_distinct_dates
from kerbside.sources.keyed import KeyedTable
from kerbside.sources.scratch import cached
from kerbside.streaming.dedup import deduplicate_stream
from kerbside.streaming.runner import StreamHandle, StreamConfig, append_to, upsert_into


def start_ride_state(events: DataFrame, path: str, run: StreamConfig) -> StreamHandle:
    """Maintain each ride's latest state and whether it has ever reached a terminal status."""
    latest_values = [
        max_by(name, "event_time").alias(name)
        for name in ("status", "driver_id", "fare")
    ]
    ride_states = events.groupBy("ride_id").agg(
        *latest_values,
        F.max("event_time").alias("updated_at"),
        F.min("event_time").alias("first_seen"),
        any_has_status(*TERMINAL_STATUSES).alias("finished"),
    )
    return upsert_into(ride_states, path, ["ride_id"], run)


def start_driver_totals(
    silver: DatePartitionedTable,
    path: str,
    run: StreamConfig,
    options: Mapping[str, str] | None = None,
) -> StreamHandle:
    """Maintain the driver dimension using the same definition as the gold table.

    Compaction and corrections re-emit a date's rows, so summing the stream would double-count them.
    The stream only identifies the affected dates, which are then re-read from the table.
    """
    dimension = DriverSummaryTable(silver.spark, path, name="")

    def recompute_totals(batch_df: DataFrame, _batch_id: int) -> None:
        affected_dates = collect_distinct_dates(batch_df, "event_time")
        dimension.recompute(affected_dates, silver.read_dates(affected_dates))

    return StreamHandle(
        run.each_batch(silver.read_stream(options), recompute_totals), dimension.table
    )


def start_request_matches(
    events: DataFrame, path: str, run: StreamConfig, within: int = 10 * MINUTE
) -> StreamHandle:
    """Join each request to its ride's acceptances up to ``within`` later, and append the matches.

    The join key includes a time bucket to avoid a join explosion on stuck rides with many events.
    """

    def build_join_side(status: str, id_column: str) -> DataFrame:
        filtered_df = events.filter(has_status(status)).select(*EVENT_KEY, id_column)
        return deduplicate_stream(filtered_df, EVENT_KEY).withColumnRenamed(
            "event_time", f"{status}_at"
        )

    bucket_width = 2 * within
    candidate_buckets = time_buckets_between(
        "requested_at", add_duration("requested_at", within), bucket_width
    )
    requests = build_join_side("requested", "passenger_id").withColumn(
        "slot", explode(candidate_buckets)
    )
    acceptances = build_join_side("accepted", "driver_id").withColumn(
        "slot", slot("accepted_at", bucket_width)
    )

    key_columns = ["ride_id", "requested_at", "accepted_at"]
    response_micros = elapsed_micros("requested_at", "accepted_at")
    matches = (
        requests.join(acceptances, ["ride_id", "slot"])
        .filter(response_micros.between(0, within))
        .select(
            *key_columns,
            "passenger_id",
            "driver_id",
            (response_micros / SECOND).alias("response_seconds"),
        )
    )
    table = DatePartitionedTable(
        events.sparkSession, path, matches.schema, "requested_at", key_columns
    )
    return append_to(matches, table, run)


def start_stalled_rides(
    events: DataFrame, path: str, run: StreamConfig, silence: int = 2 * HOUR
) -> StreamHandle:
    """Maintain active alerts for unfinished rides with no events for longer than ``silence``.

    Inactivity is measured against the stream's maximum event time, from the rollup's grand total.
    Open rides that haven't timed out are kept in a small table under the checkpoint directory, so
    their alerts fire as event time advances, without a new event for the ride or a full scan.
    """
    ride_states = (
        filter_valid_events(events)
        .rollup("ride_id")
        .agg(
            max_by("status", "event_time").alias("last_status"),
            max_by("driver_id", "event_time").alias("driver_id"),
            F.max("event_time").alias("last_seen"),
            any_has_status(*TERMINAL_STATUSES).alias("finished"),
        )
    )
    spark = events.sparkSession
    key_columns = ["ride_id"]
    schema = ride_states.drop("finished").schema
    alerts_table = KeyedTable(spark, path, schema, key_columns)
    pending_table = KeyedTable(spark, f"{run.checkpoint}/waiting", schema, key_columns)

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            max_event_micros = batch_df.agg(F.max(unix_micros("last_seen"))).first()[0]
            if max_event_micros is None:
                return
            is_overdue = unix_micros("last_seen") < max_event_micros - silence
            updated_rides = batch_df.filter(col("ride_id").isNotNull())
            unchanged_rides = pending_table.read(before=batch_id).join(
                updated_rides, key_columns, "left_anti"
            )
            open_rides = (
                updated_rides.filter("not finished")
                .drop("finished")
                .unionByName(unchanged_rides)
            )

            non_stalled_rides = updated_rides.filter(col("finished") | ~is_overdue)
            resolved_alerts = alerts_table.read(before=batch_id).join(
                non_stalled_rides, key_columns, "left_semi"
            )
            active_alerts = open_rides.filter(is_overdue).withColumn(
                "stands", lit(True)
            )
            changes = active_alerts.unionByName(
                resolved_alerts.withColumn("stands", lit(False))
            )
            alerts_table.merge(batch_id, changes, deleted=~col("stands"))
            pending_table.replace(batch_id, open_rides.filter(~is_overdue))

    return StreamHandle(
        run.each_batch(ride_states, update_alerts, "update"), alerts_table
    )
