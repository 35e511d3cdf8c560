"""Incremental sessionization of passenger events.

Spark's session windows emit a session only after the watermark closes it, and then drop late
events. Here open sessions are visible immediately, and late events can still extend or merge them.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_set,
    explode,
    lit,
    unix_micros,
)

from kerbside.functions.clock import HOUR, may_overlap, slot, utc_date, week_start
from kerbside.functions.events import has_status
from kerbside.operators.dedup import all_not_null
from kerbside.operators.ordered import label_sessions
from kerbside.schemas import EVENT_KEY
from kerbside.sources.keyed import KeyedTable
from kerbside.sources.scratch import cached
from kerbside.streaming.dedup import deduplicate_stream
from kerbside.streaming.runner import StreamHandle, StreamConfig

_SESSION_KEY = ["passenger_id", "session_start"]

# A micro-batch with more distinct weeks than this reads the stored sessions unfiltered.
_MAX_RANGES = 64

# Aggregate function applied to each column when merging partial sessions.
_MERGE_FUNCTIONS = {
    "session_start": F.min,
    "session_end": F.max,
    "event_count": F.sum,
    "request_count": F.sum,
    "served": bool_or,
}


def start_passenger_sessions(
    events: DataFrame, path: str, run: StreamConfig, gap: int = HOUR
) -> StreamHandle:
    """Start a stream that sessionizes events per passenger, with ``gap`` as the inactivity timeout."""
    passenger_events = events.filter(all_not_null(["passenger_id"])).select(
        *EVENT_KEY,
        "passenger_id",
        has_status("requested").cast("long").alias("request_count"),
        has_status("completed").alias("served"),
    )
    partial_sessions = deduplicate_stream(passenger_events, EVENT_KEY).select(
        "passenger_id",
        col("event_time").alias("session_start"),
        col("event_time").alias("session_end"),
        lit(1).cast("long").alias("event_count"),
        "request_count",
        "served",
    )
    table = KeyedTable(events.sparkSession, path, partial_sessions.schema, _SESSION_KEY)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_slot = batch_df.groupBy(
            "passenger_id", slot("session_start", gap).alias("slot")
        )
        with cached(by_slot.agg(*_session_aggregates()).drop("slot")) as new_sessions:
            stored_sessions = table.read(
                before=batch_id, within=_build_time_range_filter(new_sessions, gap)
            )
            affected_sessions = stored_sessions.join(
                new_sessions.select("passenger_id"), "passenger_id", "left_semi"
            )
            table.merge(
                batch_id,
                _merge_sessions(new_sessions, affected_sessions, gap),
                deleted=col("absorbed"),
            )

    return StreamHandle(run.each_batch(partial_sessions, upsert_batch), table)


def _session_aggregates() -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in _MERGE_FUNCTIONS.items()]


def _build_time_range_filter(new_sessions: DataFrame, gap: int) -> Column | None:
    """Build a pushdown predicate for stored sessions within ``gap`` of the new sessions.

    Uses one range per week, so one timestamp from a reset clock doesn't force a full-history scan.
    """
    by_week = new_sessions.groupBy(week_start(utc_date("session_start")))
    ranges = by_week.agg(
        F.min(unix_micros("session_start")) - gap,
        F.max(unix_micros("session_end")) + gap,
    ).collect()
    if len(ranges) > _MAX_RANGES:
        return None
    overlaps = [
        may_overlap("session_start", "session_end", *bounds) for _, *bounds in ranges
    ]
    return reduce(or_, overlaps, lit(False))


def _merge_sessions(
    new_sessions: DataFrame, stored_sessions: DataFrame, gap: int
) -> DataFrame:
    """Merge new and stored sessions, flagging superseded stored keys as ``absorbed`` for deletion."""
    partial_sessions = new_sessions.unionByName(
        stored_sessions.withColumn("stored_start", col("session_start")),
        allowMissingColumns=True,
    )
    # Stored sessions are more than one gap apart, so the time span bounds the collect_set size.
    sessions = (
        label_sessions(
            partial_sessions, ["passenger_id"], "session_start", "session_end", gap
        )
        .groupBy("passenger_id", "session")
        .agg(*_session_aggregates(), collect_set("stored_start").alias("stored_starts"))
    )
    starts = explode(array_union(array("session"), "stored_starts"))
    keyed_sessions = sessions.withColumn("session_start", starts)
    return keyed_sessions.withColumn("absorbed", col("session_start") != col("session"))
