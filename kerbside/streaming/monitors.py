"""Windowed streaming aggregations for dashboards and alerts.

No watermark is set, so arbitrarily late messages still update their windows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    window,
)

from kerbside.functions.clock import HOUR, floor_time
from kerbside.functions.events import has_status
from kerbside.functions.exact import percent
from kerbside.functions.wire import decode_text
from kerbside.operators.dedup import all_not_null
from kerbside.operators.parsing import parse_payloads
from kerbside.plans.layers.bronze import decode_messages
from kerbside.plans.layers.silver import parse_valid_events
from kerbside.schemas import ARRIVAL_ORDER, TERMINAL_STATUSES, ESSENTIAL_FIELDS
from kerbside.streaming.dedup import deduplicate_stream
from kerbside.streaming.runner import StreamHandle, StreamConfig, upsert_into


def start_topic_health(
    messages: DataFrame, path: str, run: StreamConfig
) -> StreamHandle:
    """Count messages and bytes per hour and partition, alerting when over 10% are invalid."""
    size_bytes = coalesce(octet_length("msg_value"), lit(0))
    decoded_df = messages.withColumns(
        {"payload": decode_text("msg_value"), "bytes": size_bytes}
    )
    key_columns = ["hour_start", "topic", "msg_partition"]
    health_metrics = (
        parse_payloads(decoded_df, [*ARRIVAL_ORDER, "bytes"], ESSENTIAL_FIELDS)
        .withColumn("hour_start", floor_time("msg_time", HOUR))
        .groupBy(*key_columns)
        .agg(
            count("*").alias("message_count"),
            F.sum("bytes").alias("byte_count"),
            count_if(~all_not_null(ESSENTIAL_FIELDS)).alias("invalid_count"),
            F.max("msg_offset").alias("last_offset"),
        )
        .withColumn("alert", 10 * col("invalid_count") > col("message_count"))
    )
    return upsert_into(health_metrics, path, key_columns, run)


def start_window_demand(
    messages: DataFrame, path: str, run: StreamConfig, width: str = "15 minutes"
) -> StreamHandle:
    """Count the topic's events, requests, completions and cancellations per tumbling window."""
    events = parse_valid_events(decode_messages(messages), fields=ESSENTIAL_FIELDS)
    status_counts = [
        count_if(has_status(s)).alias(f"{s}_count")
        for s in ("requested", *TERMINAL_STATUSES)
    ]
    demand = (
        deduplicate_stream(events, ESSENTIAL_FIELDS)
        .groupBy(window("event_time", width).start.alias("window_start"))
        .agg(count("*").alias("event_count"), *status_counts)
    )
    return upsert_into(demand, path, ["window_start"], run)


def start_cancellation_alerts(
    events: DataFrame, path: str, run: StreamConfig, fewest_endings: int = 10
) -> StreamHandle:
    """Track the cancellation rate among terminal events over a one-hour sliding window.

    Alert when the rate exceeds one third in a window with at least ``fewest_endings`` such events.
    """
    terminal_events = events.filter(has_status(*TERMINAL_STATUSES)).select(
        *ESSENTIAL_FIELDS
    )
    terminal_count = col("ending_count")
    cancelled_count = col("cancelled_count")
    cancellation_rates = (
        deduplicate_stream(terminal_events, ESSENTIAL_FIELDS)
        .groupBy(
            window("event_time", "60 minutes", "15 minutes").start.alias("window_start")
        )
        .agg(
            count("*").alias("ending_count"),
            count_if(has_status("cancelled")).alias("cancelled_count"),
        )
        .withColumn("cancellation_pct", percent(cancelled_count, terminal_count))
        .withColumn(
            "alert",
            (terminal_count >= fewest_endings) & (3 * cancelled_count > terminal_count),
        )
    )
    return upsert_into(cancellation_rates, path, ["window_start"], run)
