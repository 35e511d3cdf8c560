"""Streaming ingestion from the topic to bronze, and from bronze to silver."""

from pyspark.sql import DataFrame

from kerbside.plans.layers.bronze import decode_messages
from kerbside.plans.layers.silver import upsert_earliest_events, parse_valid_events
from kerbside.schemas import EVENT_KEY
from kerbside.session import preferring
from kerbside.sources.dated import DatePartitionedTable
from kerbside.streaming.dedup import deduplicate_stream
from kerbside.streaming.runner import (
    EXPIRING_STATE_SETTINGS,
    StreamHandle,
    StreamConfig,
    append_to,
    insert_into,
)


def start_bronze(
    messages: DataFrame, bronze: DatePartitionedTable, run_config: StreamConfig
) -> StreamHandle:
    """Ingest all messages into bronze, including malformed ones, partitioned by message date."""
    return insert_into(decode_messages(messages), bronze, run_config)


def start_silver(
    bronze_df: DataFrame, silver: DatePartitionedTable, run_config: StreamConfig
) -> StreamHandle:
    """Parse, validate and deduplicate events into silver, partitioned by event date.

    Batches are deduplicated against the target table. The event key includes the event time, so
    only the affected date partitions are compared. Late events are never dropped, no streaming
    state accumulates, and events inserted by maintenance jobs are also taken into account.
    """
    query = run_config.each_batch(
        bronze_df, lambda batch_df, _: upsert_earliest_events(batch_df, silver)
    )
    return StreamHandle(query, silver)


def start_event_feed(
    bronze_df: DataFrame,
    table: DatePartitionedTable,
    run_config: StreamConfig,
    watermark_delay: str | None = None,
) -> StreamHandle:
    """Start a low-latency variant of ``start_silver`` that deduplicates using the state store.

    Batch cost is independent of table size. The trade-off is that the table is append-only and
    state grows without bound unless ``watermark_delay`` is set.
    """
    events = deduplicate_stream(
        parse_valid_events(bronze_df), EVENT_KEY, watermark_delay
    )
    settings = (
        EXPIRING_STATE_SETTINGS if watermark_delay and not run_config.every else {}
    )
    with preferring(events.sparkSession, settings):
        return append_to(events, table, run_config)
