"""Silver layer: typed, valid events, deduplicated by ride and event time."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, struct, when

from kerbside.functions import wire
from kerbside.functions.clock import partition_date
from kerbside.operators.dedup import all_not_null, first_per_key, last_per_key
from kerbside.operators.parsing import parse_payloads
from kerbside.schemas import (
    ARRIVAL_ORDER,
    DATE_PARTS,
    ESSENTIAL_FIELDS,
    EVENT_FIELDS,
    EVENT_KEY,
    MESSAGE_KEY,
)
from kerbside.sources.dated import DatePartitionedTable


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Drop events with a null ride ID, status or event time.

    No other validation is applied: anomalous values are kept for the quality checks to report.
    """
    return events.filter(all_not_null(ESSENTIAL_FIELDS))


def parse_valid_events(
    bronze: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Parse bronze rows and keep the valid events. Supports batch and streaming DataFrames."""
    return filter_valid_events(parse_payloads(bronze, keep, fields))


def deduplicate_events(bronze: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest valid message so that rebuilds are deterministic."""
    return _get_earliest_messages(bronze).select(*EVENT_FIELDS)


def deduplicate_events_with_arrival(bronze: DataFrame) -> DataFrame:
    """Like ``deduplicate_events``, but add the message's timestamp and position as ``arrival``."""
    return _get_earliest_messages(bronze).select(
        *EVENT_FIELDS, struct(*ARRIVAL_ORDER).alias("arrival")
    )


def upsert_earliest_events(bronze: DataFrame, silver: DatePartitionedTable) -> None:
    """Upsert events, keeping the earliest message for each regardless of batch order.

    An extra ``arrival`` column records each event's source message, and an earlier message
    overwrites the event. Maintenance jobs don't write that column, so their rows are never replaced.
    """
    events = deduplicate_events_with_arrival(bronze)
    replace(silver, schema=events.schema.toNullable()).insert_missing(events, "arrival")


def _get_earliest_messages(bronze: DataFrame) -> DataFrame:
    return first_per_key(
        parse_valid_events(bronze, keep=ARRIVAL_ORDER), EVENT_KEY, ARRIVAL_ORDER
    )


def get_earliest_outbox_events(outbox: DataFrame) -> DataFrame:
    """Return each event's earliest valid outbox record; ``copy_count`` counts its valid records."""
    copy_count = count("*").alias("copy_count")
    return first_per_key(
        filter_valid_events(outbox), EVENT_KEY, ["outbox_id"], copy_count
    )


def get_latest_outbox_events(outbox: DataFrame) -> DataFrame:
    """Return each event's latest valid outbox record."""
    return last_per_key(filter_valid_events(outbox), EVENT_KEY, ["outbox_id"])


def replay(bronze: DataFrame, target: DatePartitionedTable) -> None:
    """Rebuild silver from all of bronze. The target must be empty to avoid duplicate events."""
    target.require_empty()
    target.append(deduplicate_events(bronze))


def get_rejected_messages(bronze: DataFrame) -> DataFrame:
    """Return the distinct messages ``parse_valid_events`` drops, with the first matching ``reason``."""
    payload = col("payload")
    reason = (
        when(payload.isNull() | ~payload.rlike(r"[^ \t\r\n]"), "empty")
        .when(~wire.is_json_object(payload), "not_an_object")
        .when(col("ride_id").isNull(), "no_ride_id")
        .when(col("status").isNull(), "no_status")
        .otherwise("no_event_time")
    )
    message_columns = [*MESSAGE_KEY, "msg_time", "payload"]
    invalid = parse_payloads(bronze, message_columns, ESSENTIAL_FIELDS).filter(
        ~all_not_null(ESSENTIAL_FIELDS)
    )
    return invalid.select(*message_columns, reason.alias("reason")).distinct()


def quarantine(bronze: DataFrame, table: DatePartitionedTable) -> None:
    """Insert rejected messages that are not already in the quarantine table."""
    table.insert_missing(get_rejected_messages(bronze))


def count_by_event_and_ingest_date(
    bronze: DatePartitionedTable, silver: DatePartitionedTable
) -> DataFrame:
    """Count events by silver partition date and earliest bronze ingestion date."""
    ingest_dates = (
        parse_valid_events(bronze.read(), DATE_PARTS, ESSENTIAL_FIELDS)
        .groupBy(*EVENT_KEY)
        .agg(F.min(partition_date()).alias("landed_date"))
    )
    event_dates = silver.read().select(*EVENT_KEY, partition_date().alias("event_date"))
    return (
        event_dates.join(ingest_dates, EVENT_KEY)
        .groupBy("event_date", "landed_date")
        .agg(
            datediff("landed_date", "event_date").alias("days_late"),
            count("*").alias("event_count"),
        )
    )


def get_partition_stats(table: DatePartitionedTable) -> DataFrame:
    """Return the committed row count and the min and max timestamps per ``stored_date``."""
    return (
        table.read()
        .groupBy(partition_date().alias("stored_date"))
        .agg(
            count("*").alias("row_count"),
            F.min(table.time_column).alias("first_time"),
            F.max(table.time_column).alias("last_time"),
        )
    )
