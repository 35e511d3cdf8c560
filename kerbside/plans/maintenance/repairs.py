"""Idempotent maintenance jobs that backfill and update the bronze and silver tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbside.operators.dedup import all_not_null, first_per_key
from kerbside.plans.layers.bronze import decode_messages
from kerbside.plans.layers.silver import (
    deduplicate_events,
    filter_valid_events,
    parse_valid_events,
)
from kerbside.plans.maintenance.changes import (
    INSERTED,
    UPDATED,
    changed_events,
    filter_by_change_type,
)
from kerbside.schemas import (
    ARRIVAL_ORDER,
    ESSENTIAL_FIELDS,
    EVENT_FIELDS,
    EVENT_KEY,
    MESSAGE_KEY,
)
from kerbside.sources.dated import DatePartitionedTable, gather_by_date
from kerbside.sources.scratch import materialize

DESTINATION_FIELDS = ["dest_lat", "dest_lon"]


def load_history(silver: DatePartitionedTable, events: DataFrame) -> None:
    """Deduplicate and load valid historical events. Rows sharing a key must be exact duplicates."""
    silver.insert_missing(filter_valid_events(events).select(*EVENT_FIELDS).distinct())


def catch_up(bronze: DatePartitionedTable, messages: DataFrame) -> DataFrame:
    """Append and return the messages whose partition and offset are missing from bronze.

    Uses an anti join instead of a high-water mark, so gaps below the latest stored offset are
    also filled. Files outside the topic's offset range are skipped.
    """
    min_offset, max_offset = messages.agg(
        F.min("msg_offset"), F.max("msg_offset")
    ).first()
    bronze_in_range = bronze.read().filter(
        col("msg_offset").between(min_offset, max_offset)
    )
    existing_keys = bronze_in_range.select(*MESSAGE_KEY).distinct()
    new_rows = materialize(
        decode_messages(messages).join(existing_keys, MESSAGE_KEY, "left_anti")
    )
    bronze.append(new_rows, gather_by_date)
    return new_rows


def merge_bronze(silver: DatePartitionedTable, bronze_rows: DataFrame) -> DataFrame:
    """Insert and return events missing from silver, using each event's earliest valid message."""
    inserted = silver.missing(deduplicate_events(bronze_rows))
    silver.append(inserted)
    return inserted


def upsert_outbox(silver: DatePartitionedTable, outbox: DataFrame) -> DataFrame:
    """Upsert the latest outbox version of each event into silver and return the changed events."""
    silver.recover()
    changes = changed_events(silver.read(), outbox)
    apply_changes(silver, changes)
    return changes


def apply_changes(silver: DatePartitionedTable, changes: DataFrame) -> None:
    """Write changes to silver, appending inserts and rewriting only partitions with updates."""
    silver.update(filter_by_change_type(changes, UPDATED))
    silver.append(filter_by_change_type(changes, INSERTED))


def is_destination_missing() -> Column:
    """Return whether either destination coordinate is null."""
    return ~all_not_null(DESTINATION_FIELDS)


def backfill_destinations(
    silver: DatePartitionedTable, bronze_rows: DataFrame
) -> DataFrame:
    """Backfill missing destinations from bronze and return the repaired events.

    A parser that supported only one spelling of the destination keys left them null in silver.
    Both coordinates are taken from the event's earliest message with a complete destination.
    """
    silver.recover()
    parsed = parse_valid_events(
        bronze_rows, ARRIVAL_ORDER, ESSENTIAL_FIELDS + DESTINATION_FIELDS
    )
    destinations = first_per_key(
        parsed.filter(~is_destination_missing()), EVENT_KEY, ARRIVAL_ORDER
    )
    incomplete = (
        silver.read().filter(is_destination_missing()).drop(*DESTINATION_FIELDS)
    )
    backfilled = incomplete.join(
        destinations.select(*EVENT_KEY, *DESTINATION_FIELDS), EVENT_KEY
    )
    repaired = materialize(backfilled.select(*EVENT_FIELDS))
    silver.update(repaired)
    return repaired
