"""Change detection between a producer's outbox and the event history.

``history`` has the silver schema, including date partition columns; only dates present in the
outbox are read. Results are materialized so that they remain stable while silver is modified.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from kerbside.functions.clock import partition_date_in
from kerbside.operators.screening import split_by_bloom_filter
from kerbside.plans.layers.silver import (
    get_earliest_outbox_events,
    filter_valid_events,
    get_latest_outbox_events,
)
from kerbside.schemas import EVENT_FIELDS, EVENT_KEY
from kerbside.sources.dated import collect_distinct_dates
from kerbside.sources.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def new_events(history: DataFrame, outbox: DataFrame) -> DataFrame:
    """Return the earliest outbox record of each event not in the history, marked as inserted."""
    existing_keys = _prefilter_history(history, outbox).select(*EVENT_KEY).distinct()
    missing = get_earliest_outbox_events(outbox).join(
        existing_keys, EVENT_KEY, "left_anti"
    )
    return materialize(
        missing.select(*EVENT_FIELDS, lit(INSERTED).alias("change_kind"))
    )


def changed_events(history: DataFrame, outbox: DataFrame) -> DataFrame:
    """Return the latest outbox record of each new or modified event, with its ``change_kind``.

    The comparison is null-safe and treats two NaNs as equal.
    """
    event_struct = struct(*EVENT_FIELDS)
    existing = _prefilter_history(history, outbox).dropDuplicates(EVENT_KEY)
    change_type = when(col("stored").isNull(), INSERTED).otherwise(UPDATED)
    return materialize(
        get_latest_outbox_events(outbox)
        .join(
            existing.select(*EVENT_KEY, event_struct.alias("stored")), EVENT_KEY, "left"
        )
        .filter(~event_struct.eqNullSafe(col("stored")))
        .select(*EVENT_FIELDS, change_type.alias("change_kind"))
    )


def filter_by_change_type(changes: DataFrame, change_type: str) -> DataFrame:
    """Return the events with the given change type (inserted or updated)."""
    return changes.filter(col("change_kind") == change_type).select(*EVENT_FIELDS)


def merge_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the history with the changes applied. Only partitions with updates are joined."""
    updates = filter_by_change_type(changes, UPDATED)
    has_update = partition_date_in(collect_distinct_dates(updates, "event_time"))
    unchanged = history.filter(has_update).join(updates, EVENT_KEY, "left_anti")
    dfs = (
        df.select(*EVENT_FIELDS)
        for df in (history.filter(~has_update), unchanged, changes)
    )
    return reduce(DataFrame.union, dfs)


def _prefilter_history(history: DataFrame, outbox: DataFrame) -> DataFrame:
    """Return history events that may be in the outbox, including Bloom filter false positives."""
    outbox_events = filter_valid_events(outbox)
    pruned_history = history.filter(
        partition_date_in(collect_distinct_dates(outbox_events, "event_time"))
    )
    candidates, _ = split_by_bloom_filter(pruned_history, outbox_events, EVENT_KEY)
    return candidates
