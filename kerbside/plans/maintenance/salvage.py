"""Recover events from messages that were quarantined only for formatting errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType, StructType

from kerbside.functions import wire
from kerbside.functions.clock import MINUTE, floor_time
from kerbside.operators.dedup import all_not_null, first_per_key
from kerbside.operators.parsing import parse_payloads
from kerbside.operators.screening import split_by_bloom_filter
from kerbside.plans.layers.silver import filter_valid_events
from kerbside.plans.maintenance.changes import INSERTED
from kerbside.schemas import (
    ARRIVAL_ORDER,
    ESSENTIAL_FIELDS,
    EVENT_FIELDS,
    EVENT_KEY,
    MESSAGE_KEY,
)
from kerbside.sources.dated import DatePartitionedTable, collect_distinct_dates
from kerbside.sources.scratch import materialize

DUPLICATE = "duplicate"
UNRECOVERABLE = "unrecoverable"

_JSON_ARRAY_PATTERN = r"(?s)^\s*\[(.*)\]\s*\z"
_DAY_FIRST_PATTERN = r"^(\d\d)/(\d\d)/(?!0000)(\d{4}) (\d\d)h(\d\d)\z"


def parse_leniently(messages: DataFrame) -> DataFrame:
    """Replace each ``payload`` with its event fields, using looser parsing rules than ingestion.

    Single-object arrays are unwrapped, and keys are matched ignoring ASCII case. Timestamps such
    as ``06/01/2026 20h05`` are parsed as the start of that UTC minute and flagged ``day_first``.
    Truncated payloads remain unparseable.
    """
    other_cols = messages.drop("payload").columns
    normalized = messages.withColumn(
        "payload", _normalize_keys(_unwrap_singleton_array(col("payload")))
    )
    raw_time_schema = StructType().add("timestamp", StringType())
    with_raw_time = parse_payloads(
        normalized, [*other_cols, "payload"], schema=raw_time_schema
    )

    iso_time = regexp_replace("timestamp", _DAY_FIRST_PATTERN, "$3-$2-$1T$4:$5:00Z")
    fallback = when(
        col("timestamp").rlike(_DAY_FIRST_PATTERN), iso_time.try_cast("timestamp")
    )
    time_cols = {
        "event_time": coalesce("event_time", fallback),
        "day_first": fallback.isNotNull(),
    }
    return (
        parse_payloads(with_raw_time, [*other_cols, "timestamp"])
        .withColumns(time_cols)
        .drop("timestamp")
    )


def repair_quarantine(
    quarantine: DatePartitionedTable, silver: DatePartitionedTable
) -> DataFrame:
    """Insert recoverable events missing from silver and return each message's ``outcome``.

    A message still missing its ride ID, status or time is unrecoverable, and all its event fields
    are null. A message is a duplicate if its event is in silver or an earlier message. Writes are
    append-only, so existing files are unchanged, and a rerun reports recovered events as
    duplicates. The quarantine table is not modified.
    """
    messages = materialize(
        parse_leniently(quarantine.read().select(*ARRIVAL_ORDER, "reason", "payload"))
    )
    new_events = silver.missing(
        first_per_key(filter_valid_events(messages), EVENT_KEY, ARRIVAL_ORDER)
    )
    inserted = materialize(_drop_truncated_time_duplicates(new_events, silver))
    silver.append(inserted)

    is_recovered = all_not_null(ESSENTIAL_FIELDS)
    inserted_keys = inserted.select(*MESSAGE_KEY, lit(INSERTED).alias("outcome"))
    outcome = coalesce(
        "outcome", when(is_recovered, DUPLICATE).otherwise(UNRECOVERABLE)
    )
    fields = [when(is_recovered, col(name)).alias(name) for name in EVENT_FIELDS]
    joined = messages.join(inserted_keys, MESSAGE_KEY, "left")
    return joined.select(*MESSAGE_KEY, "reason", outcome.alias("outcome"), *fields)


def _drop_truncated_time_duplicates(
    events: DataFrame, silver: DatePartitionedTable
) -> DataFrame:
    """Drop day-first events that match a silver event on ride, status and minute.

    Day-first timestamps have no seconds, so they can only be compared at minute precision.
    """
    day_first_events = events.filter("day_first")
    existing = silver.read_dates(
        collect_distinct_dates(day_first_events, "event_time")
    ).select(
        "ride_id",
        "status",
        floor_time("event_time", MINUTE).alias("event_time"),
        lit(True).alias("day_first"),
    )
    candidates, _ = split_by_bloom_filter(existing, day_first_events, existing.columns)
    return events.join(candidates.distinct(), existing.columns, "left_anti")


def _unwrap_singleton_array(payload: Column) -> Column:
    is_singleton = (
        array_size(from_json(payload, "array<string>", wire.READ_OPTIONS)) == 1
    )
    element = regexp_extract(payload, _JSON_ARRAY_PATTERN, 1)
    return when(payload.rlike(_JSON_ARRAY_PATTERN) & is_singleton, element).otherwise(
        payload
    )


def _normalize_keys(payload: Column) -> Column:
    """Canonicalize known JSON keys. Values never match because quotes inside them are escaped."""
    for key in sorted({*wire.WIRE_KEYS}.union(*wire.READ_KEYS.values())):
        key_pattern = "".join(
            rf"(?:{c}|\\u00{ord(c):x}|\\u00{ord(c.upper()):x})" for c in key
        )
        payload = regexp_replace(payload, rf'(?i)"{key_pattern}"(?=\s*:)', f'"{key}"')
    return payload
