"""Ingestion audits from the topic to silver: data loss, lag, duplicates and schema drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    inline,
    lit,
    map_entries,
    schema_of_variant,
    shiftright,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from kerbside.functions import wire
from kerbside.functions.clock import HOUR, MINUTE, elapsed_micros, slot, utc_date
from kerbside.functions.exact import percent
from kerbside.functions.names import stack_records
from kerbside.operators.dedup import all_not_null
from kerbside.operators.joins import lookup_join
from kerbside.operators.ordered import pair_with_previous, running_max
from kerbside.operators.parsing import parse_payloads
from kerbside.operators.percentiles import exact_percentiles
from kerbside.plans.layers.silver import parse_valid_events
from kerbside.schemas import (
    ARRIVAL_ORDER,
    ESSENTIAL_FIELDS,
    EVENT_FIELDS,
    EVENT_KEY,
    MESSAGE_KEY,
)
from kerbside.sources.scratch import materialize

LATENESS_HOURS = (1, 3, 6, 12, 24, 72, 168)

# Split each topic partition into buckets of 2 ** 17 offsets to avoid processing it in one task.
_OFFSET_SLICE_BITS = 17

# Maps the prefix of a variant's Spark type name to its JSON type. Anything else is a number.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return missing offset ranges per partition, with the message times before and after each.

    Ingestion skips lost offsets instead of failing, so this audit is where data loss shows up.
    """
    offsets = messages.groupBy(*MESSAGE_KEY).agg(F.min("msg_time").alias("msg_time"))
    offset_bucket = shiftright("msg_offset", _OFFSET_SLICE_BITS)
    partition_cols = ["topic", "msg_partition"]
    offset_pairs = pair_with_previous(
        offsets, partition_cols, "msg_offset", offset_bucket
    )
    prev_offset = col("previous.msg_offset")
    offset = col("msg_offset")
    return offset_pairs.filter(offset - 1 > prev_offset).select(
        *partition_cols,
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - 1 - prev_offset).alias("missing_count"),
        col("previous.msg_time").alias("time_before"),
        col("msg_time").alias("time_after"),
    )


def ingest_lag(bronze: DataFrame) -> DataFrame:
    """Summarize event-to-topic lag in microseconds, per day and partition.

    A lag above one hour counts as late. A negative lag, caused by clock skew, counts as early.
    """
    lag = col("lag")
    lags = parse_valid_events(bronze, ARRIVAL_ORDER, ESSENTIAL_FIELDS).select(
        *MESSAGE_KEY,
        utc_date("msg_time").alias("landed_date"),
        elapsed_micros("event_time", "msg_time").alias("lag"),
    )
    keys = ["landed_date", "topic", "msg_partition"]
    percentiles = {"p50_us": 50, "p95_us": 95, "p99_us": 99, "max_us": 100}
    counts = {
        "late_count": (lag > HOUR).cast("long"),
        "early_count": (lag < 0).cast("long"),
    }
    summary = exact_percentiles(lags.distinct(), keys, "lag", percentiles, counts)
    return summary.select(
        *keys, col("row_count").alias("message_count"), *percentiles, *counts
    )


def lateness_losses(
    bronze: DataFrame, bounds_hours: Sequence[int] = LATENESS_HOURS
) -> DataFrame:
    """Count the events a stream might drop for each watermark delay in ``bounds_hours``.

    An event is at risk if, on first arrival, it trails the maximum event time so far by at least
    the delay. One fast clock advances the watermark for all events, which lag metrics don't show.
    """
    deliveries = materialize(
        parse_valid_events(bronze, ["msg_time"], ESSENTIAL_FIELDS).drop("status")
    )
    time_bucket = slot("msg_time", 10 * MINUTE)
    max_event_times = running_max(
        deliveries, "msg_time", time_bucket, "event_time", "newest"
    )
    first_arrivals = deliveries.groupBy(*EVENT_KEY).agg(
        F.min("msg_time").alias("msg_time")
    )
    lateness = elapsed_micros("event_time", "newest")
    records = [
        {
            "lateness_hours": hours,
            "event_count": count("*"),
            "at_risk_count": count_if(lateness >= hours * HOUR),
        }
        for hours in bounds_hours
    ]
    counts = lookup_join(first_arrivals, max_event_times, ["msg_time"]).agg(
        stack_records(records)
    )
    return counts.withColumn("at_risk_pct", percent("at_risk_count", "event_count"))


def redeliveries(bronze: DataFrame) -> DataFrame:
    """Return events delivered in multiple messages. If versions conflict, silver keeps only one."""
    versions = (
        parse_valid_events(bronze, ARRIVAL_ORDER)
        .distinct()
        .groupBy(*EVENT_FIELDS)
        .agg(
            count("*").alias("messages"), *_first_and_last_seen("msg_time", "msg_time")
        )
    )
    events = versions.groupBy(*EVENT_KEY).agg(
        F.sum("messages").alias("message_count"),
        count("*").alias("version_count"),
        (count("*") > 1).alias("conflicting"),
        *_first_and_last_seen("first_seen", "last_seen"),
    )
    return events.filter(col("message_count") > 1)


def reconcile_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile bronze row counts against silver, per ingestion date.

    Each bronze row falls into exactly one of five categories: a duplicate row, an invalid message,
    a redelivery, a first delivery stored in silver, or a first delivery still missing from silver.
    """
    landed_date = utc_date("msg_time").alias("landed_date")
    totals = bronze.groupBy(landed_date).agg(
        count("*").alias("row_count"), count_distinct(*MESSAGE_KEY).alias("messages")
    )

    # Valid messages are identified by event key and invalid ones by message key. A union with
    # silver's keys, grouped by both, replaces a join and avoids skew on null join keys.
    is_valid = all_not_null(ESSENTIAL_FIELDS)
    deliveries = parse_payloads(bronze, ARRIVAL_ORDER, ESSENTIAL_FIELDS).select(
        *[when(is_valid, col(name)).alias(name) for name in EVENT_KEY],
        *[when(~is_valid, col(name)).alias(name) for name in MESSAGE_KEY],
        landed_date,
    )
    category_counts = (
        deliveries.unionByName(silver.select(*EVENT_KEY), allowMissingColumns=True)
        .groupBy(*EVENT_KEY, *MESSAGE_KEY)
        .agg(
            F.min("landed_date").alias("first_landed"),
            bool_or(col("landed_date").isNull()).alias("in_silver"),
        )
        .groupBy(col("first_landed").alias("landed_date"))
        .agg(
            count("*").alias("classified"),
            count("msg_offset").alias("invalid_count"),
            count_if("in_silver").alias("stored_count"),
        )
    )
    return (
        totals.join(category_counts, "landed_date", "left")
        .fillna(0)
        .selectExpr(
            "landed_date",
            "row_count",
            "row_count - messages as repeated_count",
            "invalid_count",
            "messages - classified as redelivered_count",
            "stored_count",
            "classified - invalid_count - stored_count as missing_count",
        )
    )


def schema_drift(bronze: DataFrame) -> DataFrame:
    """Count messages by top-level payload key and JSON type, flagging keys the parser knows."""
    known_keys = [
        key for name in EVENT_FIELDS for key in wire.READ_KEYS.get(name, [name])
    ]
    payload_fields = transform(
        map_entries(wire.members("payload")),
        lambda entry: struct(
            entry["key"].alias("json_key"), _json_type(entry["value"])
        ),
    )
    return (
        bronze.select("msg_time", inline(array_distinct(payload_fields)))
        .groupBy("json_key", "json_type")
        .agg(
            count("*").alias("message_count"),
            *_first_and_last_seen("msg_time", "msg_time"),
        )
        .withColumn("known", col("json_key").isin(known_keys))
    )


def _json_type(variant: Column) -> Column:
    type_map = create_map(*[lit(name) for pair in _JSON_TYPES.items() for name in pair])
    spark_type = substring_index(schema_of_variant(variant), "<", 1)
    return coalesce(try_element_at(type_map, spark_type), lit("number")).alias(
        "json_type"
    )


def _first_and_last_seen(first_col: str, last_col: str) -> list[Column]:
    return [F.min(first_col).alias("first_seen"), F.max(last_col).alias("last_seen")]
