"""Compact approximations of the event history: daily HyperLogLog sketches and ride samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from kerbside.functions.clock import utc_date, week_start
from kerbside.functions.names import stack_records
from kerbside.sources.keyed import KeyedTable

_COUNTED_ENTITIES = ["ride", "driver", "passenger"]

# 2 ** 15 registers: about 16 KB per sketch and a standard error of 0.6 percent.
_HLL_PRECISION = 15


def daily_sketches(events: DataFrame) -> DataFrame:
    """Compute daily event counts and HyperLogLog sketches of rides, drivers and passengers."""
    sketch_aggs = []
    for entity in _COUNTED_ENTITIES:
        # Hash the IDs because the sketch ignores empty strings, and an empty ID must be counted.
        id_hash = when(col(f"{entity}_id").isNotNull(), xxhash64(f"{entity}_id"))
        sketch_aggs.append(
            hll_sketch_agg(id_hash, _HLL_PRECISION).alias(f"{entity}_sketch")
        )
    by_day = events.groupBy(utc_date("event_time").alias("event_date"))
    return by_day.agg(count("*").alias("event_count"), *sketch_aggs)


def upsert_daily_sketches(events: DataFrame, path: str) -> DataFrame:
    """Upsert daily sketches and return the full table. ``events`` must cover complete days."""
    sketches = daily_sketches(events)
    table = KeyedTable(events.sparkSession, path, sketches.schema, ["event_date"])
    table.merge(table.next_version(), sketches)
    return table.read()


def active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct rides, drivers and passengers per day, week and overall from sketches."""
    periods = [
        {"grain": "day", "start": col("event_date")},
        {"grain": "week", "start": week_start("event_date")},
        {"grain": "all", "start": lit(None).cast("date")},
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(f"{entity}_sketch")).alias(
            f"{entity}_estimate"
        )
        for entity in _COUNTED_ENTITIES
    ]
    return (
        sketches.select("*", stack_records(periods))
        .groupBy("grain", "start")
        .agg(
            coalesce("start", F.min("event_date")).alias("period_start"),
            F.sum("event_count").alias("event_count"),
            *estimates,
        )
        .drop("start")
    )


def sample_rides(events: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all events for a fraction of rides, sampled by ride ID hash to avoid a shuffle.

    Sampling is deterministic, and a smaller fraction yields a subset of a larger one.
    """
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), "ride_id"), 11) / 2.0**53
    return events.filter(normalized_hash < fraction)
