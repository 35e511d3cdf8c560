"""Sweep-line counts of overlapping time intervals, without a pairwise join.

Intervals are half-open: the start is inclusive and the end is exclusive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from kerbside.functions.clock import HOUR, MINUTE, add_duration, time_buckets_between
from kerbside.functions.exact import floor_div
from kerbside.functions.names import stack_records
from kerbside.operators.ordered import before_now, running_totals, so_far
from kerbside.operators.slices import time_slices


def hourly_concurrency(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return the ``interval_count``, ``peak`` concurrency and ``busy_micros`` per ``hour_start``.

    Each interval is exploded into one row per clock hour, so it should last hours, not months.
    Starts count +1 and ends -1. The running sum is computed within each minute and offset by the
    net change of earlier minutes, so even a very busy hour is spread over sixty tasks.
    """
    hour_end = (col("_hour") + 1) * HOUR
    endpoints = _split_by_hour(intervals, start_col, end_col).select(
        "_hour",
        _explode_endpoints(
            greatest(unix_micros(start_col), col("_hour") * HOUR),
            least(unix_micros(end_col), hour_end),
        ),
    )
    deltas = endpoints.groupBy("_hour", "_at").agg(
        F.sum("_step").alias("net"), count_if(col("_step") > 0).alias("opened")
    )
    minute_window = so_far(Window.partitionBy("_hour", "_minute").orderBy("_at"))
    remaining_micros = (hour_end - col("_at")).cast("decimal(10,0)")
    minute_stats = (
        deltas.withColumn("_minute", floor_div(col("_at"), MINUTE))
        .withColumn("rise", F.sum("net").over(minute_window))
        .groupBy("_hour", "_minute")
        .agg(
            F.max("rise").alias("rise"),
            F.sum("net").alias("net"),
            F.sum("opened").alias("opened"),
            F.sum(col("net") * remaining_micros).alias("busy"),
        )
    )
    already_open = F.sum("net").over(
        before_now(Window.partitionBy("_hour").orderBy("_minute"))
    )
    return (
        minute_stats.withColumn("level", coalesce(already_open, lit(0)) + col("rise"))
        .groupBy("_hour")
        .agg(
            timestamp_micros(col("_hour") * HOUR).alias("hour_start"),
            F.sum("opened").alias("interval_count"),
            F.max("level").alias("peak"),
            F.sum("busy").cast("double").alias("busy_micros"),
        )
        .drop("_hour")
    )


def overlap_counts(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return the intervals that overlap others with the same key, with their ``overlap_count``.

    Rows must be distinct. An interval overlaps all that start before it ends, except for itself and
    those that have ended by its start. Both numbers are running counts over the key's endpoints,
    which are split into time slices for hot keys. The input is scanned more than once.
    """
    endpoints = intervals.select("*", _explode_endpoints(col(start_col), col(end_col)))
    is_start = col("_step") > 0
    counts = {"_begun": is_start.cast("int"), "_ended": (~is_start).cast("int")}
    cumulative = running_totals(
        endpoints, keys, ["_at", "_step"], time_slices(endpoints, keys, "_at"), counts
    )
    contribution = when(is_start, -col("_ended") - 1).otherwise(col("_begun"))
    return (
        cumulative.groupBy(*intervals.columns)
        .agg(F.sum(contribution).alias("overlap_count"))
        .filter(col("overlap_count") > 0)
    )


def _split_by_hour(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    return intervals.withColumn(
        "_hour",
        explode(time_buckets_between(start_col, add_duration(end_col, -1), HOUR)),
    )


def _explode_endpoints(start: Column, end: Column) -> Column:
    return stack_records([{"_at": start, "_step": 1}, {"_at": end, "_step": -1}])
