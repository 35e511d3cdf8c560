"""Null filtering and deduplication."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from kerbside.functions.clock import MINUTE, slot

ROWS_PER_TASK = 250_000


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that all columns are non-null. Empty strings and NaN are not null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_cols``, plus any per-key aggregates.

    Uses an aggregate rather than a window, so partial aggregation reduces the rows before the
    shuffle and hot keys do not cause skew.
    """
    return _select_row_per_key(df, key_cols, order_cols, min_by, aggregates)


def last_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Like ``first_per_key``, but return the last row for each key."""
    return _select_row_per_key(df, key_cols, order_cols, max_by, aggregates)


def distinct_by_time(
    df: DataFrame,
    time_col: str,
    key_cols: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the distinct rows, range-partitioned by time with about ``rows_per_task`` rows each.

    Duplicates share a timestamp, so one shuffle both deduplicates the rows and clusters them by
    date. Only minutes with more than ``rows_per_task`` rows can hold enough duplicates to cause
    skew, so those are deduplicated first.
    """
    minute = slot(time_col, MINUTE)
    minute_counts_df = df.groupBy(minute.alias("minute")).count()
    minute_if_skewed = when(col("count") > rows_per_task, col("minute"))
    total_rows, skewed_minutes = minute_counts_df.agg(
        F.sum("count"), collect_list(minute_if_skewed)
    ).first()
    if skewed_minutes:
        is_skewed = minute.isin(skewed_minutes).eqNullSafe(True)
        df = df.filter(~is_skewed).union(df.filter(is_skewed).distinct())
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, (total_rows or 0) // rows_per_task + 1)
    return df.repartitionByRange(
        num_partitions, *dict.fromkeys([time_col, *key_cols])
    ).distinct()


def with_dedup_weight(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add a ``weight`` column that sums to 1 per key, without shuffling full rows.

    Every input row has weight 1. Each duplicated key gets a correction row with weight
    ``1 - count`` and nulls in the other non-key columns. Only the keys are shuffled to find the
    duplicates. Input rows keep their partitioning, so related rows stay co-located for downstream
    partial aggregation.
    """
    corrections_df = (
        df.groupBy(*key_cols).agg((1 - count("*")).alias("weight")).filter("weight < 0")
    )
    return df.withColumn("weight", lit(1)).unionByName(
        corrections_df, allowMissingColumns=True
    )


def _select_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    selected_row = agg_func(struct(*value_cols), struct(*order_cols)).alias("_kept")
    grouped_df = df.groupBy(*key_cols).agg(selected_row, *aggregates)
    output_cols = [
        name if name in key_cols else col("_kept")[name].alias(name)
        for name in df.columns
    ]
    return grouped_df.select(*output_cols, *grouped_df.columns[len(key_cols) + 1 :])
