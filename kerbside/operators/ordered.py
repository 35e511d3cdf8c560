"""Ordered window calculations for keys with too many rows for one task.

A window partitioned by key alone sorts all of a key's rows in one task. Here they are split into
*slices*, consecutive ranges of the sort order. One window runs within each slice, and a second one
over per-slice aggregates carries the result across slices. An unsplit key has a null slice.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    explode,
    floor,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from kerbside.functions.clock import elapsed_micros


def so_far(window: WindowSpec) -> WindowSpec:
    """Return the window framed from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before_now(window: WindowSpec) -> WindowSpec:
    """Return the window framed over all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def pair_with_previous(
    df: DataFrame, keys: Sequence[str], order_col: str, slice_expr: Column
) -> DataFrame:
    """Add the preceding row as the struct ``previous``, dropping the first row of each key.

    ``order_col`` must be unique within a key.
    """
    value_cols = [name for name in df.columns if name not in (*keys, order_col)]
    sliced = df.withColumn("_slice", slice_expr).repartition(*keys, "_slice")
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(order_col)
    previous = lag(struct(order_col, *value_cols)).over(slice_window)
    in_slice_pairs = sliced.select(*df.columns, previous.alias("previous"))

    def get_boundary_row(agg_func: Callable[[str, str], Column]) -> Column:
        return struct(
            *[
                agg_func(name, order_col).alias(name)
                for name in (order_col, *value_cols)
            ]
        )

    key_window = Window.partitionBy(*keys).orderBy("_slice")
    boundary_pairs = (
        sliced.groupBy(*keys, "_slice")
        .agg(
            get_boundary_row(min_by).alias("_first"),
            lag(get_boundary_row(max_by)).over(key_window).alias("previous"),
        )
        .select(*keys, "_first.*", "previous")
    )
    return in_slice_pairs.unionByName(boundary_pairs).filter(
        col("previous").isNotNull()
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_expr: Column,
    sums: Mapping[str, Column],
    least: Mapping[str, Column] | None = None,
    frame: Callable[[WindowSpec], WindowSpec] = so_far,
) -> DataFrame:
    """Add a per-key running sum for each named, non-null expression in ``sums``.

    Expressions in ``least`` get a running minimum that ignores nulls. Pass ``before_now`` as
    ``frame`` to exclude the current row.
    """
    aggs = {name: F.sum(expr) for name, expr in sums.items()}
    aggs |= {name: F.min(expr) for name, expr in (least or {}).items()}
    sliced = df.withColumn("_slice", slice_expr)
    slice_keys = [*keys, "_slice"]
    earlier_slices = before_now(Window.partitionBy(*keys).orderBy("_slice"))
    slice_window = frame(Window.partitionBy(*slice_keys).orderBy(*order_by))

    prefix_exprs, results = [], []
    for name, agg in aggs.items():
        cross_slice_agg = F.sum(agg) if name in sums else F.min(agg)
        prefix_exprs.append(
            cross_slice_agg.over(earlier_slices).alias(f"_before_{name}")
        )
        partials = agg.over(slice_window), col(f"_before_{name}")
        result = sum(map(zeroifnull, partials)) if name in sums else F.least(*partials)
        results.append(result.alias(name))
    prefix_totals = (
        sliced.filter(col("_slice").isNotNull()).groupBy(*slice_keys).agg(*prefix_exprs)
    )
    return sliced.join(prefix_totals, slice_keys, "left").select(*df.columns, *results)


def running_max(
    df: DataFrame, order_col: str, slice_expr: Column, value_col: str, output_col: str
) -> DataFrame:
    """Return the running maximum of ``value_col``, with one row per distinct ``order_col`` value."""
    maxima = (
        df.groupBy(order_col)
        .agg(F.max(value_col).alias("_value"))
        .withColumn("_slice", slice_expr)
    )
    earlier_slices = before_now(Window.orderBy("_slice"))
    prefix_max = df.groupBy(slice_expr.alias("_slice")).agg(
        F.max(value_col).alias("_before")
    )
    prefix_max = prefix_max.withColumn("_before", F.max("_before").over(earlier_slices))
    slice_max = F.max("_value").over(Window.partitionBy("_slice").orderBy(order_col))
    return maxima.join(prefix_max, "_slice").select(
        order_col, greatest(slice_max, "_before").alias(output_col)
    )


def trailing_mean(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    window_size: int,
    output_col: str,
    block_size: int = 4096,
) -> DataFrame:
    """Add the moving average of ``value_col`` over the current and ``window_size - 1`` preceding rows.

    ``position_col`` must number each key's rows without gaps. Rows are partitioned into blocks, and
    the last rows of each block are replicated into the next so that its windows are complete.
    """
    block_size = max(block_size, window_size)
    own_block, last_block = (
        floor((col(position_col) + offset) / block_size)
        for offset in (0, window_size - 1)
    )
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_col)
        .rowsBetween(1 - window_size, 0)
    )
    return (
        df.withColumn("_block", explode(sequence(own_block, last_block)))
        .withColumn(output_col, avg(value_col).over(window))
        .filter(col("_block") == own_block)
        .drop("_block")
    )


def label_sessions(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str, max_gap: int
) -> DataFrame:
    """Sessionize time spans at most ``max_gap`` apart, adding the session start time as ``session``.

    Pass one span per key and time bucket of width ``max_gap``, not one per event. Events in such a
    bucket always share a session, and the number of buckets then bounds the spans per key.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    gap = elapsed_micros(F.max(end_col).over(before_now(window)), start_col)
    session_start = when(gap.isNull() | (gap > max_gap), col(start_col))
    with_starts = spans.withColumn("session", session_start)
    return with_starts.withColumn("session", F.max("session").over(window))


def explode_lookback(daily_df: DataFrame, date_col: str, days: int) -> DataFrame:
    """Replicate each row for its own date and the next ``days`` dates, adding its ``age`` in days.

    Grouping the result by date aggregates a trailing calendar window without a global sort.
    """
    exploded = daily_df.withColumn("age", explode(sequence(lit(0), lit(days))))
    return exploded.withColumn(date_col, date_add(date_col, "age"))


def value_at_lag(
    value_col: str, min_lag: int, max_lag: int | Column | None = None
) -> Column:
    """Return ``value_col`` at the given lag or lag range, else null. Use after ``explode_lookback``."""
    in_range = col("age").between(min_lag, min_lag if max_lag is None else max_lag)
    return when(in_range, col(value_col))
