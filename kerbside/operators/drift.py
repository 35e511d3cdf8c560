"""Exact distribution distances for drift detection on datasets of any size."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, lit, when

from kerbside.functions.exact import finite_or_null
from kerbside.functions.names import stack_records
from kerbside.operators.joins import lookup_join
from kerbside.operators.ordered import running_totals
from kerbside.sources.scratch import materialize

_NUM_SLICES = 4096
_POINT_COLUMNS = ["column_name", "value"]


def compute_ks_distances(
    df: DataFrame, group_col: str, baseline_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance from a baseline for each group's numeric columns.

    Returns one row per non-null ``group_col`` value and ``column_name``, with the ``value_count``
    and ``baseline_count`` of finite values. The distance is the exact fraction ``gap / scale``;
    ``gap`` is null if either side has no finite values.

    A group's empirical CDF changes only at its own values, so the maximum difference occurs at or
    just before one of them. The baseline's cumulative counts are therefore computed once, not once
    per group. Both sides are first aggregated to distinct values, then accumulated in quantile
    slices that each hold about the same number of distinct values.
    """
    group_keys = [group_col, "column_name"]
    sample_counts_df = materialize(
        _count_values(df.filter(isnotnull(group_col)), [group_col], columns)
    )
    sample_points_df = sample_counts_df.select(*_POINT_COLUMNS, lit(0).alias("count"))
    points_df = (
        _count_values(baseline_df, [], columns)
        .union(sample_points_df)
        .filter(isnotnull("value"))
    )
    points_df = materialize(
        points_df.groupBy(*_POINT_COLUMNS).agg(F.sum("count").alias("baseline_at"))
    )
    bucketizer = _build_bucketizer(points_df)

    def add_cumulative_count(
        counts_df: DataFrame, key_cols: list[str], count_col: str, output_col: str
    ) -> DataFrame:
        sliced_df = bucketizer.transform(counts_df)
        amounts = {output_col: col(count_col)}
        return running_totals(
            sliced_df, key_cols, ["value"], col("slice"), amounts
        ).drop("slice")

    finite_count = F.sum(when(isnotnull("value"), col("count")).otherwise(0))
    sizes_df = sample_counts_df.groupBy(*group_keys).agg(
        finite_count.alias("value_count")
    )
    baseline_sizes_df = points_df.groupBy("column_name").agg(
        F.sum("baseline_at").alias("baseline_count")
    )
    sizes_df = sizes_df.join(baseline_sizes_df, "column_name", "left").fillna(
        0, "baseline_count"
    )
    sizes_df = materialize(sizes_df)

    sample_cdf_df = add_cumulative_count(
        sample_counts_df.filter(isnotnull("value")), group_keys, "count", "through"
    )
    baseline_cdf_df = add_cumulative_count(
        points_df, ["column_name"], "baseline_at", "baseline_through"
    )
    diff_at_value = _scaled_cdf_difference(col("through"), col("baseline_through"))
    diff_before_value = _scaled_cdf_difference(
        expr("through - count"), expr("baseline_through - baseline_at")
    )
    max_diff_df = (
        lookup_join(
            sample_cdf_df.join(baseline_cdf_df, _POINT_COLUMNS), sizes_df, group_keys
        )
        .groupBy(*group_keys)
        .agg(F.max(greatest(diff_at_value, diff_before_value)).alias("gap"))
    )
    scale = _multiply_counts(col("value_count"), col("baseline_count"))
    gap = when(scale > 0, col("gap"))
    return sizes_df.join(max_diff_df, group_keys, "left").select(
        *group_keys,
        "value_count",
        "baseline_count",
        gap.alias("gap"),
        scale.alias("scale")
    )


def _count_values(
    df: DataFrame, group_cols: list[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``count`` of each value in each column, treating non-finite values as null."""
    records = [
        {"column_name": name, "value": finite_or_null(name).cast("double")}
        for name in columns
    ]
    return (
        df.select(*group_cols, stack_records(records))
        .groupBy(*group_cols, *_POINT_COLUMNS)
        .count()
    )


def _build_bucketizer(points_df: DataFrame) -> Bucketizer:
    """Build a quantile bucketizer. Its splits affect only partitioning, not the result."""
    probabilities = [i / _NUM_SLICES for i in range(1, _NUM_SLICES)]
    splits = {
        -math.inf,
        0.0,
        math.inf,
        *points_df.approxQuantile("value", probabilities, 1 / _NUM_SLICES),
    }
    return Bucketizer(splits=sorted(splits), inputCol="value", outputCol="slice")


def _scaled_cdf_difference(sample_rank: Column, baseline_rank: Column) -> Column:
    scaled_sample_rank = _multiply_counts(sample_rank, col("baseline_count"))
    return F.abs(
        scaled_sample_rank - _multiply_counts(baseline_rank, col("value_count"))
    )


def _multiply_counts(left: Column, right: Column) -> Column:
    """Multiply two row counts as decimals to avoid 64-bit overflow."""
    return left.cast("decimal(18)") * right.cast("decimal(18)")
