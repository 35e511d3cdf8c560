"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    shiftright,
    when,
)

from kerbside.functions.exact import int_div
from kerbside.operators.joins import lookup_join
from kerbside.operators.ordered import so_far


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    levels: Mapping[str, int],
    sums: Mapping[str, Column] | None = None,
    band_bits: int = 22,
    few_groups: bool = False,
) -> DataFrame:
    """Return one row per group with its ``row_count``, its percentiles and any ``sums``.

    ``value_col`` must be a non-null integer column. ``levels`` maps output names to integer
    percentile levels, computed by the nearest-rank method. ``sums`` maps output names to
    expressions of ``value_col`` to sum over the group's rows.

    Spark's ``percentile`` holds a whole group in one task. Here a histogram with bands of width
    ``2 ** band_bits`` locates the band containing each target rank, and only those bands are
    sorted. A task processes a group's bands or one band's distinct values, never a group's rows.

    Set ``few_groups`` only if the number of groups has a small bound that no data can exceed, such
    as the hours of a week. The target bands are then broadcast, which avoids a shuffle.
    """
    weighted_exprs = {"row_count": col("_weight")}
    weighted_exprs |= {
        name: expr * col("_weight") for name, expr in (sums or {}).items()
    }
    value_counts = (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("_weight"))
        .withColumn("_band", shiftright(value_col, band_bits))
    )
    targets = _locate_rank_bands(
        value_counts, group_cols, sorted(set(levels.values())), weighted_exprs
    )

    band_window = so_far(Window.partitionBy(*group_cols, "_level").orderBy(value_col))
    candidates = (
        lookup_join(
            value_counts,
            broadcast(targets) if few_groups else targets,
            [*group_cols, "_band"],
        )
        .withColumn("_seen", F.sum("_weight").over(band_window))
        .filter(col("_seen") >= col("_rank_in_band"))
    )
    return candidates.groupBy(*group_cols).agg(
        *[F.max(name).alias(name) for name in weighted_exprs],
        *[
            F.min(when(col("_level") == level, col(value_col))).alias(name)
            for name, level in levels.items()
        ],
    )


def _locate_rank_bands(
    value_counts: DataFrame,
    group_cols: Sequence[str],
    levels: list[int],
    weighted_exprs: Mapping[str, Column],
) -> DataFrame:
    """Return the target band, the rank within it and the group totals for each group and level."""
    group_window = Window.partitionBy(*group_cols)
    bands = value_counts.groupBy(*group_cols, "_band").agg(
        F.sum("_weight").alias("_size"),
        F.sum(F.sum("_weight"))
        .over(so_far(group_window.orderBy("_band")))
        .alias("_through"),
        *[
            F.sum(F.sum(expr)).over(group_window).alias(name)
            for name, expr in weighted_exprs.items()
        ],
    )
    rank = greatest(int_div(col("row_count") * col("_level") + 99, 100), lit(1))
    return (
        bands.withColumn("_level", explode(lit(levels)))
        .withColumn("_rank_in_band", rank - (col("_through") - col("_size")))
        .filter(col("_rank_in_band").between(1, col("_size")))
        .select(*group_cols, "_band", "_level", "_rank_in_band", *weighted_exprs)
    )
