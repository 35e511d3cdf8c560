"""Range-partition the rows of skewed keys into time slices that each fit in one task."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    from_json,
    get,
    lit,
    row_number,
    unix_micros,
    when,
    xxhash64,
)

from kerbside.functions.names import quoted

# Session config key and default for the target number of rows per key that one task sorts.
SLICE_ROWS_SETTING = "spark.kerbside.sliceRows"
_SLICE_ROWS = 500_000

_SAMPLES_PER_SLICE = 32


def time_slices(df: DataFrame, key_cols: Sequence[str], time_col: str) -> Column:
    """Return a slice index that is non-decreasing over time, or null for keys that fit in one task.

    A hash-based row sample detects skewed keys and sets slice boundaries by row count rather than
    duration. Only the boundaries are collected, one for each task the sort needs. Rows with the
    same microsecond timestamp stay in the same slice.
    """
    rows_per_slice = int(df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(_SLICE_ROWS)))
    sample_modulus = max(1, rows_per_slice // _SAMPLES_PER_SLICE)
    key_hash_sql = f"xxhash64({', '.join(map(quoted, key_cols))})"
    micros = unix_micros(time_col)
    rank = row_number().over(Window.partitionBy("owner").orderBy("micros"))
    boundaries = (
        df.filter(xxhash64("*") % sample_modulus == 0)
        .distinct()
        .select(expr(key_hash_sql).alias("owner"), micros.alias("micros"))
        .withColumn("rank", rank)
        .filter(
            (col("rank") % (rows_per_slice // sample_modulus) == 0)
            & col("micros").isNotNull()
        )
        .collect()
    )
    if not boundaries:
        return lit(None).cast("int")
    skewed_hashes_sql = ", ".join(
        sorted({f"{boundary.owner}L" for boundary in boundaries})
    )
    slice_index = bucketize(micros, [boundary.micros for boundary in boundaries])
    return when(expr(f"{key_hash_sql} in ({skewed_hashes_sql})"), slice_index)


def bucketize(value: Column, boundaries: Iterable[float]) -> Column:
    """Count the distinct boundaries less than or equal to ``value``, using binary search."""
    sorted_boundaries = sorted(set(boundaries))
    # A single literal keeps the query plan small regardless of the number of boundaries.
    boundary_array = from_json(lit(json.dumps(sorted_boundaries)), "array<double>")
    strides = lit(
        [2**power for power in range(len(sorted_boundaries).bit_length(), -1, -1)]
    )

    def advance_index(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(get(boundary_array, next_index - 1) <= value, next_index).otherwise(
            index
        )

    return aggregate(strides, lit(0), advance_index)
