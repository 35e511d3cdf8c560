"""Joins that keep partitions balanced when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, struct, when

from kerbside.functions.clock import elapsed_micros
from kerbside.operators.ordered import before_now, running_totals
from kerbside.operators.slices import time_slices
from kerbside.sources.scratch import materialize


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key. Null keys match.

    Adaptive query execution splits a hot key across tasks, but only if both sides come straight
    from a shuffle and nothing downstream relies on the join's partitioning. Null-safe equality
    hashes the key differently, which guarantees both, even next to an aggregation on the same key.
    """
    key_aliases = {name: f"_lookup_{name}" for name in keys}
    conditions = [
        col(left).eqNullSafe(col(right)) for left, right in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def asof_join_other_owner(
    probes: DataFrame,
    candidates: DataFrame,
    key: str,
    time_col: str,
    owner_col: str,
    within: int,
) -> DataFrame:
    """Forward as-of join: add a ``match`` struct with the next candidate's time and owner to each probe.

    A match has the same non-null ``key`` and a different owner, and is strictly later by at most
    ``within`` microseconds; ties go to the smallest owner. To avoid a pairwise join, both sides are
    unioned and sorted by descending time, in slices for hot keys, and each probe takes the earliest
    candidate among the preceding rows.
    """
    valid_candidates = candidates.filter(col(key).isNotNull())
    valid_candidates = valid_candidates.select(
        key, time_col, owner_col, struct(time_col, owner_col).alias("_candidate")
    )
    combined = materialize(
        probes.unionByName(valid_candidates, allowMissingColumns=True)
    )
    is_candidate = col("_candidate").isNotNull()
    latest_first = [desc(time_col), is_candidate, desc(owner_col)]
    slice_expr = -time_slices(combined, [key], time_col)

    # If the next candidate has the probe's owner, skip that owner's consecutive candidates: find the
    # nearest candidate whose successor has a different owner, and use that successor.
    next_other_owner = when(col("_next")[owner_col] != col(owner_col), col("_next"))
    for min_exprs in {"_next": col("_candidate")}, {
        "_beyond": when(is_candidate, next_other_owner)
    }:
        combined = running_totals(
            combined, [key], latest_first, slice_expr, {}, min_exprs, before_now
        )
    match = coalesce(next_other_owner, col("_beyond"))
    in_range = elapsed_micros(time_col, match[time_col]) <= within
    return combined.filter(~is_candidate).select(
        *probes.columns, when(in_range, match).alias("match")
    )
