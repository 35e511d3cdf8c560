"""Column-level profiles of any table, each computed in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
)
from pyspark.sql.types import NumericType

from kerbside.functions.exact import finite_or_null, rounded_mean, rounded_percent
from kerbside.functions.names import quoted, stack_records

HIGH_NULL_PCT = 10.0
QUANTILE_LEVELS = (1, 5, 25, 50, 75, 95, 99)

# Per-partition sketches are merged in a single task, so their number must not grow with the table.
_MAX_SKETCHES = 4096

_STATISTICS = ["min_value", "max_value", "mean_value"]


def numeric_columns(table: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]


def profile(table: DataFrame) -> DataFrame:
    """Return each column's position, type, row count and nulls, plus min, max and mean if numeric.

    Percentages and means are rounded to two decimals. An empty table reports 0% nulls.
    """
    numeric_cols = numeric_columns(table)
    null_double = lit(None).cast("double")
    records = _column_metadata_records(table)
    for record, name in zip(records, table.columns):
        record["null_count"] = _null_count(name)
        record |= (
            _numeric_statistics(name)
            if name in numeric_cols
            else dict.fromkeys(_STATISTICS, null_double)
        )
    stats = _with_null_pct(table.agg(stack_records(records)))
    return stats.select(*stats.columns[:4], "null_count", "null_pct", *_STATISTICS)


def list_column_metadata(table: DataFrame) -> DataFrame:
    """Return each column's position, type and row count. For Parquet, only file footers are read."""
    return table.agg(stack_records(_column_metadata_records(table)))


def profile_nulls(table: DataFrame) -> DataFrame:
    """Return ``row_count``, ``null_count`` and ``null_pct`` per column, without numeric statistics."""
    row_count = count("*")
    records = [
        {"column_name": name, "row_count": row_count, "null_count": _null_count(name)}
        for name in table.columns
    ]
    return _with_null_pct(table.agg(stack_records(records)))


def high_null_columns(
    table: DataFrame, threshold_pct: float = HIGH_NULL_PCT
) -> DataFrame:
    """Return the columns whose null percentage, rounded to two decimals, exceeds ``threshold_pct``."""
    return profile_nulls(table).filter(col("null_pct") > threshold_pct)


def approximate_quantiles(
    table: DataFrame,
    levels_pct: Sequence[int] = QUANTILE_LEVELS,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return the approximate quantile and count of finite values per numeric column and level."""
    probabilities = [level / 100 for level in levels_pct]
    records = []
    for name in numeric_columns(table):
        value = finite_or_null(name).cast("double")
        estimates = percentile_approx(value, probabilities, round(1 / rank_error))
        records.append(
            {"column_name": name, "value_count": count(value), "estimates": estimates}
        )
    quantiles = table.coalesce(_MAX_SKETCHES).agg(stack_records(records))
    exploded = quantiles.select(
        "*", posexplode(lit(list(levels_pct))).alias("at", "level_pct")
    )
    estimate = get("estimates", "at").alias("estimate")
    return exploded.select("column_name", "level_pct", "value_count", estimate)


def find_heavy_hitters(
    table: DataFrame, columns: Sequence[str], inverse_support: int
) -> DataFrame:
    """Return each column's non-null values with a frequency of about ``1 / inverse_support`` or more.

    Frequent-item sketches find them without shuffling the rows. There are no false negatives, and
    ``row_estimate`` overestimates the true count by less than a third of the threshold row count.
    """
    records = [
        {
            "column_name": name,
            "table_rows": count("*"),
            "top": expr(
                f"approx_top_k(string({quoted(name)}), {2 * inverse_support}, {12 * inverse_support})"
            ),
        }
        for name in columns
    ]
    return (
        table.coalesce(_MAX_SKETCHES)
        .agg(stack_records(records))
        .select(
            "column_name",
            inline("top").alias("key_value", "row_estimate"),
            "table_rows",
        )
        .filter(
            isnotnull("key_value")
            & (col("row_estimate") * inverse_support >= col("table_rows"))
        )
    )


def _column_metadata_records(table: DataFrame) -> list[dict[str, object]]:
    row_count = count("*")
    return [
        {
            "column_name": name,
            "column_number": position,
            "data_type": data_type,
            "row_count": row_count,
        }
        for position, (name, data_type) in enumerate(table.dtypes, start=1)
    ]


def _null_count(name: str) -> Column:
    return expr(f"count(*) - count({quoted(name)})")


def _numeric_statistics(name: str) -> dict[str, Column]:
    min_value, max_value = (
        expr(f"double({agg_func}({quoted(name)}))") for agg_func in ("min", "max")
    )
    return dict(zip(_STATISTICS, (min_value, max_value, rounded_mean(name))))


def _with_null_pct(stats: DataFrame) -> DataFrame:
    null_pct = coalesce(rounded_percent("null_count", "row_count"), lit(0.0))
    return stats.withColumn("null_pct", null_pct)
