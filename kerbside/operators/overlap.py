"""Value overlap between the string columns of a set of tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import StringType

from kerbside.functions.names import column, stack_records


def column_overlaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact overlap counts for each ordered pair of string columns that share a value.

    ``distinct_count`` counts the first column's distinct values, ``shared_count`` those also in the
    other column, and ``orphan_rows`` the rows that an inner join to the other would drop. The
    ``relation`` of the first to the other is same, within, covers or overlaps. Nulls are ignored,
    and strings are compared exactly.

    No joins are needed. Each table is scanned once, and one aggregation finds the columns that
    contain each value. Values with the same column set are aggregated before pairs are generated.
    """
    string_cols = [
        (name, field.name)
        for name, df in tables.items()
        for field in df.schema
        if isinstance(field.dataType, StringType)
    ]
    if not string_cols:
        raise ValueError("None of the tables has a string column")
    pairs = (
        _count_by_column_set(tables, string_cols)
        .withColumn("one", explode("holders"))
        .withColumn("other", explode("holders"))
        .groupBy("one", "other")
        .agg(
            F.sum("values").alias("shared_count"),
            F.sum(get("rows", "one")).alias("matched"),
        )
    )
    # A column's largest overlap is with itself, so the maximum is its distinct count.
    distinct_count, other_count = (
        F.max("shared_count").over(Window.partitionBy(side))
        for side in ("one", "other")
    )
    is_subset = distinct_count == col("shared_count")
    is_superset = other_count == col("shared_count")
    relation = (
        when(is_subset & is_superset, "same")
        .when(is_subset, "within")
        .when(is_superset, "covers")
    )
    table_names, column_names = (lit(list(names)) for names in zip(*string_cols))
    overlaps = pairs.select(
        get(table_names, "one").alias("table_name"),
        get(column_names, "one").alias("column_name"),
        get(table_names, "other").alias("other_table"),
        get(column_names, "other").alias("other_column"),
        distinct_count.alias("distinct_count"),
        "shared_count",
        (F.max("matched").over(Window.partitionBy("one")) - col("matched")).alias(
            "orphan_rows"
        ),
        relation.otherwise("overlaps").alias("relation"),
    )
    return overlaps.filter("table_name <> other_table or column_name <> other_column")


def _count_by_column_set(
    tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count the ``values`` found in exactly each column set (``holders``), and their ``rows`` per column."""
    by_table: dict[str, list[dict]] = {}
    for index, (table_name, col_name) in enumerate(columns):
        by_table.setdefault(table_name, []).append(
            {"number": index, "value": column(col_name)}
        )
    unpivoted = reduce(
        DataFrame.union,
        (tables[t].select(stack_records(records)) for t, records in by_table.items()),
    )

    indices = range(len(columns))
    counts = [count_if(col("number") == i).alias(f"rows_{i}") for i in indices]
    value_counts = unpivoted.filter(isnotnull("value")).groupBy("value").agg(*counts)
    column_set = array_compact(array(*[when(col(f"rows_{i}") > 0, i) for i in indices]))
    return value_counts.groupBy(column_set.alias("holders")).agg(
        count("*").alias("values"),
        array(*[F.sum(f"rows_{i}") for i in indices]).alias("rows"),
    )
