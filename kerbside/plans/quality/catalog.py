"""Data catalog that stores one JSON metadata document per table."""

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    collect_set,
    concat_ws,
    current_timestamp,
    explode,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from kerbside.operators.profiling import HIGH_NULL_PCT, list_column_metadata, profile
from kerbside.plans.gold import descriptions
from kerbside.plans.gold.refresh import read_gold, get_source_tables

SILVER_NAME = "ride_events"

_COLUMN_METADATA_TYPES = {
    "column_number": "int",
    "column_name": "string",
    "data_type": "string",
    "description": "string",
    "null_pct": "double",
    "min_value": "double",
    "max_value": "double",
    "mean_value": "double",
}
_ENTRY_SCHEMA = (
    "table_name string, layer string, row_count bigint, generated_at timestamp, "
    "description string, high_null_columns array<string>, "
    f"columns array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in _COLUMN_METADATA_TYPES.items())}>>"
)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column of the given tables."""
    return _union_by_table({name: profile(table) for name, table in tables.items()})


def list_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List each table's columns, data types and row count without reading column values."""
    return _union_by_table(
        {name: list_column_metadata(table) for name, table in tables.items()}
    )


def refresh_catalog(
    silver: DataFrame, gold_root: str, catalog_path: str, file_format: str = "parquet"
) -> None:
    """Profile silver, list the tables under ``gold_root`` and write a catalog entry for each.

    Only those entries are overwritten. Entries for dropped tables remain, with their old timestamp.
    """
    metadata = profile_tables({SILVER_NAME: silver}).withColumn("layer", lit("silver"))
    gold = read_gold(silver.sparkSession, gold_root, file_format)
    if gold:
        gold_metadata = list_tables(gold).withColumn("layer", lit("gold"))
        metadata = metadata.unionByName(gold_metadata, allowMissingColumns=True)
    high_null_column = when(col("null_pct") > HIGH_NULL_PCT, col("column_name"))
    column_descriptions = {
        f"{name}.{column}": descriptions.get_column_description(name, column)
        for name, table in {SILVER_NAME: silver, **gold}.items()
        for column in table.columns
    }
    qualified_name = concat_ws(".", "table_name", "column_name")
    metadata = metadata.withColumn(
        "description", _map_literal(column_descriptions)[qualified_name]
    )
    entries = metadata.groupBy("table_name", "layer", "row_count").agg(
        _map_literal(descriptions.TABLE_DESCRIPTIONS)[col("table_name")].alias(
            "description"
        ),
        current_timestamp().alias("generated_at"),
        sort_array(collect_list(high_null_column)).alias("high_null_columns"),
        sort_array(collect_list(struct(*_COLUMN_METADATA_TYPES))).alias("columns"),
    )
    writer = entries.write.partitionBy("table_name").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").json(catalog_path)


def read_catalog(spark: SparkSession, catalog_path: str) -> DataFrame:
    """Read the catalog entries and flatten them to one row per column."""
    entries = spark.read.schema(_ENTRY_SCHEMA).json(catalog_path)
    return entries.select("layer", "table_name", "row_count", inline("columns")).select(
        "layer",
        "table_name",
        "column_name",
        "column_number",
        "data_type",
        "row_count",
        "null_pct",
        "min_value",
        "max_value",
        "mean_value",
    )


def data_dictionary(catalog_path: str, check_results: DataFrame) -> DataFrame:
    """Return the description, source table and quality checks for each column in the catalog.

    ``check_results`` is the output of ``run_checks``. ``checks`` lists a column's rules and
    ``checks_hold`` indicates whether they all passed; both are null for a column without rules.
    """
    entries = check_results.sparkSession.read.schema(_ENTRY_SCHEMA).json(catalog_path)
    metadata = entries.withColumn("column", explode("columns")).select(
        "table_name",
        "column.column_name",
        col("description").alias("table_description"),
        col("column.description").alias("column_description"),
        _map_literal(get_source_tables(SILVER_NAME))[col("table_name")].alias(
            "source_table"
        ),
    )
    check_summary = check_results.groupBy("table_name", "column_name").agg(
        array_join(sort_array(collect_set("rule_kind")), ",").alias("checks"),
        bool_and("passed").alias("checks_hold"),
    )
    return metadata.join(check_summary, ["table_name", "column_name"], "left")


def _union_by_table(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    tagged = [
        df.select(lit(name).alias("table_name"), "*")
        for name, df in dfs_by_table.items()
    ]
    return reduce(DataFrame.unionByName, tagged)


def _map_literal(mapping: Mapping[str, str | None]) -> Column:
    return from_json(lit(json.dumps(mapping)), "map<string,string>")
