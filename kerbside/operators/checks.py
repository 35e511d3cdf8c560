"""Declarative data quality checks for any table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    isnan,
    lit,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructType

from kerbside.functions.names import column, stack_records

NOT_NULL = "not_null"
UNIQUE = "unique"
RANGE = "range"
ACCEPTED_VALUES = "accepted_values"

# The column type required by each kind of rule.
_REQUIRED_COLUMN_TYPES = {
    NOT_NULL: object,
    UNIQUE: object,
    RANGE: DoubleType,
    ACCEPTED_VALUES: StringType,
}


@dataclass(frozen=True)
class Rule:
    """A data quality expectation for one column. Null values violate only ``not_null``."""

    column_name: str
    kind: str
    min_value: float | None = None
    max_value: float | None = None
    allowed_values: tuple[str, ...] = ()

    def fits(self, schema: StructType) -> bool:
        """Return whether the kind is supported and the column exists with a compatible type."""
        if (
            self.kind not in _REQUIRED_COLUMN_TYPES
            or self.column_name not in schema.fieldNames()
        ):
            return False
        return isinstance(
            schema[self.column_name].dataType, _REQUIRED_COLUMN_TYPES[self.kind]
        )

    def is_broken(self) -> Column:
        """Return a row-level violation predicate. Not defined for ``unique``, which spans rows."""
        value = column(self.column_name)
        if self.kind == NOT_NULL:
            return value.isNull()
        if self.kind == RANGE:
            low, high = (
                lit(bound).cast("double") for bound in (self.min_value, self.max_value)
            )
            return isnan(value) | (value < low) | (value > high)
        if self.kind == ACCEPTED_VALUES:
            is_accepted = (
                value.isin(*self.allowed_values) if self.allowed_values else lit(False)
            )
            return value.isNotNull() & ~is_accepted
        raise ValueError(f"A {self.kind!r} rule cannot be decided row by row")


def count_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule, with its list index as ``rule_number`` and its ``failures`` count.

    Failures count violating rows, except for ``unique``, where they count the values that occur
    more than once. The input is scanned once per column with a ``unique`` rule. Row-level rules are
    evaluated in the first of these scans, or in a single scan if there are no ``unique`` rules.
    """
    row_rules = {index: rule for index, rule in enumerate(rules) if rule.kind != UNIQUE}
    unique_checks: dict[str, list[int]] = {}
    for index, rule in enumerate(rules):
        if rule.kind == UNIQUE:
            unique_checks.setdefault(rule.column_name, []).append(index)

    first_check, *other_checks = unique_checks.items() or [(None, [])]
    scans = [_scan(df, *first_check, row_rules)] + [
        _scan(df, *check, {}) for check in other_checks
    ]
    return reduce(DataFrame.unionByName, scans)


def find_null_violations(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return each row once per required column that is null, identified by ``column_name``."""
    null_checks = [column(name).isNull() for name in required_cols]
    null_col_names = array(
        *[when(is_null, name) for is_null, name in zip(null_checks, required_cols)]
    )
    invalid_df = df.filter(reduce(lambda left, right: left | right, null_checks))
    return invalid_df.withColumn("column_name", explode(null_col_names)).dropna(
        subset="column_name"
    )


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the duplicated non-null keys, with their ``row_count`` and any extra aggregates."""
    non_null_df = reduce(
        lambda acc, name: acc.filter(column(name).isNotNull()), key_cols, df
    )
    counts_df = non_null_df.groupBy(*map(column, key_cols)).agg(
        F.count("*").alias("row_count"), *aggregates
    )
    return counts_df.filter(col("row_count") > 1)


def _scan(
    df: DataFrame,
    unique_col: str | None,
    unique_rule_indices: list[int],
    row_rules: dict[int, Rule],
) -> DataFrame:
    failures = {index: count_if(rule.is_broken()) for index, rule in row_rules.items()}
    if unique_col is not None:
        value = column(unique_col)
        partial_counts = [
            count.alias(f"_rule_{index}") for index, count in failures.items()
        ]
        df = df.groupBy(value).agg(F.count(value).alias("_copies"), *partial_counts)
        failures = {
            index: coalesce(F.sum(f"_rule_{index}"), lit(0)) for index in failures
        }
        failures |= dict.fromkeys(unique_rule_indices, count_if(col("_copies") > 1))
    results = [
        {"rule_number": index, "failures": count} for index, count in failures.items()
    ]
    return df.agg(stack_records(results))
