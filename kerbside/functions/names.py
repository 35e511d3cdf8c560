"""Helpers for expressions over columns that are only known at run time."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, stack


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return the top-level column with this exact name."""
    return expr(quoted(name))


def stack_records(records: Sequence[Mapping[str, object]]) -> Column:
    """Generate one row per record with ``stack``. Values may be literals, columns or aggregates."""
    value_exprs = [lit(value) for record in records for value in record.values()]
    return stack(lit(len(records)), *value_exprs).alias(*records[0])
