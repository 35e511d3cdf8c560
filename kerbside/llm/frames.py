"""DataFrame helpers shared by the corpus operators.

Each operator first selects the columns it needs under internal aliases. Operators that return the
input rows carry them in a single struct column. This avoids collisions with the caller's columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, explode, lit, make_valid_utf8, struct

from kerbside.functions.names import column
from kerbside.session import preferring
from kerbside.sources.scratch import materialize

LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are no longer needed once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A Python worker retains the memory allocated for the largest batch it has received.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(col_name).cast("string")), lit(""))


def row_struct() -> Column:
    """Pack all columns into a struct named ``row``; ``select("row.*")`` restores them."""
    return struct("*").alias("row")


def evaluate_once(expr: Column) -> Column:
    """Prevent an expression from being inlined into downstream filters and recomputed."""
    return explode(array(expr))


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory, minimizing disk usage."""
    with preferring(df.sparkSession, LOW_DISK_USAGE_CONF):
        return materialize(df)
