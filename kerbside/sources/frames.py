"""Helpers for reading, writing and creating DataFrames."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from kerbside.session import WRITE_SETTINGS, preferring
from kerbside.sources.files import Location

DELTA = "delta"
FILE_FORMATS = ["parquet", "orc", DELTA]

BATCH_LIMITS = {"maxBytesPerTrigger", "maxFilesPerTrigger"}
_BYTES_PER_CORE = 256 * 2**20


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def create_literal_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a small DataFrame from literal column values, without needing a Python worker."""
    return spark.createDataFrame(pa.table(columns))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a directory or a single file as a stream, starting with the existing data.

    Unless ``options`` sets a batch limit, micro-batches are sized for one or two tasks per core.
    """
    options = dict(options or {})
    if not BATCH_LIMITS & options.keys():
        options["maxBytesPerTrigger"] = (
            _BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so wrap a single file name in a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(path)
    )


def replace_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    spark = df.sparkSession
    with preferring(spark, WRITE_SETTINGS):
        df.write.format(file_format).mode("overwrite").save(path)
    return spark.read.load(
        path, file_format, None if file_format == DELTA else df.schema
    )
