"""Streaming deduplication backed by Spark's state store."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.functions.clock import DAY, add_duration

# The watermark starts at the Unix epoch, so pre-1970 rows would be dropped even before any newer
# row arrives. To avoid this, the watermark column is shifted forward by about 2,000 years.
_CLOCK_LEAD = 730_000 * DAY


def deduplicate_stream(
    df: DataFrame,
    key_columns: Sequence[str],
    watermark_delay: str | None = None,
    time_column: str = "event_time",
) -> DataFrame:
    """Deduplicate a stream by key, across micro-batches and restarts.

    By default, state never expires and late rows are accepted. With a ``watermark_delay`` such as
    ``"24 hours"``, keys behind the watermark are evicted, and rows behind it are dropped even if
    they are not duplicates. ``time_column`` must then be one of ``key_columns``.
    """
    pre_deduped_df = _deduplicate_arrow_batches(df, list(key_columns))
    if not watermark_delay:
        return pre_deduped_df.dropDuplicates(list(key_columns))
    shifted_df = pre_deduped_df.withColumn(
        "_clock", add_duration(time_column, _CLOCK_LEAD)
    )
    return (
        shifted_df.withWatermark("_clock", watermark_delay)
        .dropDuplicates([*key_columns, "_clock"])
        .drop("_clock")
    )


def _deduplicate_arrow_batches(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch.

    Streaming ``dropDuplicates`` has no map-side deduplication, so without this step a heavily
    duplicated message would skew the shuffle by sending every copy to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_columns)).append_column(
                "_row", [np.arange(batch.num_rows)]
            )
            first_indices = keys.group_by(key_columns, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)
