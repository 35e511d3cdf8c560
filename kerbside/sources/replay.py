"""Replay a stored table as a stream in chronological order."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from kerbside.functions.clock import slot
from kerbside.sources.files import Location
from kerbside.sources.frames import stream_files
from kerbside.sources.scratch import scratch_folder

# Parquet files are split by row group. At the default 128 MB, one task would read a whole period.
_ROW_GROUP_BYTES = 2**20


def deliveries(df: DataFrame, time_column: str, period: int) -> Iterator[DataFrame]:
    """Yield the same stream repeatedly, adding the next ``period`` of rows to its source each time.

    The file source reads files in write order, so newer rows could advance the watermark and cause
    older ones to be dropped. To avoid this, rows are partitioned by period and the partitions are
    moved to the source directory in order. Run the stream from its checkpoint after each yield; it
    processes one period per micro-batch. Yields at least once, even for empty input.
    """
    spark = df.sparkSession
    root = Location(spark, scratch_folder(spark, "deliveries"))
    staging_dir = root / "held"
    source_dir = root / "released"
    partitioned_df = df.withColumn("period", slot(time_column, period)).hint(
        "rebalance", "period"
    )
    partitioned_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
        "period"
    ).parquet(staging_dir.path)

    source_dir.make_folder()
    options = {"recursiveFileLookup": "true", "maxFilesPerTrigger": 2**31 - 1}
    stream = stream_files(spark, source_dir.path, df.schema, options=options)
    partitions = sorted(
        staging_dir.find("period=*"), key=lambda name: int(name.partition("=")[2])
    )
    for name in partitions:
        (staging_dir / name).move_to(source_dir / name)
        yield stream
    if not partitions:
        yield stream
