"""Compact the small files produced by streaming and remove duplicate rows."""

import math
from dataclasses import replace
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    pmod,
    xxhash64,
)

from kerbside.functions.clock import partition_date
from kerbside.operators.dedup import distinct_by_time
from kerbside.schemas import DATE_PARTS
from kerbside.sources.dated import DatePartitionedTable
from kerbside.sources.frames import create_literal_df
from kerbside.sources.scratch import materialize

ROWS_PER_FILE = 1_000_000


def compact(
    table: DatePartitionedTable,
    rows_per_file: int = ROWS_PER_FILE,
    into: str | None = None,
) -> DataFrame:
    """Rewrite date partitions with duplicates or too many files, and return stats for every date.

    Each partition gets one file per ``rows_per_file`` distinct rows. Work is parallelized by file
    rather than by date, so skewed dates don't cause stragglers. Already compact dates are skipped.

    If ``into`` is set, all partitions are written to that location, which must be empty, and the
    source is unchanged. Use this when a table's commit log only allows writes from its own stream.
    """
    target = replace(table, path=into) if into else table
    if into:
        target.require_empty()
    table.recover()
    # Hashes are cheaper to count than keys; at worst, a collision causes an unnecessary rewrite.
    key_count = count_distinct(xxhash64(*table.key)).alias("keys")
    daily_key_counts = (
        table.read().groupBy(partition_date().alias("stored_date")).agg(key_count)
    )
    stats_before = materialize(
        _count_rows_and_files(table, "before").join(daily_key_counts, "stored_date")
    )

    files_wanted = {}
    for stats in stats_before.collect():
        target_file_count = math.ceil(stats["keys"] / rows_per_file)
        if (
            into
            or stats["rows_before"] > stats["keys"]
            or stats["files_before"] > target_file_count
        ):
            files_wanted[stats["stored_date"]] = target_file_count
    if files_wanted:
        uncompacted = table.read_dates(files_wanted).drop(*DATE_PARTS)
        deduplicated = distinct_by_time(uncompacted, table.time_column, table.key)
        target.replace_dates(
            deduplicated, partial(_repartition_by_file_count, table, files_wanted)
        )

    report = stats_before.join(
        materialize(_count_rows_and_files(target, "after")), "stored_date"
    )
    return report.select(
        "stored_date", "rows_before", "rows_after", "files_before", "files_after"
    )


def _count_rows_and_files(table: DatePartitionedTable, suffix: str) -> DataFrame:
    files = (
        table.read()
        .select(partition_date(), input_file_name())
        .toDF("stored_date", "file_name")
    )
    return files.groupBy("stored_date").agg(
        count("*").alias(f"rows_{suffix}"),
        count_distinct("file_name").alias(f"files_{suffix}"),
    )


def _repartition_by_file_count(
    table: DatePartitionedTable, files_wanted: dict, rows: DataFrame
) -> DataFrame:
    """Hash-partition each date's rows into its target number of files, with one task per file."""
    dates = list(files_wanted)
    file_counts = list(files_wanted.values())
    *partition_offsets, num_partitions = accumulate(file_counts, initial=0)
    # Safe to broadcast: the lookup has only one row per date.
    partition_lookup = create_literal_df(
        table.spark, _date=dates, _files=file_counts, _first=partition_offsets
    )
    partition_id = col("_first") + pmod(xxhash64(*table.key), col("_files"))
    return (
        rows.join(broadcast(partition_lookup), partition_date() == col("_date"), "left")
        .repartitionById(num_partitions, coalesce(partition_id, lit(0)).cast("int"))
        .select(*rows.columns)
    )
