"""Tables partitioned by ``year=/month=/day=``: bronze, silver and quarantine.

These are plain partitioned files with one writer at a time. Every write can be retried after a
crash: inserts skip existing keys, and rewrites are staged before they are applied.
This lets streaming and maintenance jobs share a table without a transactional table format.
"""

import datetime as dt
import re
import secrets
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import StructType

from kerbside import schemas
from kerbside.functions.clock import (
    HOUR,
    date_parts,
    partition_date_in,
    partition_date,
    may_overlap,
    slot,
    utc_date,
)
from kerbside.operators.screening import split_by_bloom_filter
from kerbside.schemas import DATE_PARTS
from kerbside.session import WRITE_SETTINGS, preferring
from kerbside.sources.files import Location
from kerbside.sources.frames import DELTA, create_empty_df, replace_table, stream_files
from kerbside.sources.scratch import ScratchFolder, cached, materialize

Layout = Callable[[DataFrame], DataFrame]

_COMMIT_LOG_DIR = "_spark_metadata"
_STAGING_DIR = "_staged"
_READY = "_READY"
_APPLIED = "_APPLIED"

_MAX_SKIPPED_GAPS = 100
# A long predicate is slow to evaluate per row, which matters when a batch spans much of the table.
_MAX_SKIPPED_GAPS_BULK = 12
# A page is the smallest unit that a time filter can skip in a Parquet file.
_ROWS_PER_PAGE = 1024
# Stored rows expand about 10x in memory, so sorting Spark's default 128 MB per task would spill.
_SORTED_WRITE_SETTINGS = WRITE_SETTINGS | {"spark.sql.files.maxPartitionBytes": "32m"}


def with_date_parts(rows: DataFrame, time_column: str) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` columns from the UTC date of ``time_column``."""
    return rows.select("*", *date_parts(utc_date(time_column)))


def collect_distinct_dates(rows: DataFrame, time_column: str) -> list[dt.date]:
    """Collect the sorted distinct UTC dates. The result size scales with days, not row count."""
    return sorted(
        date for (date,) in rows.select(utc_date(time_column)).distinct().collect()
    )


def gather_by_date(rows: DataFrame) -> DataFrame:
    """Rebalance by date to write few files per date. Spark splits skewed dates across tasks."""
    return rows.hint("rebalance", *DATE_PARTS)


def as_they_come(rows: DataFrame) -> DataFrame:
    """Keep the existing partitioning, avoiding a shuffle for rows already in time order."""
    return rows


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by the UTC date of ``time_column``.

    Rows with the same ``key`` must have the same timestamp.
    """

    spark: SparkSession
    path: str
    schema: StructType
    time_column: str
    key: Sequence[str]
    layout: Layout = gather_by_date
    file_format: str = "parquet"

    @property
    def location(self) -> Location:
        """The table's root directory."""
        return Location(self.spark, self.path)

    def dated(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns from ``rows`` and append the date partition columns."""
        return with_date_parts(rows.select(*self.schema.fieldNames()), self.time_column)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if nothing has been written yet.

        Reading the root instead of a glob lets Spark honour the file sink's commit log and ignore
        files from interrupted batches. Other tables have no log: their uncommitted writes are not
        visible, but any file placed in a partition directory is read.
        """
        return self._load([self.path] if self.location.exists() else [])

    def read_range(self, first: dt.date, last: dt.date) -> DataFrame:
        """Read the partitions from ``first`` to ``last`` inclusive, pruning all others."""
        return self.read().filter(partition_date().between(first, last))

    def read_dates(self, dates: Collection[dt.date]) -> DataFrame:
        """Read the partitions for ``dates``.

        Only their files are listed, unless they are the majority or the table has a commit log.
        """
        partition_paths = self._folders()
        selected_paths = [
            partition_paths[date] for date in dates if date in partition_paths
        ]
        if 2 * len(selected_paths) > len(partition_paths) or self._has_commit_log():
            return self.read().filter(partition_date_in(dates))
        return self._load(selected_paths)

    def read_stream(self, options: Mapping[str, str] | None = None) -> DataFrame:
        """Read all existing and future rows as a stream.

        When a partition is rewritten, its rows are emitted again from the new files, so it is
        safe to ignore files that have since been deleted.
        """
        self.location.make_folder()
        options = {"ignoreMissingFiles": "true", **(options or {})}
        return stream_files(
            self.spark, self.path, self._full_schema(), self.file_format, options
        )

    def append(self, rows: DataFrame, layout: Layout | None = None) -> None:
        """Append rows without deduplicating them."""
        self.recover()
        self._write((layout or self.layout)(self.dated(rows)), "append")

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return rows with new keys, materialized so inserting them doesn't change the result."""
        self.recover()
        with cached(rows):
            existing_keys = self._read_around(rows, _MAX_SKIPPED_GAPS_BULK).select(
                *self.key
            )
            candidate_keys, _ = split_by_bloom_filter(existing_keys, rows, self.key)
            return materialize(
                rows.join(candidate_keys.distinct(), list(self.key), "left_anti")
            )

    def insert_missing(
        self, rows: DataFrame, precedence_col: str | None = None
    ) -> None:
        """Idempotently insert the rows whose key is not in the table.

        A row also replaces an existing one if it has a lower ``precedence_col`` value. That
        rewrites its partition, so rows should mostly arrive in ascending order of that column.

        Only key and precedence columns in the batch's time ranges are read. Both join inputs are
        cached and sized first, so Spark broadcasts them when they are small and shuffles otherwise.
        """
        self.recover()
        if not self._folders():
            self.append(rows)
            return
        keys = list(self.key)
        rank = col(precedence_col) if precedence_col else lit(0)
        with cached(rows):
            existing = (
                self._read_around(rows).select(*keys, rank.alias("_rank")).distinct()
            )
            with cached(
                existing.join(rows.select(*keys), keys, "left_semi")
            ) as matched:
                if not matched.count():
                    self.append(rows)
                elif not precedence_col:
                    self.append(rows.join(matched, keys, "left_anti"))
                else:
                    # Materialize first: writing to the table invalidates data cached from it.
                    updates = materialize(
                        rows.join(matched, keys).filter(rank < col("_rank"))
                    )
                    self.append(rows.join(matched, keys, "left_anti"))
                    self.update(updates)

    def update(self, rows: DataFrame) -> None:
        """Upsert rows by key, rewriting the affected date partitions."""
        dates = collect_distinct_dates(rows, self.time_column)
        if dates:
            candidates, unaffected = split_by_bloom_filter(
                self.read_dates(dates), rows, self.key
            )
            unmatched = candidates.join(rows, list(self.key), "left_anti")
            shuffled = self.dated(unmatched).union(self.dated(rows))
            self.replace_dates(self.reunited(unaffected, shuffled), as_they_come)

    def reunited(self, unshuffled: DataFrame, moved: DataFrame) -> DataFrame:
        """Union both inputs, rebalancing only ``moved``, so the write needs no further shuffle."""
        return self.dated(unshuffled).union(gather_by_date(self.dated(moved)))

    def replace_dates(self, rows: DataFrame, layout: Layout = gather_by_date) -> None:
        """Overwrite the date partitions present in ``rows``, leaving the others unchanged.

        Spark overwrites a partition by deleting it and moving the new one in, and a crash in
        between would lose it. The rows are fully staged first so ``recover`` can finish the write.
        """
        self._require_plain_files()
        staging = ScratchFolder(self.location / _STAGING_DIR)
        with preferring(rows.sparkSession, WRITE_SETTINGS):
            rows.select(*self.schema.fieldNames()).write.parquet(
                (staging.location / "rows").path
            )
        (staging.location / _READY).touch()
        self._apply_staged(staging.location, layout)
        staging.discard(marker=_READY)

    def rewrite(
        self,
        dates: Collection[dt.date],
        rows: DataFrame,
        layout: Layout = gather_by_date,
    ) -> None:
        """Overwrite like ``replace_dates``, and truncate any of ``dates`` absent from ``rows``."""
        empty_dates = set(dates) - set(collect_distinct_dates(rows, self.time_column))
        self.replace_dates(rows, layout)
        partition_paths = self._folders()
        empty_df = create_empty_df(self.spark, self.schema)
        for date in empty_dates & partition_paths.keys():
            replace_table(empty_df, partition_paths[date], self.file_format)

    def leftovers(self) -> list[str]:
        """List staging directories of interrupted rewrites, safe to delete after ``recover``."""
        staging_root = self.location / _STAGING_DIR
        return [(staging_root / name).path for name in staging_root.find()]

    def require_empty(self) -> None:
        """Raise if the path contains data, which a rebuild would duplicate or overwrite."""
        if self.location.find() or self.location.is_file():
            raise FileExistsError(
                f"Refusing to write into {self.path}, which is not empty"
            )

    def recover(self) -> None:
        """Complete any interrupted rewrite. Call this before reading rows to modify them."""
        staging_root = self.location / _STAGING_DIR
        for marker in staging_root.find(f"*/{_READY}"):
            staging_dir = staging_root / marker.partition("/")[0]
            if not (staging_dir / _APPLIED).exists():
                self._apply_staged(staging_dir, gather_by_date)
                (staging_dir / _APPLIED).touch()

    def _apply_staged(self, staging_dir: Location, layout: Layout) -> None:
        staged = self.spark.read.schema(self.schema).parquet(
            (staging_dir / "rows").path
        )
        self._write(layout(self.dated(staged)), "overwrite")

    def _write(self, rows: DataFrame, mode: str) -> None:
        self._require_plain_files()
        # Spark already sorts by the partition columns. Adding the time clusters a ride's events.
        sorted_rows = rows.sortWithinPartitions(*DATE_PARTS, self.time_column)
        writer = (
            sorted_rows.write.format(self.file_format)
            .mode(mode)
            .partitionBy(*DATE_PARTS)
            .option("partitionOverwriteMode", "dynamic")
            .option("mergeSchema", "true")
            .option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
            # With the default attempt ID, this commit would include files left by a crashed write.
            .option(
                "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
            )
        )
        with preferring(rows.sparkSession, _SORTED_WRITE_SETTINGS):
            writer.save(self.path)

    def _read_around(
        self, rows: DataFrame, max_gaps: int = _MAX_SKIPPED_GAPS
    ) -> DataFrame:
        """Read existing rows covering the min-to-max time range of ``rows`` within each hour."""
        time_col = self.time_column
        micros = unix_micros(self.time_column)
        by_hour = rows.groupBy(slot(time_col, HOUR), utc_date(time_col))
        time_ranges = sorted(by_hour.agg(F.min(micros), F.max(micros)).collect())
        if not time_ranges:
            return self._load([])
        _, dates, starts, ends = zip(*time_ranges)
        # Skip only the widest gaps to keep the predicate small enough for pushdown.
        gaps = sorted(zip(ends, starts[1:]), key=lambda gap: gap[0] - gap[1])[:max_gaps]
        bounds = sorted([starts[0], *chain(*gaps), ends[-1]])
        filters = [
            may_overlap(time_col, time_col, *span)
            for span in zip(bounds[::2], bounds[1::2])
        ]
        return self.read_dates(set(dates)).filter(reduce(or_, filters))

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self._full_schema())
        reader = self.spark.read.format(self.file_format).schema(self._full_schema())
        return reader.option("basePath", self.path).load(paths)

    def _folders(self) -> dict[dt.date, str]:
        return {
            dt.date(*map(int, re.findall(r"\d+", partition))): (
                self.location / partition
            ).path
            for partition in self.location.find("year=*/month=*/day=*")
        }

    def _full_schema(self) -> StructType:
        return StructType(self.schema.fields + schemas.DATE_PART_SCHEMA.fields)

    def _has_commit_log(self) -> bool:
        return (self.location / _COMMIT_LOG_DIR).exists()

    def _require_plain_files(self) -> None:
        if self._has_commit_log():
            raise ValueError(
                f"{self.path} has a stream's commit log, which would hide this write"
            )


class DeltaDatePartitionedTable(DatePartitionedTable):
    """A date-partitioned table backed by Delta Lake. Requires the Delta connector.

    The transaction log tracks the files and makes every write atomic, so no staging is needed.
    """

    def read(self) -> DataFrame:
        if not self._is_created():
            return self._load([])
        return self.spark.read.load(self.path, format=DELTA).to(self._full_schema())

    def read_dates(self, dates: Collection[dt.date]) -> DataFrame:
        return self.read().filter(partition_date_in(dates))

    def read_stream(self, options: Mapping[str, str] | None = None) -> DataFrame:
        if not self._is_created():
            self.append(self._load([]))
        options = {"ignoreChanges": "true", **(options or {})}
        return self.spark.readStream.load(self.path, format=DELTA, **options)

    def replace_dates(self, rows: DataFrame, layout: Layout = gather_by_date) -> None:
        self._write(layout(self.dated(rows)), "overwrite")

    def rewrite(
        self, dates: Collection[dt.date], rows: DataFrame, layout: Layout = as_they_come
    ) -> None:
        predicates = (
            f"(year = {d.year} AND month = {d.month} AND day = {d.day})" for d in dates
        )
        writer = layout(self.dated(rows)).write
        writer.save(
            self.path,
            DELTA,
            "overwrite",
            replaceWhere=" OR ".join(predicates) or "false",
        )

    def _is_created(self) -> bool:
        return (self.location / "_delta_log").exists()


def bronze_table(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DatePartitionedTable:
    """Return the bronze table of raw messages, partitioned by the date they reached the topic."""
    schema = schemas.BRONZE_SCHEMA
    key = schemas.MESSAGE_KEY
    return _get_table_class(file_format)(
        spark, path, schema, "msg_time", key, as_they_come, file_format
    )


def silver_table(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DatePartitionedTable:
    """Return the silver table of typed events, partitioned by event date."""
    schema = schemas.EVENT_SCHEMA
    key = schemas.EVENT_KEY
    return _get_table_class(file_format)(
        spark, path, schema, "event_time", key, gather_by_date, file_format
    )


def quarantine_table(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DatePartitionedTable:
    """Return the quarantine table of rejected messages, partitioned like bronze."""
    schema = schemas.QUARANTINE_SCHEMA
    key = schemas.MESSAGE_KEY
    return _get_table_class(file_format)(
        spark, path, schema, "msg_time", key, gather_by_date, file_format
    )


def _get_table_class(file_format: str) -> type[DatePartitionedTable]:
    return DeltaDatePartitionedTable if file_format == DELTA else DatePartitionedTable
