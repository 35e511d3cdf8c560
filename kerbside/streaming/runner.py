"""Configuration, startup helpers and sinks for streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbside.schemas import DATE_PARTS
from kerbside.session import WRITE_SETTINGS, insisting, is_single_machine, preferring
from kerbside.sources.dated import DatePartitionedTable
from kerbside.sources.keyed import KeyedTable

# Unbounded state outgrows the heap, so store it in RocksDB and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "2048",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A restart replays the changelog, including long-expired keys, so small state that is reloaded on
# every run is checkpointed as snapshots instead.
EXPIRING_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    # State stores of earlier runs stay open for a while; each would preallocate megabytes of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location, trigger and state partitioning for a streaming query.

    ``every`` is the trigger interval, such as ``"30 seconds"``. If unset, the query processes the
    available data and stops. Restarting from the same checkpoint resumes where it left off.

    ``state_partitions`` overrides the session's shuffle partition count. Every micro-batch opens
    and commits each state partition, regardless of batch size.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with its own copy of the settings, leaving the session config unchanged."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        defaults = WRITE_SETTINGS | STATE_SETTINGS | _state_partition_settings(spark)
        overrides = (
            {_SHUFFLE_PARTITIONS_KEY: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with preferring(spark, defaults), insisting(spark, overrides):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch``, which must be idempotent, with each micro-batch and its ID."""
        return self.start(
            df.sparkSession,
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )


@dataclass(frozen=True)
class StreamHandle:
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: DatePartitionedTable | KeyedTable

    def wait(self) -> DataFrame:
        """Block until the query terminates, raise if it failed, and return the target table."""
        self.query.awaitTermination()
        return self.table.read()


def append_to(
    df: DataFrame, table: DatePartitionedTable, run_config: StreamConfig
) -> StreamHandle:
    """Append a stream with exactly-once semantics using Spark's file sink and its commit log.

    Readers never see a partial batch, but from then on only a query using this checkpoint can
    write to the table.
    """
    writer = (
        table.dated(df).writeStream.format(table.file_format).partitionBy(*DATE_PARTS)
    )
    return StreamHandle(
        run_config.start(df.sparkSession, writer.option("path", table.path)), table
    )


def insert_into(
    df: DataFrame, table: DatePartitionedTable, run_config: StreamConfig
) -> StreamHandle:
    """Insert only rows with new keys, so batch retries or a lost checkpoint add no duplicates."""
    return StreamHandle(
        run_config.each_batch(df, lambda batch_df, _: table.insert_missing(batch_df)),
        table,
    )


def upsert_into(
    agg_df: DataFrame, path: str, key_columns: Sequence[str], run_config: StreamConfig
) -> StreamHandle:
    """Upsert a streaming aggregation into a keyed table, writing only each batch's changed rows."""
    table = KeyedTable(agg_df.sparkSession, path, agg_df.schema, key_columns)
    query = run_config.each_batch(
        agg_df, lambda batch_df, batch_id: table.merge(batch_id, batch_df), "update"
    )
    return StreamHandle(query, table)


def _state_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one state partition per core, with a minimum of 200 on a cluster.

    The count cannot change after the first run, so the minimum leaves room to scale out.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = num_cores if is_single_machine(spark) else max(num_cores, 200)
    return {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
