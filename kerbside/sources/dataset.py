"""Readers for a directory containing an export of every stage of the ride pipeline."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbside import schemas
from kerbside.operators.dedup import distinct_by_time
from kerbside.sources.dated import DatePartitionedTable, as_they_come, silver_table
from kerbside.sources.frames import stream_files
from kerbside.sources.scratch import scratch_folder

TABLE_SCHEMAS = {
    "ride_outbox": schemas.OUTBOX_SCHEMA,
    "ride_messages": schemas.MESSAGE_SCHEMA,
    "ride_payloads": schemas.BRONZE_SCHEMA,
    "ride_events": schemas.EVENT_SCHEMA,
    "quality_rules": schemas.RULE_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Tables stored as ``<folder>/<name>.parquet``, each a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def outbox(self) -> DataFrame:
        """Read typed events queued by a producer, neither validated nor deduplicated."""
        return self._read("ride_outbox")

    def messages(self) -> DataFrame:
        """Read topic messages with binary values."""
        return self._read("ride_messages")

    def payloads(self) -> DataFrame:
        """Read bronze rows: messages with their values decoded to strings."""
        return self._read("ride_payloads")

    def events(self) -> DataFrame:
        """Read the silver history. Rows with the same ride ID and time are exact duplicates."""
        return self._read("ride_events")

    def as_silver(self, distinct: bool = False) -> DatePartitionedTable:
        """Copy the event history to a temporary date-partitioned table, optionally deduplicated."""
        silver = silver_table(self.spark, scratch_folder(self.spark, "silver"))
        events = self.events()
        if distinct:
            silver.append(
                distinct_by_time(events, silver.time_column, silver.key), as_they_come
            )
        else:
            silver.append(events)
        return silver

    def rules(self) -> DataFrame:
        """Read the data quality rules defined for the events."""
        return self._read("quality_rules")

    def stream(self, table_name: str) -> DataFrame:
        """Read a table as a stream."""
        return stream_files(
            self.spark, self._path(table_name), TABLE_SCHEMAS[table_name]
        )

    def discover(self, table_name: str) -> DataFrame:
        """Read a table with the schema inferred from its files instead of the declared schema."""
        return self.spark.read.parquet(self._path(table_name))

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            self._path(table_name)
        )

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"
