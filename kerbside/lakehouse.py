"""Lakehouse directory layout and orchestration of jobs that span multiple layers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbside.plans.gold.refresh import refresh_gold
from kerbside.plans.layers.silver import get_partition_stats
from kerbside.plans.quality.checks import run_checks
from kerbside.sources.dated import (
    DatePartitionedTable,
    bronze_table,
    quarantine_table,
    silver_table,
)
from kerbside.sources.frames import replace_table
from kerbside.streaming.ingest import start_bronze, start_silver
from kerbside.streaming.runner import StreamHandle, StreamConfig


@dataclass(frozen=True)
class Lakehouse:
    """A root directory with each layer, ``quarantine``, ``check_results`` and ``checkpoints``."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    @property
    def bronze(self) -> DatePartitionedTable:
        """The bronze table of raw messages."""
        return bronze_table(self.spark, f"{self.root}/bronze", self.file_format)

    @property
    def silver(self) -> DatePartitionedTable:
        """The silver table of cleaned events."""
        return silver_table(self.spark, f"{self.root}/silver", self.file_format)

    @property
    def quarantine(self) -> DatePartitionedTable:
        """The optional quarantine table of rejected messages."""
        return quarantine_table(self.spark, f"{self.root}/quarantine", self.file_format)

    @property
    def gold_root(self) -> str:
        """The root directory of the gold tables."""
        return f"{self.root}/gold"

    def start_bronze(
        self, messages_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamHandle:
        """Start the stream from the topic into bronze."""
        return start_bronze(
            messages_df,
            self.bronze,
            StreamConfig(f"{self.root}/checkpoints/bronze", trigger_interval),
        )

    def start_silver(
        self,
        trigger_interval: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> StreamHandle:
        """Start streaming the bronze table into silver, independently of the bronze stream."""
        stream_config = StreamConfig(
            f"{self.root}/checkpoints/silver", trigger_interval
        )
        return start_silver(
            self.bronze.read_stream(options), self.silver, stream_config
        )

    def ingest(
        self, messages_df: DataFrame, options: Mapping[str, str] | None = None
    ) -> None:
        """Ingest all currently available topic messages into bronze and silver, then stop."""
        self.start_bronze(messages_df).query.awaitTermination()
        self.start_silver(options=options).query.awaitTermination()

    def row_counts(self) -> DataFrame:
        """Return bronze and silver row counts by ``layer`` and ``stored_date``."""
        bronze_counts_df, silver_counts_df = (
            get_partition_stats(table).select(
                lit(layer).alias("layer"), "stored_date", "row_count"
            )
            for layer, table in (("bronze", self.bronze), ("silver", self.silver))
        )
        return bronze_counts_df.union(silver_counts_df)

    def refresh(self) -> tuple[dict[str, DataFrame], DataFrame]:
        """Rebuild gold from silver, validate it, and return the tables and saved check results.

        Failed checks are reported rather than raised, as the tables remain the best available data.
        """
        gold_tables = refresh_gold(self.silver.read(), self.gold_root, self.file_format)
        return gold_tables, replace_table(
            run_checks(gold_tables), f"{self.root}/check_results", self.file_format
        )
