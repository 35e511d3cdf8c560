"""Event topics backed by Kafka or by a directory that emulates it."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from kerbside.schemas import MESSAGE_SCHEMA, TOPIC_NAME
from kerbside.session import WRITE_SETTINGS, preferring
from kerbside.sources.files import Location
from kerbside.sources.frames import stream_files

_KAFKA_SCHEME = "kafka://"

# Maps each message envelope field to its column name in Spark's Kafka source.
_KAFKA_COLUMNS = {
    "topic": "topic",
    "msg_partition": "partition",
    "msg_offset": "offset",
    "msg_time": "timestamp",
    "msg_time_type": "timestampType",
    "msg_key": "key",
    "msg_value": "value",
}

# ``monotonically_increasing_id`` stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def from_kafka(df: DataFrame) -> DataFrame:
    """Rename Kafka source columns to match the message envelope schema."""
    return df.select(
        *[col(source).alias(target) for target, source in _KAFKA_COLUMNS.items()]
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on Kafka-compatible brokers. Requires the ``spark-sql-kafka`` package."""

    spark: SparkSession
    servers: str
    name: str = TOPIC_NAME
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        """Return source options that start at the earliest offset and skip expired offsets."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return sink options for this topic and its brokers."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read all currently retained messages as a batch."""
        return from_kafka(self.spark.read.load(format="kafka", **self.read_options()))

    def read_stream(self) -> DataFrame:
        """Read existing and new messages as a stream."""
        return from_kafka(
            self.spark.readStream.load(format="kafka", **self.read_options())
        )

    def publish(self, df: DataFrame) -> None:
        """Publish each ``msg_value`` as an unkeyed message, with at-least-once delivery."""
        records = df.select(col("msg_value").alias("value"))
        records.write.save(format="kafka", **self.write_options())


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet directory with the message envelope schema. Supports one publisher at a time."""

    spark: SparkSession
    path: str
    name: str = TOPIC_NAME
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read all messages currently in the directory as a batch."""
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def read_stream(self) -> DataFrame:
        """Read existing and new messages as a stream."""
        return stream_files(self.spark, self.path, MESSAGE_SCHEMA, options=self.options)

    def publish(self, df: DataFrame) -> None:
        """Append each ``msg_value`` as an unkeyed message.

        To avoid a shuffle, each task writes one topic partition, continuing from its last offset.
        """
        offsets_df = df.select(
            "msg_value",
            spark_partition_id().alias("msg_partition"),
            monotonically_increasing_id()
            .bitwiseAND(_POSITION_MASK)
            .alias("msg_offset"),
        )
        if Location(self.spark, self.path).exists():
            offsets_df = self._after_stored_offsets(offsets_df)
        messages = offsets_df.withColumns(
            {
                "topic": lit(self.name),
                "msg_time": current_timestamp(),
                "msg_time_type": lit(0),
                "msg_key": lit(None).cast("binary"),
            }
        )
        with preferring(self.spark, WRITE_SETTINGS):
            messages.select(*MESSAGE_SCHEMA.fieldNames()).write.mode("append").parquet(
                self.path
            )

    def _after_stored_offsets(self, offsets_df: DataFrame) -> DataFrame:
        # Safe to broadcast: one row per topic partition, bounded by the number of tasks in a stage.
        end_offsets = (
            self.read()
            .groupBy("msg_partition")
            .agg((F.max("msg_offset") + 1).alias("next"))
        )
        shifted_offset = col("msg_offset") + coalesce("next", lit(0))
        joined_df = offsets_df.join(broadcast(end_offsets), "msg_partition", "left")
        return joined_df.withColumn("msg_offset", shifted_offset)


Topic = KafkaTopic | FolderTopic


def open_topic(
    spark: SparkSession,
    address: str,
    name: str = TOPIC_NAME,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]``, else a ``FolderTopic``."""
    if address.startswith(_KAFKA_SCHEME):
        return KafkaTopic(
            spark, address.removeprefix(_KAFKA_SCHEME), name, options or {}
        )
    return FolderTopic(spark, address, name, options or {})
