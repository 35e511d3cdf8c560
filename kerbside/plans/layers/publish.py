"""Publish typed events to the topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_join, from_json, inline, json_object_keys
from pyspark.sql.types import StringType, StructType

from kerbside.functions import wire
from kerbside.schemas import EVENT_SCHEMA
from kerbside.sources.topic import Topic


def publish_events(events: DataFrame, topic: Topic) -> None:
    """Publish each row as a JSON message with no key. Validation is left to the consumer."""
    topic.publish(events.select(wire.encode().alias("msg_value")))


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Return each message's payload, JSON keys and parsed values as a consumer would read them.

    The timestamp is kept as a string in ``wire_time`` so that its format can be checked.
    """
    schema = StructType()
    for key, field in wire.WIRE_KEYS.items():
        schema.add(
            key, StringType() if field == "event_time" else EVENT_SCHEMA[field].dataType
        )
    return (
        messages.select("topic", wire.decode_text("msg_value").alias("payload"))
        .withColumn("json_keys", array_join(json_object_keys("payload"), ","))
        .select("*", inline(array(from_json("payload", schema, wire.READ_OPTIONS))))
        .withColumnRenamed("timestamp", "wire_time")
    )
