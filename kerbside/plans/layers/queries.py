"""Queries that run each stage from producer to silver on the tables in a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.parsing import parse_payloads
from kerbside.plans.layers import bronze, publish, silver
from kerbside.schemas import DATE_PARTS, EVENT_FIELDS, MESSAGE_KEY
from kerbside.sources.dataset import Dataset
from kerbside.sources.dated import quarantine_table, silver_table, with_date_parts
from kerbside.sources.scratch import scratch_folder
from kerbside.sources.topic import FolderTopic


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox to a new topic and read the messages back for inspection."""
    topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    publish.publish_events(Dataset(spark, data_dir).outbox(), topic)
    return publish.inspect_messages(topic.read())


def bronze_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows that bronze would ingest from the topic, without writing them."""
    return with_date_parts(
        bronze.decode_messages(Dataset(spark, data_dir).messages()), "msg_time"
    )


def payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every bronze row, even if malformed, into typed columns with its topic position."""
    return parse_payloads(Dataset(spark, data_dir).payloads(), keep=MESSAGE_KEY)


def payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each topic message into event columns, dropping the envelope."""
    return parse_payloads(bronze.decode_messages(Dataset(spark, data_dir).messages()))


def required_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze events that pass silver validation, before deduplication."""
    return silver.parse_valid_events(Dataset(spark, data_dir).payloads())


def event_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event history with its year, month and day partition columns."""
    return with_date_parts(Dataset(spark, data_dir).events(), "event_time")


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the messages that fail silver validation, with rejection reasons."""
    table = quarantine_table(spark, scratch_folder(spark, "quarantine"))
    silver.quarantine(Dataset(spark, data_dir).payloads(), table)
    return table.read().drop(*DATE_PARTS)


def event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest valid outbox record per event, with its date parts and ``copy_count``."""
    deduplicated = with_date_parts(
        silver.get_earliest_outbox_events(Dataset(spark, data_dir).outbox()),
        "event_time",
    )
    return deduplicated.select("outbox_id", *EVENT_FIELDS, *DATE_PARTS, "copy_count")


def silver_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from bronze in a new location, and return the new table."""
    table = silver_table(spark, scratch_folder(spark, "silver"))
    silver.replay(Dataset(spark, data_dir).payloads(), table)
    return table.read()


def partitioned_scan(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = dt.date(2025, 12, 29),
    end_date: dt.date = dt.date(2026, 1, 4),
) -> DataFrame:
    """Write the full history partitioned by date, then read the partitions in a date range."""
    table = silver_table(spark, scratch_folder(spark, "silver"))
    table.append(Dataset(spark, data_dir).events())
    return table.read_range(start_date, end_date)
