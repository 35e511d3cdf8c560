"""Entry points that run each streaming job to completion on a table from a data directory."""

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.clock import DAY
from kerbside.lakehouse import Lakehouse
from kerbside.plans.layers.bronze import decode_messages
from kerbside.plans.layers.silver import count_by_event_and_ingest_date
from kerbside.schemas import DATE_PARTS
from kerbside.sources.dataset import Dataset
from kerbside.sources.dated import silver_table
from kerbside.sources.replay import deliveries
from kerbside.sources.scratch import scratch_folder
from kerbside.streaming import ingest, monitors, rides, sessions
from kerbside.streaming.runner import StreamHandle, StreamConfig

log = logging.getLogger(__name__)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into bronze and return the bronze table."""
    lakehouse = Lakehouse(spark, scratch_folder(spark, "lakehouse"))
    return lakehouse.start_bronze(_stream_messages(spark, data_dir)).wait()


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver and return the silver table."""
    path, run_config = _workspace(spark)
    payloads = Dataset(spark, data_dir).stream("ride_payloads")
    return ingest.start_silver(payloads, silver_table(spark, path), run_config).wait()


def topic_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both ingestion streams, linked only by the bronze table, and return the silver table."""
    return _ingest_topic(spark, data_dir).silver.read()


def topic_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the topic, log data quality checks and return the daily cancellation rate."""
    gold, check_results = _ingest_topic(spark, data_dir).refresh()
    for check in check_results.collect():
        level = logging.INFO if check.passed else logging.WARNING
        log.log(level, "%s.%s %s: %d failures", *check[:4])
    return gold["daily_cancellation_rate"].orderBy(*DATE_PARTS)


def late_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, then count events by event date and ingestion date."""
    lakehouse = _ingest_topic(spark, data_dir)
    return count_by_event_and_ingest_date(lakehouse.bronze, lakehouse.silver)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze events using state that never expires."""
    path, run_config = _workspace(spark)
    payloads = Dataset(spark, data_dir).stream("ride_payloads")
    return ingest.start_event_feed(
        payloads, silver_table(spark, path), run_config
    ).wait()


def stream_bounded_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's events using state bounded by a 24-hour watermark."""
    path, run_config = _workspace(spark)
    # The state is bounded, so one state partition per core is enough.
    run_config = replace(
        run_config, state_partitions=spark.sparkContext.defaultParallelism
    )
    table = silver_table(spark, path)
    for messages in deliveries(Dataset(spark, data_dir).messages(), "msg_time", DAY):
        ingest.start_event_feed(
            decode_messages(messages), table, run_config, "24 hours"
        ).query.awaitTermination()
    return table.read().drop(*DATE_PARTS)


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message volume and invalid message counts per hour and partition."""
    return _run_to_completion(
        monitors.start_topic_health, _stream_messages(spark, data_dir)
    )


def stream_window_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, completions and cancellations per 15-minute window."""
    return _run_to_completion(
        monitors.start_window_demand, _stream_messages(spark, data_dir)
    )


def stream_cancellation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate among terminal events over a one-hour sliding window."""
    return _run_to_completion(
        monitors.start_cancellation_alerts, _stream_events(spark, data_dir)
    )


def stream_ride_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every ride."""
    return _run_to_completion(rides.start_ride_state, _stream_events(spark, data_dir))


def stream_driver_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver dimension, maintained incrementally from the stream."""
    silver = Dataset(spark, data_dir).as_silver()
    return rides.start_driver_totals(silver, *_workspace(spark)).wait()


def stream_request_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join requests to their acceptances and compute the response time."""
    return _run_to_completion(
        rides.start_request_matches, _stream_events(spark, data_dir)
    ).drop(*DATE_PARTS)


def stream_stalled_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unfinished rides that have exceeded the inactivity timeout."""
    return _run_to_completion(
        rides.start_stalled_rides, _stream_events(spark, data_dir)
    )


def stream_passenger_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger session with its request count and whether it resulted in a ride."""
    return _run_to_completion(
        sessions.start_passenger_sessions, _stream_events(spark, data_dir)
    )


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).stream("ride_messages")


def _stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).stream("ride_events")


def _workspace(spark: SparkSession) -> tuple[str, StreamConfig]:
    """Return a new scratch table path and a stream config with a sibling checkpoint directory."""
    root = scratch_folder(spark, "stream")
    return f"{root}/table", StreamConfig(f"{root}/checkpoint")


def _run_to_completion(
    start: Callable[[DataFrame, str, StreamConfig], StreamHandle], source: DataFrame
) -> DataFrame:
    return start(source, *_workspace(source.sparkSession)).wait()


def _ingest_topic(spark: SparkSession, data_dir: str) -> Lakehouse:
    lakehouse = Lakehouse(spark, scratch_folder(spark, "lakehouse"))
    lakehouse.ingest(_stream_messages(spark, data_dir))
    return lakehouse
