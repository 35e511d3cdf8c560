"""Incrementally maintain the driver dimension directly from the topic."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbside.functions.clock import utc_date
from kerbside.plans.gold import tables
from kerbside.plans.gold.incremental import DriverSummaryTable
from kerbside.plans.layers.bronze import decode_messages
from kerbside.plans.layers.silver import deduplicate_events_with_arrival
from kerbside.schemas import EVENT_WITH_ARRIVAL_SCHEMA
from kerbside.sources.dated import collect_distinct_dates, silver_table
from kerbside.sources.scratch import cached
from kerbside.streaming.runner import StreamHandle, StreamConfig


class _DeliveryTrackedSummary(DriverSummaryTable):
    """Driver dimension that tracks the first and last message delivery of each driver's rides."""

    event_schema = EVENT_WITH_ARRIVAL_SCHEMA

    def __init__(self, spark: SparkSession, path: str, delivery: Column):
        self._delivery = delivery.alias("delivery")
        super().__init__(spark, path, name="")

    def _subtotals(self, events: DataFrame) -> DataFrame:
        completed_rides = tables.completed_rides(events, self._delivery)
        return tables.aggregate_driver_days(
            completed_rides, *_delivery_bounds("delivery", "delivery")
        )

    def _totals(self, daily_totals: DataFrame) -> DataFrame:
        return tables.driver_summary_from_days(
            daily_totals, *_delivery_bounds("first_delivery", "last_delivery")
        )


def start_driver_earnings(
    messages: DataFrame,
    path: str,
    run: StreamConfig,
    delivery_of: Callable[[Column], Column] = utc_date,
    on_stored: Callable[[int], None] | None = None,
) -> StreamHandle:
    """Maintain ride counts, revenue and averages per driver, unaffected by redeliveries or retries.

    Events are deduplicated to their earliest message and stored next to the table. Each batch
    recomputes the affected dates, so late events are included and nothing is double-counted.

    ``delivery_of`` maps a message timestamp to a delivery identifier, by default its UTC date.
    ``on_stored`` is called with the batch ID once the batch's changes are readable. If it raises,
    the query stops without committing the batch, which is reprocessed on restart.
    """
    spark = messages.sparkSession
    events_table = replace(
        silver_table(spark, f"{path}/events"), schema=EVENT_WITH_ARRIVAL_SCHEMA
    )
    dimension = _DeliveryTrackedSummary(
        spark, path, delivery_of(col("arrival.msg_time"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(deduplicate_events_with_arrival(batch_df)) as events:
            affected_dates = collect_distinct_dates(events, "event_time")
            events_table.insert_missing(events, "arrival")
        dimension.recompute(affected_dates, events_table.read_dates(affected_dates))
        if on_stored:
            on_stored(batch_id)

    return StreamHandle(
        run.each_batch(decode_messages(messages), process_batch), dimension.table
    )


def _delivery_bounds(first_column: str, last_column: str) -> list[Column]:
    return [
        F.min(first_column).alias("first_delivery"),
        F.max(last_column).alias("last_delivery"),
    ]
