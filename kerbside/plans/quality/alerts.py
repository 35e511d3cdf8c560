"""Alerts that compare daily metrics against a trailing baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    stddev_samp,
    when,
)

from kerbside.functions.clock import utc_date
from kerbside.functions.events import has_status
from kerbside.functions.exact import percent
from kerbside.functions.names import stack_records
from kerbside.operators.ordered import value_at_lag, explode_lookback
from kerbside.schemas import ESSENTIAL_FIELDS, EVENT_FIELDS

OPTIONAL_FIELDS = [name for name in EVENT_FIELDS if name not in ESSENTIAL_FIELDS]


def null_rate_alerts(
    events: DataFrame,
    columns: Sequence[str] = OPTIONAL_FIELDS,
    baseline_days: int = 7,
    jump_points: int = 10,
) -> DataFrame:
    """Return each column's daily null rate and flag spikes above the trailing baseline."""
    null_counts = [
        {"column_name": name, "nulls": count_if(col(name).isNull())} for name in columns
    ]
    by_day = events.groupBy(utc_date("event_time").alias("event_date"))
    daily = by_day.agg(count("*").alias("rows"), stack_records(null_counts))
    with_baseline = (
        explode_lookback(daily, "event_date", baseline_days)
        .groupBy("event_date", "column_name")
        .agg(
            F.sum(value_at_lag("rows", 0)).alias("row_count"),
            F.sum(value_at_lag("nulls", 0)).alias("null_count"),
            F.sum(value_at_lag("rows", 1, baseline_days)).alias("past_rows"),
            F.sum(value_at_lag("nulls", 1, baseline_days)).alias("past_nulls"),
        )
        .filter(col("row_count").isNotNull())
    )

    # Cross-multiply to compare rates exactly, so an increase equal to the threshold never alerts.
    rows, null_rows, past_rows, past_nulls = (
        col(name).cast("decimal(16,0)") for name in with_baseline.columns[2:]
    )
    is_spike = (
        null_rows * past_rows - past_nulls * rows
    ) * 100 > rows * past_rows * jump_points
    return with_baseline.select(
        "event_date",
        "column_name",
        "row_count",
        "null_count",
        percent("null_count", "row_count").alias("null_pct"),
        percent("past_nulls", "past_rows").alias("baseline_pct"),
        coalesce(is_spike, lit(False)).alias("alert"),
    )


def cancellation_alerts(
    events: DataFrame,
    baseline_days: int = 14,
    fewest_days: int = 7,
    deviations: float = 3.0,
    least_points: float = 1.0,
) -> DataFrame:
    """Return the daily cancellation rate and flag spikes above the trailing baseline.

    Events are deduplicated so that a replay does not trigger an alert.
    """
    cancelled_at = when(has_status("cancelled"), col("event_time")).alias(
        "cancelled_at"
    )
    rate = percent(count("cancelled_at"), count_distinct("ride_id"))
    daily = (
        events.select(
            utc_date("event_time").alias("event_date"), "ride_id", cancelled_at
        )
        .distinct()
        .groupBy("event_date")
        .agg(rate.alias("rate"))
    )

    past_rate = value_at_lag("rate", 1, baseline_days)
    has_baseline = count(past_rate) >= fewest_days
    excess = col("cancellation_pct") - col("baseline_mean")
    is_spike = (excess > deviations * col("baseline_sd")) & (excess > least_points)
    return (
        explode_lookback(daily, "event_date", baseline_days)
        .groupBy("event_date")
        .agg(
            F.max(value_at_lag("rate", 0)).alias("cancellation_pct"),
            count(past_rate).alias("baseline_days"),
            when(has_baseline, avg(past_rate)).alias("baseline_mean"),
            when(has_baseline, stddev_samp(past_rate)).alias("baseline_sd"),
        )
        .filter(col("cancellation_pct").isNotNull())
        .withColumn("alert", coalesce(is_spike, lit(False)))
    )
