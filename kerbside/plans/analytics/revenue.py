"""Revenue reports over time. Like the revenue fact table, they do not deduplicate silver rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    datediff,
    dayofmonth,
    lag,
    least,
    lit,
    try_divide,
    when,
)

from kerbside.functions.clock import utc_date
from kerbside.functions.events import is_paid_completion
from kerbside.functions.names import stack_records
from kerbside.operators.ordered import value_at_lag, explode_lookback

_DAYS_PER_WEEK = 7
_MAX_DAYS_PER_MONTH = 31

# Date format of the period label at each grain.
_PERIOD_FORMATS = {
    "day": "yyyy-MM-dd",
    "month": "yyyy-MM",
    "year": "yyyy",
    "all": "'all'",
}


def rollup(events: DataFrame) -> DataFrame:
    """Roll up rides, revenue and exact driver and passenger counts by day, month, year and overall.

    A standard rollup with two distinct counts would shuffle every ride twelve times. Instead, rides
    are pre-aggregated by person and day, and each person is counted on their first active day in
    each period.
    """
    paid_rides = _filter_paid_rides(events)
    participants = [
        {"role": role, "person": col(f"{role}_id")} for role in ("driver", "passenger")
    ]
    active_days = (
        paid_rides.select("event_date", "fare", stack_records(participants))
        .filter(col("person").isNotNull())
        .groupBy("role", "person", "event_date")
        .agg(count("*").alias("rides"), F.sum("fare").alias("fares"))
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("rides", "fares")]
    activity_totals = (
        active_days.withColumn("day_before", _previous_active_date("role", "person"))
        .groupBy("role", "event_date", "day_before")
        .agg(count("*").alias("people"), *sum_aggs)
    )
    periods = [
        {
            "grain": grain,
            "period_name": date_format("event_date", pattern),
            "period_before": date_format("day_before", pattern),
        }
        for grain, pattern in _PERIOD_FORMATS.items()
    ]

    def sum_for_role(role: str, amount: Column) -> Column:
        return coalesce(F.sum(when(col("role") == role, amount)), lit(0))

    first_active_count = when(
        ~col("period_name").eqNullSafe(col("period_before")), col("people")
    )
    ride_count = sum_for_role("driver", col("rides"))
    revenue = sum_for_role("driver", col("fares"))
    return (
        activity_totals.select("*", stack_records(periods))
        .groupBy("grain", "period_name")
        .agg(
            ride_count.alias("ride_count"),
            revenue.alias("revenue"),
            (revenue / ride_count).alias("avg_fare"),
            sum_for_role("driver", first_active_count).alias("driver_count"),
            sum_for_role("passenger", first_active_count).alias("passenger_count"),
        )
    )


def trend(events: DataFrame) -> DataFrame:
    """Compute daily revenue with seven-day and month-to-date totals and a week-over-week ratio."""
    paid_rides = _filter_paid_rides(events)
    daily_revenue = paid_rides.groupBy("event_date").agg(F.sum("fare").alias("fares"))
    revenue = F.sum(value_at_lag("fares", 0))
    totals = (
        explode_lookback(daily_revenue, "event_date", _MAX_DAYS_PER_MONTH - 1)
        .groupBy("event_date")
        .agg(
            revenue.alias("revenue"),
            F.sum(value_at_lag("fares", 0, _DAYS_PER_WEEK - 1)).alias("revenue_7d"),
            F.sum(value_at_lag("fares", 0, dayofmonth("event_date") - 1)).alias(
                "month_to_date"
            ),
            try_divide(revenue, F.sum(value_at_lag("fares", _DAYS_PER_WEEK))).alias(
                "week_ratio"
            ),
        )
        .filter(col("revenue").isNotNull())
    )
    return totals.join(
        _count_weekly_active_passengers(paid_rides), "event_date", "left"
    ).select(
        "event_date",
        "revenue",
        "revenue_7d",
        coalesce("passengers", lit(0)).alias("passengers_7d"),
        "month_to_date",
        "week_ratio",
    )


def _count_weekly_active_passengers(paid_rides: DataFrame) -> DataFrame:
    """Count distinct passengers in the seven-day window ending on each date.

    Each active day counts towards the seven windows that contain it, excluding those that also
    contain the passenger's previous active day.
    """
    active_days = paid_rides.select("passenger_id", "event_date").dropna().distinct()
    gap_days = least(
        datediff("event_date", _previous_active_date("passenger_id")),
        lit(_DAYS_PER_WEEK),
    )
    gap_counts = (
        active_days.withColumn("gap", gap_days).groupBy("event_date", "gap").count()
    )
    return (
        explode_lookback(gap_counts, "event_date", _DAYS_PER_WEEK - 1)
        .filter(col("age") + col("gap") >= _DAYS_PER_WEEK)
        .groupBy("event_date")
        .agg(F.sum("count").alias("passengers"))
    )


def _filter_paid_rides(events: DataFrame) -> DataFrame:
    return events.filter(is_paid_completion()).withColumn(
        "event_date", utc_date("event_time")
    )


def _previous_active_date(*partition_cols: str) -> Column:
    return lag("event_date").over(
        Window.partitionBy(*partition_cols).orderBy("event_date")
    )
