"""Predicates and aggregates over ride events.

The aggregates are insensitive to duplicate rows, so jobs that use them need no deduplication
shuffle. Spark also applies partial aggregation before the single shuffle they do require.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, max_by, min_by, when

from kerbside.functions.exact import is_finite

# Expected (min, max) ranges for ratings and fares.
RATING_RANGE = (1.0, 5.0)
FARE_RANGE = (8.0, 120.0)


def has_status(*statuses: str) -> Column:
    """Check whether the status is in ``statuses``. Matching is case- and whitespace-sensitive."""
    return col("status").isin(*statuses)


def is_paid_completion() -> Column:
    """Match completed events with a driver and a finite fare, as used in revenue reports."""
    return has_status("completed") & col("driver_id").isNotNull() & is_finite("fare")


def is_rated_completion() -> Column:
    """Match completed events with a driver and a rating within ``RATING_RANGE``."""
    rating_in_range = col("rating").between(*RATING_RANGE)
    return has_status("completed") & col("driver_id").isNotNull() & rating_in_range


def earned() -> Column:
    """Return the fare for completed events with a finite fare, and zero otherwise."""
    return when(has_status("completed") & is_finite("fare"), col("fare")).otherwise(0.0)


def first_time(*statuses: str) -> Column:
    """Aggregate: return the earliest event time for any of the given statuses."""
    return F.min(_event_time_if(has_status(*statuses)))


def last_time(*statuses: str) -> Column:
    """Aggregate: return the latest event time for any of the given statuses."""
    return F.max(_event_time_if(has_status(*statuses)))


def first_value_for_status(status: str, col_name: str) -> Column:
    """Aggregate: return a column's value, even if null, from the earliest event with ``status``."""
    return min_by(col_name, _event_time_if(has_status(status))).alias(col_name)


def last_non_null(col_name: str) -> Column:
    """Aggregate: return the latest non-null value of a column."""
    return max_by(col_name, _event_time_if(isnotnull(col_name)))


def any_has_status(*statuses: str) -> Column:
    """Aggregate: check whether any event has one of the given statuses."""
    return bool_or(has_status(*statuses))


def _event_time_if(condition: Column) -> Column:
    return when(condition, col("event_time"))
