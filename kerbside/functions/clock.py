"""UTC date and timestamp arithmetic.

All calculations use epoch microseconds, so results are independent of the session time zone and
jobs never need to change that setting.
"""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    lit,
    make_date,
    month,
    pmod,
    sequence,
    timestamp_micros,
    unix_date,
    unix_micros,
    weekday,
    year,
)

from kerbside.functions.exact import floor_div

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = dt.date(1970, 1, 1)


def slot(time: Column | str, bucket_micros: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the epoch."""
    return floor_div(unix_micros(time), bucket_micros)


def time_buckets_between(
    start: Column | str, end: Column | str, bucket_micros: int
) -> Column:
    """Return an array of the indices of all time buckets that overlap ``[start, end]``."""
    return sequence(slot(start, bucket_micros), slot(end, bucket_micros))


def floor_time(time: Column | str, bucket_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``bucket_micros``."""
    return timestamp_micros(slot(time, bucket_micros) * bucket_micros)


def add_duration(time: Column | str, duration_micros: int) -> Column:
    """Add a duration, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(time) + duration_micros)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def may_overlap(
    start_col: str, end_col: str, min_micros: int, max_micros: int
) -> Column:
    """Build a data-skipping predicate that matches at least all intervals overlapping a time range.

    Bounds before 1970 are avoided because Spark rebases filters pushed down to Parquet to the
    Julian calendar, which shifts some ancient dates and would skip their rows. The range is padded
    by a millisecond because ORC statistics only have millisecond precision.
    """
    min_micros = min_micros - 1000
    max_micros = max_micros + 1000
    within_upper_bound = col(start_col) <= timestamp_micros(lit(max(max_micros, 0)))
    if min_micros < 0:
        return within_upper_bound
    return within_upper_bound & (col(end_col) >= timestamp_micros(lit(min_micros)))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(slot(time, DAY).cast("int"))


def time_bucket_of_day(time: Column | str, bucket_micros: int) -> Column:
    """Return the index of a timestamp's time bucket within its UTC day."""
    return pmod(slot(time, bucket_micros), lit(DAY // bucket_micros)).cast("int")


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return time_bucket_of_day(time, HOUR)


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def date_parts(date: Column | str, data_type: str = "int") -> list[Column]:
    """Split a date into ``year``, ``month`` and ``day`` columns."""
    extractors = {"year": year, "month": month, "day": dayofmonth}
    return [
        extract(date).cast(data_type).alias(name)
        for name, extract in extractors.items()
    ]


def partition_date() -> Column:
    """Build a date from ``year``, ``month`` and ``day``. Filters on it prune partitions."""
    return make_date("year", "month", "day")


def partition_date_in(dates: Iterable[dt.date]) -> Column:
    """Check whether ``partition_date`` is in ``dates``.

    Dates are compared as epoch days because extreme Python dates from a faulty clock, such as
    year 1, don't convert correctly to Spark literals.
    """
    return unix_date(partition_date()).isin([(date - _EPOCH).days for date in dates])
