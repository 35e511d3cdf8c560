"""Shared base views of the event history: requests, trips and deduplicated events.

Like all jobs over the history, they assume rows with the same ride ID and time are exact duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from kerbside.functions.clock import HOUR, elapsed_micros
from kerbside.functions.events import (
    first_value_for_status,
    any_has_status,
    first_time,
    has_status,
)
from kerbside.functions.geo import CITY
from kerbside.schemas import EVENT_KEY

# Trips longer than this are assumed to have been left running by mistake.
MAX_TRIP_DURATION = 6 * HOUR


def distinct_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate events, selecting only the event key and ``columns`` to reduce shuffle size."""
    return events.select(*EVENT_KEY, *columns).distinct()


def requests(
    events: DataFrame, *fields: str, outcomes: tuple[str, ...] = ()
) -> DataFrame:
    """Return each ride's earliest request, with ``requested_at`` and that event's ``fields``.

    Each status in ``outcomes`` adds a column of that name, true if the ride ever has the status.
    """
    return (
        events.filter(has_status("requested", *outcomes))
        .groupBy("ride_id")
        .agg(
            first_time("requested").alias("requested_at"),
            *[first_value_for_status("requested", name) for name in fields],
            *[any_has_status(status).alias(status) for status in outcomes],
        )
        .filter(col("requested_at").isNotNull())
    )


def get_city_requests(
    events: DataFrame, *fields: str, outcomes: tuple[str, ...] = ()
) -> DataFrame:
    """Return the ``requests`` that originate in the city, including their origin coordinates."""
    ride_requests = requests(
        events, "origin_lat", "origin_lon", *fields, outcomes=outcomes
    )
    return ride_requests.filter(CITY.holds("origin"))


def build_trips(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Return ``started_at``, ``completed_at`` and aggregates per trip of plausible duration."""
    return (
        events.filter(has_status("in_progress", "completed"))
        .groupBy("ride_id")
        .agg(
            first_time("in_progress").alias("started_at"),
            first_time("completed").alias("completed_at"),
            *aggregates,
        )
        .filter(
            elapsed_micros("started_at", "completed_at").between(1, MAX_TRIP_DURATION)
        )
    )
