"""Predict fare, trip duration and cancellation probability from route and time of day.

Each model trains on rows before ``score_from`` and returns the remaining rows with a prediction.
"""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, hypot, log, log1p, rint, sqrt

from kerbside.functions.clock import DAY, MINUTE, elapsed_micros, time_bucket_of_day
from kerbside.functions.events import FARE_RANGE, first_value_for_status, has_status
from kerbside.functions.exact import clamp
from kerbside.functions.geo import CITY, coordinates, distance_km
from kerbside.operators.regression import fourier_features, fit_linear, fit_logistic
from kerbside.plans.rides import (
    MAX_TRIP_DURATION,
    get_city_requests,
    distinct_events,
    build_trips,
)
from kerbside.schemas import EVENT_KEY, ROUTE_FIELDS

_DAY_PART_DURATION = 30 * MINUTE

# Fallback predictions used when there is no training data.
_TYPICAL_FARE = 30.0
_TYPICAL_MINUTES = 20.0
_TYPICAL_CANCELLATION_RATE = 0.2


def estimate_fares(events: DataFrame, score_from: dt.datetime) -> DataFrame:
    """Estimate fares as a base price plus a price per kilometre, both varying by time of day."""
    is_valid = (
        has_status("completed") & col("fare").between(*FARE_RANGE) & CITY.holds_route()
    )
    rides = distinct_events(
        events.filter(is_valid), "fare", _rounded_distance_km(), _day_part("event_time")
    )
    train_df, score_df = _split_by_time(rides, "event_time", score_from)

    km = col("km")
    daily_terms = _daily_cycle_features()
    features = [km, km * km, *daily_terms, *[km * term for term in daily_terms]]
    fare = fit_linear(
        train_df, ["km", "day_part"], features, col("fare"), _TYPICAL_FARE
    )
    return score_df.select(
        *EVENT_KEY, "fare", clamp(fare, *FARE_RANGE).alias("predicted_fare")
    )


def estimate_trip_times(events: DataFrame, score_from: dt.datetime) -> DataFrame:
    """Estimate trip duration from features available at pickup.

    Fits log duration, because traffic has a multiplicative effect and the transform limits the
    influence of outliers from trips left running.
    """
    trips = (
        build_trips(
            events,
            *[first_value_for_status("in_progress", name) for name in ROUTE_FIELDS]
        )
        .filter(CITY.holds_route())
        .withColumn(
            "trip_minutes", elapsed_micros("started_at", "completed_at") / MINUTE
        )
        .select(
            "ride_id",
            "started_at",
            "trip_minutes",
            _rounded_distance_km(),
            _day_part("started_at"),
        )
    )
    train_df, score_df = _split_by_time(trips, "started_at", score_from)

    features = [log1p("km"), sqrt("km"), col("km"), *_daily_cycle_features()]
    prior = math.log(_TYPICAL_MINUTES)
    log_minutes = fit_linear(
        train_df, ["km", "day_part"], features, log("trip_minutes"), prior
    )
    minutes = clamp(exp(log_minutes), 0.1, MAX_TRIP_DURATION / MINUTE)
    return score_df.select(
        "ride_id", "started_at", "trip_minutes", minutes.alias("predicted_minutes")
    )


def estimate_cancellations(events: DataFrame, score_from: dt.datetime) -> DataFrame:
    """Estimate cancellation probability from each request's origin and time of day."""
    north_km, east_km = CITY.to_map(*coordinates("origin"))
    requests = get_city_requests(events, outcomes=("cancelled",)).select(
        "ride_id",
        "requested_at",
        "cancelled",
        rint(north_km).alias("north"),
        rint(east_km).alias("east"),
        _day_part("requested_at"),
    )
    train_df, score_df = _split_by_time(requests, "requested_at", score_from)

    north, east = col("north"), col("east")
    spatial_terms = [
        north,
        east,
        north * north,
        north * east,
        east * east,
        hypot(north, east),
    ]
    bins = ["north", "east", "day_part"]
    features = [*spatial_terms, *_daily_cycle_features()]
    probability = fit_logistic(
        train_df, bins, features, col("cancelled"), _TYPICAL_CANCELLATION_RATE
    )
    return score_df.select(
        "ride_id", "requested_at", "cancelled", probability.alias("cancel_probability")
    )


def _split_by_time(
    df: DataFrame, time_col: str, cutoff: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    return df.filter(col(time_col) < cutoff), df.filter(col(time_col) >= cutoff)


def _rounded_distance_km() -> Column:
    return (rint(distance_km() * 10) / 10).alias("km")


def _day_part(time_col: str) -> Column:
    return time_bucket_of_day(time_col, _DAY_PART_DURATION).alias("day_part")


def _daily_cycle_features() -> list[Column]:
    return fourier_features(col("day_part"), DAY / _DAY_PART_DURATION, harmonics=6)
