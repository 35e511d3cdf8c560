"""Detect anomalous rides whose events pass row-level validation."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from kerbside.functions.clock import SECOND, elapsed_micros, add_duration, slot
from kerbside.functions.events import any_has_status, first_time, has_status, last_time
from kerbside.functions.exact import cents, is_finite
from kerbside.functions.geo import CITY, distance_km
from kerbside.operators.dedup import with_dedup_weight
from kerbside.operators.joins import lookup_join
from kerbside.operators.ordered import running_totals
from kerbside.operators.percentiles import exact_percentiles
from kerbside.operators.profiling import find_heavy_hitters
from kerbside.operators.proximity import join_nearby
from kerbside.operators.slices import time_slices
from kerbside.plans.rides import get_city_requests, distinct_events
from kerbside.schemas import TERMINAL_STATUSES, EVENT_KEY, ACTIVE_STATUSES, STATUSES
from kerbside.sources.scratch import materialize

_CELL_KEY = ["passenger_id", "spot_lat", "spot_lon", "spot_slot"]


def heavy_keys(events: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find IDs with a disproportionate share of events, such as shared accounts and stuck apps."""
    return find_heavy_hitters(events, ["ride_id", "driver_id", "passenger_id"], one_in)


def lifecycle_violations(events: DataFrame) -> DataFrame:
    """Return one row per ride and type of lifecycle violation.

    Every check is an aggregate, which avoids sorting each ride's events. A ride is out of order
    if and only if the last event of some stage occurs after the first event of a later stage.
    """
    order_violations = [
        last_time(stage) > first_time(*STATUSES[index + 1 :])
        for index, stage in enumerate(ACTIVE_STATUSES)
    ]
    violations = {
        "no_request": ~any_has_status("requested"),
        "unknown_status": bool_or(~has_status(*STATUSES)),
        "out_of_order": reduce(or_, order_violations),
        "several_endings": first_time(*TERMINAL_STATUSES)
        != last_time(*TERMINAL_STATUSES),
        "several_drivers": F.min("driver_id") != F.max("driver_id"),
        "stray_rating": bool_or(col("rating").isNotNull() & ~has_status("completed")),
    }
    violation_names = array(
        *[when(condition, name) for name, condition in violations.items()]
    )
    return (
        with_dedup_weight(events, EVENT_KEY)
        .groupBy("ride_id")
        .agg(violation_names.alias("found"), F.sum("weight").alias("event_count"))
        .select("ride_id", explode("found").alias("violation"), "event_count")
        .filter(col("violation").isNotNull())
    )


def double_requests(
    events: DataFrame, seconds: int = 60, metres: float = 200.0
) -> DataFrame:
    """Find requests within ``seconds`` and ``metres`` of an earlier one by the same passenger.

    A stuck app can send a burst of requests from one location, making a self-join quadratic.
    Instead, requests are grouped into cells by passenger, location and time slot. Each request
    joins to each nearby cell once, and its matches in that cell are counted by rank.
    """
    window_micros = seconds * SECOND
    with_passenger = get_city_requests(events, "passenger_id").filter(
        col("passenger_id").isNotNull()
    )
    requests = (
        materialize(
            _filter_candidate_requests(materialize(with_passenger), window_micros)
        )
        .withColumn("slot", slot("requested_at", window_micros))
        .withColumn("place", _request_sort_key(col("requested_at"), col("ride_id")))
        .withColumn(
            "since",
            _request_sort_key(add_duration("requested_at", -window_micros), lit("")),
        )
    )
    members = requests.select(
        "passenger_id", "origin_lat", "origin_lon", "slot", "place"
    ).toDF(*_CELL_KEY, "member")
    cells = (
        members.groupBy(*_CELL_KEY)
        .agg(F.min("member").alias("first"), F.max("member").alias("last"))
        .withColumn("slot", explode(sequence("spot_slot", col("spot_slot") + 1)))
    )
    overlaps_window = (col("first") < col("place")) & (col("last") >= col("since"))
    join_keys = ["passenger_id", "slot"]
    request_cells = join_nearby(
        requests, "origin", cells, "spot", join_keys, metres, overlaps_window
    )
    return (
        _count_members_in_range(request_cells, members)
        .groupBy("place.ride_id", "passenger_id", "place.requested_at")
        .agg(
            F.sum("members").alias("match_count"),
            F.min("earliest")["ride_id"].alias("original_ride_id"),
        )
    )


def _filter_candidate_requests(requests: DataFrame, window_micros: int) -> DataFrame:
    """Cheaply drop requests with no other request by the same passenger within ``window_micros``.

    Skewed passenger keys are sorted in time slices. The first and last request of each slice are
    always kept.
    """
    time_col = "requested_at"
    slice_window = Window.partitionBy("passenger_id", "slice").orderBy(time_col)
    gaps = {
        "before": elapsed_micros(lag(time_col).over(slice_window), time_col),
        "after": elapsed_micros(time_col, lead(time_col).over(slice_window)),
    }
    is_slice_boundary = isnotnull("slice") & (isnull("before") | isnull("after"))
    return (
        requests.withColumn("slice", time_slices(requests, ["passenger_id"], time_col))
        .withColumns(gaps)
        .filter(is_slice_boundary | (least(*gaps) <= window_micros))
        .select(*requests.columns)
    )


def _request_sort_key(requested_at: Column, ride_id: Column) -> Column:
    """Build a sort key that orders requests by time, then by ride ID."""
    return struct(requested_at.alias("requested_at"), ride_id.alias("ride_id"))


def _count_members_in_range(request_cells: DataFrame, members: DataFrame) -> DataFrame:
    """Count the cell's members in ``[since, place)`` for each request-cell pair.

    Both bounds are unioned with the members, and a descending running total counts the members at
    or after each bound. Returns one row per bound, with the upper count negated so that
    ``members`` sums to the count in range. The lower bound also carries its ``earliest`` member.
    """
    bounds = request_cells.select(
        *_CELL_KEY,
        "place",
        posexplode(array("since", "place")).alias("is_upper", "position")
    )
    member_positions = members.withColumn("position", col("member"))
    combined = materialize(
        bounds.unionByName(member_positions, allowMissingColumns=True)
    )
    running_counts = running_totals(
        combined,
        _CELL_KEY,
        [desc("position"), desc("member")],
        -time_slices(combined, _CELL_KEY, "position.requested_at"),
        {"members": col("member").isNotNull().cast("int")},
        least={"earliest": col("member")},
    )
    is_lower = col("is_upper") == 0
    return running_counts.filter(col("member").isNull()).withColumns(
        {
            "members": when(is_lower, col("members")).otherwise(-col("members")),
            "earliest": when(is_lower, col("earliest")),
        }
    )


def fare_outliers(
    events: DataFrame, spreads: int = 3, fewest_rides: int = 10
) -> DataFrame:
    """Find completed rides whose fare is an outlier within their distance band.

    An outlier is more than ``spreads`` times the interquartile range (IQR) below Q1 or above Q3.
    The mean and standard deviation are unsuitable because the outliers themselves distort them.
    """
    is_eligible = has_status("completed") & is_finite("fare") & CITY.holds_route()
    band = floor(distance_km()).cast("int").alias("distance_band")
    rides = distinct_events(events.filter(is_eligible), "fare", band)
    # Clamp fares whose cents overflow 64 bits so that they still rank at the extremes.
    overflow_cents = when(col("fare") > 0, 2**63 - 1).otherwise(-(2**63))
    rides = rides.withColumn("cents", coalesce(cents("fare"), overflow_cents))
    percentiles = {"q1_cents": 25, "q3_cents": 75}

    # There is at most one band per kilometre of the city's diagonal, so bands can be broadcast.
    quartiles = exact_percentiles(
        rides, ["distance_band"], "cents", percentiles, band_bits=10, few_groups=True
    ).filter(col("row_count") >= fewest_rides)
    margin = spreads * (col("q3_cents").cast("decimal(20)") - col("q1_cents"))
    direction = when(col("cents") < col("q1_cents") - margin, "low").when(
        col("cents") > col("q3_cents") + margin, "high"
    )
    return (
        lookup_join(rides, broadcast(quartiles), ["distance_band"])
        .withColumn("direction", direction)
        .filter(col("direction").isNotNull())
        .select(*EVENT_KEY, "fare", "distance_band", *percentiles, "direction")
    )
