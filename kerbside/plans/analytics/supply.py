"""Count the drivers with a recent drop-off near each request.

The area and time range stay fixed as data volume grows, so joining requests to drop-offs directly
would scale quadratically. Space and time are therefore bucketed into *cells*, which get smaller as
request density increases. A drop-off within range of an entire cell is counted once for that cell.
Only boundary drop-offs and the few nearest-neighbour candidates are joined to the cell's requests.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from kerbside.functions.clock import SECOND, add_duration, slot, time_buckets_between
from kerbside.functions.events import has_status
from kerbside.functions.geo import CITY, distance_km
from kerbside.operators.dedup import all_not_null
from kerbside.operators.joins import lookup_join
from kerbside.operators.proximity import Tiling, salt_skewed_buckets
from kerbside.plans.rides import get_city_requests
from kerbside.sources.scratch import materialize

_CELL_KEY = ["tile", "slot"]

# Replicating a drop-off to one more cell costs about as much as comparing it with this many requests.
_REQUESTS_PER_CELL = 50


def nearby_supply(
    events: DataFrame,
    seconds: int = 300,
    metres: float = 500.0,
    fineness: int | None = None,
) -> DataFrame:
    """Count drivers who recently completed another ride near each request, with the minimum distance.

    ``fineness`` is the number of cells spanning the search circle and the time window. It affects
    performance only, never the result, and is derived from request density by default.
    """
    requests, offers = build_requests_and_offers(events, seconds, metres, fineness)
    requests, offers = salt_skewed_buckets(requests, offers, _CELL_KEY)
    distance_metres = distance_km() * 1000
    is_near = (
        (col("first") <= col("requested_at"))
        & (col("last") >= add_duration("requested_at", -seconds * SECOND))
        & (col("ended_ride") != col("ride_id"))
        & (distance_metres <= metres)
    )
    key_aliases = {name: f"offer_{name}" for name in (*_CELL_KEY, "lane")}
    key_conditions = [
        col(request_col) == col(offer_col)
        for request_col, offer_col in key_aliases.items()
    ]
    driver_count = zeroifnull(F.max("sure_drivers")) + count_distinct("unsure_driver")
    return (
        requests.join(
            offers.withColumnsRenamed(key_aliases), [*key_conditions, is_near], "left"
        )
        .groupBy(*key_aliases, "ride_id", "requested_at")
        .agg(
            driver_count.alias("driver_count"),
            F.min(distance_metres).alias("nearest_metres"),
        )
        .drop(*key_aliases)
    )


def build_requests_and_offers(
    events: DataFrame, seconds: int, metres: float, fineness: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return requests and candidate drop-offs (offers), both keyed by ``tile`` and ``slot``."""
    window_micros = seconds * SECOND
    requests = materialize(get_city_requests(events))
    tiling = Tiling(
        metres,
        fineness or _compute_grid_refinement(requests, Tiling(metres), window_micros),
    )
    slot_micros = max(1, window_micros // tiling.fineness)
    offers = (
        tiling.spread(
            _aggregate_drop_offs(events, requests, slot_micros, window_micros), "dest"
        )
        .withColumn(
            "slot",
            explode(
                time_buckets_between(
                    "first", add_duration("last", window_micros), slot_micros
                )
            ),
        )
        .withColumn("from_centre", distance_km("centre", "dest") * 1000)
    )
    # If no tile fits in the search circle, the literal lets the optimizer prune the dependent subplans.
    covers_cell = (
        lit(tiling.half_diagonal <= metres)
        & ~col("before_own_request")
        & (col("from_centre") + tiling.half_diagonal <= metres)
        & (unix_micros("first") <= col("slot") * slot_micros)
        & (unix_micros("last") + window_micros >= (col("slot") + 1) * slot_micros)
    )
    cell_exprs = {
        "tile": tiling.tile_of("origin"),
        "slot": slot("requested_at", slot_micros),
    }
    return requests.withColumns(cell_exprs), _prune_offers(
        offers.withColumn("sure", covers_cell), tiling
    )


def _compute_grid_refinement(
    requests: DataFrame, coarse_tiling: Tiling, window_micros: int
) -> int:
    cell_counts = requests.groupBy(
        coarse_tiling.tile_of("origin"), slot("requested_at", window_micros)
    ).count()
    weighted_density = (
        cell_counts.agg(expr("sum(double(count) * count) / sum(count)")).first()[0] or 0
    )
    return max(1, round((weighted_density / _REQUESTS_PER_CELL) ** (1 / 3)))


def _aggregate_drop_offs(
    events: DataFrame, requests: DataFrame, slot_micros: int, window_micros: int
) -> DataFrame:
    """Aggregate drop-offs to one row per ride, driver, location and time slot.

    A slot is never longer than the window, so ``first`` and ``last`` are enough to determine
    whether any of the drop-offs falls within the window.
    """
    drop_offs = (
        events.filter(
            has_status("completed") & all_not_null(["driver_id"]) & CITY.holds("dest")
        )
        .withColumn("slot", slot("event_time", slot_micros))
        .groupBy("ride_id", "driver_id", "dest_lat", "dest_lon", "slot")
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    )
    # Clock skew can put a drop-off just before its own request, for which it must not count as supply.
    lookback = explode(
        time_buckets_between(
            add_duration("requested_at", -window_micros), "requested_at", slot_micros
        )
    )
    request_slots = requests.select("ride_id", "requested_at", lookback.alias("slot"))
    is_before_request = coalesce(col("first") <= col("requested_at"), lit(False))
    return (
        drop_offs.join(request_slots, ["ride_id", "slot"], "left")
        .withColumn("before_own_request", is_before_request)
        .withColumnRenamed("ride_id", "ended_ride")
        .drop("requested_at")
    )


def _prune_offers(offers: DataFrame, tiling: Tiling) -> DataFrame:
    """Keep offers that may be the nearest or add a driver not counted in a cell's ``sure_drivers``.

    Of the offers covering an entire cell, the one closest to its centre is always kept. It matches
    every request in the cell, so the join propagates the ``sure_drivers`` count to all of them.
    """
    covering = (
        offers.filter("sure")
        .groupBy(*_CELL_KEY, "driver_id")
        .agg(F.min("from_centre").alias("best"))
    )
    cell_stats = covering.groupBy(*_CELL_KEY).agg(
        count("*").alias("sure_drivers"), F.min("best").alias("closest")
    )
    may_be_nearest = col("from_centre") <= col("closest") + 2 * tiling.half_diagonal
    return (
        lookup_join(
            lookup_join(offers, covering, [*_CELL_KEY, "driver_id"], "left"),
            cell_stats,
            _CELL_KEY,
            "left",
        )
        .withColumn("unsure_driver", when(isnull("best"), col("driver_id")))
        .filter(isnull("best") | may_be_nearest)
    )
