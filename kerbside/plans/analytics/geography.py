"""Origin and destination reports. Points outside the city are excluded as positioning errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    shiftleft,
    struct,
    when,
)

from kerbside.functions.clock import utc_hour
from kerbside.functions.events import has_status
from kerbside.functions.exact import is_finite, percent
from kerbside.functions.geo import CITY, distance_km, grid_cell
from kerbside.functions.names import stack_records
from kerbside.operators.graph import connected_components, pagerank
from kerbside.operators.joins import lookup_join
from kerbside.plans.rides import get_city_requests, distinct_events
from kerbside.sources.scratch import materialize, materialize_with_metrics

_CELL_COLUMNS = ["cell_lat", "cell_lon"]

# Adjacency is symmetric, so only four of a cell's eight neighbour offsets are needed.
_FORWARD_NEIGHBOURS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def demand_heatmap(events: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Count total, completed and cancelled requests per grid cell and hour of day."""
    return (
        get_city_requests(events, outcomes=("completed", "cancelled"))
        .withColumn("hour_of_day", utc_hour("requested_at"))
        .groupBy(*grid_cell("origin", cells_per_degree), "hour_of_day")
        .agg(
            count("*").alias("request_count"),
            count_if("completed").alias("completed_count"),
            count_if("cancelled").alias("cancelled_count"),
        )
        .withColumn("cancellation_pct", percent("cancelled_count", "request_count"))
    )


def trip_flows(events: DataFrame, zones_per_degree: int = 20) -> DataFrame:
    """Build the origin-destination matrix: trips, passengers, revenue and distance per zone pair."""
    trips = distinct_events(
        _city_trips(events).filter(is_finite("fare")),
        *grid_cell("origin", zones_per_degree, "from"),
        *grid_cell("dest", zones_per_degree, "to"),
        "passenger_id",
        "fare",
        distance_km().alias("km"),
    )
    return trips.groupBy("from_lat", "from_lon", "to_lat", "to_lon").agg(
        count("*").alias("trip_count"),
        count_distinct("passenger_id").alias("passenger_count"),
        F.sum("fare").alias("revenue"),
        avg("km").alias("mean_km"),
    )


def pickup_hotspots(
    events: DataFrame, cells_per_degree: int = 500, times_mean: int = 2
) -> DataFrame:
    """Cluster adjacent cells with at least ``times_mean`` times the mean request count.

    Each hotspot is identified by its southernmost cell, with ties going to the westernmost.
    """
    request_count = col("request_count")
    cell_counts = (
        get_city_requests(events)
        .groupBy(*grid_cell("origin", cells_per_degree))
        .agg(count("*").alias("request_count"))
    )
    cells, metrics = materialize_with_metrics(
        cell_counts, cells=count("*"), requests=F.sum(request_count)
    )
    dense_cells = cells.filter(
        request_count * metrics["cells"] >= times_mean * (metrics["requests"] or 0)
    )
    dense_cells = dense_cells.withColumn("node", _cell_node_id("cell"))

    neighbourhood = array(
        _cell_node_id("cell"),
        *[_cell_node_id("cell", *offset) for offset in _FORWARD_NEIGHBOURS],
    )
    edges = dense_cells.select(
        col("node").alias("src"), explode(neighbourhood).alias("dst")
    ).join(dense_cells.select(col("node").alias("dst")), "dst", "left_semi")
    clustered_cells = dense_cells.join(connected_components(edges), "node")
    first_cell = F.min(struct(*_CELL_COLUMNS))
    hotspots = clustered_cells.groupBy("component").agg(
        first_cell["cell_lat"].alias("hotspot_lat"),
        first_cell["cell_lon"].alias("hotspot_lon"),
        count("*").alias("hotspot_cells"),
        F.sum(request_count).alias("hotspot_requests"),
    )
    return lookup_join(clustered_cells, hotspots, ["component"]).drop(
        "node", "component"
    )


def cell_flow_rank(
    events: DataFrame, cells_per_degree: int = 100, follow: float = 0.85
) -> DataFrame:
    """Compute each cell's departures, arrivals and PageRank, with damping factor ``follow``.

    Trips are pre-aggregated by cell pair. The default grid covers the city with 23 by 47 cells, so
    the graph has at most 1.2 million edges regardless of the number of trips.
    """
    trips = distinct_events(
        _city_trips(events),
        *grid_cell("origin", cells_per_degree, "from"),
        *grid_cell("dest", cells_per_degree, "to"),
    )
    flows = materialize(
        trips.groupBy(*trips.columns[2:]).agg(count("*").alias("weight"))
    )
    scores = pagerank(
        flows.withColumns({"src": _cell_node_id("from"), "dst": _cell_node_id("to")}),
        follow,
    )

    endpoints = [
        {
            "cell_lat": col(f"{prefix}_lat"),
            "cell_lon": col(f"{prefix}_lon"),
            "leaves": prefix == "from",
        }
        for prefix in ("from", "to")
    ]
    cells = (
        flows.select("weight", stack_records(endpoints))
        .groupBy(*_CELL_COLUMNS)
        .agg(
            F.sum(when(col("leaves"), col("weight")).otherwise(0)).alias("departures"),
            F.sum(when(~col("leaves"), col("weight")).otherwise(0)).alias("arrivals"),
        )
    )
    scored_cells = cells.withColumn("node", _cell_node_id("cell")).join(scores, "node")
    return scored_cells.select(*cells.columns, col("share").alias("score"))


def _city_trips(events: DataFrame) -> DataFrame:
    return events.filter(has_status("completed") & CITY.holds_route())


def _cell_node_id(prefix: str, lat_offset: int = 0, lon_offset: int = 0) -> Column:
    """Pack ``<prefix>_lat`` and ``<prefix>_lon``, plus optional cell offsets, into a node ID."""
    lat = col(f"{prefix}_lat") + lat_offset
    lon = col(f"{prefix}_lon") + lon_offset
    return shiftleft(lat.cast("long"), 32) + lon
