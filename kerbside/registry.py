"""Registry of the reports, streaming views and queries that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import profiling
from kerbside.plans.analytics import (
    activity,
    drivers,
    geography,
    lifecycle,
    passengers,
    revenue,
    supply,
)
from kerbside.plans.gold import tables
from kerbside.plans.models import demand, ratings, routes
from kerbside.plans.quality import alerts, anomalies, checks, ingestion
from kerbside.streaming import earnings, monitors, rides, sessions

# Each report takes the silver events.
REPORTS = {
    "ride_lifecycle": lifecycle.ride_lifecycle,
    "status_funnel": lifecycle.status_funnel,
    "status_transitions": lifecycle.status_transitions,
    "pickup_wait_percentiles": lifecycle.pickup_wait_percentiles,
    "active_trips": lifecycle.active_trips,
    "rebooking_after_cancel": lifecycle.rebookings,
    "demand_heatmap": geography.demand_heatmap,
    "trip_flows": geography.trip_flows,
    "nearby_supply": supply.nearby_supply,
    "pickup_hotspots": geography.pickup_hotspots,
    "cell_flow_rank": geography.cell_flow_rank,
    "pickup_clusters": demand.assign_waiting_points,
    "revenue_rollup": revenue.rollup,
    "revenue_trend": revenue.trend,
    "driver_summary_history": tables.driver_summary_history,
    "driver_leaderboard": drivers.leaderboard,
    "driver_rolling_rating": drivers.rolling_ratings,
    "driver_shifts": drivers.shifts,
    "driver_overlaps": drivers.overlapping_trips,
    "adjusted_driver_ratings": ratings.adjusted_ratings,
    "repeat_pair_rings": drivers.repeat_pair_rings,
    "passenger_summary": passengers.passenger_summary,
    "passenger_retention": passengers.retention,
    "ride_sample": activity.sample_rides,
    "revenue_overstatement": checks.overstated_revenue,
    "high_null_columns": profiling.high_null_columns,
    "approx_column_quantiles": profiling.approximate_quantiles,
    "approx_heavy_keys": anomalies.heavy_keys,
    "null_rate_alerts": alerts.null_rate_alerts,
    "cancellation_alerts": alerts.cancellation_alerts,
    "lifecycle_violations": anomalies.lifecycle_violations,
    "double_requests": anomalies.double_requests,
    "fare_outliers": anomalies.fare_outliers,
}

# Each audit takes the bronze rows.
AUDITS = {
    "offset_gap_audit": ingestion.offset_gaps,
    "ingest_lag": ingestion.ingest_lag,
    "lateness_losses": ingestion.lateness_losses,
    "redelivery_audit": ingestion.redeliveries,
    "payload_schema_drift": ingestion.schema_drift,
}

# Each model takes the silver events and the cutoff time from which to predict.
PREDICTIONS = {
    "fare_model": routes.estimate_fares,
    "trip_time_model": routes.estimate_trip_times,
    "cancellation_model": routes.estimate_cancellations,
    "rating_model": ratings.predict_ratings,
    "demand_forecast": demand.forecast_week,
}

# Streaming views: TOPIC_VIEWS read from the topic and EVENT_VIEWS read from silver.
TOPIC_VIEWS = {
    "topic_health": monitors.start_topic_health,
    "window_demand": monitors.start_window_demand,
    "driver_earnings": earnings.start_driver_earnings,
}
EVENT_VIEWS = {
    "cancellation_alerts": monitors.start_cancellation_alerts,
    "ride_state": rides.start_ride_state,
    "request_match": rides.start_request_matches,
    "stalled_rides": rides.start_stalled_rides,
    "passenger_sessions": sessions.start_passenger_sessions,
}

_QUERY_PACKAGES = [
    "plans.layers",
    "streaming",
    "plans.gold",
    "plans.quality",
    "plans.maintenance",
    "plans.analytics",
    "plans.models",
]


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every ``queries`` module's public functions; each takes a session and a data path."""
    modules = [
        import_module(f"kerbside.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
