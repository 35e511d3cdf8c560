"""Ride demand forecasting and pickup location clustering."""

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    get,
    lit,
    median,
    rint,
    sqrt,
    timestamp_micros,
    try_divide,
    var_pop,
    weekday,
    when,
)

from kerbside.functions.clock import HOUR, SECOND, slot, utc_date, utc_hour
from kerbside.functions.geo import CITY, coordinates
from kerbside.plans.rides import get_city_requests, requests
from kerbside.sources.scratch import checkpoint_with_metrics, materialize_with_metrics

_HOURS_PER_WEEK = 7 * 24

# The initial grid has this many cells per standard deviation of the origins. Each refinement
# divides the cell width by the same factor.
_GRID_REFINEMENT = 32
_CELLS_PER_CLUSTER = 16


def forecast_week(
    events: DataFrame, week_from: dt.datetime, history_weeks: int = 4
) -> DataFrame:
    """Return actual and forecast hourly request counts for the week starting at ``week_from``.

    The forecast is the weekday's median volume over the preceding weeks times the hour's mean
    share of daily requests, so it is robust to a single outlier day. Shares are pooled across
    workdays and across weekend days, which is more stable than one estimate per hour of the week.
    """
    first_hour = int(week_from.timestamp()) * SECOND // HOUR
    start = first_hour - history_weeks * _HOURS_PER_WEEK
    end = first_hour + _HOURS_PER_WEEK
    counts = requests(events).groupBy(slot("requested_at", HOUR).alias("id")).count()

    # From here on there is only one row per hour in the range, regardless of event volume.
    hourly = (
        events.sparkSession.range(start, end, numPartitions=1)
        .join(counts.filter(col("id").between(start, end)), "id", "left")
        .fillna(0)
        .withColumn("hour_start", timestamp_micros(col("id") * HOUR))
        .withColumns({"date": utc_date("hour_start"), "hour": utc_hour("hour_start")})
        .withColumns({"weekday": weekday("date"), "is_weekend": weekday("date") >= 5})
    )
    date_window, weekday_window, hour_window = (
        Window.partitionBy("is_weekend", name) for name in ("date", "weekday", "hour")
    )
    is_history = col("id") < first_hour
    median_volume = median("past_day_total").over(weekday_window)
    hourly_share = avg(try_divide("count", "past_day_total")).over(hour_window)
    return (
        hourly.repartition("is_weekend")
        .withColumn(
            "past_day_total", when(is_history, F.sum("count").over(date_window))
        )
        .withColumn("forecast_count", coalesce(median_volume * hourly_share, lit(0.0)))
        .filter(~is_history)
        .select("hour_start", col("count").alias("request_count"), "forecast_count")
    )


def assign_waiting_points(
    events: DataFrame, count: int = 20, seed: int = 1
) -> DataFrame:
    """Cluster request origins with k-means and assign each request to its nearest centre."""
    north, east = CITY.to_map(*coordinates("origin"))
    origins, spread = materialize_with_metrics(
        get_city_requests(events).drop("requested_at"),
        km=sqrt(var_pop(north) + var_pop(east)),
    )
    centres = _fit_cluster_centres(origins, spread["km"] or 1.0, count, seed) or [
        CITY.centre
    ]

    projected = [CITY.to_map(*centre) for centre in centres]
    sq_distances = array(
        *[(north - y) * (north - y) + (east - x) * (east - x) for y, x in projected]
    )
    nearest_index = (array_position("squared", array_min("squared")) - 1).cast("int")
    lats, lons = (lit(list(degrees)) for degrees in zip(*centres))
    return (
        origins.withColumn("squared", sq_distances)
        .select(*origins.columns, nearest_index.alias("cluster_id"))
        .withColumn("centre_lat", get(lats, "cluster_id"))
        .withColumn("centre_lon", get(lons, "cluster_id"))
    )


def _fit_cluster_centres(
    origins: DataFrame, spread_km: float, count: int, seed: int
) -> list[tuple]:
    """Fit k-means and return the cluster centres as (latitude, longitude) pairs.

    MLlib trains on weighted grid cells to avoid scanning every origin on each iteration. The grid
    is refined until it is much finer than the clusters.
    """
    width_km = spread_km
    while True:
        width_km /= _GRID_REFINEMENT
        cells, metrics = checkpoint_with_metrics(
            _aggregate_by_grid_cell(origins, width_km),
            cells=F.count("*"),
            is_coarse=bool_or("is_mixed"),
        )
        if metrics["cells"] >= count * _CELLS_PER_CLUSTER or not metrics["is_coarse"]:
            break
    if metrics["cells"] <= count:
        return [tuple(cell) for cell in cells.select("lat", "lon").collect()]
    kmeans = KMeans(k=count, weightCol="weight", seed=seed, maxIter=50, tol=width_km)
    model = kmeans.fit(
        cells.select(array_to_vector("point").alias("features"), "weight")
    )
    return [CITY.from_map(*centre.tolist()) for centre in model.clusterCenters()]


def _aggregate_by_grid_cell(origins: DataFrame, width_km: float) -> DataFrame:
    """Return each cell's projected centroid, its row count and whether its points differ."""
    lat, lon = coordinates("origin")
    north, east = CITY.to_map(lat, lon)
    cell_key = [
        rint(north / width_km).alias("row"),
        rint(east / width_km).alias("column"),
    ]
    return origins.groupBy(*cell_key).agg(
        array(avg(north), avg(east)).alias("point"),
        F.count("*").alias("weight"),
        F.min(lat).alias("lat"),
        F.min(lon).alias("lon"),
        ((F.min(north) < F.max(north)) | (F.min(east) < F.max(east))).alias("is_mixed"),
    )
