"""Geospatial helpers for the service area, grid cells and distances."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, floor, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class Area:
    """A latitude/longitude bounding box with scale factors for a local planar projection."""

    south: float
    north: float
    west: float
    east: float
    km_per_lat: float
    km_per_lon: float

    @property
    def centre(self) -> tuple[float, float]:
        """The latitude and longitude of the bounding box centre."""
        return (self.south + self.north) / 2, (self.west + self.east) / 2

    def holds(self, prefix: str) -> Column:
        """Check whether ``<prefix>_lat`` and ``<prefix>_lon`` are within the bounds, inclusive."""
        lat, lon = coordinates(prefix)
        return lat.between(self.south, self.north) & lon.between(self.west, self.east)

    def holds_route(self) -> Column:
        """Check whether both the origin and the destination are within the bounds."""
        return self.holds("origin") & self.holds("dest")

    def to_map(self, lat: Column | float, lon: Column | float) -> tuple:
        """Project coordinates to kilometres north and east of the centre."""
        return (lat - self.centre[0]) * self.km_per_lat, (
            lon - self.centre[1]
        ) * self.km_per_lon

    def from_map(self, north_km: float, east_km: float) -> tuple[float, float]:
        """Convert projected offsets from the centre back to latitude and longitude."""
        lat, lon = self.centre
        return lat + north_km / self.km_per_lat, lon + east_km / self.km_per_lon

    def reach_in_degrees(self, distance_m: float) -> tuple[float, float]:
        """Return the maximum lat/lon deltas between points in the area ``distance_m`` apart."""
        max_lat_delta = math.degrees(distance_m / 1000 / EARTH_RADIUS_KM) * 1.001
        max_abs_lat_rad = math.radians(max(abs(self.south), abs(self.north)))
        return max_lat_delta, max_lat_delta / math.cos(max_abs_lat_rad)


# Bounding box of the service area, in degrees.
CITY = Area(
    south=-23.68,
    north=-23.46,
    west=-46.82,
    east=-46.36,
    km_per_lat=111.2,
    km_per_lon=101.9,
)


def coordinates(prefix: str) -> tuple[Column, Column]:
    """Return the ``<prefix>_lat`` and ``<prefix>_lon`` columns."""
    return col(f"{prefix}_lat"), col(f"{prefix}_lon")


def grid_cell(
    prefix: str, cells_per_degree: int, output_prefix: str = "cell"
) -> list[Column]:
    """Return a point's grid cell indices as ``<output_prefix>_lat`` and ``<output_prefix>_lon``."""
    return [
        floor(degrees * cells_per_degree)
        .try_cast("int")
        .alias(f"{output_prefix}_{axis}")
        for axis, degrees in zip(("lat", "lon"), coordinates(prefix))
    ]


def distance_km(start_prefix: str = "origin", end_prefix: str = "dest") -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    (lat1, lon1), (lat2, lon2) = coordinates(start_prefix), coordinates(end_prefix)
    lat_term = sin(radians(lat2 - lat1) / 2) ** 2
    lon_term = sin(radians(lon2 - lon1) / 2) ** 2
    cos_lat_product = cos(radians(lat1)) * cos(radians(lat2))
    return 2 * EARTH_RADIUS_KM * asin(sqrt(lat_term + cos_lat_product * lon_term))
