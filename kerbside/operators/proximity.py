"""Distance-based spatial joins on a tile grid."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    hypot,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from kerbside.functions.geo import CITY, Area, coordinates, distance_km
from kerbside.operators.joins import lookup_join
from kerbside.sources.scratch import materialize_with_metrics

# A tile with more probes than this is salted, with about this many probes per salt value.
PROBES_PER_SALT = 2_000

# Broadcasting this many skewed buckets takes at most a few tens of megabytes.
_MAX_BROADCAST_BUCKETS = 200_000

# Exceeds the number of tiles around the globe at any practical size, so tile IDs are unique.
_TILES_PER_ROW = 2**28


@dataclass(frozen=True)
class Tiling:
    """A grid over an area, with ``fineness`` tiles across a search circle of radius ``metres``.

    Finer tiles approximate the circle more closely, but it intersects more of them.
    """

    metres: float
    fineness: int = 1
    area: Area = CITY

    @property
    def half_diagonal(self) -> float:
        """An upper bound on the distance in metres from any point to the centre of its tile."""
        height, width = self._degrees()
        return math.hypot(height, width) / height * self.metres / self.fineness * 1.01

    def tile_of(self, point: str) -> Column:
        """Return the ID of the tile containing a point."""
        row, column = (
            floor(coord / size)
            for coord, size in zip(coordinates(point), self._degrees())
        )
        return row * _TILES_PER_ROW + column

    def spread(self, sites: DataFrame, point: str) -> DataFrame:
        """Replicate each row for every ``tile`` its search circle intersects, adding the tile centre."""
        radius = self.fineness / 2
        distances = []
        centres = []
        for axis, coord, size in zip(
            ("_row", "_column"), coordinates(point), self._degrees()
        ):
            tile_range = sequence(
                floor(coord / size - radius), floor(coord / size + radius)
            )
            sites = sites.withColumn(axis, explode(tile_range))
            distances.append(
                greatest(F.abs(col(axis) + 0.5 - coord / size) - 0.5, lit(0))
            )
            centres.append((col(axis) + 0.5) * size)
        tile_id = col("_row") * _TILES_PER_ROW + col("_column")
        tile_cols = {
            "tile": tile_id,
            "centre_lat": centres[0],
            "centre_lon": centres[1],
        }
        return (
            sites.filter(hypot(*distances) <= radius)
            .withColumns(tile_cols)
            .drop("_row", "_column")
        )

    def _degrees(self) -> list[float]:
        return [
            2 * radius / self.fineness
            for radius in self.area.reach_in_degrees(self.metres)
        ]


def join_nearby(
    probes: DataFrame,
    probe_point: str,
    sites: DataFrame,
    site_point: str,
    keys: Sequence[str],
    radius_metres: float,
    condition: Column,
    how: str = "inner",
    area: Area = CITY,
    probes_per_lane: int = PROBES_PER_SALT,
) -> DataFrame:
    """Join rows within ``radius_metres`` on ``keys`` and ``condition``, adding the distance as ``metres``.

    Both points must lie in ``area``. The matches come from an equi-join on a ``Tiling``.
    The probes are scanned twice, first to detect skewed tiles.

    The result is partitioned by ``tile``, ``lane`` (the salt) and ``keys``, so aggregations whose
    grouping includes those columns need no further shuffle.
    """
    tiling = Tiling(radius_metres, area=area)
    probes = probes.withColumn("tile", tiling.tile_of(probe_point))
    sites = tiling.spread(sites, site_point).drop("centre_lat", "centre_lon")
    probes, sites = salt_skewed_buckets(probes, sites, ["tile", *keys], probes_per_lane)

    key_aliases = {name: f"_site_{name}" for name in ("tile", "lane", *keys)}
    key_conditions = [col(left) == col(right) for left, right in key_aliases.items()]
    distance_metres = distance_km(probe_point, site_point) * 1000
    join_conditions = [*key_conditions, condition, distance_metres <= radius_metres]
    joined = probes.join(sites.withColumnsRenamed(key_aliases), join_conditions, how)
    return joined.withColumn("metres", distance_metres).drop(*key_aliases.values())


def salt_skewed_buckets(
    probes: DataFrame,
    sites: DataFrame,
    bucket_cols: list[str],
    probes_per_lane: int = PROBES_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Salt skewed buckets: assign each probe one salt (``lane``) and replicate sites across all salts."""
    num_salts = ceil(count("*") / probes_per_lane).alias("_lanes")
    skewed, metrics = materialize_with_metrics(
        probes.groupBy(*bucket_cols).agg(num_salts).filter("_lanes > 1"),
        buckets=count("*"),
    )
    if not metrics["buckets"]:
        return probes.withColumn("lane", lit(0)), sites.withColumn("lane", lit(0))
    if metrics["buckets"] <= _MAX_BROADCAST_BUCKETS:
        skewed = broadcast(skewed)

    salt_factor = coalesce("_lanes", lit(1))
    probe_salt = pmod(xxhash64(*probes.columns), salt_factor)
    all_salts = explode(sequence(lit(0), salt_factor - 1))
    return (
        lookup_join(probes, skewed, bucket_cols, "left")
        .withColumn("lane", probe_salt)
        .drop("_lanes"),
        lookup_join(sites, skewed, bucket_cols, "left")
        .withColumn("lane", all_salts)
        .drop("_lanes"),
    )
