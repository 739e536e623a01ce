"""Spatial joins, implemented as an equi-join on a coarse bucket followed by an exact filter."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, isnan, lit, sequence

from skyhex.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    is_valid_position,
    position,
    unit_vector,
)
from skyhex.functions.values import clamp, nested_literal
from skyhex.operators.keyed import first_per_key

_SQUARE_DEGREES = 2


def assign_tiles(points: DataFrame, tiles: DataFrame, how: str = "inner") -> DataFrame:
    """Join each point to every tile whose bounding box contains it, adding ``tile_id``.

    Bounds are inclusive. With ``how="left"``, unmatched points are kept with a null ``tile_id``.
    """

    def to_bucket(col_name: str) -> Column:
        return floor(clamp(col_name, -180.0, 180.0) / _SQUARE_DEGREES)

    tile_buckets, join_condition = tiles, lit(True)
    for axis in ("lat", "lon"):
        min_col = f"{axis}_min"
        max_col = f"{axis}_max"
        bucket_col = f"_{axis}_square"
        buckets = explode(sequence(to_bucket(min_col), to_bucket(max_col)))
        tile_buckets = tile_buckets.filter(~isnan(max_col)).withColumn(
            bucket_col, buckets
        )
        join_condition &= to_bucket(axis) == col(bucket_col)
        join_condition &= col(axis).between(col(min_col), col(max_col))
    return points.join(tile_buckets, join_condition, how).select(
        *points.columns, "tile_id"
    )


def within_distance(
    points: DataFrame, places: DataFrame, radius_km: float, *, on: Sequence[str] = ()
) -> DataFrame:
    """Join each point to every valid place within the radius, with ``on`` as extra join keys.

    The place's coordinates are dropped from the result. Positions are bucketed into cubes twice
    as wide as the radius, so each point probes at most eight buckets.
    """
    cube_size = 2 * _chord_length(radius_km)
    coords = dict(zip(("_x", "_y", "_z"), (axis / cube_size for axis in unit_vector())))
    bucket_cols = {name: floor(scaled) for name, scaled in coords.items()}
    place_cubes = places.filter(is_valid_position()).withColumns(
        {**bucket_cols, "_place": position()}
    )
    point_cubes = points.filter(is_valid_position()).withColumn("_point", position())
    for name, scaled in coords.items():
        bucket_range = sequence(floor(scaled - 0.5), floor(scaled + 0.5))
        point_cubes = point_cubes.withColumn(name, explode(bucket_range))
    pairs = point_cubes.join(place_cubes.drop("lat", "lon"), [*on, *coords]).drop(
        *coords
    )
    return pairs.filter(distance_km("_point", "_place") <= radius_km).drop(
        "_point", "_place"
    )


def nearest_place(
    points: DataFrame,
    places: DataFrame,
    *,
    point_id: str,
    place_id: str,
    radius_km: float,
) -> DataFrame:
    """Return each point's nearest valid place within the radius, with its ``distance_km``.

    Unmatched points are dropped, and ties are broken by the lowest ``place_id``. Positions are
    bucketed into cubes as wide as the radius, which works across the poles and the antimeridian,
    and each point is compared only with places in its own and adjacent cubes. Places are
    deduplicated by position and never replicated, so for evenly distributed points, such as cell
    centres, the cost is linear in the number of places regardless of their skew.
    """
    cube_size = _chord_length(radius_km)
    axes = ("x", "y", "z")

    def project_coords(df: DataFrame, id_col: str, side: str) -> DataFrame:
        scaled = [
            (value / cube_size).alias(f"{side}_{a}")
            for a, value in zip(axes, unit_vector())
        ]
        return df.select(id_col, position().alias(side), *scaled)

    distinct_places = first_per_key(
        places.filter(is_valid_position()), ["lat", "lon"], place_id
    )
    place_cubes = project_coords(distinct_places, place_id, "place").withColumns(
        {axis: floor(f"place_{axis}") for axis in axes}
    )
    offsets = nested_literal(
        list(product((-1, 0, 1), repeat=len(axes))), "array<array<int>>"
    )
    point_cubes = (
        project_coords(points, point_id, "point")
        .withColumn("step", explode(offsets))
        .withColumns(
            {a: floor(f"point_{a}") + col("step")[i] for i, a in enumerate(axes)}
        )
    )

    deltas = [col(f"point_{axis}") - col(f"place_{axis}") for axis in axes]
    candidates = (
        point_cubes.join(place_cubes, list(axes))
        .filter(sum(delta * delta for delta in deltas) <= 1)
        .select(point_id, place_id, distance_km("point", "place").alias("distance_km"))
    )
    nearest = first_per_key(candidates, point_id, "distance_km", place_id)
    return nearest.filter(col("distance_km") <= radius_km)


def _chord_length(arc_km: float) -> float:
    """Convert a great-circle distance to a unit-sphere chord, padded for floating-point error."""
    return 2 * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2) + 1e-9
