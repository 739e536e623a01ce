"""Positions and distances on a spherical Earth. A position is ``lat`` and ``lon`` in degrees."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct

EARTH_RADIUS_KM = 6371.0088
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


class Box(NamedTuple):
    """An inclusive bounding box. It is ignored unless all four bounds are set."""

    lat_min: float | None = None
    lon_min: float | None = None
    lat_max: float | None = None
    lon_max: float | None = None


def is_valid_position() -> Column:
    """Check if ``lat`` and ``lon`` are in range (inclusive). False for null and NaN."""
    return expr(
        "lat IS NOT NULL AND lat BETWEEN -90 AND 90"
        " AND lon IS NOT NULL AND lon BETWEEN -180 AND 180"
    )


def is_usable_position() -> Column:
    """Check if the position is valid and not (0, 0), which receivers report without a GPS fix."""
    return is_valid_position() & expr("lat != 0 OR lon != 0")


def position() -> Column:
    """Combine ``lat`` and ``lon`` into a struct."""
    return struct("lat", "lon")


def distance_km(start: str, end: str) -> Column:
    """Compute the great-circle (haversine) distance between two :func:`position` columns."""
    haversine = f"""
        pow(sin(radians({end}.lat - {start}.lat) / 2), 2)
        + pow(sin(radians({end}.lon - {start}.lon) / 2), 2)
          * cos(radians({start}.lat)) * cos(radians({end}.lat))
    """
    # For antipodal points, floating-point error can push the asin argument above 1.
    return 2 * EARTH_RADIUS_KM * expr(f"nanvl(asin(sqrt({haversine})), pi() / 2)")


def unit_vector() -> list[Column]:
    """Convert the position to unit-sphere x, y, z, avoiding wraparound and polar singularities."""
    return [
        expr("cos(radians(lat)) * cos(radians(lon))"),
        expr("cos(radians(lat)) * sin(radians(lon))"),
        expr("sin(radians(lat))"),
    ]
