"""Hexagonal grid with cells of 36 square km on a cylindrical equal-area projection.

Cell IDs have the form ``hx6:<a>:<b>``. Hexagon centres form two offset rectangular lattices (Carr
et al., "Scatterplot Matrix Techniques for Large N", 1987); ``a`` and ``b`` count half lattice steps
east and north, so both are even on one lattice and odd on the other. The grid does not wrap at the
antimeridian.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asin,
    col,
    degrees,
    expr,
    radians,
    regexp_extract,
    sin,
    struct,
    when,
)

from skyhex.functions.geo import EARTH_RADIUS_KM, is_valid_position
from skyhex.functions.values import clamp, with_pushdown_barrier

EDGE_KM = 3.7245
# The hexagons are regular at this latitude, the middle of the contiguous United States.
TRUE_SCALE = math.cos(math.radians(37))
LATTICE_WIDTH_KM = math.sqrt(3) * EDGE_KM
LATTICE_HEIGHT_KM = 3 * EDGE_KM

# The (a, b) offsets from a cell to its six neighbours.
NEIGHBOUR_STEPS = ((-2, 0), (2, 0), (-1, -1), (-1, 1), (1, -1), (1, 1))

_MAX_AXIS_VALUE = 99_999
_AXIS_VALUE_PATTERN = "(0|-?[1-9][0-9]{0,4})"
_CELL_ID_PATTERN = rf"\Ahx6:{_AXIS_VALUE_PATTERN}:{_AXIS_VALUE_PATTERN}\z"


def with_axes(rows: DataFrame) -> DataFrame:
    """Parse ``cell`` into coordinates ``a`` and ``b``; both are null if the ID is malformed."""
    a, b = (
        regexp_extract("cell", _CELL_ID_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    parsed = rows.withColumn(
        "_axes", with_pushdown_barrier(struct(a.alias("a"), b.alias("b")))
    )
    return parsed.select(*rows.columns, "_axes.*")


def with_nearest_hexagon(rows: DataFrame, u: Column, v: Column) -> DataFrame:
    """Add ``_a`` and ``_b`` for the centre nearest to ``(u, v)``, given in lattice steps."""
    # A point is nearer to the odd lattice if it lies beyond the slanted edges of the even hexagon.
    is_odd = expr(
        "int(abs(_u - floor(_u + 0.5D)) + 3 * abs(_v - floor(_v + 0.5D)) > 1)"
    )
    axes = {
        axis: expr(f"2 * floor({coord} + 0.5D * (1 - _odd)) + _odd")
        for axis, coord in (("_a", "_u"), ("_b", "_v"))
    }
    binned = (
        rows.withColumns({"_u": u, "_v": v})
        .withColumn("_odd", is_odd)
        .withColumns(axes)
    )
    return binned.drop("_u", "_v", "_odd")


def with_cell(rows: DataFrame, name: str = "cell") -> DataFrame:
    """Add the ID of the cell containing each row's position, or null if the position is invalid."""
    u = EARTH_RADIUS_KM * radians("lon") * TRUE_SCALE / LATTICE_WIDTH_KM
    v = EARTH_RADIUS_KM * sin(radians("lat")) / TRUE_SCALE / LATTICE_HEIGHT_KM
    binned = with_nearest_hexagon(rows, when(is_valid_position(), u), v)
    return binned.withColumn(
        name, with_pushdown_barrier(expr(_cell_id("_a", "_b")))
    ).drop("_a", "_b")


def with_center(rows: DataFrame) -> DataFrame:
    """Add the centre ``lat`` and ``lon`` of each ``cell``; both are null if the ID is malformed."""
    centre = {"lat": _latitude(col("b")), "lon": _longitude(col("a"))}
    return with_axes(rows).withColumns(centre).drop("a", "b")


def with_bounds(rows: DataFrame) -> DataFrame:
    """Add a padded bounding box (``lat_min`` to ``lon_max``) around each row's ``cell``."""
    a, b = col("a"), col("b")
    bounds = {"lat_min": _latitude(b - 1), "lat_max": _latitude(b + 1)}
    bounds |= {"lon_min": _longitude(a - 1.5), "lon_max": _longitude(a + 1.5)}
    return with_axes(rows).withColumns(bounds).drop("a", "b")


def with_adjacent_cells(rows: DataFrame, name: str, *, include_own: bool) -> DataFrame:
    """Explode each row into one row per neighbour of its ``cell``, stored in the column ``name``.

    A malformed ID has no neighbours and is never returned as one. With ``include_own``, the cell
    itself is also included.
    """
    cell_exprs = ["cell"] if include_own else []
    for east, north in NEIGHBOUR_STEPS:
        a, b = f"a + {east}", f"b + {north}"
        in_range = f"greatest(abs({a}), abs({b})) <= {_MAX_AXIS_VALUE}"
        cell_exprs.append(f"if({in_range}, {_cell_id(a, b)}, NULL)")
    return (
        with_axes(rows)
        .withColumn(name, expr(f"explode(array({', '.join(cell_exprs)}))"))
        .filter(col(name).isNotNull())
        .drop("a", "b")
    )


def _latitude(b: Column) -> Column:
    sin_lat = b / 2 * LATTICE_HEIGHT_KM * TRUE_SCALE / EARTH_RADIUS_KM
    return degrees(asin(clamp(sin_lat, -1.0, 1.0)))


def _longitude(a: Column) -> Column:
    return degrees(a / 2 * LATTICE_WIDTH_KM / (EARTH_RADIUS_KM * TRUE_SCALE))


def _cell_id(a: str, b: str) -> str:
    return f"concat('hx6:', string({a}), ':', string({b}))"
