"""H3 spatial indexing, for joining with external datasets.

Cell ids, centres and neighbours are computed with column expressions and small static lookup
tables, so they require no cluster extension, Python worker or shuffle.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    atan2,
    coalesce,
    conv,
    cos,
    degrees,
    explode,
    expr,
    get,
    hypot,
    length,
    lit,
    rtrim,
    sequence,
    shiftright,
    sin,
    sqrt,
    struct,
    substring,
    when,
    zeroifnull,
)

from skyhex.functions import icosahedron
from skyhex.functions.geo import is_valid_position, unit_vector
from skyhex.functions.grid import with_nearest_hexagon
from skyhex.functions.values import nested_literal, with_pushdown_barrier

FINEST_RESOLUTION = 15

# Bit offsets of the H3 index fields. The lower bits hold 15 octal digits, where 7 means unused.
_CELL_MODE_BIT = 59
_RESOLUTION_BIT = 52
_BASE_CELL_BIT = 45

# Offset from the base cell: the sum of the step vectors encoded by the digits.
_OFFSET = """
    aggregate(
        transform(regexp_extract_all(_digits, '.', 0), (d, level) -> _steps[7 * level + int(d)]),
        array(0D, 0D), (total, step) -> array(total[0] + step[0], total[1] + step[1]))
"""
# Map the offset onto each candidate face and pick the point furthest inside its face.
_INNERMOST = """
    array_min(transform(
        transform(_placements, p -> named_struct(
            'face', p.face,
            'x', p.x + p.cos * _offset[0] - p.sin * _offset[1],
            'y', p.y + p.sin * _offset[0] + p.cos * _offset[1])),
        p -> named_struct('outwards', greatest({outwards}), 'face', p.face, 'x', p.x, 'y', p.y)))
"""


def with_h3_cell(points: DataFrame, cell_col: str, resolution: int = 6) -> DataFrame:
    """Add the hexadecimal H3 cell id for each row's position, or null for invalid positions."""
    if not 0 <= resolution <= FINEST_RESOLUTION:
        raise ValueError(f"The resolution must be from 0 to {FINEST_RESOLUTION}.")

    df = _with_lattice_position(points, resolution)
    if resolution % 2:
        # Resolutions are traversed in pairs, so multiply by (3 + OMEGA) to get the centre child.
        df = df.withColumns({"_i": expr("3 * _i - _j"), "_j": expr("_i + 2 * _j")})
    child_cols = {level: f"_place_{level}" for level in range(2, resolution + 2, 2)}
    for child_col in reversed(child_cols.values()):
        df = _to_grandparent(df, child_col)

    base_cells = nested_literal(
        icosahedron.base_cells(), "array<struct<number: bigint, factors: array<int>>>"
    )
    leading_digit = coalesce(*(f"{col}.leading" for col in child_cols.values()), lit(0))
    df = df.withColumn("_base", base_cells[expr("25 * _face + 5 * (_i + 2) + _j + 2")])
    df = df.withColumn("_factor", F.col("_base.factors")[leading_digit].cast("bigint"))

    fields = [
        str(_fixed_bits(resolution)),
        f"shiftleft(_base.number, {_BASE_CELL_BIT})",
    ]
    for level in range(1, resolution + 1):
        digit = (
            f"{child_cols[level + 1]}.coarse"
            if level % 2
            else f"{child_cols[level]}.fine"
        )
        fields.append(
            f"shiftleft({digit} * _factor % 7, {3 * (FINEST_RESOLUTION - level)})"
        )
    index = expr(f"translate(hex({' | '.join(fields)}), 'ABCDEF', 'abcdef')")
    return df.select(*points.columns, with_pushdown_barrier(index).alias(cell_col))


def with_h3_center(df: DataFrame, cell_col: str) -> DataFrame:
    """Add the ``lat`` and ``lon`` of each cell's centre, or nulls for invalid cell ids."""
    centre = _to_lat_lon(_unproject_from_face("_point.x", "_point.y"))
    return _with_point_on_face(df, cell_col).select(
        *df.drop("lat", "lon").columns, *centre
    )


def with_h3_neighbours(
    df: DataFrame, cell_col: str, neighbour_col: str, resolution: int = 6
) -> DataFrame:
    """Explode each row into one row per adjacent cell, with that cell's id in ``neighbour_col``.

    Hexagons produce six rows and pentagons five. Rows whose id is not a valid cell at the given
    ``resolution`` are dropped.

    The first neighbour is a single step towards the centre of the cell's face. Rotating it about
    the cell's centre in increments of 60 degrees (72 for pentagons) gives a point well inside each
    other neighbour. The rotation is on the sphere, so face edges, the antimeridian and the poles
    need no special handling.
    """
    ids = df.select(struct("*").alias("_row"), F.col(cell_col).alias("_id"))
    on_face = _with_point_on_face(
        ids.filter(F.col("_id").startswith(f"8{resolution:x}")), "_id"
    )
    steps = (f"({s.real}D, {s.imag}D)" for s in icosahedron.digit_steps(resolution)[1:])
    inward_step_sql = f"""array_min(transform(array({", ".join(steps)}), step -> named_struct(
        'outwards', step.col1 * _point.x + step.col2 * _point.y,
        'x', _point.x + step.col1, 'y', _point.y + step.col2)))"""
    first_neighbours = on_face.filter(F.col("_point").isNotNull()).select(
        "*", with_pushdown_barrier(expr(inward_step_sql)).alias("_next")
    )

    n_sides = when(F.col("_id").isin(pentagons(resolution)), 5).otherwise(6)
    centre = _unproject_from_face("_point.x", "_point.y")
    neighbour = _unproject_from_face("_next.x", "_next.y")
    norm = sqrt(sum(coord * coord for coord in centre))
    rotations = first_neighbours.select(
        "_row",
        array(*(coord / norm for coord in centre)).alias("_axis"),
        array(*neighbour).alias("_first"),
        (2 * math.pi / n_sides).alias("_side"),
        explode(sequence(lit(1), n_sides)).alias("_turns"),
    )
    rotated = _rotate_vector(
        F.col("_first"), F.col("_axis"), F.col("_turns") * F.col("_side")
    )
    vectors = rotations.select(
        "_row", *(coord.alias(axis) for coord, axis in zip(rotated, "xyz"))
    )
    points = vectors.select("_row", *_to_lat_lon([F.col(axis) for axis in "xyz"]))
    return with_h3_cell(points, neighbour_col, resolution).select(
        "_row.*", neighbour_col
    )


def pentagons(resolution: int = 6) -> list[str]:
    """Return the ids of the twelve pentagonal cells at ``resolution``."""
    base_cells = icosahedron.pentagon_numbers()
    return [
        f"{_fixed_bits(resolution) | base << _BASE_CELL_BIT:x}" for base in base_cells
    ]


def _fixed_bits(resolution: int) -> int:
    """Return the bits shared by all cell ids at ``resolution``."""
    unused_digits = 8 ** (FINEST_RESOLUTION - resolution) - 1
    return (1 << _CELL_MODE_BIT) + (resolution << _RESOLUTION_BIT) + unused_digits


def _rotate_vector(vector: Column, axis: Column, angle: Column) -> list[Column]:
    """Rotate a vector about a unit axis using Rodrigues' formula."""
    axial = sum(axis[n] * vector[n] for n in range(3)) * (1 - cos(angle))
    cross = [
        axis[j] * vector[k] - axis[k] * vector[j] for j, k in ((1, 2), (2, 0), (0, 1))
    ]
    return [
        vector[n] * cos(angle) + cross[n] * sin(angle) + axis[n] * axial
        for n in range(3)
    ]


def _unproject_from_face(x: str, y: str) -> list[Column]:
    """Convert face coordinates to a 3D direction using the inverse projection matrix ``_back``."""
    return [
        expr(f"_back[{n}][0] + _back[{n}][1] * {x} + _back[{n}][2] * {y}")
        for n in range(3)
    ]


def _to_lat_lon(direction: list[Column]) -> list[Column]:
    x, y, z = direction
    lat = degrees(atan2(z, hypot(x, y)))
    lon = degrees(atan2(y, x))
    return [lat.alias("lat"), lon.alias("lon")]


def _with_point_on_face(df: DataFrame, cell_col: str) -> DataFrame:
    """Add each cell's centre on a face (``_point``) and the face's inverse projection (``_back``).

    The digits encode the centre's offset from its base cell. A base cell can span up to five faces,
    so the face containing the centre is selected.
    """
    index = when(
        F.col(cell_col).rlike(r"\A8[0-9a-f]{14}\z"),
        conv(cell_col, 16, 10).cast("bigint"),
    )
    resolution = shiftright("_index", _RESOLUTION_BIT) % 16
    octal = substring(
        conv(F.col("_index").cast("string"), 10, 8), -FINEST_RESOLUTION, 99
    )
    digits = rtrim(octal, lit("7"))
    valid_digits = when((length(digits) == resolution) & ~digits.contains("7"), digits)
    parsed = df.withColumn("_index", index).withColumn(
        "_digits", with_pushdown_barrier(valid_digits)
    )

    levels = range(1, FINEST_RESOLUTION + 1)
    steps = [
        [step.real, step.imag]
        for level in levels
        for step in icosahedron.digit_steps(level)
    ]
    placements = nested_literal(
        icosahedron.placements(),
        "array<array<struct<face: int, x: double, y: double, cos: double, sin: double>>>",
    )
    inverses = np.linalg.inv(icosahedron.face_frames()).tolist()
    unprojections = nested_literal(inverses, "array<array<array<double>>>")
    base = f"shiftright(_index, {_BASE_CELL_BIT}) % 128"
    leading = "int(substring(concat(trim(LEADING '0' FROM _digits), '0'), 1, 1))"
    edge_exprs = ", ".join(
        f"{n.real}D * p.x + {n.imag}D * p.y" for n in icosahedron.EDGE_NORMALS
    )
    return (
        parsed.withColumn("_steps", nested_literal(steps, "array<array<double>>"))
        .withColumn("_offset", with_pushdown_barrier(expr(_OFFSET)))
        .withColumn(
            "_placements", get(placements, expr(f"int(7 * ({base}) + {leading})"))
        )
        .withColumn(
            "_point",
            with_pushdown_barrier(expr(_INNERMOST.format(outwards=edge_exprs))),
        )
        .withColumn("_back", unprojections[F.col("_point.face")])
    )


def _with_lattice_position(points: DataFrame, resolution: int) -> DataFrame:
    """Add each point's nearest ``_face`` and its cell's lattice coordinates ``_i`` and ``_j``."""
    frames = icosahedron.face_frames()
    axes = (frames[:, 1] + 1j * frames[:, 2]) * icosahedron.resolution_factor(
        resolution
    )
    depths = (f"_x * {x}D + _y * {y}D + _z * {z}D" for x, y, z in frames[:, 0])
    nearest_face = when(
        is_valid_position(), expr("array_position(_depths, _depth) - 1")
    )
    on_face = (
        points.withColumns(
            dict(zip(("_x", "_y", "_z"), map(zeroifnull, unit_vector())))
        )
        .withColumn("_depths", expr(f"array({', '.join(depths)})"))
        .withColumn("_depth", array_max("_depths"))
        .withColumn("_face", with_pushdown_barrier(nearest_face))
    )

    def project_onto(axis_by_face: np.ndarray) -> Column:
        x, y, z = (
            nested_literal(c, "array<double>")[F.col("_face")]
            for c in axis_by_face.T.tolist()
        )
        return (F.col("_x") * x + F.col("_y") * y + F.col("_z") * z) / F.col("_depth")

    u = project_onto(axes.real)
    v = project_onto(axes.imag / math.sqrt(3))
    position = {"_i": expr("(_a + _b) div 2"), "_j": F.col("_b")}
    return with_nearest_hexagon(on_face, u, v).withColumns(position)


def _to_grandparent(df: DataFrame, child_col: str) -> DataFrame:
    """Move ``_i`` and ``_j`` up two resolutions, storing the child position in ``child_col``."""
    grandchildren = nested_literal(
        icosahedron.grandchildren(),
        "array<struct<coarse: int, fine: int, leading: int, i: int, j: int>>",
    )
    return df.withColumn(
        child_col, grandchildren[expr("7 * pmod(_i, 7) + pmod(_j, 7)")]
    ).withColumns(
        {f"_{axis}": expr(f"(_{axis} - {child_col}.{axis}) div 7") for axis in "ij"}
    )
