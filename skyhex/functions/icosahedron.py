"""Icosahedron geometry and the 122 base cells of the H3 hexagonal index.

Each face is mapped to its own plane by gnomonic projection. Points in the plane are complex
numbers, scaled so that base cells are centred on ``i + j * OMEGA`` for integer ``i`` and ``j``.
"""

import cmath
import math
from functools import cache
from itertools import product

import numpy as np

OMEGA = cmath.rect(1, math.radians(120))
N_BASE_CELLS = 122
# Unit normals from a face's centre to its edges, which are at distance 1.
EDGE_NORMALS = (-1, -OMEGA, -(OMEGA**2))

# The H3 orientation of the icosahedron. For faces 0 to 19, in radians: the latitude and
# longitude of the centre, and the azimuth of the i axis.
_FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)
# The distance between base cells on a plane tangent to the unit sphere.
_BASE_CELL_SPACING = (3 - math.sqrt(5)) / 2

# (i, j) coordinates on a face. Pentagons are centred on its corners.
_I_CORNER = (2, 0)
_J_CORNER = (0, 2)
_K_CORNER = (-2, -2)
_INTERIOR = ((0, 0), (1, 0), (0, 1), (-1, -1))
# A base cell on an edge or corner takes its orientation from its home face. These are the home
# positions on each face, for the four bands of five faces from north to south.
_HOME_POSITIONS_BY_BAND = (
    ((1, 1), (-1, 0)),
    ((0, -1), _I_CORNER),
    ((1, 1), _I_CORNER),
    ((-1, 0), (0, -1)),
)
_POLAR_HOMES = (0, 19)

# The (i, j) offset from a cell's centre child to each child, indexed by digit.
_DIRECTIONS = ((0, 0), (-1, -1), (0, 1), (-1, 0), (1, 0), (0, -1), (1, 1))
# Rotating a direction 60 degrees counter-clockwise multiplies its digit by 5, modulo 7.
_ROTATION_FACTOR = 5
# The direction that pentagons lack.
_MISSING_DIGIT = 1


@cache
def face_frames() -> np.ndarray:
    """Return the basis vectors ``centre``, ``x`` and ``y`` of each face.

    A point ``p`` on the unit sphere projects to ``(p @ x + p @ y * 1j) / (p @ centre)`` in the
    face's plane.
    """
    lat, lon, azimuth = np.array(_FACES).T
    centre = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )
    east = np.stack([-np.sin(lon), np.cos(lon), np.zeros_like(lon)], axis=1)
    x = (
        np.cos(azimuth)[:, None] * np.cross(centre, east)
        + np.sin(azimuth)[:, None] * east
    )
    return np.stack(
        [centre, x / _BASE_CELL_SPACING, np.cross(centre, x) / _BASE_CELL_SPACING], 1
    )


def resolution_factor(resolution: int) -> complex:
    """Return the factor that maps a face's cell centres at ``resolution`` to integer coordinates.

    Each resolution has seven times the cells of the previous one, rotated alternately left and
    right.
    """
    return 7 ** (resolution // 2) * (2 - OMEGA) ** (resolution % 2)


def grandchildren() -> list[dict]:
    """Return a cell's 49 grandchildren, sorted by offset ``(i, j)`` from its centre, modulo 7.

    Each has a ``coarse`` and a ``fine`` digit; ``leading`` is the first non-zero one.
    """
    cells = []
    for (coarse, (i, j)), (fine, (fine_i, fine_j)) in product(
        enumerate(_DIRECTIONS), repeat=2
    ):
        digits = {"coarse": coarse, "fine": fine, "leading": coarse or fine or None}
        cells.append(digits | {"i": 3 * i - j + fine_i, "j": i + 2 * j + fine_j})
    return sorted(cells, key=lambda cell: (cell["i"] % 7, cell["j"] % 7))


@cache
def base_cells() -> list[dict]:
    """Build the base cell lookup table, ordered by face, ``i`` and ``j`` (both from -2 to 2).

    Each entry has a ``number`` and seven ``factors``. Multiplying a cell's digits by the factor for
    its leading digit, modulo 7, rotates them from the face's orientation to the base cell's.
    """
    homes = [
        (face, ij)
        for face in range(20)
        for ij in _INTERIOR + _HOME_POSITIONS_BY_BAND[face // 5]
    ]
    homes += [(face, _I_CORNER) for face in _POLAR_HOMES]
    # Base cells are numbered from north to south.
    homes.sort(key=lambda home: -_project_to_sphere(*home)[2])
    centres = np.array([_project_to_sphere(*home) for home in homes])

    cells = []
    for face, ij in product(range(20), product(range(-2, 3), repeat=2)):
        number = int(np.argmax(centres @ _project_to_sphere(face, ij)))
        if ij in (_I_CORNER, _J_CORNER, _K_CORNER):
            factors = [_pentagon_factor(face, ij, digit) for digit in range(7)]
        else:
            factors = [_hexagon_factor(face, ij, homes[number][0])] * 7
        cells.append({"number": number, "factors": factors})
    return cells


def pentagon_numbers() -> list[int]:
    """Return the numbers of the twelve base cells at the icosahedron's vertices."""
    coords = product(range(20), product(range(-2, 3), repeat=2))
    corners = _I_CORNER, _J_CORNER, _K_CORNER
    return sorted(
        {cell["number"] for (_, ij), cell in zip(coords, base_cells()) if ij in corners}
    )


def digit_steps(resolution: int) -> list[complex]:
    """Return the face-plane offset from a parent's centre to each child's, indexed by digit."""
    return [(i + j * OMEGA) / resolution_factor(resolution) for i, j in _DIRECTIONS]


@cache
def placements() -> list[list[dict]]:
    """Invert :func:`base_cells`, listing candidate placements per base cell and leading digit.

    A placement is a ``face``, the base cell's ``x`` and ``y`` on it, and the ``cos`` and ``sin`` of
    the rotation from the base cell's orientation back to the face's.
    """
    rotations = {
        pow(_ROTATION_FACTOR, n, 7): cmath.rect(1, -n * math.pi / 3) for n in range(6)
    }
    candidates: list[list[dict]] = [[] for _ in range(7 * N_BASE_CELLS)]
    for (face, i, j), cell in zip(
        product(range(20), range(-2, 3), range(-2, 3)), base_cells()
    ):
        centre = i + j * OMEGA
        # A base cell cannot overlap a face if it is more than half a step beyond an edge.
        if max((centre / normal).real for normal in EDGE_NORMALS) < 1.6:
            for digit, factor in enumerate(cell["factors"]):
                rotation = {
                    "cos": rotations[factor].real,
                    "sin": rotations[factor].imag,
                }
                position = {"face": face, "x": centre.real, "y": centre.imag}
                candidates[7 * cell["number"] + digit * factor % 7].append(
                    position | rotation
                )
    return candidates


def _project_to_sphere(face: int, ij: tuple[float, float]) -> np.ndarray:
    point = ij[0] + ij[1] * OMEGA
    vector = np.linalg.solve(face_frames()[face], [1, point.real, point.imag])
    return vector / np.linalg.norm(vector)


def _project_to_plane(face: int, vector: np.ndarray) -> complex:
    depth, x, y = face_frames()[face] @ vector
    return complex(x, y) / depth


def _hexagon_factor(face: int, ij: tuple[int, int], home_face: int) -> int:
    origin, shifted = (
        _project_to_plane(home_face, _project_to_sphere(face, (ij[0] + step, ij[1])))
        for step in (0, 0.01)
    )
    return pow(
        _ROTATION_FACTOR, round(math.degrees(cmath.phase(shifted - origin)) / 60), 7
    )


def _pentagon_factor(face: int, corner: tuple[int, int], digit: int) -> int:
    if 5 <= face < 15:
        n_rotations = 0 if corner == _I_CORNER else 3
    else:
        n_rotations = {_I_CORNER: min(face, 19 - face), _J_CORNER: 1, _K_CORNER: 0}[
            corner
        ]

    factor = 1
    if digit == _MISSING_DIGIT:
        factor = pow(_ROTATION_FACTOR, -1 if corner == _J_CORNER else 1, 7)
    for _ in range(n_rotations):
        factor *= _ROTATION_FACTOR
        if digit * factor % 7 == _MISSING_DIGIT:
            factor *= _ROTATION_FACTOR
    return factor % 7
