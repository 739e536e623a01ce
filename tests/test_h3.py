"""Tests for H3 indexing against published examples and structural invariants."""

from collections import defaultdict
from itertools import combinations, cycle, product

import numpy as np
import pytest
from pyspark.sql.functions import avg

from skyhex.curation.requests import with_request_point
from skyhex.functions import icosahedron
from skyhex.functions.geo import unit_vector
from skyhex.operators.h3 import (
    pentagons,
    with_h3_cell,
    with_h3_center,
    with_h3_neighbours,
)
from skyhex.plans.cities import standard_hexagon_centers, standard_hexagon_ids
from skyhex.session import create_small_df
from tests.compare import to_records, select, values


def get_h3_ids(spark, positions, resolution) -> list:
    points_df = create_small_df(spark, positions, "lat double, lon double")
    return [row.id for row in with_h3_cell(points_df, "id", resolution).collect()]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("lat", "lon", "resolution", "expected"),
    [
        (0.0, 0.0, 0, "8075fffffffffff"),
        (90.0, 0.0, 1, "81033ffffffffff"),
        (20.0, 123.0, 2, "824b9ffffffffff"),
        (41.1455, -74.1546, 6, "862a10527ffffff"),
        (44.8992, -98.5396, 6, "862631777ffffff"),
        (37.3615593, -122.0553238, 7, "87283472bffffff"),
        (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
        (0.0, 0.0, 15, "8f754e64992d6d8"),
    ],
)
def test_known_ids(spark, lat, lon, resolution, expected):
    assert get_h3_ids(spark, [(lat, lon)], resolution) == [expected]


def test_pentagon_base_cell_numbers_match_h3():
    corners = {(2, 0), (0, 2), (-2, -2)}
    positions = cycle(product(range(-2, 3), repeat=2))
    cells = zip(icosahedron.base_cells(), positions)
    pentagon_numbers = {
        cell["number"] for cell, position in cells if position in corners
    }
    assert sorted(pentagon_numbers) == [4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117]


@pytest.mark.parametrize("resolution", [1, 2])
def test_sphere_is_covered_by_expected_number_of_compact_cells(spark, resolution):
    """An incorrect rotation between faces would give one cell two IDs, or two cells the same ID."""
    n = 150_000
    uniform_points_df = spark.range(n).selectExpr(
        f"degrees(asin((2 * id + 1) / {n} - 1)) AS lat",
        "pmod(id * 137.50776D, 360) - 180 AS lon",
    )
    centroid_norm_sq = sum(avg(axis) ** 2 for axis in unit_vector())
    cells_df = (
        with_h3_cell(uniform_points_df, "cell", resolution)
        .groupBy("cell")
        .agg(1 - centroid_norm_sq)
    )
    variances = sorted(variance for _, variance in values(cells_df))
    assert len(variances) == 2 + 120 * 7**resolution
    assert variances[-1] < 1.5 * variances[len(variances) // 2]


def test_id_is_assigned_iff_coordinates_are_valid(spark, awkward_dir):
    rows = to_records(standard_hexagon_ids(spark, awkward_dir))
    assert {row["table_name"] for row in rows} == {"cities_us", "aircraft_states"}
    for row in rows:
        lat, lon = row["lat"], row["lon"]
        is_valid = None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180
        assert (row["h3_res6"] or "").startswith("86") == is_valid


def test_rejects_invalid_resolution(spark):
    with pytest.raises(ValueError, match="resolution"):
        get_h3_ids(spark, [], 16)


def index(base_cell: int, *digits: int) -> str:
    octal = "".join(map(str, digits)).ljust(15, "7")
    return f"{1 << 59 | len(digits) << 52 | base_cell << 45 | int(octal, 8):x}"


@pytest.mark.side_by_side
@pytest.mark.parametrize("tail", [None, (), (2,), (6, 0, 3, 5), (4, 1, 0) * 4 + (6,)])
def test_cell_centers_round_trip_including_pentagons(spark, tail):
    paths = (
        [()]
        if tail is None
        else [(*pair, *tail) for pair in product(range(7), repeat=2)]
    )
    ids = [(index(base_cell, *path),) for base_cell in range(122) for path in paths]
    centers_df = with_h3_center(create_small_df(spark, ids, "id string"), "id")
    round_trips = values(
        with_h3_cell(centers_df, "again", len(paths[0])), "id", "again"
    )
    # The twelve pentagons have no descendants whose first non-zero digit is 1.
    n_invalid = 12 * sum(next(filter(None, path), 0) == 1 for path in paths)
    assert sum(actual_id is None for _, actual_id in round_trips) == n_invalid
    assert all(
        actual_id in (original_id, None) for original_id, actual_id in round_trips
    )


def test_request_point_is_cell_center_for_h3_and_hx6_ids(spark):
    malformed = [
        None,
        "",
        "862A10527FFFFFF",
        "862a10527fffff",
        index(122),
        index(5, 7, 2),
    ]
    cells = [
        (cell,)
        for cell in ["862a10527ffffff", "8928308280fffff", "hx6:0:0", *malformed]
    ]
    rows = with_request_point(create_small_df(spark, cells, "cell string")).collect()
    assert [(row.lat, row.lon) for row in rows] == [
        pytest.approx((41.145490899, -74.154582377), abs=1e-9),
        pytest.approx((37.776702349, -122.418459323), abs=1e-9),
        (0, 0),
        *[(None, None)] * len(malformed),
    ]


def test_center_counts_include_all_documents_and_distinct_states(spark, awkward_dir):
    rows = to_records(standard_hexagon_centers(spark, awkward_dir))
    (expected,) = select(
        """SELECT count(doc_id) AS n_cities, count(DISTINCT state_id) AS n_states
           FROM (SELECT doc_id, coord.* FROM city_docs UNION ALL BY NAME FROM aircraft_states)
           WHERE abs(lat) <= 90 AND abs(lon) <= 180""",
        awkward_dir,
    )
    assert {name: sum(row[name] for row in rows) for name in expected} == expected
    assert all(abs(row["lat"]) <= 90 and abs(row["lon"]) <= 180 for row in rows)


def get_h3_neighbours(spark, cells, resolution) -> dict[str, list[str]]:
    ids_df = create_small_df(spark, [(cell,) for cell in cells], "id string")
    neighbours = defaultdict(list)
    for cell, neighbour in values(
        with_h3_neighbours(ids_df, "id", "neighbour", resolution)
    ):
        neighbours[cell].append(neighbour)
    return dict(neighbours)


def test_returns_known_neighbours_and_skips_invalid_ids(spark):
    invalid_ids = [
        None,
        "",
        "hx6:0:0",
        "86080000fffffff",
        "86fe00007ffffff",
        "87283472bffffff",
    ]
    assert get_h3_neighbours(spark, ["860800007ffffff", *invalid_ids], 6) == {
        "860800007ffffff": [
            f"8608000{digits}ffffff" for digits in ("17", "1f", "27", "2f", "37")
        ]
    }


@pytest.mark.side_by_side
@pytest.mark.parametrize("resolution", [0, 1, 2, 6, 13])
def test_neighbours_form_rings_at_face_edges_vertices_poles_and_antimeridian(
    spark, resolution
):
    pentagons_df = create_small_df(
        spark, [(cell,) for cell in pentagons(resolution)], "id string"
    )
    vertices = np.array(
        values(with_h3_center(pentagons_df, "id").select(*unit_vector()))
    )
    fractions = [
        *np.linspace(0, 1, 9),
        *(0.3 * steps / 7 ** (resolution / 2) for steps in (1, 2, 3)),
    ]
    edges = (
        (start, end) for start, end in combinations(vertices, 2) if start @ end > 0
    )
    x, y, z = np.array(
        [
            start + fraction * (end - start)
            for start, end in edges
            for fraction in fractions
        ]
    ).T
    positions = [
        *zip(np.degrees(np.arctan2(z, np.hypot(x, y))), np.degrees(np.arctan2(y, x)))
    ]
    positions += [(lat, 180.0) for lat in np.linspace(-90, 90, 19)]

    rings = get_h3_neighbours(
        spark, set(get_h3_ids(spark, positions, resolution)), resolution
    )
    neighbour_rings = get_h3_neighbours(spark, set().union(*rings.values()), resolution)
    assert rings.keys() > set(pentagons(resolution))
    for cell, ring in rings.items():
        assert (
            len(set(ring) - {cell})
            == len(ring)
            == (5 if cell in pentagons(resolution) else 6)
        )
        assert all(
            cell in neighbour_rings[n] and len(set(neighbour_rings[n]) & set(ring)) == 2
            for n in ring
        )
