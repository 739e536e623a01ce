"""Tests that compare the generic operators with brute-force reference implementations."""

import math
import random
from datetime import timedelta
from itertools import product

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, rand

from skyhex.functions.geo import EARTH_RADIUS_KM
from skyhex.functions.grid import NEIGHBOUR_STEPS
from skyhex.operators.asof import AsOf
from skyhex.operators.chains import find_chain_origins
from skyhex.operators.cover import greedy_cover
from skyhex.operators.documents import map_documents
from skyhex.operators.keyed import anti_join, merge, semi_join
from skyhex.operators.ranking import with_global_rank
from skyhex.operators.reach import nearest_sources
from skyhex.operators.regions import connected_regions
from skyhex.operators.spatial import nearest_place
from skyhex.operators.throttle import throttle
from skyhex.session import create_small_df
from tests.compare import assert_same_rows, values
from tests.rows import at

MINUTE = timedelta(minutes=1)

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)
events = st.lists(
    st.tuples(st.sampled_from("ab"), st.integers(-60, 60)), min_size=25, max_size=60
)


def create_events_df(spark, pairs, time="ts"):
    rows = [(key, at(minute), index) for index, (key, minute) in enumerate(pairs)]
    return create_small_df(spark, rows, f"k string, {time} timestamp, {time}_no int")


@few_examples
@given(events, events, st.integers(0, 20))
def test_nearest_join_matches_pandas_merge_asof(
    spark, left_events, right_events, tolerance
):
    def to_sorted_pdf(pairs, index_col):
        pdf = pd.DataFrame(pairs, columns=["k", "minute"]).reset_index(names=index_col)
        return pdf.sort_values("minute", kind="stable")

    expected = pd.merge_asof(
        to_sorted_pdf(left_events, "row"),
        to_sorted_pdf(right_events, "observation"),
        on="minute",
        by="k",
        direction="nearest",
        tolerance=tolerance,
    ).dropna()
    observations_df = create_events_df(spark, right_events, "seen")
    as_of = AsOf(observations_df, "k", "ts", "seen", "seen_no", tolerance * MINUTE)
    assert_same_rows(
        values(
            as_of.join_nearest(create_events_df(spark, left_events)), "ts_no", "seen_no"
        ),
        zip(expected["row"], expected["observation"].astype(int)),
    )


@few_examples
@given(events, st.integers(0, 30))
def test_throttle_keeps_first_event_after_each_cooldown(spark, pairs, cooldown):
    accepted = {"a": [], "b": []}
    for key, minute in sorted(pairs):
        if not accepted[key] or minute > accepted[key][-1] + cooldown:
            accepted[key].append(minute)
    expected = [
        (key, at(m), n)
        for key in accepted
        for n, m in enumerate(accepted[key], start=1)
    ]
    actual_df = throttle(create_events_df(spark, pairs), "k", "ts", cooldown * MINUTE)
    assert_same_rows(values(actual_df), expected)


def test_throttle_preserves_state_across_arrow_batches(spark):
    events_df = spark.range(25_000).selectExpr(
        "'a' AS k", "timestamp_seconds(60 * id) AS ts"
    )
    throttled_df = throttle(events_df, "k", "ts", 6 * MINUTE)
    assert throttled_df.where(
        "unix_seconds(ts) = (number - 1) * 7 * 60"
    ).count() == math.ceil(25_000 / 7)
    assert throttled_df.count() == math.ceil(25_000 / 7)


def test_merge_overwrites_with_nulls_and_keeps_other_columns(spark):
    target_df = create_small_df(
        spark, [(1, "old", "x"), (2, "old", "y")], "k int, v string, other string"
    )
    changes_df = create_small_df(spark, [(2, None), (3, "new")], "k int, v string")
    expected = [
        (1, "old", "x", "kept"),
        (2, None, "y", "updated"),
        (3, "new", None, "inserted"),
    ]
    assert values(merge(target_df, changes_df, "k")) == expected
    assert values(merge(target_df, changes_df, "k", insert=False)) == expected[:2]


def test_semi_and_anti_joins_are_null_safe_and_do_not_duplicate_rows(spark):
    left_df = create_small_df(spark, [(1,), (1,), (2,), (None,)], "k int")
    right_df = create_small_df(spark, [(1,), (1,), (None,)], "k int")
    assert values(semi_join(left_df, right_df, "k")) == [(1,), (1,), (None,)]
    assert values(anti_join(left_df, right_df, "k")) == [(2,)]


def test_global_rank_is_contiguous_across_partitions(spark):
    ranked_df = with_global_rank(
        spark.range(200_000).withColumn("noise", rand(1)), desc("id")
    )
    assert ranked_df.rdd.getNumPartitions() > 1
    assert ranked_df.where("place = 200000 - id").count() == 200_000


def test_map_documents_preserves_large_integers_and_nan_in_columns_with_nulls(spark):
    rows = [(2**62 + 1, math.nan), (None, None), (0, 1.0)]
    documents_df = create_small_df(spark, rows, "id bigint, x double")
    actual_df = map_documents(
        documents_df, lambda document: None if document["id"] == 0 else document
    )
    assert_same_rows(values(actual_df), rows[:2])


def generate_adjacency_map(seed: int, density: float) -> dict[str, list[str]]:
    """Sample random cells around the origin and map each one to its sampled neighbours."""
    rng = random.Random(seed)
    lattice = [
        (a, b) for a, b in product(range(-24, 24), range(-9, 9)) if (a + b) % 2 == 0
    ]
    cell_ids = {
        coord: "hx6:{}:{}".format(*coord) for coord in lattice if rng.random() < density
    }
    return {"nowhere": []} | {
        cell: [
            cell_ids[a + da, b + db]
            for da, db in NEIGHBOUR_STEPS
            if (a + da, b + db) in cell_ids
        ]
        for (a, b), cell in cell_ids.items()
    }


def compute_hop_distances(
    start: str, adjacency: dict[str, list[str]]
) -> dict[str, int]:
    distances, queue = {start: 0}, [start]
    for cell in queue:
        for neighbour in set(adjacency[cell]) - distances.keys():
            distances[neighbour] = distances[cell] + 1
            queue.append(neighbour)
    return distances


@pytest.mark.side_by_side
@pytest.mark.parametrize("block_size", [1, 7, 256])
def test_connected_regions_are_independent_of_block_size(spark, block_size):
    layers = {1: generate_adjacency_map(1, 0.5), 2: generate_adjacency_map(2, 0.3)}
    cells = [(layer, cell) for layer, adjacency in layers.items() for cell in adjacency]
    actual_df = connected_regions(
        create_small_df(spark, cells, "layer int, cell string"),
        "layer",
        block_size=block_size,
    )
    expected = [
        (layer, cell, min(compute_hop_distances(cell, layers[layer])))
        for layer, cell in cells
    ]
    assert_same_rows(values(actual_df, "layer", "cell", "region_id"), expected)


@pytest.mark.side_by_side
@pytest.mark.parametrize("block_size", [9, 256])
def test_nearest_sources_are_independent_of_block_size(spark, block_size):
    adjacency = generate_adjacency_map(3, 0.6)
    sources = set(list(adjacency)[::25])
    expected = []
    for cell in adjacency:
        reachable = [
            (n, node)
            for node, n in compute_hop_distances(cell, adjacency).items()
            if node in sources
        ]
        if reachable and min(reachable)[0] <= 4:
            expected.append((cell, *reversed(min(reachable))))
    cell_rows = [(cell, cell in sources) for cell in adjacency]
    cells_df = create_small_df(spark, cell_rows, "cell string, is_source boolean")
    assert_same_rows(
        values(nearest_sources(cells_df, 4, block_size=block_size)), expected
    )


@pytest.mark.parametrize("n", [6, 1000])
def test_greedy_cover_matches_reference_implementation(spark, n):
    adjacency = generate_adjacency_map(4, 0.8)
    rng = random.Random(4)
    weights = {cell: rng.choice([1, 1, 2, 9]) for cell in adjacency}
    uncovered, expected = dict(weights), {}
    while len(expected) < min(n, len(weights)):
        gains = {
            c: sum(uncovered.get(member, 0) for member in [c, *adjacency[c]])
            for c in adjacency
        }
        best = min(gains.keys() - expected, key=lambda cell: (-gains[cell], cell))
        members = [best, *adjacency[best]]
        expected[best] = (
            best,
            len(expected) + 1,
            sum(map(weights.get, members)),
            gains[best],
        )
        uncovered = {
            cell: weight for cell, weight in uncovered.items() if cell not in members
        }
    actual_df = greedy_cover(
        create_small_df(spark, weights.items(), "cell string, weight bigint"), n
    )
    assert_same_rows(values(actual_df), expected.values())


def test_nearest_place_works_across_poles_and_antimeridian(spark):
    rng = random.Random(5)

    def generate_points(n: int) -> list[tuple[int, float, float]]:
        polar = [(rng.uniform(89.2, 90), rng.uniform(-180, 180)) for _ in range(n)]
        antimeridian = [
            (rng.uniform(0, 1), rng.uniform(-1, 1) % 360 - 180) for _ in range(n)
        ]
        return [
            (index, *coord) for index, coord in enumerate((polar + antimeridian) * 2)
        ]

    def compute_distance_km(point_a: tuple, point_b: tuple) -> float:
        unit_vectors = [
            (
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            )
            for lat, lon in (
                map(math.radians, endpoint[1:]) for endpoint in (point_a, point_b)
            )
        ]
        return 2 * EARTH_RADIUS_KM * math.asin(math.dist(*unit_vectors) / 2)

    points = generate_points(40)
    places = generate_points(12)
    nearest = {
        point[0]: min((compute_distance_km(point, place), place[0]) for place in places)
        for point in points
    }
    expected = [
        (point, place, km) for point, (km, place) in nearest.items() if km <= 25
    ]
    assert 0 < len(expected) < len(points)
    actual_df = nearest_place(
        create_small_df(spark, points, "p int, lat double, lon double"),
        create_small_df(spark, places, "q int, lat double, lon double"),
        point_id="p",
        place_id="q",
        radius_km=25,
    )
    assert_same_rows(values(actual_df, "p", "q", "distance_km"), expected)


def test_find_chain_origins_resolves_each_node_to_its_root(spark):
    edges_df = (
        spark.range(1, 90)
        .where("id % 40 != 0")
        .selectExpr("id AS node", "id - 1 AS previous")
    )
    assert_same_rows(
        values(find_chain_origins(edges_df)),
        [(n, n - n % 40) for n in range(90) if n % 40],
    )
