import hashlib
import math
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from skyhex.llm import plans
from skyhex.llm.clustering import Segment, cluster_vectors
from skyhex.session import create_small_df
from tests.compare import assert_same_rows, values

SCHEMA = "vec_id long, embedding array<double>"


def reference_clusters(
    rows: list[tuple], dimensions: int = 64, n_clusters: int = 40
) -> list[tuple]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        distances = [
            sum((x - y) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding]
        for vec_id, embedding in rows
        if len(embedding or ()) == dimensions
        and all(x is not None and math.isfinite(x) for x in embedding)
    }
    centroids = [
        vectors[n] for n in sorted(vectors, key=lambda n: sha256(f"2:{n}"))[:n_clusters]
    ]
    for _ in range(5):
        clusters = [[] for _ in centroids]
        for vector in vectors.values():
            clusters[find_nearest_centroid(vector)[0]].append(vector)
        means = [
            [sum(axis) // len(members) for axis in zip(*members)]
            for members in clusters
        ]
        centroids = [mean or previous for mean, previous in zip(means, centroids)]

    assignments = {n: find_nearest_centroid(vector) for n, vector in vectors.items()}
    result = []
    for vec_id, (cluster, distance) in assignments.items():
        cluster_inertia = sum(
            dist for label, dist in assignments.values() if label == cluster
        )
        metrics = (
            distance,
            cluster_inertia,
            sum(dist for _, dist in assignments.values()),
        )
        digest = sha256(",".join(map(str, centroids[cluster])))
        result.append(
            (vec_id, cluster, *(n if n < 2**63 else None for n in metrics), digest)
        )
    return result


def generate_rows() -> list[tuple]:
    """Generate low-cardinality vectors so distances tie, with one vector in a third of the rows."""
    rng = Random(1)
    vectors = [rng.choices([-1.0, -0.001, 0.0, 0.5, 1.0], k=6) for _ in range(200)]
    vectors += [[0.5] * 6] * 100
    vectors += [None, [], [1.0] * 5, [1.0] * 7]
    vectors += [
        [invalid, *[0.0] * 5] for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    return [(n - 50, vector) for n, vector in enumerate(vectors)]


@pytest.mark.parametrize("width", [1, 2, 8])
def test_encoding_is_lossless_and_deduplicates_subvectors(width):
    vectors = np.random.default_rng(1).integers(-2, 2, (300, 8))
    segment = Segment.encode(np.arange(300), vectors, width)
    assert (segment.decode() == vectors).all()
    assert all(
        len(np.unique(entries, axis=0)) == len(entries)
        for entries in segment.dictionaries
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(("block_width", "partitions"), [(1, 1), (2, 7), (6, 3)])
def test_clusters_match_reference_on_dirty_input(spark, block_width, partitions):
    rows = generate_rows()
    dirty_df = create_small_df(
        spark, [*rows, *rows[:9], (None, [0.0] * 6), (0, None)], SCHEMA
    )
    dirty_df = dirty_df.withColumns(
        dict.fromkeys(["vector", "cluster", "distance"], lit("x"))
    )
    result_df = cluster_vectors(
        dirty_df.repartition(partitions),
        dimensions=6,
        n_clusters=12,
        block_width=block_width,
    )
    expected = reference_clusters(rows, 6, 12)
    assert_same_rows(values(result_df.drop("centroid")), expected)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "vectors",
    [
        [],
        [None],
        [[0.1, 0.2], [0.1, 0.2]],
        [[1e16 * n, 1e15 * n * n] for n in range(-3, 4)] * 2,
    ],
    ids=["no rows", "no usable row", "fewer than clusters", "beyond 64 bits"],
)
def test_clusters_match_reference_on_edge_cases(spark, vectors):
    rows = list(enumerate(vectors))
    result_df = cluster_vectors(
        create_small_df(spark, rows, SCHEMA), dimensions=2, n_clusters=3
    )
    assert_same_rows(values(result_df.drop("centroid")), reference_clusters(rows, 2, 3))


def test_plan_matches_reference(spark, sample_dir):
    rows = values(
        plans.read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    assert_same_rows(
        values(plans.embedding_clusters(spark, sample_dir)), reference_clusters(rows)
    )
