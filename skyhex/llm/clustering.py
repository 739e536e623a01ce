"""K-means clustering on dictionary-encoded subvectors, using exact integer arithmetic.

Vectors are split into blocks of a few dimensions. Within each *segment* (one Arrow batch of
vectors), a block is stored as a dictionary of its distinct subvectors and one code per vector.
Unlike product quantisation, this encoding is lossless. Each iteration computes the distance from
every dictionary entry to every centroid once, and a vector's distance is the sum of the partial
distances looked up by its codes.

Dictionaries are stored alongside their codes, as in a columnar file, so an iteration shuffles only
one partial sum per task and cluster, regardless of cluster size.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    forall,
    lit,
    sha2,
    size,
    transform,
)

from skyhex.llm.arrays import list_array
from skyhex.llm.corpus import deduplicate_by_id
from skyhex.llm.staging import StagingArea, stage
from skyhex.session import create_small_df

Batches = Iterator[pa.RecordBatch]

_MAX_LONG = 2**63 - 1
_SUM_TYPE = pa.decimal128(38, 0)


class Segment(NamedTuple):
    """Encoded vectors: block ``b`` of vector ``v`` is ``dictionaries[b][codes[b, v]]``."""

    ids: np.ndarray
    dictionaries: list[np.ndarray]
    codes: np.ndarray

    @staticmethod
    def encode(ids: np.ndarray, vectors: np.ndarray, width: int) -> "Segment":
        dictionaries, codes = [], []
        for block in np.split(vectors, vectors.shape[1] // width, axis=1):
            buffers = [None, pa.py_buffer(block.tobytes())]
            subvectors = pa.Array.from_buffers(
                pa.binary(block[0].nbytes), len(block), buffers
            )
            block_codes = subvectors.dictionary_encode().indices.to_numpy()
            dictionaries.append(np.zeros((block_codes.max() + 1, width), np.int64))
            dictionaries[-1][block_codes] = block
            codes.append(block_codes)
        return Segment(ids, dictionaries, np.array(codes))

    def decode(self) -> np.ndarray:
        return np.hstack(
            [
                entries[block_codes]
                for entries, block_codes in zip(self.dictionaries, self.codes)
            ]
        )

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index (lowest on ties) and squared distance."""
        dtype = self.number_type(centroids)
        distances = np.zeros((len(self.ids), len(centroids)), dtype)
        blocks = np.split(centroids.astype(dtype), len(self.codes), axis=1)
        for entries, block_codes, block in zip(self.dictionaries, self.codes, blocks):
            axes = zip(entries.astype(dtype).T, block.T)
            distances += sum(np.subtract.outer(*axis) ** 2 for axis in axes)[
                block_codes
            ]
        return distances.argmin(axis=1), distances.min(axis=1)

    def number_type(self, centroids: np.ndarray) -> type:
        """Return ``np.int64`` if no distance can overflow it, else ``object`` for Python ints."""
        arrays = [centroids, *self.dictionaries]
        max_abs = max(max(int(values.max()), -int(values.min())) for values in arrays)
        return (
            np.int64 if centroids.shape[1] * (2 * max_abs) ** 2 <= _MAX_LONG else object
        )


def cluster_vectors(
    embeddings: DataFrame,
    *,
    dimensions: int = 64,
    n_clusters: int = 40,
    rounds: int = 5,
    scale: int = 256,
    seed: int = 2,
    block_width: int = 2,
) -> DataFrame:
    """Cluster the ``embedding`` of each ``vec_id`` using Lloyd's algorithm in exact arithmetic.

    Each component ``x`` is quantised to ``floor(scale * x)``. The initial centroids are the vectors
    with the smallest SHA-256 of ``<seed>:<vec_id>``. Each iteration assigns every vector to its
    nearest centroid, breaking ties by lowest index, and updates each non-empty cluster's centroid
    to the floored mean of its vectors. A final assignment follows the last iteration.

    Returns ``vec_id``, ``cluster``, the squared ``distance``, its per-cluster and overall sums
    ``cluster_inertia`` and ``inertia``, the ``centroid`` and its ``centroid_sha256``.

    Vectors with a null id, a length other than ``dimensions``, or a null or non-finite component
    are dropped. Valid vectors are deduplicated by id, keeping the one that sorts last, and other
    columns are ignored. With fewer vectors than clusters, each vector seeds its own cluster; empty
    input produces no rows. Components are clamped to 64 bits, and distances or sums that overflow
    64 bits are null.
    """
    if min(dimensions, n_clusters, block_width) < 1 or dimensions % block_width:
        raise ValueError(
            "The sizes must be positive, and block_width must divide dimensions."
        )
    vectors = _quantize_embeddings(embeddings, dimensions, scale)
    sampling_key = sha2(concat_ws(":", lit(seed), "vec_id"), 256)
    seed_rows = vectors.orderBy(sampling_key).limit(n_clusters).collect()
    centroids = np.array([row.vector for row in seed_rows], np.int64).reshape(
        -1, dimensions
    )

    with StagingArea(embeddings.sparkSession) as staging:
        segment_schema = (
            "ids array<long>, sizes array<long>, entries array<long>, codes array<int>"
        )
        segments = staging.stage(
            vectors.mapInArrow(partial(_encode_segments, block_width), segment_schema)
        )
        for _ in range(rounds):
            centroids = _update_centroids(segments, centroids)
        assignment_schema = "vec_id long, cluster int, distance long"
        assignments = stage(
            segments.mapInArrow(partial(_assign_clusters, centroids), assignment_schema)
        )
    enriched = assignments.join(
        broadcast(_summarize_clusters(assignments, centroids)), "cluster"
    )
    return enriched.select(*assignments.columns, *enriched.columns[3:])


def _quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int
) -> DataFrame:
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    valid_vectors = embeddings.filter(
        (size(components) == dimensions) & is_finite
    ).select(
        col("vec_id").cast("long").alias("vec_id"),
        transform(components, lambda x: floor(x * scale)).alias("vector"),
    )
    return deduplicate_by_id(valid_vectors, "vec_id", "vector")


def _update_centroids(segments: DataFrame, centroids: np.ndarray) -> np.ndarray:
    schema = "cluster long, axis long, total decimal(38, 0), n long"
    partial_sums = segments.mapInArrow(
        partial(_compute_partial_sums, centroids), schema
    )
    sums = partial_sums.groupBy("cluster", "axis").agg(F.sum("total"), F.sum("n"))
    new_centroids = centroids.copy()
    for cluster, axis, total, n in sums.collect():
        new_centroids[cluster, axis] = int(total) // n
    return new_centroids


def _summarize_clusters(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return one row of inertia and centroid details per non-empty cluster."""
    distance = coalesce(
        col("distance").cast("decimal(38, 0)"), expr(str(_MAX_LONG + 1))
    )
    inertia_by_cluster = {
        cluster: int(total)
        for cluster, total in assignments.groupBy("cluster")
        .agg(F.sum(distance))
        .collect()
    }
    inertia = _to_long_or_none(sum(inertia_by_cluster.values()))
    rows = []
    for cluster, cluster_inertia in inertia_by_cluster.items():
        centroid = centroids[cluster].tolist()
        digest = hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        rows.append(
            (cluster, _to_long_or_none(cluster_inertia), inertia, digest, centroid)
        )
    summary_fields = "cluster_inertia long, inertia long, centroid_sha256 string, centroid array<long>"
    return create_small_df(
        assignments.sparkSession, rows, f"cluster int, {summary_fields}"
    )


def _encode_segments(width: int, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
        ids, dictionaries, codes = Segment.encode(
            batch["vec_id"].to_numpy(), vectors, width
        )
        sizes = np.array([len(entries) for entries in dictionaries])
        columns = ids, sizes, np.concatenate(dictionaries).ravel(), codes.ravel()
        names = ["ids", "sizes", "entries", "codes"]
        yield pa.record_batch([list_array([column]) for column in columns], names)


def _decode_segments(batches: Batches) -> Iterator[Segment]:
    for batch in batches:
        for row in zip(*batch.columns):
            ids, sizes, entries, codes = (column.values.to_numpy() for column in row)
            dictionaries = np.split(
                entries.reshape(sizes.sum(), -1), np.cumsum(sizes)[:-1]
            )
            yield Segment(ids, dictionaries, codes.reshape(len(sizes), -1))


def _compute_partial_sums(centroids: np.ndarray, batches: Batches) -> Batches:
    totals = np.zeros(centroids.shape, object)
    counts = np.zeros(len(centroids), np.int64)
    for segment in _decode_segments(batches):
        clusters, _ = segment.nearest(centroids)
        vectors = segment.decode().astype(segment.number_type(centroids))
        for cluster in np.unique(clusters):
            totals[cluster] += vectors[clusters == cluster].sum(axis=0).astype(object)
        counts += np.bincount(clusters, minlength=len(centroids))
    cluster, axis = np.nonzero(np.broadcast_to(counts[:, None], totals.shape))
    total = pa.array(totals[cluster, axis].tolist(), _SUM_TYPE)
    yield pa.record_batch(
        {"cluster": cluster, "axis": axis, "total": total, "n": counts[cluster]}
    )


def _assign_clusters(centroids: np.ndarray, batches: Batches) -> Batches:
    for segment in _decode_segments(batches):
        clusters, distances = segment.nearest(centroids)
        nullable_distances = pa.array(
            map(_to_long_or_none, distances.tolist()), pa.int64()
        )
        yield pa.record_batch(
            {
                "vec_id": segment.ids,
                "cluster": clusters.astype(np.int32),
                "distance": nullable_distances,
            }
        )


def _to_long_or_none(number: int) -> int | None:
    return number if number <= _MAX_LONG else None
