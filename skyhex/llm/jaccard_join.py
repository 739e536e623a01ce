"""Near-duplicate detection with an exact, trie-based Jaccard similarity join on word shingles.

1. Prefix filtering: shingles are ordered globally, rarest first. Two similar sets must share a
   shingle within short prefixes in that order, plus one more for each shingle added to the
   prefixes. Each set can therefore skip its few most frequent prefix shingles, which filters out
   coincidental phrases and boilerplate.
2. Documents with identical shingle sets are deduplicated to one representative.
3. Blocking: each prefix shingle's owner is the lowest-hash set whose prefix contains it. Documents
   with any shingle of the same owner form a *cell*. Every similar pair shares at least one cell,
   and a near-duplicate cluster needs only a few cells instead of one per shingle.
4. Each cell is self-joined in a :class:`~skyhex.llm.set_trie.SetTrie`. A cell too large for one
   task is split into *tiles*. The first pass joins each partition together with the cell's most
   typical member, which connects that member's near duplicates. The second pass joins all pairs of
   partitions that could still contain an edge between different components.

Tasks emit only edges that merge components, so a cluster of a million near duplicates produces
about a million edges. The cost is still quadratic for a large cell whose documents overlap but fall
below the threshold. That work is distributed across tiles, and none of it is skipped.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from skyhex.llm.arrays import RaggedArray, lengths_to_offsets, list_array, split_batches
from skyhex.llm.components import connected_components
from skyhex.llm.corpus import prepare_documents, join_by_id, filter_documents_by_id
from skyhex.llm.link_counts import LinkCounter
from skyhex.llm.set_trie import SetTrie
from skyhex.llm.shingles import (
    count_shingles,
    argsort_by_frequency,
    shingle_sets,
    unpack_shingle_sets,
)
from skyhex.llm.staging import StagingArea, stage

# A set's weight in a tile is its size plus this overhead, which also caps the number of small sets.
_BASE_SET_WEIGHT = 1000
# Extend each prefix beyond its minimum length by one shingle per this many shingles in the set.
_SHINGLES_PER_SPARE = 20


def near_copy_components(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    tile_weight: int = 500_000,
    counter_bits: int = 20,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id in its connected component. The threshold is inclusive. Texts that are null or contain no
    words have no shingles and no edges. Null ids, duplicate ids and extra columns follow the
    conventions of :mod:`skyhex.llm`.

    ``count_links`` adds ``n_links``, each document's exact degree in the similarity graph, including
    exact duplicates. Pairs are counted within tasks and never shuffled; see
    :mod:`skyhex.llm.link_counts` for the cost. Deduplication does not require these counts.

    ``tile_weight`` (the approximate number of shingles in a task's trie) and ``counter_bits`` (the
    size of the broadcast frequency table, at two bytes per counter) do not affect the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must lie in (0, 1] and shingle_words be positive.")
    documents = prepare_documents(documents)
    spark = documents.sparkSession
    counters = spark.sparkContext.broadcast(
        count_shingles(documents, shingle_words, counter_bits)
    )
    tree_join = _TreeJoin(
        shingle_words, Fraction(threshold).limit_denominator(10**6), counters
    )

    with StagingArea(spark) as staging:
        classes, members = _build_classes_and_cells(documents, tree_join, staging)
        candidates = join_by_id(documents, members.select("doc_id"), "left_semi")
        sets = staging.stage(
            candidates.mapInArrow(tree_join.sets, "doc_id long, shingles binary")
        )

        def find_edges(tiles: DataFrame) -> DataFrame:
            grouped = (
                tiles.join(sets, "doc_id")
                .select("tile", "node", "shingles")
                .groupBy("tile")
            )
            return grouped.applyInArrow(
                lambda tile: tree_join.links(tile), "node long, parent long"
            )

        cell_stats = members.groupBy("owner").agg(
            ceil(F.sum("weight") / tile_weight).alias("parts"),
            max_by("doc_id", "share").alias("typical"),
            count("*").alias("n"),
        )
        cells = staging.stage(cell_stats.filter("n > 1").drop("n"))
        parents = connected_components(
            find_edges(_build_initial_tiles(members, cells)), staging
        )
        if not (large_cells := cells.filter("parts > 1")).isEmpty():
            large_cell_members = _with_component(
                members.join(large_cells, "owner", "left_semi"), "doc_id", parents
            )
            tiles = staging.stage(
                _build_remaining_tiles(
                    staging.stage(large_cell_members), tile_weight, staging
                )
            )
            if not tiles.isEmpty():
                parents = connected_components(
                    parents.union(find_edges(tiles)), staging
                )
        labelled = _with_component(classes, "first_id", parents)
        if count_links:
            counter = LinkCounter(sets, tree_join.threshold, tile_weight, staging)
            labelled = _with_link_counts(
                staging.stage(labelled), members, tree_join, counter, staging
            )
        return stage(labelled.drop("first_id"))


def drop_near_duplicates(documents: DataFrame, **options: object) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    components = near_copy_components(documents, **options)
    return filter_documents_by_id(documents, components.filter("doc_id = component_id"))


@dataclass(frozen=True)
class _TreeJoin:
    """Executor-side steps of the similarity join."""

    width: int
    threshold: Fraction
    counters: Broadcast

    def profiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each shingle set's size, digest, prefix and number of skippable prefix shingles.

        That number, ``spare``, equals the prefix extension of the smallest set that could match.
        """
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], self.width)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        hashlib.sha256(shingles).digest()[:16] for shingles in sets
                    ],
                    "prefix": list_array([self._prefix(shingles) for shingles in sets]),
                    "spare": [
                        self._least_overlap(shingles) // _SHINGLES_PER_SPARE
                        for shingles in sets
                    ],
                }
            )

    def sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            packed = [
                shingles.tobytes()
                for shingles in shingle_sets(batch["text"], self.width)
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": packed})

    def links(self, tile: pa.Table) -> pa.Table:
        """Return an edge from each non-root node to the smallest node in its tile-local component."""
        nodes = tile["node"].to_numpy()
        parents = nodes.copy()
        for row, matches in self.similar_rows(tile):
            roots = np.append(parents[matches], parents[row])
            if roots.min() != roots.max():
                parents[np.isin(parents, roots)] = roots.min()
        return pa.table(
            {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
        )

    def similar_rows(self, tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(row index, similar row indices)`` for a tile, reporting each pair once."""
        sets = unpack_shingle_sets(tile["shingles"])
        sizes = np.array([len(shingles) for shingles in sets])
        return SetTrie(self._paths(sets), sizes).similar_sets(self.threshold)

    def _least_overlap(self, shingles: np.ndarray) -> int:
        return math.ceil(self.threshold * len(shingles))

    def _prefix(self, shingles: np.ndarray) -> np.ndarray:
        size = len(shingles)
        length = size - self._least_overlap(shingles) + 1 + size // _SHINGLES_PER_SPARE
        return shingles[argsort_by_frequency(shingles, self.counters.value)[:length]]

    def _paths(self, sets: list[np.ndarray]) -> list[np.ndarray]:
        """Encode each set's shared shingles as sorted ranks in the global frequency order."""
        shingles, inverse, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        shared = np.flatnonzero(counts > 1)
        ranks = np.full(len(shingles), -1)
        ranks[shared[argsort_by_frequency(shingles[shared], self.counters.value)]] = (
            np.arange(len(shared))
        )
        ranked = RaggedArray(
            ranks[inverse], lengths_to_offsets([len(row) for row in sets])
        )
        return [np.sort(row[row >= 0]) for row in ranked.rows()]


def _build_classes_and_cells(
    documents: DataFrame, tree_join: _TreeJoin, staging: StagingArea
) -> tuple[DataFrame, DataFrame]:
    """Map each document to the smallest id with an identical set, and assign those ids to cells."""
    with StagingArea(documents.sparkSession) as temp_staging:
        schema = "doc_id long, n_shingles long, digest binary, prefix array<long>, spare long"
        profiles = temp_staging.stage(documents.mapInArrow(tree_join.profiles, schema))
        unique_sets = profiles.filter("n_shingles > 0").groupBy(
            "digest", "n_shingles", "spare"
        )
        unique_sets = temp_staging.stage(
            unique_sets.agg(F.min("doc_id").alias("doc_id"), count("*").alias("n"))
        )
        duplicate_sets = unique_sets.filter("n > 1").select(
            "digest", col("doc_id").alias("first_id")
        )
        classes = profiles.join(duplicate_sets, "digest", "left").select(
            "doc_id", "n_shingles", coalesce("first_id", "doc_id").alias("first_id")
        )

        with_set_id = profiles.withColumn("set", xxhash64("digest"))
        postings = with_set_id.select(
            "doc_id", "set", explode("prefix").alias("shingle")
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.min("set").alias("owner"),
            F.max("set").alias("last"),
            count("*").alias("uses"),
        )
        owners = temp_staging.stage(shingle_stats.filter("owner != last").drop("last"))

        frequency_window = Window.partitionBy("doc_id").orderBy(desc("uses"), "shingle")
        members = (
            postings.join(owners, "shingle")
            .join(unique_sets, "doc_id")
            .withColumn("rank", row_number().over(frequency_window))
            .filter("rank > spare")
            .groupBy(
                "owner",
                "doc_id",
                (col("n_shingles") + _BASE_SET_WEIGHT).alias("weight"),
            )
            .agg((count("*") / F.max("n_shingles")).alias("share"))
        )
        return staging.stage(classes), staging.stage(members)


def _build_initial_tiles(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Hash-partition each cell into tiles, replicating its most typical member to every tile."""
    n_parts = col("parts")
    replicated_parts = when(
        col("doc_id") == col("typical"), sequence(lit(0), n_parts - 1)
    )
    assignments = members.join(cells, "owner").withColumn(
        "part", explode(replicated_parts.otherwise(array(_hash_partition_id(n_parts))))
    )
    tile_id = xxhash64("owner", "part")
    return assignments.select(
        tile_id.alias("tile"), "doc_id", col("doc_id").alias("node")
    )


def _build_remaining_tiles(
    members: DataFrame, tile_weight: int, staging: StagingArea
) -> DataFrame:
    """Build tiles covering all pairs in a cell, except pairs within its highest-weight component."""
    weights = members.groupBy("owner", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    cells = weights.groupBy("owner").agg(
        max_by("component_id", "weight").alias("main"),
        ceil(F.max("weight") / tile_weight).alias("main_parts"),
        ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias("other_parts"),
    )
    in_main = col("component_id") == col("main")
    main_parts = col("main_parts")
    other_parts = col("other_parts")
    part_id = when(in_main, other_parts + _hash_partition_id(main_parts)).otherwise(
        _hash_partition_id(other_parts)
    )
    n_paired_parts = when(in_main, other_parts).otherwise(other_parts + main_parts)
    paired = members.join(
        staging.stage(cells.filter("other_parts > 0")), "owner"
    ).select(
        "*",
        part_id.alias("own"),
        explode(sequence(lit(0), n_paired_parts - 1)).alias("met"),
    )
    tile_id = xxhash64("owner", least("own", "met"), greatest("own", "met"))
    return paired.select(
        tile_id.alias("tile"), "doc_id", col("component_id").alias("node")
    )


def _with_link_counts(
    labelled: DataFrame,
    members: DataFrame,
    tree_join: _TreeJoin,
    counter: LinkCounter,
    staging: StagingArea,
) -> DataFrame:
    """Add ``n_links``, computed once per distinct shingle set."""
    weight = col("n_shingles") + _BASE_SET_WEIGHT
    classes = (
        labelled.filter("n_shingles > 0")
        .groupBy("first_id", "component_id", weight)
        .count()
    )
    classes = staging.stage(classes.toDF("doc_id", "component_id", "weight", "copies"))
    cells = members.select("doc_id", col("owner").alias("cell"))
    link_counts = counter.count(classes, cells, tree_join.similar_rows).toDF(
        "first_id", "n_links"
    )
    return labelled.join(staging.stage(link_counts), "first_id", "left").fillna(
        0, "n_links"
    )


def _hash_partition_id(n_parts: Column) -> Column:
    return pmod(xxhash64("doc_id", "owner"), n_parts)


def _with_component(df: DataFrame, node_col: str, parents: DataFrame) -> DataFrame:
    joined = df.join(parents.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("component_id", coalesce("parent", node_col)).drop(
        "parent"
    )
