"""Exact similarity link counts per set, avoiding all-pairs comparison in large components.

A component that fits in one task is self-joined there. Larger ones prune most candidate pairs:

* A component's *centre* is the shingles found in most of its sets. The centre shingles that two
  sets share are a lower bound on their overlap, so all sets close enough to the centre are pairwise
  similar. Links in this *clique* are counted with one aggregation, so a million near-duplicates
  that differ by a word are never compared.
* The remaining sets are compared within the similarity join's cells when that is cheaper than
  comparing against the whole component, so a set in a long chain is compared only with its
  neighbours. Cells overlap, so each pair is counted in the first cell that contains both sets.

The counts do not depend on the centre or on the choice of cells. A large cell with many sets
outside the clique is still quadratic; that work is distributed across tiles.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from skyhex.llm.shingles import unpack_shingle_sets
from skyhex.llm.staging import StagingArea

SimilarRows = Callable[[pa.Table], Iterator[tuple[int, np.ndarray]]]

_CELL_KEY = ["component_id", "cell"]


class LinkCounter:
    """Counts similarity links in ``sets``, a DataFrame of ``doc_id`` and packed ``shingles``."""

    def __init__(
        self,
        sets: DataFrame,
        threshold: Fraction,
        tile_weight: int,
        scratch: StagingArea,
    ) -> None:
        self._sets, self._threshold = sets, threshold
        self._tile_weight = tile_weight
        self._scratch = scratch

    def count(
        self,
        distinct_sets: DataFrame,
        cell_members: DataFrame,
        find_similar: SimilarRows,
    ) -> DataFrame:
        """Return ``doc_id`` and ``n_links`` for each linked set, including links to its duplicates.

        ``distinct_sets`` holds each set's ``doc_id``, ``component_id``, ``weight`` and number of
        ``copies``. ``cell_members`` maps ``doc_id`` to ``cell`` such that every similar pair shares
        at least one cell.
        """
        stage = self._scratch.stage
        component_sizes = distinct_sets.groupBy("component_id").agg(
            self._parts(F.sum("weight")).alias("parts"), F.count("*").alias("n")
        )
        component_sizes = stage(component_sizes.filter("n > 1").drop("n"))
        known_counts = distinct_sets.filter("copies > 1").select(
            "doc_id", col("copies") - 1
        )
        small_component_sets = distinct_sets.join(
            component_sizes.filter("parts = 1"), "component_id", "left_semi"
        )
        single_cell_sets = _assign_single_cell(
            small_component_sets.withColumn("in_clique", lit(False))
        )
        tiles = single_cell_sets.withColumns({"own": lit(0), "met": lit(0)})

        if not (large_components := component_sizes.filter("parts > 1")).isEmpty():
            flagged_sets = stage(
                self._with_cliques(distinct_sets.join(large_components, "component_id"))
            )
            clique_sets = flagged_sets.filter("in_clique")
            clique_sizes = stage(
                clique_sets.groupBy("component_id").agg(F.sum("copies").alias("size"))
            )
            n_clique_links = col("size") - col("copies")
            known_counts = known_counts.union(
                clique_sets.join(clique_sizes, "component_id").select(
                    "doc_id", n_clique_links
                )
            )
            tiles = tiles.unionByName(self._tiles(flagged_sets, cell_members))

        tiles_with_shingles = tiles.join(self._sets, "doc_id").withColumns(
            {"low": least("own", "met"), "high": greatest("own", "met")}
        )
        tile_counts = tiles_with_shingles.groupBy(
            *_CELL_KEY, "low", "high"
        ).applyInArrow(
            lambda tile: _count_links_in_tile(tile, find_similar),
            "doc_id long, n_links long",
        )
        return (
            tile_counts.union(known_counts)
            .groupBy("doc_id")
            .agg(F.sum("n_links").alias("n_links"))
        )

    def _with_cliques(self, distinct_sets: DataFrame) -> DataFrame:
        """Add ``in_clique``, using a centre computed on one partition and replicated to the rest."""
        threshold = self._threshold
        partition_key = ["component_id", "part"]
        partitioned = self._scratch.stage(
            distinct_sets.withColumn("part", _hash_partition_id(col("parts")))
        )
        first_partitions = (
            partitioned.filter("part = 0")
            .join(self._sets, "doc_id")
            .groupBy("component_id")
        )
        centres = first_partitions.applyInArrow(
            _compute_centre, "component_id long, parts long, centre binary"
        )
        replicated = self._scratch.stage(centres).withColumn(
            "part", _explode_partition_ids(col("parts"))
        )
        cogrouped = (
            partitioned.join(self._sets, "doc_id")
            .groupBy(*partition_key)
            .cogroup(replicated.groupBy(*partition_key))
        )
        return cogrouped.applyInArrow(
            lambda part, centre: _mark_clique(part, centre, threshold),
            "doc_id long, component_id long, weight long, copies long, in_clique boolean",
        )

    def _tiles(self, flagged_sets: DataFrame, cell_members: DataFrame) -> DataFrame:
        """Pair each set's partition of a cell (``own``) with every partition to compare (``met``).

        Non-clique sets occupy the first partitions, which are compared with all partitions. Clique
        partitions are compared only with the non-clique ones.
        """
        stage = self._scratch.stage
        sorted_cells = sort_array(collect_list("cell")).alias("cells")
        cells_per_set = (
            flagged_sets.join(cell_members, "doc_id")
            .groupBy(*flagged_sets.columns)
            .agg(sorted_cells)
        )
        cell_assignments = cells_per_set.select(
            "*", posexplode("cells").alias("place", "cell")
        ).select(
            *flagged_sets.columns,
            "cell",
            F.slice("cells", 1, col("place")).alias("earlier"),
        )
        candidates = cell_assignments.withColumn("whole", lit(False)).unionByName(
            _assign_single_cell(flagged_sets).withColumn("whole", lit(True))
        )
        candidates = stage(candidates)
        n_outer = col("outer_parts")
        n_inner = col("inner_parts")
        in_clique = col("in_clique")
        return candidates.join(
            stage(self._cheaper_cells(candidates)), [*_CELL_KEY, "whole"]
        ).select(
            *cell_assignments.columns,
            when(in_clique, n_outer + _hash_partition_id(n_inner))
            .otherwise(_hash_partition_id(n_outer))
            .alias("own"),
            _explode_partition_ids(
                when(in_clique, n_outer).otherwise(n_outer + n_inner)
            ).alias("met"),
        )

    def _cheaper_cells(self, candidates: DataFrame) -> DataFrame:
        """Choose each component's join cells or one ``whole`` cell, whichever shuffles less weight."""
        weights = candidates.groupBy(*_CELL_KEY, "whole").agg(
            F.sum(when(col("in_clique"), 0).otherwise(col("weight"))).alias("outside"),
            F.sum(when(col("in_clique"), col("weight")).otherwise(0)).alias("inside"),
            F.count("*").alias("n"),
        )
        n_outer = self._parts(col("outside"))
        n_inner = self._parts(col("inside"))
        non_clique_weight = col("outside").cast("double")
        clique_weight = col("inside").cast("double")
        shuffle_cost = non_clique_weight * (n_outer + n_inner) + clique_weight * n_outer
        cell_stats = weights.withColumns(
            {"outer_parts": n_outer, "inner_parts": n_inner, "sent": shuffle_cost}
        )
        cells = self._scratch.stage(cell_stats.filter("n > 1 AND outside > 0"))
        strategies = cells.groupBy("component_id").agg(
            (2 * F.sum(when(col("whole"), col("sent"))) <= F.sum("sent")).alias("whole")
        )
        return cells.join(strategies, ["component_id", "whole"], "left_semi")

    def _parts(self, weight: Column) -> Column:
        return ceil(weight / self._tile_weight)


def _assign_single_cell(df: DataFrame) -> DataFrame:
    empty_array = array().cast("array<long>")
    return df.withColumns({"cell": lit(0).cast("long"), "earlier": empty_array})


def _hash_partition_id(n_partitions: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_partitions)


def _explode_partition_ids(n_partitions: Column) -> Column:
    return explode(sequence(lit(0), n_partitions - 1))


def _compute_centre(part: pa.Table) -> pa.Table:
    shingles, counts = np.unique(
        np.concatenate(unpack_shingle_sets(part["shingles"])), return_counts=True
    )
    centre = pa.array([shingles[2 * counts > len(part)].tobytes()])
    return (
        part.select(["component_id", "parts"])
        .slice(0, 1)
        .append_column("centre", centre)
    )


def _mark_clique(part: pa.Table, centres: pa.Table, threshold: Fraction) -> pa.Table:
    """Flag the sets whose overlap with the centre guarantees that they are pairwise similar.

    Sets of sizes ``a`` and ``b`` are similar if ``(1 + t) * overlap >= t * (a + b)``. If they contain
    ``x`` and ``y`` of the centre's ``c`` shingles, their overlap is at least
    ``(x - c / 2) + (y - c / 2)``, so each set's half of the inequality can be checked independently.
    """
    size_factor = threshold.numerator
    overlap_factor = threshold.numerator + threshold.denominator
    centre = np.frombuffer(b"".join(centres["centre"].to_pylist()), np.int64)
    in_clique = [
        overlap_factor * (2 * len(np.intersect1d(shingles, centre, True)) - len(centre))
        >= 2 * size_factor * len(shingles)
        for shingles in unpack_shingle_sets(part["shingles"])
    ]
    projected = part.select(["doc_id", "component_id", "weight", "copies"])
    return projected.append_column("in_clique", pa.array(in_clique, pa.bool_()))


def _count_links_in_tile(tile: pa.Table, find_similar: SimilarRows) -> pa.Table:
    """Count each set's links to its ``met`` partition, skipping pairs that share an earlier cell."""
    own_partition, target_partition, copies = (
        tile[name].to_numpy() for name in ("own", "met", "copies")
    )
    earlier_cells = [frozenset(cells) for cells in tile["earlier"].to_pylist()]
    counts = np.zeros(len(tile), np.int64)
    for i, matches in find_similar(tile):
        neighbours = matches[own_partition[matches] == target_partition[i]]
        if cells := earlier_cells[i]:
            is_new = [cells.isdisjoint(earlier_cells[j]) for j in neighbours.tolist()]
            neighbours = neighbours[np.array(is_new, bool)]
        counts[i] += copies[neighbours].sum()
        counts[neighbours] += copies[i]
    return pa.table({"doc_id": tile["doc_id"], "n_links": counts}).filter(counts > 0)
