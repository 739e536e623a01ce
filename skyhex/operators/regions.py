"""Connected components of grid cells.

Label propagation would need one shuffle per cell along the longest region. Instead, the grid is
partitioned into blocks that are labelled independently. Only components touching a block boundary
then need merging: at most a few percent of the grid, regardless of data volume.
"""

from collections.abc import Hashable, Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    pandas_udf,
)

from skyhex.functions.grid import NEIGHBOUR_STEPS, with_axes
from skyhex.operators.spread import KeyPartitioner
from skyhex.session import checkpoint

# Use only half of the directions so that each pair of neighbours is generated once.
_FORWARD_STEPS = [list(step) for step in NEIGHBOUR_STEPS if step > (0, 0)]


def connected_regions(
    cells: DataFrame, layer: str, *, block_size: int = 256
) -> DataFrame:
    """Add ``region_id``: the smallest cell id, in code-point order, in each connected component.

    ``cells`` must be unique by ``cell`` and ``layer``, and is read several times. Regions never
    span layers. A malformed id forms its own region.
    """
    partitioner = KeyPartitioner.for_rows(
        cells.sparkSession, cells.count() * len(_FORWARD_STEPS)
    )
    edges = _find_neighbour_pairs(cells, layer, block_size, partitioner)
    same_block = col("block") == col("other_block")
    local_roots = checkpoint(
        _label_components(edges.where(same_block), partitioner, layer, "block")
    )

    def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
        joined = partitioner.join(
            df, roots.withColumnRenamed("cell", column), [layer, column], "left"
        )
        return joined.withColumn(column, coalesce("first", column)).select(df.columns)

    border_edges = relabel(
        relabel(edges.where(~same_block), "cell", local_roots), "other", local_roots
    )
    global_roots = _label_components(
        border_edges.select(layer, "cell", "other").distinct(), partitioner, layer
    )
    singletons = cells.withColumn("region_id", col("cell"))
    return relabel(
        relabel(singletons, "region_id", local_roots), "region_id", global_roots
    )


def _find_neighbour_pairs(
    cells: DataFrame, layer: str, block_size: int, partitioner: KeyPartitioner
) -> DataFrame:
    """Return each pair of adjacent cells, ``cell`` and ``other``, with their blocks."""
    block = array(floor(col("a") / block_size), floor(col("b") / block_size))
    cell_coords = with_axes(cells.select(layer, "cell"))
    neighbour_coords = (
        cell_coords.withColumnRenamed("cell", "other")
        .withColumn("other_block", block)
        .withColumn("step", explode(lit(_FORWARD_STEPS)))
        .withColumns({"a": col("a") + col("step")[0], "b": col("b") + col("step")[1]})
        .withColumn("block", block)
    )
    return partitioner.join(neighbour_coords, cell_coords, [layer, "a", "b"])


def _label_components(
    edges: DataFrame, partitioner: KeyPartitioner, layer: str, *group_cols: str
) -> DataFrame:
    """Label each ``cell`` in ``edges`` with its component's smallest id (``first``), per group."""

    @pandas_udf("array<struct<cell: string, first: string>>")
    def resolve_roots(groups: pd.Series) -> pd.Series:
        return groups.map(
            lambda pairs: [
                {"cell": c, "first": r} for c, r in _find_component_roots(pairs).items()
            ]
        )

    grouped = (
        partitioner.by(edges, [layer, *group_cols])
        .groupBy(layer, *group_cols)
        .agg(collect_list(array("cell", "other")).alias("pairs"))
    )
    return grouped.select(layer, inline(resolve_roots("pairs")))


def _find_component_roots(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node to its component's smallest member, using union-find with path halving."""
    parent: dict = {}

    def find_root(node: Hashable) -> Hashable:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
