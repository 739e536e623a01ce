"""Find the nearest source on the grid, measured in steps between adjacent cells."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, lit, sequence

from skyhex.functions.grid import NEIGHBOUR_STEPS, with_axes


def nearest_sources(
    cells: DataFrame, max_steps: int, *, block_size: int = 256
) -> DataFrame:
    """Return each ``cell`` within ``max_steps`` of a source, with ``source_cell`` and ``n_steps``.

    ``cells`` has one row per ``cell``, with an ``is_source`` flag; paths only use these cells. Ties
    go to the first source in code-point order.

    To shuffle once rather than once per step, the grid is partitioned into blocks, each searched
    independently with a halo of ``max_steps``. A task holds one block at a time, regardless of skew.
    """

    def explode_block_ids(axis: str, stride: int) -> Column:
        bounds = [
            floor((col(axis) + sign * stride * max_steps) / block_size)
            for sign in (-1, 1)
        ]
        return explode(sequence(*bounds))

    def search_block(block: tuple[int, int], pdf: pd.DataFrame) -> pd.DataFrame:
        cell_ids = dict(zip(zip(pdf["a"], pdf["b"]), pdf["cell"]))
        sources = {
            coord: cell
            for (coord, cell), s in zip(cell_ids.items(), pdf["is_source"])
            if s
        }
        results = [
            (cell_ids[a, b], source, n_steps)
            for (a, b), (source, n_steps) in _breadth_first_search(
                cell_ids, sources, max_steps
            ).items()
            if (a // block_size, b // block_size) == block
        ]
        return pd.DataFrame(results, columns=["cell", "source_cell", "n_steps"])

    cell_coords = with_axes(cells.select("cell", "is_source"))
    on_grid = (
        cell_coords.withColumn("block_a", explode_block_ids("a", stride=2))
        .withColumn("block_b", explode_block_ids("b", stride=1))
        .groupBy("block_a", "block_b")
        .applyInPandas(search_block, "cell string, source_cell string, n_steps int")
    )
    off_grid = cell_coords.where(col("a").isNull() & col("is_source"))
    return on_grid.union(off_grid.select("cell", "cell", lit(0)))


def _breadth_first_search(cells: dict, sources: dict, max_steps: int) -> dict:
    """Map each reachable coordinate to ``(source, steps)`` for its nearest source."""
    visited = {coord: (source, 0) for coord, source in sources.items()}
    frontier = sources
    for n_steps in range(1, max_steps + 1):
        next_frontier: dict = {}
        for (a, b), source in frontier.items():
            for east, north in NEIGHBOUR_STEPS:
                coord = (a + east, b + north)
                if coord in cells and coord not in visited:
                    next_frontier[coord] = min(source, next_frontier.get(coord, source))
        visited.update(
            {coord: (source, n_steps) for coord, source in next_frontier.items()}
        )
        frontier = next_frontier
    return visited
