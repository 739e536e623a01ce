"""Greedy maximum coverage on the grid, where a selected cell also covers its neighbours."""

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_list, desc, struct

from skyhex.functions.grid import with_adjacent_cells

# Selecting a cell only reduces the marginal gain of cells within two steps, including itself.
_CELLS_AFFECTED_BY_A_CHOICE = 19


def greedy_cover(weights: DataFrame, n: int) -> DataFrame:
    """Greedily select ``n`` cells, maximising the newly covered weight at each step.

    ``weights`` has one row per ``cell``, with an integer ``weight``. Ties go to the first cell in
    code-point order. Returns ``cell``, ``place`` (selection order), ``covered`` (total weight of
    the cell and its neighbours) and ``gain`` (the part not covered by earlier selections).

    Only the top ``19 * n`` cells by covered weight enter the sequential step. The result equals
    that of running over all cells: before each selection, at least one candidate is still
    unaffected and outranks every pruned cell.
    """

    def select_cells(candidates: pd.DataFrame) -> pd.DataFrame:
        queue = [
            (-c.covered, c.cell, c.covered, c.members) for c in candidates.itertuples()
        ]
        heapq.heapify(queue)
        selected, covered_ids = [], set()
        while queue and len(selected) < n:
            priority, cell, covered, members = heapq.heappop(queue)
            gain = sum(
                member["weight"]
                for member in members
                if member["cell"] not in covered_ids
            )
            if gain == -priority:
                selected.append((cell, len(selected) + 1, covered, gain))
                covered_ids.update(member["cell"] for member in members)
            else:
                heapq.heappush(queue, (-gain, cell, covered, members))
        return pd.DataFrame(selected, columns=["cell", "place", "covered", "gain"])

    return (
        with_adjacent_cells(weights, "centre", include_own=True)
        .groupBy("centre")
        .agg(
            F.sum("weight").alias("covered"),
            collect_list(struct("cell", "weight")).alias("members"),
            bool_or(col("centre") == col("cell")).alias("is_candidate"),
        )
        .where("is_candidate")
        .select(col("centre").alias("cell"), "covered", "members")
        .orderBy(desc("covered"), "cell")
        .limit(_CELLS_AFFECTED_BY_A_CHOICE * n)
        .groupBy()
        .applyInPandas(
            select_cells, "cell string, place int, covered bigint, gain bigint"
        )
    )
