"""Resolve chains of linked nodes to their roots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from skyhex.operators.keyed import lookup_join
from skyhex.session import checkpoint_and_measure


def find_chain_origins(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its root ``origin``, found by following ``previous``.

    Each node must have at most one predecessor, and the graph must be acyclic. Uses pointer
    jumping, so the number of iterations is logarithmic in the chain length.
    """
    pointers = edges.select("node", col("previous").alias("origin"))
    while True:
        next_hops = pointers.select(
            col("node").alias("origin"), col("origin").alias("further")
        )
        joined, metrics = checkpoint_and_measure(
            lookup_join(pointers, next_hops, "origin"), moved=count("further")
        )
        pointers = joined.select("node", coalesce("further", "origin").alias("origin"))
        if not metrics["moved"]:
            return pointers
