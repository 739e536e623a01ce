"""Connected components using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from skyhex.llm.staging import StagingArea
from skyhex.operators.keyed import lookup_join


def connected_components(edges: DataFrame, staging: StagingArea) -> DataFrame:
    """Given ``(node, parent)`` edges with ``parent < node``, return one row per node with ``parent``
    set to the smallest node in its component. These root nodes have no row of their own.

    Each iteration halves the depth of every tree. It uses only aggregations and joins that Spark
    can split, so no single task collects all neighbours of a high-degree node.
    """
    edges = staging.stage(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = staging.stage(_hook_and_jump(edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select("node", lit(True).alias("is_child")).union(
        edges.select("parent", lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return not degrees.filter("is_child AND n > 1").count()


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Point each node and its other parents at the minimum parent of its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    with_ancestors = lookup_join(
        lookup_join(edges, min_parents, "node"),
        min_parents.toDF("lowest", "further"),
        "lowest",
    )
    source = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    target = coalesce("further", "lowest")
    return with_ancestors.select(
        source.alias("node"), target.alias("parent")
    ).distinct()
