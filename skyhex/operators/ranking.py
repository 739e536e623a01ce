"""Global ranking, row numbering and share-of-total calculations."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from skyhex.functions.values import ColumnOrName, nested_literal
from skyhex.session import checkpoint

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def top_n(df: DataFrame, *order_by: ColumnOrName, n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``place``. Only these rows share a single task."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


def with_global_rank(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Add a 1-based global rank as ``place``, avoiding a single-partition window."""
    return with_row_number(df.orderBy(*order_by), "place")


def with_row_number(df: DataFrame, output_col: str, *, first: int = 1) -> DataFrame:
    """Add consecutive row numbers in the current row order.

    Rows are numbered within each partition, and only partition sizes are collected to the driver.
    A checkpoint keeps the numbers stable, since a recomputed task could assign them differently.
    """
    indexed = checkpoint(df.withColumn("_id", monotonically_increasing_id()))
    partition = shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition).count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = nested_literal(
        list(accumulate(preceding_sizes, initial=first)), "array<bigint>"
    )
    return indexed.withColumn(
        output_col, offsets[partition] + col("_id") % (1 << _ROW_BITS)
    ).drop("_id")


def with_share(counts: DataFrame, count_col: str, *group_cols: str) -> DataFrame:
    """Add each aggregated row's ``share`` of its group's total."""
    total = F.sum(count_col).over(Window.partitionBy(*group_cols))
    return counts.withColumn("share", col(count_col) / total)
