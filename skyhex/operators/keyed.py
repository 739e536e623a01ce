"""Top-N selection, lookup joins and upserts by key. Null is treated as a regular key value."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    collect_set,
    lit,
    row_number,
    struct,
    when,
)

from skyhex.functions.values import ColumnOrName

Key = str | Sequence[str]


def key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def top_per_key(df: DataFrame, key: Key, *order_by: ColumnOrName, n: int) -> DataFrame:
    """Return the top ``n`` rows per key, with their 1-based rank in ``place``.

    Spark applies the limit within each partition before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a hot key cannot overload one task.
    """
    rank = row_number().over(Window.partitionBy(*key_columns(key)).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def first_per_key(df: DataFrame, key: Key, *order_by: ColumnOrName) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_per_key(df, key, *order_by, n=1).drop("place")


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: Key, how: str = "left"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a lookup table with at most one row per key.

    Adaptive query execution broadcasts ``lookup`` if it is small enough, and otherwise splits the
    skewed partitions of ``df``. Splitting requires both sides to read directly from a shuffle.
    The null-safe comparison guarantees this, even if ``lookup`` was just grouped by the join key.
    """
    aliases = {name: f"_key_{name}" for name in key_columns(key)}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    joined = df.join(
        lookup.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


def semi_join(df: DataFrame, other: DataFrame, key: Key) -> DataFrame:
    """Return the rows whose key exists in ``other``. Multiple matches do not duplicate a row."""
    return lookup_join(df, other.select(*key_columns(key)).distinct(), key, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, key: Key) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    return lookup_join(df, other.select(*key_columns(key)).distinct(), key, "left_anti")


def with_match_flag(
    df: DataFrame, other: DataFrame, key: Key, flag: str, *, grouped_by: Key = ()
) -> DataFrame:
    """Add a boolean column ``flag`` indicating whether the row's key exists in ``other``.

    If ``df`` was just grouped by a subset of the key columns and has no nulls in them, pass them
    as ``grouped_by``. Its partitioning is then reused, and only ``other`` is shuffled.
    """
    if group_cols := key_columns(grouped_by):
        subkey = struct(*(name for name in key_columns(key) if name not in group_cols))
        joined = df.join(
            other.groupBy(group_cols).agg(collect_set(subkey).alias(flag)),
            group_cols,
            "left",
        )
        return joined.withColumn(flag, array_contains(flag, subkey).eqNullSafe(True))
    keys = other.select(*key_columns(key)).distinct().withColumn(flag, lit(True))
    return lookup_join(df, keys, key).withColumn(flag, F.col(flag).isNotNull())


def merge(
    target: DataFrame, changes: DataFrame, key: Key, *, insert: bool = True
) -> DataFrame:
    """Return ``target`` with ``changes`` upserted, plus the ``action`` taken on each row.

    Keys must be unique and non-null on both sides. Matched rows are ``updated``: columns present in
    ``changes`` are overwritten, even with nulls, and the rest are preserved. Unmatched changes are
    ``inserted``, or ignored if ``insert`` is false. All other rows are ``kept``.
    """
    keys = key_columns(key)
    value_cols = [
        name for name in target.columns if name in changes.columns and name not in keys
    ]
    packed = changes.select(*keys, struct(*value_cols).alias("_change"))
    joined = target.withColumn("_stored", lit(True)).join(
        packed, keys, "full" if insert else "left"
    )
    change = F.col("_change")
    action = (
        when(change.isNull(), "kept")
        .when(F.col("_stored"), "updated")
        .otherwise("inserted")
    )
    merged = {
        col: when(change.isNull(), F.col(col)).otherwise(change[col])
        for col in value_cols
    }
    return joined.withColumns(merged).select(*target.columns, action.alias("action"))
