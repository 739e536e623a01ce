"""Shuffles whose partition count scales with the row count.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition
count. Cells and timestamps compress to a few bytes per row, so one task may end up sorting many
millions of rows. Sizing by row count gives larger inputs more tasks instead of larger ones.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from skyhex.operators.keyed import Key, key_columns

ROWS_PER_TASK = 500_000
# Below this row count, a separate task is not worth the overhead, even on an idle core.
_MIN_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class KeyPartitioner:
    """Hash-partitions rows by key across a fixed number of tasks."""

    n_tasks: int

    @classmethod
    def for_rows(cls, spark: SparkSession, n_rows: int) -> Self:
        """Create a partitioner that averages at most ``ROWS_PER_TASK`` rows per task."""
        parallelism = min(
            spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
        )
        return cls(max(math.ceil(n_rows / ROWS_PER_TASK), parallelism, 1))

    @classmethod
    def of(cls, *dfs: DataFrame) -> Self:
        """Create a partitioner sized for all rows of the inputs, which should be cheap to count."""
        return cls.for_rows(dfs[0].sparkSession, sum(df.count() for df in dfs))

    def by(self, df: DataFrame, key: Key) -> DataFrame:
        """Repartition by key, so that grouping or ranking by it needs no further shuffle."""
        return df.repartition(self.n_tasks, *key_columns(key))

    def join(
        self, left: DataFrame, right: DataFrame, key: Key, how: str = "inner"
    ) -> DataFrame:
        """Run a shuffle hash join with ``right`` as the build side and ``left`` as the probe side.

        Skewed keys cost no extra memory in ``left``, but should be avoided in ``right``.
        """
        # When a join reads two shuffles directly, Spark raises their partition count to the session
        # setting, even for small inputs. Renaming the keys in between preserves the count.
        aliases = {name: f"_key_{name}" for name in key_columns(key)}
        originals = {alias: name for name, alias in aliases.items()}
        left, right = (
            self.by(df.withColumnsRenamed(aliases), list(originals)).withColumnsRenamed(
                originals
            )
            for df in (left, right)
        )
        return left.join(right.hint("shuffle_hash"), key_columns(key), how)
