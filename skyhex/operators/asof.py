"""As-of joins: match rows to the observations nearest in time.

A range join would pair every row of a hot cell with every nearby observation, and a window
partitioned by cell would sort all its rows in one task. Instead, both sides are deduplicated by key
and timestamp, then unioned into one timeline per key and time bucket, where a single sorted pass
finds the previous and next observations. A plain equi-join attaches the matches to the rows. A
timeline's size is therefore bounded by its distinct timestamps, however skewed the key is.

Rows with their own row key can be added to the timelines directly, which avoids that join. Skewed
buckets are then salted by the row key, and their observations are replicated for each salt value.
"""

from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from skyhex.functions.clock import micros, micros_between, time_bucket
from skyhex.operators.keyed import Key, key_columns, semi_join
from skyhex.operators.spread import KeyPartitioner

# Time buckets with more rows than this are salted into partitions of roughly this size.
ROWS_PER_PART = 20_000
# Salt at most this many of the largest buckets, to bound the broadcast size. Any bucket beyond
# the limit stays unsalted and holds less than 1/10,000 of the rows.
_MOST_CROWDS = 10_000


class Salting(NamedTuple):
    """Configuration for salting skewed time buckets.

    Attributes:
        counted_in: The input rows, or a superset of them, used to detect skewed buckets.
        row_key: High-cardinality columns whose hash determines a row's salt.
    """

    counted_in: DataFrame
    row_key: Key


@dataclass(frozen=True)
class AsOf:
    """As-of lookup of observations by key and timestamp.

    Attributes:
        observations: All columns except ``key`` are added to matching rows, so keep it narrow.
        key: The join key column. Null keys never match.
        time: The rows' timestamp column.
        observed: The observations' timestamp column.
        order: Tiebreaker for observations with the same timestamp. Backward lookups return the
            last one, forward lookups the first.
        tolerance: Maximum time difference for a match, inclusive.
        spread: Partitioner for grouping and sorting. If omitted, Spark sizes the partitions.
    """

    observations: DataFrame
    key: str
    time: str
    observed: str
    order: str
    tolerance: timedelta
    spread: KeyPartitioner | None = None

    def surrounding(self, df: DataFrame, dealing: Salting | None = None) -> DataFrame:
        """Add the last observation at or ``before`` each timestamp and the first one ``after`` it.

        Unless ``dealing`` enables salting, ``df`` must already be grouped by key and time. Its
        other columns are preserved.
        """
        # Salting allows wider buckets, so only one in four observations is copied to a second one.
        width = (8 if dealing else 2) * self.tolerance
        queries = df.withColumns(
            {"_slice": time_bucket(self.time, width), "_asked": lit(True)}
        )
        timeline = queries.unionByName(
            self._observed_instants(width), allowMissingColumns=True
        )
        if dealing:
            timeline = self._dealt(timeline, dealing, width)

        window = Window.partitionBy(self.key, "_slice").orderBy(self.time, "_asked")
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        neighbours = {
            "before": last("_last", ignorenulls=True).over(running_window),
            "after": expr("lead(_first) IGNORE NULLS").over(window),
        }
        within_tolerance = [
            when(self._gap(side) <= micros(self.tolerance), col(side)).alias(side)
            for side in neighbours
        ]
        results = self._by(timeline, "_slice").withColumns(neighbours).filter("_asked")
        return results.select(*df.columns, *within_tolerance)

    def nearest(
        self, df: DataFrame, name: str = "nearest", dealing: Salting | None = None
    ) -> DataFrame:
        """Add each timestamp's nearest observation as a struct. Ties go to the earlier one."""
        later_is_nearer = col("before").isNull() | (
            self._gap("after") < self._gap("before")
        )
        nearest = when(later_is_nearer, col("after")).otherwise(col("before"))
        return self.surrounding(df, dealing).select(*df.columns, nearest.alias(name))

    def instants_of(self, df: DataFrame) -> DataFrame:
        """Return the distinct (key, timestamp) pairs in ``df``, excluding those with a null."""
        return self._by(
            self._complete(df).select(self.key, self.time), self.time
        ).distinct()

    def within_reach_of(self, df: DataFrame) -> DataFrame:
        """Prune the observations to the keys and time buckets that could match a row of ``df``."""
        width = 2 * self.tolerance
        bounds = [
            time_bucket(self.time, width, sign * self.tolerance) for sign in (-1, 1)
        ]
        buckets = df.select(self.key, explode(sequence(*bounds)).alias("_slice"))
        bucketed = self.observations.withColumn(
            "_slice", time_bucket(self.observed, width)
        )
        if self.spread:
            return self.spread.join(
                bucketed, buckets, [self.key, "_slice"], "semi"
            ).drop("_slice")
        return semi_join(bucketed, buckets, [self.key, "_slice"]).drop("_slice")

    def join_nearest(
        self,
        df: DataFrame,
        *,
        drawn_from: DataFrame | None = None,
        row_key: Key | None = None,
    ) -> DataFrame:
        """Inner join each row to its nearest observation within the tolerance.

        With a ``row_key``, rows are matched directly on the timelines, avoiding the final join.
        If ``df`` is expensive to compute, pass a cheaper superset as ``drawn_from``; distinct
        timestamps or skewed buckets are then computed from that instead.
        """
        source = df if drawn_from is None else drawn_from
        is_matched = isnotnull("nearest")
        if row_key:
            results = self.nearest(self._complete(df), dealing=Salting(source, row_key))
            other_cols = df.drop(self.key, self.time).columns
            return results.filter(is_matched).select(
                self.key, self.time, *other_cols, "nearest.*"
            )
        matches = self.nearest(self.instants_of(source)).filter(is_matched)
        return df.join(
            matches.select(self.key, self.time, "nearest.*"), [self.key, self.time]
        )

    def _complete(self, df: DataFrame) -> DataFrame:
        return df.filter(col(self.key).isNotNull() & col(self.time).isNotNull())

    def _dealt(
        self, timeline: DataFrame, dealing: Salting, width: timedelta
    ) -> DataFrame:
        """Salt ``_slice``, assigning each row one salt and replicating observations to all salts.

        Hash collisions only merge two counts or two timelines of one key, so matches are unchanged.
        """
        bucket_hash = xxhash64(self.key, "_slice")
        row_count = col("count")
        skewed_buckets = (
            self._complete(dealing.counted_in)
            .withColumn("_slice", time_bucket(self.time, width))
            .groupBy(bucket_hash.alias("_crowd"))
            .count()
            .filter(row_count > ROWS_PER_PART)
            .orderBy(row_count.desc(), "_crowd")
            .limit(_MOST_CROWDS)
            .select("_crowd", ceil(row_count / ROWS_PER_PART).alias("_n_parts"))
        )
        n_salts = coalesce("_n_parts", lit(1))
        salt = pmod(xxhash64(*key_columns(dealing.row_key)), n_salts)
        salts = when(col("_asked"), array(salt)).otherwise(
            sequence(lit(0), n_salts - 1)
        )
        return (
            timeline.withColumn("_crowd", bucket_hash)
            .join(broadcast(skewed_buckets), "_crowd", "left")
            .withColumn("_part", explode(salts))
            .withColumn("_slice", xxhash64("_slice", "_part"))
        )

    def _observed_instants(self, width: timedelta) -> DataFrame:
        """Return the first and last observation per key and time, in each bucket they can match."""
        observation = struct(
            *(name for name in self.observations.columns if name != self.key)
        )
        bounds = [
            time_bucket(self.time, width, sign * self.tolerance) for sign in (-1, 1)
        ]
        return (
            self._by(self.observations.filter(col(self.key).isNotNull()), self.observed)
            .groupBy(self.key, col(self.observed).alias(self.time))
            .agg(
                min_by(observation, self.order).alias("_first"),
                max_by(observation, self.order).alias("_last"),
            )
            .withColumn("_slice", explode(sequence(*bounds)))
            .withColumn("_asked", lit(False))
        )

    def _by(self, df: DataFrame, time: str) -> DataFrame:
        return self.spread.by(df, [self.key, time]) if self.spread else df

    def _gap(self, side: str) -> Column:
        return F.abs(micros_between(self.time, f"{side}.{self.observed}"))
