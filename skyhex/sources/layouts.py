"""Table copies, each with a physical layout that minimises reads for one kind of lookup.

There is no index. Lookups rely on bucket and partition pruning, and on Parquet statistics to skip
row groups and pages. Every copy keeps all rows and columns, and rows can be appended at any time.
"""

import hashlib
import math
from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, shiftright, when

from skyhex.functions import clock
from skyhex.functions.geo import Box
from skyhex.functions.z_order import quantize, z_value
from skyhex.sources.files import HadoopFileSystem
from skyhex.sources.parquet import create_empty_df
from skyhex.tables import Table

# Use smaller row groups and pages than Parquet's defaults for finer-grained data skipping.
_FINE_GRAINED_PARQUET_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.row.count.limit": 2048,
}
# Up to this many DataFrame keys are pushed down as an IN filter for pruning; more use a semi join.
_MAX_PUSHDOWN_KEYS = 2000
_COORDINATE_LIMITS = {"lat": 90.0, "lon": 180.0}
_AXIS_BITS, _ZONE_BITS = 20, 3
_SECONDS_PER_HOUR = 3600


@dataclass(frozen=True)
class TableCopy(ABC):
    """A copy of a table stored in ``folder``. It reads as empty until the first append."""

    spark: SparkSession
    folder: str
    table: Table

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows using this copy's layout."""

    def read(self) -> DataFrame:
        return self._in_folders({})

    def _in_folders(
        self, bounds: dict[str, tuple[Column | int, Column | int]]
    ) -> DataFrame:
        """Read the partitions whose values lie within ``bounds``, pruning all others."""
        if not HadoopFileSystem(self.spark).exists(self.folder):
            return create_empty_df(self.spark, self.table)
        schema = ", ".join(
            [
                self.table.schema,
                *(f"{partition_col} bigint" for partition_col in bounds),
            ]
        )
        df = self.spark.read.schema(schema).parquet(self.folder)
        for partition_col, (low, high) in bounds.items():
            df = df.filter(col(partition_col).between(low, high))
        return df.select(*self.table.columns)


@dataclass(frozen=True)
class ByKey(TableCopy):
    """A bucketed, sorted external table that any session can register in its catalog.

    Joins, aggregations and windows on ``key`` do not shuffle the table. ``n_buckets`` cannot
    change once rows have been written.
    """

    key: str
    n_buckets: int = 32

    def read(self) -> DataFrame:
        return self.spark.table(self._declared())

    def append(self, df: DataFrame) -> None:
        # Rebalancing writes one file for most buckets and splits skewed buckets as needed.
        bucket = pmod(F.hash(self.key), lit(self.n_buckets))
        rebalanced_df = df.withColumn("_bucket", bucket).hint("rebalance", "_bucket")
        rebalanced_df.select(*self.table.columns).write.insertInto(self._declared())

    def matching(self, keys: DataFrame | Collection) -> DataFrame:
        """Return the rows whose key is in a collection or DataFrame. Null keys never match."""
        if isinstance(keys, DataFrame):
            keys_df = keys.select(self.key).dropna().distinct()
            keys = [key for (key,) in keys_df.head(_MAX_PUSHDOWN_KEYS + 1)]
            if len(keys) > _MAX_PUSHDOWN_KEYS:
                return (
                    self.read()
                    .join(keys_df, self.key, "left_semi")
                    .select(*self.table.columns)
                )
        return self.read().filter(col(self.key).isin(list(keys)))

    def _declared(self) -> str:
        """Register the table if needed, refresh its file listing and return its catalog name."""
        location = HadoopFileSystem(self.spark).absolute(self.folder)
        digest = hashlib.sha256(location.encode()).hexdigest()[:16]
        table_name = f"{self.table.name}_by_{self.key}_{digest}"
        options = ", ".join(
            f"'{option}' '{value}'"
            for option, value in _FINE_GRAINED_PARQUET_OPTIONS.items()
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self.table.schema}) USING parquet"
            f" OPTIONS ({options}) CLUSTERED BY ({self.key}) SORTED BY ({self.key})"
            f" INTO {self.n_buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        self.spark.catalog.refreshTable(table_name)
        return table_name


@dataclass(frozen=True)
class ByPosition(TableCopy):
    """A table copy Z-ordered by position and partitioned into 64 geographic zones.

    Rows with a null or NaN coordinate are partitioned separately to avoid distorting statistics.
    """

    lat: str = "lat"
    lon: str = "lon"

    def append(self, df: DataFrame) -> None:
        quantized_cols = {
            f"_{axis}": self._step(axis, col(getattr(self, axis)))
            for axis in _COORDINATE_LIMITS
        }
        zone_cols = {
            f"{axis}_zone": self._zone(col(f"_{axis}")) for axis in _COORDINATE_LIMITS
        }
        z_order_key = z_value(col("_lon"), col("_lat"), _AXIS_BITS)
        # The hash lets rows with a skewed Z-value span several range partitions.
        keyed_df = df.withColumns(quantized_cols).withColumns(
            {**zone_cols, "_z": z_order_key}
        )
        partitioned_df = keyed_df.repartitionByRange("_z", F.hash(*self.table.key))
        sorted_df = partitioned_df.sortWithinPartitions(*zone_cols, "_z").select(
            *self.table.columns, *zone_cols
        )
        sorted_df.write.options(**_FINE_GRAINED_PARQUET_OPTIONS).parquet(
            self.folder, "append", list(zone_cols)
        )

    def inside(self, box: Box) -> DataFrame:
        """Return rows in an inclusive bounding box. ``lon_min > lon_max`` spans the date line."""
        if None in box or any(map(math.isnan, box)):
            raise ValueError("The box needs all four bounds.")
        if box.lon_min > box.lon_max:
            halves = box._replace(lon_max=math.inf), box._replace(lon_min=-math.inf)
            return self.inside(halves[0]).union(self.inside(halves[1]))
        bounds = {"lat": (box.lat_min, box.lat_max), "lon": (box.lon_min, box.lon_max)}
        zone_bounds = {
            f"{axis}_zone": tuple(
                self._zone(self._step(axis, lit(float(limit)))) for limit in limits
            )
            for axis, limits in bounds.items()
        }
        lat_filter, lon_filter = (
            col(getattr(self, axis)).between(*limits) for axis, limits in bounds.items()
        )
        return self._in_folders(zone_bounds).filter(lat_filter & lon_filter)

    @staticmethod
    def _step(axis: str, degrees: Column) -> Column:
        return quantize(
            degrees, -_COORDINATE_LIMITS[axis], _COORDINATE_LIMITS[axis], _AXIS_BITS
        )

    @staticmethod
    def _zone(quantized_coord: Column) -> Column:
        return shiftright(quantized_coord, _AXIS_BITS - _ZONE_BITS)


@dataclass(frozen=True)
class ProviderTimePartitionedCopy(TableCopy):
    """Tile snapshots partitioned by the hour of ``epoch_s``, regardless of fetch time."""

    def append(self, df: DataFrame) -> None:
        epoch_hour = when(
            clock.is_epoch_second("epoch_s"), expr(f"epoch_s div {_SECONDS_PER_HOUR}")
        )
        keyed_df = df.select(*self.table.columns, epoch_hour.alias("epoch_hour"))
        rebalanced_df = keyed_df.hint("rebalance", "epoch_hour")
        sorted_df = rebalanced_df.sortWithinPartitions("epoch_hour", "epoch_s")
        sorted_df.write.options(**_FINE_GRAINED_PARQUET_OPTIONS).parquet(
            self.folder, "append", "epoch_hour"
        )

    def between(self, start_s: int, end_s: int = clock.LAST_EPOCH_SECOND) -> DataFrame:
        """Return the snapshots with a provider timestamp in an inclusive range of Unix seconds."""
        pruned_df = self._in_folders(
            {"epoch_hour": (start_s // _SECONDS_PER_HOUR, end_s // _SECONDS_PER_HOUR)}
        )
        return pruned_df.filter(col("epoch_s").between(start_s, end_s))
