"""Plain Parquet datasets that any tool can read, unpartitioned or partitioned by date and hour."""

import secrets
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from skyhex.functions import clock
from skyhex.functions.clock import partition_columns, utc_date
from skyhex.operators.keyed import anti_join
from skyhex.sources.files import HadoopFileSystem
from skyhex.tables import BY_HOUR, Table

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def read_parquet(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Recursively read the Parquet files under ``paths`` using the table's declared schema."""
    return (
        spark.read.schema(table.schema)
        .option("recursiveFileLookup", True)
        .parquet(*paths)
    )


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create a DataFrame with the table's schema that the optimizer recognises as empty."""
    null_exprs = [
        f"CAST(NULL AS {sql_type}) AS {name}"
        for name, sql_type in table.columns.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def write_dataset(df: DataFrame, output_dir: str, name: str) -> str:
    """Overwrite the unpartitioned dataset ``name`` in ``output_dir`` and return its path."""
    path = f"{output_dir}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def format_partition_path(partition_cols: Sequence[str], hour: int | None) -> str:
    """Return the partition path for an hour. Paths sort chronologically, with ``None`` last."""
    values = dict.fromkeys(partition_cols, _NULL_PARTITION_VALUE)
    if hour is not None:
        start = clock.start_of_hour(hour)
        values = {"dt": start.date().isoformat(), "hour": f"{start.hour:02d}"}
    return "/".join(f"{name}={values[name]}" for name in partition_cols)


def repartition_for_write(
    df: DataFrame, time: str, partition_cols: Sequence[str], *, gather: bool = True
) -> DataFrame:
    """Add the partition columns and, if ``gather`` is set, rebalance by them.

    Rebalancing writes a small partition as one file and splits a large one across tasks.
    The shuffle can be skipped when the data spans only a few partitions.
    """
    partition_exprs = partition_columns(time) | {"dt": utc_date(time)}
    output_df = df.withColumns({name: partition_exprs[name] for name in partition_cols})
    return output_df.hint("rebalance", *partition_cols) if gather else output_df


def create_time_sorted_writer(
    df: DataFrame, time: str, partition_cols: Sequence[str]
) -> DataFrameWriter:
    """Create a writer that sorts each file by time. ``df`` must have the partition columns."""
    return df.sortWithinPartitions(*partition_cols, time).write.partitionBy(
        *partition_cols
    )


class TimePartitionedDataset:
    """A Parquet dataset partitioned by the UTC date and hour of the table's time column."""

    def __init__(self, spark: SparkSession, path: str, table: Table) -> None:
        self.spark = spark
        self.path = path
        self.table = table

    def exists(self) -> bool:
        return HadoopFileSystem(self.spark).exists(self.path)

    def read(self) -> DataFrame:
        """Read all rows, with ``dt`` and ``hour`` as strings. A missing dataset reads as empty."""
        if not self.exists():
            return create_empty_df(self.spark, self.table).withColumns(
                partition_columns(self.table.time)
            )
        schema = f"{self.table.schema}, dt string, hour string"
        return self.spark.read.schema(schema).parquet(self.path)

    def read_hours(self, hours: Iterable[int | None]) -> DataFrame:
        """Read the given hourly partitions without listing the others."""
        partition_paths = (
            f"{self.path}/{format_partition_path(BY_HOUR, hour)}" for hour in hours
        )
        existing_paths = list(
            filter(HadoopFileSystem(self.spark).exists, partition_paths)
        )
        if not existing_paths:
            return create_empty_df(self.spark, self.table)
        return read_parquet(self.spark, self.table, *existing_paths)

    def replace_hours(self, df: DataFrame) -> None:
        """Overwrite only the hourly partitions for which ``df`` has rows."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def append_absent(self, df: DataFrame, *, gather: bool = True) -> None:
        """Append only rows whose key is not already stored, making the write idempotent."""
        if self.exists():
            affected_hours_df = df.select(
                clock.time_bucket(self.table.time, clock.HOUR)
            ).distinct()
            existing_df = self.read_hours(
                hour for (hour,) in affected_hours_df.collect()
            )
            df = anti_join(df, existing_df, self.table.key)
        # A unique attempt ID prevents this write from committing files left by a killed job.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df, gather).options(**attempt_options).mode("append").parquet(
            self.path
        )

    def _writer(self, df: DataFrame, gather: bool = True) -> DataFrameWriter:
        df = df.select(*self.table.columns)
        time_col = self.table.time
        return create_time_sorted_writer(
            repartition_for_write(df, time_col, BY_HOUR, gather=gather),
            time_col,
            BY_HOUR,
        )
