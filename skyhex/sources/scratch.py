"""Temporary storage for intermediate results, scoped to a ``with`` block."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from skyhex.session import new_scratch_path

Stage = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame in shared storage and reads it back.

    Unlike caching, this truncates the lineage. Unlike checkpointing, it deletes its files on exit,
    which makes it suitable for streaming micro-batches.
    """
    scratch_dir = new_scratch_path(spark, "scratch")
    counter = count()

    def materialize(df: DataFrame) -> DataFrame:
        df.write.parquet(path := f"{scratch_dir}/{next(counter)}")
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
