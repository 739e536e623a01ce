"""Materialize intermediate results as Parquet tables on shared storage.

A staged table survives executor loss and truncates the lineage. It also enters a join as a plain
scan of known size, so Spark broadcasts it only if it is small. Otherwise Spark can split a skewed
join key across tasks, which it cannot do when one side is still an aggregation.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from skyhex.session import defaults, new_scratch_path

_CATCHING_FOLDER = "skyhex.staging.folder"
_WRITE_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stage(
    rows: DataFrame, path: str | None = None, *, by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a new Parquet table partitioned on the ``by`` columns and read it back."""
    spark = rows.sparkSession
    if not path:
        staging_dir = spark.sparkContext.getLocalProperty(_CATCHING_FOLDER)
        path = (
            f"{staging_dir}/staged-{uuid.uuid4().hex}"
            if staging_dir
            else new_scratch_path(spark, "staged")
        )
    with defaults(spark, _WRITE_CONF):
        rows.write.partitionBy(*by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class StagingArea:
    """Context manager that deletes its staged tables on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._numbers = count()
        self._paths: dict[DataFrame, str] = {}

    def stage(self, rows: DataFrame, *, by: Sequence[str] = ()) -> DataFrame:
        path = f"{self._folder}/{next(self._numbers)}"
        staged = stage(rows, path, by=by)
        self._paths[staged] = path
        return staged

    def discard(self, *staged: DataFrame) -> None:
        """Delete the given staged tables before the context exits."""
        for df in staged:
            self._remove(self._paths.pop(df))

    @contextmanager
    def catching(self) -> Iterator[None]:
        """Make this the default staging location for operators called on the current thread."""
        sc = self._spark.sparkContext
        previous_dir = sc.getLocalProperty(_CATCHING_FOLDER)
        sc.setLocalProperty(_CATCHING_FOLDER, self._folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_CATCHING_FOLDER, previous_dir)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove(self._folder)

    def _remove(self, path: str) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


class WorkerModelCache:
    """Lazily builds a model from a file once per Python worker and caches it across tasks.

    The file is read on the driver and broadcast, so executors do not need a local copy.
    """

    def __init__(
        self, spark: SparkSession, path: str, build_model: Callable[[bytes], Any]
    ) -> None:
        with open(path, "rb") as file:
            self._shared = spark.sparkContext.broadcast({"file": file.read()})
        self._build = build_model

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["file"])
        return cache["built"]
