"""Spark session configuration, checkpointing and caching."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_UNTRUSTED_SIZE_ESTIMATE_BYTES = 1 << 30
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Above this partition count, shuffle write tasks buffer their rows in memory.
_BYPASS_MERGE_THRESHOLD = 200

# Settings that must be applied when the session is created.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams generate the same code for every micro-batch, and it overflows the default cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
_RUNTIME_CONFIG = {
    # Results do not depend on the time zone, but timestamp display and SQL parsing use it.
    "spark.sql.session.timeZone": "UTC",
    # Optimise skewed joins even if that adds a shuffle or the result is cached.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Use a shuffled hash join to avoid sorting when every partition of one side is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON allows duplicate keys in an object; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. Omit ``master`` under ``spark-submit``."""
    options = {**_STARTUP_CONFIG, **(options or {})}
    builder = SparkSession.builder.appName("skyhex").config(map=options)
    return apply_session_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default runtime config to a session without overriding explicit settings."""
    for name, value in _RUNTIME_CONFIG.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that the session has not already set."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


@contextmanager
def smaller_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily use up to twice as many shuffle partitions, at a third of the advisory size.

    Spark sizes tasks by compressed bytes. Rows that were sorted before a shuffle compress two to
    three times better, so each task would otherwise hold two to three times as many rows.
    """
    original_conf = {
        name: spark.conf.get(name, None)
        for name in (_SHUFFLE_PARTITIONS_SETTING, _PARTITION_SIZE_SETTING)
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    n_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    partition_bytes = parse_bytes(spark.conf.get(_PARTITION_SIZE_SETTING))
    spark.conf.set(
        _SHUFFLE_PARTITIONS_SETTING,
        (
            2 * n_partitions
            if n_partitions > _BYPASS_MERGE_THRESHOLD
            else min(2 * n_partitions, _BYPASS_MERGE_THRESHOLD)
        ),
    )
    spark.conf.set(_PARTITION_SIZE_SETTING, max(1, partition_bytes // 3))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide shared directory configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory
    that lasts for the lifetime of the process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = _get_local_temp_dir().name
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory."""
    spark = rows.sparkSession
    get_shared_dir(spark)
    checkpointed_df = rows.checkpoint()
    # A checkpoint inherits the size estimate of its joins, often terabytes for a few rows. Drop
    # such estimates, or Spark would scan other tables twice to build Bloom filters.
    execution = checkpointed_df._jdf.queryExecution()
    if (
        int(str(execution.analyzed().stats().sizeInBytes()))
        < _UNTRUSTED_SIZE_ESTIMATE_BYTES
    ):
        return checkpointed_df
    create_without_stats = spark._jsparkSession.internalCreateDataFrame
    return DataFrame(
        create_without_stats(execution.toRdd(), checkpointed_df._jdf.schema(), False),
        spark,
    )


def checkpoint_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`checkpoint` on ``rows`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(rows.observe(observation, *metric_cols)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Unlike a checkpoint, this leaves no files behind."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="skyhex-", ignore_cleanup_errors=True)
