"""Test helpers for inspecting Spark query plans and collecting I/O and shuffle metrics."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skyhex.session import apply_session_defaults


class ShuffleMetrics(NamedTuple):
    n_rows: int
    n_bytes: int


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_io_row_counts(spark: SparkSession, job_group: object) -> tuple[int, int]:
    """Return total rows read and written by a finished job group, such as a streaming query run."""
    stages = _get_job_group_stages(spark, job_group)
    return sum(s.inputRecords() for s in stages), sum(s.outputRecords() for s in stages)


def measure_shuffle_write(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Run ``action`` and return the total shuffle rows and bytes written by its jobs."""
    stage_metrics = [
        (s.shuffleWriteRecords(), s.shuffleWriteBytes())
        for s in _run_and_get_stages(spark, action)
    ]
    return ShuffleMetrics(*map(sum, zip(*stage_metrics)))


def measure_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of rows its jobs read from tables."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def measure_max_task_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the maximum number of shuffle rows read by a single task."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    max_rows = 0
    for stage in _run_and_get_stages(spark, action):
        tasks = status_store.taskList(
            stage.stageId(), stage.attemptId(), 2**31 - 1
        ).iterator()
        while tasks.hasNext():
            max_rows = max(
                max_rows,
                tasks.next().taskMetrics().get().shuffleReadMetrics().recordsRead(),
            )
    return max_rows


def with_one_shuffle_partition(spark: SparkSession) -> SparkSession:
    """Return a new session with one shuffle partition to simulate severe under-partitioning."""
    session = apply_session_defaults(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return _get_job_group_stages(spark, job_group)


def _get_job_group_stages(spark: SparkSession, job_group: object) -> list:
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(job_group)))
    # Spark evicts skipped stages from the status store early, so their info may be missing.
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def measure_scan_output_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows output by its scans."""
    sc = df.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        df.write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return get_io_row_counts(df.sparkSession, job_group)[0]
