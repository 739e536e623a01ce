"""Checkpointed corpus pipelines that resume after the last completed stage."""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skyhex.llm.staging import StagingArea, stage
from skyhex.sources.files import HadoopFileSystem

Step = Callable[[SparkSession, DataFrame, str], DataFrame]


class FinishedStage(NamedTuple):
    """A completed stage that read Parquet table ``source`` and wrote ``n_rows`` to ``table``."""

    name: str
    source: str
    table: str
    n_rows: int


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Step]], data_dir: str, run_dir: str
) -> list[FinishedStage]:
    """Run the stages on the documents in ``data_dir``, checkpointing each result in ``run_dir``.

    A stage is complete once its marker file ``<number>-<name>.json`` exists, and is then skipped.
    Each attempt writes to a unique path, so partial output from an interrupted attempt is neither
    read nor deleted.

    Raises ``ValueError`` if a completed stage's input path has changed. Changes to the documents
    themselves or to a stage's code are not detected and require a new ``run_dir``.
    """
    fs, checkpoints = HadoopFileSystem(spark), []
    run_dir = fs.absolute(run_dir)
    source = fs.absolute(f"{data_dir}/documents.parquet")
    for stage_number, (name, step) in enumerate(stages, 1):
        stage_dir = f"{run_dir}/{stage_number}-{name}"
        if fs.exists(marker_path := f"{stage_dir}.json"):
            checkpoint = FinishedStage(**json.loads(fs.read_text(marker_path)))
            if checkpoint.source != source:
                raise ValueError(
                    f"{stage_dir} was made from {checkpoint.source}, not from {source}."
                )
        else:
            output_path = f"{stage_dir}/{uuid.uuid4().hex}"
            with StagingArea(spark) as staging, staging.catching():
                output_df = stage(
                    step(spark, spark.read.parquet(source), data_dir), output_path
                )
            checkpoint = FinishedStage(name, source, output_path, output_df.count())
            fs.create_text(marker_path, json.dumps(checkpoint._asdict()))
        checkpoints.append(checkpoint)
        source = checkpoint.table
    return checkpoints
