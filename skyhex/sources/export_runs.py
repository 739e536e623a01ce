"""Versioned exports, stored in one directory per run: ``run_id=<id>/<table>``."""

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyhex.functions.clock import as_utc
from skyhex.sources.files import HadoopFileSystem
from skyhex.sources.parquet import create_empty_df, read_parquet, write_dataset
from skyhex.tables import Table

RUN_ID_FORMAT = "%Y%m%d_%H%M%S"
_RUN_DIR_PATTERN = re.compile(r"run_id=([0-9]{8}_[0-9]{6})")


def format_run_id(run_time: datetime) -> str:
    """Format ``run_time`` in UTC as a run id. Run ids sort chronologically."""
    return as_utc(run_time).strftime(RUN_ID_FORMAT)


class ExportRuns:
    """Reader and writer for the export runs under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self._files = HadoopFileSystem(spark)

    def write(self, run_id: str, table: Table, df: DataFrame) -> None:
        write_dataset(df, self._folder(run_id), table.name)

    def skip(self, run_id: str, table: Table) -> None:
        """Mark a table as skipped, overwriting any earlier export of it in this run."""
        path = f"{self._folder(run_id)}/{table.name}"
        no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
        create_empty_df(self.spark, table).write.options(**no_success_marker).mode(
            "overwrite"
        ).parquet(path)
        self._files.create_text(
            f"{path}/_SKIPPED", "The warehouse had no such table.\n"
        )

    def has(self, run_id: str, table: Table) -> bool:
        """Return whether the run contains a complete export of the table."""
        return self._files.exists(f"{self._folder(run_id)}/{table.name}/_SUCCESS")

    def read(self, run_id: str, table: Table) -> DataFrame:
        if not self.has(run_id, table):
            raise FileNotFoundError(
                f"Run {run_id} under {self.root} lacks {table.name}."
            )
        return read_parquet(self.spark, table, f"{self._folder(run_id)}/{table.name}")

    def newest(self) -> str:
        """Return the id of the latest run."""
        matches = map(_RUN_DIR_PATTERN.fullmatch, self._files.names_in(self.root))
        run_ids = [match[1] for match in matches if match]
        if not run_ids:
            raise FileNotFoundError(f"There is no exported run under {self.root}.")
        return max(run_ids)

    def _folder(self, run_id: str) -> str:
        dir_name = f"run_id={run_id}"
        if not _RUN_DIR_PATTERN.fullmatch(dir_name):
            raise ValueError(f"{run_id!r} is not a run id.")
        return f"{self.root}/{dir_name}"
