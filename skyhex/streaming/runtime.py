"""Helpers for reading tables as streams and running a function on each micro-batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct, substring_index
from pyspark.sql.streaming import StreamingQuery

from skyhex.sources.files import HadoopFileSystem
from skyhex.sources.versions import get_versions_dir
from skyhex.sources.warehouse import StoredTable, Warehouse
from skyhex.tables import Table

_GLOB_ESCAPES = str.maketrans({char: f"\\{char}" for char in "\\{}[]*?,"})


def read_stream(
    spark: SparkSession,
    table: Table,
    path: str,
    *,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files under ``path``, oldest first, using the table's declared schema."""
    if HadoopFileSystem(spark).is_file(path):
        # A file source requires a directory or a glob, so express a single file as a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name.translate(_GLOB_ESCAPES)}}}"
    reader = spark.readStream.format(file_format).schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("recursiveFileLookup", True).load(path)


@dataclass(frozen=True)
class Followed:
    """A stored table used as a streaming source; see :func:`follow`."""

    stored: StoredTable
    columns: tuple[str, ...] = ("*",)

    def select(self, *columns: str) -> "Followed":
        return replace(self, columns=columns)

    def commits(self) -> DataFrame:
        """Return a stream of the table's version numbers."""
        files = self.stored.spark.readStream.text(get_versions_dir(self.stored.folder))
        version = substring_index("_metadata.file_name", ".", 1).cast("bigint")
        return files.select(version.alias("number"))

    def rows_of(self, commits: DataFrame) -> DataFrame:
        min_version, max_version = commits.agg(F.min("number"), F.max("number")).first()
        return self.stored.written_between(min_version or 1, max_version or 0).select(
            *self.columns
        )


Source = DataFrame | Followed


def follow(table: StoredTable) -> Followed:
    """Return a streaming source of a table's current rows and all subsequent commits.

    The stream reads the table's version files, so it never sees an uncommitted write or a row
    that was deleted before being read. Rows are redelivered when their hour is rewritten, which is
    safe for jobs that ignore duplicates, but not for jobs that count them.
    """
    return Followed(table)


def start_stream(
    warehouse: Warehouse,
    name: str,
    sources: Sequence[Source],
    batch_handler: Callable[..., None],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with a micro-batch from each source.

    ``every`` is the trigger interval. Without it, the query processes the available data and stops.
    It is checkpointed in the warehouse under ``name``, so a restart resumes where it left off.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        source_batches = zip(sources, demultiplex_batch(batch))
        batch_handler(
            *(
                source.rows_of(rows) if isinstance(source, Followed) else rows
                for source, rows in source_batches
            )
        )

    streams = [
        source.commits() if isinstance(source, Followed) else source
        for source in sources
    ]
    return start_query(
        side_by_side(streams),
        "update",
        warehouse.path("streams", name),
        process_batch,
        every,
    )


def side_by_side(streams: Sequence[DataFrame]) -> DataFrame:
    """Union several streams into one, with a struct column for each stream's rows."""
    packed = (
        stream.select(struct("*").alias(f"source_{i}"))
        for i, stream in enumerate(streams)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), packed)


def demultiplex_batch(batch: DataFrame) -> list[DataFrame]:
    """Split a batch from :func:`side_by_side` into one DataFrame per input stream."""
    return [
        batch.filter(isnotnull(column)).select(f"{column}.*")
        for column in batch.columns
    ]


def start_query(
    stream: DataFrame,
    output_mode: str,
    checkpoint_dir: str,
    batch_handler: Callable[[DataFrame, int], None],
    every: timedelta | None,
) -> StreamingQuery:
    trigger = {"availableNow": True}
    if every is not None:
        trigger = {
            "processingTime": f"{every // timedelta(milliseconds=1)} milliseconds"
        }
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(batch_handler).trigger(**trigger).start()
