"""Stateful streams that keep recent rows in Spark's state store without losing late data.

Spark silently drops rows older than the watermark. These queries therefore pass their raw input
through alongside the output of their stateful operators, and expose the watermark to each batch.
Jobs rely on the state store for rows after the watermark and reconcile the rest with stored tables.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from skyhex.functions import clock
from skyhex.session import defaults
from skyhex.sources.files import HadoopFileSystem
from skyhex.sources.scratch import scratch
from skyhex.sources.warehouse import Warehouse
from skyhex.streaming.runtime import side_by_side, start_query, demultiplex_batch

_QUERY_STARTUP_CONFIG = {
    # Keep state on executor disks and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A stalled input must not block eviction for the others. Its rows are reconciled on arrival.
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
    # No output waits on the watermark, so eviction can wait for the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of a query that is checkpointed in ``folder``."""

    files: HadoopFileSystem
    folder: str
    number: int

    def horizon(self) -> datetime:
        """Return the event time from which the state store holds every row the query has read.

        It is read from Spark's offset log, so it is the same if the batch is replayed.
        """
        offset_log = self.files.read_text(f"{self.folder}/offsets/{self.number}")
        watermark_ms = json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]
        return clock.EPOCH + timedelta(milliseconds=watermark_ms + 1)

    def previous_note(self) -> dict:
        """Return the metadata saved by the previous batch, or an empty dict if there is none."""
        path = self._note(self.number - 1)
        return json.loads(self.files.read_text(path)) if self.files.exists(path) else {}

    def note(self, **values: object) -> None:
        """Save metadata for the next batch. Replaying this batch does not overwrite it."""
        if not self.files.exists(path := self._note(self.number)):
            self.files.create_text(path, json.dumps(values))

    def _note(self, batch_id: int) -> str:
        return f"{self.folder}/notes/{batch_id}.json"


def apply_watermark(
    rows: DataFrame, time: str, delay: timedelta, *keys: str
) -> DataFrame:
    """Drop rows with a null in ``time`` or any of ``keys``, and apply a watermark of ``delay``.

    These columns are explicitly made non-nullable. The optimizer would infer that in some batches
    but not others, and Spark rejects state schema changes.
    """
    dtypes = {name: rows.schema[name].dataType for name in (time, *keys)}
    non_nullable = {
        name: coalesce(name, lit(0).cast(dtype)) for name, dtype in dtypes.items()
    }
    valid_rows = rows.dropna(subset=list(dtypes)).withColumns(non_nullable)
    return valid_rows.withWatermark(time, clock.interval(delay))


def start_stateful_stream(
    warehouse: Warehouse,
    name: str,
    streams: Sequence[DataFrame],
    batch_handler: Callable[..., None],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Call ``batch_handler`` with each :class:`MicroBatch` and its rows from each stream.

    Otherwise this behaves like :func:`~skyhex.streaming.runtime.start_stream`.
    """
    spark = warehouse.spark
    checkpoint_dir = warehouse.path("streams", name)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Computing the batch updates the state store, so materialize it once. Read it back in the
        # caller's session, because a stateful query's session has adaptive execution disabled.
        with scratch(spark) as stage:
            batch_handler(
                MicroBatch(HadoopFileSystem(spark), checkpoint_dir, batch_id),
                *demultiplex_batch(stage(batch)),
            )

    with defaults(streams[0].sparkSession, _QUERY_STARTUP_CONFIG):
        return start_query(
            side_by_side(streams), "append", checkpoint_dir, process_batch, every
        )
