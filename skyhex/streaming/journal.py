"""Journals that record the rows a stream has processed, with only the columns it needs later."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, sequence

from skyhex.functions import clock
from skyhex.jobs.outcome import log
from skyhex.operators.keyed import anti_join, lookup_join, semi_join
from skyhex.sources.scratch import scratch
from skyhex.sources.warehouse import StoredTable, collect_distinct_hours
from skyhex.tables import BY_DAY, BY_HOUR, Table


def define_journal(table: Table, name: str, *columns: str, **derived: str) -> Table:
    """Define a journal from a subset of a table's columns, plus ``derived`` columns and types.

    The journal is keyed by the row id if it is included, and otherwise by all of ``columns``.
    """
    key = (table.row_id,) if table.row_id in columns else columns
    column_types = table.pick(*columns) | derived
    return Table(name, column_types, key, time=table.time, layout=BY_HOUR)


def define_late_rows_table(journal: Table) -> Table:
    """Define the quarantine table for rows that are older than the journal's horizon on arrival."""
    return replace(journal, name=f"too_old_for_{journal.name}", layout=BY_DAY)


def get_horizon(journal: StoredTable) -> datetime | None:
    """Return the time before which the journal lacks the history to process a row, if set."""
    horizon = journal.version().properties.get("horizon")
    return datetime.fromisoformat(horizon) if horizon else None


def advance_horizon(journal: StoredTable, horizon: datetime) -> None:
    """Move the journal's horizon forward, never back. Call this before expiring any rows."""
    horizon = clock.as_utc(horizon)
    journal.set_properties(
        horizon=max(horizon, get_horizon(journal) or horizon).isoformat()
    )


@dataclass(frozen=True)
class NewRows:
    """The rows of a batch that are not yet in the journal, and their hour partitions."""

    journal: StoredTable
    news: DataFrame
    hours: set[int]

    @property
    def start(self) -> datetime:
        """The start of the earliest hour that contains new rows."""
        return clock.start_of_hour(min(self.hours))

    def replay(self, spans: DataFrame, key: str) -> DataFrame:
        """Return the new rows plus the journal rows within each key's time range.

        ``spans`` gives the range per key, from ``since`` to ``until`` inclusive. Only the hour
        partitions that the spans cover are read.
        """
        span_hours = sequence(
            *(clock.time_bucket(bound, clock.HOUR) for bound in ("since", "until"))
        )
        hours = {
            hour for (hour,) in spans.select(explode(span_hours)).distinct().collect()
        }
        journal_rows = lookup_join(self.journal.read(hours=hours), spans, key, "inner")
        in_span = col(self.journal.table.time).between(col("since"), col("until"))
        return journal_rows.filter(in_span).select(*self.news.columns).union(self.news)

    def near_news(
        self,
        rows: DataFrame,
        key: str,
        time: str,
        width: timedelta,
        steps: Sequence[int],
    ) -> DataFrame:
        """Return rows offset by any of ``steps`` time buckets from a new row with the same key."""
        new_row_bucket = clock.time_bucket(self.journal.table.time, width)
        buckets = explode(array(*(new_row_bucket + step for step in steps))).alias(
            "_slice"
        )
        bucketed = rows.withColumn("_slice", clock.time_bucket(time, width))
        return semi_join(
            bucketed, self.news.select(key, buckets), [key, "_slice"]
        ).drop("_slice")


@contextmanager
def arriving(journal: StoredTable, batch: DataFrame) -> Iterator[NewRows]:
    """Yield a batch's new rows, and append them to the journal once the block succeeds.

    Because the journal is written last, an interrupted batch still counts as new when replayed.
    Redelivered rows are never reprocessed. Rows older than the journal's horizon could be either
    new or redelivered, and lack the history needed to process them, so they are quarantined.
    """
    table = journal.table
    rows = batch.filter(batch[table.time].isNotNull()).select(*table.columns)
    if horizon := get_horizon(journal):
        late_rows = rows.filter(clock.before(table.time, horizon))
        if hours := collect_distinct_hours(late_rows, table.time):
            quarantine = journal.warehouse[define_late_rows_table(table)]
            n_rows = quarantine.append_absent(late_rows, hours=hours)
            log.warning("Set %d rows aside in %s.", n_rows, quarantine.folder)
        rows = rows.filter(clock.since(table.time, horizon))
    if journal.exists():
        if not (hours := collect_distinct_hours(rows, table.time)):
            yield NewRows(journal, rows.limit(0), hours)
            return
        rows = anti_join(rows, journal.read(hours=hours), table.key)
    with scratch(journal.spark) as stage:
        staged_rows = stage(rows)
        new_rows = NewRows(
            journal, staged_rows, collect_distinct_hours(staged_rows, table.time)
        )
        yield new_rows
        if new_rows.hours:
            journal.append(staged_rows)


def expand_hours(hours: set[int], margin: timedelta) -> set[int]:
    """Return the hours that contain any time within ``margin`` of the given hours."""
    margin_hours = math.ceil(margin / clock.HOUR)
    return {
        hour + offset
        for hour in hours
        for offset in range(-margin_hours, margin_hours + 1)
    }
