"""Streaming jobs that derive aircraft states from snapshots, and flight legs from states."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from skyhex.analytics.flights import leg_progress
from skyhex.curation.states import is_late, state_keys, states_from_snapshots
from skyhex.functions import clock
from skyhex.jobs.outcome import log
from skyhex.operators.keyed import anti_join, lookup_join, semi_join
from skyhex.settings import DEFAULTS, Settings
from skyhex.sources.scratch import scratch
from skyhex.sources.warehouse import StoredTable, Warehouse, collect_distinct_hours
from skyhex.streaming.journal import NewRows, arriving, define_journal
from skyhex.streaming.runtime import Followed, Source, start_stream
from skyhex.streaming.stateful import MicroBatch, start_stateful_stream, apply_watermark
from skyhex.tables import BY_HOUR, STATES, TILE_SNAPSHOTS, Table

SKIPPED_SNAPSHOTS = Table(
    "skipped_snapshots",
    TILE_SNAPSHOTS.pick("snapshot_id", "tile_id", "fetched_at", "epoch_s")
    | {"reason": "string"},
    key=("snapshot_id",),
)
FLIGHT_LEGS = Table(
    "flight_legs",
    {
        "icao24": "string",
        "leg_start": "timestamp",
        "leg_end": "timestamp",
        "n_states": "bigint",
        "n_airborne": "bigint",
        "last_cell": "string",
    },
    key=("icao24", "leg_start"),
    time="leg_end",
    layout=BY_HOUR,
)
SEEN_LEG_STATES = define_journal(
    STATES, "seen_leg_states", "state_id", *STATES.key, "cell", "on_ground"
)


def stream_states(
    warehouse: Warehouse,
    snapshots: Source,
    settings: Settings = DEFAULTS,
    *,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append deduplicated states from incoming tile snapshots to the aircraft states table.

    Spark's state store holds the keys from the last ``stream_lateness``, so an on-time batch does
    not read the table. It is only checked for older states and for time ranges written by another
    job or an interrupted batch. Snapshots with no valid timestamp (``timeless``) or that were
    fetched too late (``late``) go to ``skipped_snapshots``.
    """
    states_table = warehouse[STATES]
    snapshot_time = clock.from_epoch_seconds("epoch_s")
    skip_reason = when(snapshot_time.isNull(), "timeless").when(
        is_late(settings.snapshot_window), "late"
    )

    def append_new_states(
        batch: DataFrame, in_dedup_window: Column, new_keys: DataFrame
    ) -> None:
        skipped = batch.withColumn("reason", skip_reason).dropna(subset="reason")
        n_skipped = (
            0
            if skipped.isEmpty()
            else warehouse[SKIPPED_SNAPSHOTS].append_absent(skipped)
        )
        valid = batch.filter(skip_reason.isNull()).withColumn("taken", snapshot_time)
        recent = valid.filter(in_dedup_window)
        older = valid.filter(~in_dedup_window)
        extract_states = partial(states_from_snapshots, grid=warehouse.grid_of(STATES))
        new_states = semi_join(extract_states(recent), new_keys, STATES.key)
        if hours := collect_distinct_hours(older, "taken"):
            new_states = new_states.union(
                anti_join(
                    extract_states(older), states_table.read(hours=hours), STATES.key
                )
            )
        log.info(
            "stream_states: appended=%d, skipped_snapshots=%d",
            states_table.append(new_states),
            n_skipped,
        )

    def process_stateless_batch(rows: DataFrame) -> None:
        append_new_states(
            rows, in_dedup_window=lit(False), new_keys=state_keys(rows).limit(0)
        )

    def process_stateful_batch(
        batch: MicroBatch, rows: DataFrame, new_keys: DataFrame
    ) -> None:
        cutoff_us = _get_external_writes_cutoff(states_table, **batch.previous_note())
        dedup_start = max(
            batch.horizon(), clock.EPOCH + timedelta(microseconds=cutoff_us)
        )
        append_new_states(rows, clock.since("taken", dedup_start), new_keys)
        batch.note(version=states_table.version().number, others_until=cutoff_us)

    if isinstance(snapshots, Followed):
        return start_stream(
            warehouse, "states", [snapshots], process_stateless_batch, every
        )
    keys = state_keys(snapshots.filter(skip_reason.isNull()))
    new_keys = apply_watermark(
        keys, "ts", settings.stream_lateness, "icao24"
    ).dropDuplicates()
    return start_stateful_stream(
        warehouse, "states", [snapshots, new_keys], process_stateful_batch, every
    )


def _get_external_writes_cutoff(
    table: StoredTable, version: int = 0, others_until: int = 0
) -> int:
    """Return the event time in microseconds from which all states came from completed batches.

    ``version`` and ``others_until`` are the table version and cutoff saved by the last such batch.
    """
    if (latest_version := table.version().number) == version:
        return others_until
    end_us = (
        table.written_between(version + 1, latest_version)
        .agg(F.max(unix_micros("ts")) + 1)
        .first()[0]
    )
    return max(others_until, end_us or 0)


def stream_flight_legs(
    warehouse: Warehouse,
    states: Source,
    settings: Settings = DEFAULTS,
    *,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally update ``flight_legs``, including open legs. A late state may merge two legs.

    States that extend a leg are added to its stored totals. A leg is recomputed from the journal
    only when a new state falls within or before it.
    """
    legs_table = warehouse[FLIGHT_LEGS]
    max_gap = settings.leg_gap

    def get_time_spans(rows: DataFrame, start: str, end: str) -> DataFrame:
        return rows.groupBy("icao24").agg(
            F.min(start).alias("since"), F.max(end).alias("until")
        )

    def update_legs(new_rows: NewRows) -> None:
        new_spans = get_time_spans(new_rows.news, "ts", "ts")
        recent_legs = lookup_join(
            legs_table.read(since=new_rows.start - max_gap),
            new_spans,
            "icao24",
            "inner",
        )
        gap_us = greatest(
            clock.micros_between("leg_end", "since"),
            clock.micros_between("until", "leg_start"),
        )
        with scratch(warehouse.spark) as stage:
            affected_legs = stage(recent_legs.filter(gap_us <= clock.micros(max_gap)))
            is_continued = col("leg_end") < col("since")
            spans = get_time_spans(
                affected_legs.filter(~is_continued), "leg_start", "leg_end"
            )
            new_legs = leg_progress(new_rows.replay(spans, "icao24"), settings)
            legs_table.upsert(
                stage(
                    _merge_continued_legs(new_legs, affected_legs.filter(is_continued))
                ),
                deleting=affected_legs,
            )

    def process_batch(batch: DataFrame) -> None:
        with arriving(
            warehouse[SEEN_LEG_STATES], batch.dropna(subset="icao24")
        ) as new_rows:
            if new_rows.hours:
                update_legs(new_rows)

    source = states.select(*SEEN_LEG_STATES.columns)
    return start_stream(warehouse, "flight_legs", [source], process_batch, every)


def _merge_continued_legs(legs: DataFrame, existing_legs: DataFrame) -> DataFrame:
    """Merge each leg with the existing leg it continues, matching ``leg_start`` to ``since``."""
    previous = existing_legs.select(
        "icao24", col("since").alias("leg_start"), struct("*").alias("old")
    )
    return legs.join(previous, list(FLIGHT_LEGS.key), "left").select(
        "icao24",
        coalesce("old.leg_start", "leg_start").alias("leg_start"),
        "leg_end",
        *(
            (col(name) + zeroifnull(f"old.{name}")).alias(name)
            for name in ("n_states", "n_airborne")
        ),
        coalesce("last_cell", "old.last_cell").alias("last_cell"),
    )
