"""Stream-stream join that matches incoming aircraft states to the nearest weather observation.

A plain interval join compares each aircraft state in a hot cell with every nearby observation, one
state store read at a time. Here both sides are grouped by time bucket, cell shard and salt, which
reduces skew from hub airports. Each group's rows are a single state store value, and one sorted
pass over them finds each aircraft state's nearest observation. Each aircraft state is also sent,
with a null cell, to its aircraft's shard for duplicate detection.
"""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState

from skyhex.functions.clock import EPOCH, timestamp_literal, micros
from skyhex.settings import DEFAULTS
from skyhex.streaming.stateful import apply_watermark

_TIME_BUCKET_DURATION = timedelta(hours=2)
_GROUP_KEYS = ["slice", "shard", "salt"]
# Cap the watermark here because pandas cannot represent much later timestamps.
_MAX_EVENT_TIME = datetime(2262, 1, 1, tzinfo=UTC)


def find_candidate_hits(
    states: DataFrame,
    observations: DataFrame,
    *,
    tolerance: timedelta,
    lateness: timedelta,
    n_salts: int,
    n_shards: int = DEFAULTS.stream_shards,
) -> DataFrame:
    """Return each state's id, key and cell with its nearest observation so far, at ``weather_ts``.

    A match is emitted in the batch in which its second row arrives. The same applies to superseded
    states, which are emitted without weather; see :func:`find_superseded_states`. A time bucket is
    evicted from the state store once the maximum event time is ``lateness + tolerance`` past its end.
    """
    tolerance_us = micros(tolerance)
    bucket_us = micros(_TIME_BUCKET_DURATION)
    weather_columns = [
        name for name in observations.columns if name not in ("cell", "fetched_at")
    ]
    # Each side fills in a placeholder for the other's id, as pandas casts ids with nulls to floats.
    state_rows = states.dropna(subset=["icao24", "ts"]).select(
        *("state_id", "icao24", lit(0).alias("history_id"), lit(True).alias("asks")),
        explode(array_distinct(array("cell", lit(None)))).alias("cell"),
        unix_micros("ts").alias("at"),
        expr(f"unix_micros(ts) div {bucket_us}").alias("slice"),
        pmod(F.hash("icao24", "ts"), lit(n_salts)).alias("salt"),
    )
    buckets = expr(
        f"sequence((at - {tolerance_us}) div {bucket_us}, (at + {tolerance_us}) div {bucket_us})"
    )
    observation_rows = (
        observations.dropna(subset=["cell", "fetched_at"])
        .select("cell", *weather_columns, unix_micros("fetched_at").alias("at"))
        .withColumns({"state_id": lit(0), "asks": lit(False)})
        .withColumn("slice", explode(buckets))
        .withColumn("salt", explode(lit(list(range(n_salts)))))
    )
    shard = pmod(xxhash64(coalesce("cell", "icao24")), lit(n_shards))
    rows = state_rows.unionByName(
        observation_rows, allowMissingColumns=True
    ).withColumn("shard", shard)
    values = rows.drop(*_GROUP_KEYS)
    buffer_schema = to_arrow_schema(values.schema)
    output_schema = values.withColumn("weather_at", col("at")).schema

    def to_arrow_table(pdf: pd.DataFrame) -> pa.Table:
        return pa.table(
            [pa.array(pdf[field.name], field.type) for field in buffer_schema],
            names=buffer_schema.names,
        )

    def match_group(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        if state.hasTimedOut:
            state.remove()
            return
        buffered = [pa.ipc.open_stream(state.get[0]).read_all()] if state.exists else []
        group_rows = pa.concat_tables(
            [*buffered, *map(to_arrow_table, pdf_iter)]
        ).combine_chunks()
        _buffer_in_state(
            state, group_rows, until_ms=(int(key[0]) + 1) * bucket_us // 1000
        )
        if new_matches := _find_new_matches(
            group_rows, sum(map(len, buffered)), tolerance_us
        ):
            yield new_matches.to_pandas(use_threads=False)

    if rows.isStreaming:
        min_time = timestamp_literal(EPOCH)
        max_time = timestamp_literal(_MAX_EVENT_TIME)
        event_time = least(greatest(timestamp_micros("at"), min_time), max_time)
        watermarked = apply_watermark(
            rows.withColumn("time", event_time),
            "time",
            lateness + tolerance,
            *_GROUP_KEYS,
        )
        matches = watermarked.groupBy(_GROUP_KEYS).applyInPandasWithState(
            match_group, output_schema, "rows binary", "append", "EventTimeTimeout"
        )
    else:
        matches = rows.groupBy(_GROUP_KEYS).applyInPandas(
            lambda pdf: _find_new_matches(
                to_arrow_table(pdf), 0, tolerance_us
            ).to_pandas(),
            output_schema,
        )
    return matches.select(
        *(
            "state_id",
            "icao24",
            timestamp_micros("at").alias("ts"),
            "cell",
            *weather_columns,
        ),
        when(~col("asks"), timestamp_micros("weather_at")).alias("weather_ts"),
    )


def find_superseded_states(candidates: DataFrame) -> DataFrame:
    """Return the states from :func:`find_candidate_hits` whose key also occurs with a lower id."""
    return candidates.where(isnull("weather_ts")).select("state_id", "icao24", "ts")


def _buffer_in_state(state: GroupState, rows: pa.Table, until_ms: int) -> None:
    """Buffer a group's rows in the state store until the watermark passes ``until_ms``."""
    if until_ms > state.getCurrentWatermarkMs():
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_table(rows)
        state.update((sink.getvalue().to_pybytes(),))
        state.setTimeoutTimestamp(until_ms)
    elif state.exists:
        state.remove()


def _find_new_matches(rows: pa.Table, n_buffered: int, tolerance_us: int) -> pa.Table:
    """Pair each state with its nearest observation or with the duplicate that supersedes it.

    Pairs in which both rows were already buffered are skipped.
    """
    pairs = np.hstack(
        [_match_nearest_observations(rows, tolerance_us), _match_duplicates(rows)]
    )
    states, matches = map(rows.take, pairs[:, pairs.max(axis=0) >= n_buffered])
    columns = dict(zip(rows.column_names, matches.columns)) | {
        "weather_at": matches["at"]
    }
    return pa.table(
        columns | {name: states[name] for name in ("state_id", "icao24", "at")}
    )


def _match_nearest_observations(rows: pa.Table, tolerance_us: int) -> np.ndarray:
    """Return the row indices of matched states and their nearest observations within tolerance."""
    cells = _dictionary_encode(rows["cell"])
    times, is_state, ids = (
        rows[name].to_numpy() for name in ("at", "asks", "history_id")
    )
    # On timestamp ties, the backward search finds the highest id and the forward search the lowest.
    order = np.lexsort((ids, is_state, times, cells))
    state_idx = order[is_state[order]]
    obs_idx = np.append(order[~is_state[order]], -1)
    n_preceding = np.cumsum(~is_state[order])[is_state[order]]
    neighbors = obs_idx[np.stack([n_preceding - 1, n_preceding])]
    is_same_cell = (neighbors >= 0) & (cells[neighbors] == cells[state_idx])
    prev_gap, next_gap = np.where(
        is_same_cell, abs(times[neighbors] - times[state_idx]), tolerance_us + 1
    )
    return np.stack([state_idx, np.where(prev_gap <= next_gap, *neighbors)])[
        :, np.minimum(prev_gap, next_gap) <= tolerance_us
    ]


def _match_duplicates(rows: pa.Table) -> np.ndarray:
    """Return the row indices of superseded states and of the lowest-id states with the same key."""
    candidates = np.flatnonzero(rows["cell"].is_null().to_numpy())
    times, ids = (rows[name].to_numpy() for name in ("at", "state_id"))
    aircraft = _dictionary_encode(rows["icao24"])
    order = candidates[
        np.lexsort((ids[candidates], times[candidates], aircraft[candidates]))
    ]
    is_first = (np.diff(aircraft[order], prepend=-1) != 0) | (
        np.diff(times[order], prepend=0) != 0
    )
    first_idx = order[is_first][np.cumsum(is_first) - 1]
    return np.stack([order, first_idx])[:, ids[order] > ids[first_idx]]


def _dictionary_encode(strings: pa.ChunkedArray) -> np.ndarray:
    return (
        strings.combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
