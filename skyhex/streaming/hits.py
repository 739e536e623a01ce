"""Streaming jobs that produce hits and derive aggregates and alerts from them."""

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, window
from pyspark.sql.streaming import StreamingQuery

from skyhex.analytics.flights import precipitation_entries
from skyhex.curation.hits import (
    LINEAGE_COLUMNS,
    merge_hits_with_lineage,
    nearest_weather_order,
    nearest_weather,
    hits_with_lineage,
)
from skyhex.curation.states import deduplicate_states
from skyhex.curation.weather import observations
from skyhex.functions import clock
from skyhex.functions.payload import with_payload_fields
from skyhex.operators.keyed import anti_join, first_per_key, semi_join
from skyhex.operators.ranking import with_share
from skyhex.session import cached
from skyhex.settings import DEFAULTS, Settings
from skyhex.sources.scratch import Stage, scratch
from skyhex.sources.warehouse import Warehouse, collect_distinct_hours
from skyhex.streaming.interval_join import find_superseded_states, find_candidate_hits
from skyhex.streaming.journal import NewRows, arriving, define_journal, expand_hours
from skyhex.streaming.runtime import Followed, Source, start_stream
from skyhex.streaming.stateful import MicroBatch, start_stateful_stream
from skyhex.tables import (
    BY_DAY,
    BY_HOUR,
    HITS,
    STATES,
    WEATHER_CURRENT,
    WEATHER_HISTORY,
    Table,
)

# Hits with their source snapshot lineage, used to deduplicate across batches. Readers that do not
# request the lineage columns see the regular table.
HITS_WITH_LINEAGE = replace(HITS, columns={**HITS.columns, **LINEAGE_COLUMNS})

NEAREST_HITS = Table(
    "nearest_hits",
    HITS.pick(*HITS.key)
    | {"history_id": "bigint", "weather_ts": "timestamp", "label": "string"},
    key=STATES.key,
    time="ts",
    layout=BY_HOUR,
)
NEAREST_HITS_WITH_LINEAGE = replace(
    NEAREST_HITS, columns={**NEAREST_HITS.columns, "state_id": "bigint"}
)
WINDOW_COUNTS = Table(
    "weather_mix_windows",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "label": "string",
        "n_hits": "bigint",
    },
    key=("window_start", "label"),
)
PRECIPITATION_ALERTS = Table(
    "precipitation_alerts",
    HITS.pick(*HITS.key) | {"label": "string", "previous_label": "string"},
    key=STATES.key,
    time="ts",
    layout=BY_HOUR,
)

SEEN_STATES = define_journal(STATES, "seen_states", "state_id", "icao24", "ts", "cell")
SEEN_WEATHER = define_journal(
    WEATHER_HISTORY,
    "seen_observations",
    "history_id",
    "cell",
    "fetched_at",
    label="string",
)
SEEN_HITS = define_journal(HITS, "seen_hits", "hit_id", *HITS.key, condition="string")
# Duplicate states, superseded by one with the same aircraft and timestamp and a lower ID.
SUPERSEDED_STATES = replace(
    define_journal(STATES, "beaten_states", "state_id", *STATES.key), layout=BY_DAY
)


class _Sides(NamedTuple):
    states: DataFrame
    weather: DataFrame

    def split_at(self, cutoff: datetime) -> list["_Sides"]:
        states_df, weather_df = self
        return [
            _Sides(
                states_df.filter(predicate("ts", cutoff)),
                weather_df.filter(predicate("fetched_at", cutoff)),
            )
            for predicate in (clock.before, clock.since)
        ]


class _MatchResults(NamedTuple):
    """Candidate matches between states and observations, and states found to be superseded."""

    candidates: DataFrame
    beaten: DataFrame


def stream_hits(
    warehouse: Warehouse,
    states: Source,
    history: Source,
    settings: Settings = DEFAULTS,
    *,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain ``nearest_hits``, matching each state to the nearest observation received so far.

    On-time rows are matched in a watermarked interval join and only appended to the journals.
    Rows more than ``stream_lateness`` behind the latest event time are matched against the
    journals, so either stream may run ahead. All rows from a followed table take the late-data
    path, since they are not available until their batch runs.
    """
    tolerance = settings.match_tolerance
    lateness = settings.stream_lateness
    states = states.select(*SEEN_STATES.columns)

    def prepare_join_inputs(states_df: DataFrame, history_df: DataFrame) -> _Sides:
        observations_df = observations(history_df, "label").select(
            *SEEN_WEATHER.columns
        )
        return _Sides(states_df.dropna(subset="icao24"), observations_df)

    def match_and_upsert(
        late: _Sides, on_time: _Sides, join_results: _MatchResults | None = None
    ) -> None:
        with (
            arriving(warehouse[SEEN_STATES], late.states) as late_states,
            arriving(warehouse[SEEN_WEATHER], late.weather) as late_weather,
            scratch(warehouse.spark) as materialize,
        ):
            results = [join_results] if join_results else []
            if late_states.hours or late_weather.hours:
                results.append(
                    _rematch_late_rows(
                        late_states, late_weather, on_time, tolerance, materialize
                    )
                )
            if results:
                matches = _MatchResults(
                    *(reduce(DataFrame.unionByName, dfs) for dfs in zip(*results))
                )
                _upsert_nearest_hits(warehouse, matches)

    def process_followed_batch(*batch_dfs: DataFrame) -> None:
        batch_inputs = prepare_join_inputs(*batch_dfs)
        match_and_upsert(
            late=batch_inputs, on_time=_Sides(*(df.limit(0) for df in batch_inputs))
        )

    def process_joined_batch(batch: MicroBatch, *batch_dfs: DataFrame) -> None:
        # A row is on time if all of its potential matches are still in the state store.
        late, on_time = _Sides(*batch_dfs[:2]).split_at(batch.horizon() + tolerance)
        joined_df = batch_dfs[2]
        match_and_upsert(
            late,
            on_time,
            _MatchResults(
                joined_df.dropna(subset="weather_ts"), find_superseded_states(joined_df)
            ),
        )
        warehouse[SEEN_WEATHER].append(on_time.weather)
        warehouse[SEEN_STATES].append(on_time.states)

    if isinstance(states, Followed) or isinstance(history, Followed):
        return start_stream(
            warehouse, "nearest_hits", [states, history], process_followed_batch, every
        )
    join_inputs = prepare_join_inputs(states, history)
    join_options = {
        "n_salts": settings.stream_salts,
        "n_shards": settings.stream_shards,
    }
    streams = [
        *join_inputs,
        find_candidate_hits(
            *join_inputs, tolerance=tolerance, lateness=lateness, **join_options
        ),
    ]
    return start_stateful_stream(
        warehouse, "nearest_hits", streams, process_joined_batch, every
    )


def _rematch_late_rows(
    late_states: NewRows,
    late_weather: NewRows,
    on_time: _Sides,
    tolerance: timedelta,
    materialize: Stage,
) -> _MatchResults:
    """Match late states, and rematch any states that late weather observations could affect."""
    hours = late_states.hours | expand_hours(late_weather.hours, tolerance)
    states_df = (
        late_states.journal.read(hours=hours)
        .union(late_states.news)
        .union(on_time.states)
    )
    affected_df = late_weather.near_news(
        states_df, "cell", "ts", tolerance, steps=(-1, 0, 1)
    )
    candidates_df = materialize(
        semi_join(states_df, affected_df.union(late_states.news), STATES.key)
    )
    stored_weather_df = late_weather.journal.read(hours=expand_hours(hours, tolerance))
    weather_df = stored_weather_df.union(late_weather.news).union(on_time.weather)
    superseded_df = anti_join(
        candidates_df, deduplicate_states(candidates_df), "state_id"
    ).drop("cell")
    return _MatchResults(
        materialize(nearest_weather(candidates_df, weather_df, tolerance=tolerance)),
        materialize(superseded_df),
    )


def _upsert_nearest_hits(warehouse: Warehouse, matches: _MatchResults) -> None:
    """Merge match results into the stored hits. The merge is idempotent and order-independent."""
    hits_table = warehouse[NEAREST_HITS_WITH_LINEAGE]
    superseded_table = warehouse[SUPERSEDED_STATES]
    affected_keys_df = matches.candidates.select(*STATES.key).union(
        matches.beaten.select(*STATES.key)
    )
    if not (hours := collect_distinct_hours(affected_keys_df, "ts")):
        return
    if not matches.beaten.isEmpty():
        superseded_table.append_absent(matches.beaten, hours=hours)

    existing_df = hits_table.read(hours=hours)
    affected_hits_df = semi_join(existing_df, affected_keys_df, STATES.key).withColumn(
        "is_stored", lit(True)
    )
    candidates_df = affected_hits_df.unionByName(
        matches.candidates.withColumn("is_stored", lit(False))
    )
    valid_df = anti_join(candidates_df, superseded_table.read(hours=hours), "state_id")
    nearest_df = first_per_key(
        valid_df, STATES.key, "state_id", *nearest_weather_order(), desc("is_stored")
    )
    deletes_df = semi_join(existing_df, matches.beaten, "state_id")
    with cached(nearest_df.filter(~col("is_stored"))) as updates_df:
        hits_table.upsert(updates_df, deleting=deletes_df, hours=hours)


def stream_latest_hits(
    warehouse: Warehouse,
    snapshots: Source,
    settings: Settings = DEFAULTS,
    *,
    now: datetime | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Join each incoming region snapshot with fresh current weather and upsert the hits.

    Freshness is measured from each batch's processing time, or from ``now`` if provided.
    Snapshots may arrive in any order.
    """
    hits_table = warehouse[HITS_WITH_LINEAGE]

    def process_batch(batch_df: DataFrame) -> None:
        weather_df = warehouse[WEATHER_CURRENT].read()
        grid = warehouse.grid_of(WEATHER_CURRENT, HITS)
        with scratch(warehouse.spark) as materialize:
            hits_df = materialize(
                hits_with_lineage(
                    batch_df, weather_df, now or clock.utc_now(), settings, grid
                )
            )
            if hours := collect_distinct_hours(hits_df, "ts"):
                hits_table.upsert(
                    materialize(
                        merge_hits_with_lineage(hits_df, hits_table.read(hours=hours))
                    ),
                    hours=hours,
                )

    return start_stream(warehouse, "latest_hits", [snapshots], process_batch, every)


def stream_weather_mix(
    warehouse: Warehouse,
    hits: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    slide: timedelta = timedelta(minutes=15),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain ``weather_mix_windows``, the hit counts per label over sliding windows.

    The running counts are kept in Spark's state store and never evicted, so late hits are still
    counted. State grows by only a few labels per window.
    """
    window_duration, slide_duration = map(clock.interval, (settings.hit_window, slide))
    counts_df = (
        with_payload_fields(hits, "label")
        .groupBy(window("ts", window_duration, slide_duration), "label")
        .count()
        .select("window.start", "window.end", "label", "count")
        .toDF(*WINDOW_COUNTS.columns)
    )

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df) as updates_df:
            warehouse[WINDOW_COUNTS].upsert(updates_df)

    return start_stream(warehouse, "weather_mix", [counts_df], process_batch, every)


def windowed_weather_mix(warehouse: Warehouse) -> DataFrame:
    """Read the counts from :func:`stream_weather_mix` and add each label's ``share`` per window."""
    return with_share(warehouse[WINDOW_COUNTS].read(), "n_hits", "window_start")


def stream_bad_weather_entries(
    warehouse: Warehouse,
    hits: Source,
    settings: Settings = DEFAULTS,
    *,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain ``precipitation_alerts``, with one alert each time an aircraft enters precipitation.

    A late hit can raise an alert, and can update or retract the one that follows it.
    """
    alerts_table = warehouse[PRECIPITATION_ALERTS]
    leg_gap = settings.leg_gap

    def recompute_alerts(new_hits: NewRows) -> None:
        filter_near_new_hits = partial(
            new_hits.near_news, key="icao24", time="ts", width=leg_gap
        )
        hours = expand_hours(new_hits.hours, 2 * leg_gap)
        nearby_hits_df = filter_near_new_hits(
            new_hits.journal.read(hours=hours), steps=(-1, 0, 1)
        )
        entries_df = precipitation_entries(
            nearby_hits_df.union(new_hits.news), settings
        )
        stale_df = filter_near_new_hits(alerts_table.read(hours=hours), steps=(0, 1))
        with scratch(warehouse.spark) as materialize:
            alerts_table.upsert(
                materialize(filter_near_new_hits(entries_df, steps=(0, 1))),
                deleting=stale_df,
                hours=hours,
            )

    def process_batch(batch_df: DataFrame) -> None:
        labelled_df = with_payload_fields(batch_df, "condition")
        with arriving(warehouse[SEEN_HITS], labelled_df) as new_hits:
            if new_hits.hours:
                recompute_alerts(new_hits)

    projected_hits = hits.select("hit_id", *HITS.key, "weather")
    return start_stream(
        warehouse, "precipitation_alerts", [projected_hits], process_batch, every
    )
