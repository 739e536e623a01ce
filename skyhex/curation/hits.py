"""Build hits: aircraft states joined with the weather in their cell."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    max_by,
    min_by,
    struct,
    when,
)

from skyhex.curation.states import deduplicate_states, flatten_objects
from skyhex.curation.weather import fresh_weather, observations
from skyhex.functions import clock
from skyhex.functions.geo import is_valid_position
from skyhex.functions.values import clean_callsign, last_non_null
from skyhex.operators.asof import AsOf
from skyhex.operators.grids import EQUAL_AREA, Grid
from skyhex.operators.keyed import semi_join, with_match_flag
from skyhex.operators.spread import KeyPartitioner
from skyhex.settings import DEFAULTS, Settings
from skyhex.tables import HITS, STATES

# The source snapshot and array index of a hit's position and of its callsign.
LINEAGE_COLUMNS = dict.fromkeys(
    ("position_from", "callsign_from"), "struct<snapshot_id: bigint, pos: int>"
)


def weather_as_of(
    weather: DataFrame,
    tolerance: timedelta = DEFAULTS.match_tolerance,
    partitioner: KeyPartitioner | None = None,
) -> AsOf:
    """Prepare weather observations for an as-of join to states or hits on ``cell`` and ``ts``."""
    return AsOf(
        weather,
        key="cell",
        time="ts",
        observed="fetched_at",
        order="history_id",
        tolerance=tolerance,
        spread=partitioner,
    )


def nearest_weather(
    states: DataFrame,
    history: DataFrame,
    *fields: str,
    tolerance: timedelta = DEFAULTS.match_tolerance,
    direct: bool = False,
    marking: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join each deduplicated state to the observation nearest in time in its cell, if any.

    Adds ``history_id``, ``weather_ts`` and the named payload fields. A ``direct`` join shuffles
    far less, but sorts full state rows rather than just timestamps, so run it in ``smaller_tasks``.
    ``marking`` can add columns to the deduplicated states while they are still partitioned by
    aircraft and time.
    """
    weather = weather_as_of(observations(history, *fields), tolerance)
    deduplicated = marking(deduplicate_states(states))
    row_key = STATES.key if direct else None
    matched = weather.join_nearest(deduplicated, drawn_from=states, row_key=row_key)
    return matched.withColumnRenamed("fetched_at", "weather_ts")


def nearest_weather_order() -> list[Column]:
    """Return the sort order that ranks a state's observations as :func:`nearest_weather` does."""
    is_past = col("weather_ts") <= col("ts")
    gap = F.abs(clock.micros_between("ts", "weather_ts"))
    arrival_order = col("history_id")
    return [gap, col("weather_ts"), when(is_past, arrival_order).desc(), arrival_order]


def with_payload(matches: DataFrame, history: DataFrame) -> DataFrame:
    """Join the ``weather`` payload on ``history_id``. Do this last to keep the as-of join narrow."""
    return matches.join(history.select("history_id", "weather"), "history_id")


def earliest_weather_time(now: datetime, settings: Settings = DEFAULTS) -> datetime:
    """Return the earliest observation time that can match a recent state."""
    return now - min(
        settings.history_window, settings.hit_window + settings.match_tolerance
    )


def recent_hits(
    states: DataFrame,
    history: DataFrame,
    existing: DataFrame,
    now: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a direct :func:`nearest_weather` join on recent states, adding the payload ``summary``.

    ``known`` flags hits whose key is already in ``existing``.
    """

    def with_known_flag(df: DataFrame) -> DataFrame:
        return with_match_flag(df, existing, HITS.key, "known", grouped_by=STATES.key)

    matched = nearest_weather(
        states.filter(clock.since("ts", now - settings.hit_window)),
        history.filter(clock.since("fetched_at", earliest_weather_time(now, settings))),
        "summary",
        tolerance=settings.match_tolerance,
        direct=True,
        marking=with_known_flag,
    )
    value_columns = [
        "callsign",
        "lat",
        "lon",
        "history_id",
        "weather_ts",
        "summary",
        "known",
    ]
    return matched.select(*HITS.key, *value_columns)


def current_weather_hits(
    snapshots: DataFrame,
    current_weather: DataFrame,
    now: datetime,
    settings: Settings = DEFAULTS,
    grid: Grid = EQUAL_AREA,
) -> DataFrame:
    """Join region snapshots to fresh current weather, giving one hit per aircraft, time and cell.

    Freshness is measured from ``now``, regardless of the snapshot's age. Duplicate entries for an
    aircraft are merged, keeping the last position and the last non-blank callsign.
    """
    return hits_with_lineage(snapshots, current_weather, now, settings, grid).drop(
        *LINEAGE_COLUMNS
    )


def hits_with_lineage(
    snapshots: DataFrame,
    current_weather: DataFrame,
    now: datetime,
    settings: Settings = DEFAULTS,
    grid: Grid = EQUAL_AREA,
) -> DataFrame:
    """Return :func:`current_weather_hits` with the ``LINEAGE_COLUMNS`` included."""
    origin = struct("snapshot_id", "pos")
    has_key = col("icao24").isNotNull() & col("ts").isNotNull()
    states = grid.with_cell(
        flatten_objects(snapshots).filter(has_key & is_valid_position())
    )
    lineage = {
        "position_from": origin,
        "callsign_from": when(isnotnull("callsign"), origin),
    }
    latest = (
        states.withColumns(lineage).groupBy(*HITS.key).agg(*_last_value_aggregates())
    )
    fresh = fresh_weather(current_weather, now, settings.current_max_age)
    weather_columns = [col("last_updated").alias("weather_ts"), "weather"]
    return latest.join(fresh, "cell").select(
        *HITS.key, "callsign", "position.*", *weather_columns, *LINEAGE_COLUMNS
    )


def merge_hits_with_lineage(hits: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge new hits with existing ones by key, using lineage to pick the latest values."""
    matched = semi_join(existing, hits, HITS.key).drop("weather_ts", "weather")
    new_weather = F.max(struct("weather_ts", "weather")).alias("new")
    return (
        hits.unionByName(matched, allowMissingColumns=True)
        .groupBy(*HITS.key)
        .agg(
            F.min("hit_id").alias("hit_id"),
            new_weather,
            *_last_value_aggregates("hit_id"),
        )
        .select(
            "hit_id", *HITS.key, "callsign", "position.*", "new.*", *LINEAGE_COLUMNS
        )
    )


def _last_value_aggregates(*tiebreakers: str) -> list[Column]:
    return [
        last_non_null("callsign", struct("callsign_from", *tiebreakers)).alias(
            "callsign"
        ),
        max_by(struct("lat", "lon"), struct("position_from", *tiebreakers)).alias(
            "position"
        ),
        *(F.max(name).alias(name) for name in LINEAGE_COLUMNS),
    ]


def as_upserts(hits: DataFrame, existing: DataFrame) -> DataFrame:
    """Prepare new hits for an upsert, flagging those whose key already ``existed``.

    An update keeps the key's lowest ``hit_id``. A null callsign falls back to the last stored one.
    """
    matched = (
        existing.join(hits, list(HITS.key), "left_semi")
        .groupBy(*HITS.key)
        .agg(
            F.min("hit_id").alias("hit_id"),
            last_non_null("callsign", "hit_id").alias("stored_callsign"),
        )
    )
    return (
        hits.join(matched, list(HITS.key), "left")
        .withColumn("callsign", coalesce("callsign", "stored_callsign"))
        .withColumn("existed", col("hit_id").isNotNull())
        .drop("stored_callsign")
    )


def compacted_hits(hits: DataFrame) -> DataFrame:
    """Deduplicate hits by key as if upserted in order, counting the merged rows in ``n_rows``.

    Keeps the first row's id and position, and the last row's weather even if it is null or older.
    """
    return (
        hits.groupBy(*HITS.key)
        .agg(
            min_by(struct("hit_id", "lat", "lon"), "hit_id").alias("first"),
            last_non_null(clean_callsign("callsign"), "hit_id").alias("callsign"),
            max_by(struct("weather_ts", "weather"), "hit_id").alias("last"),
            count("*").alias("n_rows"),
        )
        .select("first.*", *HITS.key, "callsign", "last.*", "n_rows")
    )


def find_better_matches(
    hits: DataFrame, history: DataFrame, tolerance: timedelta = DEFAULTS.match_tolerance
) -> DataFrame:
    """Return updated rows for hits that lack weather or now have an observation closer in time.

    ``history_id`` identifies the matched observation.
    """
    candidates = observations(history.filter(col("weather").isNotNull()))
    lacks_weather = col("weather").isNull() | col("weather_ts").isNull()
    hits_without_payload = hits.withColumn("lacks_weather", lacks_weather).drop(
        "weather"
    )
    gaps = {
        name: F.abs(clock.micros_between("ts", name))
        for name in ("weather_ts", "fetched_at")
    }
    rematched = (
        weather_as_of(candidates, tolerance)
        .join_nearest(hits_without_payload)
        .filter(col("lacks_weather") | (gaps["fetched_at"] < gaps["weather_ts"]))
        .withColumn("weather_ts", col("fetched_at"))
    )
    return with_payload(rematched, history).select(*HITS.columns, "history_id")
