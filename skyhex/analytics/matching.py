"""Coverage metrics for the state-to-weather join, plus neighbour fallback and interpolation."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
)

from skyhex.curation.hits import weather_as_of
from skyhex.curation.states import deduplicate_states
from skyhex.curation.weather import fresh_fields, observations
from skyhex.functions import clock
from skyhex.operators.grids import EQUAL_AREA, Grid
from skyhex.operators.keyed import first_per_key, lookup_join, with_match_flag
from skyhex.operators.ranking import with_share
from skyhex.operators.spread import KeyPartitioner
from skyhex.session import checkpoint
from skyhex.settings import DEFAULTS, Settings
from skyhex.tables import STATES, WEATHER_HISTORY

NO_WEATHER = "(none)"


def match_coverage(
    states: DataFrame,
    history: DataFrame,
    tolerance_minutes: tuple[int, ...] = (5, 15, 30, 60),
) -> DataFrame:
    """Count states per hour, bucketed by the time gap to their cell's nearest observation.

    ``outcome`` is ``within_<minutes>`` for the smallest matching tolerance, ``beyond_<minutes>``
    if none matches, ``no_weather`` if the cell has no observations, or ``no_cell`` if it is null.
    """
    max_tolerance = max(tolerance_minutes)
    weather = weather_as_of(observations(history), timedelta(minutes=max_tolerance))
    gap_micros = F.abs(clock.micros_between("ts", "nearest.fetched_at"))
    tolerance_cases = [
        when(
            gap_micros <= clock.micros(timedelta(minutes=minutes)), f"within_{minutes}"
        )
        for minutes in sorted(tolerance_minutes)
    ]
    outcome = coalesce(
        *tolerance_cases,
        when(col("cell").isNull(), "no_cell")
        .when(col("ever_observed"), f"beyond_{max_tolerance}")
        .otherwise("no_weather"),
    )
    matched = weather.nearest(_count_states_by_cell_time(states))
    counts = (
        with_match_flag(matched, history, "cell", "ever_observed")
        .groupBy(clock.hour_start("ts").alias("hour_start"), outcome.alias("outcome"))
        .agg(F.sum("n_states").alias("n_states"))
    )
    return with_share(counts, "n_states", "hour_start")


def compare_weather_joins(
    states: DataFrame,
    history: DataFrame,
    current_weather: DataFrame,
    now: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count recent states by nearest-observation label and current-weather label."""
    start = now - settings.hit_window
    states = states.filter(clock.since("ts", start))
    history = history.filter(
        clock.since("fetched_at", start - settings.match_tolerance)
    )
    weather = weather_as_of(observations(history, "label"), settings.match_tolerance)
    matched = weather.nearest(
        _count_states_by_cell_time(states).filter(col("cell").isNotNull())
    )
    return (
        lookup_join(
            matched,
            fresh_fields(current_weather, now, settings.current_max_age, "label"),
            "cell",
        )
        .groupBy(
            coalesce("nearest.label", lit(NO_WEATHER)).alias("nearest_label"),
            coalesce("label", lit(NO_WEATHER)).alias("current_label"),
        )
        .agg(F.sum("n_states").alias("n_states"))
    )


def neighbour_weather(
    states: DataFrame,
    history: DataFrame,
    settings: Settings = DEFAULTS,
    grid: Grid = EQUAL_AREA,
) -> DataFrame:
    """Join states to their cell's nearest weather, falling back to neighbours (``borrowed``)."""
    labelled = observations(history.filter(col("weather").isNotNull()), "label")
    weather = checkpoint(labelled.select("history_id", "cell", "fetched_at", "label"))
    source_weather = weather.withColumn("weather_cell", col("cell"))

    # Each observation is replicated to two as-of timelines per cell: its own and six neighbours.
    n_states = states.count()
    n_observations = weather.count()
    partitioner = KeyPartitioner.for_rows(
        states.sparkSession, n_states + 2 * n_observations
    )
    neighbour_partitioner = KeyPartitioner.for_rows(
        states.sparkSession, n_states + 12 * n_observations
    )

    same_cell_join = weather_as_of(
        source_weather, settings.match_tolerance, partitioner
    )
    match_cols = [
        "cell",
        "ts",
        "nearest.history_id",
        "nearest.weather_cell",
        "nearest.label",
    ]
    same_cell_matches = checkpoint(
        same_cell_join.nearest(same_cell_join.instants_of(states)).select(match_cols)
    )

    # Limit the fallback to unmatched (cell, ts) keys, which become rarer as history grows.
    unmatched = same_cell_matches.filter(isnull("history_id")).select("cell", "ts")
    adjacency = grid.with_neighbours(weather.select("cell").distinct(), "neighbour")
    replicated = partitioner.join(source_weather, adjacency, "cell")
    rekeyed = replicated.drop("cell").withColumnRenamed("neighbour", "cell")
    candidates = weather_as_of(
        rekeyed, settings.match_tolerance, partitioner
    ).within_reach_of(unmatched)
    neighbour_matches = weather_as_of(
        candidates, settings.match_tolerance, neighbour_partitioner
    ).nearest(unmatched)

    matches = same_cell_matches.union(neighbour_matches.select(match_cols)).filter(
        isnotnull("history_id")
    )
    deduplicated = deduplicate_states(partitioner.by(states, STATES.key))
    matched = partitioner.join(deduplicated, matches, ["cell", "ts"])
    is_fallback = (col("weather_cell") != col("cell")).alias("borrowed")
    return matched.select(
        "icao24", "ts", "cell", "history_id", "weather_cell", is_fallback, "label"
    )


def interpolate_temperature(
    states: DataFrame, history: DataFrame, tolerance: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Linearly interpolate each state's surface temperature between its surrounding observations.

    If only an earlier or a later observation is within ``tolerance``, its temperature is used.
    States with neither are dropped.
    """
    temperatures = observations(history, "temp_k").filter(col("temp_k").isNotNull())
    deduplicated = first_per_key(temperatures, WEATHER_HISTORY.key, desc("history_id"))
    weather = weather_as_of(deduplicated, tolerance)

    before = col("before.temp_k")
    after = col("after.temp_k")
    elapsed = clock.micros_between("before.fetched_at", "ts")
    span = clock.micros_between("before.fetched_at", "after.fetched_at")
    estimates = (
        weather.surrounding(weather.instants_of(states))
        .filter(before.isNotNull() | after.isNotNull())
        .select(
            "cell",
            "ts",
            col("before.fetched_at").alias("before_ts"),
            col("after.fetched_at").alias("after_ts"),
            coalesce(before + (after - before) * (elapsed / span), before, after).alias(
                "temp_k"
            ),
        )
    )
    joined = deduplicate_states(states).join(estimates, ["cell", "ts"])
    return joined.select("icao24", "ts", "cell", "before_ts", "after_ts", "temp_k")


def _count_states_by_cell_time(states: DataFrame) -> DataFrame:
    """Pre-aggregate states to counts per cell and timestamp, since they match the same weather."""
    return (
        deduplicate_states(states)
        .groupBy("cell", "ts")
        .agg(count("*").alias("n_states"))
    )
