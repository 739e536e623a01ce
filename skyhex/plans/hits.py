"""Plans that join traffic to weather and report on the resulting hits."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyhex.analytics import flights, matching, reports, sketches
from skyhex.curation import hits
from skyhex.curation.rekeying import rekeyed
from skyhex.curation.states import latest_snapshots
from skyhex.functions.payload import with_payload_fields
from skyhex.jobs import hits as jobs
from skyhex.operators.grids import EQUAL_AREA, STANDARD
from skyhex.plans.folder import NOW, grid_of, read_table, read_tables, working_copy
from skyhex.session import checkpoint
from skyhex.tables import (
    HITS,
    REGION_SNAPSHOTS,
    STATES,
    TILE_SNAPSHOTS,
    TILES,
    WEATHER_CURRENT,
    WEATHER_HISTORY,
)


def nearest_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each state to the observation nearest in time in its cell. Nothing is written."""
    matched = hits.nearest_weather(
        *read_tables(spark, data_dir, STATES, WEATHER_HISTORY)
    )
    return matched.select(*HITS.key, "history_id", "weather_ts")


def current_weather_join(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Join the aircraft in each region's latest snapshot to fresh weather. Nothing is written."""
    snapshots, current_weather = read_tables(
        spark, data_dir, REGION_SNAPSHOTS, WEATHER_CURRENT
    )
    grid = grid_of(spark, data_dir, WEATHER_CURRENT)
    return hits.current_weather_hits(
        latest_snapshots(snapshots), current_weather, now, grid=grid
    )


def join_hourly_hits(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Join the last hour's states to their nearest observation and append the new hits."""
    warehouse = working_copy(spark, data_dir, STATES, WEATHER_HISTORY, HITS)
    summary = col("summary").alias("weather_summary")
    return jobs.join_hourly_hits(warehouse, now).rows.select(
        *HITS.key, "callsign", "history_id", "weather_ts", summary, "appended"
    )


def populate_latest_hits(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Join each region's latest snapshot to fresh weather and upsert the hits."""
    warehouse = working_copy(spark, data_dir, WEATHER_CURRENT, HITS)
    snapshots = read_table(spark, data_dir, REGION_SNAPSHOTS)
    result = jobs.populate_latest_hits(warehouse, snapshots, now)
    return result.rows.select(*HITS.key, "callsign", "weather_ts", "weather", "existed")


def backfill_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every stored state to its nearest observation and write the hits partitioned by hour."""
    return jobs.backfill_hits(
        working_copy(spark, data_dir, STATES, WEATHER_HISTORY)
    ).rows


def rematch_late_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rematch hits that have a closer, late-arriving observation and return all hits."""
    warehouse = working_copy(spark, data_dir, HITS, WEATHER_HISTORY)
    updates = jobs.rematch_late_weather(warehouse).rows.select("hit_id", "history_id")
    all_hits = with_payload_fields(warehouse[HITS].read(), "label").join(
        updates, "hit_id", "left"
    )
    return all_hits.select("hit_id", "history_id", "weather_ts", "label")


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report by hour why states have no weather match and what a different tolerance would gain."""
    return matching.match_coverage(
        *read_tables(spark, data_dir, STATES, WEATHER_HISTORY)
    )


def neighbor_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each state to weather in its cell, falling back to an adjacent cell."""
    states, history = read_tables(spark, data_dir, STATES, WEATHER_HISTORY)
    return matching.neighbour_weather(
        states, history, grid=grid_of(spark, data_dir, STATES)
    )


def standard_neighbor_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each state to weather in its standard H3 cell, falling back to an adjacent cell."""
    states, history = read_tables(spark, data_dir, STATES, WEATHER_HISTORY)
    rekey_to_h3 = partial(
        rekeyed, source=grid_of(spark, data_dir, STATES), target=STANDARD
    )
    states = rekey_to_h3(
        states.select("state_id", *HITS.key, "lat", "lon"), by_position=True
    )
    history = rekey_to_h3(history, by_position=False)
    return matching.neighbour_weather(checkpoint(states), history, grid=STANDARD)


def interpolate_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each state's surface temperature from the observations before and after it."""
    return matching.interpolate_temperature(
        *read_tables(spark, data_dir, STATES, WEATHER_HISTORY)
    )


def compare_weather_joins(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Report how often the current and nearest weather joins differ on the last hour's traffic."""
    tables = read_tables(spark, data_dir, STATES, WEATHER_HISTORY, WEATHER_CURRENT)
    return matching.compare_weather_joins(*tables, now)


def live_aircraft_weather(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return each aircraft's latest position with fresh weather for that location."""
    tables = read_tables(spark, data_dir, STATES, WEATHER_CURRENT)
    return flights.live_aircraft_weather(*tables, now)


def weather_mix(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the distribution of weather conditions across the last hour's hits."""
    return reports.weather_mix(read_table(spark, data_dir, HITS), now)


def top_callsigns(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the 15 callsigns with the most hits in the last hour."""
    return reports.top_callsigns(read_table(spark, data_dir, HITS), now)


def tile_weather_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of weather conditions across hits, by tile and day."""
    return reports.tile_weather_mix(*read_tables(spark, data_dir, HITS, TILES))


def snapshots_to_weather_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly weather mix directly from raw snapshots and observations."""
    tables = read_tables(
        spark, data_dir, TILE_SNAPSHOTS, WEATHER_HISTORY, on=EQUAL_AREA
    )
    return reports.hourly_mix_from_snapshots(*tables)


def weather_exposure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period that an aircraft spent in one weather condition."""
    return flights.exposure_episodes(read_table(spark, data_dir, HITS))


def approx_exposure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature, wind and visibility quantiles across hits, by weather condition."""
    return sketches.exposure_quantiles(read_table(spark, data_dir, HITS))


def approx_frequent_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent callsigns across the full history of hits."""
    return sketches.frequent_callsigns(read_table(spark, data_dir, HITS))
