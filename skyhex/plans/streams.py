"""Plans that run a streaming job over all available input and return its output.

Each plan starts from scratch unless given the ``warehouse`` of an earlier run to resume from.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyhex.functions.payload import with_payload_fields
from skyhex.plans.folder import NOW, table_path, working_copy
from skyhex.sources.warehouse import Warehouse
from skyhex.streaming import hits, traffic, weather
from skyhex.streaming.runtime import read_stream
from skyhex.tables import (
    HITS,
    REGION_SNAPSHOTS,
    STATE_VALUE_COLUMNS,
    STATES,
    TILE_SNAPSHOTS,
    WEATHER_CURRENT,
    WEATHER_HISTORY,
    WEATHER_RAW,
    Table,
)


def stream_states(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the stream of tile snapshots and return the stored states."""
    warehouse = warehouse or working_copy(spark, data_dir)
    traffic.stream_states(
        warehouse, _read_table_stream(spark, data_dir, TILE_SNAPSHOTS)
    ).awaitTermination()
    return warehouse[STATES].read().select(*STATES.key, *STATE_VALUE_COLUMNS)


def stream_flight_legs(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build flight legs from the stream of states."""
    warehouse = warehouse or working_copy(spark, data_dir)
    traffic.stream_flight_legs(
        warehouse, _read_table_stream(spark, data_dir, STATES)
    ).awaitTermination()
    return warehouse[traffic.FLIGHT_LEGS].read()


def stream_current_weather(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update current weather from the stream of raw observations."""
    warehouse = warehouse or working_copy(spark, data_dir, WEATHER_CURRENT)
    raw_weather = _read_table_stream(spark, data_dir, WEATHER_RAW)
    weather.stream_current_weather(warehouse, raw_weather).awaitTermination()
    return warehouse[weather.WEATHER_CURRENT_WITH_LINEAGE].read()


def stream_refresh_requests(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Generate weather refresh requests from the stream of states."""
    warehouse = warehouse or working_copy(spark, data_dir)
    weather.stream_refresh_requests(
        warehouse, _read_table_stream(spark, data_dir, STATES)
    ).awaitTermination()
    return warehouse[weather.REFRESH_REQUESTS].read()


def stream_hits(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join the streams of states and observations to produce hits."""
    warehouse = warehouse or working_copy(spark, data_dir)
    states, history = (
        _read_table_stream(spark, data_dir, table)
        for table in (STATES, WEATHER_HISTORY)
    )
    hits.stream_hits(warehouse, states, history).awaitTermination()
    return warehouse[hits.NEAREST_HITS].read()


def stream_latest_hits(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Join the stream of region snapshots to current weather to produce hits."""
    warehouse = warehouse or working_copy(spark, data_dir, WEATHER_CURRENT)
    snapshots = _read_table_stream(spark, data_dir, REGION_SNAPSHOTS)
    hits.stream_latest_hits(warehouse, snapshots, now=now).awaitTermination()
    labelled_hits = with_payload_fields(warehouse[HITS].read(), "label")
    return labelled_hits.select(*HITS.key, "callsign", "weather_ts", "label")


def stream_weather_mix(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the weather mix in sliding windows over the stream of hits."""
    warehouse = warehouse or working_copy(spark, data_dir)
    hits.stream_weather_mix(
        warehouse, _read_table_stream(spark, data_dir, HITS)
    ).awaitTermination()
    return hits.windowed_weather_mix(warehouse)


def stream_bad_weather_entries(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Generate alerts from the stream of hits when an aircraft enters precipitation."""
    warehouse = warehouse or working_copy(spark, data_dir)
    hits.stream_bad_weather_entries(
        warehouse, _read_table_stream(spark, data_dir, HITS)
    ).awaitTermination()
    return warehouse[hits.PRECIPITATION_ALERTS].read()


def _read_table_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_stream(spark, table, table_path(data_dir, table))
