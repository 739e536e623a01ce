"""Transform provider snapshots into one typed state row per aircraft and timestamp."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from skyhex.functions import clock
from skyhex.functions.geo import Box, is_valid_position
from skyhex.functions.grid import with_cell
from skyhex.functions.values import clean_callsign, decimal_number
from skyhex.functions.vectors import read_vector, get_raw_field, state_as_vector
from skyhex.operators.grids import EQUAL_AREA, Grid
from skyhex.operators.keyed import first_per_key, lookup_join, semi_join, top_per_key
from skyhex.operators.spatial import assign_tiles
from skyhex.tables import STATE_VALUE_COLUMNS, STATES

_SNAPSHOT_KEY = ["tile_id", "epoch_s"]


def state_vector_count() -> Column:
    """Return the size of a snapshot's ``states`` array, or 0 if it is null."""
    return coalesce(array_size("states"), lit(0))


def is_late(allowed_delay: timedelta) -> Column:
    """Check if a tile snapshot's fetch delay exceeds ``allowed_delay``. False if it is unknown."""
    deadline = unix_micros(clock.from_epoch_seconds("epoch_s")) + clock.micros(
        allowed_delay
    )
    return coalesce(unix_micros("fetched_at") > deadline, lit(False))


def snapshots_since(snapshots: DataFrame, start: datetime) -> DataFrame:
    """Filter to tile snapshots with a provider timestamp at or after ``start``."""
    start_epoch_s = -((clock.EPOCH - clock.as_utc(start)) // timedelta(seconds=1))
    return snapshots.filter(col("epoch_s") >= start_epoch_s)


def flatten_vectors(snapshots: DataFrame, grid: Grid = EQUAL_AREA) -> DataFrame:
    """Explode tile snapshots into one typed state per vector, with ``snapshot_id`` and ``pos``.

    Each state inherits the snapshot's timestamp. No vectors are dropped: unparseable fields are
    null, as is the cell of a state without a valid position.
    """
    snapshot_ts = clock.from_epoch_seconds("epoch_s").alias("ts")
    vectors = snapshots.select(
        "*", snapshot_ts, posexplode("states").alias("pos", "vector")
    )
    typed = grid.with_cell(vectors.withColumns(read_vector("vector")))
    return typed.select("snapshot_id", "pos", *STATES.key, *STATE_VALUE_COLUMNS)


def _keyed_vectors(snapshots: DataFrame, grid: Grid) -> DataFrame:
    valid_snapshots = snapshots.filter(clock.is_epoch_second("epoch_s"))
    return flatten_vectors(valid_snapshots, grid).filter(col("icao24").isNotNull())


def state_keys(snapshots: DataFrame) -> DataFrame:
    """Return the (aircraft, timestamp) key of every vector that has both, including duplicates."""
    vectors = snapshots.select("epoch_s", explode("states").alias("vector"))
    keys = get_raw_field("vector", "icao24"), clock.from_epoch_seconds("epoch_s")
    return vectors.select(*keys).toDF(*STATES.key).dropna()


def states_from_snapshots(snapshots: DataFrame, grid: Grid = EQUAL_AREA) -> DataFrame:
    """Extract one state per aircraft and timestamp, keeping the first vector that reported it.

    Duplicates are common because tiles share edges and snapshots are redelivered.
    """
    deduped = first_per_key(
        _keyed_vectors(snapshots, grid), STATES.key, "snapshot_id", "pos"
    )
    return deduped.select(*STATES.key, *STATE_VALUE_COLUMNS)


def counted_states_from_snapshots(
    snapshots: DataFrame, grid: Grid = EQUAL_AREA
) -> DataFrame:
    """Like :func:`states_from_snapshots`, but add the vector count per state as ``n_vectors``."""
    first_values = min_by(struct(*STATE_VALUE_COLUMNS), struct("snapshot_id", "pos"))
    return (
        _keyed_vectors(snapshots, grid)
        .groupBy(*STATES.key)
        .agg(first_values.alias("first"), count("*").alias("n_vectors"))
        .select(*STATES.key, "first.*", "n_vectors")
    )


def count_unkeyed_vectors(snapshots: DataFrame) -> DataFrame:
    """Count the vectors that lack a valid timestamp or an aircraft ID, as a single row.

    A vector that lacks both is counted only in ``vectors_without_time``.
    """
    has_time = clock.is_epoch_second("epoch_s").eqNullSafe(True)
    return snapshots.select("epoch_s", explode("states").alias("vector")).agg(
        count_if(~has_time).alias("vectors_without_time"),
        count_if(has_time & get_raw_field("vector", "icao24").isNull()).alias(
            "vectors_without_aircraft"
        ),
    )


def validate_positions(snapshots: DataFrame) -> DataFrame:
    """Return each vector's position and cell, with the validation result in ``verdict``."""
    raw_coords = {axis: get_raw_field("vector", axis) for axis in ("lat", "lon")}
    verdict = (
        when(raw_coords["lat"].isNull() | raw_coords["lon"].isNull(), "missing")
        .when(col("lat").isNull() | col("lon").isNull(), "unreadable")
        .when(is_valid_position(), "valid")
        .otherwise("out_of_range")
    )
    vectors = snapshots.select(
        "snapshot_id", posexplode("states").alias("pos", "vector")
    )
    parsed = vectors.withColumns(
        {axis: decimal_number(text) for axis, text in raw_coords.items()}
    )
    return with_cell(parsed.withColumn("verdict", verdict)).drop("vector")


def flatten_objects(snapshots: DataFrame) -> DataFrame:
    """Explode region snapshots into states that have both coordinates, cleaning the callsigns."""
    exploded = snapshots.select("*", posexplode("states").alias("pos", "state"))
    return exploded.select(
        "snapshot_id",
        "pos",
        "region_code",
        "ts",
        "state.icao24",
        clean_callsign("state.callsign").alias("callsign"),
        col("state.latitude").alias("lat"),
        col("state.longitude").alias("lon"),
        "state.velocity",
        "state.vertical_rate",
        "state.on_ground",
    ).filter(col("lat").isNotNull() & col("lon").isNotNull())


def latest_snapshots(snapshots: DataFrame, n: int = 1) -> DataFrame:
    """Return the latest ``n`` snapshots per region, regardless of age, ranked in ``place``."""
    return top_per_key(snapshots, "region_code", desc("ts"), desc("snapshot_id"), n=n)


def deduplicate_states(states: DataFrame) -> DataFrame:
    """Keep the first stored state per aircraft and timestamp.

    Duplicates are common because loads overlap.
    """
    return first_per_key(
        states.filter(col("icao24").isNotNull()), STATES.key, "state_id"
    )


def compacted_states(states: DataFrame) -> DataFrame:
    """Like :func:`deduplicate_states`, but add duplicate statistics.

    ``n_rows`` counts the rows per key, and ``conflicting`` flags duplicates whose values differ.
    """
    values = struct(*STATE_VALUE_COLUMNS)
    return (
        states.filter(col("icao24").isNotNull())
        .groupBy(*STATES.key)
        .agg(
            F.min("state_id").alias("state_id"),
            min_by(values, "state_id").alias("first"),
            count("*").alias("n_rows"),
            (F.min(values) != F.max(values)).alias("conflicting"),
        )
        .select(*STATES.key, "state_id", "first.*", "n_rows", "conflicting")
    )


def select_states(
    states: DataFrame,
    *,
    box: Box | None = None,
    aircraft: DataFrame | Collection[str] | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Filter states by all given conditions, mirroring a request to the traffic provider.

    ``aircraft`` is a list of ``icao24`` values, or a DataFrame of any size with that column.
    """
    if box is not None and None not in box:
        states = states.filter(
            col("lat").between(box.lat_min, box.lat_max)
            & col("lon").between(box.lon_min, box.lon_max)
        )
    if at is not None:
        states = states.filter(col("ts") == clock.timestamp_literal(at))
    if isinstance(aircraft, DataFrame):
        states = semi_join(states.filter(col("icao24").isNotNull()), aircraft, "icao24")
    elif aircraft is not None:
        states = states.filter(col("icao24").isin(list(aircraft)))
    return states


def pack_tile_snapshots(
    states: DataFrame, tiles: DataFrame, now: datetime
) -> DataFrame:
    """Aggregate states into one raw snapshot per tile and second, with vectors sorted by aircraft.

    States are deduplicated first, so array size is bounded by the tile's traffic in that second.
    """
    return _pack_entries(_tile_entries(states, tiles), _SNAPSHOT_KEY, now)


def pack_tile_chunks(
    states: DataFrame, tiles: DataFrame, now: datetime, max_aircraft: int
) -> DataFrame:
    """Like :func:`pack_tile_snapshots`, but split into chunks of at most ``max_aircraft`` aircraft.

    An oversized snapshot is hash-partitioned by aircraft into parts that are half full on average,
    so no task has to hold all of it. A part that still overflows is split in ``icao24`` order.
    Each aircraft belongs to one chunk, so reading the chunks is equivalent to reading the whole
    snapshot. ``chunk`` numbers may have gaps; a snapshot of at most ``max_aircraft`` states is
    chunk 0.
    """
    if max_aircraft < 1:
        raise ValueError("A chunk must have room for an aircraft.")
    entries = _tile_entries(states, tiles)
    size = col("count")
    n_parts = col("n_parts")
    oversized = entries.groupBy(_SNAPSHOT_KEY).count().filter(size > max_aircraft)
    part_counts = oversized.select(
        *_SNAPSHOT_KEY, ceil(2 * size / max_aircraft).alias("n_parts")
    )

    part_window = Window.partitionBy(*_SNAPSHOT_KEY, "part").orderBy("entry.icao24")
    overflow_index = floor((dense_rank().over(part_window) - 1) / max_aircraft)
    chunked = (
        lookup_join(entries, part_counts, _SNAPSHOT_KEY)
        .fillna({"n_parts": 1})
        .withColumn("part", pmod(xxhash64("entry.icao24"), n_parts))
        .withColumn("chunk", col("part") + n_parts * overflow_index)
    )
    return _pack_entries(chunked, [*_SNAPSHOT_KEY, "part", "chunk"], now).drop("part")


def _tile_entries(states: DataFrame, tiles: DataFrame) -> DataFrame:
    epoch_s = clock.time_bucket("ts", timedelta(seconds=1)).alias("epoch_s")
    entry = struct("icao24", "ts", state_as_vector().alias("vector")).alias("entry")
    return assign_tiles(deduplicate_states(states), tiles).select(
        "tile_id", epoch_s, entry
    )


def _pack_entries(entries: DataFrame, key: list[str], now: datetime) -> DataFrame:
    vectors = sort_array(collect_list("entry"))["vector"].alias("states")
    return (
        entries.groupBy(key)
        .agg(vectors)
        .withColumn("fetched_at", clock.timestamp_literal(now))
    )
