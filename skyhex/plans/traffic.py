"""Plans for snapshots, states and flights."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, lit, transform

from skyhex.analytics import flights, monitoring, sketches
from skyhex.curation import states
from skyhex.functions.clock import partition_columns
from skyhex.functions.grid import with_cell
from skyhex.functions.json_text import to_json_text
from skyhex.functions.values import clean_callsign
from skyhex.functions.vectors import get_raw_field
from skyhex.jobs import summaries
from skyhex.jobs import traffic as jobs
from skyhex.operators import spatial
from skyhex.plans.folder import NOW, read_table, read_tables, working_copy
from skyhex.tables import HITS, REGION_SNAPSHOTS, STATES, TILE_SNAPSHOTS, TILES


def collect_tile_snapshots(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Group states into raw snapshots by tile and second and return the aircraft in each."""
    traffic, tiles = read_tables(spark, data_dir, STATES, TILES)
    result = jobs.collect_tile_snapshots(
        working_copy(spark, data_dir), traffic, tiles, now
    )
    return result.rows.select(
        "tile_id", "epoch_s", "fetched_at", *_snapshot_summary_columns()
    )


def collect_tile_chunks(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Split states into snapshot chunks of bounded size and return the aircraft in each."""
    traffic, tiles = read_tables(spark, data_dir, STATES, TILES)
    result = jobs.collect_tile_chunks(
        working_copy(spark, data_dir), traffic, tiles, now
    )
    return result.rows.select(
        "tile_id", "epoch_s", "chunk", "fetched_at", *_snapshot_summary_columns()
    )


def _snapshot_summary_columns() -> list[Column]:
    return [
        states.state_vector_count().cast("bigint").alias("n_states"),
        transform("states", lambda vector: get_raw_field(vector, "icao24")).alias(
            "aircraft"
        ),
    ]


def flatten_state_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten tile snapshot vectors into typed states, keeping incomplete and duplicate rows."""
    return states.flatten_vectors(read_table(spark, data_dir, TILE_SNAPSHOTS))


def validate_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reported position with its cell or the reason it failed validation."""
    return states.validate_positions(read_table(spark, data_dir, TILE_SNAPSHOTS))


def load_recent_states(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Load the last 20 minutes of tile snapshots and return new states with partition columns."""
    snapshots = read_table(spark, data_dir, TILE_SNAPSHOTS)
    result = jobs.load_recent_states(
        working_copy(spark, data_dir, STATES), snapshots, now
    )
    return result.rows.withColumns(partition_columns("ts"))


def backfill_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the states from the full archive of tile snapshots."""
    snapshots = read_table(spark, data_dir, TILE_SNAPSHOTS)
    return jobs.backfill_states(working_copy(spark, data_dir), snapshots).rows


def flatten_state_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten region snapshots into one row per state that has coordinates."""
    return states.flatten_objects(read_table(spark, data_dir, REGION_SNAPSHOTS))


def latest_snapshots_per_region(
    spark: SparkSession, data_dir: str, *, n: int = 3
) -> DataFrame:
    """Return the latest ``n`` snapshots per region, regardless of their age."""
    latest = states.latest_snapshots(read_table(spark, data_dir, REGION_SNAPSHOTS), n)
    n_states = states.state_vector_count().alias("n_states")
    return latest.select("snapshot_id", "region_code", "ts", "place", n_states)


def serialize_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each region snapshot's states to JSON for a document column."""
    snapshots = read_table(spark, data_dir, REGION_SNAPSHOTS)
    return snapshots.select(
        "snapshot_id",
        array_size("states").alias("n_states"),
        to_json_text("states", snapshots.schema["states"].dataType).alias("payload"),
    )


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each state's cell from its position and return it alongside the stored cell."""
    states_df = read_table(spark, data_dir, STATES).withColumnRenamed(
        "cell", "stored_cell"
    )
    return with_cell(states_df).select("state_id", "stored_cell", "cell")


def assign_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored state to every tile that contains it."""
    state_tiles = spatial.assign_tiles(*read_tables(spark, data_dir, STATES, TILES))
    return state_tiles.select("state_id", "tile_id")


def normalize_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw callsign with its normalized form and number of states."""
    grouped = read_table(spark, data_dir, STATES).groupBy(
        col("callsign").alias("reported")
    )
    counts = grouped.agg(count("*").alias("n_states"))
    return counts.select(
        "reported", clean_callsign("reported").alias("callsign"), "n_states"
    )


def filter_states(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Run three state queries: a bounding box, that box five minutes ago and aircraft with hits."""
    states_df, hits = read_tables(spark, data_dir, STATES, HITS)
    box = states.Box(lat_min=33.5, lon_min=-97.0, lat_max=41.0, lon_max=-84.5)
    results = {
        "box": states.select_states(states_df, box=box),
        "box_at_time": states.select_states(
            states_df, box=box, at=now - timedelta(minutes=5)
        ),
        "aircraft": states.select_states(
            states_df, box=states.Box(lat_min=40.0), aircraft=hits
        ),
    }
    labelled_dfs = (
        df.withColumn("request_name", lit(name)) for name, df in results.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs).select(
        "request_name", "state_id", "icao24", "ts", "callsign", "lat", "lon"
    )


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each aircraft's states into flight legs, with the cells crossed and distance flown."""
    return flights.flight_legs(read_table(spark, data_dir, STATES))


def tile_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outages and empty, duplicate or late snapshots per tile and hour."""
    return monitoring.tile_feed_health(read_table(spark, data_dir, TILE_SNAPSHOTS))


def approx_aircraft_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft that have crossed each cell."""
    return sketches.aircraft_per_cell(read_table(spark, data_dir, STATES))


def approx_active_cells_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active cells per hour, per day and overall from stored sketches."""
    return summaries.summarise_active_cells(working_copy(spark, data_dir, STATES)).rows
