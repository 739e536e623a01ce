"""Plans for warehouse operations: full refresh, maintenance and exports."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyhex.analytics import reports
from skyhex.curation.cities import cities_of_country
from skyhex.curation.states import state_vector_count
from skyhex.jobs import exports, grids, maintenance, refresh
from skyhex.operators.grids import STANDARD
from skyhex.plans.folder import NOW, read_table, read_tables, working_copy
from skyhex.settings import DEFAULTS
from skyhex.sources.database import Database, embedded_database
from skyhex.sources.export_runs import ExportRuns, format_run_id
from skyhex.tables import (
    CITIES,
    CITY_DOCS,
    HITS,
    REGION_SNAPSHOTS,
    STATES,
    TILE_SNAPSHOTS,
    WEATHER_CURRENT,
    WEATHER_HISTORY,
    WEATHER_RAW,
    WEATHER_RESPONSES,
    Table,
)

DATABASE_URL_SETTING = "spark.skyhex.database.url"


def full_refresh(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Run the full refresh and return the size of each resulting table."""
    warehouse = working_copy(
        spark, data_dir, CITIES, WEATHER_CURRENT, WEATHER_RAW, STATES, HITS
    )
    raw_inputs = refresh.Landed.read_with(partial(read_table, spark, data_dir))
    return refresh.full_refresh(warehouse, raw_inputs, now).rows


def live_traffic_refresh(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Run the traffic-driven refresh and return the last hour's weather mix and what it added."""
    weather_tables = WEATHER_CURRENT, WEATHER_RAW, WEATHER_HISTORY
    warehouse = working_copy(
        spark, data_dir, TILE_SNAPSHOTS, STATES, HITS, *weather_tables
    )
    responses = read_table(spark, data_dir, WEATHER_RESPONSES)
    export_dir = warehouse.path("exports", "recent_hits")
    return refresh.live_traffic_refresh(warehouse, responses, export_dir, now).rows


def standard_hexagon_refresh(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Migrate the tables to standard H3 ids, refresh them and return the hits from both joins."""
    warehouse = working_copy(spark, data_dir, STATES, HITS, *grids.WEATHER_TABLES)
    snapshots = read_tables(spark, data_dir, TILE_SNAPSHOTS, REGION_SNAPSHOTS)
    result = refresh.refresh_on_grid(warehouse, STANDARD, *snapshots, now)
    return result.rows.withColumnRenamed("cell", "h3_res6")


def expire_raw_weather(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Delete raw weather older than 30 days and return the remaining rows."""
    result = maintenance.expire_raw_weather(
        working_copy(spark, data_dir, WEATHER_RAW), now
    )
    return result.rows.select("doc_id", "cell", "units", "fetched_at", "payload")


def expire_tile_snapshots(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Delete tile snapshots older than 7 days and return the remaining snapshots."""
    warehouse = working_copy(spark, data_dir, TILE_SNAPSHOTS)
    result = maintenance.expire_tile_snapshots(warehouse, now)
    return result.rows.withColumn("n_vectors", state_vector_count()).drop("states")


def cascade_delete_cells(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Delete retired cells along with their weather history and return the remaining history."""
    warehouse = working_copy(spark, data_dir, WEATHER_CURRENT, WEATHER_HISTORY)
    return maintenance.cascade_delete_cells(warehouse, now).rows.drop("weather")


def compact_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate states and return the retained rows, flagging any with conflicting duplicates."""
    return maintenance.compact_states(
        working_copy(spark, data_dir, STATES)
    ).rows.select(
        *STATES.key, "state_id", "callsign", "cell", "velocity", "n_rows", "conflicting"
    )


def compact_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate hits using the upsert rules, leaving one per aircraft, timestamp and cell."""
    return maintenance.compact_hits(working_copy(spark, data_dir, HITS)).rows.select(
        "hit_id", *HITS.key, "callsign", "weather_ts", "weather", "n_rows"
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit keys and referential integrity and return the violations per table and rule."""
    warehouse = working_copy(
        spark, data_dir, *maintenance.AUDITED_TABLES, WEATHER_CURRENT
    )
    return maintenance.check_constraints(warehouse).rows


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert raw cities, raw weather and hits under constraints and return each row's outcome."""
    warehouse = working_copy(spark, data_dir, CITIES, WEATHER_CURRENT, WEATHER_HISTORY)
    maintenance.enforce_constraints(warehouse)
    documents, raw, hits = read_tables(spark, data_dir, CITY_DOCS, WEATHER_RAW, HITS)
    cities = cities_of_country(documents, DEFAULTS.country, require_coords=False)

    def try_insert(table: Table, df: DataFrame, id_col: str) -> DataFrame:
        outcomes = warehouse[table].offer(df, id_col)
        return outcomes.select(
            lit(table.name).alias("table_name"),
            col("offered_as").alias("row_id"),
            "verdict",
            lit(warehouse[table].read().count()).cast("bigint").alias("table_rows"),
        )

    return (
        try_insert(
            CITIES, cities.withColumn("cell", lit(None).cast("string")), "doc_id"
        )
        .union(
            try_insert(
                WEATHER_HISTORY, raw.withColumnRenamed("payload", "weather"), "doc_id"
            )
        )
        .union(try_insert(HITS, hits, "hit_id"))
    )


def export_recent_hits(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Export the last hour's hits partitioned by date and hour, then read them back."""
    warehouse = working_copy(spark, data_dir, HITS)
    result = exports.export_recent_hits(
        warehouse, warehouse.path("exports", "recent_hits"), now
    )
    return result.rows.drop("lat", "lon").withColumns(
        {"dt": col("dt").cast("date"), "hour": col("hour").cast("int")}
    )


def export_by_columns(
    spark: SparkSession, data_dir: str, *, by: Sequence[str] = ("country", "state")
) -> DataFrame:
    """Export the raw city documents partitioned by the given columns, then read them back."""
    warehouse = working_copy(spark, data_dir, CITY_DOCS)
    exported = exports.export_by_columns(
        warehouse, CITY_DOCS, warehouse.path("exports"), by
    ).rows
    return exported.select(
        "doc_id", "id", "name", "state", "country", "coord.lat", "coord.lon"
    )


def export_curated_run(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Export the curated tables under one run id and return a summary of each export."""
    warehouse = working_copy(
        spark, data_dir, WEATHER_CURRENT, optional=(WEATHER_HISTORY, HITS)
    )
    return exports.export_curated_run(
        warehouse, warehouse.path("exports", "runs"), now
    ).rows


def latest_run_conditions(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Export current weather, then count the cells per condition in the latest run."""
    runs = ExportRuns(spark, working_copy(spark, data_dir).path("exports", "runs"))
    runs.write(
        format_run_id(now),
        WEATHER_CURRENT,
        read_table(spark, data_dir, WEATHER_CURRENT),
    )
    return reports.condition_counts(runs.read(runs.newest(), WEATHER_CURRENT))


def publish_to_database(
    spark: SparkSession, data_dir: str, *, database: Database | None = None
) -> DataFrame:
    """Upsert current weather into a relational database, then read the target table back.

    Uses ``database`` if given, otherwise the JDBC URL in the ``spark.skyhex.database.url`` session
    config. If neither is set, a local session falls back to an embedded database.
    """
    if database is None:
        url = spark.conf.get(DATABASE_URL_SETTING, None)
        database = Database(spark, url) if url else embedded_database(spark)
    warehouse = working_copy(spark, data_dir, WEATHER_CURRENT)
    return exports.publish_current_weather(warehouse, database).rows
