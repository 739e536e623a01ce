"""Plans for requesting, storing and summarising weather."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from skyhex.analytics import census, history, monitoring, reports, sampling
from skyhex.curation import requests, weather
from skyhex.jobs import weather as jobs
from skyhex.operators.grids import EQUAL_AREA
from skyhex.plans.folder import NOW, has_table, read_table, read_tables, working_copy
from skyhex.settings import DEFAULTS
from skyhex.sources.sql import run_statement
from skyhex.tables import (
    CURATED_TABLES,
    STATES,
    WEATHER_CURRENT,
    WEATHER_HISTORY,
    WEATHER_RAW,
    WEATHER_RESPONSES,
)

HISTORY_OF_FLOWN_CELLS = """
    SELECT history_id, cell, fetched_at, weather
    FROM weather_history
    WHERE fetched_at >= :weather_from
      AND cell IN (SELECT DISTINCT cell FROM aircraft_states WHERE ts >= :states_from)
"""


def stale_cell_queue(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the cells that the next run will request, stalest first."""
    current_df = read_table(spark, data_dir, WEATHER_CURRENT)
    return requests.stalest_cells(current_df, now, DEFAULTS.requests_per_run)


def budgeted_refresh_plan(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Rank all stale cells and show which fit within today's remaining request budget."""
    return requests.refresh_plan(
        *read_tables(spark, data_dir, WEATHER_CURRENT, WEATHER_RAW), now
    )


def active_cells(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the cells with traffic in the last 20 minutes."""
    return requests.active_cells(read_table(spark, data_dir, STATES), now)


def stale_active_cells(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the cells with recent traffic whose weather is missing or stale."""
    return requests.stale_active_cells(
        *read_tables(spark, data_dir, STATES, WEATHER_CURRENT), now
    )


def plan_sampling_cells(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Select the 500 cells to sample that, with their neighbours, best cover recent traffic."""
    selected_df = sampling.plan_sampling_cells(
        *read_tables(spark, data_dir, STATES, on=EQUAL_AREA), now
    )
    return selected_df.select("cell", "n_states")


def weather_envelope(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Preview a request for every known cell, returning a raw weather row or a failure reason."""
    current_df, responses_df = read_tables(
        spark, data_dir, WEATHER_CURRENT, WEATHER_RESPONSES
    )
    return requests.get_latest_responses(current_df.select("cell"), responses_df, now)


def fetch_stale_weather(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Fetch and store weather for the stalest cells, and return the new raw weather rows."""
    warehouse = working_copy(spark, data_dir, WEATHER_CURRENT, WEATHER_RAW)
    responses_df = read_table(spark, data_dir, WEATHER_RESPONSES)
    result = jobs.fetch_stale_weather(warehouse, responses_df, now)
    return result.rows.select(
        "cell", "lat", "lon", "units", "source", "fetched_at", "payload"
    )


def refresh_active_weather(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Refresh stale active cells in all weather tables and return the refreshed cells."""
    warehouse = working_copy(
        spark, data_dir, STATES, WEATHER_CURRENT, WEATHER_RAW, WEATHER_HISTORY
    )
    responses_df = read_table(spark, data_dir, WEATHER_RESPONSES)
    return jobs.refresh_active_weather(warehouse, responses_df, now).rows.select(
        "cell", "lat", "lon", "fetched_at", "payload", "previous_update", "new_cell"
    )


def latest_raw_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw weather document for each cell that aircraft have visited."""
    latest_df = weather.latest_documents_for_cells(
        *read_tables(spark, data_dir, WEATHER_RAW, STATES)
    )
    return latest_df.select(
        "cell", "doc_id", "lat", "lon", "units", "source", "fetched_at", "payload"
    )


def prepare_weather_rows(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the rows that a sync would write to current weather, each with its raw source row."""
    tables = read_tables(spark, data_dir, WEATHER_RAW, WEATHER_CURRENT)
    return weather.current_weather_updates(*tables, now).filter("parsed").drop("parsed")


def fresh_weather(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the label and temperature of every cell whose weather is at most an hour old."""
    current_df = read_table(spark, data_dir, WEATHER_CURRENT)
    return weather.fresh_fields(
        current_df, now, DEFAULTS.current_max_age, "label", "temp_k"
    )


def sync_current_weather(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Update current weather from each known cell's latest raw payload and return the table."""
    warehouse = working_copy(spark, data_dir, WEATHER_RAW, WEATHER_CURRENT)
    return jobs.sync_current_weather(warehouse, now).rows


def backfill_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from valid raw observations and return the status of every raw row."""
    warehouse = working_copy(
        spark, data_dir, WEATHER_RAW, WEATHER_HISTORY, WEATHER_CURRENT
    )
    return jobs.backfill_weather_history(warehouse).rows


def parse_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw payload into a typed observation in standard units."""
    return weather.typed_observations(read_table(spark, data_dir, WEATHER_RAW))


def payload_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types in each day's raw payloads and report schema drift."""
    return census.profile_payload_schema(read_table(spark, data_dir, WEATHER_RAW))


def weather_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations by condition, parsed strictly, with a default, and as free text."""
    label_cols = ("condition", "label", "summary")
    labelled_df = weather.observations(
        read_table(spark, data_dir, WEATHER_HISTORY), *label_cols
    )
    return labelled_df.groupBy(*label_cols).agg(count("*").alias("n_obs"))


def query_weather_for_cells(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Query recent weather history for cells with recent traffic, using parameterised SQL."""
    existing_tables = [
        table for table in CURATED_TABLES if has_table(spark, data_dir, table)
    ]
    tables = {
        table.name: read_table(spark, data_dir, table) for table in existing_tables
    }
    params = {
        "states_from": now - DEFAULTS.hit_window,
        "weather_from": now - DEFAULTS.history_window,
    }
    return run_statement(spark, HISTORY_OF_FLOWN_CELLS, tables, params)


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of current temperatures with 40 equal-width bins."""
    return reports.temperature_histogram(read_table(spark, data_dir, WEATHER_CURRENT))


def weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each cell's history into one validity interval per period of unchanged weather."""
    return history.weather_spells(read_table(spark, data_dir, WEATHER_HISTORY))


def daily_cell_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weather history by cell and day."""
    return history.daily_cell_weather(read_table(spark, data_dir, WEATHER_HISTORY))


def provider_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily request budget usage and the requests wasted on fresh cells."""
    return monitoring.provider_usage_daily(read_table(spark, data_dir, WEATHER_RAW))


def cell_traffic_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic with weather sampling by cell and hour."""
    return sampling.cell_traffic_hourly(
        *read_tables(spark, data_dir, STATES, WEATHER_HISTORY)
    )


def fill_weather_gaps(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Impute weather for cells without fresh data from nearby cells that have it."""
    tables = read_tables(spark, data_dir, WEATHER_CURRENT, STATES, on=EQUAL_AREA)
    return sampling.fill_weather_gaps(*tables, now)
