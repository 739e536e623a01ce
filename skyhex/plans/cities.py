"""Plans for cities and the grid."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, lit, when

from skyhex.analytics import places
from skyhex.curation import cities
from skyhex.jobs import cities as jobs
from skyhex.operators.grids import EQUAL_AREA
from skyhex.operators.h3 import with_h3_cell
from skyhex.plans.folder import NOW, read_table, read_tables, working_copy
from skyhex.settings import DEFAULTS
from skyhex.tables import (
    CITIES,
    CITY_DOCS,
    CITY_FILES,
    HITS,
    STATES,
    WEATHER_CURRENT,
    Table,
)


def scan_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the readable city files into typed rows with document ids, keeping duplicates."""
    parsed = cities.parse_city_files(read_table(spark, data_dir, CITY_FILES))
    return parsed.filter("readable").select(
        "file_id",
        "pos",
        "doc_id",
        "id",
        "name",
        "state",
        "country",
        "coord.lat",
        "coord.lon",
    )


def transform_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the city documents with a transform that cleans names and drops rows without one."""
    documents = read_table(spark, data_dir, CITY_DOCS)
    result = jobs.load_documents(
        working_copy(spark, data_dir), CITY_DOCS, documents, transform=cities.tidy_name
    )
    return result.rows.select(
        "doc_id", "id", "name", "state", "country", "coord.lat", "coord.lon"
    )


def cities_by_country(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = DEFAULTS.country,
    require_coords: bool = False,
) -> DataFrame:
    """Return one country's raw city documents as flattened rows."""
    documents = read_table(spark, data_dir, CITY_DOCS)
    return cities.cities_of_country(documents, country, require_coords=require_coords)


def load_us_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw US cities into the city table and return every city with the action taken."""
    return jobs.upsert_cities(working_copy(spark, data_dir, CITY_DOCS, CITIES)).rows


def index_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every city's cell and flag the ones that changed."""
    result = jobs.index_cities(working_copy(spark, data_dir, CITIES))
    return result.rows.select("city_id", "valid", "cell", "changed")


def distinct_city_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cells that contain a city with a valid position."""
    return cities.city_cells(
        cities.with_recomputed_cells(read_table(spark, data_dir, CITIES))
    )


def cell_index_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the indexable cities, the skipped cities and the distinct cells occupied."""
    return cities.with_recomputed_cells(read_table(spark, data_dir, CITIES)).agg(
        count_if("valid").alias("n_indexed"),
        count_if(~col("valid")).alias("n_skipped"),
        count_distinct(when(col("valid"), col("cell"))).alias("n_cells"),
    )


def populate_weather_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the current weather table with the city cells and return all of its cells."""
    result = jobs.populate_weather_cells(
        working_copy(spark, data_dir, CITIES, WEATHER_CURRENT)
    )
    has_weather = col("weather").isNotNull().alias("has_weather")
    return result.rows.select("cell", "last_updated", has_weather, "added", "n_cities")


def cell_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre of every cell that has current weather or traffic."""
    tables = read_tables(spark, data_dir, WEATHER_CURRENT, STATES, on=EQUAL_AREA)
    return places.cell_centers(*tables)


def standard_hexagon_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored cell and standard H3 id (resolution 6) of every city and aircraft state."""

    def read_positions(table: Table, id_col: str) -> DataFrame:
        source_cols = lit(table.name).alias("table_name"), col(id_col).alias("row_id")
        return read_table(spark, data_dir, table).select(
            *source_cols, "lat", "lon", "cell"
        )

    positions = read_positions(CITIES, "city_id").union(
        read_positions(STATES, "state_id")
    )
    return with_h3_cell(positions, "h3_res6", resolution=6)


def standard_hexagon_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre of every standard H3 cell (resolution 6) with a city or aircraft state."""
    return places.h3_cell_centers(*read_tables(spark, data_dir, CITY_DOCS, STATES))


def city_weather_traffic(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return each city's current weather and the aircraft that passed nearby in the last hour."""
    tables = read_tables(
        spark, data_dir, CITIES, WEATHER_CURRENT, STATES, on=EQUAL_AREA
    )
    return places.city_weather_traffic(*tables, now)


def nearest_city_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cell that has hits with the nearest city within 25 km."""
    return places.nearest_city_per_cell(
        *read_tables(spark, data_dir, HITS, CITIES, on=EQUAL_AREA)
    )
