"""Spatial analytics for grid cells and nearby cities."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from skyhex.curation.weather import fresh_fields
from skyhex.functions import clock
from skyhex.functions.geo import is_valid_position
from skyhex.functions.grid import with_adjacent_cells, with_cell, with_center
from skyhex.operators.h3 import with_h3_cell, with_h3_center, with_h3_neighbours
from skyhex.operators.keyed import lookup_join, with_match_flag
from skyhex.operators.spatial import nearest_place
from skyhex.settings import DEFAULTS, Settings


def distinct_cells(*tables: DataFrame) -> DataFrame:
    """Return the distinct non-null ``cell`` values across all input tables."""
    return (
        reduce(DataFrame.union, (table.select("cell") for table in tables))
        .dropna()
        .distinct()
    )


def cell_centers(*tables: DataFrame) -> DataFrame:
    """Return the centre (the weather sampling point) of each distinct cell in the input tables."""
    return with_center(distinct_cells(*tables))


def h3_cell_centers(documents: DataFrame, states: DataFrame) -> DataFrame:
    """Count city documents and states per resolution-6 H3 cell and add the cell's centre."""
    cities = documents.select("coord.lat", "coord.lon", lit(True).alias("is_city"))
    reports = (
        states.select("state_id", "lat", "lon")
        .distinct()
        .select("lat", "lon", lit(False))
    )
    counts = (
        with_h3_cell(
            cities.union(reports).filter(is_valid_position()), "h3_res6", resolution=6
        )
        .groupBy("h3_res6")
        .agg(
            count_if("is_city").alias("n_cities"),
            count_if(~col("is_city")).alias("n_states"),
        )
    )
    return with_h3_center(counts, "h3_res6").select(
        "h3_res6", "lat", "lon", "n_cities", "n_states"
    )


def occupied_h3_cells(documents: DataFrame, states: DataFrame) -> DataFrame:
    """Return the distinct ``h3_res6`` cells that contain a city document or a state."""
    positions = documents.select("coord.lat", "coord.lon").union(
        states.select("lat", "lon")
    )
    indexed = with_h3_cell(positions.filter(is_valid_position()), "h3_res6")
    return indexed.select("h3_res6").distinct()


def h3_cell_neighbours(origins: DataFrame, occupied: DataFrame) -> DataFrame:
    """Pair each distinct ``h3_res6`` with every ``neighbor`` and flag the occupied neighbours."""
    pairs = with_h3_neighbours(
        origins.select("h3_res6").distinct(), "h3_res6", "neighbor"
    )
    occupied_keys = occupied.select(col("h3_res6").alias("neighbor"))
    return with_match_flag(pairs, occupied_keys, "neighbor", "neighbor_occupied")


def city_weather_traffic(
    cities: DataFrame,
    current: DataFrame,
    states: DataFrame,
    now: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each city's fresh weather and recent aircraft count in its own and adjacent cells."""
    recent = states.filter(clock.since("ts", now - settings.hit_window)).select(
        "cell", "icao24"
    )
    counts = (
        with_adjacent_cells(recent.dropna().distinct(), "centre", include_own=True)
        .groupBy(col("centre").alias("cell"))
        .agg(count_distinct("icao24").alias("n_aircraft"))
    )
    cells = with_cell(cities.filter(is_valid_position())).select("city_id", "cell")
    fresh = fresh_fields(current, now, settings.current_max_age, "label").drop(
        "weather_ts"
    )
    return lookup_join(lookup_join(cells, fresh, "cell"), counts, "cell").fillna(
        {"n_aircraft": 0}
    )


def nearest_city_per_cell(
    hits: DataFrame, cities: DataFrame, radius_km: float = 25.0
) -> DataFrame:
    """Count hits per cell and add the city nearest its centre within ``radius_km``, if any."""
    counts = (
        hits.filter(col("cell").isNotNull())
        .groupBy("cell")
        .agg(count("*").alias("n_hits"))
    )
    nearest = nearest_place(
        cell_centers(hits),
        cities,
        point_id="cell",
        place_id="city_id",
        radius_km=radius_km,
    )
    nearest_with_names = nearest.join(cities.select("city_id", "name"), "city_id")
    return counts.join(nearest_with_names, "cell", "left").select(
        "cell", "n_hits", "city_id", "name", "distance_km"
    )
