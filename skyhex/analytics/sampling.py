"""Weather sampling coverage, gap filling and planning to reduce API requests."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from skyhex.curation.states import deduplicate_states
from skyhex.curation.weather import fresh_fields
from skyhex.functions import clock
from skyhex.operators.cover import greedy_cover
from skyhex.operators.reach import nearest_sources
from skyhex.settings import DEFAULTS, Settings


def cell_traffic_hourly(states: DataFrame, history: DataFrame) -> DataFrame:
    """Count traffic and weather fetches for every cell and hour that has either."""
    traffic = (
        deduplicate_states(states)
        .filter(col("cell").isNotNull())
        .groupBy("cell", clock.hour_start("ts").alias("hour_start"))
        .agg(
            count("*").alias("n_states"),
            count_distinct("icao24").alias("n_aircraft"),
            count_if("on_ground").alias("n_on_ground"),
        )
    )
    fetches = history.groupBy(
        "cell", clock.hour_start("fetched_at").alias("hour_start")
    ).agg(count_distinct("fetched_at").alias("n_fetches"))
    return traffic.join(fetches, ["cell", "hour_start"], "full").fillna(0)


def fill_weather_gaps(
    current: DataFrame,
    states: DataFrame,
    now: datetime,
    max_steps: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Label each cell in ``current`` or ``states`` from the nearest cell with fresh weather.

    Labels propagate only through cells in those tables, for at most ``max_steps`` hops.
    """
    is_fresh = clock.since("last_updated", now - settings.queue_max_age)
    is_source = is_fresh & col("weather").isNotNull()
    cells = (
        current.select("cell", is_source.eqNullSafe(True).alias("is_source"))
        .union(states.select("cell", lit(False)).dropna())
        .groupBy("cell")
        .agg(F.max("is_source").alias("is_source"))
    )
    sources = fresh_fields(current, now, settings.queue_max_age, "label")
    filled = nearest_sources(cells, max_steps).join(
        sources.withColumnRenamed("cell", "source_cell"), "source_cell"
    )
    return cells.join(filled, "cell", "left").select(
        "cell", "source_cell", "n_steps", "label"
    )


def plan_sampling_cells(
    states: DataFrame, now: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Greedily select one run's cells to fetch by the traffic they and their neighbours cover."""
    traffic = (
        deduplicate_states(states.filter(clock.since("ts", now - settings.hit_window)))
        .filter(col("cell").isNotNull())
        .groupBy("cell")
        .agg(count("*").alias("weight"))
    )
    selected_cells = greedy_cover(traffic, settings.requests_per_run)
    return selected_cells.withColumnsRenamed(
        {"covered": "n_states", "gain": "n_new_states"}
    )
