"""Validity intervals and daily aggregates of the weather history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct, try_divide

from skyhex.curation.weather import deduplicate_observations
from skyhex.functions import clock
from skyhex.functions.payload import UNKNOWN
from skyhex.operators.runs import Runs


def weather_spells(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 intervals of each cell's label. The latest has a null ``valid_to``."""
    return (
        Runs("cell", "fetched_at", label="label")
        .pieces(deduplicate_observations(history, "label"))
        .groupBy("cell", col("run_start").alias("valid_from"), "label")
        .agg(
            max_by("next_time", "piece_start").alias("valid_to"),
            min_by("previous.label", "piece_start").alias("previous_label"),
            F.sum("n_rows").alias("n_obs"),
        )
        .select("cell", "valid_from", "valid_to", "label", "previous_label", "n_obs")
    )


def daily_cell_weather(history: DataFrame) -> DataFrame:
    """Compute temperature stats, max wind and the most frequent known label per cell and day."""
    label_stats = (
        deduplicate_observations(history, "label", "temp_k", "wind_ms")
        .groupBy("cell", clock.utc_date("fetched_at").alias("dt"), "label")
        .agg(
            count("*").alias("n"),
            F.min("temp_k").alias("coldest"),
            F.max("temp_k").alias("warmest"),
            F.sum("temp_k").alias("temp_sum"),
            count("temp_k").alias("n_temps"),
            F.max("wind_ms").alias("wind_ms"),
        )
    )
    sort_key = struct(col("label") == UNKNOWN, -col("n"), "label")
    return label_stats.groupBy("cell", "dt").agg(
        F.sum("n").alias("n_obs"),
        F.min("coldest").alias("min_temp_k"),
        try_divide(F.sum("temp_sum"), F.sum("n_temps")).alias("mean_temp_k"),
        F.max("warmest").alias("max_temp_k"),
        F.max("wind_ms").alias("max_wind"),
        min_by("label", sort_key).alias("main_label"),
    )
