"""Aggregate reports on current weather and the weather encountered by flights."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    least,
    lit,
)

from skyhex.curation.hits import weather_as_of
from skyhex.curation.states import states_from_snapshots
from skyhex.curation.weather import observations
from skyhex.functions import clock
from skyhex.functions.payload import with_payload_fields
from skyhex.operators.ranking import top_n, with_share
from skyhex.operators.spatial import assign_tiles
from skyhex.session import checkpoint, checkpoint_and_measure
from skyhex.settings import DEFAULTS, Settings

NO_CALLSIGN = "UNKNOWN"
NO_TILE = "(none)"


def weather_mix(
    hits: DataFrame, now: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count recent hits per weather label, in descending order, with the total and percentage."""
    recent = hits.filter(clock.since("ts", now - settings.hit_window))
    counts = (
        with_payload_fields(recent, "label")
        .groupBy("label")
        .agg(count("*").alias("n_hits"))
    )
    n_hits = col("n_hits")
    total = col("total_hits")
    # Use integer arithmetic for exact half-up rounding.
    pct_tenths = call_function("div", 2000 * n_hits + total, 2 * total)
    return (
        counts.withColumn("total_hits", F.sum("n_hits").over(Window.partitionBy()))
        .withColumn("pct", pct_tenths / 10)
        .orderBy(desc("n_hits"), "label")
    )


def top_callsigns(
    hits: DataFrame, now: datetime, n: int = 15, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ``n`` callsigns by recent hit count, without normalising them."""
    counts = (
        hits.filter(clock.since("ts", now - settings.hit_window))
        .groupBy(coalesce("callsign", lit(NO_CALLSIGN)).alias("callsign"))
        .agg(count("*").alias("n_hits"))
    )
    return top_n(counts, desc("n_hits"), "callsign", n=n)


def condition_counts(current: DataFrame) -> DataFrame:
    """Count cells per weather condition (``wx_main``), excluding null conditions."""
    return (
        with_payload_fields(current, "summary")
        .filter(col("summary").isNotNull())
        .groupBy(col("summary").alias("wx_main"))
        .agg(count("*").alias("n_cells"))
    )


def temperature_histogram(current: DataFrame, n_bins: int = 40) -> DataFrame:
    """Count cells in equal-width bins over the observed temperature range, including empty bins."""
    temperatures, bounds = checkpoint_and_measure(
        with_payload_fields(current, "temp_k").select("temp_k").dropna(),
        low=F.min("temp_k"),
        high=F.max("temp_k"),
    )
    bins = current.sparkSession.range(1, n_bins + 1, numPartitions=1)
    if bounds["low"] is None:
        bins = bins.limit(0)
    low = bounds["low"] or 0.0
    high = bounds["high"] or 0.0
    if low == high:
        low, high = low - 0.5, high + 0.5

    bin_id = least(
        lit(n_bins), 1 + floor(n_bins * (col("temp_k") - low) / (high - low))
    )
    return (
        temperatures.select(bin_id.alias("id"), "temp_k")
        .unionByName(bins, allowMissingColumns=True)
        .groupBy(col("id").cast("int").alias("bin"))
        .agg(count("temp_k").alias("n_cells"))
        .select(
            "bin",
            (low + (col("bin") - 1) * (high - low) / n_bins).alias("temp_from"),
            (low + col("bin") * (high - low) / n_bins).alias("temp_to"),
            "n_cells",
        )
    )


def tile_weather_mix(hits: DataFrame, tiles: DataFrame) -> DataFrame:
    """Compute the weather label distribution per tile and day. Boundary hits count in each tile."""
    tiled_hits = assign_tiles(with_payload_fields(hits, "label"), tiles, "left")
    dated_hits = tiled_hits.fillna({"tile_id": NO_TILE}).withColumn(
        "dt", clock.utc_date("ts")
    )
    return _label_distribution(dated_hits, "tile_id", "dt")


def hourly_mix_from_snapshots(
    snapshots: DataFrame, history: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the hourly distribution of hits by weather label directly from raw tile snapshots."""
    weather = weather_as_of(observations(history, "label"), settings.match_tolerance)
    states = checkpoint(states_from_snapshots(snapshots).select("icao24", "ts", "cell"))
    hits = weather.join_nearest(states)
    return _label_distribution(
        hits.withColumn("hour_start", clock.hour_start("ts")), "hour_start"
    )


def _label_distribution(hits: DataFrame, *group_cols: str) -> DataFrame:
    counts = hits.groupBy(*group_cols, "label").agg(
        count("*").alias("n_hits"), count_distinct("icao24").alias("n_aircraft")
    )
    return with_share(counts, "n_hits", *group_cols)
