"""Approximate aggregations over the full history using mergeable, bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    timestamp_micros,
    xxhash64,
)

from skyhex.analytics.reports import NO_CALLSIGN
from skyhex.functions import clock
from skyhex.functions.payload import with_payload_fields
from skyhex.functions.values import clean_callsign

# 2^14 HyperLogLog registers: 16 kB at most, for a standard error of 0.8%.
_REGISTER_BITS = 14
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_EXPOSURE_MEASURES = ["temp_k", "wind_ms", "visibility"]


def aircraft_per_cell(states: DataFrame) -> DataFrame:
    """Return first and last seen timestamps and an approximate distinct aircraft count per cell."""
    return (
        states.dropna(subset=["cell", "icao24"])
        .groupBy("cell")
        .agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            _estimate_cardinality(_distinct_sketch("icao24")).alias("n_aircraft"),
        )
    )


def hourly_cell_sketches(states: DataFrame) -> DataFrame:
    """Build an hourly HyperLogLog ``sketch`` of the distinct cells with traffic."""
    return (
        states.filter(col("cell").isNotNull())
        .groupBy(clock.hour_start("ts").alias("hour_start"))
        .agg(_distinct_sketch("cell").alias("sketch"))
    )


def roll_up_cell_sketches(hourly_sketches: DataFrame) -> DataFrame:
    """Merge :func:`hourly_cell_sketches` into hourly, daily and overall distinct cell estimates."""
    day = timestamp_micros(
        clock.time_bucket("hour_start", clock.DAY) * clock.micros(clock.DAY)
    )
    grain = lit(["hour", "day", "all"])[grouping("day") + grouping("hour_start")]
    return (
        hourly_sketches.withColumns({"day": day, "first_day": day})
        .rollup("day", "hour_start")
        .agg(
            grain.alias("grain"),
            coalesce("hour_start", F.min("first_day")).alias("period_start"),
            _estimate_cardinality(hll_union_agg("sketch")).alias("n_cells"),
        )
        .filter(col("period_start").isNotNull())
        .drop("day", "hour_start")
    )


def exposure_quantiles(hits: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate temperature, wind and visibility quantiles over the hits for each weather label."""
    quantiles = percentile_approx(
        "value", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        with_payload_fields(hits, "label", *_EXPOSURE_MEASURES)
        .unpivot("label", _EXPOSURE_MEASURES, "measure", "value")
        .dropna(subset="value")
        .groupBy("label", "measure")
        .agg(
            count("*").alias("n_values"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def frequent_callsigns(
    hits: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every callsign with at least ``share`` of all hits, and none below ``share - error``.

    Each task builds one frequent-items sketch, which avoids shuffling by callsign. The count error
    is at most ``3.5 * total_hits / capacity``, and the capacity is sized to limit that to
    ``error / 2`` of all hits.
    """
    threshold = share - error / 2
    capacity = math.ceil(7 / error)
    callsign = coalesce(clean_callsign("callsign"), lit(NO_CALLSIGN))
    max_candidates = math.ceil(1 / (share - error))
    top_k = call_function("approx_top_k", callsign, lit(max_candidates), lit(capacity))
    return (
        hits.agg(top_k.alias("heaviest"), count("*").alias("total_hits"))
        .select(inline("heaviest").alias("callsign", "n_hits"), "total_hits")
        .filter(col("n_hits") >= threshold * col("total_hits"))
    )


def _distinct_sketch(column: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64(column), _REGISTER_BITS)


def _estimate_cardinality(sketch: Column) -> Column:
    # Union the sketch with itself so the estimate depends only on the registers, not on row order.
    return hll_sketch_estimate(hll_union(sketch, sketch))
