"""Flight leg sessionization and weather impact analysis."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    cos,
    count,
    count_distinct,
    count_if,
    desc,
    last,
    radians,
    sin,
    sqrt,
    when,
    zeroifnull,
)

from skyhex.curation.hits import nearest_weather
from skyhex.curation.states import deduplicate_states
from skyhex.curation.weather import fresh_fields
from skyhex.functions import clock
from skyhex.functions.geo import distance_km, is_usable_position, position
from skyhex.functions.payload import is_precipitation, with_payload_fields
from skyhex.functions.values import (
    clean_callsign,
    finite,
    first_non_null,
    is_finite,
    last_non_null,
)
from skyhex.operators.keyed import first_per_key, lookup_join
from skyhex.operators.runs import Runs, once_per_piece, unpack_members, with_previous
from skyhex.settings import DEFAULTS, Settings
from skyhex.tables import STATES

# Lower bounds of the middle and high barometric altitude bands, in metres.
MIDDLE_BAND_FROM = 3000
HIGH_BAND_FROM = 7500


def flight_legs(states: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sessionize each aircraft's reports into legs at long gaps and compute the distance flown.

    Unusable positions are skipped when computing the distance.
    """
    leg_runs = Runs("icao24", "ts", max_gap=settings.leg_gap)
    reports = (
        leg_runs.sliced(deduplicate_states(states))
        .withColumn("fix", when(is_usable_position(), position()))
        .withColumn("earlier_fix", _previous_non_null("fix", leg_runs.within_slice))
        .withColumn("callsign", clean_callsign("callsign"))
    )
    segments = leg_runs.pieces(
        reports,
        cells=collect_set("cell"),
        callsign=first_non_null("callsign", "ts"),
        max_altitude=F.max(finite("baro_altitude")),
        km=F.sum(distance_km("earlier_fix", "fix")),
        first_fix=first_non_null("fix", "ts"),
        last_fix=last_non_null("fix", "ts"),
    )

    leg_window = Window.partitionBy("icao24", "run_start").orderBy("piece_start")
    linked_segments = segments.withColumn(
        "earlier_fix", _previous_non_null("last_fix", leg_window)
    ).withColumn(
        "km", zeroifnull("km") + zeroifnull(distance_km("earlier_fix", "first_fix"))
    )
    return (
        unpack_members(linked_segments, "cells", "cell")
        .groupBy("icao24", col("run_start").alias("leg_start"))
        .agg(
            F.max("piece_end").alias("leg_end"),
            F.sum(once_per_piece("n_rows")).alias("n_states"),
            count_distinct("cell").alias("n_cells"),
            first_non_null("callsign", "piece_start").alias("callsign"),
            F.max("max_altitude").alias("max_altitude"),
            F.sum(once_per_piece("km")).alias("distance_km"),
        )
    )


def leg_progress(states: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the :func:`flight_legs` legs with their ``n_airborne`` count and ``last_cell``."""
    segments = Runs("icao24", "ts", max_gap=settings.leg_gap).pieces(
        deduplicate_states(states),
        n_airborne=count_if(~col("on_ground")),
        last_cell=last_non_null("cell", "ts"),
    )
    return segments.groupBy("icao24", col("run_start").alias("leg_start")).agg(
        F.max("piece_end").alias("leg_end"),
        F.sum("n_rows").alias("n_states"),
        F.sum("n_airborne").alias("n_airborne"),
        last_non_null("last_cell", "piece_start").alias("last_cell"),
    )


def exposure_episodes(hits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per continuous period that an aircraft spent under the same weather label."""
    parsed_hits = with_payload_fields(hits, "label", "temp_k", "wind_ms")
    segments = Runs("icao24", "ts", max_gap=settings.leg_gap, label="label").pieces(
        first_per_key(parsed_hits, STATES.key, desc("hit_id")),
        cells=collect_set("cell"),
        temp_k=F.min("temp_k"),
        wind_ms=F.max("wind_ms"),
    )
    return (
        unpack_members(segments, "cells", "cell")
        .groupBy("icao24", col("run_start").alias("start_ts"), "label")
        .agg(
            F.max("piece_end").alias("end_ts"),
            F.sum(once_per_piece("n_rows")).alias("n_hits"),
            count_distinct("cell").alias("n_cells"),
            F.min("temp_k").alias("min_temp_k"),
            F.max("wind_ms").alias("max_wind"),
        )
        .select(
            "icao24",
            "start_ts",
            "end_ts",
            "label",
            "n_hits",
            "n_cells",
            "min_temp_k",
            "max_wind",
        )
    )


def precipitation_entries(hits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return hits where an aircraft enters precipitation or reappears in it after a reporting gap.

    ``hits`` must include the payload's ``condition``. Hits with a null condition are ignored.
    """
    deduplicated = first_per_key(hits, STATES.key, "hit_id")
    labelled = deduplicated.withColumnRenamed("condition", "label").dropna(
        subset="label"
    )
    return (
        with_previous(labelled, "icao24", "ts", "label", within=settings.leg_gap)
        .filter(
            is_precipitation("label")
            & ~is_precipitation("previous_label").eqNullSafe(True)
        )
        .select("icao24", "ts", "cell", "label", "previous_label")
    )


def live_aircraft_weather(
    states: DataFrame,
    current_weather: DataFrame,
    now: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each active aircraft's latest on-grid state, with its cell's weather if fresh."""
    recent = deduplicate_states(
        states.filter(clock.since("ts", now - settings.active_window))
    )
    latest = first_per_key(
        recent.filter(col("cell").isNotNull()), "icao24", desc("ts")
    ).select(
        "icao24",
        "ts",
        clean_callsign("callsign").alias("callsign"),
        "lat",
        "lon",
        "cell",
    )
    fresh_weather = fresh_fields(
        current_weather, now, settings.current_max_age, "label", "temp_k"
    )
    return lookup_join(latest, fresh_weather, "cell")


def behaviour_by_weather(
    states: DataFrame, history: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate airborne ground speed and vertical rate by weather label and altitude band."""
    band = (
        when(col("baro_altitude") < MIDDLE_BAND_FROM, "low")
        .when(col("baro_altitude") < HIGH_BAND_FROM, "middle")
        .otherwise("high")
    )
    return (
        nearest_weather(states, history, "label", tolerance=settings.match_tolerance)
        .filter(~col("on_ground") & is_finite("baro_altitude"))
        .groupBy("label", band.alias("band"))
        .agg(
            count("*").alias("n_states"),
            count_distinct("icao24").alias("n_aircraft"),
            avg(finite("velocity")).alias("mean_velocity"),
            sqrt(avg(finite("vert_rate") ** 2)).alias("rms_vert_rate"),
        )
    )


def states_in_wind(
    states: DataFrame, history: DataFrame, *fields: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return airborne states whose nearest observation has wind data, adding wind components.

    ``headwind`` is negative for a tailwind and ``crosswind`` positive from the right, both in m/s.
    """
    matched = nearest_weather(
        states,
        history,
        "wind_ms",
        "wind_deg",
        *fields,
        tolerance=settings.match_tolerance
    )
    wind_speed = col("wind_ms")
    relative_angle = radians(col("wind_deg") - col("heading"))
    return (
        matched.filter(~col("on_ground") & is_finite("heading"))
        .dropna(subset=["wind_ms", "wind_deg"])
        .withColumn("headwind", wind_speed * cos(relative_angle))
        .withColumn("crosswind", wind_speed * sin(relative_angle))
    )


def _previous_non_null(column: str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return last(column, ignorenulls=True).over(preceding_rows)
