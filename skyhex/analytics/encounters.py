"""Predict encounters between aircraft and moving storms, assuming constant velocity for both."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    cos,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    struct,
    timestamp_micros,
    timestamp_seconds,
    transform,
    unix_micros,
    zeroifnull,
)

from skyhex.curation.states import deduplicate_states
from skyhex.functions import clock, grid
from skyhex.functions.geo import is_usable_position, is_valid_position
from skyhex.functions.values import clamp, is_finite
from skyhex.operators.keyed import first_per_key
from skyhex.operators.spread import KeyPartitioner

HORIZON_S, STEP_S = 1800, 15
# Scale factor for forecasts, which extrapolate linearly in latitude and longitude.
KM_PER_DEGREE = 111.195

_REGION_KEY = ["hour_start", "region_id"]
# A region's position is treated as observed at the midpoint of its hour.
_OBSERVED_AT_S = 1800
# No storm drifts this far out of range, so larger coordinates can be clamped to the edge bins.
_MAX_ABS_DEGREES = 2000.0
_IN_BOX = "lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max"


def storm_encounters(
    cells: DataFrame, regions: DataFrame, states: DataFrame
) -> DataFrame:
    """Predict storm encounters within 30 minutes of each aircraft's first airborne state per hour.

    Storms are the previous hour's ``regions``, made up of ``cells`` and moving at ``east_kmh`` and
    ``north_kmh``, so no future observations leak into a forecast. Returns ``icao24``, ``ts``, the
    region key and ``meet_at``, the first 15-second step at which the aircraft is inside the storm.

    Candidate pairs come from joining aircraft paths to the areas swept by storms on one-degree
    spatial bins.
    """
    storms = _storms_with_velocity(cells, regions)
    aircraft = _forecast_start_states(states)
    steps = sequence(lit(0), lit(HORIZON_S), lit(STEP_S))

    def spatial_bin_at(seconds: Column) -> Column:
        return struct(
            *(
                _spatial_bin(_extrapolate_coordinate(axis, seconds)).alias(axis)
                for axis in ("lat", "lon")
            )
        )

    path_bins = array_distinct(transform(steps, spatial_bin_at))
    paths = aircraft.withColumn("square", explode(path_bins))
    candidates = (
        paths.join(_explode_storm_bins(storms), ["hour_start", "square"])
        .drop("square")
        .distinct()
    )

    seconds = col("seconds")
    elapsed_s = (
        clock.micros_between("hour_start", "ts") / 1e6 - _OBSERVED_AT_S + seconds
    )
    relative_coords = {
        axis: _extrapolate_coordinate(axis, seconds)
        - col(f"storm_{axis}_per_s") * elapsed_s
        for axis in ("lat", "lon")
    }
    positions = candidates.withColumn("seconds", explode(steps)).withColumns(
        relative_coords
    )
    in_bbox = positions.filter(_IN_BOX)
    encounter_ts = timestamp_micros(
        unix_micros("ts") + F.min(seconds).cast("bigint") * 1_000_000
    )
    return (
        grid.with_cell(in_bbox)
        .join(cells, [*_REGION_KEY, "cell"], "left_semi")
        .groupBy("icao24", "ts", *_REGION_KEY)
        .agg(encounter_ts.alias("meet_at"))
    )


def aircraft_in_path(
    cells: DataFrame, regions: DataFrame, states: DataFrame
) -> DataFrame:
    """Count the next hour's distinct aircraft inside each region, projected one hour ahead."""
    spatial_bin = struct(
        *(_spatial_bin(col(axis)).alias(axis) for axis in ("lat", "lon"))
    )
    positions = (
        states.dropna(subset="icao24")
        .filter(is_valid_position())
        .select(
            "icao24",
            "lat",
            "lon",
            _previous_hour_start().alias("hour_start"),
            spatial_bin.alias("square"),
        )
    )
    relative_coords = {
        axis: col(axis) - col(f"storm_{axis}_per_s") * 3600 for axis in ("lat", "lon")
    }
    partitioner = KeyPartitioner.of(states, cells)
    storms = _storms_with_velocity(cells, regions)
    candidates = partitioner.join(
        positions, _explode_storm_bins(storms), ["hour_start", "square"]
    )
    # A bin may contain many storms, so filter on each storm's bounding box before the shuffle.
    in_bbox = candidates.withColumns(relative_coords).filter(_IN_BOX)
    in_storm = partitioner.join(
        grid.with_cell(in_bbox), cells, [*_REGION_KEY, "cell"], "semi"
    )
    return in_storm.groupBy(_REGION_KEY).agg(count_distinct("icao24"))


def _previous_hour_start() -> Column:
    return timestamp_seconds(3600 * (clock.time_bucket("ts", clock.HOUR) - 1))


def _forecast_start_states(states: DataFrame) -> DataFrame:
    """Return the initial forecast states, keyed by the previous ``hour_start`` to join storms."""
    airborne = deduplicate_states(states).filter(
        ~col("on_ground")
        & is_usable_position()
        & is_finite("velocity")
        & is_finite("heading")
    )
    hourly = airborne.withColumn("hour_start", _previous_hour_start())
    first_states = first_per_key(hourly, ["icao24", "hour_start"], "ts")
    km_per_s = col("velocity") / 1000
    heading = radians("heading")
    velocity_cols = _degrees_per_s(km_per_s * sin(heading), km_per_s * cos(heading), "")
    return first_states.select(
        "icao24", "ts", "hour_start", "lat", "lon", *velocity_cols
    )


def _storms_with_velocity(cells: DataFrame, regions: DataFrame) -> DataFrame:
    bboxes = (
        grid.with_bounds(cells)
        .groupBy(_REGION_KEY)
        .agg(
            *(F.min(bound).alias(bound) for bound in ("lat_min", "lon_min")),
            *(F.max(bound).alias(bound) for bound in ("lat_max", "lon_max")),
        )
    )
    east, north = (zeroifnull(name) / 3600 for name in ("east_kmh", "north_kmh"))
    return regions.select(*_REGION_KEY, *_degrees_per_s(east, north, "storm_")).join(
        bboxes, _REGION_KEY
    )


def _explode_storm_bins(storms: DataFrame) -> DataFrame:
    """Explode each storm into one row per spatial bin swept during the next hour's forecasts."""
    span_s = 3600 - _OBSERVED_AT_S, 2 * 3600 - _OBSERVED_AT_S + HORIZON_S
    exploded = storms
    for axis in "lat", "lon":
        offsets = [col(f"storm_{axis}_per_s") * seconds for seconds in span_s]
        low = col(f"{axis}_min") + least(*offsets)
        high = col(f"{axis}_max") + greatest(*offsets)
        exploded = exploded.withColumn(
            axis, explode(sequence(_spatial_bin(low), _spatial_bin(high)))
        )
    return exploded.select(*storms.columns, struct("lat", "lon").alias("square"))


def _degrees_per_s(
    east_km_per_s: Column, north_km_per_s: Column, prefix: str
) -> list[Column]:
    return [
        (north_km_per_s / KM_PER_DEGREE).alias(f"{prefix}lat_per_s"),
        (east_km_per_s / (KM_PER_DEGREE * cos(radians("lat")))).alias(
            f"{prefix}lon_per_s"
        ),
    ]


def _extrapolate_coordinate(axis: str, seconds: Column) -> Column:
    return col(axis) + col(f"{axis}_per_s") * seconds


def _spatial_bin(degrees: Column) -> Column:
    return floor(clamp(degrees, -_MAX_ABS_DEGREES, _MAX_ABS_DEGREES))
