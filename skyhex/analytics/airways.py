"""Build a baseline profile for each airway and flag flights that deviate beyond fixed thresholds.

Positions are projected to along-track and cross-track coordinates using the airway's mean bearing.
Each along-track kilometre is a *station*, and the profile holds per-station medians over each
passing flight's nearest report. Medians use one quantile sketch per station, so a busy airway is
never shuffled into a single task.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    bool_or,
    ceil,
    col,
    cos,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    floor,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    percentile_approx,
    pmod,
    radians,
    regr_slope,
    sequence,
    sin,
    sqrt,
    struct,
    zeroifnull,
)

from skyhex.curation.weather import observations
from skyhex.functions import clock
from skyhex.functions.geo import KM_PER_DEGREE, is_usable_position
from skyhex.functions.grid import with_center
from skyhex.functions.payload import is_precipitation, may_contain_precipitation
from skyhex.functions.values import is_finite
from skyhex.operators.keyed import first_per_key, lookup_join, with_match_flag
from skyhex.operators.spatial import within_distance
from skyhex.session import checkpoint

FLAGS = ("off_track", "off_altitude", "off_speed")

# Maximum report-to-station distance, and half-width of the window used to fit the course slope.
_REACH_KM, _SLOPE_KM = 12, 8
_METRIC_COLUMNS = ("across", "baro_altitude", "velocity", "miss")
_STATION_KEY = ["airway", "station"]


@dataclass(frozen=True)
class DeviationThresholds:
    """Thresholds for flagging deviations from the baseline and attributing them to weather."""

    track_km: float = 6.0
    altitude_m: float = 300.0
    speed_share: float = 0.1
    successive_reports: int = 3
    weather_km: float = 30.0
    weather_time: timedelta = timedelta(minutes=30)
    wet_cells: int = 3


def flag_flights(
    states: DataFrame,
    history: DataFrame,
    thresholds: DeviationThresholds = DeviationThresholds(),
) -> DataFrame:
    """Return one row per flight with ``airway``, ``n_reports``, ``FLAGS`` and ``weather_caused``.

    Only reports with a usable position, altitude and speed are considered. A flag is set when
    enough consecutive reports exceed the same threshold. A deviation is attributed to weather when
    enough cells near one of the flagged reports had precipitation around that report's timestamp.
    """
    reports = checkpoint(_with_airway_coordinates(checkpoint(_prepare_reports(states))))
    with_flags = checkpoint(
        _with_flags(reports, checkpoint(_build_station_profiles(reports)), thresholds)
    )
    flights = with_flags.groupBy("flight_id", "airway").agg(
        count("*").alias("n_reports"), *(bool_or(flag).alias(flag) for flag in FLAGS)
    )
    near_precipitation = _filter_near_precipitation(
        with_flags.filter(greatest(*FLAGS)), history, thresholds
    )
    return with_match_flag(flights, near_precipitation, "flight_id", "weather_caused")


def _prepare_reports(states: DataFrame) -> DataFrame:
    is_usable = (
        is_usable_position() & is_finite("baro_altitude") & is_finite("velocity")
    )
    reports = first_per_key(states, ["flight_id", "ts"], "state_id").filter(is_usable)
    return reports.select(
        *("flight_id", "ts", "lat", "lon", "baro_altitude", "velocity"),
        first("airway").over(_flight_window()).alias("airway"),
        *(
            lag(axis).over(_flight_window()).alias(f"from_{axis}")
            for axis in ("lat", "lon")
        ),
    )


def _with_airway_coordinates(reports: DataFrame) -> DataFrame:
    """Add each report's offsets in km ``along`` and ``across`` its airway's mean bearing."""
    heading = atan2(*_east_north_offsets_km("from_lat", "from_lon"))
    bearing = atan2(avg(sin(heading)), avg(cos(heading)))
    reference_frames = reports.groupBy("airway").agg(
        *(
            percentile_approx(axis, 0.5).alias(f"middle_{axis}")
            for axis in ("lat", "lon")
        ),
        zeroifnull(F.round(bearing, 3)).alias("bearing"),
    )
    east, north = _east_north_offsets_km("middle_lat", "middle_lon")
    sin_bearing = sin("bearing")
    cos_bearing = cos("bearing")
    return lookup_join(reports, reference_frames, "airway").select(
        *("flight_id", "airway", "ts", "lat", "lon", "baro_altitude", "velocity"),
        (east * sin_bearing + north * cos_bearing).alias("along"),
        (east * cos_bearing - north * sin_bearing).alias("across"),
    )


def _nearest_reports_per_station(reports: DataFrame) -> DataFrame:
    """Return each flight's nearest report per ``station`` in range, breaking ties by earliest time.

    A report's candidate stations are bounded by the midpoints to its along-track neighbours.
    """
    track_window = Window.partitionBy("flight_id").orderBy("along", "ts")
    along = col("along")
    report = struct("along", "ts")
    nearest_station = F.round(along).cast("bigint")
    first_station = greatest(
        nearest_station - _REACH_KM, floor((col("behind.along") + along) / 2)
    )
    last_station = least(
        nearest_station + _REACH_KM, ceil((along + col("ahead.along")) / 2)
    )

    def sort_key(candidate: Column) -> Column:
        return struct(
            F.abs(candidate["along"] - col("station")).alias("miss"),
            candidate["ts"].alias("ts"),
        )

    def ranks_before(neighbour_col: str) -> Column:
        return isnull(neighbour_col) | (sort_key(report) < sort_key(col(neighbour_col)))

    return (
        reports.withColumn("repeats", lag(along).over(track_window).eqNullSafe(along))
        .filter("NOT repeats")
        .withColumns(
            {
                "behind": lag(report).over(track_window),
                "ahead": lead(report).over(track_window),
            }
        )
        .withColumn("station", explode(sequence(first_station, last_station)))
        .filter(ranks_before("behind") & ranks_before("ahead"))
        .select(*reports.columns, "station", sort_key(report)["miss"].alias("miss"))
    )


def _build_station_profiles(reports: DataFrame) -> DataFrame:
    """Compute per-station medians (``usual``) and the course ``slope`` relative to the bearing."""
    # Repartition first: per-task partial sketches would be larger than the rows and slow to merge.
    nearest = _nearest_reports_per_station(reports).repartition(*_STATION_KEY)
    medians = struct(
        *(percentile_approx(name, 0.5).alias(name) for name in _METRIC_COLUMNS)
    )
    # Partitioning by airway is safe: its station count is bounded by geography, not traffic.
    slope_window = (
        Window.partitionBy("airway")
        .orderBy("station")
        .rangeBetween(-_SLOPE_KM, _SLOPE_KM)
    )
    slope = regr_slope("usual.across", "station").over(slope_window)
    max_flights = F.max("n_flights").over(Window.partitionBy("airway"))
    return (
        nearest.groupBy(_STATION_KEY)
        .agg(medians.alias("usual"), count("*").alias("n_flights"))
        .withColumn("is_on_course", 2 * col("n_flights") >= max_flights)
        .filter("is_on_course")
        .select(*_STATION_KEY, "usual", slope.alias("slope"))
    )


def _with_flags(
    reports: DataFrame, profiles: DataFrame, thresholds: DeviationThresholds
) -> DataFrame:
    """Flag runs of at least ``successive_reports`` consecutive reports that exceed a threshold."""

    def join_station_profile(df: DataFrame, along: Column) -> DataFrame:
        station = least(greatest(F.round(along).cast("bigint"), "first"), "last")
        with_station = df.withColumn("station", station).drop("usual", "slope")
        return lookup_join(with_station, profiles, _STATION_KEY)

    station_bounds = profiles.groupBy("airway").agg(
        F.min("station").alias("first"), F.max("station").alias("last")
    )
    along = col("along")
    cross_track_error = col("across") - col("usual.across")
    slope = zeroifnull("slope")
    # Where the course is angled, the nearest station is not at the same along-track position.
    initial_match = join_station_profile(
        lookup_join(reports, station_bounds, "airway"), along
    )
    nearest = join_station_profile(
        initial_match, along + cross_track_error * slope / (1 + slope * slope)
    )

    # Even for a report exactly on course, other flights' nearest reports are ``usual.miss`` away.
    distance = sqrt(
        cross_track_error**2 + (along - col("station")) ** 2 + col("usual.miss") ** 2
    )
    altitude_diff, speed_diff = (
        F.abs(col(name) - col("usual")[name]) for name in ("baro_altitude", "velocity")
    )
    exceeds_threshold = (
        distance > thresholds.track_km,
        altitude_diff > thresholds.altitude_m,
        speed_diff > thresholds.speed_share * F.abs("usual.velocity"),
    )
    n = thresholds.successive_reports
    trailing_window = _flight_window().rowsBetween(1 - n, 0)
    leading_window = _flight_window().rowsBetween(0, n - 1)
    return (
        nearest.withColumns(dict(zip(FLAGS, exceeds_threshold)))
        .select("flight_id", "airway", "ts", "lat", "lon", *FLAGS)
        .withColumns(
            {flag: count_if(flag).over(trailing_window) == n for flag in FLAGS}
        )
        .withColumns({flag: bool_or(flag).over(leading_window) for flag in FLAGS})
    )


def _filter_near_precipitation(
    reports: DataFrame, history: DataFrame, thresholds: DeviationThresholds
) -> DataFrame:
    """Return reports with precipitation in at least ``wet_cells`` nearby cells."""
    tolerance = thresholds.weather_time
    # A time bucket is shorter than a report's match window, so its min and max timestamps suffice.
    precipitation_cells = (
        observations(history.filter(may_contain_precipitation("weather")), "condition")
        .filter(is_precipitation("condition"))
        .groupBy("cell", clock.time_bucket("fetched_at", tolerance).alias("slice"))
        .agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    )
    bucket = clock.time_bucket("ts", tolerance)
    bucketed = reports.withColumn("slice", explode(sequence(bucket - 1, bucket + 1)))
    gap_micros = greatest(
        clock.micros_between("ts", "first"), clock.micros_between("last", "ts")
    )
    return (
        within_distance(
            bucketed,
            with_center(precipitation_cells),
            thresholds.weather_km,
            on=["slice"],
        )
        .filter(gap_micros <= clock.micros(tolerance))
        .groupBy("flight_id", "ts")
        .agg(count_distinct("cell").alias("n_cells"))
        .filter(col("n_cells") >= thresholds.wet_cells)
    )


def _flight_window() -> WindowSpec:
    return Window.partitionBy("flight_id").orderBy("ts")


def _east_north_offsets_km(from_lat: str, from_lon: str) -> tuple[Column, Column]:
    """Return the row's east and north offsets in km from a nearby reference position."""
    degrees_east = pmod(col("lon") - col(from_lon) + 180, lit(360)) - 180
    east = degrees_east * cos(radians(from_lat))
    return east * KM_PER_DEGREE, (col("lat") - col(from_lat)) * KM_PER_DEGREE
