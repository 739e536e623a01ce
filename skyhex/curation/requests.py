"""Select the cells to request weather for and process the provider's responses."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    lit,
    when,
    zeroifnull,
)

from skyhex.functions import clock
from skyhex.functions.grid import with_center
from skyhex.functions.payload import with_payload_fields
from skyhex.operators.grids import Grid
from skyhex.operators.h3 import with_h3_center
from skyhex.operators.keyed import first_per_key, lookup_join, semi_join
from skyhex.operators.ranking import top_n, with_global_rank
from skyhex.operators.throttle import throttle
from skyhex.settings import DEFAULTS, Settings

SOURCE = "provider_current"


def is_stale(now: datetime, max_age: timedelta) -> Column:
    """Check whether current weather was never fetched or is older than ``max_age``."""
    return col("last_updated").isNull() | clock.before("last_updated", now - max_age)


def _stale_cells(
    current_weather: DataFrame, now: datetime, settings: Settings
) -> DataFrame:
    return current_weather.filter(is_stale(now, settings.queue_max_age)).select(
        "cell", "last_updated"
    )


def stalest_cells(
    current_weather: DataFrame, now: datetime, n: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ``n`` least recently updated stale cells, with never-fetched cells first."""
    return top_n(
        _stale_cells(current_weather, now, settings), "last_updated", "cell", n=n
    )


def calls_today(raw_weather: DataFrame, now: datetime) -> DataFrame:
    """Return raw rows fetched on the UTC date of ``now``. Each uses one request of the quota."""
    midnight = clock.floor_time(now, clock.DAY)
    return raw_weather.filter(
        clock.since("fetched_at", midnight)
        & clock.before("fetched_at", midnight + clock.DAY)
    )


def refresh_plan(
    current_weather: DataFrame,
    raw_weather: DataFrame,
    now: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank stale cells by queue position (``place``) and flag those within the remaining quota."""
    remaining = max(
        0, settings.requests_per_day - calls_today(raw_weather, now).count()
    )
    queue = with_global_rank(
        _stale_cells(current_weather, now, settings), "last_updated", "cell"
    )
    return queue.withColumns(
        {
            "remaining": lit(remaining).cast("bigint"),
            "fits_today": col("place") <= remaining,
            "this_run": col("place") <= min(settings.requests_per_run, remaining),
        }
    )


def active_cells(
    states: DataFrame, now: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return cells with recent traffic and their distinct aircraft count, ``n_aircraft``."""
    return (
        states.filter(
            clock.since("ts", now - settings.active_window) & col("cell").isNotNull()
        )
        .groupBy("cell")
        .agg(count_distinct("icao24").alias("n_aircraft"))
    )


def stale_active_cells(
    states: DataFrame,
    current_weather: DataFrame,
    now: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return active cells that need a refresh, with a ``reason``: unknown, never_fetched or old."""
    known_cells = current_weather.select(
        "cell", "last_updated", lit(True).alias("known")
    )
    reason = (
        when(col("known").isNull(), "unknown")
        .when(col("last_updated").isNull(), "never_fetched")
        .otherwise("old")
    )
    return (
        active_cells(states, now, settings)
        .join(known_cells, "cell", "left")
        .filter(is_stale(now, settings.active_max_age))
        .select("cell", reason.alias("reason"), "last_updated", "n_aircraft")
    )


def visits_since_first_cache_miss(
    visits: DataFrame, requests: DataFrame, ttl: timedelta
) -> DataFrame:
    """Return each cell's visits, starting at the first with no prior request within ``ttl``."""
    request_bucket = clock.time_bucket("requested_at", ttl)
    bucketed_requests = requests.select(
        col("cell").alias("served_cell"),
        "requested_at",
        explode(array(request_bucket, request_bucket + 1)).alias("slice"),
    )
    is_cache_hit = [
        col("cell") == col("served_cell"),
        clock.time_bucket("ts", ttl) == col("slice"),
        clock.micros_between("requested_at", "ts").between(0, clock.micros(ttl)),
    ]
    cache_misses = visits.join(bucketed_requests, is_cache_hit, "left_anti")
    first_misses = cache_misses.groupBy("cell").agg(F.min("ts").alias("since"))
    return (
        lookup_join(visits, first_misses, "cell", "inner")
        .filter("ts >= since")
        .drop("since")
    )


def traffic_requests(
    visits: DataFrame, request_counts: DataFrame, ttl: timedelta
) -> DataFrame:
    """Generate throttled weather requests from visits (``cell``, ``ts``).

    A cell's first visit triggers a request, as does any visit more than ``ttl`` after the last
    request. ``request_no`` continues from the cell's ``made`` count in ``request_counts``.
    """
    return lookup_join(
        throttle(visits, "cell", "ts", ttl), request_counts, "cell"
    ).select(
        "cell",
        col("ts").alias("requested_at"),
        (zeroifnull("made") + col("number")).cast("int").alias("request_no"),
    )


def get_latest_responses(
    cells: DataFrame,
    responses: DataFrame,
    now: datetime,
    units: str = "standard",
    grid: Grid | None = None,
) -> DataFrame:
    """Return the latest response for each requested cell, formatted as a raw weather row.

    ``failure`` is null on success, otherwise ``no_answer``, ``timeout``, ``http_<status>`` or
    ``bad_payload``. Pass ``grid`` to avoid computing cell centres on both grids.
    """
    latest = first_per_key(
        semi_join(responses, cells, "cell"), "cell", desc("response_id")
    )
    parsed = with_payload_fields(latest, "parsed", payload="body")
    failure = (
        when(col("response_id").isNull(), "no_answer")
        .when(col("status").isNull(), "timeout")
        .when(col("status") != 200, concat(lit("http_"), col("status").cast("string")))
        .when(~col("parsed"), "bad_payload")
    )
    raw_weather = cells.join(parsed, "cell", "left").select(
        *cells.columns,
        lit(units).alias("units"),
        lit(SOURCE).alias("source"),
        clock.timestamp_literal(now).alias("fetched_at"),
        col("body").alias("payload"),
        failure.alias("failure"),
    )
    return grid.with_center(raw_weather) if grid else with_request_point(raw_weather)


def with_request_point(df: DataFrame) -> DataFrame:
    """Add the request ``lat`` and ``lon``: the centre of ``cell``, for equal-area or H3 ids."""
    grid_centers = with_center(df).withColumnsRenamed({"lat": "_lat", "lon": "_lon"})
    coordinates = {axis: coalesce(f"_{axis}", axis) for axis in ("lat", "lon")}
    return (
        with_h3_center(grid_centers, "cell")
        .withColumns(coordinates)
        .drop("_lat", "_lon")
    )
