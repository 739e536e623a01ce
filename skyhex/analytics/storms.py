"""Detect storms as connected regions of cells with precipitation and track them hourly."""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    cos,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    lag,
    least,
    lit,
    radians,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from skyhex.analytics.encounters import (
    KM_PER_DEGREE,
    aircraft_in_path,
    storm_encounters,
)
from skyhex.functions import clock
from skyhex.functions.grid import (
    LATTICE_HEIGHT_KM,
    LATTICE_WIDTH_KM,
    with_axes,
    with_center,
)
from skyhex.functions.payload import (
    is_precipitation,
    may_contain_precipitation,
    with_payload_fields,
)
from skyhex.functions.values import nested_literal
from skyhex.operators.chains import find_chain_origins
from skyhex.operators.keyed import anti_join, first_per_key, lookup_join, semi_join
from skyhex.operators.regions import connected_regions
from skyhex.operators.spread import KeyPartitioner
from skyhex.session import checkpoint

_REGION_KEY = ["hour_start", "region_id"]
# Regions are compared on a grid of square patches. This many span a storm's maximum hourly drift.
_PATCHES_PER_REACH = 3


def storm_cells(history: DataFrame) -> DataFrame:
    """Return cells whose latest observation in each hour has precipitation, with ``region_id``."""
    keys = ["hour_start", "cell"]
    order_cols = ["fetched_at", "history_id"]
    masked = history.withColumn(
        "weather", when(may_contain_precipitation("weather"), col("weather"))
    )
    hourly = (
        with_payload_fields(masked, "condition")
        .withColumn("hour_start", clock.hour_start("fetched_at"))
        .select(*keys, *order_cols, is_precipitation("condition").alias("is_wet"))
    )
    # Repartition first so each task sorts a partition of flags, not an input split of payloads.
    flags = KeyPartitioner.of(history).by(hourly, keys)
    precipitation_cells = first_per_key(flags, keys, *map(desc, order_cols)).filter(
        "is_wet"
    )
    return checkpoint(
        connected_regions(checkpoint(precipitation_cells.select(keys)), "hour_start")
    )


def storm_regions(history: DataFrame, states: DataFrame) -> DataFrame:
    """Return :func:`storm_cells` with each region's size and aircraft count for that hour."""
    cells = storm_cells(history)
    sizes = cells.groupBy(_REGION_KEY).agg(count("*").alias("region_cells"))
    regions = sizes.join(
        _count_aircraft_per_region(cells, states, "region_aircraft"),
        _REGION_KEY,
        "left",
    )
    return lookup_join(cells, regions.fillna({"region_aircraft": 0}), _REGION_KEY)


def track_storms(
    history: DataFrame, states: DataFrame, max_drift_kmh: float = 75.0
) -> DataFrame:
    """Return one row per storm region and hour with its track, drift and aircraft encounters.

    Each region is linked to its best match in the previous hour (``came_from``) and the next hour
    (``goes_to``). Mutual best matches belong to the same storm and share a ``track_id``.
    A one-way match indicates a split or a merge, as in radar storm tracking (Dixon and Wiener,
    "TITAN", 1993). ``origin`` is "new", "continued" or "split", and ``fate`` is "ends",
    "continues" or "merges".

    Drift is the mean velocity of the centroid since the track began, and is null in its first hour.
    ``aircraft_ahead`` counts aircraft in the next hour that are forecast to encounter the storm.
    ``first_aircraft`` and ``first_meeting`` give the aircraft and time of the earliest encounter;
    see :func:`forecast_encounters` for the full list.
    """
    cells, tracked = _tracked_regions(history, max_drift_kmh)
    encounter_stats = (
        storm_encounters(cells, tracked, states)
        .groupBy(_REGION_KEY)
        .agg(
            count("*").alias("aircraft_ahead"),
            F.min(struct("meet_at", "icao24")).alias("first"),
        )
    )
    return (
        tracked.join(
            _count_aircraft_per_region(cells, states, "aircraft_inside"),
            _REGION_KEY,
            "left",
        )
        .join(encounter_stats, _REGION_KEY, "left")
        .select(
            *tracked.columns,
            *(
                zeroifnull(name).alias(name)
                for name in ("aircraft_inside", "aircraft_ahead")
            ),
            col("first.icao24").alias("first_aircraft"),
            col("first.meet_at").alias("first_meeting"),
        )
    )


def storm_lineage(history: DataFrame, states: DataFrame) -> DataFrame:
    """Return one row per storm region and hour, linked across hours by cell overlap only.

    Overlapping regions in consecutive hours are parent and child, counted in ``n_parents`` and
    ``n_children``. Mutual best matches by overlap form a track, identified by its first region.
    Drift is the track's running mean velocity, and is null in its first hour. ``aircraft_ahead``
    counts aircraft observed in the next hour within the region's projected footprint. Cells without
    a centre are excluded.
    """
    cells, tracked = _tracked_regions(history, max_drift_kmh=None)
    links = _overlaps(cells)
    counts_by_column = {
        "region_aircraft": _count_aircraft_per_region(cells, states, "count"),
        "n_parents": links.select("node.*").groupBy(_REGION_KEY).count(),
        "n_children": links.select("previous.*").groupBy(_REGION_KEY).count(),
        "aircraft_ahead": aircraft_in_path(cells, tracked, states),
    }
    regions = tracked.dropna(subset="lat").withColumnRenamed("n_cells", "region_cells")
    for name, counts in counts_by_column.items():
        regions = regions.join(
            counts.toDF(*_REGION_KEY, name), _REGION_KEY, "left"
        ).fillna({name: 0})
    return regions.select(
        *(
            *_REGION_KEY,
            "region_cells",
            "region_aircraft",
            "lat",
            "lon",
            "n_parents",
            "n_children",
        ),
        *("track_start", "track_region", "east_kmh", "north_kmh", "aircraft_ahead"),
    )


def forecast_encounters(
    history: DataFrame, states: DataFrame, max_drift_kmh: float | None = 75.0
) -> DataFrame:
    """Forecast which aircraft will encounter a storm within 30 minutes, and when.

    Storms are tracked as in :func:`track_storms`, or as in :func:`storm_lineage` if
    ``max_drift_kmh`` is ``None``.
    """
    cells, tracked = _tracked_regions(history, max_drift_kmh)
    track_key = ["track_start", "track_region"]
    encounters = storm_encounters(cells, tracked, states)
    enriched = lookup_join(
        encounters, tracked.select(*_REGION_KEY, *track_key), _REGION_KEY
    )
    return enriched.select("icao24", "ts", *_REGION_KEY, *track_key, "meet_at")


def _tracked_regions(
    history: DataFrame, max_drift_kmh: float | None
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`storm_cells` and their regions with centroid, track and drift columns."""
    cells = storm_cells(history)
    regions = checkpoint(
        with_center(cells)
        .groupBy(_REGION_KEY)
        .agg(
            count("*").alias("n_cells"),
            avg("lat").alias("lat"),
            avg("lon").alias("lon"),
        )
        .withColumn("node", struct(*_REGION_KEY))
    )
    scores = (
        _score_predecessors(cells, regions, max_drift_kmh)
        if max_drift_kmh
        else _overlaps(cells)
    )
    east, north = (
        _degrees_per_hour(axis, weighted=bool(max_drift_kmh)) for axis in ("lon", "lat")
    )
    tracked = _with_tracks(regions, checkpoint(scores)).select(
        *_REGION_KEY,
        "track_id",
        col("start.hour_start").alias("track_start"),
        col("start.region_id").alias("track_region"),
        *(
            "age_hours",
            "origin",
            "came_from",
            "fate",
            "goes_to",
            "n_cells",
            "lat",
            "lon",
        ),
        (east * cos(radians("lat")) * KM_PER_DEGREE).alias("east_kmh"),
        (north * KM_PER_DEGREE).alias("north_kmh"),
    )
    return cells, checkpoint(tracked)


def _count_aircraft_per_region(
    cells: DataFrame, states: DataFrame, output_col: str
) -> DataFrame:
    traffic = states.select(
        clock.hour_start("ts").alias("hour_start"), "cell", "icao24"
    )
    matched = KeyPartitioner.of(states, cells).join(
        traffic.dropna(), cells, ["hour_start", "cell"]
    )
    return matched.groupBy(_REGION_KEY).agg(count_distinct("icao24").alias(output_col))


def _overlaps(cells: DataFrame) -> DataFrame:
    """Count the cells (``fit``) each region shares with each ``previous`` one an hour earlier."""
    current = cells.select("cell", struct(*_REGION_KEY).alias("node"), "hour_start")
    next_hour = timestamp_micros(unix_micros("hour_start") + clock.micros(clock.HOUR))
    previous = current.withColumnRenamed("node", "previous").withColumn(
        "hour_start", next_hour
    )
    shared_cells = KeyPartitioner.of(cells).join(
        current, previous, ["hour_start", "cell"]
    )
    return shared_cells.groupBy("previous", "node").agg(count("*").alias("fit"))


def _score_predecessors(
    cells: DataFrame, regions: DataFrame, max_drift_km: float
) -> DataFrame:
    """Score each region (``node``) against candidate predecessors (``previous``) an hour earlier.

    Overlapping regions are scored by shared cell count. A fast or sparsely observed storm may have
    no overlap between hours, so regions unmatched on both sides fall back to a proximity score.
    Single-cell regions are excluded from the fallback.
    """
    overlaps = checkpoint(_overlaps(cells))
    eligible_cells = semi_join(cells, regions.filter("n_cells > 1"), _REGION_KEY)
    fallback_scores = anti_join(
        _proximity_scores(eligible_cells, max_drift_km), overlaps, "node"
    )
    return overlaps.unionByName(anti_join(fallback_scores, overlaps, "previous"))


def _proximity_scores(cells: DataFrame, max_drift_km: float) -> DataFrame:
    """Score regions in consecutive hours by distance-weighted overlap on a coarse patch grid.

    Each patch can contain only a few regions, which bounds the number of candidate pairs.
    """
    patch_km = max_drift_km / _PATCHES_PER_REACH
    patches = (
        with_axes(cells)
        .groupBy(
            struct(*_REGION_KEY).alias("node"),
            clock.time_bucket("hour_start", clock.HOUR).alias("hour"),
            floor(col("a") * (LATTICE_WIDTH_KM / 2 / patch_km)).alias("x"),
            floor(col("b") * (LATTICE_HEIGHT_KM / 2 / patch_km)).alias("y"),
        )
        .count()
    )

    offsets = range(-_PATCHES_PER_REACH, _PATCHES_PER_REACH + 1)
    shifts = [
        s for s in product(offsets, offsets) if math.hypot(*s) <= _PATCHES_PER_REACH
    ]
    dx, dy = col("shift")[0], col("shift")[1]
    shifted = patches.withColumn(
        "shift", explode(nested_literal(shifts, "array<array<int>>"))
    ).select(
        col("node").alias("previous"),
        (col("hour") + 1).alias("hour"),
        (col("x") + dx).alias("x"),
        (col("y") + dy).alias("y"),
        col("count").alias("earlier_count"),
        (_PATCHES_PER_REACH**2 + 1 - dx * dx - dy * dy).alias("closeness"),
    )
    weighted_overlap = least("count", "earlier_count") * col("closeness")
    pairs = patches.join(shifted, ["hour", "x", "y"])
    return pairs.groupBy("previous", "node").agg(F.sum(weighted_overlap).alias("fit"))


def _with_tracks(regions: DataFrame, scores: DataFrame) -> DataFrame:
    best_predecessors = first_per_key(scores, "node", desc("fit"), "previous").drop(
        "fit"
    )
    best_successors = first_per_key(scores, "previous", desc("fit"), "node").drop("fit")
    links = checkpoint(
        best_predecessors.withColumn("backward", lit(True)).join(
            best_successors.withColumn("forward", lit(True)),
            ["previous", "node"],
            "full",
        )
    )
    is_mutual = col("backward") & col("forward")
    predecessors = links.filter("backward").select(
        "node",
        when(is_mutual, "continued").otherwise("split").alias("origin"),
        col("previous.region_id").alias("came_from"),
    )
    successors = links.filter("forward").select(
        when(is_mutual, "continues").otherwise("merges").alias("fate"),
        col("node.region_id").alias("goes_to"),
        col("previous").alias("node"),
    )
    track_starts = find_chain_origins(links.filter(is_mutual)).withColumnRenamed(
        "origin", "start"
    )
    start = clock.partition_columns("start.hour_start")
    age_hours = clock.micros_between("start.hour_start", "hour_start") / clock.micros(
        clock.HOUR
    )
    return (
        regions.join(predecessors, "node", "left")
        .join(successors, "node", "left")
        .join(track_starts, "node", "left")
        .fillna({"origin": "new", "fate": "ends"})
        .withColumn("start", coalesce("start", "node"))
        .withColumn(
            "track_id", concat_ws("/", start["dt"], start["hour"], "start.region_id")
        )
        .withColumn("age_hours", age_hours.cast("int"))
    )


def _degrees_per_hour(axis: str, *, weighted: bool) -> Column:
    """Return the running mean hourly displacement of a track's centroid along ``axis``.

    Splits, merges and missing observations also shift the centroid, so ``weighted`` down-weights
    hours in which the region's size changed significantly.
    """
    track_window = Window.partitionBy("start").orderBy("hour_start")
    displacement = col(axis) - lag(axis).over(track_window)
    size_ratio = col("n_cells") / lag("n_cells").over(track_window)
    weight = least(size_ratio, 1 / size_ratio) ** (4 if weighted else 0)
    return F.sum(weight * displacement).over(track_window) / F.sum(weight).over(
        track_window
    )
