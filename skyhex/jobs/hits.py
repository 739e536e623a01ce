"""Jobs that join aircraft states to weather and store the resulting hits."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from skyhex.curation import hits
from skyhex.curation.states import latest_snapshots
from skyhex.functions import clock
from skyhex.functions.values import clean_callsign
from skyhex.jobs.outcome import Outcome, report
from skyhex.session import checkpoint, checkpoint_and_measure, smaller_tasks
from skyhex.settings import DEFAULTS, Settings
from skyhex.sources.warehouse import Warehouse
from skyhex.tables import BY_HOUR, HITS, STATES, WEATHER_CURRENT, WEATHER_HISTORY, Table

REBUILT_HITS = Table(
    "rebuilt_hits",
    HITS.pick(*HITS.key, "callsign")
    | {
        "history_id": "bigint",
        "weather_ts": "timestamp",
        "label": "string",
        "temp_k": "double",
    },
    key=STATES.key,
    time="ts",
    layout=BY_HOUR,
)


def join_hourly_hits(
    warehouse: Warehouse, now: datetime, settings: Settings = DEFAULTS
) -> Outcome:
    """Join recent states to the observation nearest in time, and append the new hits.

    All matches are also written to the hourly folders. The result contains every match with an
    ``appended`` flag.
    """
    warehouse.grid_of(STATES, WEATHER_HISTORY, HITS)
    target = warehouse[HITS]
    start = now - settings.hit_window
    states = warehouse[STATES].read(since=start)
    history = warehouse[WEATHER_HISTORY].read(
        since=hits.earliest_weather_time(now, settings)
    )
    matched = hits.recent_hits(states, history, target.read(since=start), now, settings)
    # Write directly after the payload join so each payload is shuffled once, not once per hit.
    with_payload = partial(hits.with_payload, history=history)
    with smaller_tasks(warehouse.spark):
        matched, counts = checkpoint_and_measure(
            matched.withColumn("appended", ~col("known")).drop("known"),
            matched=count("*"),
            appended=count_if("appended"),
        )
        if counts["matched"]:
            warehouse.hourly_folders(HITS).append_absent(
                with_payload(matched), gather=False
            )
        if counts["appended"]:
            new_hits = matched.filter("appended").drop("appended", "summary")
            target.append(new_hits, completing=with_payload, gather=False)
    return report("join_hourly_hits", matched, **counts)


def populate_latest_hits(
    warehouse: Warehouse,
    snapshots: DataFrame,
    now: datetime,
    settings: Settings = DEFAULTS,
) -> Outcome:
    """Join each region's latest snapshot to fresh current weather, and upsert the hits.

    The result contains the upserted hits with an ``existed`` flag.
    """
    current = warehouse[WEATHER_CURRENT].read()
    grid = warehouse.grid_of(WEATHER_CURRENT, HITS)
    joined = hits.current_weather_hits(
        latest_snapshots(snapshots), current, now, settings, grid
    )
    joined, metrics = checkpoint_and_measure(
        joined, upserted=count("*"), hours=clock.hours("ts")
    )
    target = warehouse[HITS]
    hours = set(metrics["hours"])
    upserts = checkpoint(hits.as_upserts(joined, target.read(hours=hours)))
    if hours:
        target.upsert(upserts, hours=hours)
    return report("populate_latest_hits", upserts, upserted=metrics["upserted"])


def backfill_hits(warehouse: Warehouse, settings: Settings = DEFAULTS) -> Outcome:
    """Overwrite ``rebuilt_hits`` by joining every stored state to its nearest observation."""
    warehouse.grid_of(STATES, WEATHER_HISTORY)
    states = warehouse[STATES].read()
    history = warehouse[WEATHER_HISTORY].read()
    matched = hits.nearest_weather(
        states,
        history,
        "label",
        "temp_k",
        tolerance=settings.match_tolerance,
        direct=True,
    )
    target = warehouse[REBUILT_HITS]
    with smaller_tasks(warehouse.spark):
        n_written = target.overwrite(
            matched.withColumn("callsign", clean_callsign("callsign"))
        )
    return report("backfill_hits", target.read(), written=n_written)


def rematch_late_weather(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> Outcome:
    """Repair stored hits that have no weather or for which a nearer observation has arrived.

    The result contains the repaired hits with their newly matched ``history_id``.
    """
    warehouse.grid_of(HITS, WEATHER_HISTORY)
    target = warehouse[HITS]
    history = warehouse[WEATHER_HISTORY].read()
    updates, counts = checkpoint_and_measure(
        hits.find_better_matches(target.read(), history, settings.match_tolerance),
        repaired=count("*"),
    )
    if counts["repaired"]:
        target.upsert(updates, "hit_id")
    return report("rematch_late_weather", updates, **counts)
