"""End-to-end refresh pipelines, in which each step reads the output of earlier steps.

A run is identified by its ``now``. Each completed step writes a marker file under ``runs``, so a
restart skips those steps and retries only the interrupted one. Every job is safe to retry.
"""

import json
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from skyhex.analytics.reports import weather_mix
from skyhex.curation.hits import weather_as_of, with_payload
from skyhex.curation.weather import observations
from skyhex.functions import clock
from skyhex.jobs import cities, exports, grids, hits, maintenance, traffic, weather
from skyhex.jobs.lookups import recent_snapshots
from skyhex.jobs.outcome import Outcome, log, report
from skyhex.operators.grids import Grid
from skyhex.operators.keyed import with_match_flag
from skyhex.settings import DEFAULTS, Settings
from skyhex.sources.export_runs import format_run_id
from skyhex.sources.files import HadoopFileSystem
from skyhex.sources.warehouse import Transform, Warehouse, collect_distinct_hours
from skyhex.tables import (
    CITIES,
    CITY_DOCS,
    HITS,
    LANDING_TABLES,
    STATES,
    WEATHER_CURRENT,
    WEATHER_HISTORY,
    WEATHER_RAW,
    WEATHER_RESPONSES,
    Table,
)

REFRESHED_TABLES = (CITY_DOCS, CITIES, WEATHER_RAW, WEATHER_CURRENT, STATES, HITS)

Steps = Mapping[str, Callable[[], Outcome]]

_NEW_ROW_METRICS = ("n_appended", "n_new_states", "n_new_weather")
LIVE_MIX = Table(
    "live_weather_mix",
    {"label": "string", "n_hits": "bigint", "total_hits": "bigint", "pct": "double"}
    | dict.fromkeys(_NEW_ROW_METRICS, "bigint"),
    key=("label",),
)


class Landed(NamedTuple):
    """Raw landing data that the collectors fetched from the providers."""

    city_files: DataFrame
    weather_responses: DataFrame
    tile_snapshots: DataFrame
    region_snapshots: DataFrame

    @classmethod
    def read_with(cls, read: Callable[[Table], DataFrame]) -> "Landed":
        return cls(
            **{
                table.name: read(table)
                for table in LANDING_TABLES
                if table.name in cls._fields
            }
        )


class StepFailed(RuntimeError):
    """Raised when a refresh fails at ``step``. Earlier steps remain committed."""

    def __init__(self, step: str, run_id: str) -> None:
        super().__init__(
            f"Refresh {run_id} failed at step {step}. Run it again to resume there."
        )
        self.step = step


def full_refresh(
    warehouse: Warehouse, landed: Landed, now: datetime, settings: Settings = DEFAULTS
) -> Outcome:
    """Refresh all tables in order: cities, cells, weather, states and hits.

    The result contains summary statistics for each refreshed table.
    """
    steps: Steps = {
        "load_city_list": lambda: cities.load_city_list(warehouse, landed.city_files),
        "load_us_cities": lambda: cities.upsert_cities(warehouse, settings),
        "populate_weather_cells": lambda: cities.populate_weather_cells(warehouse),
        "fetch_stale_weather": lambda: weather.fetch_stale_weather(
            warehouse, landed.weather_responses, now, settings
        ),
        "sync_current_weather": lambda: weather.sync_current_weather(warehouse, now),
        "expire_raw_weather": lambda: maintenance.expire_raw_weather(
            warehouse, now, settings
        ),
        "load_recent_states": lambda: traffic.load_recent_states(
            warehouse, landed.tile_snapshots, now, settings
        ),
        "populate_latest_hits": lambda: hits.populate_latest_hits(
            warehouse, landed.region_snapshots, now, settings
        ),
    }
    for table in REFRESHED_TABLES:
        warehouse[table].create()

    steps_run = _run_steps(warehouse, format_run_id(now), steps)
    summaries = [
        _summarise_table(warehouse[table].read(), table, now)
        for table in REFRESHED_TABLES
    ]
    return report(
        "full_refresh", reduce(DataFrame.union, summaries), steps_run=steps_run
    )


def live_traffic_refresh(
    warehouse: Warehouse,
    responses: DataFrame,
    export_folder: str,
    now: datetime,
    settings: Settings = DEFAULTS,
) -> Outcome:
    """Load states from stored snapshots, fetch their weather, then join, export, expire and report.

    The result, also saved as ``live_weather_mix``, is the last hour's weather distribution. For
    each label it counts the hits this run appended, and how many of those use a state or an
    observation ingested by this run. Rerunning a completed run is safe and appends nothing.
    """
    fs = HadoopFileSystem(warehouse.spark)
    run_ids = (f"live_{format_run_id(now)}_{number}" for number in count(1))
    run_id = next(
        i for i in run_ids if not fs.exists(_note(warehouse, i, "weather_mix"))
    )
    high_water_marks = _get_high_water_marks(
        warehouse, run_id, "last_ids", STATES, WEATHER_HISTORY, HITS
    )

    steps: Steps = {
        "load_recent_states": lambda: traffic.load_recent_states(
            warehouse,
            recent_snapshots(warehouse, now - settings.snapshot_window),
            now,
            settings,
        ),
        "refresh_active_weather": lambda: weather.refresh_active_weather(
            warehouse, responses, now, settings
        ),
        "join_hourly_hits": lambda: hits.join_hourly_hits(warehouse, now, settings),
        "export_recent_hits": lambda: exports.export_recent_hits(
            warehouse, export_folder, now, settings
        ),
        "expire_tile_snapshots": lambda: maintenance.expire_tile_snapshots(
            warehouse, now, settings
        ),
        "weather_mix": lambda: _write_weather_mix(
            warehouse, high_water_marks, now, settings
        ),
    }
    steps_run = _run_steps(warehouse, run_id, steps)
    return report(
        "live_traffic_refresh", warehouse[LIVE_MIX].read(), steps_run=steps_run
    )


def refresh_on_grid(
    warehouse: Warehouse,
    grid: Grid,
    tile_snapshots: DataFrame,
    region_snapshots: DataFrame,
    now: datetime,
    settings: Settings = DEFAULTS,
) -> Outcome:
    """Migrate the warehouse to ``grid``, then run the pipeline from snapshots to hits.

    Weather responses are read from the warehouse because they must be migrated too. The result
    contains the hits found by each ``job``, and whether their key ``existed`` before that job ran.
    """
    run_id = f"{grid.name}_{format_run_id(now)}"

    def with_weather(matches: DataFrame) -> DataFrame:
        history = warehouse[WEATHER_HISTORY].read(since=now - settings.history_window)
        return (
            matches if "weather" in matches.columns else with_payload(matches, history)
        )

    def run_hourly_join() -> DataFrame:
        matched = hits.join_hourly_hits(warehouse, now, settings).rows
        return matched.withColumn("existed", ~col("appended"))

    joins = {
        "join_hourly_hits": run_hourly_join,
        "populate_latest_hits": lambda: hits.populate_latest_hits(
            warehouse, region_snapshots, now, settings
        ).rows,
    }
    stage_hits = partial(
        _join_and_store_hits, warehouse, run_id, completing=with_weather
    )
    steps: Steps = {
        "move_to_grid": lambda: grids.migrate_to_grid(warehouse, grid),
        "load_recent_states": lambda: traffic.load_recent_states(
            warehouse, tile_snapshots, now, settings
        ),
        "refresh_active_weather": lambda: weather.refresh_active_weather(
            warehouse, warehouse[WEATHER_RESPONSES].read(), now, settings
        ),
        **{job: partial(stage_hits, job, join) for job, join in joins.items()},
    }
    steps_run = _run_steps(warehouse, run_id, steps)
    staged_hits = (
        warehouse[_staged_hits_table(job)].read().select(lit(job).alias("job"), "*")
        for job in joins
    )
    return report(
        "refresh_on_grid", reduce(DataFrame.union, staged_hits), steps_run=steps_run
    )


def _staged_hits_table(job: str) -> Table:
    columns = HITS.pick(*HITS.key, "weather_ts", "weather") | {"existed": "boolean"}
    return Table(f"found_by_{job}", columns, HITS.key)


def _join_and_store_hits(
    warehouse: Warehouse,
    run_id: str,
    job: str,
    join: Callable[[], DataFrame],
    completing: Transform,
) -> Outcome:
    """Run a join and stage its hits with their ``existed`` flag.

    The join treats hits added by an interrupted attempt as existing, so in that case the flag is
    recomputed from the ``hit_id`` high-water mark. ``completing`` adds the payloads last to keep
    them out of that lookup.
    """
    high_water_mark = _get_high_water_marks(warehouse, run_id, f"before_{job}", HITS)[
        "hit_id"
    ]
    hits_table = warehouse[HITS]
    has_prior_writes = hits_table.last_id() > high_water_mark
    matched = join()
    if has_prior_writes:
        existing = hits_table.read(hours=collect_distinct_hours(matched, "ts")).filter(
            col("hit_id") <= high_water_mark
        )
        matched = with_match_flag(
            matched.drop("existed"), existing, HITS.key, "existed"
        )
    enriched = completing(matched)
    return Outcome(
        enriched, {"found": warehouse[_staged_hits_table(job)].overwrite(enriched)}
    )


def _get_high_water_marks(
    warehouse: Warehouse, run_id: str, marker_name: str, *tables: Table
) -> dict[str, int]:
    """Return the tables' highest row ids, as saved on the run's first call with ``marker_name``."""
    fs = HadoopFileSystem(warehouse.spark)
    marker_path = _note(warehouse, run_id, marker_name)
    if not fs.exists(marker_path):
        fs.create_text(
            marker_path, json.dumps({t.row_id: warehouse[t].last_id() for t in tables})
        )
    return json.loads(fs.read_text(marker_path))


def _run_steps(warehouse: Warehouse, run_id: str, steps: Steps) -> int:
    fs = HadoopFileSystem(warehouse.spark)
    steps_run = 0
    for step, run_step in steps.items():
        if fs.exists(marker_path := _note(warehouse, run_id, step)):
            log.info("Refresh %s has already finished %s.", run_id, step)
            continue
        try:
            fs.create_text(marker_path, json.dumps(run_step().counts))
        except Exception as error:
            raise StepFailed(step, run_id) from error
        steps_run += 1
    return steps_run


def _note(warehouse: Warehouse, run_id: str, name: str) -> str:
    return warehouse.path("runs", run_id, f"{name}.json")


def _write_weather_mix(
    warehouse: Warehouse,
    high_water_marks: Mapping[str, int],
    now: datetime,
    settings: Settings,
) -> Outcome:
    """Write the weather distribution, with the contribution of rows above ``high_water_marks``."""
    is_new = {
        row_id: col(row_id) > last_id for row_id, last_id in high_water_marks.items()
    }
    recent_hits = warehouse[HITS].read(since=now - settings.hit_window)
    new_states = (
        warehouse[STATES]
        .read(since=now - settings.hit_window)
        .filter(is_new["state_id"])
    )
    history = warehouse[WEATHER_HISTORY].read(since=now - settings.history_window)

    weather_lookup = weather_as_of(
        observations(history, "label"), settings.match_tolerance
    )
    new_hits = weather_lookup.join_nearest(
        recent_hits.filter(is_new["hit_id"]).select(*HITS.key)
    )
    new_counts = (
        with_match_flag(new_hits, new_states, STATES.key, "loaded")
        .groupBy("label")
        .agg(F.count("*"), count_if("loaded"), count_if(is_new["history_id"]))
    )
    mix = weather_mix(recent_hits, now, settings).join(
        new_counts.toDF("label", *_NEW_ROW_METRICS), "label", "left"
    )
    return report(
        "weather_mix", mix, labels=warehouse[LIVE_MIX].overwrite(mix.fillna(0))
    )


def _summarise_table(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    null_bigint = lit(None).cast("bigint")
    n_cells = count_distinct("cell") if "cell" in table.columns else null_bigint
    n_last_hour = (
        count_if(clock.since(table.time, now - clock.HOUR))
        if table.time
        else null_bigint
    )
    return df.agg(
        lit(table.name).alias("table_name"),
        F.count("*").alias("n_rows"),
        n_cells.alias("n_cells"),
        n_last_hour.alias("n_last_hour"),
    )
