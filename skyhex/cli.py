"""The command line: ``python -m skyhex <command> …``."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyhex import tables
from skyhex.analytics.airspaces import airspace_visits
from skyhex.functions.clock import DAY, as_utc, utc_now
from skyhex.functions.geo import Box
from skyhex.jobs import (
    cities,
    exports,
    grids,
    hits,
    lookups,
    maintenance,
    refresh,
    summaries,
    traffic,
    weather,
)
from skyhex.jobs.outcome import Outcome, log
from skyhex.operators.grids import GRIDS, STANDARD
from skyhex.plans.catalog import all_plans
from skyhex.plans.folder import has_table, read_table, table_path
from skyhex.session import build_session
from skyhex.settings import DEFAULTS, Settings
from skyhex.sources.database import Database
from skyhex.sources.json_ranges import read_json_slices
from skyhex.sources.layouts import ByKey, ByPosition
from skyhex.sources.parquet import read_parquet
from skyhex.sources.snapshot_documents import read_documents
from skyhex.sources.sql import run_statement
from skyhex.sources.warehouse import Warehouse
from skyhex.streaming import hits as hit_streams
from skyhex.streaming import traffic as traffic_streams
from skyhex.streaming import weather as weather_streams
from skyhex.streaming.runtime import Source, follow, read_stream
from skyhex.streaming.upkeep import tidy_streams

DATABASE_URL_VARIABLE = "SKYHEX_DATABASE_URL"
TABLES = {table.name: table for table in tables.ALL_TABLES}


@dataclass(frozen=True)
class Run:
    """What a job or stream started from the command line works with."""

    warehouse: Warehouse
    landed_dir: str
    now: datetime
    settings: Settings

    def landed(self, table: tables.Table) -> DataFrame:
        """A landed table. City files may also lie as they were downloaded, in ``city_files/``."""
        spark = self.warehouse.spark
        if table is tables.CITY_FILES and not has_table(spark, self.landed_dir, table):
            return read_json_slices(spark, f"{self.landed_dir}/{table.name}")
        return read_table(spark, self.landed_dir, table)

    def recent_snapshots(self) -> DataFrame:
        """The landed tile snapshots; of a warehouse, only the folders that hold recent ones."""
        landed = Warehouse(self.warehouse.spark, self.landed_dir)
        if landed[tables.TILE_SNAPSHOTS].exists():
            return lookups.recent_snapshots(
                landed, self.now - self.settings.snapshot_window
            )
        return self.landed(tables.TILE_SNAPSHOTS)

    def arriving(self, table: tables.Table) -> Source:
        """The files that land for a table or, in a warehouse, the rows that are committed to it."""
        spark = self.warehouse.spark
        if (stored := Warehouse(spark, self.landed_dir)[table]).exists():
            return follow(stored)
        return read_stream(spark, table, table_path(self.landed_dir, table))

    def exports(self, kind: str) -> str:
        return self.warehouse.path("exports", kind)

    def database(self) -> Database:
        if DATABASE_URL_VARIABLE not in os.environ:
            raise SystemExit(f"Set {DATABASE_URL_VARIABLE} to the database's JDBC URL.")
        return Database(self.warehouse.spark, os.environ[DATABASE_URL_VARIABLE])


def _standard_hexagon_refresh(run: Run) -> Outcome:
    """The answers that have landed so far carry the old ids, so the warehouse takes them along."""
    if has_table(
        run.warehouse.spark, run.landed_dir, responses := tables.WEATHER_RESPONSES
    ):
        run.warehouse[responses].create(table_path(run.landed_dir, responses))
    snapshots = map(run.landed, (tables.TILE_SNAPSHOTS, tables.REGION_SNAPSHOTS))
    return refresh.refresh_on_grid(
        run.warehouse, STANDARD, *snapshots, run.now, run.settings
    )


JOBS: dict[str, Callable[[Run], Outcome]] = {
    "full_refresh": lambda r: refresh.full_refresh(
        r.warehouse, refresh.Landed.read_with(r.landed), r.now, r.settings
    ),
    "live_traffic_refresh": lambda r: refresh.live_traffic_refresh(
        r.warehouse,
        r.landed(tables.WEATHER_RESPONSES),
        r.exports("recent_hits"),
        r.now,
        r.settings,
    ),
    "standard_hexagon_refresh": _standard_hexagon_refresh,
    "load_city_list": lambda r: cities.load_city_list(
        r.warehouse, r.landed(tables.CITY_FILES)
    ),
    "load_us_cities": lambda r: cities.upsert_cities(r.warehouse, r.settings),
    "index_cities": lambda r: cities.index_cities(r.warehouse),
    "populate_weather_cells": lambda r: cities.populate_weather_cells(r.warehouse),
    "fetch_stale_weather": lambda r: weather.fetch_stale_weather(
        r.warehouse,
        r.landed(tables.WEATHER_RESPONSES),
        r.now,
        r.settings,
        charge_earlier_runs=True,
    ),
    "refresh_active_weather": lambda r: weather.refresh_active_weather(
        r.warehouse, r.landed(tables.WEATHER_RESPONSES), r.now, r.settings
    ),
    "sync_current_weather": lambda r: weather.sync_current_weather(r.warehouse, r.now),
    "backfill_weather_history": lambda r: weather.backfill_weather_history(r.warehouse),
    "collect_tile_snapshots": lambda r: traffic.collect_tile_snapshots(
        r.warehouse, r.landed(tables.STATES), r.landed(tables.TILES), r.now
    ),
    "collect_tile_chunks": lambda r: traffic.collect_tile_chunks(
        r.warehouse, r.landed(tables.STATES), r.landed(tables.TILES), r.now, r.settings
    ),
    "load_snapshot_documents": lambda r: traffic.load_snapshot_documents(
        r.warehouse,
        read_documents(r.warehouse.spark, f"{r.landed_dir}/snapshot_documents"),
    ),
    "load_recent_states": lambda r: traffic.load_recent_states(
        r.warehouse, r.recent_snapshots(), r.now, r.settings
    ),
    "backfill_states": lambda r: traffic.backfill_states(
        r.warehouse, r.landed(tables.TILE_SNAPSHOTS)
    ),
    "join_hourly_hits": lambda r: hits.join_hourly_hits(r.warehouse, r.now, r.settings),
    "populate_latest_hits": lambda r: hits.populate_latest_hits(
        r.warehouse, r.landed(tables.REGION_SNAPSHOTS), r.now, r.settings
    ),
    "backfill_hits": lambda r: hits.backfill_hits(r.warehouse, r.settings),
    "rematch_late_weather": lambda r: hits.rematch_late_weather(
        r.warehouse, r.settings
    ),
    "summarise_active_cells": lambda r: summaries.summarise_active_cells(r.warehouse),
    "expire_raw_weather": lambda r: maintenance.expire_raw_weather(
        r.warehouse, r.now, r.settings
    ),
    "expire_tile_snapshots": lambda r: maintenance.expire_tile_snapshots(
        r.warehouse, r.now, r.settings
    ),
    "cascade_delete_cells": lambda r: maintenance.cascade_delete_cells(
        r.warehouse, r.now, r.settings
    ),
    "compact_states": lambda r: maintenance.compact_states(r.warehouse),
    "compact_hits": lambda r: maintenance.compact_hits(r.warehouse),
    "merge_small_files": lambda r: maintenance.merge_small_files(
        r.warehouse, r.now - DAY
    ),
    "tidy_streams": lambda r: tidy_streams(r.warehouse, r.now, r.settings),
    "check_constraints": lambda r: maintenance.check_constraints(r.warehouse),
    "enforce_constraints": lambda r: maintenance.enforce_constraints(r.warehouse),
    "update_lookups": lambda r: lookups.update_lookups(r.warehouse, r.settings),
    "export_recent_hits": lambda r: exports.export_recent_hits(
        r.warehouse, r.exports("recent_hits"), r.now, r.settings
    ),
    "export_curated_run": lambda r: exports.export_curated_run(
        r.warehouse, r.exports("runs"), r.now, r.settings
    ),
    "publish_to_database": lambda r: exports.publish_current_weather(
        r.warehouse, r.database()
    ),
}

STREAMS: dict[str, tuple[Callable[..., StreamingQuery], tuple[tables.Table, ...]]] = {
    "states": (traffic_streams.stream_states, (tables.TILE_SNAPSHOTS,)),
    "flight_legs": (traffic_streams.stream_flight_legs, (tables.STATES,)),
    "current_weather": (weather_streams.stream_current_weather, (tables.WEATHER_RAW,)),
    "refresh_requests": (weather_streams.stream_refresh_requests, (tables.STATES,)),
    "hits": (hit_streams.stream_hits, (tables.STATES, tables.WEATHER_HISTORY)),
    "latest_hits": (hit_streams.stream_latest_hits, (tables.REGION_SNAPSHOTS,)),
    "weather_mix": (hit_streams.stream_weather_mix, (tables.HITS,)),
    "bad_weather_entries": (hit_streams.stream_bad_weather_entries, (tables.HITS,)),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    arguments.command(build_session(), arguments)


def _init(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Create the tables that a warehouse lacks, empty or from those of a data folder."""
    warehouse = Warehouse(spark, arguments.warehouse)
    for table in set(tables.ALL_TABLES) - set(tables.LANDING_TABLES):
        given = arguments.data and has_table(spark, arguments.data, table)
        path = table_path(arguments.data, table) if given else None
        warehouse[table].create(path, grid=arguments.grid)


def _job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a batch job on a warehouse and print its counts."""
    print(json.dumps(JOBS[arguments.name](_build_run(spark, arguments)).counts))


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming job on a warehouse: at intervals, or until it has caught up."""
    run, (start, sources) = _build_run(spark, arguments), STREAMS[arguments.name]
    if arguments.name == "weather_mix" and Warehouse(spark, run.landed_dir).exists():
        raise SystemExit(
            "weather_mix would count rewritten hits twice. Give it a landing folder."
        )
    options = _filter_accepted_kwargs(
        start, settings=run.settings, now=arguments.now, every=arguments.every
    )
    start(run.warehouse, *map(run.arriving, sources), **options).awaitTermination()


def _plan(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a plan over a data folder or warehouse, which it leaves unchanged."""
    plan = all_plans()[arguments.name]
    options = _filter_accepted_kwargs(plan, now=arguments.now or utc_now())
    _write_or_show(plan(spark, arguments.data, **options), arguments)


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a SQL statement over the tables of a data folder or warehouse."""
    present = (
        table for table in tables.ALL_TABLES if has_table(spark, arguments.data, table)
    )
    named = {table.name: read_table(spark, arguments.data, table) for table in present}
    _write_or_show(
        run_statement(spark, arguments.statement, named, dict(arguments.bind)),
        arguments,
    )


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Export a table of a warehouse to Parquet folders by any columns."""
    warehouse = Warehouse(spark, arguments.warehouse)
    table = TABLES[arguments.table]
    if not warehouse[table].exists():
        raise SystemExit(f"{warehouse.root} has no table {table.name}.")
    outcome = exports.export_by_columns(
        warehouse, table, arguments.output, arguments.by
    )
    print(json.dumps(outcome.counts))


def _regrid(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Move a warehouse's tables to another hexagon grid."""
    warehouse = Warehouse(spark, arguments.warehouse)
    if not warehouse.exists():
        raise SystemExit(f"There is no warehouse at {warehouse.root}.")
    print(json.dumps(grids.migrate_to_grid(warehouse, GRIDS[arguments.grid]).counts))


def _lookup(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Read by keys, by a box or by provider time from the copies that update_lookups keeps."""
    copy = lookups.open_lookup(Warehouse(spark, arguments.warehouse), arguments.name)
    if isinstance(copy, ByKey):
        rows = copy.matching(arguments.values)
    elif isinstance(copy, ByPosition):
        rows = copy.inside(Box(*map(float, arguments.values)))
    else:
        rows = copy.between(*map(int, arguments.values))
    _write_or_show(rows, arguments)


def _visits(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Find when aircraft entered and left the polygons of a Parquet table."""
    areas = read_parquet(spark, tables.AIRSPACES, arguments.areas)
    _write_or_show(
        airspace_visits(read_table(spark, arguments.data, tables.STATES), areas),
        arguments,
    )


def _obsolete(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the folders and files that a warehouse no longer uses."""
    warehouse = Warehouse(spark, arguments.warehouse)
    for path in warehouse.obsolete_folders() + lookups.obsolete_copies(warehouse):
        print(path)


def _build_run(spark: SparkSession, arguments: argparse.Namespace) -> Run:
    warehouse = Warehouse(spark, arguments.warehouse)
    if not warehouse.exists() and arguments.name != "full_refresh":
        raise SystemExit(
            f"There is no warehouse at {warehouse.root}. Create it with init."
        )
    return Run(
        warehouse,
        arguments.landed or arguments.warehouse,
        arguments.now or utc_now(),
        replace(DEFAULTS, **dict(arguments.set)),
    )


def _filter_accepted_kwargs(function: Callable, **options: object) -> dict[str, object]:
    parameters = inspect.signature(function).parameters
    return {name: value for name, value in options.items() if name in parameters}


def _write_or_show(rows: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        rows.write.parquet(arguments.output)
    else:
        rows.show(arguments.show, truncate=60)


def _moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _setting(text: str) -> tuple[str, object]:
    name, value = _assignment(text)
    if not hasattr(DEFAULTS, name):
        raise argparse.ArgumentTypeError(f"there is no setting {name}")
    kind = type(getattr(DEFAULTS, name))
    return name, _minutes(value) if kind is timedelta else kind(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyhex")
    commands = parser.add_subparsers(required=True)

    def command(function: Callable) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            function.__name__.lstrip("_"), help=function.__doc__
        )
        subparser.set_defaults(command=function)
        return subparser

    init, job, stream, plan, sql, export, obsolete = map(
        command, (_init, _job, _stream, _plan, _sql, _export, _obsolete)
    )
    regrid, lookup, visits = map(command, (_regrid, _lookup, _visits))
    regrid.add_argument("grid", choices=GRIDS)
    lookup.add_argument("name", choices=lookups.LOOKUPS)
    lookup.add_argument(
        "values", nargs="+", help="keys, south west north east, or Unix seconds"
    )
    visits.add_argument(
        "--areas", required=True, help="a Parquet table with area_id and rings"
    )
    job.add_argument("name", choices=JOBS)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--every", type=_minutes, metavar="MINUTES")
    plan.add_argument("name", choices=all_plans())
    sql.add_argument("statement")
    sql.add_argument(
        "--bind", type=_assignment, action="append", default=[], metavar="NAME=VALUE"
    )
    export.add_argument("table", choices=TABLES)
    export.add_argument("--by", nargs="*", default=[], metavar="COLUMN")
    export.add_argument(
        "--output", required=True, help="the folder to put the table's folder in"
    )
    init.add_argument("--data", help="a data folder whose tables to start from")
    init.add_argument(
        "--grid", choices=GRIDS, help="the grid that keys the tables, if not hx6"
    )

    for subparser in (init, job, stream, export, obsolete, regrid, lookup):
        subparser.add_argument("--warehouse", required=True)
    for subparser in (job, stream):
        subparser.add_argument(
            "--landed", help="the collectors' data folder, if not the warehouse"
        )
        subparser.add_argument(
            "--set",
            type=_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="change a setting; spans of time are in minutes",
        )
    for subparser in (job, stream, plan):
        subparser.add_argument(
            "--now", type=_moment, help="ISO time; UTC unless it has an offset"
        )
    for subparser in (plan, sql, visits):
        subparser.add_argument(
            "--data", required=True, help="a data folder or warehouse"
        )
    for subparser in (plan, sql, visits, lookup):
        subparser.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        subparser.add_argument("--show", type=int, default=50, metavar="ROWS")
    return parser
