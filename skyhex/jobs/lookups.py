"""Copies of the large tables, optimised for lookups by aircraft, cell, position and time."""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyhex.curation.states import snapshots_since
from skyhex.functions import clock
from skyhex.jobs.outcome import Outcome, report
from skyhex.session import create_small_df
from skyhex.settings import DEFAULTS, Settings
from skyhex.sources.files import HadoopFileSystem
from skyhex.sources.layouts import (
    ByKey,
    ByPosition,
    ProviderTimePartitionedCopy,
    TableCopy,
)
from skyhex.sources.versions import TableVersion
from skyhex.sources.warehouse import Warehouse, collect_distinct_hours
from skyhex.tables import (
    CITY_DOCS,
    HITS,
    STATES,
    TILE_SNAPSHOTS,
    WEATHER_HISTORY,
    WEATHER_RAW,
    Table,
)


class Lookup(NamedTuple):
    table: Table
    layout: Callable[..., TableCopy]


LOOKUPS = {
    "hits_by_aircraft": Lookup(HITS, partial(ByKey, key="icao24")),
    "hits_by_cell": Lookup(HITS, partial(ByKey, key="cell")),
    "history_by_cell": Lookup(WEATHER_HISTORY, partial(ByKey, key="cell")),
    "raw_weather_by_cell": Lookup(WEATHER_RAW, partial(ByKey, key="cell")),
    "states_in_box": Lookup(STATES, ByPosition),
    "cities_in_box": Lookup(
        CITY_DOCS, partial(ByPosition, lat="coord.lat", lon="coord.lon")
    ),
    "snapshots_by_time": Lookup(TILE_SNAPSHOTS, ProviderTimePartitionedCopy),
}


class _SyncState(NamedTuple):
    """A copy's location and last synced source version. The version is None during a write."""

    folder: str | None = None
    n_buckets: int | None = None
    copied_version: int | None = None


def update_lookups(
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    names: Iterable[str] = tuple(LOOKUPS),
) -> Outcome:
    """Sync the lookup copies with their source tables.

    If a table has only had appends, its copy is updated incrementally. If any of it was rewritten,
    or the last update was interrupted, the copy is rebuilt in a new folder. The result contains the
    ``action`` taken on each copy.
    """
    actions = {
        name: _update_lookup(warehouse, name, settings.lookup_buckets) for name in names
    }
    summary = create_small_df(
        warehouse.spark, actions.items(), "lookup_name string, action string"
    )
    counts = {
        action: list(actions.values()).count(action)
        for action in ("built", "appended", "kept")
    }
    return report("update_lookups", summary, **counts)


def open_lookup(warehouse: Warehouse, name: str) -> TableCopy:
    """Open a lookup copy as of its last update."""
    if not (
        sync_state := _SyncState(**_latest_lookup_version(warehouse, name).properties)
    ).folder:
        raise FileNotFoundError(
            f"{warehouse.root} has no copy {name} yet. Run update_lookups."
        )
    return _open_copy(warehouse, name, sync_state)


def recent_snapshots(warehouse: Warehouse, start: datetime) -> DataFrame:
    """Return the stored tile snapshots with a provider time at or after ``start``.

    The table is partitioned by fetch time, which does not bound provider time. If a copy
    partitioned by provider time exists, it and the writes since its last sync are used to prune
    partitions. Rows are read from the source table, so they are correct even if the copy is stale.
    """
    source = warehouse[TILE_SNAPSHOTS]
    name = "snapshots_by_time"
    sync_state = _SyncState(**_latest_lookup_version(warehouse, name).properties)
    hours = None
    if sync_state.copied_version is not None:
        synced = _open_copy(warehouse, name, sync_state).between(
            int(clock.as_utc(start).timestamp())
        )
        unsynced = source.written_between(
            sync_state.copied_version + 1, source.version().number
        )
        hours = collect_distinct_hours(
            snapshots_since(synced.unionByName(unsynced), start), TILE_SNAPSHOTS.time
        )
    return snapshots_since(source.read(hours=hours), start).filter(
        clock.is_epoch_second("epoch_s")
    )


def obsolete_copies(warehouse: Warehouse) -> list[str]:
    """Return the folders of copies that a rebuild has superseded."""
    return [
        warehouse.path("lookups", name, "data", folder)
        for name in LOOKUPS
        for folder in HadoopFileSystem(warehouse.spark).names_in(
            warehouse.path("lookups", name, "data")
        )
        if folder != _latest_lookup_version(warehouse, name).properties.get("folder")
    ]


def _update_lookup(warehouse: Warehouse, name: str, n_buckets: int) -> str:
    source = warehouse[LOOKUPS[name].table]
    fs = HadoopFileSystem(warehouse.spark)
    version = source.version()
    sync_state = _SyncState(**_latest_lookup_version(warehouse, name).properties)

    def save_sync_state(new_state: _SyncState) -> None:
        lookup_version = TableVersion(
            _latest_lookup_version(warehouse, name).number + 1,
            properties=new_state._asdict(),
        )
        lookup_version.save(fs, warehouse.path("lookups", name))

    is_reusable = (
        sync_state.copied_version is not None and sync_state.n_buckets == n_buckets
    )
    if is_reusable and sync_state.copied_version == version.number:
        return "kept"
    synced_version = TableVersion.load(
        fs, source.folder, sync_state.copied_version or 0
    )
    if is_reusable and set(synced_version.pieces) <= set(version.pieces):
        action = "appended"
        start_version = synced_version.number + 1
        save_sync_state(sync_state._replace(copied_version=None))
    else:
        action = "built"
        start_version = 1
        sync_state = _SyncState(uuid.uuid4().hex, n_buckets)
    _open_copy(warehouse, name, sync_state).append(
        source.written_between(start_version, version.number)
    )
    save_sync_state(sync_state._replace(copied_version=version.number))
    return action


def _latest_lookup_version(warehouse: Warehouse, name: str) -> TableVersion:
    return TableVersion.latest(
        HadoopFileSystem(warehouse.spark), warehouse.path("lookups", name)
    )


def _open_copy(warehouse: Warehouse, name: str, sync_state: _SyncState) -> TableCopy:
    table, layout = LOOKUPS[name]
    copy = layout(
        warehouse.spark,
        warehouse.path("lookups", name, "data", sync_state.folder),
        table,
    )
    return (
        replace(copy, n_buckets=sync_state.n_buckets)
        if isinstance(copy, ByKey)
        else copy
    )
