"""Table definitions: schemas, keys, parent tables and partitioning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

BY_DAY = ("dt",)
BY_HOUR = ("dt", "hour")


@dataclass(frozen=True)
class Constraints:
    """The constraints a row must satisfy on write when enforcement is enabled.

    Attributes:
        required: The columns that must not be null.
        unique: The columns that must be unique together. Rows with a null in any are exempt.
        parent: The referenced table, in which the row's ``parent.key`` must exist.
    """

    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parent: Table | None = None


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition, independent of its storage location.

    Attributes:
        columns: SQL type by column name.
        key: The natural key. Its columns are required and should be unique together.
        row_id: A surrogate key that is assigned on write and increases in arrival order.
        time: The timestamp column used for windows, retention and partitioning.
        layout: The partition columns derived from ``time``.
        parent: The referenced table, in which every row's ``parent.key`` should exist.
        rules: The subset of constraints that can be enforced on write.
        rows_per_file: If set, each file holds a key range of this size, to limit upsert rewrites.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    row_id: str | None = None
    time: str | None = None
    layout: tuple[str, ...] = ()
    parent: Table | None = None
    rules: Constraints | None = None
    rows_per_file: int = 0

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def pick(self, *names: str) -> dict[str, str]:
        """Return the named columns with their types, for defining a derived table."""
        return {name: self.columns[name] for name in names}


TILES = Table(
    "tiles",
    {
        "tile_id": "string",
        "lat_min": "double",
        "lon_min": "double",
        "lat_max": "double",
        "lon_max": "double",
    },
    key=("tile_id",),
)

CITY_FILES = Table(
    "city_files",
    {"file_id": "bigint", "file_name": "string", "body": "string"},
    key=("file_id",),
)

CITY_DOCS = Table(
    "city_docs",
    {
        "doc_id": "bigint",
        "id": "bigint",
        "name": "string",
        "state": "string",
        "country": "string",
        "coord": "struct<lon: double, lat: double>",
    },
    key=("id",),
)

CITIES = Table(
    "cities_us",
    {
        "city_id": "bigint",
        "name": "string",
        "state": "string",
        "country": "string",
        "lat": "double",
        "lon": "double",
        "cell": "string",
    },
    key=("city_id",),
    rules=Constraints(required=("city_id",), unique=("city_id",)),
)

TILE_SNAPSHOTS = Table(
    "tile_snapshots",
    {
        "snapshot_id": "bigint",
        "tile_id": "string",
        "fetched_at": "timestamp",
        "epoch_s": "bigint",
        "states": "array<array<string>>",
    },
    key=("tile_id", "epoch_s", "fetched_at"),
    row_id="snapshot_id",
    time="fetched_at",
    layout=BY_DAY,
)

REGION_SNAPSHOTS = Table(
    "region_snapshots",
    {
        "snapshot_id": "bigint",
        "region_code": "string",
        "ts": "timestamp",
        "states": (
            "array<struct<icao24: string, callsign: string, latitude: double, longitude: double,"
            " velocity: double, vertical_rate: double, on_ground: boolean>>"
        ),
    },
    key=("region_code", "ts"),
    row_id="snapshot_id",
    time="ts",
    layout=BY_DAY,
)

STATES = Table(
    "aircraft_states",
    {
        "state_id": "bigint",
        "ts": "timestamp",
        "icao24": "string",
        "callsign": "string",
        "lat": "double",
        "lon": "double",
        "cell": "string",
        "on_ground": "boolean",
        "velocity": "double",
        "heading": "double",
        "vert_rate": "double",
        "geo_altitude": "double",
        "baro_altitude": "double",
    },
    key=("icao24", "ts"),
    row_id="state_id",
    time="ts",
    layout=BY_HOUR,
)

# The non-key columns: the values an aircraft reports at a given timestamp.
STATE_VALUE_COLUMNS = tuple(
    name for name in STATES.columns if name not in (STATES.row_id, *STATES.key)
)

WEATHER_RESPONSES = Table(
    "weather_responses",
    {
        "response_id": "bigint",
        "cell": "string",
        "received_at": "timestamp",
        "status": "int",
        "body": "string",
    },
    key=("response_id",),
    row_id="response_id",
    time="received_at",
    layout=BY_DAY,
)

WEATHER_CURRENT = Table(
    "weather_current",
    {"cell": "string", "last_updated": "timestamp", "weather": "string"},
    key=("cell",),
    time="last_updated",
)

WEATHER_RAW = Table(
    "weather_raw",
    {
        "doc_id": "bigint",
        "cell": "string",
        "lat": "double",
        "lon": "double",
        "units": "string",
        "source": "string",
        "fetched_at": "timestamp",
        "payload": "string",
    },
    key=("cell", "fetched_at"),
    row_id="doc_id",
    time="fetched_at",
    layout=BY_DAY,
    parent=WEATHER_CURRENT,
)

WEATHER_HISTORY = Table(
    "weather_history",
    {
        "history_id": "bigint",
        "cell": "string",
        "fetched_at": "timestamp",
        "weather": "string",
    },
    key=("cell", "fetched_at"),
    row_id="history_id",
    time="fetched_at",
    layout=BY_DAY,
    parent=WEATHER_CURRENT,
    rules=Constraints(required=("cell", "fetched_at"), parent=WEATHER_CURRENT),
)

HITS = Table(
    "flight_hits",
    {
        "hit_id": "bigint",
        "icao24": "string",
        "callsign": "string",
        "ts": "timestamp",
        "lat": "double",
        "lon": "double",
        "cell": "string",
        "weather_ts": "timestamp",
        "weather": "string",
    },
    key=("icao24", "ts", "cell"),
    row_id="hit_id",
    time="ts",
    layout=BY_HOUR,
    rules=Constraints(required=("icao24", "ts"), unique=("icao24", "ts", "cell")),
)

# Hourly weather for every cell in the monitored areas, and the flights crossing them on airways.
AREA_WEATHER = replace(WEATHER_HISTORY, name="area_weather", parent=None, rules=None)
AIRWAY_STATES = replace(
    STATES,
    name="airway_states",
    columns={**STATES.columns, "flight_id": "bigint", "airway": "string"},
    key=("flight_id", "ts"),
)

# User-defined polygons. The first ring of each is its exterior boundary, and any others are holes.
AIRSPACES = Table(
    "airspaces",
    {"area_id": "string", "rings": "array<array<struct<lon: double, lat: double>>>"},
    key=("area_id",),
)

# Populated by the collectors that fetch data from the providers.
LANDING_TABLES = (
    TILES,
    CITY_FILES,
    TILE_SNAPSHOTS,
    REGION_SNAPSHOTS,
    WEATHER_RESPONSES,
    AREA_WEATHER,
    AIRWAY_STATES,
)
# Kept up to date by the jobs.
CURATED_TABLES = (CITIES, STATES, WEATHER_CURRENT, WEATHER_HISTORY, HITS)
ALL_TABLES = (*LANDING_TABLES, CITY_DOCS, WEATHER_RAW, *CURATED_TABLES)
