"""Helpers for building small test inputs."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyhex import tables
from skyhex.plans.folder import NOW
from skyhex.tables import Table


def at(minutes: float = 0, *, micros: int = 0) -> datetime:
    """Return a timestamp relative to ``NOW``, the reference time used by the plans."""
    return NOW + timedelta(minutes=minutes, microseconds=micros)


def payload(
    condition: object = "Clear", *, wind: float = 3, deg: float = 0, **overrides: object
) -> str:
    """Build a weather provider JSON payload, merging ``overrides`` into its ``main`` section."""
    measurements = {"temp": 280.5, "pressure": 1010, "humidity": 50} | overrides
    return json.dumps(
        {
            "weather": [{"main": condition}],
            "main": measurements,
            "visibility": 9000,
            "wind": {"speed": wind, "deg": deg},
            "clouds": {"all": 20},
        }
    )


def vector(
    icao24: str | None, lat: str | None = "40", lon: str | None = "-100"
) -> list:
    """Build a state vector without the optional trailing fields."""
    return [
        icao24,
        "TEST1   ",
        None,
        None,
        None,
        lon,
        lat,
        "9000",
        "false",
        "200",
        "90",
        "0",
    ]


def assign_row_ids(table: Table, rows: Iterable[dict]) -> list[dict]:
    """Return the rows with sequential row IDs assigned in input order."""
    return [{table.row_id: row_id, **row} for row_id, row in enumerate(rows, start=1)]


def as_arrow(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.schema))
    )


def write_data_dir(
    data_dir: Path,
    rows_by_table: Mapping[Table, list[dict]],
    *,
    only_given: bool = False,
) -> str:
    """Write each table as Parquet. Unlisted tables are empty, or skipped if ``only_given``."""
    for table in rows_by_table if only_given else tables.ALL_TABLES:
        pq.write_table(
            as_arrow(table, rows_by_table.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)
