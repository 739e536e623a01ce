"""Helpers for order-insensitive comparison of query results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from skyhex import tables
from skyhex.plans.plain_sql import with_shared_ctes


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in tables.ALL_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            # Create a table instead of a view: DuckDB relies on Parquet statistics, which exclude NaN.
            connection.read_parquet(str(path)).create(table.name)
        return connection.sql(query).to_arrow_table()


def select(query: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query that may reference the shared CTEs and return its rows."""
    return run_sql(with_shared_ctes(query), data_dir).to_pylist()


def to_records(rows: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return rows.toArrow().to_pylist()


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    selected_df = rows.select(*columns) if columns else rows
    return sort_rows(tuple(row.values()) for row in to_records(selected_df))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(rows: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    expected = run_sql(query, data_dir)
    schema = from_arrow_schema(expected.schema).simpleString()
    assert (
        rows.schema.simpleString() == schema
    ), f"{rows.schema.simpleString()} != {schema}"
    assert_same_rows(
        values(rows), (tuple(row.values()) for row in expected.to_pylist())
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
