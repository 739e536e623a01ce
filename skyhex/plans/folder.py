"""Shared plan helpers: table access for a data directory and the default reference time."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyhex.operators.grids import Grid, common_grid
from skyhex.session import new_scratch_path, apply_session_defaults
from skyhex.sources.files import HadoopFileSystem
from skyhex.sources.parquet import read_parquet
from skyhex.sources.warehouse import Warehouse
from skyhex.tables import Table

# A data directory is a static snapshot, so plans default to a fixed reference time.
NOW = datetime(2025, 3, 12, 0, 10, tzinfo=UTC)


def table_path(data_dir: str, table: Table) -> str:
    """Return a table's Parquet path, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    stored_table = Warehouse(spark, data_dir)[table]
    return (
        HadoopFileSystem(spark).exists(table_path(data_dir, table))
        or stored_table.exists()
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    stored_table = Warehouse(apply_session_defaults(spark), data_dir)[table]
    if stored_table.exists():
        return stored_table.read()
    return read_parquet(spark, table, table_path(data_dir, table))


def grid_of(spark: SparkSession, data_dir: str, *tables: Table) -> Grid:
    return Warehouse(spark, data_dir).grid_of(*tables)


def read_tables(
    spark: SparkSession, data_dir: str, *tables: Table, on: Grid | None = None
) -> list[DataFrame]:
    """Read tables after validating that they share a grid, which must match ``on`` if given."""
    grid = grid_of(spark, data_dir, *tables)
    common_grid({"the tables": grid, "the plan": on or grid})
    return [read_table(spark, data_dir, table) for table in tables]


def working_copy(
    spark: SparkSession, data_dir: str, *tables: Table, optional: tuple[Table, ...] = ()
) -> Warehouse:
    """Create a scratch warehouse initialised from the given tables. Only changes are written."""
    warehouse = Warehouse(
        apply_session_defaults(spark), new_scratch_path(spark, "warehouse")
    )
    for table in (*tables, *optional):
        if (stored_table := Warehouse(spark, data_dir)[table]).exists():
            warehouse[table].branch_from(stored_table)
        elif has_table(spark, data_dir, table):
            warehouse[table].create(starting_from=table_path(data_dir, table))
        elif table not in optional:
            raise FileNotFoundError(f"{data_dir} has no table {table.name}.")
    return warehouse
