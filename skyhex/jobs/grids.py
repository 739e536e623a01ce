"""Migration of a warehouse from one hexagonal grid to another."""

from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, struct

from skyhex.curation.rekeying import latest_per_cell, rekeyed
from skyhex.jobs.outcome import Outcome, report
from skyhex.operators.grids import Grid
from skyhex.session import create_small_df
from skyhex.sources.warehouse import Warehouse
from skyhex.tables import (
    CITIES,
    HITS,
    STATES,
    WEATHER_CURRENT,
    WEATHER_HISTORY,
    WEATHER_RAW,
    WEATHER_RESPONSES,
    Table,
)

# Rows in position tables have their own coordinates. Rows in weather tables apply to a whole cell.
POSITION_TABLES = (CITIES, STATES, HITS)
WEATHER_TABLES = (WEATHER_CURRENT, WEATHER_HISTORY, WEATHER_RAW, WEATHER_RESPONSES)


def unmapped_rows_table(table: Table) -> Table:
    """Return the quarantine table for weather rows that have no cell in the new grid."""
    return Table(f"unplaced_{table.name}", table.columns, key=tuple(table.columns))


def migrate_to_grid(warehouse: Warehouse, grid: Grid) -> Outcome:
    """Rekey every table with a cell column to ``grid``, which all later loads and joins then use.

    Each table's rows and grid name are committed atomically, so an interrupted migration resumes
    with the remaining tables. Until it completes, jobs reject joins between migrated and unmigrated
    tables. Streams must restart from scratch afterwards. The result contains the number of rows
    rekeyed per table.
    """
    counts = {
        table.name: _migrate_table(warehouse, table, grid)
        for table in (*WEATHER_TABLES, *POSITION_TABLES)
    }
    summary = create_small_df(
        warehouse.spark, counts.items(), "table_name string, n_rows bigint"
    )
    return report("move_to_grid", summary, **counts)


def _migrate_table(warehouse: Warehouse, table: Table, grid: Grid) -> int:
    stored_table = warehouse[table]
    stored_table.create(grid=grid.name)
    if (source := warehouse.grid_of(table)) == grid:
        return 0
    df = rekeyed(
        stored_table.read(), source, grid, by_position=table in POSITION_TABLES
    )
    observation = Observation()
    is_mapped = col("cell").isNotNull()
    if table in WEATHER_TABLES:
        warehouse[unmapped_rows_table(table)].create()
        df = df.observe(observation, bool_and(is_mapped).alias("all_placed")).filter(
            is_mapped
        )
    if table is WEATHER_CURRENT:
        df = latest_per_cell(df)

    def quarantine_if_needed(n_written: int) -> int:
        # Spark may optimise the observation away if the plan produces no rows.
        is_complete = table in POSITION_TABLES or (
            n_written > 0 and observation.get["all_placed"]
        )
        return 0 if is_complete else _quarantine_unmapped_rows(warehouse, table, source)

    return stored_table.rewrite(
        df, keep_flat=True, set_aside=quarantine_if_needed, grid=grid.name
    )


def _quarantine_unmapped_rows(warehouse: Warehouse, table: Table, source: Grid) -> int:
    """Quarantine weather rows whose cell has no centre, and return their maximum row id or 0."""
    df = warehouse[table].read()
    quarantine = warehouse[unmapped_rows_table(table)]
    with_centers = source.with_center(df.select(struct("*").alias("row"), "cell"))
    quarantine.append_absent(with_centers.filter("lat IS NULL").select("row.*"))
    max_id = table.row_id and quarantine.read().agg(F.max(table.row_id)).first()[0]
    return max_id or 0
