"""Plans that build and query lookup-optimised copies of tables."""

from collections.abc import Collection
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from skyhex.curation.weather import latest_document_per_cell
from skyhex.functions.geo import Box
from skyhex.jobs.lookups import LOOKUPS, open_lookup, update_lookups
from skyhex.plans.folder import NOW, read_table, working_copy
from skyhex.settings import DEFAULTS
from skyhex.sources.layouts import TableCopy
from skyhex.tables import STATES

_SERVED = [name for name in LOOKUPS if name != "raw_weather_by_cell"]


def serve_lookups(
    spark: SparkSession,
    data_dir: str,
    *,
    aircraft: Collection[str] | None = None,
    cells: Collection[str] | None = None,
    box: Box = Box(lat_min=37.7, lon_min=-97, lat_max=41, lon_max=-92),
    seconds: tuple[int, int] | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Build lookup copies of the large tables and return the ids matched by six lookups.

    By default, the lookups select the three aircraft with the most hits, the cells of those hits,
    and the snapshots whose provider timestamp is within the last 20 minutes.
    """
    copies = _open_lookup_copies(spark, data_dir, _SERVED)
    if aircraft is None:
        counts = (
            copies["hits_by_aircraft"]
            .read()
            .dropna(subset="icao24")
            .groupBy("icao24")
            .count()
        )
        aircraft = counts.orderBy(desc("count"), "icao24").limit(3)
    hits = copies["hits_by_aircraft"].matching(aircraft)
    seconds = seconds or [int((now - DEFAULTS.snapshot_window).timestamp())]
    results = {
        "hits_by_aircraft": hits,
        "hits_by_cell": copies["hits_by_cell"].matching(
            hits if cells is None else cells
        ),
        "history_by_cell": copies["history_by_cell"].matching(
            hits if cells is None else cells
        ),
        "states_in_box": copies["states_in_box"].inside(box),
        "cities_in_box": copies["cities_in_box"].inside(box),
        "snapshots_by_time": copies["snapshots_by_time"].between(*seconds),
    }
    return reduce(
        DataFrame.union, (_ids(name, df, copies[name]) for name, df in results.items())
    )


def lookup_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw weather per visited cell, using a bucketed copy to avoid a shuffle."""
    (table_copy,) = _open_lookup_copies(
        spark, data_dir, ["raw_weather_by_cell"]
    ).values()
    return latest_document_per_cell(
        table_copy.matching(read_table(spark, data_dir, STATES))
    )


def _open_lookup_copies(
    spark: SparkSession, data_dir: str, names: list[str]
) -> dict[str, TableCopy]:
    warehouse = working_copy(spark, data_dir, *{LOOKUPS[name].table for name in names})
    update_lookups(warehouse, names=names)
    return {name: open_lookup(warehouse, name) for name in names}


def _ids(name: str, df: DataFrame, table_copy: TableCopy) -> DataFrame:
    table, null_col = table_copy.table, lit(None)
    ids = df.groupBy(col(df.columns[0]).alias("row_id")).agg(
        count("*").alias("n_copies"),
        F.min(table.time or null_col.cast("timestamp")).alias("ts"),
        F.min("cell" if "cell" in table.columns else null_col.cast("string")).alias(
            "cell"
        ),
    )
    row_count = lit(table_copy.read().count()).cast("bigint").alias("table_rows")
    return ids.select(lit(name).alias("lookup_name"), "*", row_count)
