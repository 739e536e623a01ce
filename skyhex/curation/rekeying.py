"""Remap cell ids from one grid to another."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, pmod, struct, when

from skyhex.functions.geo import is_valid_position, position
from skyhex.operators.grids import Grid
from skyhex.operators.keyed import first_per_key


def rekeyed(
    rows: DataFrame, source: Grid, target: Grid, *, by_position: bool
) -> DataFrame:
    """Remap ``cell`` to the ``target`` grid, keeping the original value as ``former_cell``.

    The new cell is the one containing the old cell's centre, or null if there is none. With
    ``by_position``, a row's own position is used instead wherever it is valid.
    """
    row_point = when(is_valid_position(), position()) if by_position else lit(None)
    centers = source.with_center(
        rows.select(struct("*").alias("row"), row_point.alias("own"), "cell")
    )
    lon = col("lon")
    wrapped_lon = when(F.abs(lon) > 180, pmod(lon + 180, lit(360)) - 180).otherwise(lon)
    point = coalesce("own", struct("lat", wrapped_lon.alias("lon"))).alias("point")
    indexed = target.with_cell(
        centers.select("row", point).select("row", "point.*"), "new_cell"
    )
    remapped = indexed.select("row.*", "new_cell", col("row.cell").alias("former_cell"))
    return remapped.withColumn("cell", col("new_cell")).drop("new_cell")


def latest_per_cell(current_weather: DataFrame) -> DataFrame:
    """Return the latest :func:`rekeyed` weather row per cell, breaking ties by ``former_cell``."""
    return first_per_key(current_weather, "cell", desc("last_updated"), "former_cell")
