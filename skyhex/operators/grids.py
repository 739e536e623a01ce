"""A common interface for the two hexagonal grids used to key tables."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyhex.functions import grid
from skyhex.operators import h3


class Grid(NamedTuple):
    """A hexagonal spatial index.

    Attributes:
        with_cell: Adds the cell id for each row's position, under the given name or as ``cell``.
        with_center: Adds the ``lat`` and ``lon`` of the centre of each row's ``cell``.
        with_neighbours: Explodes each row into one per neighbour of its ``cell``, in a named column.
    """

    name: str
    with_cell: Callable[..., DataFrame]
    with_center: Callable[[DataFrame], DataFrame]
    with_neighbours: Callable[[DataFrame, str], DataFrame]


EQUAL_AREA = Grid(
    "hx6",
    grid.with_cell,
    grid.with_center,
    lambda df, name: grid.with_adjacent_cells(df, name, include_own=False),
)
STANDARD = Grid(
    "h3",
    lambda df, name="cell": h3.with_h3_cell(df.drop(name), name, resolution=6),
    lambda df: h3.with_h3_center(df, "cell"),
    lambda df, name: h3.with_h3_neighbours(df, "cell", name, resolution=6),
)
GRIDS = {g.name: g for g in (EQUAL_AREA, STANDARD)}


class GridMismatchError(ValueError):
    """Raised when tables are keyed by different grids, so joining them would match no rows."""


def common_grid(grids: Mapping[str, Grid]) -> Grid:
    """Return the grid shared by the given tables, or the default if there are no tables."""
    if len(set(grids.values())) > 1:
        details = ", ".join(f"{name} by {g.name}" for name, g in grids.items())
        raise GridMismatchError(
            f"These are keyed by different grids: {details}. Move them to one first."
        )
    return next(iter(grids.values()), EQUAL_AREA)
