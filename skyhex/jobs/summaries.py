"""Small pre-aggregated tables that serve queries without rescanning the state table."""

from datetime import datetime

from skyhex.analytics.sketches import hourly_cell_sketches, roll_up_cell_sketches
from skyhex.functions import clock
from skyhex.jobs.outcome import Outcome, report
from skyhex.sources.warehouse import Warehouse
from skyhex.tables import STATES, Table

ACTIVE_CELL_SKETCHES = Table(
    "active_cell_sketches",
    {"hour_start": "timestamp", "sketch": "binary"},
    key=("hour_start",),
)


def summarise_active_cells(
    warehouse: Warehouse, since: datetime | None = None
) -> Outcome:
    """Store hourly sketches of active cells, for all hours or starting at the hour of ``since``.

    The result contains hourly, daily and overall active cell estimates from the stored sketches.
    """
    target = warehouse[ACTIVE_CELL_SKETCHES]
    start = clock.floor_time(since, clock.HOUR) if since else None
    sketches = hourly_cell_sketches(warehouse[STATES].read(since=start))
    if start:
        sketches = sketches.union(
            target.read().filter(clock.before("hour_start", start))
        )
    n_hours = target.overwrite(sketches)
    return report(
        "summarise_active_cells", roll_up_cell_sketches(target.read()), hours=n_hours
    )
