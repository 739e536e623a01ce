"""Jobs that load aircraft states from raw snapshots and group traffic into snapshots."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from skyhex.curation import states
from skyhex.functions import clock
from skyhex.jobs.outcome import Outcome, report
from skyhex.operators.keyed import anti_join
from skyhex.session import checkpoint_and_measure
from skyhex.settings import DEFAULTS, Settings
from skyhex.sources.snapshot_documents import parse_documents
from skyhex.sources.warehouse import Warehouse
from skyhex.tables import STATE_VALUE_COLUMNS, STATES, TILE_SNAPSHOTS, Table

MALFORMED_DOCUMENTS = Table(
    "malformed_snapshot_documents",
    {"file_name": "string", "text": "string"},
    key=("file_name", "text"),
)
TILE_CHUNKS = replace(
    TILE_SNAPSHOTS,
    name="tile_snapshot_chunks",
    columns=TILE_SNAPSHOTS.pick(*TILE_SNAPSHOTS.columns) | {"chunk": "bigint"},
    key=(*TILE_SNAPSHOTS.key, "chunk"),
)
REBUILT_STATES = replace(
    STATES,
    name="rebuilt_states",
    columns=STATES.pick(*STATES.key, *STATE_VALUE_COLUMNS) | {"n_vectors": "bigint"},
    row_id=None,
)


def collect_tile_snapshots(
    warehouse: Warehouse, traffic: DataFrame, tiles: DataFrame, now: datetime
) -> Outcome:
    """Store the aircraft states in ``traffic`` as one raw snapshot per tile and second.

    The result contains the snapshots fetched at ``now``, read back from the table.
    """
    target = warehouse[TILE_SNAPSHOTS]
    n_written = target.append_absent(
        states.pack_tile_snapshots(traffic, tiles, now), since=now
    )
    collected = target.read(since=now).filter(
        col("fetched_at") == clock.timestamp_literal(now)
    )
    return report("collect_tile_snapshots", collected, written=n_written)


def collect_tile_chunks(
    warehouse: Warehouse,
    traffic: DataFrame,
    tiles: DataFrame,
    now: datetime,
    settings: Settings = DEFAULTS,
) -> Outcome:
    """Store the snapshots of ``traffic`` in ``tile_snapshot_chunks`` as rows of bounded size.

    States load from chunks the same way as from snapshots. Existing snapshots are left unchanged,
    regardless of how they were chunked. The result contains the chunks fetched at ``now``, read
    back from the table.
    """
    target = warehouse[TILE_CHUNKS]
    chunks = states.pack_tile_chunks(traffic, tiles, now, settings.aircraft_per_chunk)
    n_written = target.append_absent(chunks, TILE_SNAPSHOTS.key, since=now)
    collected = target.read(since=now).filter(
        col("fetched_at") == clock.timestamp_literal(now)
    )
    return report("collect_tile_chunks", collected, written=n_written)


def load_snapshot_documents(warehouse: Warehouse, documents: DataFrame) -> Outcome:
    """Append the provider's JSON documents to the raw snapshot table, assigning new ids.

    Duplicate and empty documents are loaded, as are those without a timestamp. Malformed documents
    are quarantined in ``malformed_snapshot_documents``. The result contains the new snapshots, read
    back from the table.
    """
    target = warehouse[TILE_SNAPSHOTS]
    is_malformed = col("malformed")
    parsed, counts = checkpoint_and_measure(
        parse_documents(documents),
        loaded=count_if(~is_malformed),
        skipped=count_if(is_malformed),
    )
    if counts["skipped"]:
        warehouse[MALFORMED_DOCUMENTS].append_absent(parsed.filter(is_malformed))
    is_new = col("snapshot_id") > target.last_id()
    target.append(parsed.filter(~is_malformed))
    return report("load_snapshot_documents", target.read().filter(is_new), **counts)


def load_recent_states(
    warehouse: Warehouse,
    snapshots: DataFrame,
    now: datetime,
    settings: Settings = DEFAULTS,
) -> Outcome:
    """Append states from recent tile snapshots, skipping those already in the state table.

    New states are written to the hourly folders first, because a restarted run uses the table to
    determine which states are still new. The result contains the appended states.
    """
    target = warehouse[STATES]
    start = now - settings.snapshot_window
    grid = warehouse.grid_of(STATES)
    recent_states = states.states_from_snapshots(
        states.snapshots_since(snapshots, start), grid
    )
    new_states, counts = checkpoint_and_measure(
        anti_join(recent_states, target.read(since=start), STATES.key),
        appended=count("*"),
    )
    if counts["appended"]:
        warehouse.hourly_folders(STATES).append_absent(new_states)
        target.append(new_states)
    return report("load_recent_states", new_states, **counts)


def backfill_states(warehouse: Warehouse, snapshots: DataFrame) -> Outcome:
    """Overwrite ``rebuilt_states`` with the states from the full snapshot archive."""
    target = warehouse[REBUILT_STATES]
    grid = warehouse.grid_of(STATES)
    n_written = target.overwrite(states.counted_states_from_snapshots(snapshots, grid))
    skipped_counts = states.count_unkeyed_vectors(snapshots).first().asDict()
    return report("backfill_states", target.read(), written=n_written, **skipped_counts)
