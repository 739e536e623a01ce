"""Table maintenance jobs: retention, compaction, cascading deletes and constraint audits."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyhex.curation import constraints
from skyhex.curation.hits import compacted_hits
from skyhex.curation.states import compacted_states
from skyhex.functions import clock
from skyhex.jobs.outcome import Outcome, report
from skyhex.operators.keyed import with_match_flag
from skyhex.session import create_small_df
from skyhex.settings import DEFAULTS, Settings
from skyhex.sources.warehouse import Warehouse
from skyhex.tables import (
    CITY_DOCS,
    CURATED_TABLES,
    HITS,
    STATES,
    TILE_SNAPSHOTS,
    WEATHER_CURRENT,
    WEATHER_HISTORY,
    WEATHER_RAW,
    Table,
)

# Tables whose key uniqueness is not enforced on append.
AUDITED_TABLES = (CITY_DOCS, STATES, WEATHER_RAW, WEATHER_HISTORY, HITS)
FREQUENTLY_APPENDED_TABLES = (
    TILE_SNAPSHOTS,
    STATES,
    WEATHER_RAW,
    WEATHER_HISTORY,
    HITS,
)

ANONYMOUS_STATES = replace(
    STATES, name="states_without_aircraft", key=("state_id",), row_id=None, layout=()
)
# Compaction stores its audit columns with the deduplicated rows, so those are written only once.
# Readers that do not request the extra columns see the base schema.
_COUNTED_STATES = replace(
    STATES, columns={**STATES.columns, "n_rows": "bigint", "conflicting": "boolean"}
)
_COUNTED_HITS = replace(HITS, columns={**HITS.columns, "n_rows": "bigint"})
VIOLATIONS = Table(
    "constraint_violations",
    {
        "table_name": "string",
        "rule_name": "string",
        "offending_key": "string",
        "n_violations": "bigint",
    },
    key=("table_name", "rule_name", "offending_key"),
)


def expire(
    warehouse: Warehouse, table: Table, now: datetime, retention: timedelta
) -> Outcome:
    """Delete rows older than ``retention``. Rows with a null timestamp are retained.

    Only the files around the cutoff are rewritten. The result contains the remaining rows.
    """
    n_deleted = warehouse[table].delete_before(now - retention)
    return report(f"expire {table.name}", warehouse[table].read(), deleted=n_deleted)


def expire_raw_weather(
    warehouse: Warehouse, now: datetime, settings: Settings = DEFAULTS
) -> Outcome:
    """Apply the retention policy to raw weather."""
    return expire(warehouse, WEATHER_RAW, now, settings.raw_weather_retention)


def expire_tile_snapshots(
    warehouse: Warehouse, now: datetime, settings: Settings = DEFAULTS
) -> Outcome:
    """Apply the retention policy to raw tile snapshots, based on fetch time."""
    return expire(warehouse, TILE_SNAPSHOTS, now, settings.snapshot_retention)


def cascade_delete_cells(
    warehouse: Warehouse, now: datetime, settings: Settings = DEFAULTS
) -> Outcome:
    """Delete cells not updated within ``cell_retirement_age``, and all orphaned weather history.

    Cells that were never fetched are retained. Orphans are detected against the remaining cells
    rather than those just deleted, so a restart completes an interrupted cascade. The result
    contains the remaining history.
    """
    current = warehouse[WEATHER_CURRENT]
    history = warehouse[WEATHER_HISTORY]
    n_cells = current.delete(
        clock.before("last_updated", now - settings.cell_retirement_age)
    )
    parents = current.read()
    n_orphans = history.delete(
        ~col("has_parent"),
        using=lambda df: with_match_flag(df, parents, "cell", "has_parent"),
    )
    return report(
        "cascade_delete_cells", history.read(), cells=n_cells, history_rows=n_orphans
    )


def compact_states(warehouse: Warehouse) -> Outcome:
    """Deduplicate states by aircraft and time, and rewrite them partitioned by date and hour.

    Rows with a null ``icao24`` are quarantined in ``states_without_aircraft``. The result contains
    the deduplicated states with their source row count (``n_rows``) and a ``conflicting`` flag.
    """
    states = warehouse[STATES].read()
    target = warehouse[_COUNTED_STATES]
    n_quarantined = warehouse[ANONYMOUS_STATES].append_absent(
        states.filter(col("icao24").isNull())
    )
    n_retained = target.rewrite(compacted_states(states))
    return report(
        "compact_states", target.read(), kept=n_retained, set_aside=n_quarantined
    )


def compact_hits(warehouse: Warehouse) -> Outcome:
    """Deduplicate hits by key, and rewrite them partitioned by date and hour.

    The result contains all hits with their source row count (``n_rows``).
    """
    target = warehouse[_COUNTED_HITS]
    n_retained = target.rewrite(compacted_hits(warehouse[HITS].read()))
    return report("compact_hits", target.read(), kept=n_retained)


def merge_small_files(
    warehouse: Warehouse,
    before: datetime,
    tables: Sequence[Table] = FREQUENTLY_APPENDED_TABLES,
) -> Outcome:
    """Compact the small files left by frequent writes in the hours earlier than ``before``.

    The result contains the number of rows rewritten per table.
    """
    counts = {table.name: warehouse[table].consolidate(before) for table in tables}
    summary = create_small_df(
        warehouse.spark, counts.items(), "table_name string, n_rows bigint"
    )
    return report("merge_small_files", summary, **counts)


def check_constraints(
    warehouse: Warehouse, tables: Sequence[Table] = AUDITED_TABLES
) -> Outcome:
    """Audit the declared unique and foreign keys, and write failures to ``constraint_violations``.

    The result contains one row per table and rule, with ``n_rows`` and ``n_violations``.
    """
    rule_counts, violations = [], []
    for table in tables:
        df = warehouse[table].read()
        parents = warehouse[table.parent].read() if table.parent else None
        rule_counts.append(constraints.count_rows_per_rule(table, df))
        violations.append(constraints.find_violations(table, df, parents))

    n_offending_keys = warehouse[VIOLATIONS].overwrite(
        reduce(DataFrame.union, violations)
    )
    summary = constraints.summary(
        reduce(DataFrame.union, rule_counts), warehouse[VIOLATIONS].read()
    )
    return report("check_constraints", summary, offending_keys=n_offending_keys)


def enforce_constraints(warehouse: Warehouse) -> Outcome:
    """Enforce each curated table's declared constraints on all subsequent writes.

    The result contains the names of the affected tables.
    """
    constrained = [table for table in CURATED_TABLES if table.rules]
    for table in constrained:
        warehouse[table].enforce()
    names = create_small_df(
        warehouse.spark, [(table.name,) for table in constrained], "table_name string"
    )
    return report("enforce_constraints", names, tables=len(constrained))
