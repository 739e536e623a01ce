"""Jobs that ingest weather responses and load them into the current and history tables.

These jobs do not call the provider. A separate collector lands its responses in a table.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, sha2

from skyhex.curation import requests, weather
from skyhex.functions import clock
from skyhex.functions.json_text import key_as_json
from skyhex.jobs.outcome import Outcome, report
from skyhex.operators.keyed import anti_join, merge
from skyhex.session import checkpoint, checkpoint_and_measure
from skyhex.settings import DEFAULTS, Settings
from skyhex.sources.warehouse import StoredTable, Warehouse
from skyhex.tables import (
    BY_DAY,
    STATES,
    WEATHER_CURRENT,
    WEATHER_HISTORY,
    WEATHER_RAW,
    Table,
)

FAILED_REQUESTS = Table(
    "failed_weather_requests",
    {"cell": "string", "fetched_at": "timestamp", "failure": "string"},
    key=("cell", "fetched_at"),
    time="fetched_at",
    layout=BY_DAY,
)
MALFORMED_PAYLOADS = Table(
    "malformed_weather_payloads", WEATHER_RAW.pick("doc_id", "cell"), key=("doc_id",)
)
REJECTED_OBSERVATIONS = Table(
    "rejected_observations",
    {**WEATHER_RAW.columns, "verdict": "string"},
    key=("doc_id",),
)


def fetch_stale_weather(
    warehouse: Warehouse,
    responses: DataFrame,
    now: datetime,
    settings: Settings = DEFAULTS,
    *,
    charge_earlier_runs: bool = False,
) -> Outcome:
    """Fetch weather for the stalest cells, up to the per-run limit, into the raw table.

    The run starts with the full daily request budget, unless ``charge_earlier_runs`` deducts what
    today's other runs have fetched. Only successful requests count against the budget; failures
    are written to ``failed_weather_requests``. The result contains the successful responses.
    """
    raw_table = warehouse[WEATHER_RAW]
    budget = settings.requests_per_day
    if charge_earlier_runs:
        calls = requests.calls_today(raw_table.read(since=now - clock.DAY), now)
        budget = max(
            0,
            budget
            - calls.filter(col("fetched_at") != clock.timestamp_literal(now)).count(),
        )

    request_limit = min(settings.requests_per_run, budget)
    stale_cells = requests.stalest_cells(
        warehouse[WEATHER_CURRENT].read(), now, request_limit, settings
    )
    grid = warehouse.grid_of(WEATHER_CURRENT, WEATHER_RAW)
    latest_responses = requests.get_latest_responses(
        stale_cells.select("cell"), responses, now, settings.request_units, grid
    )
    fetched, counts = _route_responses(warehouse, latest_responses, now)
    if counts["fetched"]:
        _append_idempotently(raw_table, fetched, now)
    return report(
        "fetch_stale_weather", fetched, **counts, budget_left=budget - counts["fetched"]
    )


def refresh_active_weather(
    warehouse: Warehouse,
    responses: DataFrame,
    now: datetime,
    settings: Settings = DEFAULTS,
) -> Outcome:
    """Refresh the raw, history and current tables for cells with recent traffic and stale weather.

    Current weather is written last. Until then the cells stay stale, so a restarted run selects the
    same batch and completes the missing writes. The result contains the successful responses, with
    each cell's ``previous_update`` and a ``new_cell`` flag.
    """
    grid = warehouse.grid_of(STATES, WEATHER_CURRENT, WEATHER_RAW, WEATHER_HISTORY)
    current_table = warehouse[WEATHER_CURRENT]
    states = warehouse[STATES].read(since=now - settings.active_window)
    stale_cells = requests.stale_active_cells(
        states, current_table.read(), now, settings
    ).select(
        "cell",
        col("last_updated").alias("previous_update"),
        (col("reason") == "unknown").alias("new_cell"),
    )
    fetched, counts = _route_responses(
        warehouse,
        requests.get_latest_responses(stale_cells, responses, now, grid=grid),
        now,
    )
    if counts["fetched"]:
        observations = fetched.select(
            "cell", "fetched_at", col("payload").alias("weather")
        )
        _append_idempotently(warehouse[WEATHER_RAW], fetched, now)
        warehouse.hourly_folders(WEATHER_RAW).append_absent(fetched)
        if warehouse[WEATHER_HISTORY].is_enforced():
            # History's foreign key needs a parent row first. A null placeholder remains stale.
            null_columns = dict.fromkeys(("last_updated", "weather"), lit(None))
            current_table.append_absent(observations.withColumns(null_columns))
        _append_idempotently(warehouse[WEATHER_HISTORY], observations, now)
        updates = observations.withColumnRenamed("fetched_at", "last_updated")
        current_table.overwrite(
            merge(current_table.read(), updates, WEATHER_CURRENT.key)
        )
    return report("refresh_active_weather", fetched, **counts)


def sync_current_weather(
    warehouse: Warehouse, now: datetime, *, only_if_newer: bool = False
) -> Outcome:
    """Update current weather from each existing cell's latest raw payload. No cells are inserted.

    Stored weather is overwritten even if it is newer, unless ``only_if_newer`` is set. Payloads
    that are not JSON objects are recorded in ``malformed_weather_payloads``. The result contains
    every cell, with a ``synced`` flag.
    """
    warehouse.grid_of(WEATHER_RAW, WEATHER_CURRENT)
    current = warehouse[WEATHER_CURRENT].read()
    updates = weather.current_weather_updates(
        warehouse[WEATHER_RAW].read(), current, now
    )
    updates, counts = checkpoint_and_measure(
        weather.filter_newer_updates(updates, current) if only_if_newer else updates,
        synced=count_if("parsed"),
        malformed=count_if(~col("parsed")),
    )
    merged = merge(current, updates.filter("parsed"), WEATHER_CURRENT.key, insert=False)
    warehouse[MALFORMED_PAYLOADS].overwrite(updates.filter(~col("parsed")))
    if counts["synced"]:
        warehouse[WEATHER_CURRENT].overwrite(merged)
    sync_status = merged.withColumn("synced", col("action") == "updated").drop("action")
    return report("sync_current_weather", sync_status, **counts)


def backfill_weather_history(warehouse: Warehouse) -> Outcome:
    """Append all valid raw observations that are missing from the history table.

    Invalid rows are written to ``rejected_observations``. The result contains the ``verdict`` for
    every raw row.
    """
    warehouse.grid_of(WEATHER_RAW, WEATHER_HISTORY, WEATHER_CURRENT)
    raw = warehouse[WEATHER_RAW].read()
    history_table = warehouse[WEATHER_HISTORY]
    validated = weather.validate_for_history(
        raw, history_table.read(), warehouse[WEATHER_CURRENT].read()
    )
    verdicts = weather.resolve_history_duplicates(checkpoint(validated))

    raw_with_verdicts = raw.join(verdicts.select("doc_id", "verdict"), "doc_id")
    invalid = raw_with_verdicts.filter(col("verdict").isin(*weather.REJECTION_REASONS))
    accepted = raw_with_verdicts.filter(col("verdict") == "appended").withColumnRenamed(
        "payload", "weather"
    )
    n_rejected = warehouse[REJECTED_OBSERVATIONS].overwrite(invalid)
    n_appended = history_table.append(accepted)
    return report(
        "backfill_weather_history", verdicts, appended=n_appended, rejected=n_rejected
    )


def _route_responses(
    warehouse: Warehouse, responses: DataFrame, now: datetime
) -> tuple[DataFrame, dict[str, int]]:
    """Record failed requests and return the successful responses with fetched and failed counts."""
    responses, counts = checkpoint_and_measure(
        responses,
        fetched=count_if(col("failure").isNull()),
        failed=count("failure"),
    )
    if counts["failed"]:
        failures = responses.filter(col("failure").isNotNull())
        warehouse[FAILED_REQUESTS].append_absent(failures, since=now)
    return responses.filter(col("failure").isNull()).drop("failure"), counts


def _append_idempotently(target: StoredTable, batch: DataFrame, now: datetime) -> None:
    """Append a batch fetched at ``now``, skipping identical rows written by an interrupted run."""
    content_columns = [
        name for name in target.table.columns if name != target.table.row_id
    ]
    digest = sha2(key_as_json(content_columns), 256)
    existing_digests = target.read(since=now).select(digest.alias("digest"))
    target.append(
        anti_join(batch.withColumn("digest", digest), existing_digests, "digest")
    )
