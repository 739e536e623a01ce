"""Retention and compaction for the tables owned by streaming jobs."""

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from skyhex.functions import clock
from skyhex.functions.clock import DAY
from skyhex.jobs.maintenance import merge_small_files
from skyhex.jobs.outcome import Outcome, report
from skyhex.operators.keyed import lookup_join
from skyhex.settings import DEFAULTS, Settings
from skyhex.sources.warehouse import StoredTable, Warehouse
from skyhex.streaming import hits, traffic, weather
from skyhex.streaming.journal import advance_horizon

JOURNAL_TABLES = (
    hits.SEEN_STATES,
    hits.SEEN_WEATHER,
    hits.SUPERSEDED_STATES,
    hits.SEEN_HITS,
    traffic.SEEN_LEG_STATES,
    weather.SEEN_VISITS,
)
RESULT_TABLES = (
    hits.NEAREST_HITS,
    hits.PRECIPITATION_ALERTS,
    traffic.FLIGHT_LEGS,
    weather.REFRESH_REQUESTS,
)


def tidy_streams(
    warehouse: Warehouse, now: datetime, settings: Settings = DEFAULTS
) -> Outcome:
    """Expire old journal rows, and compact past hour partitions of the journal and result tables.

    Run this while the streams are stopped. Result rows are never expired or modified. Afterwards,
    incoming rows older than ``journal_retention`` are quarantined in ``too_old_for_<journal>``,
    whether they are late or redelivered.
    """
    cutoff = now - settings.journal_retention
    journals = (
        warehouse[table] for table in JOURNAL_TABLES if warehouse[table].exists()
    )
    n_expired = sum(_expire_journal(journal, cutoff, settings) for journal in journals)
    compaction = merge_small_files(warehouse, now - DAY, JOURNAL_TABLES + RESULT_TABLES)
    n_rewritten = sum(compaction.counts.values())
    return report(
        "tidy_streams", compaction.rows, forgotten=n_expired, rewritten=n_rewritten
    )


def _expire_journal(journal: StoredTable, cutoff: datetime, settings: Settings) -> int:
    # Processing a row requires the rows shortly before it, so leave a lookback margin.
    advance_horizon(
        journal, cutoff + 2 * max(settings.leg_gap, settings.match_tolerance)
    )
    if journal.table is not traffic.SEEN_LEG_STATES:
        return journal.delete_before(cutoff)
    # Legs are recomputed from their start, so keep all states of legs that late data can affect.
    legs = journal.warehouse[traffic.FLIGHT_LEGS].read(since=cutoff)
    leg_starts = legs.groupBy("icao24").agg(F.min("leg_start").alias("leg_start"))
    is_expired = col("ts") < least("leg_start", clock.timestamp_literal(cutoff))
    return journal.delete(
        clock.before("ts", cutoff) & is_expired,
        using=lambda rows: lookup_join(rows, leg_starts, "icao24"),
    )
