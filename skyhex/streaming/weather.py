"""Streaming jobs that maintain current weather and request refreshes for cells with traffic."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from skyhex.curation.requests import traffic_requests, visits_since_first_cache_miss
from skyhex.curation.weather import latest_documents_for_cells, filter_newer_updates
from skyhex.functions import clock
from skyhex.functions.payload import with_payload_fields
from skyhex.operators.keyed import lookup_join, semi_join
from skyhex.session import cached
from skyhex.settings import DEFAULTS, Settings
from skyhex.sources.scratch import scratch
from skyhex.sources.warehouse import Warehouse, collect_distinct_hours
from skyhex.streaming.journal import NewRows, arriving, define_journal, expand_hours
from skyhex.streaming.runtime import Source, start_stream
from skyhex.tables import BY_HOUR, STATES, WEATHER_CURRENT, Table

# Current weather plus the id of each value's raw source row, used to break ties across batches.
# Readers that do not request the extra column see the base schema.
WEATHER_CURRENT_WITH_LINEAGE = replace(
    WEATHER_CURRENT,
    columns={**WEATHER_CURRENT.columns, "doc_id": "bigint"},
    rows_per_file=4096,
)

REFRESH_REQUESTS = Table(
    "refresh_requests",
    {"cell": "string", "requested_at": "timestamp", "request_no": "int"},
    key=("cell", "requested_at"),
    time="requested_at",
    layout=BY_HOUR,
)
REQUEST_COUNTS = Table(
    "refresh_request_counts", {"cell": "string", "made": "int"}, key=("cell",)
)
SEEN_VISITS = define_journal(STATES, "seen_cell_visits", "cell", "ts")


def stream_current_weather(
    warehouse: Warehouse, raw: Source, *, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert the latest well-formed payload for each known cell, ignoring stale updates.

    Each file covers a small range of cells, and a batch rewrites only the files that it changes.
    """
    weather_table = warehouse[WEATHER_CURRENT_WITH_LINEAGE]

    def process_batch(batch: DataFrame) -> None:
        current = weather_table.read()
        valid_docs = with_payload_fields(
            batch.dropna(), "parsed", payload="payload"
        ).filter("parsed")
        updates = latest_documents_for_cells(valid_docs, current).withColumnsRenamed(
            {"fetched_at": "last_updated", "payload": "weather"}
        )
        with cached(filter_newer_updates(updates, current)) as changed:
            if changed.count():
                weather_table.upsert(changed)

    source = raw.select("doc_id", "cell", "fetched_at", "payload")
    return start_stream(warehouse, "current_weather", [source], process_batch, every)


def stream_refresh_requests(
    warehouse: Warehouse,
    states: Source,
    settings: Settings = DEFAULTS,
    *,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Add to ``refresh_requests`` whenever an aircraft visits a cell whose last request is stale.

    Visits covered by a stored request change nothing. Other visits usually follow their cell's last
    request and need only its request count. A late visit shifts all later requests for its cell,
    so only then are previously seen visits replayed.
    """
    requests_table = warehouse[REFRESH_REQUESTS]
    counts_table = warehouse[REQUEST_COUNTS]
    ttl = settings.active_max_age

    def update_requests(new_rows: NewRows) -> None:
        first_visits = new_rows.news.groupBy("cell").agg(F.min("ts").alias("since"))
        recent_requests = lookup_join(
            requests_table.read(since=new_rows.start), first_visits, "cell", "inner"
        )
        with scratch(warehouse.spark) as stage:
            invalidated = stage(recent_requests.filter("requested_at > since"))
            expiry_us = unix_micros(F.max("requested_at")) + clock.micros(ttl)
            replay_spans = invalidated.groupBy("cell", "since").agg(
                timestamp_micros(expiry_us).alias("until"),
                (F.min("request_no") - 1).alias("made"),
            )
            candidate_counts = counts_table.read().union(
                replay_spans.select("cell", "made")
            )
            prior_counts = candidate_counts.groupBy("cell").agg(
                F.min("made").alias("made")
            )
            new_requests = traffic_requests(
                new_rows.replay(replay_spans, "cell"), prior_counts, ttl
            )
            requests_table.upsert(stage(new_requests), deleting=invalidated)

    def update_request_counts(new_rows: NewRows) -> None:
        recent_requests = semi_join(
            requests_table.read(since=new_rows.start - ttl), new_rows.news, "cell"
        )
        request_counts = recent_requests.groupBy("cell").agg(
            F.max("request_no").alias("made")
        )
        with cached(request_counts.subtract(counts_table.read())) as changed:
            counts_table.upsert(changed)

    def process_batch(batch: DataFrame) -> None:
        with arriving(warehouse[SEEN_VISITS], batch.dropna().distinct()) as new_rows:
            if not new_rows.hours:
                return
            nearby_requests = requests_table.read(
                hours=expand_hours(new_rows.hours, ttl)
            )
            with cached(
                visits_since_first_cache_miss(new_rows.news, nearby_requests, ttl)
            ) as pending_visits:
                if hours := collect_distinct_hours(pending_visits, "ts"):
                    update_requests(replace(new_rows, news=pending_visits, hours=hours))
            update_request_counts(new_rows)

    source = states.select(*SEEN_VISITS.columns)
    return start_stream(warehouse, "refresh_requests", [source], process_batch, every)
