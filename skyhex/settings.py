"""Time windows, limits and request budgets used by the jobs."""

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Settings:
    """Job settings. Window and age limits are inclusive: exactly 30 minutes old is still fresh."""

    # Cities
    country: str = "US"

    # Traffic
    snapshot_window: timedelta = timedelta(minutes=20)
    snapshot_retention: timedelta = timedelta(days=7)
    aircraft_per_chunk: int = 1000
    leg_gap: timedelta = timedelta(minutes=15)

    # Weather requests for the stalest cells
    queue_max_age: timedelta = timedelta(minutes=30)
    requests_per_run: int = 500
    requests_per_day: int = 900
    # Unit system requested by the collector: standard, metric or imperial.
    request_units: str = "standard"

    # Weather requests for the cells with traffic
    active_window: timedelta = timedelta(minutes=20)
    active_max_age: timedelta = timedelta(minutes=45)

    # Weather retention
    raw_weather_retention: timedelta = timedelta(days=30)
    cell_retirement_age: timedelta = timedelta(days=7)

    # Hits
    hit_window: timedelta = timedelta(hours=1)
    history_window: timedelta = timedelta(hours=2)
    match_tolerance: timedelta = timedelta(minutes=15)
    current_max_age: timedelta = timedelta(minutes=60)

    # Streaming. Rows later than ``stream_lateness`` are reconciled from stored tables, not dropped.
    stream_lateness: timedelta = timedelta(hours=1)
    # Number of salts that spread one cell's join across tasks. Cannot change once a stream starts.
    stream_salts: int = 4
    # Number of hash shards for cells and aircraft in that join. Also fixed once a stream starts.
    stream_shards: int = 8
    journal_retention: timedelta = timedelta(days=60)

    # Lookups. Aim for a few gigabytes per bucket of the largest table.
    lookup_buckets: int = 32

    # Exports
    exported_history: timedelta = timedelta(days=1)


DEFAULTS = Settings()
