"""Tests for streaming state store usage, late data reconciliation and journal retention."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyhex import tables as t
from skyhex.curation.hits import nearest_weather
from skyhex.jobs import maintenance
from skyhex.plans.folder import table_path, working_copy
from skyhex.plans.plain_sql import plain_sql
from skyhex.settings import DEFAULTS
from skyhex.sources.warehouse import StoredTable, Warehouse
from skyhex.streaming import hits, runtime, traffic, upkeep, weather
from skyhex.streaming.interval_join import find_candidate_hits
from skyhex.streaming.journal import define_late_rows_table
from tests.compare import assert_matches_sql, values
from tests.rows import as_arrow, at, assign_row_ids, payload, vector
from tests.stops import stop_before
from tests.work import get_io_row_counts

MINUTES_PER_DAY = 24 * 60


class RestartingStreamRunner:
    """Runs each input batch in a new streaming query run to simulate a restart."""

    def __init__(
        self, spark, folder: Path, start, *source_tables: t.Table, **options
    ) -> None:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", 2)
        self.warehouse = Warehouse(session, str(folder / "warehouse"))
        self._folder = folder
        self._start = start
        self._streamed = source_tables
        self._options = options
        self._numbers = count()

    def __call__(self, *batches: list[dict]):
        sources = []
        for table, rows in zip(self._streamed, batches):
            (input_dir := self._folder / table.name).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                as_arrow(table, rows), input_dir / f"{next(self._numbers)}.parquet"
            )
            sources.append(
                runtime.read_stream(self.warehouse.spark, table, str(input_dir))
            )
        (
            query := self._start(self.warehouse, *sources, **self._options)
        ).awaitTermination()
        return query


@pytest.fixture
def tables_read(monkeypatch) -> Counter:
    read_counts = Counter()
    original_read = StoredTable.read

    def counting_read(stored_table: StoredTable, **kwargs):
        if (df := original_read(stored_table, **kwargs)).inputFiles():
            read_counts[stored_table.table.name] += 1
        return df

    monkeypatch.setattr(StoredTable, "read", counting_read)
    return read_counts


def count_state_rows(query) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def state(state_id: int, icao24: str, minutes: float, cell: str | None = "c") -> dict:
    return {"state_id": state_id, "icao24": icao24, "ts": at(minutes), "cell": cell}


def observation(history_id: int, minutes: float) -> dict:
    return {
        "history_id": history_id,
        "cell": "c",
        "fetched_at": at(minutes),
        "weather": payload(),
    }


def make_snapshot(snapshot_id: int, minutes: float, *vectors: list) -> dict:
    return {
        "snapshot_id": snapshot_id,
        "epoch_s": int(at(minutes).timestamp()),
        "states": vectors,
    }


def test_on_time_rows_join_in_state_store_and_late_rows_are_reconciled(
    spark, tmp_path, tables_read
):
    run_batch = RestartingStreamRunner(
        spark, tmp_path, hits.stream_hits, t.STATES, t.WEATHER_HISTORY
    )

    def get_matches() -> dict:
        return dict(
            values(
                run_batch.warehouse[hits.NEAREST_HITS].read(), "icao24", "history_id"
            )
        )

    run_batch(
        [state(5, "a", 0), state(6, "b", 1), state(7, "far", 30)], [observation(1, -10)]
    )
    assert get_matches() == {"a": 1, "b": 1}
    # A duplicate state with a lower ID and a null cell permanently retracts the hit.
    run_batch([state(2, "b", 1, cell=None), state(8, "new", -25)], [])
    state_rows_before_eviction = count_state_rows(
        run_batch([], [observation(2, 2), observation(3, 45)])
    )
    assert get_matches() == {"a": 2, "far": 3, "new": 1}
    run_batch([state(9, "later", MINUTES_PER_DAY)], [])
    assert not {"seen_states", "seen_observations"} & tables_read.keys()

    assert (
        count_state_rows(run_batch([state(10, "late", 40)], [observation(4, 1)]))
        < state_rows_before_eviction / 3
    )
    assert get_matches() == {"a": 4, "far": 3, "new": 1, "late": 3}


@pytest.mark.side_by_side
@pytest.mark.parametrize(("lateness", "jitter"), [(0, 10), (20, 40)])
def test_hits_match_batch_result_regardless_of_late_arrivals(
    spark, awkward_dir, tmp_path, lateness, jitter
):
    settings = replace(
        DEFAULTS, stream_lateness=timedelta(minutes=lateness), stream_salts=2
    )
    source_tables = (t.STATES, t.WEATHER_HISTORY)
    rng = Random(jitter)
    batches = defaultdict(list)
    for table in source_tables:
        for row in pq.read_table(table_path(awkward_dir, table)).to_pylist():
            arrival_time = row[table.time] + timedelta(
                minutes=rng.expovariate(1 / jitter)
            )
            batches[
                sum(arrival_time > at(cutoff) for cutoff in (-60, -25, 0)), table
            ].append(row)
    run_batch = RestartingStreamRunner(
        spark,
        tmp_path / str(jitter),
        hits.stream_hits,
        *source_tables,
        settings=settings,
    )
    for batch_id in range(4):
        run_batch(*(batches[batch_id, table] for table in source_tables))
    actual_df = run_batch.warehouse[hits.NEAREST_HITS].read()
    assert_matches_sql(actual_df, plain_sql("stream_hits"), awkward_dir)


def test_hot_cell_join_candidates_are_bounded_and_include_nearest_observation(frame):
    states_df = frame(t.STATES, *(state(n, f"a{n}", n / 50 - 10) for n in range(2000)))
    history_df = frame(
        t.WEATHER_HISTORY, *(observation(n, n // 3 / 10) for n in range(600))
    )
    join_options = {
        "tolerance": DEFAULTS.match_tolerance,
        "lateness": DEFAULTS.stream_lateness,
    }
    candidates_df = find_candidate_hits(
        states_df, history_df.coalesce(1), **join_options, n_salts=3
    )
    pairs = values(candidates_df, "state_id", "history_id")
    assert set(
        values(nearest_weather(states_df, history_df), "state_id", "history_id")
    ) <= set(pairs)
    assert len(pairs) < 3 * 2000


def test_on_time_states_are_deduplicated_with_bounded_state_store(
    spark, tmp_path, tables_read
):
    run_batch = RestartingStreamRunner(
        spark, tmp_path, traffic.stream_states, t.TILE_SNAPSHOTS
    )
    state_row_counts = []
    run_batch(
        [
            make_snapshot(2, 0, vector("a", "2")),
            make_snapshot(1, 0, vector("a", "1"), vector("a", "9")),
        ]
    )
    run_batch([make_snapshot(3, 0, vector("a", "3"), vector("b", "3"))])
    for day in range(1, 4):
        vectors = (vector(f"crowd{n}") for n in range(50))
        state_row_counts.append(
            count_state_rows(
                run_batch([make_snapshot(3 + day, day * MINUTES_PER_DAY, *vectors)])
            )
        )
    assert (
        state_row_counts[1] == state_row_counts[2] == 100
        and t.STATES.name not in tables_read
    )

    run_batch([make_snapshot(7, 0, vector("a", "7"), vector("late", "7"))])
    stored_df = run_batch.warehouse[t.STATES].read()
    assert values(stored_df.filter("lat < 40"), "icao24", "lat") == [
        ("a", 1),
        ("b", 3),
        ("late", 7),
    ]
    assert stored_df.count() == 153


def test_states_written_by_another_job_or_failed_batch_are_not_duplicated(
    spark, frame, tmp_path
):
    run_batch = RestartingStreamRunner(
        spark, tmp_path, traffic.stream_states, t.TILE_SNAPSHOTS
    )
    run_batch.warehouse[t.STATES].append(
        frame(t.STATES, {"icao24": "a", "ts": at(5), "lat": 0.0})
    )
    with stop_before(run_batch.warehouse, "notes"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        run_batch([make_snapshot(1, 10, vector("b", "1"))])
    run_batch(
        [
            make_snapshot(2, 5, vector("a", "2")),
            make_snapshot(3, 10, vector("b", "3"), vector("c", "3")),
        ]
    )
    stored_df = run_batch.warehouse[t.STATES].read()
    assert values(stored_df, "icao24", "lat") == [("a", 0), ("b", 1), ("c", 3)]


def test_single_cell_weather_update_rewrites_one_key_range(spark, frame, tmp_path):
    run_batch = RestartingStreamRunner(
        spark, tmp_path, weather.stream_current_weather, t.WEATHER_RAW
    )
    weather_table = run_batch.warehouse[t.WEATHER_CURRENT]
    weather_table.append(
        frame(t.WEATHER_CURRENT, *({"cell": f"c{n}"} for n in range(40_000))).coalesce(
            1
        )
    )

    def measure_rows_written(cell: str, minutes: int) -> int:
        query = run_batch(
            [{"doc_id": 1, "cell": cell, "fetched_at": at(minutes), "payload": "{}"}]
        )
        return get_io_row_counts(spark, query.runId)[1]

    measure_rows_written("c1", 0)
    assert (
        0
        < measure_rows_written("c7", 0)
        <= weather.WEATHER_CURRENT_WITH_LINEAGE.rows_per_file
    )
    assert measure_rows_written("c7", -1) == 0
    assert (weather_table.read().count(), weather_table.read().dropna().count()) == (
        40_000,
        2,
    )


JOURNAL_STREAMS = {
    "legs": (
        traffic.stream_flight_legs,
        [t.STATES],
        traffic.FLIGHT_LEGS,
        traffic.SEEN_LEG_STATES,
    ),
    "hits": (
        hits.stream_hits,
        [t.STATES, t.WEATHER_HISTORY],
        hits.NEAREST_HITS,
        hits.SEEN_STATES,
    ),
    "alerts": (
        hits.stream_bad_weather_entries,
        [t.HITS],
        hits.PRECIPITATION_ALERTS,
        hits.SEEN_HITS,
    ),
    "requests": (
        weather.stream_refresh_requests,
        [t.STATES],
        weather.REFRESH_REQUESTS,
        weather.SEEN_VISITS,
    ),
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", JOURNAL_STREAMS)
def test_replay_after_journal_expiry_is_idempotent(spark, awkward_dir, name):
    start, source_tables, output_table, journal = JOURNAL_STREAMS[name]
    warehouse = working_copy(spark, awkward_dir, *source_tables)

    def run_and_collect() -> list[tuple]:
        start(
            warehouse, *(runtime.follow(warehouse[table]) for table in source_tables)
        ).awaitTermination()
        return values(warehouse[output_table].read())

    expected = run_and_collect()
    assert upkeep.tidy_streams(warehouse, at(-50) + DEFAULTS.journal_retention).counts[
        "forgotten"
    ]
    (
        maintenance.compact_hits
        if t.HITS in source_tables
        else maintenance.compact_states
    )(warehouse)
    assert run_and_collect() == expected != []
    assert warehouse[define_late_rows_table(journal)].read().count() > 0


def test_leg_started_before_retention_cutoff_still_accepts_late_states(
    warehouse, frame
):
    def ingest_and_get_legs(*minutes: int) -> list[tuple]:
        rows = assign_row_ids(
            t.STATES, ({"icao24": "a", "ts": at(minute)} for minute in minutes)
        )
        warehouse[t.STATES].append(frame(t.STATES, *rows).drop("state_id"))
        states_stream = runtime.follow(warehouse[t.STATES])
        traffic.stream_flight_legs(warehouse, states_stream).awaitTermination()
        return values(warehouse[traffic.FLIGHT_LEGS].read(), "leg_start", "n_states")

    ingest_and_get_legs(-900, *range(-200, 1, 10))
    cleanup_result = upkeep.tidy_streams(
        warehouse, at(-100) + DEFAULTS.journal_retention
    )
    assert cleanup_result.counts["forgotten"] == 1
    assert ingest_and_get_legs(-5, -195) == [(at(-900), 1), (at(-200), 22)]
    assert values(
        warehouse[define_late_rows_table(traffic.SEEN_LEG_STATES)].read(), "ts"
    ) == [(at(-195),)]


def test_state_joins_only_nearest_observation_regardless_of_partitioning(frame):
    states_df = frame(t.STATES, *(state(n, f"a{n}", n / 5 - 40) for n in range(500)))
    history_df = frame(
        t.WEATHER_HISTORY, *(observation(n, n // 3 / 2.5 - 20) for n in range(300))
    )
    join_options = {
        "tolerance": DEFAULTS.match_tolerance,
        "lateness": DEFAULTS.stream_lateness,
    }
    candidates_df = find_candidate_hits(
        states_df, history_df.repartition(10), **join_options, n_salts=3
    )
    columns = "state_id", "ts", "history_id", "weather_ts"
    assert values(candidates_df, *columns) == values(
        nearest_weather(states_df, history_df), *columns
    )


def test_join_handles_far_past_and_far_future_timestamps(spark, tmp_path):
    run_batch = RestartingStreamRunner(
        spark, tmp_path, hits.stream_hits, t.STATES, t.WEATHER_HISTORY
    )
    past = -100 * 365 * MINUTES_PER_DAY
    future = 1000 * 365 * MINUTES_PER_DAY
    run_batch(
        [state(1, "past", past), state(2, "future", future)], [observation(1, past)]
    )
    run_batch([], [observation(2, future)])
    run_batch([state(3, "last", future + 1)], [])
    actual = values(
        run_batch.warehouse[hits.NEAREST_HITS].read(), "icao24", "history_id"
    )
    assert dict(actual) == {"past": 1, "future": 2, "last": 2}
