"""Tests for shuffle volume and skew handling in the nearest-weather join."""

from unittest import mock

import pytest

from skyhex import tables as t
from skyhex.curation.hits import nearest_weather, weather_as_of
from skyhex.curation.states import deduplicate_states
from skyhex.curation.weather import observations
from skyhex.operators import asof
from skyhex.plans import hits
from skyhex.plans.folder import read_tables
from skyhex.session import smaller_tasks, apply_session_defaults
from tests.compare import assert_same_rows, values
from tests.rows import at, assign_row_ids, write_data_dir
from tests.stops import Stopped
from tests.work import measure_max_task_shuffle_rows, measure_shuffle_write

N_STATES = 2000


@pytest.fixture
def shuffling(spark):
    """Return a session with automatic broadcast joins and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return apply_session_defaults(session)


@pytest.fixture
def traffic():
    """Return states with distinct timestamps and one observation that matches them all."""
    state_rows = (
        {"icao24": f"a{n}", "cell": "c", "ts": at(-30, micros=n)}
        for n in range(N_STATES)
    )
    weather_rows = [{"cell": "c", "fetched_at": at(-30)}]
    return {
        t.STATES: assign_row_ids(t.STATES, state_rows),
        t.WEATHER_HISTORY: assign_row_ids(t.WEATHER_HISTORY, weather_rows),
    }


def test_backfill_shuffles_each_state_three_times(shuffling, traffic, tmp_path):
    def run_backfill() -> None:
        assert (
            hits.backfill_hits(shuffling, write_data_dir(tmp_path, traffic)).count()
            == N_STATES
        )

    # One shuffle each for deduplication, the as-of join and repartitioning for the write.
    assert measure_shuffle_write(shuffling, run_backfill).n_rows < 3.1 * N_STATES


def test_hourly_join_shuffles_each_state_four_times(shuffling, traffic, tmp_path):
    outside_tolerance = [
        {"cell": "c", "fetched_at": at(-100, micros=n)} for n in range(N_STATES)
    ]
    history = assign_row_ids(
        t.WEATHER_HISTORY, [{"cell": "c", "fetched_at": at(-30)}, *outside_tolerance]
    )
    data_dir = write_data_dir(tmp_path, traffic | {t.WEATHER_HISTORY: history})

    def run_join() -> None:
        assert (
            hits.join_hourly_hits(shuffling, data_dir).filter("appended").count()
            == N_STATES
        )

    # One shuffle each for deduplication and the as-of join, plus a payload join for each
    # output (the partitioned files and the table).
    assert measure_shuffle_write(shuffling, run_join).n_rows < 4.1 * N_STATES


def test_hourly_join_detects_existing_hits_by_full_composite_key(shuffling, tmp_path):
    def make_rows(*keys: tuple) -> list[dict]:
        return [
            {"icao24": icao24, "cell": cell, "ts": at(-60)} for icao24, cell in keys
        ]

    state_rows = make_rows(
        ("a", "c"), ("b", "c"), ("b", "d"), ("e", None), ("e", "c"), (None, "c")
    )
    state_rows += make_rows(("f", "c"), ("g", "d")) + [{"icao24": "a", "cell": "c"}]
    existing_hits = make_rows(
        ("a", "c"), ("a", "c"), ("a", None), ("b", "d"), ("b", None), (None, "c")
    )
    weather_rows = [
        {"cell": "c", "fetched_at": at(-75)},
        {"cell": "d", "fetched_at": at(-75, micros=-1)},
        {"cell": None, "fetched_at": at(-60)},
    ]
    rows_by_table = {
        t.STATES: assign_row_ids(t.STATES, state_rows) * 2,
        t.WEATHER_HISTORY: assign_row_ids(t.WEATHER_HISTORY, weather_rows),
        t.HITS: assign_row_ids(t.HITS, existing_hits),
    }
    actual_df = hits.join_hourly_hits(
        shuffling, write_data_dir(tmp_path, rows_by_table)
    )
    expected = [("a", 1, False), ("b", 1, True), ("f", 1, True)]
    assert values(actual_df, "icao24", "history_id", "appended") == expected


def test_salted_direct_join_matches_as_of_join(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, t.STATES, t.WEATHER_HISTORY)
    states_df, history_df = (df.union(df) for df in tables)
    missing_ts_df = states_df.drop("ts").filter("state_id % 7 = 0")
    states_df = states_df.unionByName(missing_ts_df, allowMissingColumns=True)
    joined_df = weather_as_of(observations(history_df, "label")).join_nearest(
        deduplicate_states(states_df)
    )
    expected_df = joined_df.withColumnRenamed("fetched_at", "weather_ts")
    # With these limits, some skewed slices are salted and others are left unsplit.
    with mock.patch.multiple(asof, ROWS_PER_PART=3, _MOST_CROWDS=4):
        actual_df = nearest_weather(states_df, history_df, "label", direct=True)
    assert actual_df.dtypes == expected_df.dtypes and not actual_df.isEmpty()
    assert_same_rows(values(actual_df), values(expected_df))


def test_empty_states_or_weather_returns_no_matches(frame, traffic):
    states_df, history_df = (frame(table, *rows) for table, rows in traffic.items())
    assert nearest_weather(frame(t.STATES), history_df, direct=True).isEmpty()
    assert nearest_weather(states_df, frame(t.WEATHER_HISTORY), direct=True).isEmpty()


def test_skewed_cell_and_timestamp_key_is_split_across_tasks(shuffling):
    shuffling.conf.set("spark.sql.shuffle.partitions", "50")
    n_states = 400_000
    key_exprs = ["'c' AS cell", "timestamp_seconds(id div 1000000) AS ts"]
    states_df = shuffling.range(n_states).selectExpr(
        "id AS state_id", "string(id) AS icao24", *key_exprs
    )
    history_df = shuffling.range(3).selectExpr("id AS history_id", *key_exprs)
    matched_df = nearest_weather(
        states_df, history_df.withColumnRenamed("ts", "fetched_at"), direct=True
    )

    def run_join() -> None:
        assert values(matched_df.groupBy("history_id").count()) == [(2, n_states)]

    assert measure_max_task_shuffle_rows(shuffling, run_join) < n_states / 4


@pytest.mark.parametrize(
    ("given", "raised"), [("8", "16"), ("150", "200"), ("300", "600")]
)
def test_smaller_tasks_restores_config_after_exception(shuffling, given, raised):
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    shuffling.conf.set(conf_keys[0], given)
    with pytest.raises(Stopped), smaller_tasks(shuffling):
        assert [shuffling.conf.get(key) for key in conf_keys] == [
            raised,
            str(2**26 // 3),
        ]
        raise Stopped
    assert [shuffling.conf.get(key, None) for key in conf_keys] == [given, None]
