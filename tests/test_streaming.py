"""Streams fed in several batches, with stops and replays, end with the result of a single batch."""

import json
import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from skyhex import tables as t
from skyhex.analytics.flights import leg_progress
from skyhex.plans import streams
from skyhex.plans.folder import NOW, table_path, working_copy
from skyhex.plans.plain_sql import plain_sql
from skyhex.sources.warehouse import Warehouse
from skyhex.streaming import hits, runtime, traffic, upkeep, weather
from tests.compare import assert_matches_sql, values
from tests.rows import as_arrow, at, payload, vector
from tests.stops import Stopped, stop_before
from tests.work import get_io_row_counts

N_BATCHES = 3

# Per plan: the tables that it streams, whether they must arrive in order of their ids, and the
# table that a batch writes last.
CASES = {
    "stream_states": ([t.TILE_SNAPSHOTS], True, "aircraft_states"),
    "stream_latest_hits": ([t.REGION_SNAPSHOTS], False, "flight_hits"),
    "stream_current_weather": ([t.WEATHER_RAW], False, "weather_current"),
    "stream_weather_mix": ([t.HITS], False, "weather_mix_windows"),
    "stream_bad_weather_entries": ([t.HITS], False, "seen_hits"),
    "stream_flight_legs": ([t.STATES], False, "seen_leg_states"),
    "stream_refresh_requests": ([t.STATES], False, "seen_cell_visits"),
    "stream_hits": ([t.STATES, t.WEATHER_HISTORY], False, "seen_states"),
}


def write_input_batch(
    source_dir: str, inbox: Path, table: t.Table, batch: int, in_order: bool
) -> None:
    """Put a table's next file into the inbox.

    Unless order matters, the last batch holds only some recent rows, so that it has to fit into
    stored results that lie before, around and after it.
    """
    rows = pq.read_table(table_path(source_dir, table))
    if in_order:
        rows = rows.sort_by(table.row_id)
        batches = [index * N_BATCHES // len(rows) for index in range(len(rows))]
    else:
        times = rows[table.time].to_pylist()
        batches = [
            2 if time and at(-62) < time < at(-12) and index % 3 else index % 2
            for index, time in enumerate(times)
        ]
    folder = Path(table_path(inbox, table))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows.filter([n == batch for n in batches]), folder / f"{batch}.parquet"
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "ahead", [t.STATES, t.WEATHER_HISTORY], ids=lambda table: table.name
)
def test_either_stream_of_the_hits_may_run_ahead(spark, awkward_dir, tmp_path, ahead):
    inbox = tmp_path / ahead.name
    warehouse = working_copy(spark, awkward_dir)
    order = sorted([t.STATES, t.WEATHER_HISTORY], key=lambda table: table is not ahead)
    for table in order:
        Path(table_path(inbox, table)).mkdir(parents=True)
    for table in order:
        for batch in range(N_BATCHES):
            write_input_batch(awkward_dir, inbox, table, batch, in_order=True)
        result = streams.stream_hits(spark, str(inbox), warehouse=warehouse)
    assert_matches_sql(result, plain_sql("stream_hits"), awkward_dir)


def test_json_snapshots_are_loaded_at_intervals_and_skips_are_reported(
    spark, warehouse, tmp_path
):
    second = int(NOW.timestamp())
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for number, epoch_s in enumerate([second - 1200, second - 1201, None]):
        numeric = vector(f"aircraft {number}", lat=40.5, lon=-100)
        snapshot = {
            "snapshot_id": number,
            "fetched_at": NOW.isoformat(),
            "epoch_s": epoch_s,
        }
        (inbox / f"{number}.json").write_text(
            json.dumps(snapshot | {"states": [numeric]})
        )
        os.utime(inbox / f"{number}.json", (number, number))

    snapshots = runtime.read_stream(
        spark, t.TILE_SNAPSHOTS, str(inbox), file_format="json", files_per_batch=2
    )
    query = traffic.stream_states(
        warehouse, snapshots, every=timedelta(milliseconds=100)
    )
    query.processAllAvailable()
    query.stop()

    assert values(warehouse[t.STATES].read(), "icao24", "lat") == [("aircraft 0", 40.5)]
    skipped = warehouse[traffic.SKIPPED_SNAPSHOTS].read()
    assert values(skipped, "snapshot_id", "reason") == [(1, "late"), (2, "timeless")]


def test_a_followed_table_gives_exactly_its_committed_rows(spark, frame, awkward_dir):
    warehouse = working_copy(spark, awkward_dir, t.STATES)
    states = warehouse[t.STATES]

    def assert_caught_up() -> None:
        traffic.stream_flight_legs(warehouse, runtime.follow(states)).awaitTermination()
        assert values(warehouse[traffic.FLIGHT_LEGS].read()) == values(
            leg_progress(states.read())
        )

    assert states.delete(col("icao24") == "b2") > 0
    assert_caught_up()

    states.append(
        frame(t.STATES, *({"icao24": name, "ts": at(7)} for name in ("a1", "deleted")))
    )
    states.delete(col("icao24") == "deleted")
    with stop_before(warehouse, t.STATES.name), pytest.raises(Stopped):
        states.append(frame(t.STATES, {"icao24": "never committed", "ts": at()}))
    assert_caught_up()


def test_two_tables_can_be_followed_at_once(spark, awkward_dir):
    warehouse = working_copy(spark, awkward_dir, t.STATES, t.WEATHER_HISTORY)
    sources = (
        runtime.follow(warehouse[table]) for table in (t.STATES, t.WEATHER_HISTORY)
    )
    hits.stream_hits(warehouse, *sources).awaitTermination()
    assert_matches_sql(
        warehouse[hits.NEAREST_HITS].read(), plain_sql("stream_hits"), awkward_dir
    )


def test_tidying_forgets_old_journal_rows_and_gathers_past_hours(warehouse, frame):
    journal = warehouse[weather.SEEN_VISITS]
    day = 24 * 60
    for cell in "ab":
        visits = ({"cell": cell, "ts": at(-days * day)} for days in (61, 2, 0))
        journal.append(frame(weather.SEEN_VISITS, *visits))
    assert upkeep.tidy_streams(warehouse, NOW).counts == {
        "forgotten": 2,
        "rewritten": 2,
    }
    assert (journal.read().count(), len(journal.read().inputFiles())) == (4, 3)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("start", "streamed"),
    [
        (traffic.stream_flight_legs, [t.STATES]),
        (weather.stream_refresh_requests, [t.STATES]),
        (hits.stream_bad_weather_entries, [t.HITS]),
        (hits.stream_hits, [t.STATES, t.WEATHER_HISTORY]),
    ],
)
def test_a_batch_of_one_row_costs_the_same_after_ten_times_the_history(
    spark, tmp_path, start, streamed
):
    def event(number: int, minutes: int) -> dict:
        ids = dict.fromkeys(
            ("state_id", "hit_id", "history_id"), 100 * minutes + number
        )
        times = dict.fromkeys(("ts", "fetched_at"), at(minutes))
        names = dict.fromkeys(("icao24", "cell"), str(number))
        return ids | times | names | {"weather": payload("Rain")}

    def cost(hours: int) -> tuple[int, int]:
        folder = tmp_path / f"{start.__name__}-{hours}"
        warehouse = Warehouse(spark, str(folder / "warehouse"))
        past = [-30, *range(-220, -220 - 60 * hours, -60)]
        batches = [event(n, minutes) for minutes in past for n in range(50)], [
            event(0, -12)
        ]
        for number, rows in enumerate(batches):
            for table in streamed:
                (folder / table.name).mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    as_arrow(table, rows), folder / table.name / f"{number}.parquet"
                )
            sources = [
                runtime.read_stream(spark, own, str(folder / own.name))
                for own in streamed
            ]
            (query := start(warehouse, *sources)).awaitTermination()
        return get_io_row_counts(spark, query.runId)

    (read, written), (read_later, written_later) = cost(hours=2), cost(hours=29)
    assert 0 < written == written_later <= 6
    assert 0 < read_later <= 1.2 * read
