"""Tests for batch job outputs, metrics, idempotency and failure recovery."""

import json
import shutil
from dataclasses import replace
from functools import partial

import pytest

from skyhex import tables as t
from skyhex.cli import JOBS, Run
from skyhex.curation.states import deduplicate_states, flatten_vectors
from skyhex.functions.values import finite
from skyhex.jobs import cities, hits, maintenance, refresh, summaries, traffic, weather
from skyhex.operators.spatial import assign_tiles
from skyhex.plans.folder import NOW, read_table, working_copy
from skyhex.settings import DEFAULTS
from skyhex.sources.snapshot_documents import read_documents
from tests.compare import assert_same_rows, select, values
from tests.rows import at, assign_row_ids, vector
from tests.stops import Stopped, stop_before


@pytest.fixture
def given(spark, awkward_dir):
    return partial(read_table, spark, awkward_dir)


@pytest.fixture
def new_copy(spark, awkward_dir):
    return partial(working_copy, spark, awkward_dir, *t.ALL_TABLES)


def read_table_rows(warehouse, table) -> list[tuple]:
    return values(warehouse[table].read().drop(table.row_id or ""))


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("job", "table", "count"),
    [
        ("load_us_cities", t.CITIES, "inserted"),
        ("index_cities", t.CITIES, "changed"),
        ("populate_weather_cells", t.WEATHER_CURRENT, "added"),
        ("backfill_weather_history", t.WEATHER_HISTORY, "appended"),
        ("load_recent_states", t.STATES, "appended"),
        ("join_hourly_hits", t.HITS, "appended"),
        ("rematch_late_weather", t.HITS, "repaired"),
        ("expire_raw_weather", t.WEATHER_RAW, "deleted"),
        ("expire_tile_snapshots", t.TILE_SNAPSHOTS, "deleted"),
        ("compact_states", t.STATES, "set_aside"),
    ],
)
def test_job_is_idempotent(new_copy, awkward_dir, job, table, count):
    run = Run(new_copy(), awkward_dir, NOW, DEFAULTS)
    assert JOBS[job](run).counts[count] > 0
    first_run_rows = values(run.warehouse[table].read())
    assert JOBS[job](run).counts[count] == 0
    assert_same_rows(values(run.warehouse[table].read()), first_run_rows)


def test_load_city_list_reports_rejects_and_supports_append(warehouse, frame):
    def make_files_df(*bodies: object):
        rows = (
            {"file_id": n, "body": json.dumps(body)} for n, body in enumerate(bodies)
        )
        return frame(t.CITY_FILES, *rows)

    initial_df = make_files_df([{"id": 1}, 5, {"id": 2, "_id": 1}, {}, {}], {"id": 3})
    for _ in range(2):
        counts = cities.load_city_list(warehouse, initial_df).counts
        assert counts == {"loaded": 3, "rejected_files": 1, "repeated_ids": 1}
    assert values(
        warehouse[cities.REJECTED_CITY_INPUT].read(), "file_id", "pos", "rejection"
    ) == [
        (0, 2, "repeated_doc_id"),
        (1, None, "not_a_json_array"),
    ]

    cities.load_city_list(warehouse, make_files_df([{"id": 1}, {"id": 4}]), append=True)
    assert values(warehouse[t.CITY_DOCS].read(), "doc_id") == [
        (1,),
        (4,),
        (None,),
        (None,),
    ]


def test_fetch_reports_failures_and_charges_budget_only_on_success(warehouse, frame):
    warehouse[t.WEATHER_CURRENT].append(
        frame(t.WEATHER_CURRENT, *({"cell": c} for c in "abcdefg"))
    )
    responses = zip("abcdf", [200, 429, None, 200, 200], ["{}", "{}", None, "{", "{}"])
    rows = (
        {"cell": cell, "status": status, "body": body}
        for cell, status, body in responses
    )
    responses_df = frame(
        t.WEATHER_RESPONSES, *assign_row_ids(t.WEATHER_RESPONSES, rows)
    )
    settings = replace(
        DEFAULTS, requests_per_run=5, requests_per_day=6, request_units="metric"
    )
    fetch = partial(
        weather.fetch_stale_weather, warehouse, responses_df, charge_earlier_runs=True
    )

    for _ in range(2):
        assert fetch(NOW, settings).counts == {
            "fetched": 1,
            "failed": 4,
            "budget_left": 5,
        }
    assert values(warehouse[t.WEATHER_RAW].read(), "cell", "units") == [("a", "metric")]
    assert values(warehouse[weather.FAILED_REQUESTS].read(), "cell", "failure") == [
        *(("b", "http_429"), ("c", "timeout"), ("d", "bad_payload"), ("e", "no_answer"))
    ]
    exhausted_outcome = fetch(at(1), replace(settings, requests_per_day=1))
    assert exhausted_outcome.counts == {"fetched": 0, "failed": 0, "budget_left": 0}


def test_sync_overwrites_newer_rows_unless_only_if_newer_is_set(warehouse, frame):
    existing_rows = (
        {"cell": cell, "last_updated": at(), "weather": "newer"} for cell in "ab"
    )
    warehouse[t.WEATHER_CURRENT].append(frame(t.WEATHER_CURRENT, *existing_rows))
    fetched = [("a", -5, "{}"), ("b", 1, "{}"), ("b", 2, "{"), ("unknown", 1, "{}")]
    rows = (
        {"cell": c, "fetched_at": at(minutes), "payload": text}
        for c, minutes, text in fetched
    )
    warehouse[t.WEATHER_RAW].append(
        frame(t.WEATHER_RAW, *assign_row_ids(t.WEATHER_RAW, rows))
    )

    assert (
        weather.sync_current_weather(warehouse, NOW, only_if_newer=True).counts[
            "synced"
        ]
        == 0
    )
    assert weather.sync_current_weather(warehouse, NOW).counts == {
        "synced": 1,
        "malformed": 1,
    }
    assert read_table_rows(warehouse, t.WEATHER_CURRENT) == [
        ("a", at(-5), "{}"),
        ("b", at(), "newer"),
    ]
    assert read_table_rows(warehouse, weather.MALFORMED_PAYLOADS) == [(3, "b")]


def test_active_refresh_writes_each_table_exactly_once_despite_failures(
    new_copy, given
):
    warehouse = new_copy()
    run_refresh = partial(
        weather.refresh_active_weather, warehouse, given(t.WEATHER_RESPONSES), NOW
    )
    for table in (t.WEATHER_HISTORY, t.WEATHER_CURRENT):
        with stop_before(warehouse, table.name), pytest.raises(Stopped):
            run_refresh()
    refreshed = values(run_refresh().rows, "cell", "fetched_at", "payload")

    assert refreshed and set(refreshed) <= set(
        read_table_rows(warehouse, t.WEATHER_CURRENT)
    )
    for table in (t.WEATHER_RAW, t.WEATHER_HISTORY):
        assert warehouse[table].read().count() == given(table).count() + len(refreshed)
    hourly_df = warehouse.hourly_folders(t.WEATHER_RAW).read()
    assert values(hourly_df, "cell", "fetched_at", "payload") == refreshed
    assert run_refresh().counts["fetched"] == 0


def test_history_backfill_copies_payloads_and_quarantines_invalid_rows(new_copy, given):
    warehouse = new_copy()
    classified_df = given(t.WEATHER_RAW).join(
        weather.backfill_weather_history(warehouse).rows.select("doc_id", "verdict"),
        "doc_id",
    )
    added_df = warehouse[t.WEATHER_HISTORY].read().exceptAll(given(t.WEATHER_HISTORY))
    accepted_df = classified_df.filter("verdict = 'appended'")
    assert values(added_df.drop("history_id")) == values(
        accepted_df, "cell", "fetched_at", "payload"
    )
    rejected_df = classified_df.filter(
        "verdict NOT IN ('appended', 'present', 'superseded')"
    )
    assert_same_rows(
        read_table_rows(warehouse, weather.REJECTED_OBSERVATIONS), values(rejected_df)
    )


def test_states_round_trip_through_tile_snapshots(warehouse, given):
    states_df = given(t.STATES)
    tiles_df = given(t.TILES)
    outcome = traffic.collect_tile_snapshots(warehouse, states_df, tiles_df, NOW)
    assert outcome.counts["written"] == outcome.rows.count() > 0

    columns = ["icao24", *(name for name in t.STATE_VALUE_COLUMNS if name != "cell")]
    finite_columns = {
        name: finite(name) for name in columns if t.STATES.columns[name] == "double"
    }
    expected_df = assign_tiles(deduplicate_states(states_df), tiles_df).withColumns(
        finite_columns
    )
    assert_same_rows(
        values(flatten_vectors(outcome.rows), *columns), values(expected_df, *columns)
    )
    assert (
        traffic.collect_tile_snapshots(warehouse, states_df, tiles_df, NOW).counts[
            "written"
        ]
        == 0
    )


def test_snapshot_load_assigns_new_ids_and_quarantines_malformed_documents(
    spark, warehouse, frame, tmp_path
):
    warehouse[t.TILE_SNAPSHOTS].append(frame(t.TILE_SNAPSHOTS, {"snapshot_id": 40}))
    mixed_type_vector = [
        "007",
        "AB1 ",
        "XX",
        1,
        2,
        -100,
        40.5,
        None,
        True,
        2.5e2,
        90,
        0,
        [7, 8],
        1e3,
    ]
    metadata = {
        "bbox_id": "west",
        "fetched_at": "2025-03-12T00:10:00.000001",
        "time": 1741738200,
    }
    valid_doc = json.dumps(metadata | {"states": [mixed_type_vector, None]})
    # These documents are intentionally malformed.
    malformed_docs = [
        valid_doc[:-1],
        valid_doc + ',"more":1',
        "[]",
        '{"time": "soon"}',
        '{"states": [5]}',
    ]
    (tmp_path / "polls").mkdir()
    (tmp_path / "polls" / "a.json").write_text(
        "\n".join([valid_doc, *malformed_docs, "", valid_doc, "{}"])
    )

    outcome = traffic.load_snapshot_documents(
        warehouse, read_documents(spark, f"{tmp_path}/polls")
    )
    assert outcome.counts == {"loaded": 3, "skipped": 5}
    assert values(outcome.rows, "snapshot_id", "tile_id", "fetched_at") == [
        *((41, "west", at(micros=1)), (42, "west", at(micros=1)), (43, None, None))
    ]
    states_df = flatten_vectors(outcome.rows).filter("snapshot_id = 41")
    assert values(
        states_df, "icao24", "ts", "lat", "on_ground", "velocity", "geo_altitude"
    ) == [
        *(
            ("007", at(), 40.5, True, 250.0, 1000.0),
            (None, at(), None, None, None, None),
        )
    ]
    quarantined_rows = values(warehouse[traffic.MALFORMED_DOCUMENTS].read(), "text")
    assert quarantined_rows == sorted((text,) for text in malformed_docs)


def test_overlapping_loads_merge_into_hourly_partition_after_failure(warehouse, frame):
    def make_snapshots_df(*aircraft: str):
        snapshot = {
            "epoch_s": int(NOW.timestamp()),
            "states": list(map(vector, aircraft)),
        }
        return frame(t.TILE_SNAPSHOTS, snapshot)

    traffic.load_recent_states(warehouse, make_snapshots_df("a", "b"), NOW)
    with stop_before(warehouse, t.STATES.name), pytest.raises(Stopped):
        traffic.load_recent_states(warehouse, make_snapshots_df("b", "c"), NOW)
    traffic.load_recent_states(warehouse, make_snapshots_df("b", "c"), NOW)
    for df in (warehouse[t.STATES].read(), warehouse.hourly_folders(t.STATES).read()):
        assert values(df, "icao24") == [("a",), ("b",), ("c",)]


def test_state_backfill_counts_reconcile_with_source_vectors(
    warehouse, given, awkward_dir
):
    outcome = traffic.backfill_states(warehouse, given(t.TILE_SNAPSHOTS))
    (expected,) = select(
        """SELECT count(DISTINCT (icao24, ts)) FILTER (ts NOTNULL AND icao24 NOTNULL) AS written,
                  count(*) FILTER (ts ISNULL) AS vectors_without_time,
                  count(*) FILTER (ts NOTNULL AND icao24 ISNULL) AS vectors_without_aircraft
           FROM vectors""",
        awkward_dir,
    )
    assert outcome.counts == expected


def test_latest_hits_upsert_replaces_all_matching_rows_and_preserves_id(
    warehouse, frame
):
    cell, key = "hx6:0:0", {"icao24": "a", "ts": at()}
    fresh_weather = {"cell": cell, "last_updated": at(-60), "weather": "new"}
    warehouse[t.WEATHER_CURRENT].append(frame(t.WEATHER_CURRENT, fresh_weather))
    existing_hits = [
        key | {"cell": cell, "callsign": callsign} for callsign in ("X", "Y ", None)
    ] + [key]
    warehouse[t.HITS].append(frame(t.HITS, *assign_row_ids(t.HITS, existing_hits)))
    state = {"icao24": "a", "callsign": "  ", "latitude": 0.0, "longitude": 0.0}
    snapshots_df = frame(
        t.REGION_SNAPSHOTS, {"snapshot_id": 1, "ts": at(), "states": [state]}
    )

    for _ in range(2):
        assert hits.populate_latest_hits(warehouse, snapshots_df, NOW).counts == {
            "upserted": 1
        }
        actual = values(
            warehouse[t.HITS].read(), "hit_id", "cell", "callsign", "weather"
        )
        assert actual == [(1, cell, "Y ", "new"), (4, None, None, None)]


def test_hit_compaction_is_persisted_and_idempotent(new_copy):
    warehouse = new_copy()
    compacted = values(maintenance.compact_hits(warehouse).rows, *t.HITS.columns)
    assert_same_rows(values(warehouse[t.HITS].read()), compacted)
    assert_same_rows(
        values(maintenance.compact_hits(warehouse).rows, *t.HITS.columns), compacted
    )


@pytest.mark.parametrize(
    ("compact", "table"),
    [(maintenance.compact_states, t.STATES), (maintenance.compact_hits, t.HITS)],
)
def test_compaction_writes_only_retained_rows_to_hourly_partitions(
    spark, new_copy, compact, table
):
    retained_rows = values(compact(warehouse := new_copy()).rows, *table.columns)
    files = warehouse[table].read().inputFiles()
    assert all("/dt=" in path and "/hour=" in path for path in files)
    assert_same_rows(values(spark.read.parquet(*files), *table.columns), retained_rows)


def test_interrupted_cascade_delete_completes_on_restart(new_copy):
    baseline, restarted = new_copy(), new_copy()
    counts = maintenance.cascade_delete_cells(baseline, NOW).counts
    assert min(counts.values()) > 0
    with stop_before(restarted, t.WEATHER_HISTORY.name), pytest.raises(Stopped):
        maintenance.cascade_delete_cells(restarted, NOW)
    assert maintenance.cascade_delete_cells(restarted, NOW).counts == counts | {
        "cells": 0
    }
    for table in (t.WEATHER_CURRENT, t.WEATHER_HISTORY):
        assert read_table_rows(restarted, table) == read_table_rows(baseline, table)


def test_constraint_check_reports_violating_keys(warehouse, frame):
    duplicates = [{"cell": "a", "fetched_at": at(micros=1)}] * 2
    warehouse[t.WEATHER_RAW].append(frame(t.WEATHER_RAW, *duplicates, {}))
    maintenance.check_constraints(warehouse, [t.WEATHER_RAW])
    key = '{"cell":"a","fetched_at":"2025-03-12T00:10:00.000001Z"}'
    assert read_table_rows(warehouse, maintenance.VIOLATIONS) == [
        ("weather_raw", "null_key", '{"cell":null,"fetched_at":null}', 1),
        ("weather_raw", "orphan", key, 2),
        ("weather_raw", "repeated_key", key, 1),
    ]


def test_cell_sketches_update_incrementally(warehouse, frame):
    def append_states(*cells_and_minutes: tuple[str, int]) -> None:
        rows = (
            {"cell": cell, "ts": at(minutes)} for cell, minutes in cells_and_minutes
        )
        warehouse[t.STATES].append(frame(t.STATES, *rows))

    append_states(("a", -90), ("a", -30), ("b", -30))
    summaries.summarise_active_cells(warehouse)
    append_states(("", -20), ("a", 0))
    assert values(summaries.summarise_active_cells(warehouse, since=at(-20)).rows) == [
        ("all", at(-1450), 3),
        ("day", at(-1450), 3),
        ("day", at(-10), 1),
        ("hour", at(-130), 1),
        ("hour", at(-70), 3),
        ("hour", at(-10), 1),
    ]


def test_full_refresh_recovers_from_failure_at_every_step(new_copy, given):
    baseline = new_copy()
    restarted = new_copy()
    landed = refresh.Landed.read_with(given)
    assert refresh.full_refresh(baseline, landed, NOW).counts == {"steps_run": 8}

    fault_points = [
        ("load_city_list", "load_city_list.json"),
        ("load_us_cities", "load_us_cities.json"),
        ("populate_weather_cells", "tables/weather_current"),
        ("fetch_stale_weather", "fetch_stale_weather.json"),
        ("sync_current_weather", "sync_current_weather.json"),
        ("expire_raw_weather", "expire_raw_weather.json"),
        ("load_recent_states", "load_recent_states.json"),
        ("populate_latest_hits", "populate_latest_hits.json"),
    ]
    for step, path_part in fault_points:
        with stop_before(restarted, path_part), pytest.raises(
            refresh.StepFailed, match=step
        ):
            refresh.full_refresh(restarted, landed, NOW)
    assert refresh.full_refresh(restarted, landed, NOW).counts == {"steps_run": 1}
    for table in refresh.REFRESHED_TABLES:
        assert_same_rows(
            read_table_rows(restarted, table), read_table_rows(baseline, table)
        )


def test_live_refresh_recovers_from_failure_at_every_step(spark, new_copy, given):
    def run_refresh(warehouse):
        responses_df = given(t.WEATHER_RESPONSES)
        export_dir = warehouse.path("export")
        return refresh.live_traffic_refresh(warehouse, responses_df, export_dir, NOW)

    baseline, restarted = new_copy(), new_copy()
    weather_mix = values(run_refresh(baseline).rows)
    fault_points = [
        ("load_recent_states", "load_recent_states.json"),
        ("refresh_active_weather", "tables/weather_current"),
        ("join_hourly_hits", "join_hourly_hits.json"),
        ("export_recent_hits", "export_recent_hits.json"),
        ("expire_tile_snapshots", "tables/tile_snapshots"),
        ("weather_mix", "weather_mix.json"),
    ]
    for step, path_part in fault_points:
        with stop_before(restarted, path_part), pytest.raises(
            refresh.StepFailed, match=step
        ):
            run_refresh(restarted)
    assert values(run_refresh(restarted).rows) == weather_mix and any(
        row[-1] for row in weather_mix
    )

    assert values(run_refresh(restarted).rows) == [
        (*row[:4], 0, 0, 0) for row in weather_mix
    ]
    for table in (*t.CURATED_TABLES, t.WEATHER_RAW, t.TILE_SNAPSHOTS):
        assert_same_rows(
            read_table_rows(restarted, table), read_table_rows(baseline, table)
        )
    exported_dfs = (
        spark.read.parquet(w.path("export")).drop("hit_id")
        for w in (baseline, restarted)
    )
    assert_same_rows(*map(values, exported_dfs))
