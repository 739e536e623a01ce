"""Boundary-value tests for filters and queues, with hand-computed expected results."""

from dataclasses import replace

import pytest

from skyhex import tables as t
from skyhex.analytics import flights, reports
from skyhex.curation import requests, states, weather
from skyhex.functions.geo import Box
from skyhex.plans.folder import NOW
from skyhex.settings import DEFAULTS
from tests.compare import values
from tests.rows import at, assign_row_ids, payload, vector


@pytest.fixture
def table(frame):
    """Build a DataFrame from column names and row tuples, assigning row IDs in input order."""

    def build_df(table_def: t.Table, columns: str, *rows: tuple):
        records = [dict(zip(columns.split(), row)) for row in rows]
        return frame(
            table_def,
            *(assign_row_ids(table_def, records) if table_def.row_id else records)
        )

    return build_df


def test_queue_age_limit_is_exclusive_and_budget_resets_at_midnight(table):
    updates = (
        ("fresh", at(-30)),
        ("due", at(-30, micros=-1)),
        ("b", at(-90)),
        ("a", at(-90)),
    )
    current_df = table(
        t.WEATHER_CURRENT, "cell last_updated", *updates, ("never", None)
    )
    queue_df = requests.stalest_cells(current_df, NOW, 3)
    assert values(queue_df, "place", "cell") == [(1, "never"), (2, "a"), (3, "b")]

    raw_df = table(
        t.WEATHER_RAW, "fetched_at", (at(-10),), (at(-10, micros=-1),), (None,)
    )
    settings = replace(DEFAULTS, requests_per_day=4, requests_per_run=2)
    plan_df = requests.refresh_plan(current_df, raw_df, NOW, settings)
    assert values(plan_df, "place", "cell", "remaining", "fits_today", "this_run") == [
        (1, "never", 3, True, True),
        (2, "a", 3, True, True),
        (3, "b", 3, True, False),
        (4, "due", 3, False, False),
    ]


def test_stale_active_cells_report_staleness_reason(table):
    state_rows = [
        (cell, "a", at(-20)) for cell in ("fresh", "old", "empty", "new", None)
    ]
    state_rows += [
        ("old", "b", at(5)),
        ("old", "b", at()),
        ("left", "a", at(-20, micros=-1)),
    ]
    updates = (
        ("fresh", at(-45)),
        ("old", at(-45, micros=-1)),
        ("empty", None),
        ("left", None),
    )
    current_df = table(t.WEATHER_CURRENT, "cell last_updated", *updates)
    stale_df = requests.stale_active_cells(
        table(t.STATES, "cell icao24 ts", *state_rows), current_df, NOW
    )
    assert values(stale_df, "cell", "reason", "n_aircraft") == [
        *(("empty", "never_fetched", 1), ("new", "unknown", 1), ("old", "old", 2))
    ]


def test_bounding_box_is_inclusive_and_ignored_when_incomplete(table):
    positions = ("a", 1.0, 3.0, at()), ("b", 2.0, 4.0, at(1)), ("c", 2.01, 4.0, at())
    states_df = table(
        t.STATES, "icao24 lat lon ts", *positions, ("A", float("nan"), 3.5, at())
    )

    def select_aircraft(**filters: object) -> str:
        return "".join(
            icao24
            for (icao24,) in values(
                states.select_states(states_df, **filters), "icao24"
            )
        )

    assert select_aircraft(box=Box(1, 3, 2, 4)) == "ab"
    assert select_aircraft(box=Box(1, 3, 2, 4), at=at(1)) == "b"
    assert select_aircraft(box=Box(lat_min=40), aircraft=["a", "c", "c"]) == "ac"


def test_latest_records_are_ranked_by_timestamp_then_row_id(table):
    rows = (
        ("a", at()),
        ("a", at()),
        ("a", at(-1)),
        ("a", None),
        ("b", None),
        (None, at()),
    )
    raw_df = table(t.WEATHER_RAW, "cell fetched_at", *rows, ("unvisited", at()))
    states_df = table(t.STATES, "cell", "a", "a", "b", "c", (None,))
    assert values(
        weather.latest_documents_for_cells(raw_df, states_df), "cell", "doc_id"
    ) == [("a", 2), ("b", 5)]

    latest_df = states.latest_snapshots(
        table(t.REGION_SNAPSHOTS, "region_code ts", *rows), n=3
    )
    assert values(latest_df.filter("region_code = 'a'"), "place", "snapshot_id") == [
        *((1, 2), (2, 1), (3, 3))
    ]


def test_flatten_objects_requires_both_coordinates_and_preserves_array_index(table):
    objects = [
        None,
        {"latitude": 1.0},
        {"latitude": 99.0, "longitude": 0.0, "callsign": " A\xa0"},
    ]
    flat_df = states.flatten_objects(
        table(t.REGION_SNAPSHOTS, "states", (objects,), (None,), ([],))
    )
    assert values(flat_df, "snapshot_id", "pos", "callsign", "lat") == [
        (1, 2, "A", 99.0)
    ]


def test_position_validation_applies_first_matching_rule(table):
    positions = (
        ("90", " -1.8e2 "),
        ("90.001", "0"),
        ("NaN", "999"),
        ("n/a", None),
        ("0", "0"),
    )
    snapshots_df = table(
        t.TILE_SNAPSHOTS, "states", ([vector("a", *coords) for coords in positions],)
    )
    actual = values(states.validate_positions(snapshots_df), "pos", "verdict", "cell")
    assert [row[1] for row in actual] == [
        "valid",
        "out_of_range",
        "unreadable",
        "missing",
        "valid",
    ]
    assert [row[2] for row in actual[1:]] == [None, None, None, "hx6:0:0"]


def test_top_callsigns_window_start_is_inclusive(table):
    hits = [
        ("B", at(-60)),
        ("B", at(9)),
        ("A", at()),
        (None, at()),
        ("C", at(-60, micros=-1)),
    ]
    top_df = reports.top_callsigns(table(t.HITS, "callsign ts", *hits), NOW)
    assert values(top_df, "place", "callsign", "n_hits") == [
        *((1, "B", 2), (2, "A", 1), (3, "UNKNOWN", 1))
    ]


def test_headwind_and_crosswind_sign_conventions(table):
    state_rows = [
        (str(heading), at(), "c", False, float(heading), 200.0)
        for heading in (90, 270, 0)
    ]
    states_df = table(
        t.STATES, "icao24 ts cell on_ground heading velocity", *state_rows
    )
    east_wind_row = "c", at(), payload(wind=10, deg=90)
    history_df = table(t.WEATHER_HISTORY, "cell fetched_at weather", east_wind_row)
    wind_df = flights.states_in_wind(states_df, history_df)
    actual = {
        row[0]: row[1:] for row in values(wind_df, "icao24", "headwind", "crosswind")
    }
    expected = {"90": (10, 0), "270": (-10, 0), "0": (0, 10)}
    assert actual == {
        icao24: pytest.approx(wind, abs=1e-9) for icao24, wind in expected.items()
    }
