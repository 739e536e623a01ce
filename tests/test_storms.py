"""Tests for storm tracking and forecasting on synthetic data with known ground truth."""

import math
from collections import defaultdict
from itertools import product
from random import Random

import pytest

from skyhex.analytics.storms import forecast_encounters, storm_lineage, track_storms
from skyhex.functions.geo import EARTH_RADIUS_KM
from skyhex.functions.grid import (
    LATTICE_HEIGHT_KM,
    LATTICE_WIDTH_KM,
    TRUE_SCALE,
    with_center,
)
from skyhex.operators.grids import EQUAL_AREA
from skyhex.plans.folder import read_table
from skyhex.tables import AREA_WEATHER, STATES, WEATHER_HISTORY
from tests.compare import to_records, select, values
from tests.rows import at, assign_row_ids, payload
from tests.work import (
    measure_max_task_shuffle_rows,
    measure_shuffle_write,
    with_one_shuffle_partition,
)

# A grid row near 37 degrees north, where the projection does not distort distances.
GRID_ROW = 860


def make_cell_band(first_column: int, last_column: int) -> list[str]:
    return [f"hx6:{2 * n}:{GRID_ROW}" for n in range(first_column, last_column + 1)]


def observed(frame, cells_by_hour: dict[int, list[str]]):
    rows = (
        {"cell": cell, "fetched_at": at(60 * hour), "weather": payload("Rain")}
        for hour, cells in cells_by_hour.items()
        for cell in cells
    )
    return frame(WEATHER_HISTORY, *assign_row_ids(WEATHER_HISTORY, rows))


def cell_at(lat: float, lon: float) -> str:
    u = EARTH_RADIUS_KM * math.radians(lon) * TRUE_SCALE / LATTICE_WIDTH_KM
    v = EARTH_RADIUS_KM * math.sin(math.radians(lat)) / TRUE_SCALE / LATTICE_HEIGHT_KM
    centres = (math.floor(u + 0.5), math.floor(v + 0.5)), (
        math.floor(u) + 0.5,
        math.floor(v) + 0.5,
    )
    a, b = min(
        centres, key=lambda centre: (u - centre[0]) ** 2 + 3 * (v - centre[1]) ** 2
    )
    return f"hx6:{round(2 * a)}:{round(2 * b)}"


def make_aircraft_state(
    icao24: str, grid_column: float, heading: float, velocity: float = 200.0
) -> dict:
    """Build an aircraft state on ``GRID_ROW`` in the hour after the last storm observation."""
    lat = math.degrees(
        math.asin(GRID_ROW / 2 * LATTICE_HEIGHT_KM * TRUE_SCALE / EARTH_RADIUS_KM)
    )
    lon = math.degrees(grid_column * LATTICE_WIDTH_KM / TRUE_SCALE / EARTH_RADIUS_KM)
    motion = {"heading": heading, "velocity": velocity, "on_ground": False}
    return {"icao24": icao24, "ts": at(320), "lat": lat, "lon": lon} | motion


def test_drifting_storm_forms_single_track_and_predicts_aircraft_encounters(frame):
    cells_by_hour = {
        hour: make_cell_band(100 + 6 * hour, 103 + 6 * hour) for hour in range(5)
    }
    cells_by_hour[2] += make_cell_band(400, 401)
    # By the time of these states, the storm has moved from grid columns 124-127 to 130-133.
    states_df = frame(
        STATES,
        make_aircraft_state("head on", 150, 270),
        make_aircraft_state("leaving", 135, 90),
        make_aircraft_state("where it was", 126, 0),
        make_aircraft_state("hovering ahead", 135, 0, velocity=0.0),
        make_aircraft_state("too far", 200, 270),
    )
    track_rows = to_records(track_storms(observed(frame, cells_by_hour), states_df))

    storm = sorted(
        (row for row in track_rows if row["n_cells"] == 4),
        key=lambda r: r["hour_start"],
    )
    assert [row["age_hours"] for row in storm] == [0, 1, 2, 3, 4]
    assert len({row["track_id"] for row in storm}) == 1
    assert len({row["track_id"] for row in track_rows}) == 2
    assert (storm[0]["origin"], storm[0]["east_kmh"], storm[-1]["fate"]) == (
        "new",
        None,
        "ends",
    )
    assert storm[-1]["east_kmh"] == pytest.approx(6 * LATTICE_WIDTH_KM, rel=0.01)
    assert storm[-1]["north_kmh"] == pytest.approx(0, abs=1e-6)
    assert (storm[-1]["aircraft_ahead"], storm[-1]["first_aircraft"]) == (2, "head on")

    # Head-on: 16.5 columns (106 km) at a closing speed of 759 km/h take about 505 s.
    # Hovering: 1.5 columns at 6 columns per hour take 900 s.
    encounters = to_records(
        forecast_encounters(observed(frame, cells_by_hour), states_df)
    )
    seconds_to_encounter = {
        row["icao24"]: (row["meet_at"] - row["ts"]).seconds for row in encounters
    }
    assert seconds_to_encounter == {
        "head on": 510,
        "hovering ahead": pytest.approx(900, abs=15),
    }
    assert {row["track_region"] for row in encounters} == {cells_by_hour[0][0]}


def test_estimates_storm_velocity_despite_missing_observations(frame):
    rng = Random(1)
    velocities = [(0, 30), (25, 25), (-20, -15), (0, 0)]
    cells_by_hour = defaultdict(list)
    for (storm_index, (east, north)), hour in product(enumerate(velocities), range(6)):
        for a, b in product(range(-60, 60), range(-30, 40)):
            offset_km = (
                a * LATTICE_WIDTH_KM / 2 - east * hour,
                b * LATTICE_HEIGHT_KM / 2 - north * hour,
            )
            if (a + b) % 2 == 0 and math.hypot(*offset_km) < 28 and rng.random() > 0.3:
                cells_by_hour[hour].append(
                    f"hx6:{a + 400 * storm_index}:{b + GRID_ROW}"
                )
    track_rows = to_records(
        track_storms(observed(frame, cells_by_hour), frame(STATES)).orderBy("lon")
    )
    last_hour_rows = [
        row for row in track_rows if row["hour_start"].hour == 5 and row["n_cells"] > 20
    ]
    actual = [(row["east_kmh"], row["north_kmh"]) for row in last_hour_rows]
    tolerance_kmh = LATTICE_WIDTH_KM / 2
    assert actual == [
        pytest.approx(velocity, abs=tolerance_kmh) for velocity in velocities
    ]


def test_larger_region_keeps_track_id_through_split_and_merge(frame):
    full_band = make_cell_band(100, 115)
    large_band = make_cell_band(100, 110)
    small_band = make_cell_band(113, 115)
    history_df = observed(
        frame, {0: full_band, 1: large_band + small_band, 2: full_band}
    )
    regions = to_records(track_storms(history_df, frame(STATES)))
    regions_by_hour_and_size = {
        (row["hour_start"].hour, row["n_cells"]): row for row in regions
    }
    fragment = regions_by_hour_and_size.pop((1, 3))
    assert (fragment["origin"], fragment["fate"]) == ("split", "merges")
    assert fragment["came_from"] == fragment["goes_to"] == full_band[0]
    (main_track_id,) = {row["track_id"] for row in regions_by_hour_and_size.values()}
    assert fragment["track_id"] != main_track_id


def assert_no_payload_is_shuffled(spark, frame, transform) -> None:
    # Pad the synthetic payloads with random data so that compression cannot hide a shuffle.
    large_payload = payload("Rain", notice=Random(1).randbytes(20_000).hex())
    cells = make_cell_band(1, 100)
    rows = (
        {"cell": cell, "fetched_at": at(), "weather": large_payload} for cell in cells
    )
    history_df = frame(WEATHER_HISTORY, *assign_row_ids(WEATHER_HISTORY, rows))
    shuffle_metrics = measure_shuffle_write(
        spark, lambda: transform(history_df, frame(STATES)).collect()
    )
    assert shuffle_metrics.n_bytes < len(cells) * len(large_payload) / 4


def test_forecast_encounters_does_not_shuffle_payloads(spark, frame):
    assert_no_payload_is_shuffled(spark, frame, forecast_encounters)


def test_storm_lineage_does_not_shuffle_payloads(spark, frame):
    assert_no_payload_is_shuffled(spark, frame, storm_lineage)


def test_storm_lineage_splits_large_inputs_across_tasks(spark):
    session = with_one_shuffle_partition(spark)
    n_rows = 1_200_000
    # A grid row of 1,000 cells is observed repeatedly in one hour, with rain in the first ten.
    history_df = session.range(n_rows).selectExpr(
        "id AS history_id",
        "concat('hx6:', 2 * (id % 1000), ':0') AS cell",
        "timestamp_seconds(id div 1000) AS fetched_at",
        """if(id % 1000 < 10, '{"weather": [{"main": "Rain"}]}', '{}') AS weather""",
    )
    # Aircraft positions span that hour and the next, with 1% of them in the first cell.
    positions_df = session.range(n_rows).selectExpr(
        "string(id) AS icao24",
        f"timestamp_seconds(id * 7200 div {n_rows}) AS ts",
        "0D AS lat",
        "double(id % 100) AS lon",
    )

    def run_lineage() -> None:
        (storm,) = to_records(
            storm_lineage(history_df, EQUAL_AREA.with_cell(positions_df))
        )
        assert storm["region_cells"] == 10
        assert storm["region_aircraft"] == storm["aircraft_ahead"] == n_rows // 200

    assert measure_max_task_shuffle_rows(session, run_lineage) < 0.6 * n_rows
