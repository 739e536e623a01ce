"""Tests for flight scoring with learnt airway profiles, with a brute-force pairwise reference."""

import math
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pytest

from skyhex.analytics.airways import FLAGS, _nearest_reports_per_station
from skyhex.functions.geo import EARTH_RADIUS_KM
from skyhex.functions.grid import with_center
from skyhex.functions.payload import (
    is_precipitation,
    may_contain_precipitation,
    with_payload_fields,
)
from skyhex.plans.folder import read_table
from skyhex.session import create_small_df
from skyhex.tables import AREA_WEATHER
from tests.compare import values
from tests.work import measure_shuffle_write

REPORTS_SQL = """
    SELECT flight_id, first(airway) OVER (PARTITION BY flight_id ORDER BY ts) AS airway,
           epoch(ts) AS second, lat, lon, baro_altitude, velocity
    FROM (SELECT DISTINCT ON (flight_id, ts) * FROM airway_states ORDER BY state_id)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
      AND isfinite(baro_altitude) AND isfinite(velocity)
    ORDER BY flight_id, ts
"""


def haversine_distances(
    from_points: pd.DataFrame, to_points: pd.DataFrame
) -> np.ndarray:
    lat, lon = np.radians(from_points[["lat", "lon"]].values.T)[:, :, None]
    to_lat, to_lon = np.radians(to_points[["lat", "lon"]].values.T)
    hav_lat = np.sin((lat - to_lat) / 2) ** 2
    hav_lon = np.sin((lon - to_lon) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(np.sqrt(hav_lat + np.cos(lat) * np.cos(to_lat) * hav_lon))
    )


def reference_flags(
    flight: pd.DataFrame, airway: pd.DataFrame, precip: pd.DataFrame
) -> dict:
    distances = haversine_distances(flight, airway)
    flight_indices = airway.groupby("flight_id").indices.values()
    nearest = np.stack(
        [idx[distances[:, idx].argmin(axis=1)] for idx in flight_indices], axis=1
    )
    median_altitude, median_speed = np.median(
        airway[["baro_altitude", "velocity"]].values[nearest], 1
    ).T
    deviation_masks = (
        np.median(np.take_along_axis(distances, nearest, 1), 1) > 6,
        abs(flight.baro_altitude.values - median_altitude) > 300,
        abs(flight.velocity.values - median_speed) > 0.1 * median_speed,
    )
    run_starts = [
        [i for i in range(len(flight) - 2) if mask[i : i + 3].all()]
        for mask in deviation_masks
    ]
    deviations = flight.iloc[
        [i + offset for starts in run_starts for i in starts for offset in range(3)]
    ]
    precip = precip[
        precip.second.between(flight.second.min() - 1800, flight.second.max() + 1800)
    ]
    gap_seconds = abs(deviations.second.values[:, None] - precip.second.values)
    is_nearby = (haversine_distances(deviations, precip) <= 30) & (gap_seconds <= 1800)
    weather_caused = any(precip.cell[row].nunique() >= 3 for row in is_nearby)
    return dict(zip(FLAGS, map(bool, run_starts))) | {"weather_caused": weather_caused}


def test_finds_nearest_reports_per_station_in_one_shuffle(spark):
    rng, expected = Random(1), {}
    rows = [(ts % 10, ts, rng.randrange(-400, 400) / 4 + 1000) for ts in range(400)]
    for flight_id, ts, along_track in rows:
        for station in range(int(along_track + 0.5) - 12, int(along_track + 0.5) + 13):
            candidate = abs(along_track - station), ts
            expected[flight_id, station] = min(
                candidate, expected.get((flight_id, station), candidate)
            )
    nearest_df = _nearest_reports_per_station(
        create_small_df(spark, rows, "flight_id int, ts int, along double")
    )

    def assert_nearest_reports() -> None:
        actual = values(nearest_df, "flight_id", "station", "miss", "ts")
        assert sorted(actual) == sorted(
            (*key, *nearest) for key, nearest in expected.items()
        )

    assert measure_shuffle_write(spark, assert_nearest_reports).n_rows <= len(rows)


def test_precipitation_prefilter_has_no_false_negatives(spark):
    conditions = (
        "Drizzle",
        "Rain",
        "Snow",
        "Thunderstorm",
        r"R\u0061in",
        "Clear",
        "rain",
    )
    rows = [[f'{{"weather": [{{"main": "{condition}"}}]}}'] for condition in conditions]
    parsed_df = with_payload_fields(
        create_small_df(spark, rows, "weather string"), "condition"
    )
    flags_df = parsed_df.select(
        is_precipitation("condition").alias("wet"),
        may_contain_precipitation("weather").alias("passes"),
    )
    assert sorted(values(flags_df)) == [(False, False)] * 2 + [(True, True)] * 5
