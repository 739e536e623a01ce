"""Tests for filling missing weather from adjacent cells."""

from pyspark.sql.functions import lit

from skyhex.analytics.matching import neighbour_weather
from skyhex.operators.grids import EQUAL_AREA, STANDARD, Grid
from skyhex.session import create_small_df
from skyhex.tables import STATES, WEATHER_HISTORY
from tests.compare import values
from tests.rows import at, assign_row_ids, payload
from tests.work import (
    measure_max_task_shuffle_rows,
    measure_shuffle_write,
    with_one_shuffle_partition,
)


def assert_fills_only_missing_weather(spark, frame, grid: Grid) -> None:
    point_df = create_small_df(spark, [(40.0, -100.0)], "lat double, lon double")
    cell = grid.with_cell(point_df).first()["cell"]
    neighbour = grid.with_neighbours(frame(STATES, {"cell": cell}), "other").first()[
        "other"
    ]
    observations = [
        {"cell": cell, "fetched_at": at(-n), "weather": payload()} for n in range(1000)
    ]
    state_rows = (
        {"icao24": cell_id, "cell": cell_id, "ts": at(-2)}
        for cell_id in (cell, neighbour)
    )
    states_df = frame(STATES, *assign_row_ids(STATES, state_rows))
    history_df = frame(WEATHER_HISTORY, *assign_row_ids(WEATHER_HISTORY, observations))

    def assert_weather_matches() -> None:
        matched_df = neighbour_weather(states_df, history_df, grid=grid)
        expected = {(cell, 3, False), (neighbour, 3, True)}
        assert set(values(matched_df, "cell", "history_id", "borrowed")) == expected

    # Replicating every observation to all six neighbours would shuffle 18 rows per observation.
    assert measure_shuffle_write(spark, assert_weather_matches).n_rows < 12 * len(
        observations
    )


def test_fills_only_missing_weather_on_equal_area_grid(spark, frame):
    assert_fills_only_missing_weather(spark, frame, EQUAL_AREA)


def test_fills_only_missing_weather_on_standard_grid(spark, frame):
    assert_fills_only_missing_weather(spark, frame, STANDARD)


def test_large_input_increases_task_count_not_task_size(spark):
    session = with_one_shuffle_partition(spark)
    n_states = 1_500_000
    # States span a row of 1,000 cells over 1,500 s. Every other cell has an observation at 750 s.
    states_df = session.range(n_states).selectExpr(
        "id AS state_id",
        "string(id % 1000) AS icao24",
        "timestamp_seconds(id div 1000) AS ts",
        "concat('hx6:', 2 * (id % 1000), ':0') AS cell",
    )
    history_df = session.range(500).selectExpr(
        "id AS history_id",
        "concat('hx6:', 4 * id, ':0') AS cell",
        "timestamp_seconds(750) AS fetched_at",
    )

    def assert_weather_matches() -> None:
        matched_df = neighbour_weather(
            states_df, history_df.withColumn("weather", lit(payload("Rain")))
        )
        counts = values(
            matched_df.groupBy("borrowed", "label").count(),
            "borrowed",
            "label",
            "count",
        )
        assert set(counts) == {
            (False, "Rain", n_states // 2),
            (True, "Rain", n_states // 2),
        }

    assert (
        measure_max_task_shuffle_rows(session, assert_weather_matches) < 0.6 * n_states
    )
