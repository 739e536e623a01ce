"""Tests that sketch estimates stay within their error bounds of the exact results."""

import pytest
from pyspark.sql.functions import rand

from skyhex.analytics import sketches
from skyhex.plans import hits, traffic, weather
from tests.compare import select, values


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_aircraft_per_cell(spark, data_dir):
    exact_rows = select(
        """SELECT cell, min(ts) AS first, max(ts) AS last, count(DISTINCT icao24) AS n
           FROM aircraft_states WHERE cell NOTNULL AND icao24 NOTNULL GROUP BY cell""",
        data_dir,
    )
    actual = {
        row[:3]: row[3]
        for row in values(traffic.approx_aircraft_per_cell(spark, data_dir))
    }
    expected = {
        (row["cell"], row["first"], row["last"]): row["n"] for row in exact_rows
    }
    assert actual == pytest.approx(expected, rel=0.05)


def test_high_cardinality_estimate_is_accurate_and_ignores_order_and_duplicates(spark):
    states_df = spark.range(300_000, numPartitions=1).selectExpr(
        "'hub' AS cell", "string(id) AS icao24", "timestamp_seconds(0) AS ts"
    )
    baseline = values(sketches.aircraft_per_cell(states_df))
    assert baseline[0][-1] == pytest.approx(300_000, rel=0.03)
    assert (
        values(sketches.aircraft_per_cell(states_df.sortWithinPartitions(rand(1))))
        == baseline
    )
    assert (
        values(sketches.aircraft_per_cell(states_df.union(states_df).repartition(5)))
        == baseline
    )


def test_active_cells_rollup(spark, data_dir):
    exact_rows = select(
        """WITH placed AS (SELECT * FROM aircraft_states WHERE cell NOTNULL)
           SELECT grain, date_trunc(grain, ts) AS start, count(DISTINCT cell) AS n
           FROM placed, unnest(['hour', 'day']) grains(grain) GROUP BY ALL
           UNION ALL
           SELECT 'all', date_trunc('day', min(ts)), count(DISTINCT cell) FROM placed""",
        data_dir,
    )
    actual = values(traffic.approx_active_cells_rollup(spark, data_dir))
    assert len(actual) == len(exact_rows)
    expected = {(row["grain"], row["start"]): row["n"] for row in exact_rows}
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected, rel=0.05)


def test_frequent_callsigns(spark, data_dir):
    exact_rows = select(
        """SELECT coalesce(clean, 'UNKNOWN') AS name, count(*) AS n
           FROM flight_hits LEFT JOIN callsigns ON reported = callsign GROUP BY ALL""",
        data_dir,
    )
    exact_counts = {row["name"]: row["n"] for row in exact_rows}
    assert_heavy_hitters(
        values(hits.approx_frequent_callsigns(spark, data_dir)), exact_counts
    )


def test_frequent_callsigns_when_cardinality_exceeds_sketch_capacity(spark):
    callsign_expr = """CASE WHEN id % 200 = 0 THEN 'just in' WHEN id % 260 = 1 THEN 'just out'
                       WHEN id % 3 = 2 THEN 'hot' ELSE string(id) END AS callsign"""
    hits_df = spark.range(200_000, numPartitions=3).selectExpr(callsign_expr)
    actual = values(sketches.frequent_callsigns(hits_df))
    assert [row[0] for row in actual] == ["hot", "just in"]
    assert_heavy_hitters(actual, dict(hits_df.groupBy("callsign").count().collect()))


def assert_heavy_hitters(actual: list[tuple], exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    assert {callsign for callsign, n in exact_counts.items() if n >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for callsign, n_hits, total_hits in actual:
        assert total_hits == total and exact_counts[callsign] >= 0.004 * total
        assert abs(n_hits - exact_counts[callsign]) <= 0.001 * total


def test_sampling_plan_counts_states_in_each_cell_and_its_neighbours(spark, data_dir):
    neighbourhood_counts = select(
        """WITH recent AS (SELECT cell FROM distinct_states
                           WHERE cell NOTNULL AND ts >= TIMESTAMPTZ '2025-03-11 23:10:00+00')
           SELECT cell, count(*) AS n
           FROM (FROM recent UNION ALL SELECT neighbour FROM recent JOIN neighbours USING (cell))
           WHERE cell IN (FROM recent) GROUP BY cell""",
        data_dir,
    )
    selected_cells = values(weather.plan_sampling_cells(spark, data_dir))
    assert len(set(selected_cells)) == min(500, len(neighbourhood_counts))
    assert set(selected_cells) <= {
        (row["cell"], row["n"]) for row in neighbourhood_counts
    }
