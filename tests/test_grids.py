"""Tests for grid migration and the refresh pipeline on the H3 grid."""

import math
from importlib.resources import files
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from skyhex import tables as t
from skyhex.functions import grid
from skyhex.jobs import grids, hits, refresh
from skyhex.operators.grids import STANDARD, GridMismatchError
from skyhex.operators.h3 import with_h3_cell, with_h3_center, with_h3_neighbours
from skyhex.plans import operations, weather
from skyhex.plans.folder import NOW, read_tables, table_path, working_copy
from skyhex.plans.hits import standard_neighbor_weather_join
from skyhex.plans.plain_sql import with_shared_ctes
from skyhex.session import create_small_df
from tests.compare import assert_matches_sql, assert_same_rows, select, values
from tests.rows import at, assign_row_ids, payload, write_data_dir
from tests.stops import Stopped, stop_before
from tests.work import measure_input_rows, measure_shuffle_write

# Reference query over the rekeyed tables: load states, fetch weather, then run both hit joins.
CYCLE_SQL = """
    WITH loaded AS (
        SELECT icao24, ts, cell FROM vector_states ANTI JOIN aircraft_states USING (icao24, ts)
        WHERE icao24 IS NOT NULL AND ts >= TIMESTAMPTZ '2025-03-11 23:50:00+00'
        QUALIFY row_number() OVER (PARTITION BY icao24, ts ORDER BY snapshot_id, pos) = 1
    ), stale AS (
        SELECT cell FROM aircraft_states WHERE ts >= TIMESTAMPTZ '2025-03-11 23:50:00+00'
        UNION SELECT cell FROM loaded
        EXCEPT SELECT cell FROM weather_current
               WHERE last_updated >= TIMESTAMPTZ '2025-03-11 23:25:00+00'
    ), observed AS (
        SELECT * FROM weather_history
        UNION ALL SELECT 1 << 30, cell, TIMESTAMPTZ '2025-03-12 00:10:00+00', body
                  FROM stale JOIN successful_answers USING (cell)
    ), fresh AS (
        SELECT cell, fetched_at, weather FROM observed WHERE history_id = 1 << 30
        UNION ALL SELECT cell, last_updated, weather FROM fresh_current
                  WHERE cell NOT IN (SELECT cell FROM observed WHERE history_id = 1 << 30)
    ), latest AS (
        SELECT DISTINCT ON (region_code) snapshot_id FROM region_snapshots
        WHERE ts IS NOT NULL ORDER BY ts DESC, snapshot_id DESC
    ), found AS (
        (SELECT 'join_hourly_hits' AS job, icao24, ts, cell, fetched_at AS weather_ts, weather
         FROM (SELECT icao24, ts, cell FROM distinct_states UNION ALL SELECT * FROM loaded)
         JOIN observed USING (cell)
         WHERE ts >= TIMESTAMPTZ '2025-03-11 23:10:00+00'
           AND abs(epoch_us(fetched_at) - epoch_us(ts)) <= 15 * 60e6
         QUALIFY row_number() OVER (
             PARTITION BY icao24, ts ORDER BY abs(epoch_us(fetched_at) - epoch_us(ts)), fetched_at,
                                              if(fetched_at <= ts, -history_id, history_id)) = 1)
        UNION ALL
        SELECT DISTINCT 'populate_latest_hits', icao24, ts, cell, fetched_at, weather
        FROM state_objects JOIN latest USING (snapshot_id) JOIN grid USING (lat, lon)
        JOIN fresh USING (cell) WHERE icao24 IS NOT NULL
    )
    SELECT job, icao24, ts, cell AS h3_res6, weather_ts, weather, EXISTS (
        SELECT 1 FROM (SELECT '' AS job, icao24, ts, cell FROM flight_hits
                       UNION ALL SELECT job, icao24, ts, cell FROM found) h
        WHERE h.job < f.job AND h.icao24 = f.icao24 AND h.ts = f.ts AND h.cell = f.cell
    ) AS existed
    FROM found f
"""


def prepare_rekeyed_reference(spark, data_dir: str, output_dir) -> str:
    """Write the tables rekeyed to H3 cell IDs and return the reference query for them."""
    table_rows = {
        table: pq.read_table(table_path(data_dir, table)).to_pylist()
        for table in t.ALL_TABLES
    }
    cell_tables = (t.STATES, t.HITS, *grids.WEATHER_TABLES)
    cells = {(row["cell"],) for table in cell_tables for row in table_rows[table]}
    centers_df = grid.with_center(create_small_df(spark, cells, "cell string")).dropna()
    centers = {
        cell: (lat, math.remainder(lon, 360)) for cell, lat, lon in values(centers_df)
    }
    positions = [
        tuple(row.values()) for row in select("SELECT lat, lon FROM grid", data_dir)
    ]
    points_df = create_small_df(
        spark, {*positions, *centers.values()}, "lat double, lon double"
    )
    pq.write_table(
        h3_table := with_h3_cell(points_df, "cell").toArrow(),
        output_dir / "ids.parquet",
    )
    h3_ids = {(row["lat"], row["lon"]): row["cell"] for row in h3_table.to_pylist()}

    table_rows[t.WEATHER_CURRENT].sort(key=lambda row: row["cell"], reverse=True)
    for table in cell_tables:
        for row in table_rows[table]:
            position_cell = (
                h3_ids.get((row["lat"], row["lon"]))
                if table in grids.POSITION_TABLES
                else None
            )
            row["cell"] = position_cell or h3_ids.get(centers.get(row["cell"]))
        if table in grids.WEATHER_TABLES:
            table_rows[table] = [row for row in table_rows[table] if row["cell"]]
    oldest_first = sorted(
        table_rows[t.WEATHER_CURRENT], key=lambda row: str(row["last_updated"] or "")
    )
    table_rows[t.WEATHER_CURRENT] = list(
        {row["cell"]: row for row in oldest_first}.values()
    )
    write_data_dir(output_dir, table_rows)
    custom_grid_sql = (files("skyhex.plans") / "sql/shared/grid.sql").read_text("utf-8")
    return with_shared_ctes(CYCLE_SQL).replace(
        custom_grid_sql, f"SELECT * FROM '{output_dir}/ids.parquet'"
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_h3_refresh_matches_reference_sql(
    spark, sample_dir, awkward_dir, tmp_path, tables
):
    data_dir = {"sample": sample_dir, "awkward": awkward_dir}[tables]
    (reference_dir := tmp_path / tables).mkdir()
    result_df = operations.standard_hexagon_refresh(spark, data_dir)
    assert_matches_sql(
        result_df,
        prepare_rekeyed_reference(spark, data_dir, reference_dir),
        str(reference_dir),
    )
    assert result_df.select("job").distinct().count() == 2


def test_interrupted_migration_blocks_joins_and_recovers_on_restart(
    spark, awkward_dir, tmp_path
):
    warehouse = working_copy(
        spark, awkward_dir, t.STATES, t.HITS, *grids.WEATHER_TABLES
    )
    snapshots = read_tables(spark, awkward_dir, t.TILE_SNAPSHOTS, t.REGION_SNAPSHOTS)
    n_history = warehouse[t.WEATHER_HISTORY].read().count()

    with stop_before(warehouse, "/aircraft_states/"), pytest.raises(Stopped):
        grids.migrate_to_grid(warehouse, STANDARD)
    with pytest.raises(
        GridMismatchError, match="aircraft_states by hx6, weather_history by h3"
    ):
        hits.join_hourly_hits(warehouse, NOW)
    for fault_point in "found_by_join_hourly_hits", "found_by_populate_latest_hits":
        with stop_before(warehouse, fault_point), pytest.raises(refresh.StepFailed):
            refresh.refresh_on_grid(warehouse, STANDARD, *snapshots, NOW)
    result_df = refresh.refresh_on_grid(warehouse, STANDARD, *snapshots, NOW).rows
    reference_sql = prepare_rekeyed_reference(spark, awkward_dir, tmp_path)
    assert_matches_sql(
        result_df.withColumnRenamed("cell", "h3_res6"), reference_sql, str(tmp_path)
    )

    n_unmapped = warehouse[grids.unmapped_rows_table(t.WEATHER_HISTORY)].read().count()
    n_migrated = (
        warehouse[t.WEATHER_HISTORY]
        .read()
        .filter(col("history_id") <= n_history)
        .count()
    )
    assert 0 < n_unmapped == n_history - n_migrated
    requests_df = (
        warehouse.hourly_folders(t.WEATHER_RAW).read().select("cell", "lat", "lon")
    )
    assert_same_rows(
        values(requests_df), values(with_h3_center(requests_df, "cell").dropna())
    )
    assert requests_df.count() > 0
    with pytest.raises(GridMismatchError, match="the plan by hx6"):
        weather.fill_weather_gaps(spark, warehouse.root)


def test_weather_join_falls_back_to_h3_neighbours(spark, sample_dir):
    fallback_df = standard_neighbor_weather_join(spark, sample_dir).filter("borrowed")
    pairs = set(values(fallback_df, "cell", "weather_cell"))
    cells_df = create_small_df(spark, {pair[:1] for pair in pairs}, "cell string")
    assert pairs and pairs <= set(
        values(with_h3_neighbours(cells_df, "cell", "neighbour"))
    )


def test_h3_refresh_does_not_shuffle_payloads_per_hit_or_when_rekeying(spark, tmp_path):
    # Use a synthetic payload of random data so that compression cannot hide its size.
    large_payload = payload(notice=Random(1).randbytes(20_000).hex())
    n_rows = 200
    base_row = {"cell": "hx6:0:860", "ts": at(-30), "fetched_at": at(-30)}
    table_rows = {
        t.STATES: assign_row_ids(
            t.STATES, (base_row | {"icao24": f"a{n}"} for n in range(n_rows))
        ),
        t.WEATHER_HISTORY: assign_row_ids(
            t.WEATHER_HISTORY, [base_row | {"weather": large_payload}]
        ),
        t.WEATHER_RAW: assign_row_ids(
            t.WEATHER_RAW, [base_row | {"payload": large_payload}] * n_rows
        ),
    }

    def run_refresh() -> None:
        result_df = operations.standard_hexagon_refresh(
            spark, write_data_dir(tmp_path, table_rows)
        )
        assert values(result_df, "weather") == [(large_payload,)] * n_rows

    assert (
        measure_shuffle_write(spark, run_refresh).n_bytes
        < n_rows * len(large_payload) / 4
    )


def test_migration_reads_each_row_once(spark, tmp_path):
    tables = (t.STATES, t.HITS, t.WEATHER_HISTORY, t.WEATHER_RAW)
    n_rows = 50
    table_rows = {
        table: assign_row_ids(table, [{"cell": "hx6:0:860"}] * n_rows)
        for table in tables
    }
    warehouse = working_copy(spark, write_data_dir(tmp_path, table_rows), *tables)
    n_read = measure_input_rows(
        spark, lambda: grids.migrate_to_grid(warehouse, STANDARD)
    )
    assert n_read == n_rows * len(tables)
    assert [warehouse[table].last_id() for table in tables] == [n_rows] * len(tables)
    assert warehouse[grids.unmapped_rows_table(t.WEATHER_RAW)].exists()


def test_interrupted_migration_preserves_unmapped_rows_and_ids(spark, frame, tmp_path):
    cells = [{"cell": cell} for cell in ("hx6:0:860", "nowhere", None)]
    table_rows = {
        t.WEATHER_RAW: assign_row_ids(t.WEATHER_RAW, cells) * 2,
        t.WEATHER_CURRENT: cells[1:],
    }
    warehouse = working_copy(
        spark, write_data_dir(tmp_path, table_rows), *table_rows, t.STATES
    )
    warehouse[t.WEATHER_HISTORY].append(frame(t.WEATHER_HISTORY, {"fetched_at": at()}))
    for fault_point in "/unplaced_weather_raw/versions/0000000002", "/weather_raw/":
        with stop_before(warehouse, fault_point), pytest.raises(Stopped):
            grids.migrate_to_grid(warehouse, STANDARD)
    grids.migrate_to_grid(warehouse, STANDARD)

    unmapped_dfs = {
        table: warehouse[grids.unmapped_rows_table(table)].read()
        for table in grids.WEATHER_TABLES
    }
    assert values(unmapped_dfs[t.WEATHER_RAW], "doc_id") == [(2,), (2,), (3,), (3,)]
    assert values(unmapped_dfs[t.WEATHER_CURRENT], "cell") == [(None,), ("nowhere",)]
    assert values(unmapped_dfs[t.WEATHER_HISTORY], "history_id") == [(1,)]
    assert values(warehouse[t.WEATHER_RAW].read(), "doc_id") == [(1,), (1,)]
    tables_with_ids = t.WEATHER_RAW, t.WEATHER_HISTORY, t.STATES
    assert [warehouse[table].last_id() for table in tables_with_ids] == [3, 1, 0]


def test_uninterrupted_refresh_looks_up_existing_hits_in_one_scan(spark, tmp_path):
    base_row = {"cell": "hx6:0:860", "ts": at(-30), "fetched_at": at(-30)}
    n_hits = 1000
    table_rows = {
        t.STATES: assign_row_ids(
            t.STATES, (base_row | {"icao24": icao24} for icao24 in ("a0", "b"))
        ),
        t.WEATHER_HISTORY: assign_row_ids(t.WEATHER_HISTORY, [base_row]),
        t.HITS: assign_row_ids(
            t.HITS, (base_row | {"icao24": f"a{n}"} for n in range(n_hits))
        ),
    }

    def run_refresh() -> None:
        result_df = operations.standard_hexagon_refresh(
            spark, write_data_dir(tmp_path, table_rows)
        )
        assert values(result_df, "icao24", "existed") == [("a0", True), ("b", False)]

    # Expect two scans of the hits table: one for rekeying and one for the lookup.
    assert measure_input_rows(spark, run_refresh) < 2.5 * n_hits
