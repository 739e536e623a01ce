"""Tests for lookup-optimised table copies: completeness, query results and data skipping."""

import re
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, struct, to_json

from skyhex import tables as t
from skyhex.cli import main
from skyhex.curation.weather import latest_document_per_cell
from skyhex.functions.geo import Box
from skyhex.functions.z_order import z_value
from skyhex.jobs.lookups import (
    LOOKUPS,
    obsolete_copies,
    open_lookup,
    recent_snapshots,
    update_lookups,
)
from skyhex.plans.folder import NOW, read_table, working_copy
from skyhex.sources.layouts import ByKey, ByPosition, ProviderTimePartitionedCopy
from skyhex.sources.parquet import create_empty_df
from tests.compare import assert_same_rows, values
from tests.rows import at
from tests.stops import Stopped, stop_before
from tests.work import get_physical_plan, measure_scan_output_rows

N_ROWS = 300_000


def generate_table_df(spark, table: t.Table, *column_exprs: str):
    df = spark.range(N_ROWS).selectExpr(*column_exprs)
    return create_empty_df(spark, table).unionByName(df, allowMissingColumns=True)


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", LOOKUPS)
def test_lookup_copy_matches_source_table(spark, awkward_dir, name):
    warehouse = working_copy(spark, awkward_dir, table := LOOKUPS[name].table)
    update_lookups(warehouse, names=[name])
    expected = values(
        read_table(spark, awkward_dir, table).select(to_json(struct("*")))
    )
    assert (
        values(open_lookup(warehouse, name).read().select(to_json(struct("*"))))
        == expected
    )


def test_bucketed_copy_prunes_buckets_avoids_shuffle_and_splits_skewed_buckets(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128k")
    cell_expr = "if(id % 3 = 0, 'hub', concat('c', id % 5000)) AS cell"
    raw_df = generate_table_df(session, t.WEATHER_RAW, "id AS doc_id", cell_expr)
    ByKey(session, str(tmp_path / "it's here"), t.WEATHER_RAW, "cell").append(raw_df)

    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup = ByKey(session, str(tmp_path / "it's here"), t.WEATHER_RAW, "cell")
    matched_df = lookup.matching(["c7", "c8", None])
    assert_same_rows(values(matched_df), values(raw_df.filter("cell IN ('c7', 'c8')")))
    assert re.search(
        "SelectedBucketsCount: [123] out of 32",
        get_physical_plan(latest_document_per_cell(matched_df)),
    )
    assert measure_scan_output_rows(matched_df) < N_ROWS / 30
    assert lookup.matching(["hub"]).select("_metadata.file_name").distinct().count() > 3

    # Only the lookup keys are shuffled, and that side of the join has no file scan.
    latest_df = latest_document_per_cell(lookup.matching(raw_df))
    assert "Exchange" not in get_physical_plan(latest_df).partition("FileScan")[0]
    assert_same_rows(values(latest_df), values(latest_document_per_cell(raw_df)))

    for (file_name,) in values(
        lookup.matching(["hub"]).select("_metadata.file_name").distinct()
    ):
        Path(lookup.folder, file_name).write_text(
            "Spoilt on purpose, so that opening it fails."
        )
    assert matched_df.count() == 80


def test_z_values_interleave_bits(spark):
    grid_df = spark.range(16).selectExpr("id % 4 AS x", "id div 4 AS y")
    z_values = [
        z for (z,) in grid_df.select(z_value(grid_df.x, grid_df.y, 2)).collect()
    ]
    assert z_values == [0, 1, 4, 5, 2, 3, 6, 7, 8, 9, 12, 13, 10, 11, 14, 15]


def test_z_ordering_skips_most_rows_for_small_bounding_box(spark, frame, tmp_path):
    lat = "if(id % 50 = 0, double('NaN'), 25 + pmod(hash(id), 25000) / 1000D) AS lat"
    lon = "-125 + pmod(hash(id, 1), 60000) / 1000D AS lon"
    states_df = generate_table_df(spark, t.STATES, "id AS state_id", lat, lon)
    outliers = [(90.0, 180.0), (0.0, -180.0), (1.0, 179.5), (95.0, 0.0), (0.0, 0.0)]
    outliers_df = frame(t.STATES, *({"lat": lat, "lon": lon} for lat, lon in outliers))
    lookup = ByPosition(spark, str(tmp_path / "states"), t.STATES)
    for df in states_df, outliers_df:
        lookup.append(df)

    matched_df = lookup.inside(Box(44, -91, 46, -89))
    expected_df = states_df.filter("lat BETWEEN 44 AND 46 AND lon BETWEEN -91 AND -89")
    assert_same_rows(values(matched_df), values(expected_df))
    assert 0 < measure_scan_output_rows(matched_df) < N_ROWS / 15
    assert set(values(lookup.inside(Box(0, 179, 90, -179)), "lat", "lon")) == set(
        outliers[:3]
    )
    assert values(lookup.inside(Box(91, 0, 99, 0)), "lat") == [(95.0,)]


def test_snapshot_time_range_query_prunes_hourly_partitions(spark, frame, tmp_path):
    epoch_seconds = [None, -5, 100, 3599, 3600, 7199, 7200, 10**15]
    lookup = ProviderTimePartitionedCopy(
        spark, str(tmp_path / "snapshots"), t.TILE_SNAPSHOTS
    )
    lookup.append(
        frame(
            t.TILE_SNAPSHOTS,
            *({"epoch_s": s, "fetched_at": at()} for s in epoch_seconds),
        )
    )
    for file in Path(lookup.folder).glob("epoch_hour=[0_]*/*.parquet"):
        file.write_text("These files are spoilt on purpose, so that opening one fails.")
    assert values(lookup.between(3601), "epoch_s") == [(7199,), (7200,)]
    assert replace(lookup, folder=str(tmp_path / "none")).between(0).collect() == []


def test_recent_snapshots_handles_missing_or_stale_copy_and_prunes_old_partitions(
    warehouse, frame, tmp_path
):
    source_table = warehouse[t.TILE_SNAPSHOTS]
    now_epoch_s = int(NOW.timestamp())
    last_week = NOW - timedelta(days=7)
    skewed_ts = NOW - timedelta(days=2)

    def append_snapshots(*rows: tuple) -> None:
        records = [
            dict(zip(("snapshot_id", "epoch_s", "fetched_at"), row)) for row in rows
        ]
        source_table.append(frame(t.TILE_SNAPSHOTS, *records))

    def get_recent_ids() -> list[int]:
        return sorted(
            n for (n,) in values(recent_snapshots(warehouse, NOW), "snapshot_id")
        )

    append_snapshots(
        (1, now_epoch_s - 1, NOW),
        (2, now_epoch_s, NOW),
        (3, now_epoch_s, skewed_ts),
        (4, now_epoch_s, None),
    )
    append_snapshots(
        (5, now_epoch_s - 7 * 86_400, last_week), (6, None, NOW), (7, 10**15, NOW)
    )
    assert get_recent_ids() == [2, 3, 4]

    update_lookups(warehouse, names=["snapshots_by_time"])
    [old_file] = tmp_path.glob(f"**/dt={last_week:%Y-%m-%d}/*.parquet")
    old_file.write_text("Spoilt on purpose, so that opening it fails.")
    assert get_recent_ids() == [2, 3, 4]

    append_snapshots((8, now_epoch_s + 9, NOW - timedelta(days=3)))
    assert get_recent_ids() == [2, 3, 4, 8]
    assert recent_snapshots(warehouse, NOW + timedelta(days=1)).isEmpty()
    source_table.overwrite(
        frame(t.TILE_SNAPSHOTS, {"snapshot_id": 9, "epoch_s": now_epoch_s})
    )
    assert get_recent_ids() == [9]


def test_update_lookups_syncs_copy_with_source_table(warehouse, frame, capsys):
    source_table = warehouse[t.HITS]
    name = "hits_by_aircraft"

    def update_and_count() -> tuple[str, int]:
        [(_, action)] = values(update_lookups(warehouse, names=[name]).rows)
        return action, open_lookup(warehouse, name).matching(["a"]).count()

    def append_hit(hit_id: int) -> None:
        source_table.append(
            frame(t.HITS, {"hit_id": hit_id, "icao24": "a", "ts": at()})
        )

    append_hit(1)
    assert [update_and_count(), update_and_count()] == [("built", 1), ("kept", 1)]
    append_hit(2)
    assert update_and_count() == ("appended", 2)
    append_hit(3)
    with stop_before(warehouse, f"{name}/versions/0000000005"), pytest.raises(Stopped):
        update_and_count()
    assert update_and_count() == ("built", 3)
    source_table.delete(col("hit_id") < 3)
    assert update_and_count() == ("built", 1) and len(obsolete_copies(warehouse)) == 2

    main(["lookup", name, "a", "b", "--warehouse", warehouse.root])
    assert re.search(r"\| +3\| +a\|", capsys.readouterr().out)
