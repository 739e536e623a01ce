"""Tests for the command-line interface."""

import json

import pytest

from skyhex import tables as t
from skyhex.cli import main
from skyhex.jobs.lookups import update_lookups
from skyhex.plans.folder import NOW
from skyhex.sources.warehouse import Warehouse
from skyhex.streaming.weather import REFRESH_REQUESTS
from tests.compare import values
from tests.rows import at, payload, vector, write_data_dir


def test_end_to_end_from_landing_to_report(spark, tmp_path, capsys):
    cell = "hx6:0:0"
    landing_dir = tmp_path / "landed"
    warehouse_dir = str(tmp_path / "warehouse")
    (landing_dir / "city_files").mkdir(parents=True)
    city = {"id": 1, "country": "US", "coord": {"lat": 0, "lon": 0}}
    (landing_dir / "city_files" / "towns.json").write_text(json.dumps([city]))
    state = {"icao24": "a", "latitude": 0.0, "longitude": 0.0}
    snapshot = {"epoch_s": int(at(-25).timestamp()), "states": [vector("a", "0", "0")]}
    rows_by_table = {
        t.WEATHER_RESPONSES: [
            {"response_id": 1, "cell": cell, "status": 200, "body": payload()}
        ],
        t.REGION_SNAPSHOTS: [{"snapshot_id": 1, "ts": at(-1), "states": [state]}],
        t.TILE_SNAPSHOTS: [snapshot],
    }
    write_data_dir(landing_dir, rows_by_table, only_given=True)
    now_args = ["--now", NOW.isoformat()]

    main(["init", "--warehouse", warehouse_dir])
    path_args = ["--warehouse", warehouse_dir, "--landed", str(landing_dir)]
    main(["job", "full_refresh", *path_args, *now_args, "--set", "snapshot_window=30"])
    assert json.loads(capsys.readouterr().out) == {"steps_run": 8}

    main(
        [
            "plan",
            "weather_mix",
            "--data",
            warehouse_dir,
            *now_args,
            "--output",
            str(tmp_path / "mix"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "mix"))) == [("Clear", 1, 1, 100.0)]
    main(["stream", "states", *path_args])
    query = "SELECT count(*) || ' state' FROM aircraft_states WHERE cell = :cell"
    main(["sql", query, "--data", warehouse_dir, "--bind", f"cell={cell}"])
    assert " 1 state|" in capsys.readouterr().out

    main(["stream", "refresh_requests", "--warehouse", warehouse_dir])
    assert values(Warehouse(spark, warehouse_dir)[REFRESH_REQUESTS].read()) == [
        (cell, at(-25), 1)
    ]
    with pytest.raises(SystemExit, match="twice"):
        main(["stream", "weather_mix", "--warehouse", warehouse_dir])


def test_load_recent_states_prunes_old_partitions(spark, frame, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    main(["init", "--warehouse", warehouse_dir])
    warehouse = Warehouse(spark, warehouse_dir)
    last_week = at(-7 * 24 * 60)
    snapshots = [
        {
            "epoch_s": int(ts.timestamp()),
            "fetched_at": ts,
            "states": [vector(icao24, "0", "0")],
        }
        for icao24, ts in (("old", last_week), ("new", at(-5)))
    ]
    warehouse[t.TILE_SNAPSHOTS].append(
        frame(t.TILE_SNAPSHOTS, *snapshots).drop("snapshot_id")
    )
    update_lookups(warehouse, names=["snapshots_by_time"])
    [old_file] = tmp_path.glob(f"**/dt={last_week:%Y-%m-%d}/*.parquet")
    old_file.write_text("Spoilt on purpose, so that opening it fails.")

    path_args = ["--warehouse", warehouse_dir, "--landed", warehouse_dir]
    main(["job", "load_recent_states", *path_args, "--now", NOW.isoformat()])
    assert json.loads(capsys.readouterr().out) == {"appended": 1}
    assert values(warehouse[t.STATES].read(), "icao24") == [("new",)]


def test_missing_warehouse_is_not_created(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["job", "compact_hits", "--warehouse", str(tmp_path / "typo")])
    assert list(tmp_path.iterdir()) == []


def test_rejects_unknown_setting(capsys):
    with pytest.raises(SystemExit):
        main(["job", "compact_hits", "--warehouse", "w", "--set", "colour=blue"])
    assert "no setting colour" in capsys.readouterr().err
