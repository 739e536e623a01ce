"""Tests for splitting tile snapshots into size-limited chunks."""

from collections import Counter
from itertools import chain

import pytest
from pyspark.sql.functions import col, explode, size, spark_partition_id

from skyhex import tables as t
from skyhex.curation.states import (
    pack_tile_chunks,
    pack_tile_snapshots,
    states_from_snapshots,
)
from skyhex.jobs.traffic import collect_tile_chunks, collect_tile_snapshots
from skyhex.plans.folder import NOW, read_tables
from skyhex.settings import Settings
from tests.compare import values
from tests.rows import at

TILE = {"tile_id": "a", "lat_min": 0.0, "lon_min": 0.0, "lat_max": 2.0, "lon_max": 2.0}


def crowd(
    n_aircraft: int, minute: float = 0, first_id: int = 0, lat: float = 1.0
) -> list[dict]:
    position = {"ts": at(minute), "lat": lat, "lon": 1.0}
    return [
        position | {"state_id": first_id + n, "icao24": f"{n:06x}"}
        for n in range(n_aircraft)
    ]


def count_vectors(snapshots_df) -> Counter:
    rows = snapshots_df.select("tile_id", "epoch_s", explode("states")).collect()
    return Counter((tile_id, epoch_s, *vector) for tile_id, epoch_s, vector in rows)


def aircraft_by_chunk(chunks_df) -> list[set]:
    return [{vector[0] for vector in row.states} for row in chunks_df.collect()]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_chunks_contain_same_vectors_as_unchunked_snapshots(spark, request, folder):
    states_df, tiles_df = read_tables(
        spark, request.getfixturevalue(folder), t.STATES, t.TILES
    )
    chunks_df = pack_tile_chunks(states_df, tiles_df, NOW, 1)
    assert count_vectors(chunks_df) == count_vectors(
        pack_tile_snapshots(states_df, tiles_df, NOW)
    )
    assert set(map(len, aircraft_by_chunk(chunks_df))) == {1}
    assert set(Counter(values(chunks_df, "tile_id", "epoch_s", "chunk")).values()) == {
        1
    }


def test_large_snapshot_is_distributed_across_partitions(spark, frame):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    input_dfs = frame(t.STATES, *crowd(3000)), frame(t.TILES, TILE)
    chunks_df = pack_tile_chunks(
        *(session.createDataFrame(df.toArrow()) for df in input_dfs), NOW, 20
    )
    partition_sizes = Counter()
    for partition_id, chunk_size in chunks_df.select(
        spark_partition_id(), size("states")
    ).collect():
        assert chunk_size <= 20
        partition_sizes[partition_id] += chunk_size
    assert partition_sizes.total() == 3000 and max(partition_sizes.values()) < 3000 / 4


def test_chunk_collection_preserves_states_and_is_idempotent(warehouse, frame):
    half_a_second_later = crowd(40, 1 / 120, first_id=100, lat=1.5)
    states_df = frame(
        t.STATES, *crowd(40), *crowd(40), *half_a_second_later, *crowd(2, -1, 200)
    )
    job_args = warehouse, states_df, frame(t.TILES, TILE), NOW
    chunks_df = collect_tile_chunks(*job_args, Settings(aircraft_per_chunk=3)).rows
    assert max(map(len, aircraft_by_chunk(chunks_df))) <= 3
    assert len(list(chain(*aircraft_by_chunk(chunks_df)))) == 42
    assert values(chunks_df.filter(col("epoch_s") == at(-1).timestamp()), "chunk") == [
        (0,)
    ]

    snapshots_df = collect_tile_snapshots(*job_args).rows
    actual, expected = (
        values(states_from_snapshots(df)) for df in (chunks_df, snapshots_df)
    )
    assert actual == expected and len(actual) == 42
    assert collect_tile_chunks(*job_args, Settings(aircraft_per_chunk=1)).counts == {
        "written": 0
    }


def test_rejects_zero_chunk_size(frame):
    with pytest.raises(ValueError, match="room"):
        pack_tile_chunks(frame(t.STATES), frame(t.TILES), NOW, 0)
