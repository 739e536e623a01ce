"""Tests for warehouse table reads, writes, compaction and versioning."""

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from skyhex.sources.files import HadoopFileSystem
from skyhex.sources.versions import TableVersion
from skyhex.sources.warehouse import Warehouse
from skyhex.tables import HITS, WEATHER_RAW, Table
from tests.compare import values
from tests.rows import as_arrow, at

MINUTES_PER_DAY = 24 * 60


def hit(icao24: str, minutes: float, weather: str = "old") -> dict:
    return {"icao24": icao24, "ts": at(minutes), "cell": "c", "weather": weather}


def make_raw_weather_row(cell: str, minutes: float | None) -> dict:
    return {"cell": cell, "fetched_at": None if minutes is None else at(minutes)}


def test_missing_table_reads_as_empty_and_create_preserves_existing_rows(
    warehouse, frame
):
    hits = warehouse[HITS]
    assert not hits.exists() and hits.read().columns == list(HITS.columns)
    hits.append(frame(HITS, hit("a", 0)))
    hits.create()
    assert hits.exists() and hits.read().count() == 1


def test_append_assigns_ids_above_high_water_mark(warehouse, frame, tmp_path):
    frame(HITS, hit("a", 0) | {"hit_id": 700}).write.parquet(str(tmp_path / "given"))
    hits = warehouse[HITS]
    hits.create(starting_from=str(tmp_path / "given"))
    hits.delete(lit(True))
    hits.append(frame(HITS, hit("b", 0), hit("c", -90)))
    hits.append(frame(HITS, hit("d", 0)))
    ids = dict(values(hits.read(), "icao24", "hit_id"))
    assert ({ids["b"], ids["c"]}, ids["d"]) == ({701, 702}, 703)


def test_upsert_rewrites_only_matched_files_and_preserves_snapshot_isolation(
    spark, warehouse, frame
):
    hits = warehouse[HITS]
    hits.append(frame(HITS, hit("a", 0), hit("a", 0), hit("b", 0), hit("a", -90)))
    before_df, (matched_file,) = hits.read(), hits.read(since=at(0)).inputFiles()
    assert hits.upsert(frame(HITS, hit("a", 0, "new"))) == 1

    assert values(hits.read(), "icao24", "weather") == [
        ("a", "new"),
        ("a", "old"),
        ("b", "old"),
    ]
    assert set(before_df.inputFiles()) - set(hits.read().inputFiles()) == {matched_file}
    assert values(spark.read.parquet(*hits.read().inputFiles())) == values(hits.read())
    assert before_df.count() == 4


def test_upsert_preserves_unmatched_files_in_same_directory(spark, frame, tmp_path):
    table_spec = replace(HITS, layout=(), rows_per_file=1)
    hits = Warehouse(spark, str(tmp_path / "odd name+%41é"))[table_spec]
    hits.append(frame(HITS, *(hit(icao24, 0) for icao24 in "abc")))
    original_files = set(hits.read().inputFiles())
    for n_upserts, icao24 in enumerate("ab", 1):
        hits.upsert(frame(HITS, hit(icao24, 0, "new")))
        assert len(original_files - set(hits.read().inputFiles())) == n_upserts
    assert values(hits.read(), "icao24", "weather") == [
        ("a", "new"),
        ("b", "new"),
        ("c", "old"),
    ]


def test_inserts_do_not_rewrite_files_until_compaction(warehouse, frame):
    hits = warehouse[HITS]
    for icao24 in "abc":
        hits.upsert(frame(HITS, hit(icao24, 0), hit(icao24, -90)))
    uncompacted_df = hits.read()
    assert len(uncompacted_df.inputFiles()) == 6

    assert [hits.consolidate(before=at(0)) for _ in range(2)] == [3, 0]
    assert len(hits.read().inputFiles()) == 4
    assert values(hits.read()) == values(uncompacted_df)


def test_repeated_upserts_leave_one_file(warehouse, frame):
    table = warehouse[WEATHER_RAW]
    table.append(
        frame(
            WEATHER_RAW,
            make_raw_weather_row("a", -30),
            make_raw_weather_row("earlier that day", -200),
        )
    )
    for payload in "xy":
        table.upsert(
            frame(WEATHER_RAW, make_raw_weather_row("a", -30) | {"payload": payload})
        )
    assert len(table.read(since=at(-30)).inputFiles()) == 1
    assert values(table.read(), "cell", "payload") == [
        ("a", "y"),
        ("earlier that day", None),
    ]


def test_upsert_distinguishes_imported_files_with_same_basename(
    warehouse, frame, tmp_path
):
    for icao24 in "ab":
        (tmp_path / "given" / icao24).mkdir(parents=True)
        pq.write_table(
            as_arrow(HITS, [hit(icao24, 0)]), tmp_path / "given" / icao24 / "0.parquet"
        )
    warehouse[HITS].create(starting_from=str(tmp_path / "given"))
    warehouse[HITS].upsert(frame(HITS, hit("a", 0, "new")))
    assert values(warehouse[HITS].read(), "icao24", "weather") == [
        ("a", "new"),
        ("b", "old"),
    ]


def test_time_range_read_prunes_partitions(warehouse, frame):
    hits = warehouse[HITS]
    hits.append(
        frame(
            HITS, hit("a", 0), hit("b", -5), hit("c", -90), hit("d", -MINUTES_PER_DAY)
        )
    )
    recent_df = hits.read(since=at(0))
    assert values(recent_df, "icao24") == [("a",)] and len(recent_df.inputFiles()) == 1


@pytest.mark.parametrize("adopted", [False, True])
def test_delete_before_preserves_rest_of_day_and_null_timestamps(
    warehouse, frame, tmp_path, adopted
):
    df = frame(
        WEATHER_RAW,
        make_raw_weather_row("a", -2 * MINUTES_PER_DAY),
        make_raw_weather_row("b", -200),
        make_raw_weather_row("c", -30),
        make_raw_weather_row("d", None),
    )
    table = warehouse[WEATHER_RAW]
    if adopted:
        df.write.parquet(str(tmp_path / "given"))
        table.create(starting_from=str(tmp_path / "given"))
    else:
        table.append(df)

    assert table.delete_before(at(-30)) == 2
    assert values(table.read(), "cell") == [("c",), ("d",)]
    table.append(frame(WEATHER_RAW, make_raw_weather_row("late", -200)))
    assert table.delete(col("fetched_at").isNull()) == 1
    assert values(table.read(), "cell") == [("c",), ("late",)]


def test_failed_write_leaves_table_unchanged(warehouse, frame):
    hits = warehouse[HITS]
    hits.append(frame(HITS, hit("a", 0)))
    with pytest.raises(PySparkException, match="disk full"):
        hits.overwrite(hits.read().withColumn("weather", raise_error("disk full")))
    assert values(hits.read(), "icao24", "weather") == [("a", "old")]


def test_task_retries_do_not_duplicate_rows_or_ids_or_inflate_counts(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    table = warehouse[
        Table("numbers", {"row_id": "bigint", "id": "bigint"}, ("id",), "row_id")
    ]
    df = spark.range(50_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert table.append(df) == 50_000
    assert sorted(values(table.read(), "row_id")) == [(n,) for n in range(1, 50_001)]


def test_two_writers_cannot_save_the_same_version(spark, tmp_path):
    TableVersion(1).save(HadoopFileSystem(spark), str(tmp_path))
    with pytest.raises(FileExistsError):
        TableVersion(1, last_id=5).save(HadoopFileSystem(spark), str(tmp_path))


def test_latest_returns_highest_version(spark, tmp_path):
    for version in range(1, 12):
        TableVersion(version).save(HadoopFileSystem(spark), str(tmp_path))
        assert (
            TableVersion.latest(HadoopFileSystem(spark), str(tmp_path)).number
            == version
        )


def test_copy_excluding_obsolete_folders_preserves_rows(
    spark, warehouse, frame, tmp_path
):
    hits = warehouse[HITS]
    hits.append(frame(HITS, hit("a", 0), hit("b", -90)))
    hits.append(frame(HITS, hit("c", 0)))
    hits.consolidate()
    hits.upsert(frame(HITS, hit("a", 0, "new")))
    obsolete_folders = {
        Path(folder.removeprefix("file:")) for folder in warehouse.obsolete_folders()
    }
    assert len(obsolete_folders) == 3

    def ignore_obsolete(folder: str, names: list[str]) -> list[str]:
        return [name for name in names if Path(folder, name) in obsolete_folders]

    shutil.copytree(tmp_path / "warehouse", tmp_path / "copy", ignore=ignore_obsolete)
    copied_df = Warehouse(spark, str(tmp_path / "copy"))[HITS].read()
    assert values(copied_df) == values(hits.read())
    assert all("/copy/" in path for path in copied_df.inputFiles())
