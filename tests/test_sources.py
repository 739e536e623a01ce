"""Tests for file sources, exports, SQL statements and session configuration."""

import gzip
import json
import traceback
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from skyhex.jobs.cities import load_city_list
from skyhex.session import CHECKPOINT_SETTING, get_shared_dir, apply_session_defaults
from skyhex.sources.column_folders import ColumnPartitionedDataset
from skyhex.sources.export_runs import ExportRuns
from skyhex.sources.json_arrays import read_json_files
from skyhex.sources.parquet import TimePartitionedDataset
from skyhex.sources.sql import run_statement
from skyhex.tables import HITS, WEATHER_CURRENT
from tests.compare import assert_same_rows, values
from tests.rows import as_arrow, at


def hit(icao24: str, minutes: float) -> dict:
    return {"icao24": icao24, "ts": at(minutes)}


def test_reads_plain_gzipped_and_empty_json_files(spark, tmp_path):
    (tmp_path / "more files").mkdir()
    (tmp_path / "more files" / "7-a.json").write_text('[\n"é"]', "utf-8")
    (tmp_path / "b c.json.gz").write_bytes(gzip.compress('["町"]'.encode()))
    (tmp_path / "9-empty.json").touch()
    assert values(read_json_files(spark, str(tmp_path))) == [
        (7, f"file:{tmp_path}/more files/7-a.json", '[\n"é"]'),
        (9, f"file:{tmp_path}/9-empty.json", ""),
        (None, f"file:{tmp_path}/b c.json.gz", '["町"]'),
    ]


def test_load_city_list_deduplicates_ids_across_files_with_same_name(
    spark, warehouse, tmp_path
):
    for subdir in "ab":
        (tmp_path / "lists" / subdir).mkdir(parents=True)
        body = json.dumps([{"id": 1, "name": subdir}, {"id": 2, "name": subdir}])
        (tmp_path / "lists" / subdir / "city.list.json").write_text(body)
    result = load_city_list(warehouse, read_json_files(spark, str(tmp_path / "lists")))
    assert result.counts == {"loaded": 2, "rejected_files": 0, "repeated_ids": 2}
    assert values(result.rows, "id", "name") == [(1, "a"), (2, "a")]


def test_replace_hours_preserves_other_partitions_and_sorts_each_file(
    spark, frame, tmp_path
):
    dataset = TimePartitionedDataset(spark, str(tmp_path / "hits"), HITS)
    dataset.replace_hours(frame(HITS, hit("gone", 0), hit("stays", -30)))
    dataset.replace_hours(frame(HITS, hit("c", 3), hit("a", 1), hit("b", 2)))

    assert values(dataset.read().filter("icao24 > 'b'"), "icao24", "dt", "hour") == [
        ("c", "2025-03-12", "00"),
        ("stays", "2025-03-11", "23"),
    ]
    (output_file,) = (tmp_path / "hits" / "dt=2025-03-12" / "hour=00").glob("*.parquet")
    assert pq.ParquetFile(output_file).read()["icao24"].to_pylist() == ["a", "b", "c"]


def test_append_absent_creates_no_duplicates_after_interrupted_write(
    spark, frame, tmp_path
):
    dataset = TimePartitionedDataset(spark, str(tmp_path / "hits"), HITS)
    dataset.append_absent(frame(HITS, hit("a", 0)))
    uncommitted_dir = (
        tmp_path / "hits/_temporary/0/task_1_0001_m_000000/dt=2025-03-12/hour=00"
    )
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(as_arrow(HITS, [hit("b", 0)]), uncommitted_dir / "part-0.parquet")

    dataset.append_absent(frame(HITS, hit("a", 0), hit("b", 0)))
    assert values(dataset.read(), "icao24") == [("a",), ("b",)]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "by", [[], ["icao24"], ["ts", "lat", "icao24"], list(HITS.columns)]
)
def test_partition_values_get_distinct_directories_and_round_trip(
    spark, frame, tmp_path, by
):
    icao24_values = [
        "US",
        "us",
        "US ",
        "",
        None,
        "007",
        "7",
        "a/b=c%",
        "..",
        "町",
        "x" * 300,
        "x" * 301,
    ]
    icao24_values += ["__HIVE_DEFAULT_PARTITION__", "\0"]
    hits_df = frame(
        HITS, *(hit(icao24, 0) | {"lat": float("nan")} for icao24 in icao24_values)
    )
    path = tmp_path / "-".join(["by", *by])
    dataset = ColumnPartitionedDataset(spark, str(path), hits_df.schema, by)
    for _ in range(2):
        dataset.replace(hits_df)
    assert_same_rows(values(dataset.read()), values(hits_df))
    files = path.glob("".join(f"{column}=*/" for column in by) + "*.parquet")
    assert len({file.parent for file in files}) == (len(icao24_values) if by else 1)


def test_replace_overwrites_only_matching_partitions(spark, frame, tmp_path):
    hits_df = frame(HITS, hit("US", 0), hit("", 0), hit(None, 0))
    dataset = ColumnPartitionedDataset(
        spark, str(tmp_path / "hits"), hits_df.schema, ["icao24"]
    )
    dataset.replace(hits_df)
    dataset.replace(frame(HITS, hit("", 1)))
    assert values(dataset.read(), "icao24", "ts") == [
        ("", at(1)),
        (None, at(0)),
        ("US", at(0)),
    ]
    assert (tmp_path / "hits" / "icao24=US").is_dir()


def test_reads_only_latest_export_run(spark, frame, tmp_path):
    runs = ExportRuns(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no exported run"):
        runs.newest()

    runs.write(
        "20250312_001000", WEATHER_CURRENT, frame(WEATHER_CURRENT, {"cell": "new"})
    )
    runs.write(
        "20250311_230000", WEATHER_CURRENT, frame(WEATHER_CURRENT, {"cell": "old"})
    )
    assert values(runs.read(runs.newest(), WEATHER_CURRENT), "cell") == [("new",)]

    runs.write("20250313_000000", HITS, frame(HITS))
    with pytest.raises(
        FileNotFoundError, match="20250313_000000 .* lacks weather_current"
    ):
        runs.read(runs.newest(), WEATHER_CURRENT)
    with pytest.raises(ValueError, match="not a run id"):
        runs.write("../elsewhere", HITS, frame(HITS))


def test_sql_parameter_binding_prevents_injection(spark, frame):
    tables = {"flight_hits": frame(HITS, hit("a", 0), hit("a", -1), hit("b", 0))}
    statement = "SELECT icao24 FROM flight_hits WHERE icao24 = :who AND ts >= :start"
    parameters = {"who": "a", "start": at(0).replace(tzinfo=None)}
    assert values(run_statement(spark, statement, tables, parameters)) == [("a",)]
    # A simulated SQL injection attempt must be treated as a literal value.
    assert run_statement(
        spark, statement, tables, {"who": "' OR ''='", "start": at(0)}
    ).isEmpty()


def test_shared_dir_uses_session_config_without_local_fallback_on_cluster():
    def mock_cluster_session(conf: dict) -> Mock:
        return Mock(
            conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
        )

    assert (
        get_shared_dir(mock_cluster_session({CHECKPOINT_SETTING: "hdfs:/shared/"}))
        == "hdfs:/shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(mock_cluster_session({}))


def test_session_defaults_do_not_override_explicit_settings(spark):
    session = spark.newSession()
    conf_key = "spark.sql.parquet.outputTimestampType"
    session.conf.set(conf_key, "INT96")
    assert apply_session_defaults(session).conf.get(conf_key) == "INT96"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
