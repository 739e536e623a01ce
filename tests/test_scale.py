"""Tests for physical plan properties that determine scalability on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from skyhex.analytics.monitoring import provider_usage_daily
from skyhex.curation.weather import latest_documents_for_cells
from skyhex.operators.keyed import lookup_join, semi_join
from skyhex.plans import catalog
from skyhex.plans.folder import read_table
from skyhex.session import checkpoint, apply_session_defaults
from skyhex.settings import Settings
from skyhex.sources.parquet import repartition_for_write
from skyhex.tables import BY_HOUR, HITS, WEATHER_RAW
from tests.work import get_physical_plan

PLANS = catalog.all_plans()


@pytest.fixture
def cluster_like(spark):
    """Return a session with auto-broadcast disabled and 64 KB AQE size and skew thresholds."""
    session = spark.newSession()
    for key, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "64k",
        "adaptive.coalescePartitions.minPartitionSize": "64k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "shuffle.partitions": "50",
        "maxMetadataStringLength": "1000",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    return apply_session_defaults(session)


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = (
        df.select(spark_partition_id(), *df.columns).toArrow().column(0).value_counts()
    )
    counts = partition_sizes.field("counts").to_pylist()
    return max(counts) / sum(counts)


@pytest.mark.parametrize(
    "name",
    [
        "city_weather_traffic",
        "flight_legs",
        "interpolate_temperature",
        "match_coverage",
        "nearest_city_per_cell",
        "neighbor_weather_join",
        "provider_usage_daily",
        "snapshots_to_weather_mix",
        "standard_hexagon_ids",
        "tile_weather_mix",
        "weather_exposure_episodes",
        "weather_mix",
        "weather_spells",
    ],
)
def test_plan_has_no_broadcast_cartesian_product_or_python_udf(
    cluster_like, sample_dir, name
):
    plan = get_physical_plan(PLANS[name](cluster_like, sample_dir))
    assert not re.search("Broadcast|Cartesian|Python|Pandas|Arrow", plan)


@pytest.mark.parametrize("name", ["interpolate_temperature", "parse_weather_payloads"])
def test_each_payload_is_parsed_once(cluster_like, sample_dir, name):
    assert (
        get_physical_plan(PLANS[name](cluster_like, sample_dir)).count("from_json(")
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(cluster_like, sample_dir):
    plan = get_physical_plan(PLANS["top_callsigns"](cluster_like, sample_dir))
    assert "GreaterThanOrEqual(ts," in plan
    assert "ReadSchema: struct<callsign:string,ts:timestamp>" in plan


def test_nearest_join_deduplicates_map_side_and_partitions_by_cell_and_slice(
    cluster_like, sample_dir
):
    plan = get_physical_plan(PLANS["nearest_weather_join"](cluster_like, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert re.search(r"hashpartitioning\(cell#\d+, _slice#", plan)
    assert not re.search(
        r"hashpartitioning\(cell#\d+, \d+\)|SinglePartition|weather#", plan
    )


def test_lookup_join_splits_skewed_key_across_partitions(cluster_like):
    skewed_df = cluster_like.range(600_000, numPartitions=20).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS k", "xxhash64(id) AS value"
    )
    assert (
        largest_partition_share(
            lookup_join(skewed_df, skewed_df.groupBy("k").count(), "k")
        )
        < 0.1
    )


def test_semi_join_with_checkpointed_changes_scans_table_once(cluster_like, sample_dir):
    hits_df = read_table(cluster_like, sample_dir, HITS)
    ids_df = hits_df.select("hit_id")
    joined_df = hits_df.join(ids_df, "hit_id").join(ids_df, "hit_id")

    def get_semi_join_plan(changes_df: DataFrame) -> str:
        return get_physical_plan(
            semi_join(hits_df.where("ts >= '2025-03-11'"), changes_df, HITS.key)
        )

    assert "bloom_filter_agg" not in get_semi_join_plan(checkpoint(joined_df))
    # Control case: Bloom filters are enabled, and the size estimate of Spark's built-in
    # checkpoint is large enough to trigger one.
    assert "bloom_filter_agg" in get_semi_join_plan(joined_df.checkpoint())


def test_skewed_hour_partition_is_written_by_many_tasks(cluster_like):
    skewed_df = cluster_like.range(600_000, numPartitions=20).selectExpr(
        "timestamp_seconds(if(id % 2 = 0, 0, id)) AS ts", "xxhash64(id) AS value"
    )
    assert (
        largest_partition_share(repartition_for_write(skewed_df, "ts", BY_HOUR)) < 0.1
    )


def test_provider_usage_plan_is_independent_of_request_budget(cluster_like, sample_dir):
    def get_normalized_plan(budget: int) -> str:
        raw_df = read_table(cluster_like, sample_dir, WEATHER_RAW)
        plan = get_physical_plan(
            provider_usage_daily(raw_df, Settings(requests_per_day=budget))
        )
        return re.sub(r"\d+", "", plan)

    assert get_normalized_plan(900) == get_normalized_plan(100_000)


def test_latest_documents_are_deduplicated_map_side_and_shuffled_once(
    cluster_like, sample_dir
):
    raw_df, hits_df = (
        read_table(cluster_like, sample_dir, table) for table in (WEATHER_RAW, HITS)
    )
    plan = get_physical_plan(latest_documents_for_cells(raw_df, hits_df))
    assert plan.count("Exchange") == 2
    assert re.search(
        r"Exchange hashpartitioning\(cell.*\n.*WindowGroupLimit.*Partial", plan
    )
