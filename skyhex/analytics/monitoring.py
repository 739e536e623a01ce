"""Traffic feed health and weather API budget usage metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_remove,
    array_size,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    lit,
    size,
    sort_array,
    timestamp_seconds,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from skyhex.curation.states import is_late, state_vector_count
from skyhex.functions import clock
from skyhex.functions.vectors import read_vector
from skyhex.operators.keyed import lookup_join
from skyhex.settings import DEFAULTS, Settings


def tile_feed_health(snapshots: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count duplicate, empty and late snapshots and find the longest gap per tile and hour.

    An hour has at most 3,600 distinct seconds, so collecting them into an array is safe. The
    window that computes gaps across hour boundaries then sorts only one row per tile and hour.
    """
    hourly = (
        snapshots.filter(clock.is_epoch_second("epoch_s"))
        .withColumn("ts", timestamp_seconds("epoch_s"))
        .groupBy("tile_id", clock.hour_start("ts").alias("hour_start"))
        .agg(
            count("*").alias("n_snapshots"),
            count_if(state_vector_count() == 0).alias("n_empty"),
            F.sum(state_vector_count()).alias("n_vectors"),
            count_if(is_late(settings.snapshot_window)).alias("n_late"),
            sort_array(collect_set("epoch_s")).alias("seconds"),
        )
    )
    tile_window = Window.partitionBy("tile_id").orderBy("hour_start")
    previous_seconds = concat(array("last_before"), "seconds")
    gaps = zip_with(
        "seconds", previous_seconds, lambda current, previous: current - previous
    )
    return hourly.withColumn(
        "last_before", lag(array_max("seconds")).over(tile_window)
    ).select(
        "tile_id",
        "hour_start",
        "n_snapshots",
        (col("n_snapshots") - size("seconds")).alias("n_repeats"),
        "n_empty",
        "n_vectors",
        "n_late",
        array_max(gaps).alias("max_gap_s"),
    )


def snapshot_contents(snapshots: DataFrame) -> DataFrame:
    """Return vector, aircraft and valid position counts and maximum velocity per tile snapshot."""

    def extract_field(field: str) -> Column:
        return transform("states", lambda vector: read_vector(vector)[field])

    def count_non_null(values: Column) -> Column:
        return zeroifnull(array_size(array_compact(values))).cast("bigint")

    def is_valid(lat: Column, lon: Column) -> Column:
        return lat.between(-90, 90) & lon.between(-180, 180)

    valid_flags = zip_with(extract_field("lat"), extract_field("lon"), is_valid)
    return snapshots.select(
        *("tile_id", "fetched_at", "epoch_s"),
        array_size("states").alias("n_vectors"),
        count_non_null(array_distinct(extract_field("icao24"))).alias("n_aircraft"),
        count_non_null(array_remove(valid_flags, False)).alias("n_valid"),
        count_non_null(array_remove(extract_field("on_ground"), False)).alias(
            "n_on_ground"
        ),
        array_max(extract_field("velocity")).alias("max_velocity"),
    )


def provider_usage_daily(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Report daily API calls, budget exhaustion time and redundant calls for still-fresh cells."""
    budget = settings.requests_per_day
    max_age = settings.queue_max_age
    calls = raw.dropna(subset="fetched_at").withColumn(
        "dt", clock.utc_date("fetched_at")
    )

    # Within a time bucket of length max_age, every call for a cell after the first is redundant,
    # so only the buckets need sorting, not the individual calls.
    buckets = calls.groupBy("cell", "dt", clock.time_bucket("fetched_at", max_age)).agg(
        count("*").alias("n"),
        F.min("fetched_at").alias("first"),
        F.max("fetched_at").alias("last"),
    )
    previous_call = lag("last").over(Window.partitionBy("cell").orderBy("first"))
    is_fresh = clock.micros_between("previous", "first") <= clock.micros(max_age)
    n = col("n")
    n_wasted = when(col("cell").isNull(), 0).when(is_fresh, n).otherwise(n - 1)
    daily_usage = (
        buckets.withColumn("previous", previous_call)
        .withColumn("wasted", n_wasted)
        .groupBy("dt")
        .agg(
            F.sum("n").alias("n_calls"),
            count_distinct("cell").alias("n_cells"),
            F.sum("wasted").alias("n_wasted"),
        )
    )
    return daily_usage.join(_nth_call_time(calls, budget), "dt", "left").select(
        "dt",
        "n_calls",
        "n_cells",
        greatest(col("n_calls") - budget, lit(0)).alias("over_budget"),
        col("fetched_at").alias("exhausted_at"),
        "n_wasted",
    )


def _nth_call_time(calls: DataFrame, n: int) -> DataFrame:
    """Return the ``fetched_at`` of each day's ``n``-th call.

    To avoid sorting every call, use cumulative counts to find the target minute and then the
    timestamp within that minute.
    """

    def find_bucket_at_rank(
        counts: DataFrame, time_col: str, rank: Column
    ) -> DataFrame:
        running_total = F.sum("count").over(Window.partitionBy("dt").orderBy(time_col))
        ranked = counts.withColumn("place", rank - running_total + col("count"))
        return ranked.filter(col("place").between(1, col("count"))).drop("count")

    bucketed = calls.withColumn(
        "minute", clock.time_bucket("fetched_at", timedelta(minutes=1))
    )
    minutes = find_bucket_at_rank(
        bucketed.groupBy("dt", "minute").count(), "minute", lit(n)
    )
    calls_in_minute = lookup_join(bucketed, minutes.drop("dt"), "minute", "inner")
    timestamp_counts = calls_in_minute.groupBy("dt", "place", "fetched_at").count()
    return find_bucket_at_rank(timestamp_counts, "fetched_at", col("place"))
