"""Transform raw weather payloads into current weather, history and typed observations."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from skyhex.functions import clock
from skyhex.functions.payload import (
    MEASUREMENTS,
    is_standard_units,
    to_kelvin,
    to_metres_per_second,
    with_payload_fields,
)
from skyhex.operators.keyed import first_per_key, lookup_join, with_match_flag
from skyhex.tables import WEATHER_HISTORY

# The ``verdict`` values that flag a raw row for investigation.
REJECTION_REASONS = ("incomplete", "bad_payload", "other_units", "orphan")


def fresh_weather(current: DataFrame, now: datetime, max_age: timedelta) -> DataFrame:
    """Filter current weather to rows that are at most ``max_age`` old."""
    return current.filter(clock.since("last_updated", now - max_age))


def fresh_fields(
    current: DataFrame, now: datetime, max_age: timedelta, *fields: str
) -> DataFrame:
    """Extract payload fields from fresh current weather, with ``cell`` and ``weather_ts``."""
    fresh = with_payload_fields(fresh_weather(current, now, max_age), *fields)
    return fresh.select("cell", col("last_updated").alias("weather_ts"), *fields)


def observations(history: DataFrame, *fields: str) -> DataFrame:
    """Extract the given payload fields from history rows and drop the much larger payload."""
    return (with_payload_fields(history, *fields) if fields else history).drop(
        "weather"
    )


def deduplicate_observations(history: DataFrame, *fields: str) -> DataFrame:
    """Like :func:`observations`, but deduplicate by cell and timestamp.

    The last ingested row is kept, since it is treated as a correction of the earlier ones.
    """
    return first_per_key(
        observations(history, *fields), WEATHER_HISTORY.key, desc("history_id")
    )


def typed_observations(raw: DataFrame) -> DataFrame:
    """Parse each raw row into a label, measurements in standard units and a ``parsed`` flag."""
    fields = ("parsed", "label", *MEASUREMENTS)
    return (
        with_payload_fields(raw, *fields, payload="payload")
        .withColumn("temp_k", to_kelvin("temp_k", "units"))
        .withColumn("wind_ms", to_metres_per_second("wind_ms", "units"))
        .select("doc_id", "cell", "fetched_at", *fields)
    )


def latest_documents_for_cells(raw: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the latest raw row for each ``cell`` in ``cells``. Null timestamps rank as oldest.

    Each task shuffles at most one row per cell, and the join reuses the partitioning from
    deduplicating both sides. Spark would push a semi join below the deduplication and shuffle
    every payload.
    """
    target_cells = cells.select("cell").distinct().hint("merge")
    return latest_document_per_cell(raw).join(target_cells, "cell").select(*raw.columns)


def latest_document_per_cell(raw: DataFrame) -> DataFrame:
    """Return the latest raw row per cell, breaking ties by the highest ``doc_id``."""
    return first_per_key(raw, "cell", desc("fetched_at"), desc("doc_id"))


def current_weather_updates(
    raw: DataFrame, current: DataFrame, now: datetime
) -> DataFrame:
    """Build an update, with a ``parsed`` flag, from the latest raw row of each cell in ``current``.

    There is no fallback to an older row if the latest is malformed. A null ``fetched_at`` defaults
    to ``now``.
    """
    latest = with_payload_fields(
        latest_documents_for_cells(raw, current), "parsed", payload="payload"
    )
    return latest.select(
        "cell",
        coalesce("fetched_at", clock.timestamp_literal(now)).alias("last_updated"),
        col("payload").alias("weather"),
        "doc_id",
        "parsed",
    )


def filter_newer_updates(updates: DataFrame, current: DataFrame) -> DataFrame:
    """Keep the updates that are newer than the stored weather for their cell.

    If ``current`` tracks its source ``doc_id``, the higher ``doc_id`` breaks a timestamp tie.
    """
    doc_id = col("doc_id") if "doc_id" in current.columns else lit(None)
    stored = current.select(
        "cell", col("last_updated").alias("_time"), doc_id.alias("_source")
    )
    is_same_time = col("last_updated") == col("_time")
    is_newer = (
        col("_time").isNull()
        | (col("last_updated") > col("_time"))
        | (is_same_time & (col("doc_id") > col("_source")))
    )
    return updates.join(stored, "cell").filter(is_newer).select(*updates.columns)


def validate_for_history(
    raw: DataFrame, history: DataFrame, current: DataFrame
) -> DataFrame:
    """Validate raw rows for the history table, returning their ``doc_id``, key and ``verdict``.

    ``verdict`` is the first of ``REJECTION_REASONS`` that applies, ``present`` if the key already
    exists in the history, or null if the row can be appended.
    """
    flagged = with_payload_fields(raw, "parsed", payload="payload")
    flagged = with_match_flag(flagged, current, "cell", "has_parent")
    flagged = with_match_flag(flagged, history, WEATHER_HISTORY.key, "is_present")
    verdict = (
        when(col("cell").isNull() | col("fetched_at").isNull(), "incomplete")
        .when(~col("parsed"), "bad_payload")
        .when(~is_standard_units("units"), "other_units")
        .when(~col("has_parent"), "orphan")
        .when(col("is_present"), "present")
    )
    return flagged.select("doc_id", *WEATHER_HISTORY.key, verdict.alias("verdict"))


def resolve_history_duplicates(validated: DataFrame) -> DataFrame:
    """Mark the last valid row per key as ``appended`` and earlier valid rows as ``superseded``."""
    duplicate_keys = (
        validated.filter(col("verdict").isNull())
        .groupBy(*WEATHER_HISTORY.key)
        .agg(F.max("doc_id").alias("last_doc_id"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    outcome = when(col("doc_id") < col("last_doc_id"), "superseded").otherwise(
        "appended"
    )
    return (
        lookup_join(validated, duplicate_keys, WEATHER_HISTORY.key)
        .withColumn("verdict", coalesce("verdict", outcome))
        .select(*validated.columns)
    )
