"""Helpers for preparing, deduplicating and filtering document tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", *order_cols: str
) -> DataFrame:
    """Drop null ids and keep the row with the greatest ``order_cols`` (default ``text``) per id.

    Duplicate ids are rare, so the key column is checked first to avoid shuffling text needlessly.
    """
    df = df.filter(col(key).isNotNull())
    if not df.groupBy(key).count().filter("count > 1").count():
        return df
    max_row = max_by(struct("*"), struct(*(order_cols or ["text"])))
    return df.groupBy(key).agg(max_row.alias("winner")).select("winner.*")


def prepare_documents(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per document with non-null ``doc_id`` and ``text``, plus ``extra_cols``."""
    projected = df.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        *extra_cols,
    )
    return deduplicate_by_id(projected, "doc_id", "text", *extra_cols)


def join_by_id(documents: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Sort-merge join a corpus-scale table on ``doc_id``, so the plan is the same at any size."""
    return documents.join(other.hint("merge"), "doc_id", how)


def filter_documents_by_id(df: DataFrame, keep_ids: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is in ``keep_ids``, deduplicated by id, with all columns."""
    packed = deduplicate_by_id(df).select("doc_id", struct("*").alias("row"))
    return join_by_id(packed, keep_ids.select("doc_id"), "left_semi").select("row.*")
