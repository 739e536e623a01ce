"""Read the traffic provider's raw JSON documents: ``{bbox_id, fetched_at, time, states}``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from skyhex.functions.json_text import parse_json_strict
from skyhex.functions.values import with_pushdown_barrier

# State vectors mix strings, numbers, booleans and lists, so each element is read as a string.
DOCUMENT_SCHEMA = "struct<bbox_id: string, fetched_at: timestamp, time: bigint, states: array<array<string>>>"


def read_documents(
    spark: SparkSession, path: str, *, one_per_file: bool = False
) -> DataFrame:
    """Read the documents under ``path`` as ``file_name`` and ``text``, one per line by default."""
    raw_df = spark.read.option("recursiveFileLookup", True).text(
        path, wholetext=one_per_file
    )
    documents_df = raw_df.select("_metadata.file_path", "value").toDF(
        "file_name", "text"
    )
    return documents_df.filter(col("text").rlike(r"\S"))


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Parse each document into tile snapshot columns and a ``malformed`` flag.

    A document is malformed unless it is a single JSON object whose fields match the schema or are
    null. Timestamps without an offset are read as UTC. Only malformed documents keep their ``text``.
    """
    parsed_df = documents_df.withColumn(
        "document", with_pushdown_barrier(parse_json_strict("text", DOCUMENT_SCHEMA))
    )
    document = col("document")
    return parsed_df.select(
        "file_name",
        document.isNull().alias("malformed"),
        when(document.isNull(), col("text")).alias("text"),
        document["bbox_id"].alias("tile_id"),
        document["fetched_at"].alias("fetched_at"),
        document["time"].alias("epoch_s"),
        document["states"].alias("states"),
    )
