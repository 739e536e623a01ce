"""Read files that each contain a single JSON array of documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)

from skyhex.functions.json_text import parse_json_strict
from skyhex.functions.values import with_pushdown_barrier
from skyhex.operators.keyed import anti_join, first_per_key
from skyhex.session import create_small_df


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one row of ``file_id``, ``file_name`` and UTF-8 ``body``.

    ``file_name`` is the full path, so it is unique across directories. ``.gz`` files are
    decompressed. ``file_id`` is parsed from a leading number and dash, as in ``17-towns.json``,
    and is otherwise null. Empty files are included. Each file is loaded as a single value,
    so read large ones with :func:`~skyhex.sources.json_ranges.read_json_slices`.
    """
    text_df = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    bodies_df = text_df.select(
        *file_metadata_columns("_metadata.file_path"), col("value").alias("body")
    )

    # Scans skip zero-length files, but they must appear in the report of rejected files.
    binary_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    non_empty_files_df = binary_df.filter("length > 0").select(
        *file_metadata_columns("_metadata.file_path")
    )
    empty_files_df = (
        list_files(spark, path)
        .select(*file_metadata_columns("uri"))
        .subtract(non_empty_files_df)
    )
    return bodies_df.union(empty_files_df.withColumn("body", lit("")))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``uri`` of every file that Spark lists under ``path``, including empty files."""
    uris = spark.read.option("recursiveFileLookup", True).text(path).inputFiles()
    return create_small_df(spark, [(uri,) for uri in uris], "uri string")


def file_metadata_columns(uri_col: str) -> list[Column]:
    """Derive ``file_id`` and ``file_name`` from a URI, normalised so scans and listings agree."""
    file_name = regexp_replace(
        url_decode(replace(uri_col, lit("+"), lit("%2B"))), ":/+", ":/"
    )
    file_id = regexp_extract(substring_index(file_name, "/", -1), r"\A([0-9]+)-", 1)
    return [file_id.try_cast("bigint").alias("file_id"), file_name.alias("file_name")]


def explode_json_objects(files_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode each ``body`` into one row per object, with its array index ``pos`` and ``document``.

    The document is a struct of the named fields as variants. Non-object elements are skipped. A
    body that is not a well-formed JSON array produces a single row with ``readable`` set to false.
    """
    document_schema = "struct<" + ", ".join(f"{name}: variant" for name in fields) + ">"
    return (
        files_df.withColumn(
            "elements",
            with_pushdown_barrier(parse_json_strict("body", "array<variant>")),
        )
        .withColumn("readable", col("elements").isNotNull())
        .select("*", posexplode_outer("elements").alias("pos", "element"))
        .withColumn("document", col("element").try_cast(document_schema))
        .filter(col("document").isNotNull() | ~col("readable"))
        .drop("body", "elements", "element")
    )


def merge_file_slices(objects_df: DataFrame) -> DataFrame:
    """Merge per-slice :func:`explode_json_objects` output as if each file had been parsed whole.

    One unreadable slice makes its whole file unreadable. ``objects_df`` is read more than once.
    """
    file_key = ["file_id", "file_name"]
    is_readable = col("readable")
    unreadable_df = first_per_key(
        objects_df.filter(~is_readable), file_key, "first_pos"
    )
    reindexed_df = objects_df.withColumn(
        "pos", (col("first_pos") + col("pos")).cast("int")
    )
    return (
        anti_join(reindexed_df, unreadable_df, file_key)
        .union(unreadable_df)
        .drop("first_pos")
    )
