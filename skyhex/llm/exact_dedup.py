"""Exact deduplication by sorting texts and comparing adjacent rows."""

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    explode,
    lit,
    lower,
    regexp_replace,
    sha2,
    size,
    substring,
    trim,
)

from skyhex.llm.corpus import prepare_documents, filter_documents_by_id
from skyhex.llm.staging import stage

_SPLITTER_BYTES = 64


def fold_case_and_spaces(text: Column) -> Column:
    """Normalise text by collapsing whitespace, trimming and lowercasing."""
    return lower(trim(regexp_replace(text, r"(?U)\s+", " ")))


def group_copies(
    documents: DataFrame,
    *,
    normalize: Callable[[Column], Column] | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Group documents whose normalised texts are byte-for-byte identical.

    Returns one row per document with ``doc_id``, ``keep_id`` (the smallest or largest id in its
    group), ``group_size``, ``kept`` and ``text_sha256``. Null and empty texts form one group. Null
    ids, duplicate ids and extra columns follow the conventions of :mod:`skyhex.llm`.

    Spark samples partition boundaries, range-partitions the rows and sorts each partition, spilling
    as needed. The partition key is a text prefix, with the digest and id as tie-breakers. This keeps
    the sample small regardless of text length and spreads skewed groups across partitions. Equality
    is always determined by comparing full texts.
    """
    agg_fn, array_fn = {"smallest": (F.min, array_min), "largest": (F.max, array_max)}[
        keep
    ]
    text = normalize(col("text")) if normalize else col("text")
    sorted_docs = (
        prepare_documents(documents)
        .select("doc_id", coalesce(text, lit("")).cast("binary").alias("content"))
        .withColumn("head", substring("content", 1, _SPLITTER_BYTES))
        .withColumn("text_sha256", sha2("content", 256))
        .repartitionByRange("head", "text_sha256", "doc_id")
        .sortWithinPartitions("head", "text_sha256", "content")
        .drop("head")
    )
    schema = "doc_ids array<long>, text_sha256 string, open_content binary"
    runs = stage(sorted_docs.mapInArrow(_group_equal_runs, schema)).withColumns(
        {"keep_id": array_fn("doc_ids"), "group_size": size("doc_ids").cast("long")}
    )

    boundary_runs = runs.filter(col("open_content").isNotNull())
    totals = boundary_runs.groupBy("open_content").agg(
        agg_fn("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    # Avoid a broadcast join: full texts can be far larger in memory than on disk.
    totals = stage(totals).hint("merge")
    merged_runs = boundary_runs.drop("keep_id", "group_size").join(
        totals, "open_content"
    )
    return (
        runs.filter(col("open_content").isNull())
        .unionByName(merged_runs)
        .select(
            explode("doc_ids").alias("doc_id"), "keep_id", "group_size", "text_sha256"
        )
        .withColumn("kept", col("doc_id") == col("keep_id"))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def drop_exact_duplicates(documents: DataFrame, **options: object) -> DataFrame:
    """Keep one document per :func:`group_copies` group, preserving all columns."""
    return filter_documents_by_id(
        documents, group_copies(documents, **options).filter("kept")
    )


def _group_equal_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive identical texts.

    The first and last runs of a batch may continue in another batch or partition. Only these
    boundary runs retain their content, which is the join key used to merge them later.
    """
    for batch in filter(len, batches):
        content = batch["content"]
        is_new_run = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        starts = np.flatnonzero(np.concatenate([[True], is_new_run]))
        is_interior = np.ones(len(starts), bool)
        is_interior[[0, -1]] = False
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(
                    np.append(starts, len(batch)), batch["doc_id"]
                ),
                "text_sha256": batch["text_sha256"].take(starts),
                "open_content": content.take(pa.array(starts, mask=is_interior)),
            }
        )
