"""An inverted index from trigrams to documents, and Boolean queries against it."""

from collections.abc import Collection, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from skyhex.llm.arrays import run_starts, split_batches, sorted_distinct, to_utf8_bytes
from skyhex.llm.corpus import prepare_documents
from skyhex.llm.trigram_queries import AllOf, Query, trigrams_in

_SEGMENT_BYTES = 2 << 20


def build_index(
    documents: DataFrame, trigrams: Collection[bytes] | None = None
) -> DataFrame:
    """Build posting lists ``(segment, trigram, doc_ids)`` for the given trigrams (default: all).

    The corpus is indexed in segments of about 2 MB to keep posting lists short even for the most
    frequent trigrams. Segments depend on partitioning, so write the index to a table before
    querying it.
    """
    trigram_ids = (
        slice(None) if trigrams is None else [int.from_bytes(gram) for gram in trigrams]
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[trigram_ids] = True
        for batch in split_batches(batches, size=_SEGMENT_BYTES):
            data, bounds = to_utf8_bytes(batch["text"], lower=True)
            data = data.astype(np.int32)
            doc_ids = batch["doc_id"].to_numpy()
            grams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
            offsets = np.flatnonzero(is_indexed[grams])
            rows = np.searchsorted(bounds, offsets, "right") - 1
            in_bounds = offsets + 3 <= bounds[rows + 1]
            postings = sorted_distinct(
                grams[offsets[in_bounds]].astype(np.int64) << 32 | rows[in_bounds]
            )
            starts = np.flatnonzero(run_starts(postings >> 32))
            posting_doc_ids = doc_ids[postings & 0xFFFFFFFF]
            yield pa.record_batch(
                {
                    "segment": np.full(len(starts), doc_ids[0]),
                    "trigram": (postings[starts] >> 32).astype(np.int32),
                    "doc_ids": pa.ListArray.from_arrays(
                        np.append(starts, len(posting_doc_ids)), posting_doc_ids
                    ),
                }
            )

    schema = "segment long, trigram int, doc_ids array<long>"
    return prepare_documents(documents).mapInArrow(index_partition, schema)


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return ``doc_id`` and the matching query ``names`` for documents that match any query."""
    trigram_ids = sorted(
        map(int.from_bytes, trigrams_in(AllOf(tuple(queries.values()))))
    )
    postings = map_from_entries(collect_list(struct("trigram", "doc_ids"))).alias(
        "postings"
    )
    segments = (
        index.filter(col("trigram").isin(trigram_ids)).groupBy("segment").agg(postings)
    )
    matches = array(
        *(
            struct(lit(name), _matching_doc_ids(query))
            for name, query in queries.items()
        )
    )
    return (
        segments.select(
            inline(matches.cast("array<struct<name: string, ids: array<long>>>"))
        )
        .select("name", explode("ids").alias("doc_id"))
        .groupBy("doc_id")
        .agg(collect_list("name").alias("names"))
    )


def _matching_doc_ids(query: Query) -> Column:
    if isinstance(query, bytes):
        return coalesce(try_element_at("postings", lit(int.from_bytes(query))), array())
    combine = array_intersect if isinstance(query, AllOf) else array_union
    return reduce(combine, map(_matching_doc_ids, query.parts))
