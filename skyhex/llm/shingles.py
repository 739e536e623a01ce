"""Word shingle sets and a global ordering of shingles by ascending frequency."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyhex.llm.arrays import (
    ngram_hashes,
    split_batches,
    sorted_distinct,
    to_utf8_bytes,
    word_hashes,
)

_COUNTER_BLOCKS = 256


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer than ``width`` words produces a single shingle,
    or none if it has no words.
    """
    words = word_hashes(to_utf8_bytes(texts, lower=True))
    shingles = ngram_hashes(words.values, width)
    sets = []
    for start, doc_words in zip(words.bounds.tolist(), words.rows()):
        count = len(doc_words) - width + 1
        doc_shingles = (
            shingles[start : start + count]
            if count > 0
            else ngram_hashes(doc_words, len(doc_words))
        )
        sets.append(sorted_distinct(doc_shingles.view(np.int64)))
    return sets


def unpack_shingle_sets(packed_sets: pa.ChunkedArray) -> list[np.ndarray]:
    """Deserialize a binary column of shingle sets into arrays of 64-bit hashes."""
    return [np.frombuffer(packed, np.int64) for packed in packed_sets.to_pylist()]


def count_shingles(documents: DataFrame, width: int, counter_bits: int) -> np.ndarray:
    """Estimate shingle document frequencies using ``2 ** counter_bits`` hash buckets.

    The result size is independent of the corpus. Bucket collisions make the frequency ordering
    less accurate and produce more candidate pairs, but the join is exact under any ordering.
    """
    n_counters = max(1 << counter_bits, _COUNTER_BLOCKS)

    def serialize_blocks(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if blocks:
            counts = [block.tobytes() for block in blocks.values()]
            yield pa.record_batch({"block": list(blocks), "counts": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_counters, np.int64)
        for batch in split_batches(batches):
            np.add.at(
                counts,
                np.concatenate(shingle_sets(batch["text"], width)) % n_counters,
                1,
            )
        blocks = enumerate(counts.reshape(_COUNTER_BLOCKS, -1))
        return serialize_blocks(
            {block_id: block for block_id, block in blocks if block.any()}
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block_id, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                totals[block_id] = totals.get(block_id, 0) + np.frombuffer(
                    counts.as_buffer(), np.int64
                )
        return serialize_blocks(totals)

    schema = "block long, counts binary"
    block_totals = (
        documents.mapInArrow(count_partition, schema)
        .repartition("block")
        .mapInArrow(merge_counts, schema)
    )
    counters = np.zeros((_COUNTER_BLOCKS, n_counters // _COUNTER_BLOCKS), np.int64)
    for block_id, counts in block_totals.collect():
        counters[block_id] = np.frombuffer(counts, np.int64)
    return np.minimum(counters.ravel() - counters.min(), 0xFFFF).astype(np.uint16)


def argsort_by_frequency(shingles: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Return indices that order shingles by count, then hash. Input must be sorted by hash."""
    return np.argsort(counters[shingles % len(counters)], kind="stable")
