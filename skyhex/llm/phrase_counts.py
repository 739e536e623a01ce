"""Exact counts of all frequent phrases, using dynamic itemset counting (Brin et al., 1997).

The corpus is split into shards that are scanned round-robin; the paper calls each scan a *stop*.
Single words are counted from the first scan. An n-word phrase becomes active once its (n-1)-word
prefix and suffix have both reached the threshold, and is then counted for exactly one full cycle.
Phrases of all lengths are therefore counted concurrently, and most long ones are pruned.

Tasks look up active phrases in a fixed-size broadcast table, which records for each hash slot when
a phrase in that slot first reached the threshold. A hash collision can only activate a phrase
early. It is still counted for one full cycle, keyed by its text, so counts remain exact.

Counters are pre-aggregated per batch and shuffled as packed rows keyed by language and hash bucket.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyhex.llm.arrays import (
    RaggedArray,
    binary_array,
    lengths_to_offsets,
    ngram_hashes,
    run_starts,
    split_batches,
    find_spans,
    to_utf8_bytes,
    word_hashes,
)
from skyhex.llm.corpus import prepare_documents
from skyhex.llm.staging import StagingArea, stage

UNKNOWN_LANGUAGE = "und"

# Delimiters split text into segments that phrases cannot span. Spaces and tabs also separate words.
_IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IS_WORD_BYTE = ~(_IS_PHRASE_DELIMITER | np.isin(np.arange(256), list(b" \t")))

_NEVER = 255
# Bytes of input text per aggregation bucket and per counting batch.
_BUCKET_BYTES = _SLICE_BYTES = 4 << 20
_BITS_PER_BITMAP = 32768

# Phrases are newline-terminated. ``reached`` lists the slots of phrases that are frequent so far.
_PACKED_SCHEMA = pa.schema(
    {"lang": pa.string(), "bucket": pa.int64()}
    | dict.fromkeys(("phrases", "counts", "last_stops"), pa.binary())
)
_MERGED_SCHEMA = _PACKED_SCHEMA.append(pa.field("reached", pa.list_(pa.int64())))


def frequent_phrases(
    documents: DataFrame,
    *,
    max_words: int = 3,
    min_count: int = 10,
    n_shards: int = 3,
    slot_bits: int = 23,
) -> DataFrame:
    """Find phrases of up to ``max_words`` words occurring at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase`` and ``count``, including overlapping occurrences. The empty phrase
    holds the language's total word count. ASCII letters are lowercased, spaces and tabs separate
    words, and phrases never span a line break or any of ``.,;:!?``.

    A null ``lang`` becomes ``und``. Null and empty texts are ignored; long texts are not truncated.
    Missing ids, duplicate ids and extra columns are handled as in the rest of :mod:`skyhex.llm`.
    Neither ``n_shards`` nor ``slot_bits``, which sizes the broadcast table (one byte per slot and
    phrase length), affects the result.
    """
    if min(max_words, min_count, n_shards) < 1 or max_words * n_shards >= _NEVER:
        raise ValueError(
            f"The sizes must be positive, and max_words * n_shards below {_NEVER}."
        )
    spark = documents.sparkSession
    texts = prepare_documents(documents, "lang").select(
        coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang"),
        "text",
        octet_length("text").alias("size"),
        pmod(F.hash("doc_id"), lit(n_shards)).alias("shard"),
    )
    ready_at = np.full((max_words - 1, 1 << slot_bits), _NEVER, np.uint8)

    with StagingArea(spark) as staging:
        shards = staging.stage(
            texts.sortWithinPartitions("shard", "lang"), by=["shard"]
        )
        n_buckets = (shards.agg(F.sum("size")).first()[0] or 0) // _BUCKET_BYTES + 1
        counters, scan_index, last_scan_index = None, 0, n_shards - 1
        while scan_index <= last_scan_index:
            ready_at_broadcast = spark.sparkContext.broadcast(ready_at)
            scan = _ShardScan(
                scan_index, n_shards, min_count, n_buckets, ready_at_broadcast
            )
            counters = scan.run(shards, counters, staging)
            ready_at_broadcast.destroy()
            newly_frequent = _frequent_slot_mask(counters, ready_at.shape) & (
                ready_at == _NEVER
            )
            if newly_frequent.any():
                ready_at[newly_frequent], last_scan_index = (
                    scan_index + 1,
                    scan_index + n_shards,
                )
            scan_index += 1
        return stage(
            counters.mapInArrow(
                _unpack_counts, "lang string, phrase string, count long"
            )
        )


class _Counters(NamedTuple):
    """Phrases of one language, with their counts and the last scan of each one's counting cycle."""

    phrases: pa.Array
    counts: np.ndarray
    last_stops: np.ndarray

    @staticmethod
    def unpack(rows: pa.Table | pa.RecordBatch) -> "_Counters":
        text, counts, last_stops = (
            b"".join(rows[name].to_pylist()) for name in _Counters._fields
        )
        data = np.frombuffer(text, np.uint8)
        phrases = binary_array(
            data, np.append(0, np.flatnonzero(data == ord("\n")) + 1)
        )
        return _Counters(
            phrases, np.frombuffer(counts, "i8"), np.frombuffer(last_stops, "u1")
        )

    def pack(self, bounds: np.ndarray) -> list[pa.Array]:
        """Serialize the counters into three binary columns, split into rows at ``bounds``."""
        text = to_utf8_bytes(self.phrases)
        numeric_columns = (
            binary_array(column, bounds * column.itemsize) for column in self[1:]
        )
        return [binary_array(text.values, text.bounds[bounds]), *numeric_columns]

    def take(self, indices: np.ndarray) -> "_Counters":
        return _Counters(*(column.take(indices) for column in self))

    def added_up(self) -> "_Counters":
        encoded = self.phrases.dictionary_encode()
        codes = encoded.indices.to_numpy()
        size = len(encoded.dictionary)
        counts = np.zeros(size, np.int64)
        last_stops = np.zeros(size, np.uint8)
        np.add.at(counts, codes, self.counts)
        last_stops[codes] = self.last_stops
        return _Counters(encoded.dictionary, counts, last_stops)


@dataclass(frozen=True)
class _ShardScan:
    """A counting pass over one shard."""

    number: int
    n_shards: int
    min_count: int
    n_buckets: int
    ready_at: Broadcast

    def run(
        self,
        shards: DataFrame,
        previous_counters: DataFrame | None,
        staging: StagingArea,
    ) -> DataFrame:
        """Scan the shard, stage the updated counters and discard ``previous_counters``."""
        shard = shards.where(col("shard") == self.number % self.n_shards).select(
            "lang", "text"
        )
        partial_counts = shard.mapInArrow(
            self._count, from_arrow_schema(_PACKED_SCHEMA)
        )
        if previous_counters is not None:
            partial_counts = partial_counts.union(
                previous_counters.select(_PACKED_SCHEMA.names)
            )
        buckets = partial_counts.groupBy("lang", "bucket")
        merged = buckets.applyInArrow(
            lambda bucket: self._merge(bucket), from_arrow_schema(_MERGED_SCHEMA)
        )
        counters = staging.stage(merged)
        if previous_counters is not None:
            staging.discard(previous_counters)
        return counters

    def _count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=_SLICE_BYTES):
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for counters, hashes in self._active_phrases(
                    to_utf8_bytes(texts, lower=True), lang
                ):
                    yield self._in_buckets(lang, counters, hashes)

    def _active_phrases(
        self, text: RaggedArray, lang: str
    ) -> Iterator[tuple[_Counters, np.ndarray]]:
        """Yield the counters and hashes of the active phrases for each phrase length."""
        words, segment_ids = _tokenize_with_piece_ids(text)
        codes = words.indices.to_numpy()
        vocabulary = words.dictionary
        token_hashes = word_hashes(to_utf8_bytes(vocabulary)).values[codes]
        if self.number < self.n_shards:
            total = [np.array([len(codes)]), np.array([self.n_shards - 1], np.uint8)]
            yield _Counters(pa.array([b"\n"]), *total), np.zeros(1, np.uint64)

        ready_at = self.ready_at.value
        first_scans = np.zeros(len(codes), np.uint8)
        for length in range(1, len(ready_at) + 2):
            hashes = ngram_hashes(token_hashes, length)
            is_active = (first_scans <= self.number) & (
                first_scans > self.number - self.n_shards
            )
            starts = np.flatnonzero(
                is_active & (segment_ids[: len(hashes)] == segment_ids[length - 1 :])
            )
            if len(starts):
                starts, counts = _count_distinct_phrases(codes, starts, length)
                word_columns = (
                    vocabulary.take(codes[starts + offset]) for offset in range(length)
                )
                phrases = pc.binary_join_element_wise(*word_columns, b" ")
                terminated_phrases = pc.binary_join_element_wise(phrases, b"", b"\n")
                yield _Counters(
                    terminated_phrases,
                    counts,
                    first_scans[starts] + (self.n_shards - 1),
                ), hashes[starts]
            if length <= len(ready_at):
                phrase_ready_at = ready_at[length - 1][self._slots(hashes, lang)]
                first_scans = np.maximum(phrase_ready_at[:-1], phrase_ready_at[1:])

    def _in_buckets(
        self, lang: str, counters: _Counters, hashes: np.ndarray
    ) -> pa.RecordBatch:
        buckets = (hashes % self.n_buckets).astype(np.min_scalar_type(self.n_buckets))
        order = np.argsort(buckets, kind="stable")
        starts = np.flatnonzero(run_starts(buckets[order]))
        keys = [[lang] * len(starts), buckets[order[starts]].astype(np.int64)]
        packed = counters.take(order).pack(np.append(starts, len(order)))
        return pa.record_batch([*keys, *packed], schema=_PACKED_SCHEMA)

    def _merge(self, bucket: pa.Table) -> pa.Table:
        """Aggregate a bucket's counters and prune those that end their cycle below the threshold."""
        counters = _Counters.unpack(bucket).added_up()
        lang = bucket["lang"][0].as_py()
        is_frequent = counters.counts >= self.min_count
        retained = counters.take(
            np.flatnonzero(is_frequent | (counters.last_stops > self.number))
        )

        active_frequent_phrases = counters.phrases.filter(
            is_frequent & (counters.last_stops >= self.number)
        )
        words = word_hashes(to_utf8_bytes(active_frequent_phrases))
        frequent_slots = [np.zeros(0, np.int64)]
        for length, slots in enumerate(self.ready_at.value, 1):
            starts = words.bounds[:-1][np.diff(words.bounds) == length]
            hashes = ngram_hashes(words.values, length)[starts]
            frequent_slots.append((length - 1) * len(slots) + self._slots(hashes, lang))
        keys = [[lang], bucket["bucket"][:1]]
        packed = retained.pack(np.array([0, len(retained.counts)]))
        return pa.table(
            [*keys, *packed, [np.concatenate(frequent_slots)]], schema=_MERGED_SCHEMA
        )

    def _slots(self, hashes: np.ndarray, lang: str) -> np.ndarray:
        mask = self.ready_at.value.shape[1] - 1
        return (hashes.view(np.int64) ^ zlib.crc32(lang.encode())) & mask


def _tokenize_with_piece_ids(
    text: RaggedArray,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words of all texts in order, along with each word's segment id."""
    in_word = _IS_WORD_BYTE.take(text.values)
    starts, ends = find_spans(text, in_word)
    words = binary_array(text.values[in_word], lengths_to_offsets(ends - starts))
    segment_bounds = np.sort(
        np.append(np.flatnonzero(_IS_PHRASE_DELIMITER.take(text.values)), text.bounds)
    )
    return words.dictionary_encode(), np.searchsorted(segment_bounds, starts, "right")


def _count_distinct_phrases(
    codes: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first position and count of each distinct phrase beginning at ``starts``."""
    word_columns = {
        f"word_{offset}": codes[starts + offset] for offset in range(length)
    }
    groups = pa.table({"at": starts, **word_columns}).group_by(
        list(word_columns), use_threads=False
    )
    aggregated = groups.aggregate([("at", "min"), ("at", "count")])
    return aggregated["at_min"].to_numpy(), aggregated["at_count"].to_numpy()


def _frequent_slot_mask(counters: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Return a mask of the slots with a frequent phrase, collected as fixed-size bitmaps."""
    slots = counters.select(explode("reached").alias("slot"))
    bitmaps = slots.groupBy(expr(f"slot div {_BITS_PER_BITMAP}")).agg(
        bitmap_construct_agg(col("slot") % _BITS_PER_BITMAP)
    )
    size = shape[0] * shape[1]
    blocks = np.zeros((size // _BITS_PER_BITMAP + 1, _BITS_PER_BITMAP // 8), np.uint8)
    for block_index, bitmap in bitmaps.collect():
        blocks[block_index] = np.frombuffer(bitmap, np.uint8)
    return (
        np.unpackbits(blocks, count=size, bitorder="little").view(bool).reshape(shape)
    )


def _unpack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "phrases"):
        counters = _Counters.unpack(batch)
        yield pa.record_batch(
            {
                "lang": batch["lang"].take(
                    to_utf8_bytes(batch["last_stops"]).row_numbers()
                ),
                "phrase": pc.binary_slice(counters.phrases, 0, -1).view(pa.string()),
                "count": counters.counts,
            }
        )
