"""Batches of text as flat NumPy arrays, for work inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class RaggedArray(NamedTuple):
    """Sequences laid end to end: number ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    def row_numbers(self) -> np.ndarray:
        """For every value, the number of its sequence."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``size`` bytes of a column, plus one row."""
    for batch in batches:
        if batch.num_rows:
            ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(ends // size)) + 1
            for start, stop in pairwise([0, *cuts.tolist(), batch.num_rows]):
                yield batch.slice(start, stop - start)


def to_utf8_bytes(texts: pa.Array, *, lower: bool = False) -> RaggedArray:
    """The bytes of the texts, with A to Z in lower case if asked."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return RaggedArray(
        _LOWER_CASE.take(values) if lower else values, bounds - bounds[0]
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive byte offsets, without copying them."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def list_array(rows: Sequence[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]), np.concatenate(rows)
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """A mask of the values that differ from the one before them."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def find_spans(text: RaggedArray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each unbroken stretch of ``inside`` bytes starts and ends. None joins two texts."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    seams = text.bounds[(text.bounds > 0) & (text.bounds < len(inside))]
    first[seams], last[seams - 1] = inside[seams], inside[seams - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_spans(text: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """The byte ranges of the words, which ASCII white space separates."""
    data = text.values
    return find_spans(text, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def span_hashes(text: RaggedArray, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
    """A 64-bit hash of each non-empty byte range, taken eight bytes at a time, by text."""
    padded = np.concatenate([text.values, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(text.values), "<u8", padded, strides=(1,))
    lanes = (ends - starts + 7) >> 3
    firsts = lengths_to_offsets(lanes)
    at = np.repeat(starts - 8 * firsts[:-1], lanes) + 8 * np.arange(firsts[-1])
    left = np.repeat(ends, lanes) - at
    content = eights[at] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
    mixed = mix64(mix64(content) + left.astype(np.uint64) * GOLDEN_RATIO_64)
    return RaggedArray(
        np.add.reduceat(mixed, firsts[:-1]), np.searchsorted(starts, text.bounds)
    )


def word_hashes(text: RaggedArray) -> RaggedArray:
    return span_hashes(text, *word_spans(text))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every ``n`` consecutive word hashes."""
    count = max(len(words) - n + 1, 0) if n else 0
    hashes = np.zeros(count, np.uint64)
    for offset in range(n):
        hashes *= GOLDEN_RATIO_64
        hashes += words[offset : offset + count]
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values
