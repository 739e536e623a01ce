"""Text feature extraction for linear quality scoring models."""

import numpy as np
import pyarrow as pa

from skyhex.llm.arrays import (
    RaggedArray,
    ngram_hashes,
    sorted_distinct,
    span_hashes,
    find_spans,
    to_utf8_bytes,
    word_hashes,
)

# One class per ASCII byte, plus one shared by all non-ASCII bytes.
_BYTE_CLASSES = 129
_WORD_BUCKETS = 128
_SHAPE_FEATURES = 7

N_FEATURES = _SHAPE_FEATURES + _BYTE_CLASSES + _WORD_BUCKETS


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per full text: length, repetition, and byte and word frequencies.

    All features lie roughly between 0 and 1, so they need no scaling.
    """
    text = to_utf8_bytes(texts)
    words = word_hashes(text)
    lines = span_hashes(text, *find_spans(text, text.values != ord("\n")))
    n_bytes, n_words, n_lines = (
        np.diff(ragged.bounds) for ragged in (text, words, lines)
    )
    shape_features = [
        np.log1p(n_words) / 10,
        np.log1p(n_bytes / np.maximum(n_words, 1)) / 4,
        np.log1p(n_words / np.maximum(n_lines, 1)) / 10,
        _repeated_ngram_ratio(lines, 1),
        *(_repeated_ngram_ratio(words, n) for n in (1, 2, 4)),
    ]
    byte_features = _sqrt_class_frequencies(
        text, np.minimum(text.values, _BYTE_CLASSES - 1), _BYTE_CLASSES
    )
    word_features = _sqrt_class_frequencies(
        words, (words.values % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
    )
    return np.column_stack([*shape_features, byte_features, word_features])


def _repeated_ngram_ratio(items: RaggedArray, n: int) -> np.ndarray:
    """Return the fraction of each text's n-grams that duplicate an earlier one."""
    ngrams = ngram_hashes(items.values, n)
    counts = np.maximum(np.diff(items.bounds) - n + 1, 0)
    spans = zip(items.bounds.tolist(), counts.tolist())
    n_distinct = [
        len(sorted_distinct(ngrams[start : start + count])) for start, count in spans
    ]
    return (counts - n_distinct) / np.maximum(counts, 1)


def _sqrt_class_frequencies(
    items: RaggedArray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the square root of each class's relative frequency in each text."""
    totals = np.diff(items.bounds)
    flat_indices = items.row_numbers() * n_classes + classes
    counts = np.bincount(flat_indices, minlength=len(totals) * n_classes).reshape(
        -1, n_classes
    )
    return np.sqrt(counts / np.maximum(totals, 1)[:, None])
