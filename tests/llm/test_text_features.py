import math
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from skyhex.llm.arrays import to_utf8_bytes, word_hashes
from skyhex.llm.text_features import N_FEATURES, text_features
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_low_quality_text,
    generate_prose,
    split_words,
)


def repeated_ngram_ratio(items, n):
    ngrams = [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]
    return 1 - len(set(ngrams)) / len(ngrams) if ngrams else 0


def sqrt_class_frequencies(classes, n_classes):
    counts = Counter(classes)
    return [
        math.sqrt(counts[class_id] / max(len(classes), 1))
        for class_id in range(n_classes)
    ]


def reference_features(text):
    encoded = text.encode()
    words = split_words(text)
    lines = [*filter(None, text.split("\n"))]
    buckets = [
        word_hashes(to_utf8_bytes(pa.array([word]))).values.item() % 128
        for word in words
    ]
    return [
        math.log1p(len(words)) / 10,
        math.log1p(len(encoded) / max(len(words), 1)) / 4,
        math.log1p(len(words) / max(len(lines), 1)) / 10,
        repeated_ngram_ratio(lines, 1),
        *(repeated_ngram_ratio(words, n) for n in (1, 2, 4)),
        *sqrt_class_frequencies([min(byte, 128) for byte in encoded], 129),
        *sqrt_class_frequencies(buckets, 128),
    ]


def test_batch_features_match_per_text_reference():
    rng = Random(1)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_low_quality_text(rng, noise_type) for noise_type in range(5)
    ]
    texts += ["".join(rng.choices("ab \n", k=rng.randrange(30))) for _ in range(100)]
    texts.append(generate_prose(rng, 500))
    actual = text_features(pa.array(["left out", *texts])[1:])
    assert actual.shape == (len(texts), N_FEATURES)
    for text, features in zip(texts, actual):
        assert features == pytest.approx(reference_features(text)), repr(text)
