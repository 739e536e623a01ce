"""A quality classifier trained on pairwise document preferences.

In the Bradley-Terry model every document has a *strength*, here a linear function of its text
features, and one is preferred to another with probability ``sigmoid(difference in strength)``.
Preferences only determine the ranking, so the decision threshold is set at a corpus quantile.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    rint,
    xxhash64,
)

from skyhex.llm.arrays import split_batches
from skyhex.llm.corpus import prepare_documents
from skyhex.llm.staging import stage
from skyhex.llm.text_features import N_FEATURES, text_features
from skyhex.session import create_small_df

# Strengths are clipped to [-32, 32] and binned by 1/256, so at most 16,385 bins are collected.
_STEPS_PER_UNIT, _MAX_STRENGTH = 256, 32


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    drop_share: float | None = None,
    pass_mark: float = 0.5,
    max_examples: int = 5000,
) -> DataFrame:
    """Train on ``labels``, preferring ``quality`` 1 to 0, and score every document.

    Returns ``doc_id``, ``score`` between 0 and 1, ``predicted`` (1 if ``score >= pass_mark``) and
    ``strength``. Scores are calibrated so that ``pass_mark`` falls at the ``drop_share`` quantile
    of all documents, which defaults to the estimated low-quality fraction. Training uses at most
    ``max_examples`` documents per label.

    Scores depend only on the full text, so identical texts get the same prediction; null is treated
    as empty. Null or conflicting labels and labels for unknown documents are ignored. Ranking needs
    both classes: if one is missing, all documents pass, unless every label is 0. See
    :mod:`skyhex.llm` for how null ids, duplicate ids and extra columns are handled.
    """
    documents = prepare_documents(documents)
    labels = stage(_filter_valid_labels(labels, documents))
    preferences = preferences_from_labels(labels, max_examples=max_examples)
    strengths = stage(
        _score_documents(documents, _fit_weights(documents, preferences.collect()))
    )
    threshold = _quantile_threshold(strengths, labels, drop_share)

    log_odds = col("strength") - threshold + math.log(pass_mark / (1 - pass_mark))
    scored = strengths.withColumn("score", 1 / (1 + exp(-log_odds)))
    predicted = (col("score") >= pass_mark).cast("int").alias("predicted")
    return scored.select("doc_id", "score", predicted, "strength")


def rank_documents(
    documents: DataFrame, preferences: DataFrame, *, max_pairs: int = 20_000
) -> DataFrame:
    """Train on ``(winner_id, loser_id)`` pairs and return ``doc_id`` and ``strength`` per document.

    Training uses at most ``max_pairs``, sampled by hash. Pairs with unknown documents are ignored.
    """
    documents = prepare_documents(documents)
    pairs = preferences.select("winner_id", "loser_id").dropna()
    sample = pairs.orderBy(xxhash64("winner_id", "loser_id")).limit(max_pairs).collect()
    return _score_documents(documents, _fit_weights(documents, sample))


def preferences_from_labels(
    labels: DataFrame, *, max_examples: int = 5000, pairs_per_example: int = 4
) -> DataFrame:
    """Sample up to ``max_examples`` documents per class and pair each with a few from the other."""
    positives, negatives = (
        labels.filter(col("quality") == quality)
        .select("doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
        .collect()
        for quality in (1, 0)
    )
    pairs = {
        (
            positives[i % len(positives)].doc_id,
            negatives[(i + offset) % len(negatives)].doc_id,
        )
        for i in range(
            max(len(positives), len(negatives)) if positives and negatives else 0
        )
        for offset in range(pairs_per_example)
    }
    return create_small_df(
        labels.sparkSession, sorted(pairs), "winner_id long, loser_id long"
    )


def fit_bradley_terry(differences: np.ndarray, penalty: float = 1e-5) -> np.ndarray:
    """Fit weights that minimise the mean logistic loss on winner-minus-loser feature rows.

    Uses Newton's method with step halving. The ridge ``penalty`` keeps the weights finite on
    separable data.
    """
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, -differences @ w).mean() + penalty / 2 * w @ w

    for _ in range(50 if n_pairs else 0):
        error_probs = _sigmoid(-differences @ weights)
        gradient = penalty * weights - error_probs @ differences / n_pairs
        scaled = (
            differences * np.sqrt(error_probs * (1 - error_probs) / n_pairs)[:, None]
        )
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(n_features), gradient
        )
        if gradient @ step < 1e-10:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _filter_valid_labels(labels: DataFrame, documents: DataFrame) -> DataFrame:
    binary_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    mean_labels = binary_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    return mean_labels.filter("quality IN (0, 1)").join(
        documents, "doc_id", "left_semi"
    )


def _fit_weights(documents: DataFrame, pairs: list[tuple[int, int]]) -> np.ndarray:
    """Collect the features for a bounded list of pairs and fit the weights on the driver."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            packed = [
                row.tobytes() for row in text_features(batch["text"]).astype(np.float32)
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": packed})

    ids = [(doc_id,) for doc_id in {doc_id for pair in pairs for doc_id in pair}]
    training_ids = broadcast(
        create_small_df(documents.sparkSession, ids, "doc_id long")
    )
    examples = documents.join(training_ids, "doc_id", "left_semi")
    rows = examples.mapInArrow(featurize, "doc_id long, features binary").collect()
    features = {doc_id: np.frombuffer(packed, np.float32) for doc_id, packed in rows}
    valid = [
        (winner, loser)
        for winner, loser in pairs
        if winner in features and loser in features
    ]
    differences = [
        features[winner] - features[loser] for winner, loser in sorted(valid)
    ]
    return fit_bradley_terry(np.array(differences, np.float64).reshape(-1, N_FEATURES))


def _score_documents(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            # Unlike a matrix product, this sum rounds identically at any row position in the batch.
            strength = (text_features(batch["text"]) * weights).sum(axis=1)
            yield pa.record_batch({"doc_id": batch["doc_id"], "strength": strength})

    return documents.mapInArrow(score_batches, "doc_id long, strength double")


def _quantile_threshold(
    strengths: DataFrame, labels: DataFrame, drop_share: float | None
) -> float:
    """Return the strength at the ``drop_share`` quantile, as closely as ties allow."""
    clipped = greatest(least("strength", lit(_MAX_STRENGTH)), lit(-_MAX_STRENGTH))
    histogram = (
        strengths.join(labels, "doc_id", "left")
        .groupBy(rint(clipped * _STEPS_PER_UNIT) / _STEPS_PER_UNIT)
        .agg(count("*"), count("quality"), count_if(col("quality") == 0))
        .collect()
    )
    if not histogram:
        return 0.0
    bins, counts, label_counts, negative_counts = np.array(sorted(histogram)).T
    if drop_share is None:
        drop_share = _estimate_low_quality_share(
            bins, counts, label_counts, negative_counts.sum()
        )
    cdf = np.concatenate([[0], np.cumsum(counts)]) / counts.sum()
    thresholds = np.concatenate(
        [bins[:1] - 1, (bins[:-1] + bins[1:]) / 2, bins[-1:] + 1]
    )
    return float(thresholds[np.abs(cdf - drop_share).argmin()])


def _estimate_low_quality_share(
    bins: np.ndarray, counts: np.ndarray, label_counts: np.ndarray, n_negatives: float
) -> float:
    """Estimate the low-quality fraction of the corpus, which may differ from the labelled set's.

    Uses bisection to find the strength at which a document is expected to outrank ``n_negatives``
    labelled documents, and returns the fraction of the corpus that it is expected to outrank.
    """
    low = -2.0 * _MAX_STRENGTH
    high = 2.0 * _MAX_STRENGTH
    for _ in range(40):
        mid = (low + high) / 2
        below_target = label_counts @ _sigmoid(mid - bins) < n_negatives
        low, high = (mid, high) if below_target else (low, mid)
    return counts @ _sigmoid(low - bins) / counts.sum()


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
