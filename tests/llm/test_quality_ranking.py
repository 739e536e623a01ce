from random import Random

import numpy as np
import pytest

from skyhex.llm.quality_ranking import (
    classify_quality,
    fit_bradley_terry,
    rank_documents,
)
from skyhex.session import create_small_df
from tests.llm.test_text_features import reference_features
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_corpus_df,
    generate_low_quality_text,
    generate_prose,
)

_RANDOM = Random(1)
QUALITY_LABELS = [int(i % 4 > 0) for i in range(400)]
TEXTS = [
    (
        generate_prose(_RANDOM, _RANDOM.randint(40, 400))
        if is_good
        else generate_low_quality_text(_RANDOM, i)
    )
    for i, is_good in enumerate(QUALITY_LABELS)
]


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


def test_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(30_000, 3))
    first_wins = rng.random(30_000) < 1 / (1 + np.exp(-feature_diffs @ true_weights))
    fitted_weights = fit_bradley_terry(
        np.where(first_wins[:, None], feature_diffs, -feature_diffs)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_classifies_held_out_documents(spark):
    label_rows = [
        *enumerate(QUALITY_LABELS[:200]),
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (9999, 0),
    ]
    documents_df = create_corpus_df(spark, [*TEXTS, *EDGE_CASE_TEXTS, TEXTS[301]])
    rows_by_id = index_by_id(
        classify_quality(
            documents_df, create_labels_df(spark, label_rows), pass_mark=0.3
        )
    )
    assert (
        np.mean(
            [
                rows_by_id[doc_id]["predicted"] == QUALITY_LABELS[doc_id]
                for doc_id in range(200, 400)
            ]
        )
        >= 0.97
    )
    for row in rows_by_id.values():
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    assert rows_by_id[max(rows_by_id)]["score"] == rows_by_id[301]["score"]


def test_threshold_is_quantile_of_all_scores(spark):
    labels_df = create_labels_df(spark, enumerate(QUALITY_LABELS[:100]))
    rows_by_id = index_by_id(
        classify_quality(
            create_corpus_df(spark, TEXTS), labels_df, drop_share=0.6, max_examples=20
        )
    )
    assert sum(1 - row["predicted"] for row in rows_by_id.values()) == pytest.approx(
        240, abs=3
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("given, predicted", [([], 1), ([(1, 1)], 1), ([(0, 0)], 0)])
def test_prediction_is_constant_when_a_label_class_is_missing(spark, given, predicted):
    rows_by_id = index_by_id(
        classify_quality(
            create_corpus_df(spark, TEXTS[:8]), create_labels_df(spark, given)
        )
    )
    assert {row["predicted"] for row in rows_by_id.values()} == {predicted}


def test_ranks_documents_from_preferences_without_labels(spark):
    rng = Random(2)
    texts = [generate_prose(rng, 200) + " ###" * n for n in range(0, 120, 2)]
    pairs = [
        (winner, loser)
        for winner in range(0, 60, 2)
        for loser in range(winner + 2, 60, 6)
    ]
    preferences_df = create_small_df(
        spark, [*pairs, (1, 777), (None, 3)], "winner_id long, loser_id long"
    )
    rows_by_id = index_by_id(
        rank_documents(create_corpus_df(spark, texts), preferences_df)
    )
    held_out_ids = range(1, 60, 2)
    assert (
        np.corrcoef(
            held_out_ids, [rows_by_id[doc_id]["strength"] for doc_id in held_out_ids]
        )[0, 1]
        < -0.9
    )


def test_strengths_minimize_pairwise_loss(spark):
    rng = Random(3)
    texts = [text or "" for text in [*TEXTS[:40], *EDGE_CASE_TEXTS]]
    pairs = [tuple(rng.sample(range(40), 2)) for _ in range(300)]
    preferences_df = create_small_df(spark, pairs, "winner_id long, loser_id long")
    rows_by_id = index_by_id(
        rank_documents(create_corpus_df(spark, texts), preferences_df)
    )
    strengths = np.array(
        [rows_by_id[doc_id]["strength"] for doc_id in range(len(texts))]
    )

    features = np.array([reference_features(text) for text in texts])
    feature_diffs = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    # Logistic loss has curvature at most 1/4, so steps preconditioned with this fixed Hessian
    # bound always decrease the loss.
    hessian_bound = feature_diffs.T @ feature_diffs / (4 * len(pairs)) + 1e-5 * np.eye(
        features.shape[1]
    )
    preconditioner = np.linalg.inv(hessian_bound)
    weights = np.zeros(features.shape[1])
    for _ in range(500):
        residuals = 1 / (1 + np.exp(feature_diffs @ weights))
        weights += preconditioner @ (
            residuals @ feature_diffs / len(pairs) - 1e-5 * weights
        )
    assert strengths == pytest.approx(features @ weights, abs=0.01)


def test_rejects_lowest_ranked_documents(spark):
    labels_df = create_labels_df(spark, enumerate(QUALITY_LABELS[:100]))
    rows_by_id = index_by_id(
        classify_quality(create_corpus_df(spark, TEXTS), labels_df, drop_share=0.25)
    )
    ranked = sorted(rows_by_id.values(), key=lambda row: row["strength"])
    assert [row["predicted"] for row in ranked] == [0] * 100 + [1] * 300
    assert [row["score"] for row in ranked] == sorted(row["score"] for row in ranked)
