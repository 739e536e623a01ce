import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from skyhex.llm.quality_rules import RULES, Rule, fit_label_model, judge_quality
from skyhex.llm.text_signals import text_signals
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_corpus_df,
    generate_low_quality_text,
    generate_prose,
    split_words,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_ended_lines": sum(line.rstrip(" \t\r")[-1] in ".!?'" for line in lines),
        "n_repeat_words": len(repeated_positions),
        "n_distinct_words": len(set(words)),
        "n_letters": sum(map(str.isalpha, text or "")),
        "n_capitals": sum(map(str.isupper, text or "")),
        "n_letterless_words": sum(not any(map(str.isalpha, word)) for word in words),
    }


def test_signals_match_reference_counts(spark):
    rng = Random(1)
    random_texts = (
        "".join(rng.choices("ab#.  \n\t", k=rng.randrange(60))) for _ in range(200)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *(generate_low_quality_text(rng, kind) for kind in range(5)),
        "a b c x a b c",
    ]
    rows_by_id = index_by_id(text_signals(create_corpus_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert reference_counts(text).items() <= rows_by_id[doc_id].items(), repr(text)


def test_signals_plan_has_no_python_udfs(spark, capsys):
    text_signals(create_corpus_df(spark, ["text"])).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_label_model_recovers_accuracies_from_unlabeled_votes():
    rng, pattern_counts = Random(2), Counter()
    accuracy_on_good = (0.98, 0.9, 0.95, 0.7, 0.85)
    accuracy_on_bad = (0.6, 0.9, 0.4, 0.8, 0.7)
    for _ in range(40_000):
        accept_probs = (
            accuracy_on_good
            if rng.random() < 0.7
            else [1 - accuracy for accuracy in accuracy_on_bad]
        )
        votes = ("+" if rng.random() < prob else "-" for prob in accept_probs)
        pattern_counts[
            "".join(vote if rng.random() < 0.8 else "." for vote in votes)
        ] += 1
    model = fit_label_model(pattern_counts, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "n_clean, n_junk", [(200, 40), (200, 0), (300, 5), (40, 100), (1, 0)]
)
def test_keeps_only_clean_text_regardless_of_class_balance(spark, n_clean, n_junk):
    rng = Random(3)
    texts = [generate_prose(rng, rng.randint(50, 400)) for _ in range(n_clean)]
    texts += [generate_low_quality_text(rng, kind) for kind in range(n_junk)]
    rows_by_id = index_by_id(judge_quality(create_corpus_df(spark, texts)))
    assert sorted(
        doc_id for doc_id in rows_by_id if rows_by_id[doc_id]["kept"]
    ) == list(range(n_clean))


def test_keeps_prose_in_unknown_language(spark):
    rng = Random(5)
    foreign_text = " ".join(
        word for word in generate_prose(rng, 300).split() if len(word) > 4
    )
    texts = [foreign_text, *(generate_prose(rng, 100) for _ in range(1500))]
    texts += [generate_low_quality_text(rng, kind) for kind in range(200)]
    assert index_by_id(judge_quality(create_corpus_df(spark, texts)))[0]["kept"]


def test_uninformative_rule_does_not_reject_clean_text(spark):
    rng = Random(4)
    texts = [generate_prose(rng, 100 + n) for n in range(200)] + [
        generate_low_quality_text(rng, n) for n in range(40)
    ]
    rules = (*RULES[1:], Rule("even_length", "n_words % 2 = 0", "n_words % 2 = 1"))
    rows_by_id = index_by_id(judge_quality(create_corpus_df(spark, texts), rules))
    assert (
        sum(rows_by_id[doc_id]["votes"].endswith("-") for doc_id in range(200)) == 100
    )
    assert sorted(
        doc_id for doc_id in rows_by_id if rows_by_id[doc_id]["kept"]
    ) == list(range(200))


def test_base_filter_boundary_values(spark):
    def build_text(n_unique, n_repeated):
        return " ".join([*(f"w{i}" for i in range(n_unique)), *["ha"] * n_repeated])

    texts = [
        build_text(49, 0),
        build_text(50, 0),
        build_text(30, 30),
        build_text(30, 31),
    ]
    rows_by_id = index_by_id(judge_quality(create_corpus_df(spark, texts)))
    assert [rows_by_id[doc_id]["base_failed"] for doc_id in range(4)] == [
        True,
        False,
        False,
        True,
    ]
    assert not rows_by_id[0]["kept"] and not rows_by_id[3]["kept"]


def reference_posteriors(votes):
    """Return each document's posterior probability of being good.

    Runs expectation-maximization on the full vote matrix, using products instead of log odds.
    """
    accepts, rejects = (
        np.array([[vote == sign for vote in doc_votes] for doc_votes in votes])
        for sign in "+-"
    )
    class_prior = 0.8
    accuracy_on_good = 0.99
    accuracy_on_bad = 0.3
    for _ in range(201):
        accept_ratios = (
            np.maximum(accuracy_on_good / (1 - accuracy_on_bad), 1) ** accepts
        )
        reject_ratios = (
            np.minimum((1 - accuracy_on_good) / accuracy_on_bad, 1) ** rejects
        )
        odds = (
            class_prior
            / (1 - class_prior)
            * (accept_ratios * reject_ratios).prod(axis=1)
        )
        p_good, p_bad = odds / (1 + odds), 1 / (1 + odds)
        class_prior = (p_good.sum() + 8) / (len(votes) + 10)
        accuracy_on_good = (p_good @ accepts + 9.9) / (
            p_good @ (accepts | rejects) + 10
        )
        accuracy_on_bad = (p_bad @ rejects + 3) / (p_bad @ (accepts | rejects) + 10)
    return p_good


def test_votes_and_posteriors_match_per_document_reference(spark):
    rules = [
        Rule("length", "n_words >= 100", "n_words < 50"),
        Rule("symbols", "n_symbols = 0", "2 * n_symbols > n_words"),
        Rule("capitals", "9 * n_capitals < n_letters", "2 * n_capitals > n_letters"),
        Rule("repeats", "n_words > 0", "2 * n_repeat_words > n_words"),
    ]

    def reference_votes(counts):
        conditions = [
            (counts["n_words"] >= 100, counts["n_words"] < 50),
            (counts["n_symbols"] == 0, 2 * counts["n_symbols"] > counts["n_words"]),
            (
                9 * counts["n_capitals"] < counts["n_letters"],
                2 * counts["n_capitals"] > counts["n_letters"],
            ),
            (counts["n_words"] > 0, 2 * counts["n_repeat_words"] > counts["n_words"]),
        ]
        return "".join(
            "-" if rejects else "+" if accepts else "."
            for accepts, rejects in conditions
        )

    rng = Random(6)
    texts = [generate_prose(rng, rng.randint(20, 200)) for _ in range(150)]
    texts += [
        *(generate_low_quality_text(rng, kind) for kind in range(50)),
        *EDGE_CASE_TEXTS,
    ]
    votes = [reference_votes(reference_counts(text)) for text in texts]
    rows_by_id = index_by_id(judge_quality(create_corpus_df(spark, texts), rules))
    for doc_id, (doc_votes, p_good) in enumerate(
        zip(votes, reference_posteriors(votes))
    ):
        assert rows_by_id[doc_id]["votes"] == doc_votes
        assert rows_by_id[doc_id]["probability"] == pytest.approx(p_good, abs=1e-4)
        assert rows_by_id[doc_id]["kept"] == (
            p_good >= 0.5 and "-" not in doc_votes[0] + doc_votes[3]
        )
