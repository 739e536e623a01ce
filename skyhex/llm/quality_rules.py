"""Quality filtering by weak supervision.

Each rule accepts a document, rejects it or abstains. No labels are needed: expectation-maximisation
estimates rule accuracies from their agreement (Dawid and Skene, 1979). A document is then
classified by its posterior probability of being good, so one unreliable rule cannot remove it.

This module runs no Python code on the executors.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, exp, expr, lit, substring, when

from skyhex.llm.corpus import filter_documents_by_id
from skyhex.llm.staging import stage
from skyhex.llm.text_signals import text_signals

ACCEPT, ABSTAIN, REJECT = "+", ".", "-"

# The driver collects one count per vote pattern, so at most 3 ** 12 = 531,441 rows.
MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """Accept and reject SQL predicates over :func:`text_signals`. Abstains if neither holds."""

    name: str
    accepts: str
    rejects: str

    def vote(self) -> Column:
        rejected = when(expr(self.rejects), REJECT)
        return rejected.when(expr(self.accepts), ACCEPT).otherwise(ABSTAIN)


RULES = (
    Rule("length", "n_words >= 100", "n_words < 50"),
    Rule(
        "word_length",
        "word_chars > 3 * n_words AND word_chars < 7 * n_words",
        "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    ),
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.15 * n_words"),
    Rule(
        "exclamations",
        "n_exclamations < 0.05 * n_words",
        "n_exclamations > 0.25 * n_words",
    ),
    Rule("capitals", "n_capitals < 0.15 * n_letters", "n_capitals > 0.5 * n_letters"),
    Rule("letters", "n_letters > 0.9 * word_chars", "n_letters < 0.7 * word_chars"),
    Rule(
        "real_words",
        "n_letterless_words < 0.1 * n_words",
        "n_letterless_words > 0.3 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.4 * n_lines"
    ),
    Rule(
        "repeated_words",
        "n_repeat_words < 0.2 * n_words",
        "n_repeat_words > 0.5 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words > 5 * sqrt(n_words)",
        "n_distinct_words < 2 * sqrt(n_words)",
    ),
    Rule(
        "sentences",
        "n_ended_lines > 0.9 * n_lines",
        "n_lines > 2 AND n_ended_lines < 0.2 * n_lines",
    ),
    # Mostly alphabetic text without known stop words may just be in another language.
    Rule(
        "stop_words",
        "n_stop_words >= 5",
        "n_words >= 50 AND n_stop_words < 2 AND n_letters < 0.9 * word_chars",
    ),
)

# Documents dropped regardless of the votes: too short to evaluate, or mostly repeated words.
BASE_FAILURE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Priors, and their weight as a document pseudo-count. Each rule targets one kind of defect, so it
# accepts nearly all good documents but rejects few of the bad ones.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.3
_PRIOR_DOCUMENTS = 10


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[str, float]]:
        """Return each rule's log-odds weight per vote, or zeros if it is no better than chance."""
        return [
            {
                ACCEPT: max(math.log(sensitivity / (1 - specificity)), 0.0),
                ABSTAIN: 0.0,
                REJECT: min(math.log((1 - sensitivity) / specificity), 0.0),
            }
            for sensitivity, specificity in zip(
                self.accuracy_on_good, self.accuracy_on_bad
            )
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its votes."""
        log_odds = lit(self.prior_log_odds())
        for position, weights in enumerate(self.evidence(), 1):
            vote = substring(votes, position, 1)
            accepted = when(vote == ACCEPT, weights[ACCEPT])
            log_odds += accepted.when(vote == REJECT, weights[REJECT]).otherwise(0.0)
        return 1 / (1 + exp(-log_odds))


def judge_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    min_probability: float = 0.5,
    base_failure: str = BASE_FAILURE,
) -> DataFrame:
    """Return each document's signals, ``votes``, ``probability``, ``base_failed`` and ``kept``.

    ``votes`` has one character per rule. A document is kept if it passes the base check and its
    probability of being good is at least ``min_probability``. Null and empty texts fail the base
    check, and identical texts get the same result. See :mod:`skyhex.llm` for how null ids,
    duplicate ids and extra columns are handled.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules, not {len(rules)}.")
    signals = stage(text_signals(documents))
    with_votes = signals.withColumn("votes", concat(*(rule.vote() for rule in rules)))
    model = fit_label_model(
        dict(with_votes.groupBy("votes").count().collect()), len(rules)
    )
    scored = with_votes.withColumns(
        {
            "probability": model.posterior(col("votes")),
            "base_failed": expr(base_failure),
        }
    )
    meets_threshold = col("probability") >= min_probability
    return scored.withColumn("kept", ~col("base_failed") & meets_threshold)


def drop_low_quality(documents: DataFrame, **options: object) -> DataFrame:
    """Filter to the documents that :func:`judge_quality` keeps, preserving all columns."""
    verdicts = stage(judge_quality(documents, **options).select("doc_id", "kept"))
    return filter_documents_by_id(documents, verdicts.filter("kept"))


def fit_label_model(
    pattern_counts: Mapping[str, int],
    n_rules: int,
    *,
    max_iter: int = 200,
    tolerance: float = 1e-7,
) -> LabelModel:
    """Fit the label model by expectation-maximisation on document counts per vote pattern."""
    model = LabelModel(
        _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * n_rules, (_PRIOR_ON_BAD,) * n_rules
    )
    sorted_counts = sorted(pattern_counts.items())
    for _ in range(max_iter):
        previous = model
        model = _run_em_step(model, sorted_counts)
        old_params = (
            previous.good_share,
            *previous.accuracy_on_good,
            *previous.accuracy_on_bad,
        )
        new_params = (model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad)
        if math.dist(old_params, new_params) < tolerance:
            break
    return model


def _run_em_step(
    model: LabelModel, pattern_counts: Sequence[tuple[str, int]]
) -> LabelModel:
    """Compute expected good and bad counts per vote pattern, then re-estimate the parameters."""
    evidence = model.evidence()
    votes_on_good = [dict.fromkeys(weights, 0.0) for weights in evidence]
    votes_on_bad = [dict.fromkeys(weights, 0.0) for weights in evidence]
    total_good = total_bad = 0.0
    for votes, count in pattern_counts:
        log_odds = model.prior_log_odds() + sum(
            weights[v] for weights, v in zip(evidence, votes)
        )
        expected_good = count / (1 + math.exp(-log_odds))
        total_good = total_good + expected_good
        total_bad = total_bad + count - expected_good
        for rule_idx, vote in enumerate(votes):
            votes_on_good[rule_idx][vote] += expected_good
            votes_on_bad[rule_idx][vote] += count - expected_good
    return LabelModel(
        _smoothed_rate(total_good, total_bad, _PRIOR_GOOD_SHARE),
        tuple(
            _smoothed_rate(n[ACCEPT], n[REJECT], _PRIOR_ON_GOOD) for n in votes_on_good
        ),
        tuple(
            _smoothed_rate(n[REJECT], n[ACCEPT], _PRIOR_ON_BAD) for n in votes_on_bad
        ),
    )


def _smoothed_rate(successes: float, failures: float, prior: float) -> float:
    return (successes + prior * _PRIOR_DOCUMENTS) / (
        successes + failures + _PRIOR_DOCUMENTS
    )
