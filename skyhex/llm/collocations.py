"""Collocation mining: find phrases whose words occur together far more often than separately."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from skyhex.llm.phrase_counts import frequent_phrases
from skyhex.operators.keyed import top_per_key

FULL_SCORE = 1_000_000

_PHRASE = ["lang", "phrase"]


def mine_collocations(
    documents: DataFrame,
    *,
    max_words: int = 3,
    min_count: int = 10,
    subsumption_ratio: float = 0.5,
    top: int = 2000,
    **count_options: int,
) -> DataFrame:
    """Return the ``top`` highest-scoring phrases of 2 to ``max_words`` words for each language.

    Let ``a`` be the phrase count (at least ``min_count``) and ``n`` the language's total word count.
    Each two-way split of the phrase has left and right counts ``l`` and ``r``, and a ``score`` of
    a^2 / (l * r) in integer millionths. The phrase takes its lowest-scoring split, with ties going
    to the first. A phrase is dropped if a single longer frequent phrase accounts for at least
    ``subsumption_ratio`` of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. Score ties are
    broken by descending ``a``, then by phrase in byte order. Languages with no frequent phrases
    produce no rows. See :func:`~skyhex.llm.phrase_counts.frequent_phrases` for tokenization,
    invalid input handling and ``count_options``.
    """
    counts = frequent_phrases(
        documents, max_words=max_words, min_count=min_count, **count_options
    )
    words = split("phrase", " ").alias("words")
    candidates = counts.select(*_PHRASE, words, col("count").alias("a")).filter(
        "size(words) > 1"
    )
    scored = _find_weakest_splits(
        _drop_subsumed_phrases(candidates, subsumption_ratio), counts
    )
    totals = counts.filter(col("phrase") == "").select("lang", col("count").alias("n"))
    ranked = _rank_top_phrases(scored, top).join(totals.hint("merge"), "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _drop_subsumed_phrases(
    candidates: DataFrame, subsumption_ratio: float
) -> DataFrame:
    n_words = size("words")
    length = col("length")
    start = col("start")
    subphrases = (
        candidates.filter(n_words > 2)
        .withColumn("length", explode(sequence(lit(2), n_words - 1)))
        .withColumn("start", explode(sequence(lit(1), n_words - length + 1)))
        .groupBy("lang", _part(start, length).alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    ratio = Fraction(subsumption_ratio).limit_denominator(10**6)
    below_ratio = (
        _widen_count("longer") * ratio.denominator < _widen_count("a") * ratio.numerator
    )
    return candidates.join(subphrases.hint("merge"), _PHRASE, "left").filter(
        isnull("longer") | below_ratio
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    n_words, split_pos = size("words"), col("cut")
    splits = candidates.withColumn("cut", explode(sequence(lit(1), n_words - 1)))
    for side, subphrase in ("l", _part(lit(1), split_pos)), (
        "r",
        _part(split_pos + 1, n_words),
    ):
        side_counts = counts.toDF("lang", "part", side).hint("merge")
        splits = (
            splits.withColumn("part", subphrase)
            .join(side_counts, ["lang", "part"])
            .drop("part")
        )
    score_terms = _widen_count("a") * _widen_count("a") * FULL_SCORE, _widen_count(
        "l"
    ) * _widen_count("r")
    score = call_function("div", *score_terms).alias("score")
    weakest_split = F.min(struct(score, "cut", "l", "r")).alias("weakest")
    return (
        splits.groupBy(*_PHRASE, "a")
        .agg(weakest_split)
        .select(*_PHRASE, "a", "weakest.*")
    )


def _rank_top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """Rank within salted buckets first, so no single task sorts all phrases of a language."""
    sort_order = desc("score"), desc("a"), "phrase"
    n_buckets = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = scored.withColumn("heat", pmod(xxhash64("phrase"), lit(n_buckets)))
    top_per_bucket = top_per_key(salted, ["lang", "heat"], *sort_order, n=top).drop(
        "place"
    )
    ranked = top_per_key(top_per_bucket, "lang", *sort_order, n=top)
    return ranked.withColumn("rank", col("place").cast("long"))


def _part(start: Column, length: Column) -> Column:
    return array_join(F.slice("words", start, length), " ")


def _widen_count(count: str) -> Column:
    """Cast a count column to decimal so that products do not overflow."""
    return col(count).cast("decimal(19, 0)")
