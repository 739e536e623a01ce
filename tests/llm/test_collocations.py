import re
import string
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from skyhex.llm import collocations, phrase_counts
from skyhex.llm.collocations import mine_collocations
from skyhex.llm.phrase_counts import frequent_phrases
from skyhex.session import create_small_df
from tests.compare import assert_same_rows, values
from tests.llm.texts import EDGE_CASE_TEXTS

SCHEMA = "doc_id long, text string, lang string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_rows() -> list[tuple]:
    rng = Random(1)
    words = [
        *"a b c d e f g É é Z z 😀".split(),
        "new York city",
        "hot dog",
        "hot dog stand",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "!?", "\v"]

    def random_text(length: int) -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(length)
        )

    texts = [
        *(random_text(rng.randrange(60)) for _ in range(150)),
        *EDGE_CASE_TEXTS * 4,
        "la di " * 400_000,
    ]
    return [
        (n, text, ["en", "en", None, "und", "x\ny", ""][n % 6])
        for n, text in enumerate(texts)
    ]


ROWS = generate_rows()


def count_ngrams(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_LOWER)):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ()] += len(words)
            for length in range(1, max_words + 1):
                counts.update(
                    (lang, ngram) for ngram in zip(*(words[n:] for n in range(length)))
                )
    return counts


def reference_collocations(
    rows: list[tuple], max_words: int, min_count: int, top: int
) -> list[tuple]:
    counts = count_ngrams(rows, max_words)
    by_language = {}
    candidates = {
        key: n for key, n in counts.items() if len(key[1]) > 1 and n >= min_count
    }
    for (lang, words), count in candidates.items():
        phrase = " ".join(words)
        same_lang = (
            (" ".join(key[1]), n) for key, n in candidates.items() if key[0] == lang
        )
        containing_counts = (
            n
            for other, n in same_lang
            if other != phrase and f" {phrase} " in f" {other} "
        )
        if all(100 * n < 50 * count for n in containing_counts):
            splits = ((words[:k], words[k:]) for k in range(1, len(words)))
            split_counts = [
                (counts[lang, prefix], counts[lang, suffix])
                for prefix, suffix in splits
            ]
            scores = [
                10**6 * count * count // (left * right) for left, right in split_counts
            ]
            min_score_counts = split_counts[scores.index(min(scores))]
            row = phrase, count, *min_score_counts, counts[lang, ()], min(scores)
            by_language.setdefault(lang, []).append(row)
    return [
        (lang, rank, *row)
        for lang, lang_rows in by_language.items()
        for rank, row in enumerate(
            sorted(lang_rows, key=lambda r: (-r[-1], -r[1], r[0].encode())), 1
        )
        if rank <= top
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("n_shards", "slot_bits", "max_words"), [(1, 16, 3), (4, 2, 3), (2, 8, 1)]
)
def test_counts_are_exact_regardless_of_sharding_and_hash_collisions(
    spark, n_shards, slot_bits, max_words
):
    documents = create_small_df(spark, ROWS, SCHEMA).repartition(3)
    result_df = frequent_phrases(
        documents,
        max_words=max_words,
        min_count=3,
        n_shards=n_shards,
        slot_bits=slot_bits,
    )
    counts = count_ngrams(ROWS, max_words).items()
    assert_same_rows(
        values(result_df),
        [(key[0], " ".join(key[1]), n) for key, n in counts if n >= 3],
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(("max_words", "top"), [(3, 2000), (4, 25)])
def test_collocations_match_reference_with_duplicates_and_extra_columns(
    spark, max_words, top
):
    dirty_df = create_small_df(
        spark, [*ROWS, *ROWS[:20], (None, "hot dog", "en")], SCHEMA
    )
    dirty_df = dirty_df.withColumns(
        dict.fromkeys(["phrase", "count", "shard", "size", "a"], lit(1))
    )
    result_df = mine_collocations(
        dirty_df, max_words=max_words, min_count=3, top=top, slot_bits=16
    )
    expected = reference_collocations(ROWS, max_words, 3, top)
    assert len(expected) > 50
    assert_same_rows(values(result_df), expected)


def test_interleaves_ngram_lengths_and_prunes_infrequent_candidates(spark, monkeypatch):
    scans = []
    original_run = phrase_counts._ShardScan.run

    def spy_run(shard_scan, *args):
        counters = original_run(shard_scan, *args)
        scans.append(
            set(
                b"".join(phrases for (phrases,) in values(counters, "phrases")).split(
                    b"\n"
                )
            )
        )
        return counters

    monkeypatch.setattr(phrase_counts._ShardScan, "run", spy_run)
    rows = [(n, f"x y z rare{n}", "en") for n in range(200)]
    frequent_phrases(create_small_df(spark, rows, SCHEMA), n_shards=4, slot_bits=20)
    first_seen = [
        min(n for n, phrases in enumerate(scans) if key in phrases)
        for key in (b"x y", b"x y z")
    ]
    assert (first_seen, len(scans)) == ([1, 2], 6)
    assert not any(b" rare" in phrase for phrases in scans for phrase in phrases)


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    count = 10**15 - 1
    left = 10**15
    right = 10**15 + 7
    rows = [
        ("en", "", 10**16),
        ("en", "x", left),
        ("en", "y", right),
        ("en", "x y", count),
    ]
    counts_df = create_small_df(spark, rows, "lang string, phrase string, count long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_, **__: counts_df)
    assert values(mine_collocations(counts_df)) == [
        ("en", 1, "x y", count, left, right, 10**16, 999_999)
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", "en"), (3, "one two", "en")]]
)
def test_returns_empty_result_without_frequent_phrases(spark, rows):
    result_df = mine_collocations(create_small_df(spark, rows, SCHEMA), slot_bits=8)
    assert result_df.collect() == []
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "bigint",
        "string",
        *["bigint"] * 5,
    ]
