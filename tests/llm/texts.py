"""Synthetic test texts and helpers for building small corpus DataFrames."""

import re
from collections.abc import Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession

from skyhex.session import create_small_df
from tests.compare import to_records

_SYLLABLES = "ka lo mi ne ru sa ti vo wen dor ash ell ün é".split()
_FUNCTION_WORDS = "the of and to in is that it with for".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "One  two\tthree\nfour",
    "one two three four",
    "\n\nline\n\nline\r\nline\n",
    "no break wide\x1cfile\x85next \x00 nul",
    "É é İ ß K 😀😀 𝒜 漢字のテスト ▁marker <|endoftext|> <s> it's  'll",
    "   leading and trailing   ",
    "ha " * 300,
    "x" * 5000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: Random, n_words: int) -> list[str]:
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]


def generate_prose(rng: Random, n_words: int) -> str:
    """Generate random text with ten words per sentence and four sentences per line."""
    words = generate_words(rng, n_words)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def generate_low_quality_text(rng: Random, noise_type: int) -> str:
    """Generate text degraded by one of five noise patterns, selected by ``noise_type``."""
    words = generate_prose(rng, rng.randint(80, 300)).split()
    return [
        " | ".join(words),
        " ".join(word + rng.choice(["###", "$$$", "***"]) for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(word for word in words[:5] for _ in range(30)),
        "\n".join([" ".join(words[:20])] * 12),
    ][noise_type % 5]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        new_word = f"new{rng.getrandbits(32)}"
        words[i : i + 1] = rng.choice([[new_word], [words[i], new_word], []])
    return words


def create_corpus_df(
    spark: SparkSession, texts: Mapping | Iterable, n_partitions: int = 3
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_small_df(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    records = to_records(df)
    assert len({row[key] for row in records}) == len(records), f"{key} repeats"
    return {row[key]: row for row in records}
