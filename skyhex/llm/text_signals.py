"""Text statistics computed using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from skyhex.llm.corpus import prepare_documents

# Common English, French, German and Spanish stop words.
STOP_WORDS = """
    the of and to in is that it with for as was be are this by from have on or
    le la les de des du et un une est que qui dans pour pas sur par en
    der die das und ist nicht ein eine zu den von mit sich für auf im dem
    el los las y del se por con para una es no al lo
""".split()


def text_signals(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and counts over each document's full text; all are 0 if it has no text.

    Words are split on ASCII whitespace (the JVM's definition of ``\\s``) and lines on line feeds.
    Blank lines are ignored.

    * ``n_words``, ``n_distinct_words`` and ``word_chars`` (total code points in words)
    * ``n_symbols`` (any of ``#*$%&|<>``), ``n_exclamations``, ``n_capitals`` and ``n_letters``
    * ``n_lines``, ``n_dup_lines`` (duplicates of an earlier line) and ``n_ended_lines`` (lines
      with terminal punctuation)
    * ``n_repeat_words`` (words covered by word trigrams that occur more than once)
    * ``n_letterless_words`` and ``n_stop_words`` (distinct stop words used)
    """
    text = col("text")
    tokenized = prepare_documents(documents).select(
        "doc_id",
        array_remove(split(text, r"\s+"), "").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        # Most text is lowercase letters and whitespace; strip them so character counts scan less.
        regexp_replace(text, r"[a-z\s]+", "").alias("marks"),
        regexp_count(concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)")).alias(
            "bare"
        ),
    )
    tokenized = tokenized.withColumns(
        {
            "vocabulary": array_distinct("words"),
            "chars": length(concat_ws("", "words")),
            "windows": _sorted_trigrams(col("words")),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": col("chars"),
        "n_symbols": _count_chars("#*$%&|<>"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_distinct_words": size("vocabulary"),
        "n_exclamations": _count_chars("!"),
        "n_capitals": _count_chars(r"\p{Lu}"),
        "n_letters": col("chars") - length("marks") + _count_chars(r"\p{L}\p{M}"),
        "n_lines": size("lines"),
        "n_ended_lines": _count_if(col("lines"), _ends_sentence),
        "n_letterless_words": col("bare"),
        "n_stop_words": size(array_intersect("vocabulary", lit(STOP_WORDS))),
    }
    return tokenized.select(
        "doc_id", *(expr.cast("long").alias(name) for name, expr in counts.items())
    )


def _count_chars(char_class: str) -> Column:
    return length(regexp_replace("marks", f"[^{char_class}]+", ""))


def _count_if(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return size(F.filter(values, predicate))


def _ends_sentence(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return substring(trimmed, -1, 1).isin(*".!?\"'”’»…。！？")


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams as (hash, position) structs, sorted so duplicates are adjacent."""
    positions = sequence(lit(0), size(words) - 3)
    trigrams = transform(
        positions,
        lambda pos: struct(
            xxhash64(words[pos], words[pos + 1], words[pos + 2]).alias("hash"),
            pos.alias("at"),
        ),
    )
    return when(size(words) >= 3, sort_array(trigrams)).otherwise(array())


def _count_repeated_words(trigrams: Column) -> Column:
    def is_repeated(trigram: Column, index: Column) -> Column:
        previous = get(trigrams, index - 1)
        following = get(trigrams, index + 1)
        return (trigram["hash"] == previous["hash"]) | (
            trigram["hash"] == following["hash"]
        )

    repeated = F.filter(trigrams, is_repeated)
    positions = transform(
        repeated, lambda trigram: sequence(trigram["at"], trigram["at"] + 2)
    )
    return size(array_distinct(flatten(positions)))
