from collections import Counter, defaultdict
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyhex.llm import alignment, passage_dedup, plans, seed_join
from skyhex.llm.chaining import MatchBlock, chain_blocks
from skyhex.llm.passage_dedup import find_repeated_passages, remove_repeated_passages
from skyhex.llm.passage_search import PassageSearch
from skyhex.llm.staging import StagingArea
from tests.compare import to_records, values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_corpus_df,
    apply_random_edits,
    generate_words,
    split_words,
)

_RANDOM = Random(1)


def generate_unique_words(count):
    return [f"u{_RANDOM.getrandbits(40)}" for _ in range(count)]


_LONG, _FIFTY, _SHORT, _HIDDEN = (generate_words(_RANDOM, n) for n in (300, 50, 49, 64))
_NEAR_DUPLICATE_WORDS = [
    f"changed{pos}" if pos % 25 == 12 else word for pos, word in enumerate(_LONG)
]
SAMPLE_DOCUMENTS = {
    "original": _LONG
    + generate_unique_words(30)
    + _FIFTY
    + generate_unique_words(30)
    + _SHORT,
    "fuzzy": generate_unique_words(20)
    + _NEAR_DUPLICATE_WORDS[:100]
    + ["inserted"]
    + _NEAR_DUPLICATE_WORDS[100:200]
    + _NEAR_DUPLICATE_WORDS[202:]
    + generate_unique_words(20),
    "fifty": ["ünï😀"] + generate_unique_words(9) + _FIFTY + generate_unique_words(10),
    "forty_nine": generate_unique_words(10) + _SHORT + generate_unique_words(10),
    "interrupted": _LONG[:100] + generate_unique_words(40) + _LONG[100:200],
    "swapped": _LONG[200:] + _LONG[:100],
    "first_half": generate_unique_words(5) + _HIDDEN[:40],
    "second_half": _HIDDEN[24:] + generate_unique_words(5),
    "whole": generate_unique_words(10) + _HIDDEN + generate_unique_words(10),
    "whole_again": generate_unique_words(15) + _HIDDEN + generate_unique_words(10),
    "self_repeating": generate_unique_words(60) * 2,
    "clean": generate_words(_RANDOM, 500),
}


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


_BLOCKS = st.builds(
    MatchBlock, st.integers(0, 80), st.integers(0, 80), st.integers(1, 9)
)


@settings(deadline=None, max_examples=300)
@given(st.lists(_BLOCKS, min_size=1))
def test_best_chain_matches_quadratic_search(blocks):
    def gap_score(left, right):
        gaps = right.start - left.end, right.source_start - left.source_end
        return -0.1 * sum(gaps) if min(gaps) >= 0 else float("-inf")

    blocks, best_scores = sorted(blocks), []
    for block in blocks:
        best_scores.append(
            block.length
            + max([0, *(s + gap_score(b, block) for s, b in zip(best_scores, blocks))])
        )
    chains = list(chain_blocks(blocks, 0.1))
    assert chains[0][0] == pytest.approx(max(best_scores))
    assert sorted(block for _, chain in chains for block in chain) == blocks
    for score, chain in chains:
        score_terms = [block.length for block in chain] + [
            gap_score(*pair) for pair in pairwise(chain)
        ]
        assert score == pytest.approx(sum(score_terms))


def test_removes_only_later_occurrences(spark):
    rows_by_id = index_by_id(
        remove_repeated_passages(
            create_corpus_df(spark, map(" ".join, SAMPLE_DOCUMENTS.values()))
        )
    )
    remaining_words = {
        name: split_words(rows_by_id[doc_id]["text"])
        for doc_id, name in enumerate(SAMPLE_DOCUMENTS)
    }
    assert remaining_words == SAMPLE_DOCUMENTS | {
        "fuzzy": SAMPLE_DOCUMENTS["fuzzy"][:20] + SAMPLE_DOCUMENTS["fuzzy"][-20:],
        "fifty": SAMPLE_DOCUMENTS["fifty"][:10] + SAMPLE_DOCUMENTS["fifty"][-10:],
        "interrupted": SAMPLE_DOCUMENTS["interrupted"][100:140],
        "swapped": [],
        "whole_again": SAMPLE_DOCUMENTS["whole_again"][:15]
        + SAMPLE_DOCUMENTS["whole_again"][-10:],
    }
    [span] = rows_by_id[2]["spans"]
    assert " ".join(SAMPLE_DOCUMENTS["fifty"])[span["start"] : span["end"]] == " ".join(
        _FIFTY
    )
    assert (rows_by_id[9]["source_ids"], rows_by_id[9]["removed_words"]) == ([8], 64)


def test_covers_all_exact_duplicates_without_false_positives(spark):
    rng = Random(2)
    word_pool = generate_words(Random(3), 600)

    def sample_excerpt():
        start = rng.randrange(500)
        return apply_random_edits(
            rng, word_pool[start : start + rng.randint(20, 110)], rng.randint(0, 3)
        )

    texts = [
        " ".join(sample_excerpt() + sample_excerpt() + sample_excerpt())
        for _ in range(50)
    ] + EDGE_CASE_TEXTS * 2
    words_by_doc = [split_words(text) for text in texts]
    covered_positions = set()
    for row in to_records(find_repeated_passages(create_corpus_df(spark, texts))):
        words = words_by_doc[row["doc_id"]][row["start"] : row["end"]]
        source = words_by_doc[row["source_id"]][row["source_start"] : row["source_end"]]
        assert row["source_id"] < row["doc_id"] and len(words) >= 50
        assert edit_distance(words, source) <= row["edits"] <= len(words) / 5
        covered_positions |= {
            (row["doc_id"], pos) for pos in range(row["start"], row["end"])
        }

    first_doc_by_ngram = {}
    for doc_id, words in enumerate(words_by_doc):
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            ):
                assert {
                    (doc_id, pos) for pos in range(start, start + 50)
                } <= covered_positions


def test_detects_short_passages_regardless_of_edit_distribution(spark):
    # The texts are synthetic, and their copies are edited intentionally.
    edit_intervals = (60, 10), (100, 10), (60, 8), (200, 8), (51, 5)
    cases = [
        (length, range(step - 1, length - 1, step)) for length, step in edit_intervals
    ]
    cases += [
        (50, range(3, 40, 4)),
        (50, [2, 6, 10, 39, 43, 47]),
        (50, range(3, 44, 4)),
    ]
    texts = []
    for length, edit_positions in cases:
        passage = generate_unique_words(length)
        duplicate = [
            f"changed{pos}" if pos in edit_positions else word
            for pos, word in enumerate(passage)
        ]
        texts += [
            " ".join(generate_unique_words(70) + words + generate_unique_words(70))
            for words in (passage, duplicate)
        ]
    rows_by_id = index_by_id(remove_repeated_passages(create_corpus_df(spark, texts)))
    removed_counts = [
        rows_by_id[doc_id]["removed_words"] for doc_id in range(len(texts))
    ]
    # The last copy exceeds the edit limit by one.
    assert removed_counts[1::2] == [length for length, _ in cases[:-1]] + [0]
    assert not any(removed_counts[::2])


def test_detects_near_duplicate_when_fragments_first_occur_in_other_documents(spark):
    # The texts are synthetic, and their copies are edited intentionally.
    texts = [
        list(SAMPLE_DOCUMENTS[name])
        for name in ("first_half", "second_half", "whole", "whole_again")
    ]
    texts[3][15 + 32] = "changed"
    # Here each half is a frequent line that appears next to other frequent lines in other documents.
    passage = generate_unique_words(64)
    lines = [generate_unique_words(30) for _ in range(6)]
    halves = [passage[:36], passage[28:]]
    texts += halves + lines + [halves[i % 2] + line for i, line in enumerate(lines)]
    texts += [passage, passage[:32] + ["changed"] + passage[33:]]
    rows_by_id = index_by_id(
        remove_repeated_passages(create_corpus_df(spark, map(" ".join, texts)))
    )
    removals = {
        doc_id: (row["source_ids"], row["removed_words"])
        for doc_id, row in rows_by_id.items()
        if row["spans"]
    }
    assert removals == {3: ([2], 64), len(texts) - 1: ([len(texts) - 2], 64)}


@given(*[st.lists(st.integers(0, 3), max_size=70)] * 2)
def test_bit_vector_edit_distance_matches_reference(left, right):
    assert alignment.edit_distance(left, right) == edit_distance(left, right)


def test_matches_across_consecutive_edits_within_identity_threshold(spark):
    # The texts are synthetic, and their copies are edited intentionally.
    texts, expected = [], {}
    for burst_length, has_earlier_fragments in product((12, 17, 22, 23), (False, True)):
        prefix, suffix = generate_unique_words(45), generate_unique_words(45)
        texts += [prefix, suffix] * has_earlier_fragments
        texts += [
            generate_unique_words(30)
            + prefix
            + generate_unique_words(burst_length)
            + suffix
            + generate_unique_words(30)
            for _ in range(2)
        ]
        expected |= {len(texts) - 1: 90 + burst_length} if burst_length < 23 else {}
    rows_by_id = index_by_id(
        remove_repeated_passages(create_corpus_df(spark, map(" ".join, texts)))
    )
    assert {
        doc_id: row["removed_words"]
        for doc_id, row in rows_by_id.items()
        if row["spans"]
    } == expected


def reference_duplicate_positions(duplicate: list[str], source: list[str]) -> set[int]:
    """Return the word positions in `duplicate` covered by an approximate match in `source`.

    A match spans 50 to 125 words, starts and ends on matching words, and has an edit distance
    of at most 20% of its length.
    """
    match_matrix = np.array(duplicate)[:, None] == np.array(source)
    columns = np.arange(len(source) + 1)
    starts = np.arange(len(duplicate))
    positions = set()
    costs = np.pad(
        np.where(match_matrix, 0, 999), ((0, 0), (1, 0)), constant_values=999
    )
    for length in range(2, 126):
        active_mask = (starts + length <= len(duplicate)) & (costs.min(axis=1) <= 25)
        starts = starts[active_mask]
        costs = costs[active_mask]
        costs = np.minimum.accumulate(costs - columns, 1) + columns
        end_matches = match_matrix[starts + length - 1]
        if length >= 50:
            for start in starts[
                (end_matches & (5 * costs[:, :-1] <= length)).any(axis=1)
            ]:
                positions.update(range(start, start + length))
        costs[:, 1:] = np.minimum(costs[:, :-1] + ~end_matches, costs[:, 1:] + 1)
    return positions


def get_removed_positions(documents_df) -> set[tuple[int, int]]:
    passages = values(find_repeated_passages(documents_df), "doc_id", "start", "end")
    return {
        (doc_id, pos) for doc_id, start, end in passages for pos in range(start, end)
    }


def test_word_level_recall_against_brute_force(spark):
    # The texts are synthetic, and their copies are edited intentionally.
    rng, texts, ground_truth = Random(4), [], defaultdict(set)
    lines = [generate_words(rng, rng.randint(12, 30)) for _ in range(30)]
    texts += [
        sum(rng.sample(lines, 2), []) + generate_unique_words(60) for _ in range(150)
    ]
    scenarios = ("plain", "hidden", "of frequent lines")
    edit_modes = ("light", "heavy", "burst")
    for scenario, edit_mode, _ in product(scenarios, edit_modes, range(12)):
        source = generate_words(rng, rng.randint(60, 130))
        if scenario == "hidden":
            texts += [source[pos : pos + 30] for pos in range(0, len(source), 20)]
        elif scenario != "plain":
            source = sum(rng.sample(lines, 5), [])
        pos, burst_length = rng.randrange(20, 40), len(source) // 6
        duplicate = (
            source[:pos]
            + generate_unique_words(burst_length)
            + source[pos + burst_length :]
        )
        if edit_mode != "burst":
            duplicate = apply_random_edits(
                rng, source, len(source) // (5 if edit_mode == "heavy" else 16)
            )
        texts += [
            source + generate_unique_words(20),
            duplicate + generate_unique_words(20),
        ]
        ground_truth[scenario, edit_mode] |= {
            (len(texts) - 1, pos)
            for pos in reference_duplicate_positions(duplicate, source)
        }
    removed = get_removed_positions(create_corpus_df(spark, map(" ".join, texts)))
    recall = {
        key: len(positions & removed) / len(positions)
        for key, positions in ground_truth.items()
    }
    assert min(recall.values()) >= 0.9, recall


def test_word_level_recall_and_precision_on_short_sample_documents(spark, sample_dir):
    documents_df = plans.read_table(spark, sample_dir, "documents").filter(
        F.length("text") < 1500
    )
    words_by_doc = {
        doc_id: split_words(text)
        for doc_id, text in sorted(values(documents_df, "doc_id", "text"))
    }
    doc_ids_by_seed = defaultdict(set)
    ground_truth = set()
    for doc_id, words in words_by_doc.items():
        seeds = list(zip(words, words[1:], words[2:], words[3:]))
        shared_seed_counts = Counter(
            source_id for seed in seeds for source_id in doc_ids_by_seed[seed]
        )
        # Every qualifying passage shares at least 7 seeds with its source.
        for source_id in (
            source_id for source_id, count in shared_seed_counts.items() if count >= 7
        ):
            ground_truth |= {
                (doc_id, pos)
                for pos in reference_duplicate_positions(words, words_by_doc[source_id])
            }
        for seed in seeds:
            doc_ids_by_seed[seed].add(doc_id)
    removed = get_removed_positions(documents_df)
    assert len(removed & ground_truth) >= 0.9 * len(ground_truth) > 1000 and len(
        removed & ground_truth
    ) >= 0.99 * len(removed)


def test_candidate_count_scales_linearly_with_frequent_lines(spark):
    rng = Random(5)
    lines = [" ".join(generate_words(rng, rng.randint(8, 25))) for _ in range(40)]
    texts = ["\n".join(rng.choices(lines, k=10)) for _ in range(4000)]
    with StagingArea(spark) as staging_area:
        matches_df = passage_dedup._find_passages_and_candidates(
            create_corpus_df(spark, texts), PassageSearch(), staging_area
        )
        candidates_df = passage_dedup._leads(matches_df, PassageSearch())
        assert (
            candidates_df.count() < 2.5 * candidates_df.filter("doc_id < 2000").count()
        )


def test_hot_seed_is_emitted_once_per_batch():
    batch = pa.record_batch(
        {"doc_id": range(1000), "text": ["the very same words"] * 1000}
    )
    (partitioned_batch,) = seed_join._partition_seeds(
        PassageSearch().seeds, "text", 50, [batch]
    )
    assert np.count_nonzero(seed_join.Seeds.unpack(partitioned_batch).key) == 1


def test_repeated_bigram_span_produces_few_candidates(spark):
    texts = [
        " ".join(
            generate_unique_words(30) + ["la", "di"] * 300 + generate_unique_words(30)
        )
        for _ in range(11)
    ]
    with StagingArea(spark) as staging_area:
        matches_df = passage_dedup._find_passages_and_candidates(
            create_corpus_df(spark, texts), PassageSearch(), staging_area
        )
        # Up to four candidates per copy: the full span from each join, plus both ends of the verified match.
        assert 10 <= passage_dedup._leads(matches_df, PassageSearch()).count() <= 10 * 4


def test_shuffle_row_count_scales_linearly_with_corpus_size():
    small_count, large_count = (
        (size / seed_join.batch_bytes_for(size)) ** 2 for size in (2 << 30, 200 << 30)
    )
    assert large_count == pytest.approx(100 * small_count, rel=0.01)


def test_passages_are_independent_of_batch_size(spark, monkeypatch):
    documents_df = create_corpus_df(spark, map(" ".join, SAMPLE_DOCUMENTS.values()))
    expected = values(find_repeated_passages(documents_df))
    monkeypatch.setattr(passage_dedup, "batch_bytes_for", lambda _: 500)
    assert values(find_repeated_passages(documents_df)) == expected != []
