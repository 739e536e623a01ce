import math
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from skyhex.llm import gumbel_search
from skyhex.llm.arrays import mix64
from skyhex.llm.gumbel_search import GumbelSearch
from skyhex.llm.piece_lattice import Lattice, Vocabulary
from skyhex.llm.segmentation import decode, sample_segmentations
from skyhex.session import create_small_df
from tests.compare import assert_same_rows, to_records, values
from tests.llm.texts import EDGE_CASE_TEXTS, create_corpus_df, generate_prose

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_prose(Random(1), count) for count in (40, 40, 3000)),
]
ALPHA = 0.1


@pytest.fixture(scope="module")
def vocabulary(piece_file):
    return Vocabulary(Path(piece_file).read_bytes())


@pytest.fixture(scope="module")
def library(piece_file):
    return SentencePieceProcessor(model_file=piece_file)


def all_segmentations(processor, vocabulary, text):
    """Return every possible segmentation of the text, mapped to its probability."""

    def enumerate_segmentations(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:length]):
                yield from (
                    (piece_id, *tail)
                    for tail in enumerate_segmentations(suffix[length:])
                )

    paths = enumerate_segmentations("▁" + text.replace(" ", "▁"))
    weights = {
        ids: math.exp(ALPHA * vocabulary.log_probabilities[[*ids]].sum())
        for ids in paths
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def run_gumbel_searches(vocabulary, text, n_samples, n_trials):
    lattice = Lattice(vocabulary, pa.array([text] * n_trials), ALPHA)
    seeds = mix64(np.arange(n_samples * n_trials, dtype=np.uint64)).reshape(
        n_samples, n_trials
    )
    draws = [lattice.draw(sample_seeds) for sample_seeds in seeds]
    for trial in range(n_trials):
        paths = GumbelSearch(lattice, trial, trial).best_paths(draws)
        yield [
            (tuple(lattice.piece[edges].tolist()), *scores) for edges, *scores in paths
        ]


def test_oversampling_returns_each_segmentation_once(library, vocabulary):
    expected = all_segmentations(library, vocabulary, "the  cat")
    [samples] = run_gumbel_searches(vocabulary, "the  cat", len(expected) + 5, 1)
    assert sorted(ids for ids, _, _ in samples) == sorted(expected)
    for ids, log_probability, log_inclusion in samples:
        assert math.exp(log_probability) == pytest.approx(expected[ids])
        assert log_inclusion == 0


@pytest.mark.parametrize("as_long_words", [False, True])
def test_samples_without_replacement_with_unbiased_weights(
    library, vocabulary, monkeypatch, as_long_words
):
    if as_long_words:
        monkeypatch.setattr(gumbel_search, "_PIECES_ONE_BY_ONE", 0)
    expected = all_segmentations(library, vocabulary, "in a")
    n_trials = 12_000
    first_freq = Counter()
    second_freq = Counter()
    weights = Counter()
    for samples in run_gumbel_searches(vocabulary, "in a", 3, n_trials):
        first_freq[samples[0][0]] += 1 / n_trials
        second_freq[samples[1][0]] += 1 / n_trials
        for ids, log_probability, log_inclusion in samples:
            weights[ids] += math.exp(log_probability - log_inclusion) / n_trials
    for ids, prob in expected.items():
        second_prob = sum(
            p * prob / (1 - p) for other, p in expected.items() if other != ids
        )
        assert first_freq[ids] == pytest.approx(prob, abs=0.015)
        assert second_freq[ids] == pytest.approx(second_prob, abs=0.015)
        assert weights[ids] == pytest.approx(prob, abs=0.015)


@pytest.mark.parametrize(
    "word", ["x" * 900, "".join(generate_prose(Random(2), 200).split()), "漢字é" * 90]
)
def test_long_word_sampling_is_independent_of_batch_size(vocabulary, word):
    def sample_first_path(texts):
        lattice = Lattice(vocabulary, pa.array(texts), ALPHA)
        edges = next(
            lattice.draw(mix64(np.arange(1, len(texts) + 1, dtype=np.uint64))).rows()
        )
        return lattice.piece[edges].tolist(), lattice.log_probability[edges].tolist()

    assert sample_first_path([word]) == sample_first_path(
        [word, *(f"{n}{word}" for n in range(100))]
    )


def test_text_without_spaces_is_sampled_in_few_steps(library, vocabulary, monkeypatch):
    text = "".join(generate_prose(Random(3), 20_000).split())
    calls = []
    choose = Lattice._choose
    monkeypatch.setattr(
        Lattice, "_choose", lambda *args: calls.append(1) or choose(*args)
    )
    [samples] = run_gumbel_searches(vocabulary, text, 3, 1)
    assert len({ids for ids, _, _ in samples}) == 3 and len(calls) <= 6
    assert all(library.decode(list(ids)) == text for ids, _, _ in samples)


def test_samples_are_distinct_and_decode_to_original_text(spark, piece_file, library):
    sampled_df = sample_segmentations(
        create_corpus_df(spark, TEXTS), piece_file, samples=4
    )
    segmentations = defaultdict(set)
    for row in to_records(sampled_df.withColumn("decoded", decode("ids", piece_file))):
        text = TEXTS[row["doc_id"]] or ""
        assert (
            row["round_trip"] and row["decoded"] == library.decode(row["ids"]) == text
        )
        assert (
            row["log_inclusion"] <= 0
            and tuple(row["ids"]) not in segmentations[row["doc_id"]]
        )
        segmentations[row["doc_id"]].add(tuple(row["ids"]))
    assert segmentations[0] == segmentations[1] == {()}
    assert all(len(segmentations[doc_id]) == 4 for doc_id in range(3, len(TEXTS)))
    assert segmentations[len(TEXTS) - 2].isdisjoint(segmentations[len(TEXTS) - 3])


def test_samples_depend_on_seed_but_not_partitioning(spark, piece_file):
    def collect_samples(n_partitions, seed):
        return values(
            sample_segmentations(
                create_corpus_df(spark, TEXTS, n_partitions), piece_file, seed=seed
            )
        )

    baseline = collect_samples(1, 0)
    assert_same_rows(collect_samples(4, 0), baseline)
    assert collect_samples(1, 1) != baseline


def test_decode_handles_edge_case_ids(spark, piece_file, library):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [None, [], [1, word_id, None, word_id, 2], [invalid_byte_id]]
    df = create_small_df(spark, [(ids,) for ids in id_lists], "ids array<int>")
    decoded = [text for [text] in df.select(decode("ids", piece_file)).collect()]
    assert decoded == [None, "", "the the", "�"]
