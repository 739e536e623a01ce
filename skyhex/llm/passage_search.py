"""Executor-side steps of the duplicate passage search that read document text."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa

from skyhex.llm.alignment import Alignment, SimilarityThresholds
from skyhex.llm.arrays import (
    RaggedArray,
    mix64,
    ngram_hashes,
    split_batches,
    to_utf8_bytes,
    word_hashes,
    word_spans,
)
from skyhex.llm.chaining import MatchBlock, best_chains, merge_seeds
from skyhex.llm.seed_join import ASKS, OFFERS, Seeds

Batches = Iterator[pa.RecordBatch]

PAIR_FIELDS = {"doc_id": pa.int64(), "source_id": pa.int64()}
PASSAGE_SCHEMA = pa.schema(PAIR_FIELDS | dict.fromkeys(Alignment._fields, pa.int32()))


@dataclass(frozen=True)
class PassageSearch(SimilarityThresholds):
    """Thresholds, seeding and alignment for the duplicate passage search.

    A passage has at least ``min_words`` words, of which at least the fraction ``min_identity`` are
    unedited. A seed is an n-gram starting at each word, short enough that at least one stays intact
    however the edits are distributed.
    """

    gap_cost: float = 0.1

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.min_identity <= 1:
            raise ValueError(
                "min_identity must lie in (0, 1] and min_words be positive."
            )

    @cached_property
    def seed_words(self) -> int:
        return max(n for n in range(1, self.min_words + 1) if self._unspoilt(n) > 0)

    @cached_property
    def least_seeds(self) -> int:
        """Minimum number of seeds that a passage shares with its source."""
        return self._unspoilt(self.seed_words)

    def seeds(self, documents: pa.RecordBatch) -> Seeds:
        words = word_hashes(to_utf8_bytes(documents["text"]))
        hashes, rows, positions = _hash_ngrams(words, self.seed_words)
        doc_ids = documents["doc_id"].to_numpy()[rows]
        return Seeds.of(doc_ids, positions - words.bounds[rows], OFFERS | ASKS, hashes)

    def passages(self, batches: Batches) -> Batches:
        """Align each ``excerpt`` with its ``source_excerpt``."""
        min_shared_bigrams = self._unspoilt(2)
        for batch in split_batches(batches, "excerpt"):
            words, source = (
                word_hashes(to_utf8_bytes(batch[name]))
                for name in ("excerpt", "source_excerpt")
            )
            passes_prefilter = (
                _shared_bigram_upper_bound(words, source) >= min_shared_bigrams
            )
            words = _filter_rows(words, passes_prefilter)
            source = _filter_rows(source, passes_prefilter)
            candidates = batch.drop_columns(["excerpt", "source_excerpt"]).filter(
                passes_prefilter
            )
            # Rematch all seeds, since a candidate omits those that first occur in a third document.
            blocks = _find_matching_blocks(
                words, source, candidates["shift"].to_numpy(), self.seed_words
            )
            rows = zip(candidates.to_pylist(), words.rows(), source.rows())
            aligned_passages = [
                passage
                for row, (candidate, *sequences) in enumerate(rows)
                if row in blocks
                for passage in self._align(
                    candidate, *map(memoryview, sequences), blocks[row]
                )
            ]
            yield pa.RecordBatch.from_pylist(aligned_passages, PASSAGE_SCHEMA)

    def _unspoilt(self, n: int) -> int:
        """Return the minimum number of intact n-grams in a passage; an edit affects at most ``n``.

        Only lengths below ``2 * min_words`` are checked, because any longer passage has a half
        that is also a passage.
        """
        lengths = range(self.min_words, 2 * self.min_words)
        return min(length - n + 1 - n * self.edits_in(length) for length in lengths)

    def _align(
        self,
        candidate: dict,
        words: memoryview,
        source: memoryview,
        blocks: list[MatchBlock],
    ) -> Iterator[dict]:
        is_covered = bytearray(len(words))
        offsets = [candidate["start"]] * 2 + [candidate["source_start"]] * 2 + [0]
        # Align chains far from covered words first. In repetitive text they cover the other chains.
        for margin, chain in product(
            (self.min_words, 0), best_chains(blocks, self.gap_cost)
        ):
            window = is_covered[
                max(chain[0].start - margin, 0) : chain[-1].end + margin
            ]
            if (1 not in window) if margin else (0 in window):
                for alignment in self.align(words, source, chain):
                    is_covered[alignment.start : alignment.end] = b"\1" * (
                        alignment.end - alignment.start
                    )
                    yield candidate | dict(
                        zip(alignment._fields, map(sum, zip(alignment, offsets)))
                    )


def excerpts(batches: Batches) -> Batches:
    """Emit one row per request in ``wishes``, with the document's words from ``low`` to ``high``."""
    for batch in split_batches(batches):
        text = to_utf8_bytes(batch["text"])
        requests = pa.RecordBatch.from_struct_array(batch["wishes"].flatten())
        starts, ends = word_spans(text)
        rows, bounds = batch["wishes"].value_parent_indices(), np.searchsorted(
            starts, text.bounds
        )
        rows = rows.to_numpy() - rows[0].as_py()
        low, high = (
            np.minimum(bounds[rows] + requests[name].to_numpy(), bounds[rows + 1])
            for name in ("low", "high")
        )
        data = text.values.tobytes()
        excerpt_bytes = [
            data[start:end]
            for start, end in zip(starts[low].tolist(), ends[high - 1].tolist())
        ]
        yield requests.append_column("excerpt", pa.array(excerpt_bytes, pa.binary()))


def _hash_ngrams(
    words: RaggedArray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, row index and flattened position of each n-gram that lies within one row."""
    hashes = ngram_hashes(words.values, n)
    rows = words.row_numbers()
    positions = np.flatnonzero(rows[: len(hashes)] == rows[n - 1 :])
    return hashes[positions], rows[positions], positions


def _filter_rows(array: RaggedArray, mask: np.ndarray) -> RaggedArray:
    lengths = np.diff(array.bounds)
    return RaggedArray(
        array.values[np.repeat(mask, lengths)], np.append(0, np.cumsum(lengths[mask]))
    )


def _shared_bigram_upper_bound(words: RaggedArray, source: RaggedArray) -> np.ndarray:
    """Return an upper bound on the number of bigrams that each row shares with its source."""
    n_rows = len(words.bounds) - 1
    row_mask = np.uint64((1 << n_rows.bit_length()) - 1)

    def build_bigram_keys(sequences: RaggedArray) -> np.ndarray:
        rows = sequences.row_numbers()[:-1].view(np.uint64)
        return np.sort(ngram_hashes(sequences.values, 2) & ~row_mask | rows)

    query_keys = build_bigram_keys(words)
    source_keys = np.append(build_bigram_keys(source), ~np.uint64(0))
    shared_keys = query_keys[
        source_keys[np.searchsorted(source_keys, query_keys)] == query_keys
    ]
    return np.bincount((shared_keys & row_mask).astype(np.int64), minlength=n_rows)


def _find_matching_blocks(
    words: RaggedArray, source: RaggedArray, shifts: np.ndarray, n: int
) -> dict[int, list[MatchBlock]]:
    """Find the blocks of at least ``n`` words that each row shares with its source.

    If a seed occurs more than once in the source, use the occurrence closest to the position
    predicted by the row's shift.
    """
    position_bits = np.uint64(len(source.values).bit_length() + 1)

    def pack_keys(
        hashes: np.ndarray, rows: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Hash the seed and row into the high bits so that keys of different pairs are far apart."""
        return (
            mix64(hashes + rows.view("u8"))
            >> (position_bits + np.uint64(2))
            << position_bits
        ).view("i8") | positions

    source_keys = np.sort(
        np.append(pack_keys(*_hash_ngrams(source, n)), [-1 << 61, 3 << 61])
    )
    hashes, rows, positions = _hash_ngrams(words, n)
    offsets = shifts + (source.bounds - words.bounds)[:-1]
    expected_positions = (positions + offsets[rows]).clip(0, len(source.values))
    query_keys = pack_keys(hashes, rows, expected_positions)
    insertion_points = np.searchsorted(source_keys, query_keys)
    left_delta = source_keys[insertion_points - 1] - query_keys
    right_delta = source_keys[insertion_points] - query_keys
    source_positions = expected_positions + np.where(
        -left_delta < right_delta, left_delta, right_delta
    )
    is_match = (source_positions >= source.bounds[rows]) & (
        source_positions < source.bounds[rows + 1]
    )

    rows, positions, source_positions = (
        rows[is_match],
        positions[is_match],
        source_positions[is_match],
    )
    first_indices, lengths = merge_seeds(rows, positions, source_positions, n)
    columns = (
        rows,
        positions - words.bounds[rows],
        source_positions - source.bounds[rows],
    )
    records = zip(
        *(column[first_indices].tolist() for column in columns), lengths.tolist()
    )
    by_row = groupby(records, itemgetter(0))
    return {row: [MatchBlock(*record[1:]) for record in group] for row, group in by_row}
