"""Generate passages and alignment candidates from seed matches, without reading document text.

Consecutive matches are merged into blocks, and blocks from the same source are chained. A chain
may confirm a passage by itself. It becomes an alignment candidate (``leads``) unless confirmed
passages already cover it and its adjacent words. An isolated short block is a weak candidate
(``hints``) and usually a false positive. It is promoted if the source shares enough of the
surrounding seeds, which is checked by comparing seed fingerprints without fetching any text.

Each seed matches only its first occurrence, so a source is missed if all its blocks first occur in
even earlier documents. Both the source and its copy are then *fragmented regions*: spans with a
high fraction of repeated words that no single passage covers. To find these sources, second-pass
seeds are derived from the matches:

* the seeds of fragmented regions, matched again among those regions only;
* each sequence of block boundaries, which finds the first document with them in that order;
* each ``min_words`` window of shared words, which finds all exact duplicates.

These also match a single occurrence each, so a document's candidate count is bounded by its length.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skyhex.llm.alignment import similar_ranges
from skyhex.llm.arrays import GOLDEN_RATIO_64, mix64, run_starts
from skyhex.llm.chaining import MatchBlock, best_chains, merge_seeds
from skyhex.llm.passage_search import PAIR_FIELDS, PASSAGE_SCHEMA, PassageSearch
from skyhex.llm.seed_join import ASKS, OFFERS, TAGGED, Seeds

# Offset between consecutive documents in a batch's global position space.
_SPACING = 1 << 32
# Source excerpt bounds are rounded to multiples of this so that candidates can share excerpts.
_EXCERPT_STEP = 16
# A source's shared seed fingerprints are grouped into cells of this many words.
_CELL_WORDS = 64


class Candidate(NamedTuple):
    """Word ranges to align. A shared word is ``shift`` positions later in the source excerpt."""

    doc_id: int
    source_id: int
    start: int
    end: int
    source_start: int
    source_end: int
    shift: int


CANDIDATE_SCHEMA = pa.schema(dict.fromkeys(Candidate._fields, pa.int32()) | PAIR_FIELDS)
_CELL_FIELDS = {"cell": pa.int32(), "names": pa.list_(pa.int16())}
_LIST_ELEMENT_TYPES = {
    "passages": pa.struct(PASSAGE_SCHEMA),
    "leads": pa.struct(CANDIDATE_SCHEMA),
    "hints": pa.struct([*CANDIDATE_SCHEMA, *_CELL_FIELDS.items()]),
    "cells": pa.struct({"source_id": pa.int64(), **_CELL_FIELDS}),
}
FINDINGS_SCHEMA = pa.schema(
    {"first_id": pa.int64(), "seeds": pa.binary()}
    | {
        name: pa.list_(element_type)
        for name, element_type in _LIST_ELEMENT_TYPES.items()
    }
)


class _Piece(NamedTuple):
    source_id: int
    block: MatchBlock


class _RangeIndex:
    """Index of possibly overlapping ranges that tests whether any one contains a query range."""

    def __init__(self, ranges: Iterable[tuple[int, int]]) -> None:
        self._starts, ends = zip((-1, -1), *sorted(ranges))
        self._reaches = list(accumulate(ends, max))

    def hold(self, start: int, end: int) -> bool:
        return self._reaches[bisect_right(self._starts, start) - 1] >= end

    def hold_each(self, starts: np.ndarray, length: int) -> np.ndarray:
        preceding = np.searchsorted(self._starts, starts, "right") - 1
        return np.array(self._reaches)[preceding] >= starts + length


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Sort ranges and merge those that overlap or are adjacent."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def first_findings(search: PassageSearch, matches: Seeds) -> pa.Table:
    """Return one row with a batch's confirmed passages, candidates and second-pass seeds."""
    findings = _Findings(search, matches)
    positions = findings.places
    is_cross_doc = matches.key != matches.doc_id
    # In "ha ha ha…" the same seed repeats consecutively, but a chain can only use it once.
    indices = np.flatnonzero(
        is_cross_doc & (run_starts(matches.key) | run_starts(matches.source_position))
    )
    indices = indices[
        _dense_region_mask(positions[indices], search.least_seeds, search.min_words)
    ]
    first_indices, lengths = findings.blocks(indices, search.seed_words)
    ends = positions[first_indices] + lengths
    is_maximal = run_starts(np.maximum.accumulate(ends))
    exact_ranges = _RangeIndex(
        np.stack([positions[first_indices], ends], 1)[
            lengths >= search.min_words
        ].tolist()
    )

    confirmed_ranges = []
    fragmented_ranges = []
    boundary_seeds = []
    for doc_id, doc_offset, pieces in findings.by_document(
        first_indices[is_maximal], lengths[is_maximal]
    ):
        doc_ranges = findings.follow(doc_id, pieces, hinting_at=doc_offset)
        confirmed_ranges += [
            (doc_offset + start, doc_offset + end) for start, end in doc_ranges
        ]
        regions = _Patchwork(search, pieces, _RangeIndex(doc_ranges))
        fragmented_ranges += [
            (doc_offset + start, doc_offset + end)
            for start, end in regions.surroundings()
        ]
        boundary_seeds += [(doc_id, *seed) for seed in regions.seam_seeds()]

    fingerprints = mix64(
        matches.key.view(np.uint64) * GOLDEN_RATIO_64
        + matches.source_position.astype(np.uint64)
    )
    findings.name_surroundings(fingerprints.astype(np.int16), indices, ~is_cross_doc)
    to_rematch = indices[
        _RangeIndex(fragmented_ranges).hold_each(positions[indices], search.seed_words)
    ]
    query_flags = ASKS * ~_RangeIndex(confirmed_ranges).hold_each(
        positions[to_rematch], search.seed_words
    )
    seeds = Seeds.of(
        matches.doc_id[to_rematch],
        matches.position[to_rematch],
        OFFERS | query_flags,
        fingerprints[to_rematch],
    )
    long_seeds = _build_long_seeds(
        search, matches, positions, fingerprints, exact_ranges
    )
    return findings.as_row(
        seeds.plus(
            long_seeds, Seeds.of(*np.array(boundary_seeds, np.int64).reshape(-1, 4).T)
        )
    )


def further_findings(search: PassageSearch, matches: Seeds) -> pa.Table:
    """Return passages and candidates from second-pass matches, without generating new seeds."""
    findings = _Findings(search, matches)
    has_earlier_source = matches.key < matches.doc_id
    is_long = matches.has(TAGGED)
    long_blocks = findings.blocks(
        np.flatnonzero(has_earlier_source & is_long), search.min_words
    )
    short_blocks = findings.blocks(
        np.flatnonzero(has_earlier_source & ~is_long), search.seed_words
    )
    first_indices, lengths = map(np.concatenate, zip(long_blocks, short_blocks))
    order = np.argsort(first_indices)
    for doc_id, _, pieces in findings.by_document(first_indices[order], lengths[order]):
        findings.follow(doc_id, pieces)
    return findings.as_row(matches.take(slice(0)))


class _Findings:
    """Collects passages and candidates from the seed matches of a batch of documents."""

    def __init__(self, search: PassageSearch, matches: Seeds) -> None:
        self.places = (
            np.cumsum(run_starts(matches.doc_id)) * _SPACING + matches.position
        )
        self._search = search
        self._matches = matches
        self._passages = []
        self._leads = []
        self._hints = []
        self._hint_places = []
        self._cells = []

    def blocks(
        self, indices: np.ndarray, seed_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        columns = (
            self._matches.key[indices],
            self.places[indices],
            self._matches.source_position[indices],
        )
        first_indices, lengths = merge_seeds(*columns, seed_words)
        return indices[first_indices], lengths

    def by_document(
        self, first_indices: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each document's id, global offset and match blocks with their source ids."""
        first_matches = self._matches.take(first_indices)
        doc_offsets = self.places[first_indices] - first_matches.position
        columns = (
            first_matches.doc_id,
            doc_offsets,
            first_matches.key,
            first_matches.position,
            first_matches.source_position,
            lengths,
        )
        for document, rows in groupby(
            zip(*(c.tolist() for c in columns)), itemgetter(0, 1)
        ):
            yield *document, [_Piece(row[2], MatchBlock(*row[3:])) for row in rows]

    def follow(
        self, doc_id: int, pieces: list[_Piece], hinting_at: int | None = None
    ) -> list[tuple[int, int]]:
        """Chain a document's blocks, record passages and candidates, and return confirmed ranges.

        If ``hinting_at``, the document's global offset, is given, isolated short blocks are
        recorded as weak candidates.
        """
        search = self._search
        blocks_by_source = defaultdict(list)
        for source_id, block in pieces:
            blocks_by_source[source_id].append(block)
        chains = [
            (source_id, chain)
            for source_id, blocks in blocks_by_source.items()
            for chain in best_chains(blocks, search.gap_cost)
        ]
        passages = [
            (doc_id, src_id, *alignment)
            for src_id, chain in chains
            for alignment in search.proven_by(chain)
        ]
        confirmed = _RangeIndex(
            merge_ranges(ranges := [passage[2:4] for passage in passages])
        )
        self._passages += _find_minimal_cover(passages)
        candidates = []
        for source_id, chain in chains:
            first = chain[0]
            has_multiple_blocks = len(blocks_by_source[source_id]) > 1
            if not confirmed.hold(max(first.start - 1, 0), chain[-1].end + 1):
                candidate = self._lead(doc_id, source_id, chain)
                if (
                    has_multiple_blocks
                    or not hinting_at
                    or first.length >= search.seed_words + search.least_seeds
                ):
                    candidates.append(candidate)
                else:
                    self._hints.append((*candidate, first.source_start // _CELL_WORDS))
                    self._hint_places.append(hinting_at + first.start)
        self._leads += _merge_overlapping_candidates(candidates)
        return ranges

    def name_surroundings(
        self,
        fingerprints: np.ndarray,
        repeated_indices: np.ndarray,
        is_first: np.ndarray,
    ) -> None:
        """Record fingerprints of repeated seeds near weak candidates and all seeds near source cells."""
        search, positions = self._search, self.places
        margin = search.min_words + search.max_edits + search.least_seeds

        def get_nearby_fingerprints(
            indices: np.ndarray, starts: np.ndarray, length: int
        ) -> Iterator[np.ndarray]:
            lows, highs = np.searchsorted(
                positions[indices], [starts - margin, starts + length + margin]
            )
            return map(fingerprints[indices].__getitem__, map(slice, lows, highs))

        candidate_fingerprints = get_nearby_fingerprints(
            repeated_indices, np.array(self._hint_places, np.int64), 0
        )
        self._hints = [
            (*candidate, nearby)
            for candidate, nearby in zip(self._hints, candidate_fingerprints)
        ]
        dense_indices = np.flatnonzero(
            _dense_region_mask(positions, search.least_seeds, margin)
        )
        source_indices = dense_indices[is_first[dense_indices]]
        source_indices = source_indices[
            run_starts(positions[source_indices] // _CELL_WORDS)
        ]
        cells = (
            self._matches.doc_id[source_indices],
            self._matches.position[source_indices] // _CELL_WORDS,
        )
        cell_fingerprints = get_nearby_fingerprints(
            dense_indices,
            positions[source_indices] // _CELL_WORDS * _CELL_WORDS,
            _CELL_WORDS,
        )
        self._cells = list(
            zip(*(column.tolist() for column in cells), cell_fingerprints)
        )

    def as_row(self, seeds: Seeds) -> pa.Table:
        first_id = self._matches.doc_id[:1].tolist() or [0]
        list_columns = [
            [records]
            for records in (self._passages, self._leads, self._hints, self._cells)
        ]
        return pa.table(
            [first_id, seeds.pack([0, len(seeds.key)]), *list_columns],
            schema=FINDINGS_SCHEMA,
        )

    def _lead(self, doc_id: int, source_id: int, chain: list[MatchBlock]) -> Candidate:
        """Build a candidate by padding both ends of a chain by its maximum gap plus ``min_words``."""
        search = self._search
        first = chain[0]
        last = chain[-1]
        max_gap = max(
            search.longest_burst, search.edits_borne_by(last.end - first.start)
        )
        margin = max_gap + search.min_words
        start = max(first.start - margin, 0)
        source_start = (
            max(first.source_start - margin, 0) // _EXCERPT_STEP * _EXCERPT_STEP
        )
        source_end = -(-(last.source_end + margin) // _EXCERPT_STEP) * _EXCERPT_STEP
        shift = first.source_start - source_start - first.start + start
        return Candidate(
            doc_id, source_id, start, last.end + margin, source_start, source_end, shift
        )


class _Patchwork:
    """Block boundaries in a document's fragmented regions that no confirmed passage covers."""

    def __init__(
        self, search: PassageSearch, pieces: list[_Piece], confirmed: _RangeIndex
    ) -> None:
        self._search = search
        self._pieces = pieces
        self._cut = confirmed
        self._seams = []
        blocks = [piece.block for piece in pieces]
        min_span = search.min_words - search.max_edits
        if len(blocks) == 1 or blocks[-1].end - blocks[0].start < min_span:
            return
        gaps = [max(right.start - left.end, 0) for left, right in pairwise(blocks)]
        # Probability that a seed is unaffected by randomly distributed edits at min_identity.
        intact_probability = search.min_identity**search.seed_words
        next_boundary = 0
        for low, high in similar_ranges(blocks, gaps, 1 - intact_probability):
            if blocks[high - 1].end - blocks[low].start >= min_span:
                boundaries, next_boundary = (
                    range(max(low, next_boundary), high - 1),
                    high - 1,
                )
                self._seams += [
                    i
                    for i in boundaries
                    if not confirmed.hold(blocks[i].start, blocks[i + 1].end)
                ]

    def surroundings(self) -> Iterator[tuple[int, int]]:
        """Yield the range spanning both blocks at each boundary, up to ``min_words`` per side."""
        for (_, left), (_, right) in (
            self._pieces[boundary : boundary + 2] for boundary in self._seams
        ):
            margin = self._search.min_words
            yield max(left.start, left.end - margin), min(
                right.end, right.start + margin
            )

    def seam_seeds(self) -> Iterator[tuple[int, int, int]]:
        """Yield the position, role and key of each boundary sequence shorter than a passage.

        A boundary's signature is its two source ids and the offset between their diagonals, so it
        is unaffected by edits within the blocks. Each single boundary also gets a coarser key, a
        stricter key, and one key for each way its two sides can add up to a full passage.
        """
        search = self._search
        blocks = [piece.block for piece in self._pieces]
        signatures = list(map(self._name, range(len(blocks) - 1 if self._seams else 0)))
        # Small diagonal shifts within the same source are ordinary edits, not breakpoints.
        tolerance = search.max_edits
        breakpoints = [
            i
            for i, (left, right, shift) in enumerate(signatures)
            if left != right or abs(shift) > tolerance
        ]
        segment_ends = [-1, *breakpoints, len(blocks) - 1]
        uncovered = set(self._seams)
        for index, boundary in enumerate(breakpoints):
            if boundary not in uncovered:
                continue
            signature, left, right = (
                signatures[boundary],
                blocks[boundary],
                blocks[boundary + 1],
            )
            words_before = min(
                right.start - blocks[segment_ends[index] + 1].start, search.min_words
            )
            words_needed = (
                search.min_words
                - tolerance
                - (blocks[segment_ends[index + 2]].end - right.start)
            )
            keys = [
                (signature, n, n)
                for n in range(0, words_before + 1, tolerance or 1)
                if n >= words_needed
            ]
            keys += [
                (signature[:2], signature[2] // _EXCERPT_STEP),
                (signature, left.source_end),
                signature,
            ]
            for next_boundary in breakpoints[index + 1 : index + search.min_words]:
                if blocks[next_boundary].end <= right.start + search.min_words:
                    keys.append((keys[-1], signatures[next_boundary]))
            is_covered = self._cut.hold(left.start, left.end) and self._cut.hold(
                right.start, right.end
            )
            yield from (
                (right.start, OFFERS | ASKS * (not is_covered), hash(key))
                for key in keys
            )

    def _name(self, boundary: int) -> tuple[int, int, int]:
        (left_source_id, left), (right_source_id, right) = self._pieces[
            boundary : boundary + 2
        ]
        return (
            left_source_id,
            right_source_id,
            right.source_start - right.start - left.source_start + left.start,
        )


def _dense_region_mask(
    positions: np.ndarray, min_count: int, window_size: int
) -> np.ndarray:
    """Flag positions in any ``window_size``-word window with at least ``min_count`` positions."""
    spans = (
        positions[min_count - 1 :] - positions[: max(len(positions) - min_count + 1, 0)]
    )
    window_starts = np.flatnonzero(spans < window_size)
    deltas = np.zeros(len(positions) + 1, np.int64)
    deltas[window_starts] += 1
    deltas[window_starts + min_count] -= 1
    return np.cumsum(deltas[:-1]) > 0


def _build_long_seeds(
    search: PassageSearch,
    matches: Seeds,
    positions: np.ndarray,
    fingerprints: np.ndarray,
    exact_ranges: _RangeIndex,
) -> Seeds:
    """Build a seed per ``min_words`` window of shared seeds, skipping known exact duplicates."""
    last_offset = search.min_words - search.seed_words
    indices = np.flatnonzero(
        positions[last_offset:] - positions[: max(len(positions) - last_offset, 0)]
        == last_offset
    )
    indices = indices[~exact_ranges.hold_each(positions[indices], search.min_words)]
    keys = np.zeros(len(indices), np.uint64)
    is_query = np.ones(len(indices), bool)
    for offset in *range(0, last_offset, search.seed_words), last_offset:
        keys = keys * GOLDEN_RATIO_64 + fingerprints[indices + offset]
        is_query &= matches.key[indices + offset] != matches.doc_id[indices]
    roles = OFFERS | TAGGED | ASKS * is_query
    return Seeds.of(
        matches.doc_id[indices], matches.position[indices], roles, mix64(keys)
    )


def _find_minimal_cover(passages: list[tuple]) -> list[tuple]:
    """Return the smallest subset of a document's passages that covers the same words."""
    get_start, get_end = itemgetter(2), itemgetter(3)
    cover: list[tuple] = []
    for passage in sorted(passages, key=lambda p: (get_start(p), -get_end(p))):
        if not cover or get_end(passage) > get_end(cover[-1]):
            if len(cover) > 1 and get_start(passage) <= get_end(cover[-2]):
                cover.pop()
            cover.append(passage)
    return cover


def _merge_overlapping_candidates(candidates: Iterable[Candidate]) -> list[Candidate]:
    """Merge a document pair's candidates that overlap in both texts, to avoid aligning words twice."""
    merged: list[Candidate] = []
    for candidate in sorted(candidates):
        previous = (
            merged[-1]
            if merged and merged[-1].source_id == candidate.source_id
            else None
        )
        overlaps = previous and candidate.start < previous.end
        if (
            overlaps
            and previous.source_start <= candidate.source_start < previous.source_end
        ):
            end = max(previous.end, candidate.end)
            source_end = max(previous.source_end, candidate.source_end)
            merged[-1] = previous._replace(end=end, source_end=source_end)
        else:
            merged.append(candidate)
    return merged
