"""Word-level alignment of two texts along a chain of exact matches.

An edit inserts, deletes or substitutes one word. Gaps between matches are aligned with the
bit-vector edit distance algorithm (Myers, 1999). Flanks are extended with wavefronts, which track
the furthest-reaching point on each diagonal for a given edit count (Ukkonen, 1985).
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise, product
from typing import NamedTuple

from skyhex.llm.chaining import MatchBlock

Words = Sequence[int]


class Alignment(NamedTuple):
    """A span of words, its matching span in the source, and the number of edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


@dataclass(frozen=True)
class SimilarityThresholds:
    """The minimum length (``min_words``) and unedited fraction (``min_identity``) of a passage."""

    min_words: int = 50
    min_identity: float = 0.8

    @cached_property
    def tolerance(self) -> float:
        return 1 - self.min_identity + 1e-9

    @cached_property
    def max_edits(self) -> int:
        """The maximum number of edits allowed in a minimum-length passage."""
        return self.edits_in(self.min_words)

    @cached_property
    def longest_burst(self) -> int:
        """The maximum number of edits between two spans that form a passage only when combined."""
        return self.edits_borne_by(2 * self.min_words)

    def edits_in(self, length: int) -> int:
        return math.floor(self.tolerance * length)

    def edits_borne_by(self, n_matches: int) -> int:
        return math.floor(self.tolerance * n_matches / self.min_identity)

    def proven_by(self, chain: Sequence[MatchBlock]) -> list[Alignment]:
        """Return the passages in a chain that qualify even if every word in its gaps is an edit."""
        if chain[-1].end - chain[0].start < self.min_words:
            return []
        gap_edits = [max(_gap(*pair)) for pair in pairwise(chain)]
        cores = self._cores(chain, gap_edits)
        return [core for core in cores if core.end - core.start >= self.min_words]

    def align(
        self, words: Words, source: Words, chain: Sequence[MatchBlock]
    ) -> Iterator[Alignment]:
        """Yield the aligned passages along a chain. Each starts and ends on a matching word."""
        blocks = _extend_blocks(words, source, chain)
        gap_edits = [
            self._edits_between(words, source, *pair) for pair in pairwise(blocks)
        ]
        for start, end, source_start, source_end, edits in self._cores(
            blocks, gap_edits
        ):
            left_flanks = self._flanks(words[:start][::-1], source[:source_start][::-1])
            right_flanks = self._flanks(words[end:], source[source_end:])
            candidates = [
                (length, left, right)
                for left, right in product(left_flanks, right_flanks)
                if (length := left[0] + end - start + right[0]) >= self.min_words
                and left[2] + edits + right[2] <= self.tolerance * length
            ]
            if candidates:
                _, left, right = max(candidates)
                bounds = start - left[0], end + right[0], source_start - left[1]
                yield Alignment(
                    *bounds, source_end + right[1], left[2] + edits + right[2]
                )

    def _cores(
        self, blocks: Sequence[MatchBlock], gap_edits: Sequence[int]
    ) -> Iterator[Alignment]:
        """Yield the maximal spans within the edit tolerance that start and end on a block.

        A gap of more than ``longest_burst`` edits between two passages is treated as unrelated
        text, so the passages are not merged.
        """

        def meets_min_length(low: int, high: int) -> bool:
            return blocks[high - 1].end - blocks[low].start >= self.min_words

        split_points = [
            i + 1 for i, edits in enumerate(gap_edits) if edits > self.longest_burst
        ]
        if split_points:
            ranges = similar_ranges(blocks, gap_edits, self.tolerance, split_points)
            passages = [
                block_range for block_range in ranges if meets_min_length(*block_range)
            ]
            split_points = sorted(
                set(split_points)
                & {low for low, _ in passages}
                & {high for _, high in passages}
            )
        cumulative_edits = [0, *accumulate(gap_edits)]
        selected = []
        for block_range in similar_ranges(
            blocks, gap_edits, self.tolerance, split_points
        ):
            # A range is redundant if the passages before and after it overlap.
            overlaps = len(selected) > 1 and block_range[0] < selected[-2][1]
            if (
                overlaps
                and meets_min_length(*block_range)
                and meets_min_length(*selected[-2])
            ):
                selected.pop()
            selected.append(block_range)
        for low, high in selected:
            first, last, edits = (
                blocks[low],
                blocks[high - 1],
                cumulative_edits[high - 1] - cumulative_edits[low],
            )
            yield Alignment(
                first.start, last.end, first.source_start, last.source_end, edits
            )

    def _edits_between(
        self, words: Words, source: Words, left: MatchBlock, right: MatchBlock
    ) -> int:
        """Count the edits in a gap. Very long gaps are aligned in chunks to keep the cost linear."""
        gap = words[left.end : right.start]
        source_gap = source[left.source_end : right.source_start]
        n_chunks = max(len(gap), len(source_gap)) // (2 * self.min_words) + 1
        return sum(
            map(edit_distance, _parts(gap, n_chunks), _parts(source_gap, n_chunks))
        )

    def _flanks(self, words: Words, source: Words) -> list[tuple[int, int, int]]:
        """Return the furthest extension for each edit count, as ``(length, source_length, edits)``.

        A flank ends on a matching word and has no more edits than matches. It contains no seed, so
        it is shorter than a passage and is limited to ``max_edits`` edits.
        """
        flanks, wavefront, max_edits = [(0, 0, 0)], {0: 0}, self.max_edits
        words_per_edit = round(self.min_identity / self.tolerance)
        for edits in range(1, max_edits + 1):
            # Prune paths that lag too far behind to recover with the remaining edits.
            wavefront = _next_wavefront(
                words,
                source,
                wavefront,
                2 * max_edits - words_per_edit * (max_edits - edits),
            )
            candidates = [
                (offset, offset + diagonal, edits)
                for diagonal, offset in wavefront.items()
                if min(offset, offset + diagonal) > 0
                and max(offset, offset + diagonal) >= 2 * edits
                if words[offset - 1] == source[offset + diagonal - 1]
            ]
            flanks += [max(candidates)] if candidates else []
            if not wavefront:
                break
        return flanks


def similar_ranges(
    blocks: Sequence[MatchBlock],
    gap_edits: Sequence[int],
    tolerance: float,
    split_points: Iterable[int] = (),
) -> Iterator[tuple[int, int]]:
    """Yield the maximal block ranges whose gap edits are at most ``tolerance`` times their length.

    Ranges may overlap, but never cross any of the ``split_points``.
    """
    cumulative_edits = [0, *accumulate(gap_edits)]
    for low, high in pairwise([0, *split_points, len(blocks)]):
        slack = (
            tolerance * blocks[i].end - cumulative_edits[i]
            for i in reversed(range(low, high))
        )
        max_slack = list(accumulate(slack, max))
        last_end = low
        for i in range(low, high):
            end = high - bisect_left(
                max_slack, tolerance * blocks[i].start - cumulative_edits[i]
            )
            if end > last_end:
                yield i, (last_end := end)


def edit_distance(words: Words, source: Words) -> int:
    match_masks: dict[int, int] = defaultdict(int)
    for i, word in enumerate(source):
        match_masks[word] |= 1 << i
    # Bit vectors mark the +1 and -1 vertical deltas in a column of the edit distance matrix.
    v_pos = full_mask = (1 << len(source)) - 1
    v_neg = 0
    for word in words:
        match_or_neg = match_masks.get(word, 0) | v_neg
        diag_zero = ((match_or_neg & v_pos) + v_pos ^ v_pos) | match_or_neg
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
    return len(words) + v_pos.bit_count() - v_neg.bit_count()


def _gap(left: MatchBlock, right: MatchBlock) -> tuple[int, int]:
    return right.start - left.end, right.source_start - left.source_end


def _parts(words: Words, count: int) -> Iterator[Words]:
    return (
        words[len(words) * i // count : len(words) * (i + 1) // count]
        for i in range(count)
    )


def _extend_blocks(
    words: Words, source: Words, chain: Sequence[MatchBlock]
) -> list[MatchBlock]:
    """Verify each block against the texts and extend it in both directions while words match."""
    extended: list[MatchBlock] = []
    end = source_end = 0
    for block in chain:
        diagonal = block.source_start - block.start
        min_start = max(end, source_end - diagonal)
        start = max(block.start, min_start)
        stop = block.end
        if (
            start < stop
            and words[start:stop] == source[start + diagonal : stop + diagonal]
        ):
            while (
                start > min_start and words[start - 1] == source[start + diagonal - 1]
            ):
                start -= 1
            end = stop
            max_end = min(len(words), len(source) - diagonal)
            while end < max_end and words[end] == source[end + diagonal]:
                end += 1
            source_end = end + diagonal
            extended.append(MatchBlock(start, start + diagonal, end - start))
    return extended


def _next_wavefront(
    words: Words, source: Words, wavefront: dict[int, int], min_offset: float
) -> dict[int, int]:
    """Return each diagonal's furthest offset after one more edit, pruning below ``min_offset``."""
    next_offsets = {}
    n_words = len(words)
    n_source = len(source)
    for diagonal in range(min(wavefront) - 1, max(wavefront) + 2):
        max_offset = min(n_words, n_source - diagonal)
        offset = max(
            wavefront.get(diagonal, -2) + 1,
            wavefront.get(diagonal + 1, -2) + 1,
            wavefront.get(diagonal - 1, -1),
        )
        if 0 <= offset < max_offset:
            while offset < max_offset and words[offset] == source[offset + diagonal]:
                offset += 1
            if offset >= min_offset:
                next_offsets[diagonal] = offset
    return next_offsets
