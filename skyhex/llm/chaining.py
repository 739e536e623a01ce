"""Collinear chaining: find the best ordered sequences of exact matches between two texts."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from skyhex.llm.arrays import run_starts

_EMPTY_ENTRY = (float("-inf"), -1)


class MatchBlock(NamedTuple):
    """An exact match of ``length`` words between a document and its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class _MaxFenwickTree:
    """Fenwick tree for prefix-maximum queries in logarithmic time."""

    def __init__(self, size: int) -> None:
        self._tree = [_EMPTY_ENTRY] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], entry)
            index += index & -index

    def best(self, prefix_length: int) -> tuple[float, int]:
        max_entry = _EMPTY_ENTRY
        while prefix_length:
            max_entry = max(max_entry, self._tree[prefix_length])
            prefix_length &= prefix_length - 1
        return max_entry


def merge_seeds(
    pair_ids: np.ndarray, starts: np.ndarray, source_starts: np.ndarray, seed_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping seed matches that share a text pair and a diagonal.

    Each pair's matches must be sorted by start. Returns the index of each block's first match and
    the block's length.
    """
    diagonals = source_starts - starts
    # Most matches directly follow the previous one and can be merged without sorting.
    breaks = (
        run_starts(pair_ids)
        | run_starts(diagonals)
        | run_starts(starts - np.arange(len(starts)))
    )
    first_indices = np.flatnonzero(breaks)
    last_indices = np.flatnonzero(np.roll(breaks, -1))
    order = np.lexsort((diagonals[first_indices], pair_ids[first_indices]))
    first_indices = first_indices[order]
    ends = starts[last_indices[order]] + seed_words
    is_block_start = run_starts(pair_ids[first_indices]) | run_starts(
        diagonals[first_indices]
    )
    is_block_start |= starts[first_indices] > np.roll(ends, 1)
    first_indices = first_indices[is_block_start]
    ends = ends[np.roll(is_block_start, -1)]
    order = np.argsort(first_indices)
    return first_indices[order], (ends - starts[first_indices])[order]


def best_chains(
    blocks: Sequence[MatchBlock], gap_cost: float
) -> list[list[MatchBlock]]:
    """Trim blocks that overlap at an edit, then chain them with :func:`chain_blocks`."""
    if len(blocks) == 1:
        return [list(blocks)]
    trimmed = [blocks[0]]
    for previous, block in pairwise(blocks):
        overlap = max(
            previous.end - block.start, previous.source_end - block.source_start
        )
        trim = overlap if 0 < 2 * overlap <= block.length else 0
        trimmed.append(
            MatchBlock(
                block.start + trim, block.source_start + trim, block.length - trim
            )
        )
    return [chain for _, chain in chain_blocks(sorted(trimmed), gap_cost)]


def chain_blocks(
    blocks: Sequence[MatchBlock], gap_cost: float
) -> Iterator[tuple[float, list[MatchBlock]]]:
    """Partition blocks, which must be sorted by start, into chains and yield ``(score, chain)``.

    A chain advances in both texts. Its score is the number of matched words minus ``gap_cost`` for
    each word skipped in either text. The best chain is yielded first, and backtracking for later
    chains stops at any block that is already assigned.

    The gap cost separates into one term per endpoint, so a sweep over the document can look up each
    block's best predecessor in a Fenwick tree indexed by source end position.
    """
    source_ends = sorted({block.source_end for block in blocks})
    tree = _MaxFenwickTree(len(source_ends))
    pending = sorted(range(len(blocks)), key=lambda i: blocks[i].end, reverse=True)
    scores: list[float] = []
    predecessors: list[int | None] = []
    for block in blocks:
        while blocks[pending[-1]].end <= block.start:
            candidate = blocks[index := pending.pop()]
            adjusted_score = scores[index] + gap_cost * (
                candidate.end + candidate.source_end
            )
            tree.offer(
                bisect_right(source_ends, candidate.source_end), (adjusted_score, index)
            )
        adjusted_score, index = tree.best(bisect_right(source_ends, block.source_start))
        gain = adjusted_score - gap_cost * (block.start + block.source_start)
        scores.append(block.length + max(gain, 0))
        predecessors.append(index if gain > 0 else None)

    unassigned = set(range(len(blocks)))
    for last in sorted(unassigned, key=lambda i: -scores[i]):
        chain, index = [], last
        while index in unassigned:
            unassigned.remove(index)
            chain.append(first := index)
            index = predecessors[index]
        if chain:
            score = scores[last] - scores[first] + blocks[first].length
            yield score, [blocks[i] for i in reversed(chain)]
