"""Jaccard similarity self-join of the sets within one task, using a prefix tree."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np


@dataclass
class _Node:
    """Trie node covering sorted sets ``first`` to ``last``, which share its path as a prefix."""

    first: int
    last: int
    label: np.ndarray
    smallest_size: int
    longest_rest: int
    children: list["_Node"] = field(default_factory=list)


class SetTrie:
    """A path-compressed prefix tree of sets, each an ascending array of token ranks.

    ``sizes`` holds the full set sizes. A path may omit tokens that are unique to its set, since
    they cannot contribute to any overlap.
    """

    def __init__(self, paths: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        order = sorted(
            range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()
        )
        self._order = np.array(order)
        self._sizes = sizes[order]
        paths = [paths[i] for i in order]
        lengths = np.array([len(path) for path in paths])
        tokens = np.concatenate(paths)
        self._width = (int(tokens.max(initial=0)) // 64 + 1) * 64
        self._cells = np.repeat(np.arange(len(paths)) * self._width, lengths) + tokens
        self._ends = np.cumsum(lengths)
        self._bits = _build_bitmap(self._cells, len(paths) * self._width // 64).reshape(
            len(paths), -1
        )
        self._root = self._build(paths, lengths)

    def similar_sets(self, threshold: Fraction) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, matching indices) where Jaccard similarity is at least ``threshold``.

        Each similar pair is emitted once. All sets probe the trie in a single traversal. Overlap
        with an edge is computed once for the whole subtree, and a probe is pruned when it cannot
        reach the required overlap even if all remaining tokens match.
        """
        size_weight = threshold.numerator
        overlap_weight = threshold.numerator + threshold.denominator
        all_probes = np.arange(len(self._sizes))
        stack = [(self._root, all_probes, np.zeros_like(all_probes))]
        while stack:
            node, probes, overlaps = stack.pop()
            max_remaining = node.longest_rest
            if len(node.label):
                overlaps = overlaps + self._overlaps(probes, node.label)
                max_remaining = np.minimum(
                    max_remaining, self._tokens_after(probes, node.label[-1])
                )
            required = size_weight * (self._sizes[probes] + node.smallest_size)
            is_candidate = (overlap_weight * (overlaps + max_remaining) >= required) & (
                probes < node.last
            )
            probes, overlaps = probes[is_candidate], overlaps[is_candidate]
            if len(probes) and node.children:
                stack += [(child, probes, overlaps) for child in node.children]
            elif len(probes):
                yield self._order[node.first], self._order[probes]

    def _build(self, paths: Sequence[np.ndarray], lengths: np.ndarray) -> _Node:
        prefix_lengths = np.array(
            [_common_prefix_length(left, right) for left, right in pairwise(paths)], int
        )
        roots: list[_Node] = []
        stack = [(roots, 0, len(paths), 0)]
        while stack:
            siblings, first, stop, depth = stack.pop()
            end = prefix_lengths[first : stop - 1].min(initial=lengths[first])
            min_size = self._sizes[first:stop].min()
            max_length = lengths[first:stop].max()
            node = _Node(
                first, stop - 1, paths[first][depth:end], min_size, max_length - end
            )
            siblings.append(node)
            if stop - first > 1:
                split_points = (
                    np.flatnonzero(prefix_lengths[first : stop - 1] == end) + first + 1
                )
                child_ranges = pairwise([first, *split_points.tolist(), stop])
                stack += [(node.children, low, high, end) for low, high in child_ranges]
        return roots[0]

    def _overlaps(self, probes: np.ndarray, label: np.ndarray) -> np.ndarray:
        low, high = label[0] // 64, label[-1] // 64 + 1
        intersection = self._bits[probes, low:high] & _build_bitmap(
            label - 64 * low, high - low
        )
        return np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)

    def _tokens_after(self, probes: np.ndarray, token: int) -> np.ndarray:
        suffix_starts = np.searchsorted(
            self._cells, probes * self._width + token, "right"
        )
        return self._ends[probes] - suffix_starts


def _build_bitmap(positions: np.ndarray, n_words: int) -> np.ndarray:
    bits = np.zeros(n_words, np.uint64)
    np.add.at(bits, positions >> 6, np.uint64(1) << (positions & 63).astype(np.uint64))
    return bits


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
