"""Sample lattice paths without replacement using Gumbel-perturbed A* search.

Adding independent Gumbel noise to each path's log probability and taking the top ``k`` yields a
sample without replacement. There are too many paths to enumerate, so the noise is sampled top-down:
the maximum perturbed score in a set of paths is itself Gumbel-distributed, with location equal to
the log of the set's total probability (Maddison et al., "A* Sampling", 2014; Kool et al.,
"Stochastic Beams", 2019). The lattice's backward pass provides that total, so the search heuristic
is exact.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import count
from random import Random
from typing import NamedTuple

import numpy as np

from skyhex.llm.arrays import RaggedArray
from skyhex.llm.piece_lattice import WORD_END, Lattice

# After this many pieces, the rest of a word is sampled in a single pass over its remaining bytes.
_PIECES_ONE_BY_ONE = 32


class Sample(NamedTuple):
    edges: np.ndarray
    log_probability: float
    log_inclusion: float


class _PrefixNode(NamedTuple):
    """A search node covering all paths that start with ``prefix``, except ``emitted`` if set."""

    prefix: np.ndarray
    log_prefix: float
    word: int
    node: int
    emitted: np.ndarray | None = None
    log_emitted_rest: float = -math.inf

    def log_total(self) -> float:
        remaining_mass = -math.expm1(self.log_emitted_rest)
        return (
            self.log_prefix + math.log(remaining_mass)
            if remaining_mass > 0
            else -math.inf
        )


class GumbelSearch:
    """Gumbel top-k search over the paths of a single text in a lattice."""

    def __init__(self, lattice: Lattice, text: int, seed: int) -> None:
        self._lattice = lattice
        self._random = Random(seed)
        first_word, self._end = lattice.text_words[text : text + 2].tolist()
        self._agenda: list[tuple[float, int, _PrefixNode]] = []
        self._arrivals = count()
        self._push(
            self._gumbel(0.0),
            _PrefixNode(np.empty(0, np.int32), 0.0, first_word, WORD_END),
        )

    def best_paths(self, draws: Sequence[RaggedArray]) -> list[Sample]:
        """Sample one distinct path per independent draw, or all paths if fewer exist.

        The argmax of a set of perturbed paths is independent of its maximum score. A node popped
        from the priority queue can therefore be completed with an ordinary random draw, and is
        expanded edge by edge only when it is popped again for its remaining paths.
        """
        samples = []
        while self._agenda and len(samples) < len(draws):
            neg_score, _, state = heapq.heappop(self._agenda)
            if state.emitted is None:
                suffix = self._completion(state, draws[len(samples)])
                log_suffix = float(self._lattice.log_probability.take(suffix).sum())
                path = np.concatenate([state.prefix, suffix])
                samples.append((path, state.log_prefix + log_suffix))
                self._push_below(
                    -neg_score,
                    state._replace(emitted=path, log_emitted_rest=log_suffix),
                )
            elif children := [
                child for child in self._split(state) if child.log_total() > -math.inf
            ]:
                best_child = max(
                    children, key=lambda child: self._gumbel(child.log_total())
                )
                self._push(-neg_score, best_child)
                for child in children:
                    if child is not best_child:
                        self._push_below(-neg_score, child)
        threshold = -self._agenda[0][0] if self._agenda else -math.inf
        return [
            Sample(path, log_p, _gumbel_log_survival(log_p, threshold))
            for path, log_p in samples
        ]

    def _completion(self, state: _PrefixNode, draw: RaggedArray) -> np.ndarray:
        """Sample edges to finish the current word, then append the draw's edges for later words."""
        lattice = self._lattice
        edges = []
        node = state.node
        while node != WORD_END and len(edges) < _PIECES_ONE_BY_ONE:
            out_edges = range(lattice.first_edge[node], lattice.first_edge[node + 1])
            edges.append(
                max(
                    out_edges,
                    key=lambda e: self._gumbel(lattice.log_probability.item(e)),
                )
            )
            node = lattice.target[edges[-1]]
        if node != WORD_END:
            seed = np.uint64(self._random.getrandbits(64))
            edges = np.append(edges, lattice.finish_word(node, seed))
        remaining_edges = draw.values[draw.bounds[state.word] : draw.bounds[self._end]]
        return np.concatenate([np.array(edges, np.int32), remaining_edges])

    def _split(self, state: _PrefixNode) -> Iterator[_PrefixNode]:
        lattice = self._lattice
        word = state.word
        node = state.node
        depth = len(state.prefix)
        if node == WORD_END and word < self._end:
            word, node = word + 1, lattice.roots.item(word)
        for edge in range(lattice.first_edge[node], lattice.first_edge[node + 1]):
            log_edge = lattice.log_probability.item(edge)
            child_fields = state.log_prefix + log_edge, word, lattice.target.item(edge)
            if edge == state.emitted.item(depth):
                log_suffix = state.log_emitted_rest - log_edge
                yield _PrefixNode(
                    state.emitted[: depth + 1], *child_fields, state.emitted, log_suffix
                )
            else:
                prefix = state.emitted[: depth + 1].copy()
                prefix[-1] = edge
                yield _PrefixNode(prefix, *child_fields)

    def _gumbel(self, location: float) -> float:
        return location - math.log(self._random.expovariate(1) or math.ulp(0))

    def _push(self, score: float, state: _PrefixNode) -> None:
        heapq.heappush(self._agenda, (-score, next(self._arrivals), state))

    def _push_below(self, max_score: float, state: _PrefixNode) -> None:
        """Enqueue a node with a score from a Gumbel distribution truncated at ``max_score``."""
        if (location := state.log_total()) > -math.inf:
            raw_score = self._gumbel(location)
            self._push(
                min(raw_score, max_score)
                - math.log1p(math.exp(-abs(raw_score - max_score))),
                state,
            )


def _gumbel_log_survival(location: float, threshold: float) -> float:
    """Return the log probability that a Gumbel(``location``) variable exceeds ``threshold``."""
    margin = location - threshold
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
