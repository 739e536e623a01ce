"""SentencePiece vocabulary and segmentation lattice for a batch of texts."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from skyhex.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    binary_array,
    lengths_to_offsets,
    mix64,
    run_starts,
    to_utf8_bytes,
)

WORD_END = 0

_CERTAIN = 1 << 32
# Words are processed together in vectorized steps. Once at most this many remain, vectorization
# no longer outweighs its overhead, so the rest are handled in a separate linear pass.
_FEW_TO_SUM, _FEW_TO_DRAW = 8, 64


class Vocabulary:
    """The pieces of a SentencePiece model with byte fallback, and their log probabilities.

    Unigram models store log probabilities directly. BPE models only have merge ranks, which are
    converted to probabilities using Zipf's law. Texts are not normalized, except for a prepended
    space.
    """

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_ids = {
            i for i in ids if processor.is_control(i) or processor.is_unknown(i)
        }
        byte_by_id = {
            i: int(processor.id_to_piece(i)[1:-1], 16)
            for i in ids
            if processor.is_byte(i)
        }
        if len(byte_by_id) != 256:
            raise ValueError("The model needs byte fallback to encode every text.")
        text_by_id = {
            i: processor.id_to_piece(i).replace("▁", " ").encode()
            for i in ids
            if i not in special_ids
            and i not in byte_by_id
            and not processor.is_unused(i)
        }
        surfaces = [
            bytes([byte_by_id[i]]) if i in byte_by_id else text_by_id.get(i, b"")
            for i in ids
        ]
        self._surfaces = pa.array(surfaces, pa.binary())
        self.byte_ids = np.array(sorted(byte_by_id, key=byte_by_id.get), np.int32)
        self.stays_within_words = not any(
            b" " in text.lstrip(b" ") for text in text_by_id.values()
        )
        self.steps, self.piece_at = _build_trie(text_by_id)

        scores = np.array([processor.get_score(i) for i in text_by_id])
        if (scores == scores.round()).all():
            zipf = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf / zipf.sum())
        self.log_probabilities = np.full(len(ids), scores.min() - 10)
        self.log_probabilities[list(text_by_id)] = scores

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes, skipping special and null ids."""
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        surfaces = self._surfaces.take(ids.flatten()).fill_null(b"")
        decoded = pc.binary_join(pa.ListArray.from_arrays(offsets, surfaces), b"")
        without_prefix = pc.binary_replace_slice(decoded, 0, 1, b"")
        return pc.if_else(pc.starts_with(decoded, " "), without_prefix, decoded)


class Lattice:
    """All segmentations of a batch of texts, weighted by probability to the power ``alpha``.

    Pieces never cross a word boundary, so a text's lattice is the concatenation of its word
    lattices, and each distinct word is built once. Nodes are byte positions, and a word's last edge
    leads to ``WORD_END``. ``log_probability`` holds each edge's log probability given its start
    node, marginalized over all paths that can follow it.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, alpha: float) -> None:
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        data, self._text_starts = to_utf8_bytes(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_start = np.zeros(len(data) + 1, bool)
        if vocabulary.stays_within_words:
            is_start[1 : len(data)] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        is_start[self._text_starts] = True
        self._word_starts = np.flatnonzero(is_start)
        self.text_words = np.searchsorted(self._word_starts, self._text_starts)

        words = binary_array(data, self._word_starts).dictionary_encode()
        word_bytes, bounds = to_utf8_bytes(words.dictionary)
        # Order nodes by the bytes remaining in their word, so that edges point to lower node ids.
        remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(word_bytes))
        positions = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        node_at = np.zeros(len(word_bytes) + 1, np.int32)
        node_at[positions] = np.arange(1, len(word_bytes) + 1)
        self.roots = node_at[bounds[:-1]][words.indices.to_numpy()]
        node_at[bounds] = WORD_END
        self._node_at = node_at
        self._places = positions.astype(np.int32)
        self._word_bounds = bounds

        edge_counts, self.length, self.piece = _find_edges(
            vocabulary, word_bytes, positions, remaining[positions]
        )
        self.first_edge = np.concatenate([[0], lengths_to_offsets(edge_counts)])
        self.target = node_at[np.repeat(positions, edge_counts) + self.length]
        self.log_probability = alpha * vocabulary.log_probabilities[self.piece]
        self._normalize(
            np.flatnonzero(run_starts(remaining[positions])) + 1, edge_counts
        )

    def draw(self, seeds: np.ndarray) -> RaggedArray:
        """Sample one path through each text and return its edges grouped by word.

        Each choice depends only on the text's seed and the position within the text.
        """
        sampled_edges = np.full(self._word_starts[-1], -1, np.int32)
        positions = self._word_starts[:-1]
        node = self.roots
        text_base_seeds = seeds - self._text_starts[:-1].view(np.uint64)
        word_base_seeds = np.repeat(text_base_seeds, np.diff(self.text_words))
        while len(node) > _FEW_TO_DRAW:
            edge = self._choose(node, word_base_seeds + positions.view(np.uint64))
            sampled_edges[positions] = edge
            node = self.target.take(edge)
            active = np.flatnonzero(node != WORD_END)
            positions = positions.take(active) + self.length.take(edge.take(active))
            node = node.take(active)
            word_base_seeds = word_base_seeds.take(active)
        for start, start_node, seed in zip(
            positions, node, word_base_seeds + positions.view(np.uint64)
        ):
            suffix_edges = self.finish_word(start_node, seed)
            sampled_edges[start : start + len(suffix_edges)] = suffix_edges
        edges = sampled_edges.take(np.flatnonzero(sampled_edges >= 0))
        ends = np.flatnonzero(self.target.take(edges) == WORD_END) + 1
        return RaggedArray(edges, np.concatenate([[0], ends]))

    def finish_word(self, node: int, seed: np.uint64) -> np.ndarray:
        """Sample edges at all remaining bytes of a word at once, then follow the path from ``node``."""
        position = self._places[node - 1]
        end = self._word_bounds[np.searchsorted(self._word_bounds, position, "right")]
        nodes = np.append(node, self._node_at[position + 1 : end])
        edges = self._choose(nodes, seed + np.arange(len(nodes), dtype=np.uint64))
        lengths = memoryview(self.length.take(edges))
        visited = bytearray(len(nodes))
        offset = 0
        while offset < len(visited):
            visited[offset] = True
            offset += lengths[offset]
        return edges[np.frombuffer(visited, bool)]

    def _choose(self, nodes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per node according to the edge probabilities."""
        random_values = (mix64(seeds * GOLDEN_RATIO_64) >> np.uint64(32)).astype(
            np.uint32
        )
        edge = self.first_edge.take(nodes)
        pending = np.flatnonzero(random_values > self._last_luck.take(edge))
        while len(pending):
            edge[pending] += 1
            exceeds_cdf = random_values.take(pending) > self._last_luck.take(
                edge.take(pending)
            )
            pending = pending[exceeds_cdf]
        return edge

    def _normalize(self, level_starts: np.ndarray, edge_counts: np.ndarray) -> None:
        """Normalize edge weights with a backward pass that sums over all paths from each node."""
        first_edge = self.first_edge
        log_weights = self.log_probability
        log_totals = np.zeros(len(edge_counts) + 1)
        for low, high in pairwise(memoryview(np.append(level_starts, len(log_totals)))):
            if high - low <= _FEW_TO_SUM:
                self._sum_one_by_one(low, log_totals)
                break
            edges = slice(first_edge[low], first_edge[high])
            log_weights[edges] += log_totals[self.target[edges]]
            log_totals[low:high] = np.logaddexp.reduceat(
                log_weights[edges], first_edge[low:high] - first_edge[low]
            )
        log_weights -= np.repeat(log_totals[1:], edge_counts)

        # Use fixed-point sums so that rounding does not depend on a word's position in the batch.
        cumulative = lengths_to_offsets(
            (np.exp(log_weights) * _CERTAIN).astype(np.int64)
        )
        node_cdf = cumulative[1:] - np.repeat(cumulative[first_edge[1:-1]], edge_counts)
        node_cdf[first_edge[2:] - 1] = _CERTAIN
        self._last_luck = np.clip(node_cdf - 1, 0, _CERTAIN - 1).astype(np.uint32)

    def _sum_one_by_one(self, start_node: int, log_totals: np.ndarray) -> None:
        """Run a scalar backward pass from ``start_node``, matching ``logaddexp``'s order and arithmetic."""
        arrays = self.first_edge, self.target, self.log_probability, log_totals
        first_edge, target, log_weights, totals_view = map(memoryview, arrays)
        for node, (low, high) in enumerate(
            pairwise(first_edge[start_node:]), start_node
        ):
            log_sum = log_weights[low] + totals_view[target[low]]
            for edge in range(low + 1, high):
                log_term = log_weights[edge] + totals_view[target[edge]]
                if log_term > log_sum:
                    log_sum, log_term = log_term, log_sum
                log_sum += math.log1p(math.exp(log_term - log_sum))
            totals_view[node] = log_sum
        self.log_probability[first_edge[start_node] :] += log_totals[
            self.target[first_edge[start_node] :]
        ]


def _build_trie(pieces: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Build the trie's (state, byte) transition table (0 for none) and the piece id of each state."""
    states = {b"": 0}
    for text in pieces.values():
        for length in range(1, len(text) + 1):
            states.setdefault(text[:length], len(states))
    transitions = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
    for text, state in states.items():
        if text:
            transitions[states[text[:-1]], text[-1]] = state
    piece_at = np.full(len(states), -1, np.int32)
    piece_at[[states[text] for text in pieces.values()]] = list(pieces)
    return transitions.ravel(), piece_at


def _find_edges(
    vocabulary: Vocabulary,
    word_bytes: np.ndarray,
    positions: np.ndarray,
    remaining: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the count, lengths and ids of the pieces starting at each position, longest first.

    Positions with no matching piece use byte fallback.
    """
    matches = []
    edge_counts = np.zeros(len(positions), np.int64)
    nodes = np.arange(len(positions))
    state = np.zeros(len(positions), np.int64)
    length = 0
    while len(nodes):
        next_byte = word_bytes.take(positions.take(nodes) + length)
        state = vocabulary.steps.take(state << 8 | next_byte).astype(np.int64)
        length += 1
        piece = vocabulary.piece_at.take(state)
        matched = np.flatnonzero(piece >= 0)
        matches.append((nodes.take(matched), length, piece.take(matched)))
        edge_counts[matches[-1][0]] += 1
        active = np.flatnonzero((state != 0) & (remaining.take(nodes) > length))
        nodes = nodes.take(active)
        state = state.take(active)
    unmatched = np.flatnonzero(edge_counts == 0)
    matches.append(
        (unmatched, 1, vocabulary.byte_ids[word_bytes[positions[unmatched]]])
    )
    edge_counts[unmatched] = 1

    write_offsets = np.cumsum(edge_counts)
    lengths, pieces = np.empty((2, edge_counts.sum()), np.int32)
    for nodes, length, piece in matches:
        write_offsets[nodes] = slots = write_offsets.take(nodes) - 1
        lengths[slots], pieces[slots] = length, piece
    return edge_counts, lengths, pieces
