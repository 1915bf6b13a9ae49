"""Subword segmentation lattices and a vectorised forward-backward algorithm for batches of words."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

_NO_PIECE = -1


class PieceTrie:
    """A trie of vocabulary pieces, stored as sorted arrays for vectorised lookup from many start positions."""

    def __init__(self, pieces: Sequence[bytes]):
        children, piece_id_by_node = {}, {}
        for piece_id, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            piece_id_by_node[node] = piece_id
        self.n_pieces = len(pieces)
        self._steps = np.array(sorted(children))
        self._nodes = np.array(
            [children[transition] for transition in self._steps.tolist()]
        )
        self._pieces = np.array(
            [piece_id_by_node.get(node, _NO_PIECE) for node in self._nodes.tolist()]
        )

    def matches(
        self, text: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of start offsets, end offsets and piece ids for matches up to `max_lengths[start]` bytes."""
        starts = np.flatnonzero(max_lengths)
        nodes, length = np.zeros_like(starts), 0
        while starts.size:
            transitions = nodes << 8 | text[starts + length]
            indices = np.minimum(
                np.searchsorted(self._steps, transitions), len(self._steps) - 1
            )
            has_transition = self._steps[indices] == transitions
            length = length + 1
            is_piece = has_transition & (self._pieces[indices] != _NO_PIECE)
            yield starts[is_piece], starts[is_piece] + length, self._pieces[
                indices[is_piece]
            ]
            can_extend = has_transition & (max_lengths[starts] > length)
            starts = starts[can_extend]
            nodes = self._nodes[indices[can_extend]]


class Lattice:
    """A segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece.

    Each path from a word's first node to its last is a segmentation. Every individual byte must be
    in the vocabulary so that at least one path exists.
    """

    def __init__(self, trie: PieceTrie, words: Sequence[bytes]):
        n_nodes = np.array([len(word) + 1 for word in words])
        self._last = np.cumsum(n_nodes) - 1
        node_to_word = np.repeat(np.arange(len(words)), n_nodes)
        self._to_end = self._last[node_to_word] - np.arange(len(node_to_word))
        self._from_start = n_nodes[node_to_word] - 1 - self._to_end
        edges = trie.matches(np.frombuffer(b"\0".join(words), np.uint8), self._to_end)
        self._starts, self._ends, self._pieces = map(
            np.concatenate, zip(*edges, strict=True)
        )
        self._words = node_to_word[self._starts]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute each word's log likelihood, marginalised over segmentations, using the forward algorithm.

        `log_probabilities` has one row per piece and, optionally, one column per model.
        """
        return self._forward(log_probabilities)[self._last]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts under one model, weighting each segmentation by its posterior probability."""
        forward = self._forward(log_probabilities)
        backward = self._sweep(
            self._ends, self._starts, self._to_end, log_probabilities
        )
        edge_scores = (
            forward[self._starts]
            + log_probabilities[self._pieces]
            + backward[self._ends]
        )
        posteriors = np.exp(edge_scores - forward[self._last][self._words])
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], len(log_probabilities)
        )

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._starts, self._ends, self._from_start, log_probabilities
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        scores: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp of all path scores from depth 0 to each node, one depth at a time."""
        order = np.argsort(depths[targets] * len(depths) + targets)
        sources = sources[order]
        targets = targets[order]
        piece_ids = self._pieces[order]
        edge_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        nodes = targets[edge_offsets[:-1]]
        log_sums = np.zeros((len(depths), *scores.shape[1:]))
        for start, end in pairwise(
            np.flatnonzero(np.diff(depths[nodes], prepend=-1, append=-1)).tolist()
        ):
            edges = slice(edge_offsets[start], edge_offsets[end])
            path_scores = log_sums[sources[edges]] + scores[piece_ids[edges]]
            log_sums[nodes[start:end]] = np.logaddexp.reduceat(
                path_scores, edge_offsets[start:end] - edges.start
            )
        return log_sums
