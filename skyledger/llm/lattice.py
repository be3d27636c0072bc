"""Segmentation lattices that sum over all tokenizations of a word using the forward algorithm.

All operations are vectorized over a batch of words. Probabilities are in log space throughout.
"""

from typing import NamedTuple

import numpy as np

_DEAD_END, _ROOT = 0, 1


def build_trie_edges(ranks: dict[bytes, int]) -> np.ndarray:
    """Encode a vocabulary as trie edges: (parent node, byte, child node, piece id or -1 if the child is not a piece).

    Pieces with a non-leading space are excluded, so a text's probability is the product of its word probabilities.
    Internal nodes are numbered first because leaves do not need their own rows in the transition table.
    """
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError("the vocabulary must have a piece for every byte")
    prefixes = {
        piece[:end]
        for piece in ranks
        if b" " not in piece[1:]
        for end in range(1, len(piece) + 1)
    }
    parents = {prefix[:-1] for prefix in prefixes}
    nodes = {
        prefix: node
        for node, prefix in enumerate(
            [*sorted(parents), *sorted(prefixes - parents)], _ROOT
        )
    }
    rows = [
        (nodes[prefix[:-1]], prefix[-1], node, ranks.get(prefix, -1))
        for prefix, node in nodes.items()
        if prefix
    ]
    return np.array(rows, np.int32)


class Lattice(NamedTuple):
    """Segmentation graph for a batch of words, with one edge per occurrence of a vocabulary piece.

    Words are split into independent segments at boundaries that no piece crosses. Each segment's nodes are numbered
    consecutively from ``first_nodes`` to ``last_nodes``. ``depths`` is each node's offset within its segment.
    """

    pieces: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    depths: np.ndarray
    first_nodes: np.ndarray
    last_nodes: np.ndarray
    starts_word: np.ndarray

    def word_scores(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalized over segmentations, for each column of ``log_probs``."""
        forward = self._sweep(
            log_probs, self.first_nodes, self.sources, self.targets, self.depths
        )
        return np.add.reduceat(
            forward[self.last_nodes], np.flatnonzero(self.starts_word)
        )

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by their probability (forward-backward)."""
        forward = self._sweep(
            log_probs, self.first_nodes, self.sources, self.targets, self.depths
        )
        backward = self._sweep(
            log_probs,
            self.last_nodes,
            self.targets,
            self.sources,
            self.depths.max() - self.depths,
        )
        log_scale = (
            np.log(word_counts)[np.cumsum(self.starts_word) - 1]
            - forward[self.last_nodes]
        )
        forward += np.repeat(log_scale, self.last_nodes - self.first_nodes + 1)
        edge_counts = np.exp(
            forward[self.sources] + log_probs[self.pieces] + backward[self.targets]
        )
        return np.bincount(self.pieces, edge_counts, len(log_probs))

    def _sweep(self, log_probs, start_nodes, sources, targets, depths) -> np.ndarray:
        """Log-sum-exp all paths from a start node to each node. Edges at the same depth have distinct targets."""
        log_sums = np.full((len(depths), *log_probs.shape[1:]), -np.inf)
        log_sums[start_nodes] = 0.0
        edge_depths = depths[sources]
        for edges in np.split(
            np.argsort(edge_depths, kind="stable"),
            np.cumsum(np.bincount(edge_depths))[:-1],
        ):
            incoming_scores = log_sums.take(sources[edges], axis=0) + log_probs.take(
                self.pieces[edges], axis=0
            )
            nodes = targets[edges]
            log_sums[nodes] = np.logaddexp(
                log_sums.take(nodes, axis=0), incoming_scores
            )
        return log_sums


class PieceTrie:
    """Trie for matching vocabulary pieces in words. Built in each task from the output of ``build_trie_edges``."""

    def __init__(self, edges: np.ndarray):
        parents, byte_values, children, pieces = edges.T
        self._leaf_row = parents.max() + 1
        self._transitions = np.zeros((self._leaf_row + 1) * 256, np.int32)
        self._transitions[parents * 256 + byte_values] = children
        self._pieces = np.full(children.max() + 1, -1, np.int32)
        self._pieces[children] = pieces

    def lattice(self, words: list[bytes]) -> Lattice:
        """Build the lattice for a non-empty list of words, prefixing each word with a space."""
        text = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        size = len(text) - 1
        positions = np.arange(size)
        nodes = np.full(size, _ROOT, np.int32)
        max_ends, matches = np.zeros(size, np.int64), []
        # Every trie traversal terminates at or before the next space.
        while len(positions):
            nodes = self._transitions[
                np.minimum(nodes, self._leaf_row) * 256 + text[positions + len(matches)]
            ]
            active_idx = np.flatnonzero(nodes != _DEAD_END)
            positions = positions[active_idx]
            nodes = nodes[active_idx]
            terminal_idx = np.flatnonzero(self._pieces[nodes] >= 0)
            starts = positions[terminal_idx]
            length = len(matches) + 1
            max_ends[starts] = starts + length
            matches.append(
                (
                    self._pieces[nodes[terminal_idx]],
                    starts,
                    np.full(len(starts), length),
                )
            )
        pieces, starts, lengths = map(np.concatenate, zip(*matches))

        is_segment_start = np.append(
            True, np.maximum.accumulate(max_ends)[:-1] == np.arange(1, size)
        )
        segment_starts = np.flatnonzero(is_segment_start)
        node_ids = np.arange(size) + np.cumsum(is_segment_start) - 1
        first_nodes = node_ids[segment_starts]
        sizes = np.diff(segment_starts, append=size)
        depths = np.arange(size + len(segment_starts)) - np.repeat(
            first_nodes, sizes + 1
        )
        # Downcast so that NumPy can use a linear-time radix sort.
        depths = depths.astype(np.min_scalar_type(sizes.max()))
        sources = node_ids[starts]
        return Lattice(
            pieces,
            sources,
            sources + lengths,
            depths,
            first_nodes,
            first_nodes + sizes,
            text[segment_starts] == 0x20,
        )
