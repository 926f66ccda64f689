"""Marginalize over all segmentations of words into subword pieces from a vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    indices_within_groups,
    iter_batch_slices,
    utf8_bytes,
)

# Input bytes per lattice: either a batch of words or one window of a longer word.
LATTICE_BYTES = 1 << 16

# The start node before the first byte of every word; it is stored last in a lattice's arrays.
WORD_START = -1


class Vocabulary:
    """Byte-level subword pieces, stored in a reverse trie (last byte first)."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        if len({piece for piece in pieces if len(piece) == 1}) < 256:
            raise ValueError(
                "every byte must be a piece, so that every text can be cut"
            )
        transitions: dict[int, int] = {}
        piece_nodes = []
        for piece in pieces:
            node = 0
            for byte in reversed(piece):
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            piece_nodes.append(node)
        self.size = len(pieces)
        self._longest_piece = max(map(len, pieces))
        self._steps = pd.Index(np.fromiter(transitions, np.int64))
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[piece_nodes] = np.arange(len(pieces))

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Load a ``.tiktoken`` file, in which each line starts with a base64-encoded piece."""
        lines = Path(path).read_bytes().splitlines()
        pieces = (base64.b64decode(line.split()[0]) for line in lines if line)
        return cls([piece for piece in pieces if piece])

    def step(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Advance each trie node by one byte, returning 0 where there is no transition."""
        return self._steps.get_indexer(nodes * 256 + data) + 1

    def lattices(self, words: pa.StringArray) -> Iterator[tuple[slice, Lattice]]:
        """Yield the slice and lattice of each size-bounded batch of words."""
        for batch in iter_batch_slices(
            pc.binary_length(words).to_numpy(), LATTICE_BYTES
        ):
            yield batch, Lattice(self, words[batch])

    def log_likelihoods(
        self, words: pa.StringArray, log_probabilities: np.ndarray
    ) -> np.ndarray:
        """Score words of any length under each model, given a (pieces, models) matrix."""
        sizes = pc.binary_length(words).to_numpy()
        scores = np.zeros((len(words), log_probabilities.shape[1]))
        for batch in iter_batch_slices(sizes, LATTICE_BYTES):
            if sizes[batch.start] > LATTICE_BYTES:
                scores[batch] = self._by_windows(
                    words[batch.start].as_py().encode(), log_probabilities
                )
            else:
                scores[batch] = Lattice(self, words[batch]).log_likelihoods(
                    log_probabilities
                )
        return scores

    def _by_windows(self, word: bytes, log_probabilities: np.ndarray) -> np.ndarray:
        """Score one word exactly, keeping only one window's lattice in memory at a time.

        Each window carries over enough trailing forward values to cover the longest piece.
        """
        prefix_scores = log_probabilities[:0]
        for start in range(0, len(word), LATTICE_BYTES):
            window = Lattice(
                self,
                pa.array([word[start - len(prefix_scores) : start + LATTICE_BYTES]]),
            )
            prefix_scores = window.forward(log_probabilities, prefix_scores)[
                :WORD_START
            ][-self._longest_piece :]
        return prefix_scores[-1]


class Lattice:
    """Segmentation lattice for a batch of words, where each piece match is an edge to its last byte.

    Edges are sorted by that byte's position in its word, so one step advances all words at once.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.StringArray) -> None:
        data, offsets = utf8_bytes(words)
        sizes = np.diff(offsets)
        positions = indices_within_groups(sizes)
        self._word_ends = np.where(sizes > 0, offsets[1:] - 1, WORD_START)
        self._nodes = np.argsort(positions, kind="stable")
        self._steps = sizes_to_offsets(np.bincount(positions))

        edge_chunks = [np.zeros((3, 0), np.int64)]
        target = np.arange(len(data))
        start = self._nodes
        remaining = positions[self._nodes]
        state = np.zeros_like(target)
        while len(target):
            state = vocabulary.step(state, data[start])
            piece = vocabulary.piece_at[state]
            source = np.where(remaining > 0, start - 1, WORD_START)
            matched = np.flatnonzero(piece >= 0)
            edge_chunks.append(
                np.stack([target[matched], source[matched], piece[matched]])
            )
            active = np.flatnonzero((state > 0) & (remaining > 0))
            target = target[active]
            start = start[active] - 1
            remaining = remaining[active] - 1
            state = state[active]
        edges = np.hstack(edge_chunks)
        targets, self._sources, self._pieces = edges.take(
            np.argsort(edges[0], kind="stable"), 1
        )
        self._targets = self._nodes[targets]
        self._first_edges = sizes_to_offsets(np.bincount(targets))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Score each word under each model, given a (pieces, models) matrix."""
        return self.forward(log_probabilities)[self._word_ends]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count under one model, weighting words by ``weights``."""
        log_alpha = self.forward(log_probabilities)
        edge_counts = np.exp(
            log_alpha[self._sources]
            + log_probabilities[self._pieces]
            - log_alpha[self._targets]
        )
        node_counts = np.zeros_like(log_alpha)
        node_counts[self._word_ends] = weights
        for stop, start in pairwise(self._first_edges[self._steps[::-1]]):
            edge_counts[start:stop] *= node_counts[self._targets[start:stop]]
            node_counts[self._sources[start:stop]] += edge_counts[start:stop]
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

    def forward(
        self, log_probabilities: np.ndarray, prefix_scores: np.ndarray | None = None
    ) -> np.ndarray:
        """Run the forward algorithm, returning the log total probability of all paths to each node.

        A single-word lattice can resume from ``prefix_scores``, the values of its first nodes.
        """
        prefix_scores = (
            log_probabilities[:0] if prefix_scores is None else prefix_scores
        )
        log_alpha = np.zeros((len(self._nodes) + 1, *log_probabilities.shape[1:]))
        log_alpha[: len(prefix_scores)] = prefix_scores
        for start, stop in pairwise(self._steps[len(prefix_scores) :]):
            edges = slice(self._first_edges[start], self._first_edges[stop])
            path_scores = log_alpha.take(self._sources[edges], 0)
            path_scores += log_probabilities.take(self._pieces[edges], 0)
            node_offsets = self._first_edges[start:stop] - edges.start
            log_alpha[self._nodes[start:stop]] = np.logaddexp.reduceat(
                path_scores, node_offsets
            )
        return log_alpha
