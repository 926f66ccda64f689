"""Apply byte-pair encoding (BPE) merges with a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores ``rank * width + i`` for the pair starting at symbol ``i``, and each internal node
stores the minimum of its children, so the root identifies the leftmost lowest-ranked merge. A merge
updates three leaves, each in logarithmic time. A word is done when its root has no valid rank.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from tallyhouse.llm.arrays import sizes_to_offsets

# Sentinel for a symbol merged into its left neighbour, or for padding past the end of the word.
REMOVED = -1

# Trees are vectorised in batches of about this many leaves. Small batches run faster sequentially.
LEAVES_PER_BATCH = 1 << 17
MIN_TREES_PER_BATCH = 16


class MergeTable:
    """A vocabulary's BPE merges in rank order, as (left id, right id, merged id) triples."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        pairs = pd.Index(left << 32 | right)
        is_last = ~pairs.duplicated(keep="last")
        self._pairs = pairs[is_last]
        self._merged = merged[is_last]
        self._no_rank = len(self._pairs)

    def apply(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each of the concatenated non-empty words; return new symbols and sizes."""
        symbols = symbols.copy()
        offsets = sizes_to_offsets(sizes)
        widths = 1 << np.ceil(np.log2(sizes)).astype(np.int64)
        for width in np.unique(widths[widths > 1]).tolist():
            word_indices = np.flatnonzero(widths == width)
            for batch in np.array_split(
                word_indices, len(word_indices) * width // LEAVES_PER_BATCH + 1
            ):
                is_symbol = np.arange(width + 1) < sizes[batch, np.newaxis]
                symbol_indices = (offsets[batch, np.newaxis] + np.arange(width + 1))[
                    is_symbol
                ]
                rows = np.full(is_symbol.shape, REMOVED)
                rows[is_symbol] = symbols[symbol_indices]
                if len(batch) >= MIN_TREES_PER_BATCH:
                    self._merge_in_step(rows, self._trees(rows))
                else:
                    for row, tree in zip(rows, self._trees(rows), strict=True):
                        self._merge_one(memoryview(row), memoryview(tree))
                symbols[symbol_indices] = rows[is_symbol]
        return symbols[symbols != REMOVED], np.diff(
            sizes_to_offsets(symbols != REMOVED)[offsets]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left << 32 | right).ravel())
        return np.where(ranks < 0, self._no_rank, ranks).reshape(left.shape)

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _trees(self, rows: np.ndarray) -> np.ndarray:
        """Build a segment tree per row. Each row has one more symbol than its tree has leaves."""
        level_start = width = rows.shape[1] - 1
        trees = np.zeros((len(rows), 2 * width), np.int64)
        trees[:, width:] = self._ranks(rows[:, :-1], rows[:, 1:]) * width + np.arange(
            width
        )
        while level_start > 1:
            children = trees[:, level_start : 2 * level_start]
            trees[:, level_start // 2 : level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
            level_start //= 2
        return trees

    def _merge_one(self, symbols: memoryview, tree: memoryview) -> None:
        """Merge one word in place, using a circular linked list with the last slot as sentinel."""
        width = len(symbols) - 1
        prev_pos, next_pos = (
            memoryview(np.roll(np.arange(width + 1), shift)) for shift in (1, -1)
        )
        while tree[1] < self._no_rank * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged.item(rank), REMOVED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for leaf in (right, left, prev_pos[left] % width):
                pair = symbols[leaf] << 32 | symbols[next_pos[leaf]]
                node = width + leaf
                min_key = self._rank_of.get(pair, self._no_rank) * width + leaf
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    node, min_key = node >> 1, min(min_key, tree[node ^ 1])

    def _merge_in_step(self, rows: np.ndarray, trees: np.ndarray) -> None:
        """Run a vectorised :meth:`_merge_one`, applying one merge per word in each iteration."""
        width = rows.shape[1] - 1
        symbols = rows.reshape(-1)
        nodes = trees.reshape(-1)
        prev_pos, next_pos = (
            np.tile(np.roll(np.arange(width + 1), shift), len(rows))
            for shift in (1, -1)
        )
        active_words = np.arange(len(rows))
        while len(
            active_words := active_words[trees[active_words, 1] < self._no_rank * width]
        ):
            row_offsets = active_words * (width + 1)
            tree_offsets = active_words * 2 * width
            rank, left = np.divmod(nodes[tree_offsets + 1], width)
            right = next_pos[row_offsets + left]
            symbols[row_offsets + left], symbols[row_offsets + right] = (
                self._merged[rank],
                REMOVED,
            )
            (
                next_pos[row_offsets + left],
                prev_pos[row_offsets + next_pos[row_offsets + right]],
            ) = (next_pos[row_offsets + right], left)
            leaves = np.stack([right, left, prev_pos[row_offsets + left] % width])
            ranks = self._ranks(
                symbols[row_offsets + leaves],
                symbols[row_offsets + next_pos[row_offsets + leaves]],
            )
            updated_nodes = width + leaves
            nodes[tree_offsets + updated_nodes] = ranks * width + leaves
            for _ in range(width.bit_length() - 1):
                children = tree_offsets + updated_nodes
                updated_nodes >>= 1
                nodes[tree_offsets + updated_nodes] = np.minimum(
                    nodes[children], nodes[children ^ 1]
                )
