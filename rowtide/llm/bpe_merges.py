"""Apply BPE merges to words, using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores ``rank * width + i`` for the pair starting at symbol ``i``, and each internal node
stores the minimum of its children, so the root identifies the leftmost lowest-ranked pair. Merging
that pair updates three leaves, each in logarithmic time. This repeats until no pair can be merged.

Symbols stay in place and form a doubly linked list. Each word is padded with ``_SEPARATOR_ID`` at
both ends.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

_SEPARATOR_ID = -1
# Vectorizing across trees is only faster with at least this many words, and a batch fits in the
# CPU cache up to roughly this many symbols.
_MIN_VECTORIZED_WORDS = 48
_MAX_SYMBOLS_PER_BATCH = 1 << 17


class MergeTable:
    """BPE merge rules as ``(left, right, merged)`` token ids, ordered by rank."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(_pack_pair(left, right))
        self._no_rank = len(merges)
        if not self._pairs.is_unique:
            raise ValueError("a pair is listed twice among the merges")

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word in ``symbols``, delimited by ``offsets``; return tokens and new offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        widths = 1 << np.ceil(np.log2(lengths + 2)).astype(np.int64)
        for width in np.unique(widths).tolist():
            bucket = np.flatnonzero(widths == width)
            num_batches = min(
                len(bucket), 1 + len(bucket) * width // _MAX_SYMBOLS_PER_BATCH
            )
            for word_indices in np.array_split(bucket, num_batches):
                positions = offsets[word_indices, None] + np.arange(-1, width - 1)
                word_mask = (positions >= offsets[word_indices, None]) & (
                    positions < offsets[word_indices + 1, None]
                )
                rows = np.full(positions.shape, _SEPARATOR_ID)
                rows[word_mask] = symbols[positions[word_mask]]
                if len(word_indices) >= _MIN_VECTORIZED_WORDS:
                    rows = self._merge_in_step(rows)
                else:
                    rows = np.array([self._merge_word(row) for row in rows])
                symbols[positions[word_mask]] = rows[word_mask]
        token_mask = symbols != _SEPARATOR_ID
        return (
            symbols[token_mask],
            np.concatenate([[0], np.cumsum(token_mask)])[offsets],
        )

    def _merge_word(self, row: np.ndarray) -> list[int]:
        width = len(row)
        ranks = self._rank_of_pair
        no_rank = self._no_rank
        symbols = row.tolist()
        tree = self._trees(row[None])[0].tolist()
        prev_pos = list(range(-1, width - 1))
        next_pos = list(range(1, width + 1))
        while tree[1] < no_rank * width:
            rank, left_pos = divmod(tree[1], width)
            right_pos = next_pos[left_pos]
            symbols[left_pos], symbols[right_pos] = (
                int(self._merged[rank]),
                _SEPARATOR_ID,
            )
            next_pos[left_pos] = next_pos[right_pos]
            prev_pos[next_pos[right_pos]] = left_pos
            for leaf in (prev_pos[left_pos], left_pos, right_pos):
                rank = ranks.get(
                    _pack_pair(symbols[leaf], symbols[next_pos[leaf]]), no_rank
                )
                node, min_key = width + leaf, rank * width + leaf
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    node, min_key = node >> 1, min(min_key, tree[node ^ 1])
        return symbols

    def _merge_in_step(self, rows: np.ndarray) -> np.ndarray:
        """Vectorized :meth:`_merge_word`: each iteration applies one merge to every unfinished word."""
        width = rows.shape[1]
        symbols = rows.ravel()
        trees = self._trees(rows).ravel()
        prev_pos = np.arange(-1, rows.size - 1)
        next_pos = np.arange(1, rows.size + 1)
        starts = np.arange(0, rows.size, width)
        while len(starts := starts[trees[2 * starts + 1] < self._no_rank * width]):
            tree_offsets = 2 * starts
            ranks, left_pos = np.divmod(trees[tree_offsets + 1], width)
            left_pos += starts
            right_pos = next_pos[left_pos]
            symbols[left_pos], symbols[right_pos] = self._merged[ranks], _SEPARATOR_ID
            next_pos[left_pos] = next_pos[right_pos]
            prev_pos[next_pos[right_pos]] = left_pos
            for changed_pos in (prev_pos[left_pos], left_pos, right_pos):
                leaves = changed_pos - starts
                min_keys = (
                    self._ranks(symbols[changed_pos], symbols[next_pos[changed_pos]])
                    * width
                    + leaves
                )
                for level in range(width.bit_length() - 1):
                    nodes = tree_offsets + (width + leaves >> level)
                    trees[nodes] = min_keys
                    min_keys = np.minimum(min_keys, trees[nodes ^ 1])
                trees[tree_offsets + 1] = min_keys
        return symbols.reshape(rows.shape)

    def _trees(self, rows: np.ndarray) -> np.ndarray:
        """Build a segment tree per row, with the root at 1 and ``n``'s children at ``2n``, ``2n + 1``."""
        width = rows.shape[1]
        ranks = self._ranks(rows.ravel(), np.roll(rows.ravel(), -1)).reshape(rows.shape)
        trees = np.zeros((len(rows), 2 * width), np.int64)
        trees[:, width:] = ranks * width + np.arange(width)
        while width > 1:
            children = trees[:, width : 2 * width]
            trees[:, width // 2 : width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
            width //= 2
        return trees

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(_pack_pair(left, right))
        return np.where(ranks < 0, self._no_rank, ranks)

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}


def _pack_pair(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
    """Pack two token ids into one integer, which is negative if either is ``_SEPARATOR_ID``."""
    return left << 32 | right
