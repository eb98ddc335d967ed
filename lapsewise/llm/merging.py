"""Apply ranked byte-pair encoding (BPE) merges using a segment tree.

Each pre-token (piece) has its own tree. Leaf ``i`` holds ``rank * size + i`` for the symbol pair
starting at ``i``, and each internal node holds the minimum of its children. The root therefore
identifies the lowest-ranked pair, the leftmost on a tie. A merge updates three leaves and their
ancestors, so a piece of n symbols takes O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from lapsewise.llm.arrays import lengths_to_offsets, ranges

# Pieces up to this size are merged in vectorised NumPy batches. The few longer ones are merged
# individually, since they would keep the batch loop running for a single piece.
MERGE_BATCH_THRESHOLD = 64

_DELETED = -1
_NO_RANK = 1 << 30


class MergeTable:
    """BPE merge rules, given as (left, right, merged) symbols in ascending rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._pairs = pd.Index([*self._rank_of], dtype=np.int64)
        self._ranks = np.array([*self._rank_of.values(), _NO_RANK])
        self._merged = np.array([merged for _, _, merged in merges], np.int64)

    def apply(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each concatenated piece and return the new symbols and sizes."""
        symbols = symbols.astype(np.int64)
        offsets = lengths_to_offsets(sizes)
        for width in (
            1 << bits for bits in range(1, MERGE_BATCH_THRESHOLD.bit_length())
        ):
            pieces = np.flatnonzero((sizes > width // 2) & (sizes <= width))
            positions = ranges(offsets[pieces], sizes[pieces])
            valid_mask = np.arange(width + 1) < sizes[pieces, None]
            rows = np.full(valid_mask.shape, _DELETED)
            rows[valid_mask] = symbols[positions]
            symbols[positions] = self._merge_rows(rows)[valid_mask]
        for piece in np.flatnonzero(sizes > MERGE_BATCH_THRESHOLD):
            positions = slice(offsets[piece], offsets[piece + 1])
            symbols[positions] = self._merge_one(symbols[positions].tolist())
        keep_mask = symbols != _DELETED
        return symbols[keep_mask], np.diff(lengths_to_offsets(keep_mask)[offsets])

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Merge one piece. Each merge overwrites the left symbol and marks the right as deleted."""
        size = len(symbols)
        # The trailing sentinel acts as the neighbour of both ends and never merges.
        tokens = [*symbols, _DELETED]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))

        def encode_leaf(pos: int) -> int:
            return (
                self._rank_of.get(tokens[pos] << 32 | tokens[next_pos[pos]], _NO_RANK)
                * size
                + pos
            )

        tree = [0] * size + [encode_leaf(pos) for pos in range(size)]
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < _NO_RANK * size:
            rank, left = divmod(tree[1], size)
            right = next_pos[left]
            tokens[left], tokens[right] = int(self._merged[rank]), _DELETED
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for pos in (right, left, max(prev_pos[left], 0)):
                node, min_key = size + pos, encode_leaf(pos)
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    node, min_key = node >> 1, min(min_key, tree[node ^ 1])
        return tokens[:-1]

    def _merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Vectorised ``_merge_one``: apply one merge to every unfinished row per iteration."""
        n_rows, width = len(rows), rows.shape[1] - 1
        tokens = rows.ravel()
        next_pos = np.arange(1, tokens.size + 1)
        prev_pos = np.arange(-1, tokens.size - 1)
        prev_pos[:: width + 1] += 1

        def lookup_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pair_indices = self._pairs.get_indexer((left << 32 | right).ravel())
            return self._ranks[pair_indices].reshape(left.shape)

        trees = np.zeros((n_rows, 2 * width), np.int64)
        trees[:, width:] = lookup_ranks(rows[:, :-1], rows[:, 1:]) * width + np.arange(
            width
        )
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        nodes = trees.ravel()
        active_rows = np.arange(n_rows)
        while len(active_rows := active_rows[trees[active_rows, 1] < _NO_RANK * width]):
            rank, pos = np.divmod(trees[active_rows, 1], width)
            row_start = active_rows * (width + 1)
            tree_start = active_rows * 2 * width
            left = row_start + pos
            right = next_pos[left]
            tokens[left], tokens[right] = self._merged[rank], _DELETED
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for changed in (right, left, prev_pos[left]):
                pos = changed - row_start
                rank = lookup_ranks(tokens[changed], tokens[next_pos[changed]])
                node, min_key = width + pos, rank * width + pos
                for _ in range(width.bit_length() - 1):
                    nodes[tree_start + node] = min_key
                    node, min_key = node >> 1, np.minimum(
                        min_key, nodes[tree_start + (node ^ 1)]
                    )
                nodes[tree_start + 1] = min_key
        return rows
