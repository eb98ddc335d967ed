"""A small NumPy neural network that predicts a token from its left and right context.

The context embeddings pass through one ReLU hidden layer. The output is a hierarchical softmax over
the whole vocabulary: each token is a leaf of a Huffman tree, and its probability is the product of
the sigmoid branch probabilities along its path. Token probabilities therefore sum to 1, and one
prediction costs about as many dot products as the text's entropy in bits per token.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from lapsewise.llm.arrays import lengths_to_offsets, parent_indices, ranges, run_offsets

_EXAMPLES_PER_STEP = 512
_WINDOWS_AT_ONCE = 4096
_PLACES_PER_BLOCK = 4 * _WINDOWS_AT_ONCE
# Branches scored per batch, sized so that their output weights fit in the CPU cache.
_TURNS_AT_ONCE = 8192


@dataclass(frozen=True)
class CodeTree:
    """Each token's tree path: its internal ``nodes`` and their branch signs (``turns``, 1 or -1).

    ``log_odds`` holds the prior log-odds of branch 1 at each node, based on token counts alone.
    """

    offsets: np.ndarray
    nodes: np.ndarray
    turns: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def huffman(cls, counts: np.ndarray) -> CodeTree:
        """Build a Huffman tree (minimum mean path length) from two or more positive counts."""
        vocab_size = len(counts)
        heap = sorted(zip(counts.tolist(), range(vocab_size)))
        parents, log_odds = {}, []
        for internal_node in range(vocab_size - 1):
            (left_count, left), (right_count, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            parents[left], parents[right] = (internal_node, 1), (internal_node, -1)
            log_odds.append(np.log(left_count / right_count))
            heapq.heappush(heap, (left_count + right_count, vocab_size + internal_node))
        branches, offsets = [], [0]
        for node in range(vocab_size):
            while node in parents:
                branches.append(parents[node])
                node = vocab_size + parents[node][0]
            offsets.append(len(branches))
        nodes, signs = np.array(branches).T
        compact_arrays = nodes.astype(np.min_scalar_type(vocab_size)), signs.astype(
            np.int8
        )
        return cls(np.array(offsets), *compact_arrays, np.array(log_odds, np.float32))

    def paths(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each token's path."""
        starts = self.offsets.take(tokens)
        return starts, self.offsets[1:].take(tokens) - starts


class Layers(NamedTuple):
    """Per-layer views of a flat weight array. The last embedding is for the padding token."""

    embeddings: np.ndarray
    hidden: np.ndarray
    output: np.ndarray


class _TrainingBatch(NamedTuple):
    """A mini-batch of context windows and the concatenated tree paths of their target tokens."""

    neighbours: np.ndarray
    path_offsets: np.ndarray
    example_of: np.ndarray
    nodes: np.ndarray
    turns: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """A network architecture with ``reach`` context tokens on each side. Weights are passed in."""

    tree: CodeTree
    reach: int
    embedding_size: int
    hidden_size: int

    @property
    def edge(self) -> int:
        """The id of the padding token placed before and after every text."""
        return len(self.tree.offsets) - 1

    def layers(self, weights: np.ndarray) -> Layers:
        """Split a flat weight array into per-layer views."""
        ends = np.cumsum([rows * columns for rows, columns in self._shapes()])
        return Layers(*map(np.reshape, np.split(weights, ends[:-1]), self._shapes()))

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return weights initialized so that the network predicts the unigram distribution."""
        weights = np.zeros(
            sum(rows * columns for rows, columns in self._shapes()), np.float32
        )
        embeddings, hidden, output = self.layers(weights)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden[:] = rng.normal(0, (2 / len(hidden)) ** 0.5, hidden.shape)
        output[:, 0] = self.tree.log_odds
        return weights

    def lay_out(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one sequence with padding around each text, and every token's position in it."""
        positions = ranges(
            lengths_to_offsets(lengths + self.reach)[:-1] + self.reach, lengths
        )
        sequence = np.full(
            len(tokens) + (len(lengths) + 1) * self.reach, self.edge, np.int32
        )
        sequence[positions] = tokens
        return sequence, positions

    def log_probabilities(
        self, weights: np.ndarray, sequence: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the token at each position, with that token masked."""
        layers = self.layers(weights)
        log_probs = np.empty(len(positions))
        for block_start in range(0, len(positions), _PLACES_PER_BLOCK):
            block = slice(block_start, block_start + _PLACES_PER_BLOCK)
            contexts, targets = self._windows(sequence, positions[block])
            batches = np.split(
                contexts, range(_WINDOWS_AT_ONCE, len(targets), _WINDOWS_AT_ONCE)
            )
            hidden = np.concatenate(
                [_activations(layers, batch)[1] for batch in batches]
            )
            log_probs[block] = self._path_scores(layers.output, hidden, targets)
        return log_probs

    def train(
        self,
        weights: np.ndarray,
        sequence: np.ndarray,
        positions: np.ndarray,
        learning_rate: float,
    ) -> np.ndarray:
        """Train with Adagrad on the tokens at ``positions``, in order, and return new weights."""
        weights = weights.copy()
        layers = self.layers(weights)
        embedding_opt, hidden_opt, output_opt = (
            _Adagrad(layer, learning_rate) for layer in layers
        )
        for examples in self._steps(sequence, positions):
            inputs, hidden = _activations(layers, examples.neighbours)
            hidden_grads, output_grads = _compute_gradients(
                layers.output, hidden, examples
            )
            output_opt.climb_rows(examples.nodes, output_grads)
            input_grads = (hidden_grads @ layers.hidden.T).reshape(
                -1, self.embedding_size
            )
            hidden_opt.climb(inputs.T @ hidden_grads)
            embedding_opt.climb_rows(examples.neighbours.ravel(), input_grads)
        return weights

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.edge + 1, self.embedding_size),
            (2 * self.reach * self.embedding_size, self.hidden_size),
            (self.edge - 1, self.hidden_size),
        ]

    def _windows(
        self, sequence: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context and target at each position, gathering each window as one element."""
        width = 2 * self.reach + 1
        window_view = _as_row_view(
            np.lib.stride_tricks.sliding_window_view(sequence, width)
        )
        windows = (
            window_view[positions - self.reach].view(sequence.dtype).reshape(-1, width)
        )
        context_indices = [*range(self.reach), *range(self.reach + 1, width)]
        return windows.take(context_indices, axis=1), windows[:, self.reach].astype(
            np.intp
        )

    def _path_scores(
        self, output: np.ndarray, hidden: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return target log-probabilities, batched by path length so ``hidden`` can broadcast."""
        path_starts, lengths = self.tree.paths(targets)
        order = lengths.astype(np.uint16).argsort(kind="stable")
        scores = np.empty(len(targets))
        for start, end in pairwise(run_offsets(lengths[order])):
            levels = np.arange(lengths[order[start]])[:, None]
            batch_size = _TURNS_AT_ONCE // len(levels) + 1
            for batch_start in range(start, end, batch_size):
                batch = order[batch_start : min(batch_start + batch_size, end)]
                path_indices = path_starts[batch] + levels
                node_weights = _take_rows_unchecked(
                    output, _take_rows_unchecked(self.tree.nodes, path_indices)
                )
                margins = _branch_log_odds(
                    _take_rows_unchecked(hidden, batch),
                    node_weights,
                    _take_rows_unchecked(self.tree.turns, path_indices),
                )
                scores[batch] = -np.log(
                    (1 + np.exp(-margins).astype(np.float64)).prod(axis=0)
                )
        return scores

    def _steps(
        self, sequence: np.ndarray, positions: np.ndarray
    ) -> Iterator[_TrainingBatch]:
        """Yield mini-batches, fetching windows and paths in bulk as they don't depend on weights."""
        for block_start in range(0, len(positions), _PLACES_PER_BLOCK):
            contexts, targets = self._windows(
                sequence, positions[block_start : block_start + _PLACES_PER_BLOCK]
            )
            path_starts, lengths = self.tree.paths(targets)
            offsets = lengths_to_offsets(lengths)
            path_indices = ranges(path_starts, lengths)
            nodes = _take_rows_unchecked(self.tree.nodes, path_indices)
            signs = _take_rows_unchecked(self.tree.turns, path_indices)
            for start, end in pairwise(
                [*range(0, len(targets), _EXAMPLES_PER_STEP), len(targets)]
            ):
                path_slice = slice(offsets[start], offsets[end])
                yield _TrainingBatch(
                    contexts[start:end].astype(np.intp),
                    offsets[start:end] - offsets[start],
                    parent_indices(lengths[start:end]),
                    nodes[path_slice].astype(np.intp),
                    signs[path_slice].astype(np.float32),
                )


def _activations(layers: Layers, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated input embeddings and hidden activations for each window."""
    inputs = _take_rows_unchecked(layers.embeddings, contexts).reshape(
        len(contexts), -1
    )
    hidden = np.maximum(inputs @ layers.hidden, 0)
    # Fix the first unit at 1 so that its output weights act as the node biases.
    hidden[:, 0] = 1
    return inputs, hidden


def _branch_log_odds(
    hidden: np.ndarray, node_weights: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Return the clipped log-odds of each branch taken."""
    return (np.einsum("...j,...j->...", hidden, node_weights) * signs).clip(-30, 30)


def _compute_gradients(
    output: np.ndarray, hidden: np.ndarray, examples: _TrainingBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-likelihood gradients for hidden units per window and output weights per branch."""
    path_hidden = _take_rows_unchecked(hidden, examples.example_of)
    node_weights = _take_rows_unchecked(output, examples.nodes)
    odds = np.exp(_branch_log_odds(path_hidden, node_weights, examples.turns))
    logit_grads = (
        (examples.turns / (1 + odds)).repeat(hidden.shape[1]).reshape(path_hidden.shape)
    )
    node_weights *= logit_grads
    path_hidden *= logit_grads
    hidden_grads = np.zeros_like(hidden)
    np.add.reduceat(node_weights[:, 1:], examples.path_offsets, out=hidden_grads[:, 1:])
    return hidden_grads * (hidden > 0), path_hidden


def _take_rows_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` without the cost of bounds checking. Indices must be valid."""
    return table.take(indices, axis=0, mode="clip")


def _as_row_view(table: np.ndarray) -> np.ndarray:
    """Return a 1-D view in which each row is a single element."""
    return table.view((np.void, table.shape[1] * table.itemsize))[:, 0]


class _Adagrad:
    """Row-wise Adagrad ascent on one layer. A row's step size decays as its gradients accumulate."""

    def __init__(self, layer: np.ndarray, learning_rate: float):
        self._layer, self._rate = layer, learning_rate
        self._squares = np.full(len(layer), 1.0)
        self._slots = np.zeros(len(layer), np.int32)
        width = layer.shape[1]
        # Indexing costs more than addition, so view float pairs as complex numbers when possible.
        self._unit, self._units = (
            (np.float64, width) if width % 2 else (np.complex128, width // 2)
        )
        self._cells = np.empty((0, self._units), np.intp)
        self._rows = _as_row_view(layer)

    def climb(self, gradient: np.ndarray) -> None:
        self._layer += self._step(slice(None), gradient.astype(np.float64))

    def climb_rows(self, rows: np.ndarray, row_grads: np.ndarray) -> None:
        unique_rows, gradient = self._gradient(rows, row_grads)
        new_weights = self._step(unique_rows, gradient)
        new_weights += _take_rows_unchecked(self._layer, unique_rows).astype(np.float64)
        self._rows.put(
            unique_rows, new_weights.astype(self._layer.dtype).view(self._rows.dtype)
        )

    def _gradient(
        self, rows: np.ndarray, row_grads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique row indices and the summed gradient for each."""
        positions = np.arange(len(rows), dtype=np.int32)
        self._slots[rows[::-1].copy()] = positions[::-1].copy()
        is_first = _take_rows_unchecked(self._slots, rows) == positions
        (first_indices,), (duplicate_indices,) = (
            is_first.nonzero(),
            (~is_first).nonzero(),
        )
        unique_rows = _take_rows_unchecked(rows, first_indices)
        gradient = _take_rows_unchecked(row_grads, first_indices).astype(np.float64)
        self._slots[unique_rows] = positions[: len(unique_rows)]
        self._add(
            gradient,
            _take_rows_unchecked(
                self._slots, _take_rows_unchecked(rows, duplicate_indices)
            ),
            _take_rows_unchecked(row_grads, duplicate_indices),
        )
        return unique_rows, gradient

    def _add(
        self, gradient: np.ndarray, slots: np.ndarray, row_grads: np.ndarray
    ) -> None:
        if len(gradient) > len(self._cells):
            self._cells = np.arange(2 * len(gradient) * self._units).reshape(
                -1, self._units
            )
        flat_indices = _take_rows_unchecked(self._cells, slots)
        values = row_grads.astype(np.float64)
        np.add.at(
            gradient.ravel().view(self._unit),
            flat_indices.ravel(),
            values.ravel().view(self._unit),
        )

    def _step(self, rows: np.ndarray | slice, gradient: np.ndarray) -> np.ndarray:
        """Accumulate squared gradients for ``rows`` and scale ``gradient`` into a step, in place."""
        mean_squares = np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
        self._squares[rows] = accumulated_squares = self._squares[rows] + mean_squares
        gradient *= (self._rate / np.sqrt(accumulated_squares))[:, None]
        return gradient
