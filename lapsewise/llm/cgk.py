"""Approximate substring matching under edit distance, using the CGK embedding and bit sampling.

The embedding of Chakraborty, Goldenberg and Koucký is a random walk over a sequence. Each step
emits the current symbol, and a random bit derived from the step and the symbol decides whether to
advance. Walks over two sequences a few edits apart resynchronize after each edit, so their outputs
differ in few positions, mapping edit distance to Hamming distance. A few sampled output positions
form a hash key. With enough walks and samples, at least one key is likely to match.

Symbols are non-zero 32-bit integers. Sequences are zero-padded, and a walk never advances on zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lapsewise.llm.arrays import ranges

_WALKS_PER_BANK = 16
# The fractional range of a walk's output that each key samples. Walks rarely resynchronize after
# consecutive insertions or deletions, so two of the keys sample only the prefix or the suffix.
_KEY_SPANS = np.array([(0, 1), (0, 1), (0, 0.4), (0.6, 1)])
_POSITIONS_PER_KEY = 4
_MAX_BANKS = 256
_TRIALS = 2000
_WINDOW_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 1 << 18
_MAX_CELLS_PER_BATCH = 1 << 20


def extract_windows(
    symbols: np.ndarray, starts: np.ndarray, limits: np.ndarray, length: int
) -> np.ndarray:
    """Return one row of ``length`` symbols per start, zero-padded from its limit onward."""
    positions = starts[:, None] + np.arange(length)
    return symbols.take(positions, mode="clip") * (positions < limits[:, None])


class _BitmapFilter:
    """Membership filter for 32-bit hashes, with no false negatives and about 2% false positives."""

    def __init__(self, members: np.ndarray):
        self._shift = 32 - min((32 * members.size + 1).bit_length(), 26)
        self._known = np.zeros(1 << 32 - self._shift, bool)
        self._known[members >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self._known.take(hashes >> self._shift)


class _WalkBank:
    """A group of independent walks, their sampled positions and the resulting pattern hash keys."""

    def __init__(self, patterns: np.ndarray, rng: np.random.Generator):
        # A walk advances every other step on average, so this many steps traverse a pattern.
        num_steps = 2 * patterns.shape[1]
        shape = (_POSITIONS_PER_KEY, len(_KEY_SPANS), _WALKS_PER_BANK)
        self._coins = _random_odd_integers(rng, (num_steps, _WALKS_PER_BANK, 1))
        # Use stratified sampling within each span so that a key rarely depends on a single symbol.
        samples = np.arange(_POSITIONS_PER_KEY)[:, None, None] + rng.random(shape)
        fractions = (
            _KEY_SPANS[:, :1] + np.diff(_KEY_SPANS) * samples / _POSITIONS_PER_KEY
        )
        self._places = (fractions * num_steps).astype(int)
        self._weights = _random_odd_integers(rng, (*shape, 1))
        batch_starts = range(0, len(patterns), _WINDOW_BATCH_SIZE)
        keys = np.dstack(
            [self._keys(patterns[i : i + _WINDOW_BATCH_SIZE]) for i in batch_starts]
        ).ravel()
        # Drop zero keys: they sampled only padding, which is common to all patterns.
        order = np.argsort(keys)[np.count_nonzero(keys == 0) :]
        self._known_keys = keys[order]
        self._owners = (order % len(patterns)).astype(np.int32)
        self._filter = _BitmapFilter(keys)

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings of the windows, indexed by step, walk and window."""
        padded = np.pad(windows, ((0, 0), (0, 1)))
        positions = np.tile(
            np.arange(len(padded)) * padded.shape[1], (_WALKS_PER_BANK, 1)
        )
        embeddings = np.empty((len(self._coins), *positions.shape), np.uint32)
        for symbols, multipliers in zip(embeddings, self._coins):
            padded.take(positions, out=symbols, mode="clip")
            positions += symbols * multipliers >> 31
        return embeddings

    def look_up(self, windows: np.ndarray) -> np.ndarray:
        """Return the window index, first entry and entry count of each key passing the filter."""
        keys = self._keys(windows).ravel()
        candidates = np.flatnonzero(self._filter.may_hold(keys))
        starts = self._known_keys.searchsorted(keys[candidates], "left")
        counts = self._known_keys.searchsorted(keys[candidates], "right") - starts
        return np.array([candidates % len(windows), starts, counts])

    def collisions(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand lookup hits into a window index and a pattern index per matching entry."""
        window_idx, starts, counts = hits
        return np.repeat(window_idx, counts), self._owners[ranges(starts, counts)]

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        sampled = self.embed(windows)[self._places, np.arange(_WALKS_PER_BANK)]
        return (sampled * self._weights).sum(axis=0, dtype=np.uint32)


class PatternIndex:
    """Index of equal-length patterns that finds windows possibly within ``max_edits`` of one.

    Banks of walks are added until the index reaches the target ``recall`` on synthetic trials,
    each a pattern with ``max_edits`` random edits. The target must be met for both scattered and
    contiguous edits. Closer matches have higher recall, and exact matches are always found.
    """

    def __init__(self, patterns: np.ndarray, max_edits: int, recall: float, seed: int):
        rng = np.random.default_rng([seed, patterns.shape[1]])
        self._length = patterns.shape[1]
        self._edits = max_edits
        self._pairs = _BitmapFilter(_hash_bigrams(patterns))
        self._banks = []

        sources = rng.integers(len(patterns), size=_TRIALS)
        contiguous = np.arange(_TRIALS) % 2 == 1
        trials = [
            _apply_random_edits(patterns[i], max_edits, is_run, rng)
            for i, is_run in zip(sources, contiguous)
        ]
        trials = np.array(trials)
        symbols = trials.ravel()
        offsets = np.arange(_TRIALS + 1) * trials.shape[1]
        starts, limits = self._worth_embedding(symbols, offsets)
        found = np.zeros(_TRIALS, bool)
        while (
            min(found[contiguous].mean(), found[~contiguous].mean()) < recall
            or not self._banks
        ):
            if len(self._banks) == _MAX_BANKS:
                raise ValueError(
                    f"A recall of {recall} is out of reach at {max_edits} edits"
                )
            self._banks.append(_WalkBank(patterns, rng))
            missed = ~found[starts // trials.shape[1]]
            starts, limits = starts[missed], limits[missed]
            for hit_starts, pattern_idx in self._probe(
                self._banks[-1:], symbols, starts, limits
            ):
                trial_idx = hit_starts // trials.shape[1]
                found[trial_idx[sources[trial_idx] == pattern_idx]] = True

    def candidates(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of window starts and pattern indices. Texts begin at ``offsets``."""
        return self._probe(
            self._banks, symbols, *self._worth_embedding(symbols, offsets)
        )

    def _worth_embedding(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window starts that pass a bigram count filter, and their texts' end offsets.

        Each edit changes at most two bigrams, so a match retains the rest of its pattern's bigrams.
        Pruning windows with too few bigrams from any pattern therefore causes no false negatives.
        """
        hit_counts = np.zeros(len(symbols) + self._length + self._edits, np.int32)
        hit_counts[1 : max(len(symbols), 1)] = self._pairs.may_hold(
            _hash_bigrams(symbols)
        )
        np.cumsum(hit_counts, out=hit_counts)
        span = self._length + self._edits - 1
        min_hits = self._length - 1 - 2 * self._edits
        starts = np.flatnonzero(
            hit_counts[span:-1] - hit_counts[: len(symbols)] >= min_hits
        )
        limits = offsets[offsets.searchsorted(starts, "right")]
        within_text = (
            hit_counts[np.minimum(starts + span, limits - 1)] - hit_counts[starts]
            >= min_hits
        )
        return starts[within_text], limits[within_text]

    def _probe(
        self,
        banks: list[_WalkBank],
        symbols: np.ndarray,
        starts: np.ndarray,
        limits: np.ndarray,
    ) -> Iterator[np.ndarray]:
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            windows = extract_windows(
                symbols, starts[batch], limits[batch], self._length
            )
            for window_idx, pattern_idx in _iter_candidate_pairs(banks, windows):
                yield np.array([starts[batch][window_idx], pattern_idx])


def _iter_candidate_pairs(
    banks: list[_WalkBank], windows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct (window, pattern) pairs that share a hash key.

    Thousands of patterns may share a key, so pairs come in batches of about ``_PAIR_BATCH_SIZE``.
    """
    bank_hits = [bank.look_up(windows) for bank in banks]
    window_idx, _, counts = np.hstack(bank_hits)
    batch_ids = (
        np.bincount(window_idx, counts, len(windows)).cumsum() // _PAIR_BATCH_SIZE
    )
    for batch_id in np.unique(batch_ids):
        pairs = [
            bank.collisions(hits[:, batch_ids[hits[0]] == batch_id])
            for bank, hits in zip(banks, bank_hits)
        ]
        window_idx, pattern_idx = np.hstack(pairs)
        pattern_idx, window_idx = np.divmod(
            np.unique(pattern_idx * len(windows) + window_idx), len(windows)
        )
        yield window_idx, pattern_idx


@dataclass(frozen=True)
class Sequences:
    """Symbol sequences concatenated into a flat array, with ``offsets`` marking their starts."""

    symbols: np.ndarray
    offsets: np.ndarray


def best_distances(
    patterns: Sequences,
    indices: np.ndarray,
    text: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return the minimum edit distance from each selected pattern to a substring of its text range.

    Pattern ``indices[i]`` is compared with ``text[starts[i]:ends[i]]``. Distances are exact and
    use the standard dynamic programming table, vectorized across comparisons.
    """
    pattern_starts = patterns.offsets[indices]
    lengths = np.diff(patterns.offsets)[indices]
    distances = np.zeros(len(indices), np.int32)
    for batch, width in _batch_by_width(ends - starts):
        windows = extract_windows(text, starts[batch], ends[batch], width)
        columns = np.arange(width + 1, dtype=np.int32)
        row = np.zeros((len(windows), width + 1), np.int32)
        for pos in range(lengths[batch].max()):
            mismatches = (
                windows
                != patterns.symbols.take(pattern_starts[batch] + pos, mode="clip")[
                    :, None
                ]
            )
            row[:, 1:] = np.minimum(row[:, :-1] + mismatches, row[:, 1:] + 1)
            row[:, 0] = pos + 1
            row = np.minimum.accumulate(row - columns, axis=1) + columns
            is_complete = lengths[batch] == pos + 1
            distances[batch[is_complete]] = row[is_complete].min(axis=1)
    return distances


def _batch_by_width(widths: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield (indices, table width) for batches of similar-width comparisons, capping table size."""
    buckets = np.log2(widths + 1).astype(int)
    for bucket in np.unique(buckets):
        indices = np.flatnonzero(buckets == bucket)
        width = int(widths[indices].max())
        batch_size = _MAX_CELLS_PER_BATCH // (width + 1) + 1
        for batch_start in range(0, len(indices), batch_size):
            yield indices[batch_start : batch_start + batch_size], width


def _random_odd_integers(
    rng: np.random.Generator, shape: tuple[int, ...] | int
) -> np.ndarray:
    return rng.integers(1 << 32, size=shape, dtype=np.uint32) | 1


def _hash_bigrams(symbols: np.ndarray) -> np.ndarray:
    return symbols[..., :-1] * 0x9E3779B1 + symbols[..., 1:]


def _apply_random_edits(
    pattern: np.ndarray, num_edits: int, contiguous: bool, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with random substitutions, insertions and deletions, plus random padding."""
    edited = pattern.tolist()
    for size in [num_edits] if contiguous else [1] * num_edits:
        edit_type, raw_pos, *symbols = rng.integers(1, 1 << 32, size=2 + size).tolist()
        pos = raw_pos % (len(edited) - size + 1)
        num_deleted, inserted = ((size, symbols), (0, symbols), (size, []))[
            edit_type % 3
        ]
        edited[pos : pos + num_deleted] = inserted
    trial = _random_odd_integers(rng, len(pattern) + 3 * num_edits)
    trial[num_edits : num_edits + len(edited)] = edited
    return trial
