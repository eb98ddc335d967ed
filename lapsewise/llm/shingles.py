"""Word shingling, min-max hash signatures, and exact Jaccard comparison within a small tile."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapsewise.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    ranges,
    make_struct_array,
    run_start_mask,
)
from lapsewise.llm.words import TokenizedTexts, compute_window_hashes

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``threshold``. They are a candidate pair if their signatures agree in any of ``bands``
    bands of ``band_rows`` values. With the defaults, the false negative rate is 4 in a million
    for a pair exactly at the threshold, and 4 in a billion at a similarity of 0.8.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    bands: int = 64
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self):
        if self.bands % 2:
            raise ValueError("Bands come in pairs, one of minima and one of maxima")

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than ``shingle_words`` is a single shingle. A text with no words has none.
        """
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        shingle_starts = ranges(words.offsets[:-1], counts)
        hashes = mix64(
            compute_window_hashes(
                words.hashes(), shingle_starts, np.repeat(widths, counts)
            )
        )
        for start, end in pairwise(lengths_to_offsets(counts)):
            sorted_hashes = np.sort(hashes[start:end])
            yield sorted_hashes[run_start_mask(sorted_hashes)]

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return each set's signature: its minimum under each permutation, then its maxima.

        Two sets agree on either extreme with probability equal to their Jaccard similarity, so
        only half as many permutations are needed. A union's minimum and maximum are different
        shingles, so the two matches are negatively correlated, reducing the estimate's variance.
        """
        num_permutations = self.bands * self.band_rows // 2
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 32, size=(num_permutations, 1), dtype=np.uint32
        )
        multipliers |= 1
        minima = np.full(
            (len(sets), num_permutations), np.iinfo(np.uint32).max, np.uint32
        )
        maxima = np.zeros_like(minima)
        for shingles, min_hashes, max_hashes in zip(sets, minima, maxima):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[
                    start : start + _SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
                np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
        return np.hstack([minima, maxima])

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set ``size`` and ``digest``, and its LSH bucket per band."""
        sets = list(self.shingle_sets(texts))
        bands = self.signatures(sets).reshape(len(sets), self.bands, self.band_rows)
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            buckets = mix64(buckets + bands[:, :, row])
        offsets = np.arange(len(sets) + 1) * self.bands
        return make_struct_array(
            size=pa.array([len(shingles) for shingles in sets], pa.int64()),
            digest=pa.array(
                [hashlib.sha256(s).digest()[:16] for s in sets], pa.binary()
            ),
            buckets=pa.ListArray.from_arrays(offsets, buckets.ravel().view(np.int64)),
        )

    def connect(
        self, sets: Sequence[np.ndarray], labels: np.ndarray, sides: np.ndarray
    ) -> np.ndarray:
        """Merge components by exact Jaccard similarity, keeping the smallest of their ``labels``.

        A pair is skipped if both sets are on the same side, already share a label, or have too few
        shingles that occur in any other set. A tile of near duplicates thus takes about one pass.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        shared_ids = shingle_ids[is_shared]
        shared_counts = np.bincount(
            parent_indices(sizes)[is_shared], minlength=len(sets)
        )
        offsets = lengths_to_offsets(shared_counts)

        def meets_threshold(
            overlaps: np.ndarray, probe: int, candidates: np.ndarray
        ) -> np.ndarray:
            return denominator * overlaps >= numerator * (
                sizes[probe] + sizes[candidates] - overlaps
            )

        labels = labels.copy()
        in_probe = np.zeros(len(doc_freqs), bool)
        eligible = np.flatnonzero(denominator * shared_counts >= numerator * sizes)
        for next_index, probe in enumerate(eligible[:-1], start=1):
            candidates = eligible[next_index:]
            candidates = candidates[
                (labels[candidates] != labels[probe])
                & (sides[candidates] != sides[probe])
            ]
            candidates = candidates[
                meets_threshold(
                    np.minimum(shared_counts[probe], shared_counts[candidates]),
                    probe,
                    candidates,
                )
            ]
            if not len(candidates):
                continue
            probe_shingles = shared_ids[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_shingles] = True
            hits = in_probe[
                shared_ids[ranges(offsets[candidates], shared_counts[candidates])]
            ]
            in_probe[probe_shingles] = False
            overlaps = np.add.reduceat(
                hits, lengths_to_offsets(shared_counts[candidates])[:-1], dtype=np.int64
            )
            matched_labels = np.append(
                labels[candidates[meets_threshold(overlaps, probe, candidates)]],
                labels[probe],
            )
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return labels
