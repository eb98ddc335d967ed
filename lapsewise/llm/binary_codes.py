"""Binary quantization of unit vectors, with unbiased cosine similarity estimates and error bounds.

Implements RaBitQ (Gao and Long). Each vector is randomly rotated and encoded as the sign bits of
the result. The correction factor is the cosine similarity between the rotated vector and its code.
For any other unit vector q, <code, q> / factor estimates the cosine similarity and is unbiased over
the random rotation. The factor also determines the error bound of the estimate.
"""

from __future__ import annotations

import numpy as np


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision without overflow. Rows must be finite and non-zero."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Quantizer:
    """RaBitQ quantizer that uses a single uniformly random rotation of the given dimension."""

    def __init__(self, dimension: int, seed: int):
        gaussian = np.random.default_rng([seed, dimension]).normal(
            size=(dimension, dimension)
        )
        q, r = np.linalg.qr(gaussian)
        self._rotation = (q * np.sign(np.diag(r))).astype(np.float32)
        self._dimension = dimension

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed sign bits and the correction factor for each row."""
        rotated = unit_vectors.astype(np.float32) @ self._rotation
        return (
            np.packbits(rotated > 0, axis=1),
            np.abs(rotated).sum(axis=1) / self._dimension**0.5,
        )

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, unit_vectors: np.ndarray
    ) -> np.ndarray:
        """Estimate the cosine similarity of each encoded vector to each row of ``unit_vectors``."""
        signs = (
            np.unpackbits(codes, axis=1, count=self._dimension).astype(np.float32) * 2
            - 1
        )
        signs /= factors[:, None] * self._dimension**0.5
        return signs @ self._rotation.T @ unit_vectors.astype(np.float32).T

    def lowest_estimate(
        self, factors: np.ndarray, cosine: float, num_stddevs: float
    ) -> np.ndarray:
        """Return each estimate's lower confidence bound, given a true similarity >= ``cosine``.

        The error is the product of the components of the code and the query orthogonal to the
        encoded vector, times one coordinate of a random direction. That coordinate is less than
        -``num_stddevs`` standard deviations with probability below exp(-num_stddevs**2 / 2).
        """
        error_scale = np.sqrt(
            np.maximum(1 / factors.astype(np.float64) ** 2 - 1, 0) * (1 - cosine**2)
        )
        coordinate_bound = min(num_stddevs / max(self._dimension - 1, 1) ** 0.5, 1)
        float32_tolerance = 1e-3
        return (cosine - error_scale * coordinate_bound - float32_tolerance).astype(
            np.float32
        )
