"""NumPy helpers for hashing and for flattened variable-length lists (ragged arrays)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(firsts: np.ndarray | int, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges ``first, first + step, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths) * step
    return np.arange(0, offsets[-1], step) + np.repeat(firsts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def make_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()
