"""Vectorized tokenization and token hashing for batches of texts, using numpy arrays."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapsewise.llm.arrays import mix64, lengths_to_offsets, ranges


def _byte_classes(separators: str, apart: str = "") -> bytes:
    """Build a byte-to-class lookup table. 0 is a separator; a token is a run of one other class."""
    return bytes(
        0 if chr(b) in separators else 2 if chr(b) in apart else 1 for b in range(256)
    )


_NOT_ALPHANUMERIC = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
WHITESPACE_BYTE_CLASSES = _byte_classes(string.whitespace)
PUNCTUATION_BYTE_CLASSES = _byte_classes(string.whitespace, apart=string.punctuation)
ALPHANUMERIC = _byte_classes(_NOT_ALPHANUMERIC)
LETTERS = _byte_classes(_NOT_ALPHANUMERIC + string.digits)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-ASCII symbols, punctuation and whitespace with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Token boundaries for a batch of texts.

    Token ``i`` is ``data[starts[i]:ends[i]]``, and the tokens of text ``t`` start at index
    ``offsets[t]``. ``data`` holds the UTF-8 bytes of all texts, each preceded by a space, and
    ``text_starts`` holds the byte offset of each text.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_classes: bytes = WHITESPACE_BYTE_CLASSES
    ) -> TokenizedTexts:
        """Tokenize the texts. A null text yields no tokens."""
        encoded = pc.fill_null(texts, "").cast(pa.large_binary())
        # Trailing padding keeps an 8-byte read from the start of any token in bounds.
        data = b" ".join([b"", *encoded.to_pylist(), b" " * 8])
        text_starts = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1) + 1
        class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
        boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
        start_indices = np.flatnonzero(class_ids[boundaries] != 0)
        starts = boundaries[start_indices]
        offsets = np.searchsorted(starts, text_starts)
        return cls(data, text_starts, starts, boundaries[start_indices + 1], offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, computed over all of its bytes in 8-byte chunks."""
        hashes = self._piece_hashes(self.starts, self.ends)
        long_indices = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_indices]
        ends = self.ends[long_indices]
        extra_chunks = (ends - starts - 1) // 8
        chunk_hashes = self._piece_hashes(
            ranges(starts + 8, extra_chunks, step=8), np.repeat(ends, extra_chunks)
        )
        hashes[long_indices] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
        return hashes

    def _piece_hashes(self, starts: np.ndarray, token_ends: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        remaining = token_ends - starts
        chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(chunks + remaining.view(np.uint64) * _GOLDEN_RATIO)


def compute_window_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    base: int = _GOLDEN_RATIO,
) -> np.ndarray:
    """Compute Rabin-Karp rolling hashes of the windows ``hashes[start:start + length]``.

    A window's hash is a polynomial in ``base``, which must be odd, with the token hashes as
    coefficients, modulo 2**64. Each window needs only one difference of prefix sums.
    """
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * inverse_powers, out=prefix_sums[1:])
    ends = starts + lengths
    return (prefix_sums[ends] - prefix_sums[starts]) * powers[ends - 1]
