"""Split text into pre-tokens (pieces) for BPE merging, as configured by the tokenizer file."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from functools import partial

import regex
from tokenizers import Tokenizer

# Default split pattern for a byte-level pre-tokenizer that does not specify one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matches a word with its leading whitespace. No piece extends past the end of a match.
_WORD = re.compile(r"\s*+\S++(?:(?![ \t-\r])\s++\S*+)*+|\s++")


class UnsupportedVocabulary(ValueError):
    """Raised when the tokenizer file specifies anything other than plain byte-level BPE."""


class PreTokenizer:
    """The normalizer and pre-tokenizer defined by a tokenizer file.

    The Python implementation is several times faster than the ``tokenizers`` library, but the two
    use different Unicode versions. They agree on all characters assigned in the Basic Multilingual
    Plane of Unicode 3.2, so words containing any other character fall back to the library.
    """

    def __init__(self, config: dict, tokenizer: Tokenizer):
        self._steps = [
            _build_normalizer(step)
            for step in _steps(config["normalizer"], "normalizers")
        ]
        self._piece = _build_pre_tokenizer_pattern(
            _steps(config["pre_tokenizer"], "pretokenizers")
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        category = unicodedata.ucd_3_2_0.category
        stable_chars = "".join(
            char for char in map(chr, range(0x10000)) if category(char) != "Cn"
        )
        self._recent = re.compile(f"[^{re.escape(stable_chars)}]")

    def split(self, text: str) -> list[str]:
        """Normalise a text and split it into pieces."""
        if not self._recent.search(text):
            return self._split_settled(text)
        pieces = []
        for word in _WORD.findall(text):
            needs_fallback = self._recent.search(word)
            pieces += (
                self._split_recent(word)
                if needs_fallback
                else self._split_settled(word)
            )
        return pieces

    def _split_settled(self, text: str) -> list[str]:
        for step in self._steps:
            text = step(text)
        return self._piece.findall(text)

    def _split_recent(self, word: str) -> list[str]:
        word = (
            self._normalizer.normalize_str(word)
            if self._normalizer is not None
            else word
        )
        return [
            word[start:end]
            for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(word)
        ]


def _steps(config: dict | None, sequence_key: str) -> list[dict]:
    return config.get(sequence_key, [config]) if config else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # The tokenizers library lowercases per character, so it never produces a final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(regex.compile(r"[^\S ]\s*| \s+").sub, " ")
    raise UnsupportedVocabulary(f"The normalizer {step} is not supported")


def _build_pre_tokenizer_pattern(steps: list[dict]) -> regex.Pattern:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(_BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return regex.compile(pattern)
    raise UnsupportedVocabulary(f"The pre-tokenizer {steps} is not supported")
