"""Byte-pair encoding (BPE) and decoding of full texts with a pretrained vocabulary.

Both operations run as part of the input scan and broadcast only the vocabulary. Merges are applied
once per distinct piece in a batch, using the segment tree in ``merging``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lapsewise.llm.arrays import lengths_to_offsets, ranges, make_struct_array
from lapsewise.llm.columns import with_struct_fields
from lapsewise.llm.execution import make_batch_udf, broadcast_model, make_text_udf
from lapsewise.llm.merging import MergeTable
from lapsewise.llm.pieces import PreTokenizer, UnsupportedVocabulary

# A byte-level vocabulary maps these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_CHAR = [
    chr(b if b in _PRINTABLE else 0x100 + _UNPRINTABLE.index(b)) for b in range(256)
]


class Vocabulary:
    """A byte-level BPE vocabulary loaded from a JSON file in the ``tokenizers`` library's format.

    The file is read on the driver. Its truncation, padding and post-processing settings are
    ignored, and any other option that would change the token ids is rejected.
    """

    def __init__(self, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        settings = json.loads(tokenizer_json)
        _validate_bpe_settings(settings)
        model = settings["model"]
        ids = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        added_tokens = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))

        self.spellings = TokenDecoder(
            ids | added_tokens, as_bytes=settings["decoder"] is not None
        )
        self._splitter = PreTokenizer(settings, Tokenizer.from_str(tokenizer_json))
        self._merges = MergeTable(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        )
        self._inner_ids = np.array([ids[char] for char in _BYTE_TO_CHAR])
        self._final_ids = np.array([ids[char + word_suffix] for char in _BYTE_TO_CHAR])
        self._added = added_tokens
        self._added_token = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pieces, added_ids, offsets = [], [], [0]
        for text in texts.to_pylist():
            for part in self._added_token.split(text or ""):
                if part in self._added:
                    pieces.append(None)
                    added_ids.append(self._added[part])
                else:
                    pieces += self._splitter.split(part)
            offsets.append(len(pieces))

        dict_encoded = pa.array(pieces, pa.string()).dictionary_encode()
        ids, lengths = self._encode_pieces(dict_encoded.dictionary)
        indices = pc.fill_null(dict_encoded.indices, -1).to_numpy().copy()
        indices[indices < 0] = len(lengths) + np.arange(len(added_ids))
        ids = np.append(ids, added_ids).astype(np.int32)
        lengths = np.append(lengths, np.ones(len(added_ids), np.int64))
        ordered_ids = ids[
            ranges(lengths_to_offsets(lengths)[indices], lengths[indices])
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths[indices])[offsets], ordered_ids
        )

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lengths = pc.binary_length(pieces).to_numpy()
        data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8, lengths.sum())
        symbols = self._inner_ids[data]
        last_positions = np.cumsum(lengths) - 1
        symbols[last_positions] = self._final_ids[data[last_positions]]
        return self._merges.apply(symbols, lengths)


class TokenDecoder:
    """Maps token ids to text. If the vocabulary has no decoder, joins raw tokens with spaces."""

    def __init__(self, ids: Mapping[str, int], as_bytes: bool):
        char_to_byte = {char: byte for byte, char in enumerate(_BYTE_TO_CHAR)}
        token_bytes = [None] * (max(ids.values()) + 1)
        for token, token_id in ids.items():
            is_byte_level = as_bytes and all(char in char_to_byte for char in token)
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self._spellings = pa.array([*token_bytes, None], pa.large_binary())
        self._separator = pa.scalar(b"" if as_bytes else b" ", pa.large_binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        unknown_id = len(self._spellings) - 1
        ids = pc.fill_null(id_lists.flatten(), unknown_id).to_numpy()
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = lengths_to_offsets(
            pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
        )
        null_positions = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        offsets -= null_positions.searchsorted(offsets)
        valid_tokens = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(valid_tokens, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _validate_bpe_settings(settings: dict) -> None:
    model = settings["model"]
    decoder = settings["decoder"] or {"type": "ByteLevel"}
    if model["type"] != "BPE" or decoder["type"] != "ByteLevel":
        raise UnsupportedVocabulary(f"{model['type']} with a {decoder['type']} decoder")
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        if model.get(option):
            raise UnsupportedVocabulary(f"The option {option} is not supported")
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        if any(token[option] for token in settings["added_tokens"]):
            raise UnsupportedVocabulary(
                f"Added tokens with the option {option} are not supported"
            )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output: str = "ids",
) -> DataFrame:
    """Add the token ids of each full text as ``output``, replacing any column of that name.

    Special tokens are not inserted, but any that appear literally in the text are encoded. Null or
    empty text yields an empty array. Rows are processed independently, so duplicates are preserved
    and empty input yields empty output.
    """
    spark = documents.sparkSession
    broadcast_vocab = broadcast_model(spark, vocabulary)
    encode_udf = make_text_udf(
        spark, lambda texts: broadcast_vocab.value.encode(texts), "array<int>"
    )
    return documents.withColumn(output, encode_udf(text_column))


def decode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "ids",
    output: str = "decoded",
) -> DataFrame:
    """Add the decoded text of each id list as ``output``, replacing any column of that name.

    Special tokens are included in the text. Null and unknown ids are skipped, a null list decodes
    to an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    spark = documents.sparkSession
    broadcast_decoder = broadcast_model(spark, vocabulary.spellings)
    decode_udf = make_batch_udf(
        spark, lambda id_lists: broadcast_decoder.value.decode(id_lists), "string"
    )
    return documents.withColumn(output, decode_udf(ids_column))


def round_trip(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``decoded``, equivalent to ``encode`` followed by ``decode``.

    Both steps run in one Python worker to avoid transferring the ids to a second one. With
    ``packed``, the ids are binary (little-endian 32-bit, as in token files) instead of an array.
    """
    spark = documents.sparkSession
    broadcast_vocab = broadcast_model(spark, vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts)
        return make_struct_array(
            ids=_pack_token_ids(ids) if packed else ids,
            n_tokens=pc.list_value_length(ids).cast(pa.int64()),
            decoded=broadcast_vocab.value.spellings.decode(ids),
        )

    return_type = (
        f"ids {'binary' if packed else 'array<int>'}, n_tokens long, decoded string"
    )
    return with_struct_fields(
        documents, make_text_udf(spark, encode_and_decode, return_type)(text_column)
    )


def _pack_token_ids(id_lists: pa.Array) -> pa.Array:
    return pa.array(
        [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists], pa.binary()
    )
