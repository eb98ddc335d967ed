"""Test BPE against a naive merge implementation and the tokenizers library on real vocabularies."""

from __future__ import annotations

import hashlib
import json
import os
import struct
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lapsewise.llm import bpe, jobs
from lapsewise.llm.inputs import DEFAULT_VOCABULARY, read_table
from lapsewise.llm.merging import MERGE_BATCH_THRESHOLD, MergeTable
from lapsewise.llm.pieces import UnsupportedVocabulary
from tests.llm.samples import EDGE_CASE_TEXTS, corpus, random_text
from tests.support import assert_frames_equal, rows, sorted_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's they'RE  we'll\n\n 3.14  x²  ",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> \n<|endoftext|>  c",
    random_text(Random(0), 20_000, "bb").replace(" ", ""),
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def naive_bpe_merge(
    symbols: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[p], pos) for pos, p in enumerate(pairwise(symbols)) if p in ranks
    ]:
        rank, pos = min(candidates)
        symbols = [*symbols[:pos], merges[rank][2], *symbols[pos + 2 :]]
    return symbols


@pytest.mark.parametrize("seed", range(5))
def test_merges_leftmost_lowest_rank_pair_first(seed):
    rng = Random(seed)
    pairs = rng.sample([(left, right) for left in range(7) for right in range(7)], 25)
    merges = [(left, right, rng.randrange(7)) for left, right in pairs]
    pieces = [
        rng.choices(range(3), k=size)
        for size in [*range(MERGE_BATCH_THRESHOLD + 3), 300] * 3
    ]

    flat = np.array([symbol for piece in pieces for symbol in piece])
    symbols, sizes = MergeTable(merges).apply(
        flat, np.array([len(piece) for piece in pieces])
    )
    expected = [naive_bpe_merge(piece, merges) for piece in pieces]
    assert [
        part.tolist() for part in np.split(symbols, sizes.cumsum()[:-1])
    ] == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    reference = Tokenizer.from_file(tokenizer_path(name))
    vocabulary = bpe.Vocabulary(tokenizer_path(name))
    documents_df = corpus(spark, enumerate(TEXTS))
    result = bpe.decode(bpe.encode(documents_df, vocabulary), vocabulary).toArrow()
    assert_frames_equal(
        bpe.round_trip(documents_df, vocabulary).drop("n_tokens"), result
    )
    for _, text, ids, decoded in rows(result):
        assert ids == reference.encode(text or "", add_special_tokens=False).ids
        assert decoded == reference.decode(ids, skip_special_tokens=False)
        assert name != "byte_bpe_50k.json" or decoded == (text or "")


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_unicode_encoding_matches_reference_tokenizer(name):
    chars = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    rng = Random(0)
    suffixes = [
        *"aE1 '\n\t.",
        "  ",
        "'s",
        "\N{COMBINING ACUTE ACCENT}",
        "\N{NO-BREAK SPACE}",
    ]
    fragments = [
        char + "".join(rng.choices(suffixes, k=rng.randrange(3))) for char in chars
    ]
    texts = [
        "".join(fragments[start : start + 16]) for start in range(0, len(fragments), 16)
    ]

    expected = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    actual = bpe.Vocabulary(tokenizer_path(name)).encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids, encoding in zip(texts, actual, expected)
        if ids != encoding.ids
    ] == []


def test_decode_skips_invalid_token_ids():
    decoder = bpe.TokenDecoder({"a": 0, "b": 2}, as_bytes=False)
    token_ids = pa.array([[0, 1, None, 2, 9, -1], None, [], [7]], pa.list_(pa.int32()))
    assert decoder.decode(token_ids).to_pylist() == ["a b", "", "", ""]


def test_rejects_vocabulary_with_dropout(tmp_path):
    with open(tokenizer_path(TOKENIZER_FILES[0]), encoding="utf-8") as file:
        config = json.load(file)
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(UnsupportedVocabulary, match="dropout"):
        bpe.Vocabulary(str(tmp_path / "random.json"))


def test_job_digests_match_reference_tokenizer(spark, typical):
    reference = Tokenizer.from_file(tokenizer_path(DEFAULT_VOCABULARY))
    expected = []
    for doc_id, text in sorted_rows(
        read_table(spark, typical).select("doc_id", "text")
    ):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        outputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(o).hexdigest() for o in outputs))
        )
    assert sorted_rows(jobs.token_round_trip(spark, typical)) == expected
