"""Test secret detection and pairing of low-confidence matches. All credentials here are fake."""

from __future__ import annotations

import hashlib
import re
from random import Random

from lapsewise.llm import jobs
from lapsewise.llm.credentials import scan_for_credentials
from tests.llm.samples import EDGE_CASE_TEXTS, corpus

ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
HIGH_ENTROPY_TOKEN = "q7Xv2LmZ9pRt4Kc8WbN1sYd6HfJ3"
ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def plain_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def collect_findings(spark, *texts: str) -> list[list[tuple[str, str]]]:
    result = (
        scan_for_credentials(corpus(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(f.kind, row.text[f.start : f.end]) for f in row.findings] for row in result
    ]


def test_high_confidence_findings_match_reference_regexes(spark, tmp_path):
    rng = Random(0)
    fragments = [
        *(
            "Password",
            "API_KEY",
            "token",
            "ſecret",
            "to\N{KELVIN SIGN}en",
            "user",
            "host",
            "AKIA",
        ),
        *(
            " = ",
            ":",
            '"',
            "'",
            " ",
            "\n",
            "😀",
            "abcde",
            "abcdef",
            "0123456789ab",
            "EXAMPLE0",
        ),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=80)) for _ in range(400)),
    ]
    texts += [
        ACCESS_KEY_ID,
        ACCESS_KEY_ID[:-1],
        "a" * 23,
        "a" * 24,
        f"AKIAX.{ACCESS_KEY_ID}{ACCESS_KEY_ID}",
    ]
    corpus(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")

    result = jobs.leaked_credentials(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, spans in zip(result, map(plain_spans, texts), strict=True):
        assert row[1:4] == tuple(
            sum(s.startswith(kind) for s in spans) for kind in REFERENCE_RULES
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            s for s in row.spans.split(",") if s.split(":")[0] in REFERENCE_RULES
        ] == spans


def test_low_confidence_matches_require_nearby_complementary_match(spark):
    assert collect_findings(
        spark,
        f"see {HIGH_ENTROPY_TOKEN} and pwd=abc",
        "user=ann at https://db.example.org",
        f"{ACCESS_KEY_ID} {HIGH_ENTROPY_TOKEN}",
        "Server=db.example.org;User Id=ann;Pwd=abc",
        "postgres://ann:abc@db.example.org:5432/sales",
    ) == [
        [],
        [],
        [("access", ACCESS_KEY_ID), ("random", HIGH_ENTROPY_TOKEN)],
        [
            ("host", "Server=db.example.org"),
            ("account", "User Id=ann"),
            ("password", "Pwd=abc"),
        ],
        [("url_login", "ann:abc"), ("url_host", "db.example.org:5432")],
    ]


def test_pairing_respects_max_distance_and_scope_boundaries(spark):
    gaps = [" " * 200, "\n", " " * 201, "\n\n", "\r\n \r\n", "\n[other]\n", "\n---\n"]
    results = collect_findings(spark, *(f"user=ann{gap}pwd=abc" for gap in gaps))
    assert [len(findings) for findings in results] == [2, 2, 0, 0, 0, 0, 0]


def test_handles_many_matches_without_pairwise_join(spark):
    (findings,) = collect_findings(spark, "user=ann pwd=abc " * 30_000)
    assert len(findings) == 60_000
