"""Tests for PII detection and redaction of disclosing terms. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from lapsewise.llm import jobs
from lapsewise.llm.personal_data import RedactionPolicy, find_personal_data, sanitise
from tests.llm.samples import EDGE_CASE_TEXTS, corpus
from tests.support import physical_plan, sorted_rows

CARD = "4111 1111 1111 1111"


def digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    reversed_digits = digits(value)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def plain_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]


def sanitise_texts(spark, texts, policy=RedactionPolicy()) -> list[str]:
    return [
        text
        for _, text in sorted_rows(sanitise(corpus(spark, enumerate(texts)), policy))
    ]


def test_detected_entities_match_reference_regexes(spark, tmp_path):
    rng = Random(0)
    fragments = [
        *"@@..  -+_()1😀é\n",
        "a",
        "ann",
        ".org",
        "25",
        "256",
        "007",
        "1.2.",
        "555 01",
        CARD,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=120)) for _ in range(400)),
    ]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "+12345678",
        "+1234567",
        CARD + "0",
    ]
    corpus(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")

    result = jobs.personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, spans in zip(result, map(plain_spans, texts), strict=True):
        assert [
            s for s in row.spans.split(",") if s.split(":")[0] in REFERENCE_RULES
        ] == spans
        assert row[1:5] == tuple(
            sum(s.startswith(kind) for s in spans) for kind in REFERENCE_RULES
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()


def test_masks_entities_and_preserves_other_text(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    texts = [
        f"{bom}😀 ann@example.org{bom}é, 10.0.0.1/{CARD}",
        "call +1 10.20.30.40 now",
    ]
    expected = [f"{bom}😀 [EMAIL]{bom}é, [IP]/[CARD]", "call [PHONE] now"]
    assert sanitise_texts(spark, texts + EDGE_CASE_TEXTS) == expected + EDGE_CASE_TEXTS


def test_handles_long_character_runs_and_many_entities(spark):
    texts = [
        "1 " * 100_000,
        "a" * 200_000 + " a@b.c",
        "a@b" + ".c" * 100_000,
        "a@b.c, " * 20_000,
    ]
    expected = [texts[0], "a" * 200_000 + " [EMAIL]", "[EMAIL]", "[EMAIL], " * 20_000]
    assert sanitise_texts(spark, texts) == expected


def test_generalises_or_removes_disclosing_terms(spark):
    clean_texts = [f"the baker of town {i} sells bread" for i in range(200)]
    disclosing_texts = [
        f"the Bassoonist of Zyx sells ann@example.org {i}" for i in range(3)
    ]
    distant_term_text = f"ann@example.org {'. ' * 200} bassoonist"
    duplicate_texts = ["the oboist of town is bob@example.net"] * 5
    result = sanitise_texts(
        spark,
        [
            *disclosing_texts,
            distant_term_text,
            *duplicate_texts,
            "a bassoonist",
            *clean_texts,
        ],
    )

    assert result[0] == "the ba* of [REMOVED] sells [EMAIL] 0"
    assert result[3].endswith(" ba*")
    assert result[4] == "the oboist of town is [EMAIL]"
    assert result[9:] == ["a bassoonist", *clean_texts]


def test_detects_disclosing_terms_at_any_distance_from_entity(spark):
    filler = "the baker sells bread " * 100
    clean_texts = [f"{filler}{i % 2}" for i in range(50)]
    disclosing_texts = [f"ann@example.org {filler}{i} Zyx" for i in range(2)]
    result = sanitise_texts(spark, disclosing_texts + clean_texts)
    assert result == [f"[EMAIL] {filler}{i} [REMOVED]" for i in range(2)] + clean_texts


def test_fully_redacts_texts_sharing_a_long_address_list(spark):
    addresses = " ".join(f"user{i}@example.org" for i in range(10_000))
    clean_texts = [f"list {i % 2}" for i in range(50)]
    address_lists = [f"list {i} {addresses} Zyx" for i in range(2)]
    expected = [f"list {i} {'[EMAIL] ' * 10_000}[REMOVED]" for i in range(2)]
    assert sanitise_texts(spark, address_lists + clean_texts) == expected + clean_texts


def test_flags_exactly_the_terms_meeting_mutual_information_threshold(spark):
    rng = Random(1)
    policy = RedactionPolicy(alpha=1.8, protected=["flu", "gout"])
    texts = []
    for i in range(300):
        entity = rng.choices([None, *policy.protected], [8, 1, 1])[0]
        vocabulary = {None: range(30), "flu": range(24, 34), "gout": range(28, 40)}[
            entity
        ]
        terms = [f"t{term}" for term in rng.sample(vocabulary, 5)]
        texts.append([*terms, f"n{i}", *filter(None, [entity])])
    term_counts = Counter(term for text in texts for term in text)
    pair_counts = Counter((text[-1], term) for text in texts for term in text)

    def is_disclosing(entity: str, term: str) -> bool:
        information_content = -math.log(term_counts[entity] / len(texts))
        pmi = (
            math.log(pair_counts[entity, term] / term_counts[term])
            + information_content
        )
        return (
            pair_counts[entity, term] >= policy.min_texts
            and pmi >= information_content / policy.alpha
        )

    expected = [
        [
            term
            for term in text[:-1]
            if text[-1] in policy.protected and is_disclosing(text[-1], term)
        ]
        for text in texts
    ]
    annotated_df = find_personal_data(
        corpus(spark, enumerate(map(" ".join, texts))), policy
    )
    actual = [
        [
            row.text[span.start : span.end]
            for span in row.spans
            if span.kind != "protected"
        ]
        for row in annotated_df.orderBy("doc_id").collect()
    ]
    assert actual == expected
    assert 0 < sum(map(len, actual)) < 5 * (term_counts["flu"] + term_counts["gout"])


def test_plan_has_no_python_udfs(spark):
    documents = spark.range(3).select(
        F.concat("id", F.lit("@example.org")).alias("text")
    )
    assert not re.search("Python|Pandas|Arrow", physical_plan(sanitise(documents)))
