"""Detect secrets in text, along with the related parts of each credential.

A credential has up to three parts: an identifier for the account, a secret that authenticates it
and an endpoint to connect to. Strong patterns are always reported. Weak patterns, such as user
names, URLs or high-entropy strings, are common, so they are reported only when an interval join
finds a complementary part nearby in the same scope. A scope is a paragraph or a section of a
configuration file. Scopes never span documents, so the join runs in the scan without a shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from lapsewise.llm.execution import make_text_udf

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Detector(NamedTuple):
    """Regex rule for one kind of credential part.

    ``cue`` is a prefilter: every match of ``pattern`` must contain a match of ``cue``.
    """

    kind: str
    role: str
    weak: bool
    pattern: str
    cue: str
    accepts: Callable[[re.Match], bool] = bool


class _CredentialPart(NamedTuple):
    start: int
    rank: int
    end: int
    scope: int


def _is_high_entropy(match: re.Match) -> bool:
    """Check that the match has digits, mixed case and at least 3.8 bits of entropy per character."""
    token = match.group()
    probabilities = [count / len(token) for count in Counter(token).values()]
    is_mixed = all(
        any(map(predicate, token))
        for predicate in (str.isdigit, str.islower, str.isupper)
    )
    return is_mixed and -sum(p * math.log2(p) for p in probabilities) >= 3.8


_ASSIGNMENT_OPERATOR = r"""["']? *[:=] *["']?"""
_SECRET_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_NAME_START = r"(?i)(?<![a-z])"
_VALUE = r"""[^\s"',;&]+"""
# Detector order breaks ties between findings with the same start offset.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        False,
        _SECRET_ASSIGNMENT,
        "[:=]",
        lambda match: len(match[2]) >= 6,
    ),
    Detector("access", IDENTIFIER, False, "AKIA[A-Z0-9]{16,}", "AKIA"),
    Detector("hex", SECRET, False, "[0-9a-f]{24,}", "[0-9a-f]{24}"),
    Detector(
        "account",
        IDENTIFIER,
        True,
        rf"{_NAME_START}(user(_?name| id)?|uid|login|account(_?name)?|(client|app|key)_?id)"
        + f"{_ASSIGNMENT_OPERATOR}{_VALUE}",
        "[:=]",
    ),
    Detector("session_access", IDENTIFIER, True, r"\bASIA[A-Z0-9]{16}\b", "ASIA"),
    Detector(
        "password",
        SECRET,
        True,
        rf"{_NAME_START}(pass(word|wd|phrase)?|pwd?|pin|(access|account|private)_?key)"
        + f"{_ASSIGNMENT_OPERATOR}{_VALUE}",
        "[:=]",
    ),
    Detector("url_login", SECRET, True, r"(?<=://)[^\s:/@]*:[^\s/@]+(?=@)", "://"),
    Detector(
        "random", SECRET, True, r"[\w+/-]{20,}={0,2}", r"[\w+/-]{20}", _is_high_entropy
    ),
    Detector(
        "url_host", ENDPOINT, True, r"://(?:[^\s/@]*@)?(?P<span>[\w.-]+(:\d+)?)", "://"
    ),
    Detector(
        "host",
        ENDPOINT,
        True,
        rf"{_NAME_START}(host(name)?|server|endpoint){_ASSIGNMENT_OPERATOR}{_VALUE}",
        "[:=]",
    ),
    Detector(
        "address",
        ENDPOINT,
        True,
        r"\b\d{1,3}(\.\d{1,3}){3}(:\d{1,5})?\b",
        r"\d\.\d+\.\d",
    ),
)
# A blank line, a horizontal rule (---), a code fence or a [section] header starts a new scope.
_SCOPE_BREAK = re.compile(r"\n[ \t]*+(?:-{3,}+|```\w*+|\[[^\]\n]++\])?[ \t\r]*+(?=\n)")
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("role", pa.string()),
            ("weak", pa.bool_()),
            ("scope", pa.int32()),
            ("linked", pa.bool_()),
        ]
    )
)


def scan_for_credentials(
    documents: DataFrame,
    reach: int = 200,
    text_column: str = "text",
    output: str = "findings",
) -> DataFrame:
    """Scan each full text and add the findings as ``output``, replacing any column of that name.

    Each finding has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a ``role``,
    a ``scope`` index, and ``weak`` and ``linked`` flags. A secret and an identifier or endpoint are
    both marked as linked if they share a scope and are at most ``reach`` characters apart. Findings
    are sorted by start offset, with ties broken by the order of ``DETECTORS``.

    Null or empty text has no findings. Rows are processed independently, so duplicates are
    preserved and empty input yields empty output. Runtime is O(n log n), never quadratic, in the
    number of credential parts in a text.
    """
    scan = partial(_scan, reach=reach)
    scan_udf = make_text_udf(
        documents.sparkSession, scan, from_arrow_type(_FINDINGS_TYPE)
    )
    return documents.withColumn(output, scan_udf(text_column))


def _scan(texts: pa.Array, reach: int) -> pa.Array:
    """Apply the prefilters to the whole batch, then run each detector only on rows that pass."""
    prefilters = {detector.cue for detector in DETECTORS}
    prefilter_masks = {
        regex: pc.match_substring_regex(texts, regex).to_pylist()
        for regex in prefilters
    }
    findings = []
    for row_idx, text in enumerate(texts):
        ranks = [
            rank
            for rank, detector in enumerate(DETECTORS)
            if prefilter_masks[detector.cue][row_idx]
        ]
        findings.append(
            _build_findings(_find_parts(text.as_py(), ranks), reach) if ranks else []
        )
    return pa.array(findings, _FINDINGS_TYPE)


def _find_parts(text: str, ranks: list[int]) -> list[_CredentialPart]:
    spans = [
        (rank, *match.span(match.re.groupindex.get("span", 0)))
        for rank in ranks
        for match in re.finditer(DETECTORS[rank].pattern, text, re.ASCII)
        if DETECTORS[rank].accepts(match)
    ]
    scope_breaks = (
        [match.end() for match in _SCOPE_BREAK.finditer(text)] if spans else []
    )
    # Deduplicate matches with the same span and role, keeping the first detector.
    rank_by_span = {
        (start, end, DETECTORS[rank].role): rank for rank, start, end in reversed(spans)
    }
    return sorted(
        _CredentialPart(start, rank, end, bisect_right(scope_breaks, start))
        for (start, end, _), rank in rank_by_span.items()
    )


def _build_findings(parts: list[_CredentialPart], reach: int) -> list[tuple]:
    linked = set()
    for _, scope_parts in groupby(parts, key=lambda part: part.scope):
        secrets, non_secrets = [], []
        for part in scope_parts:
            (secrets if DETECTORS[part.rank].role == SECRET else non_secrets).append(
                part
            )
        linked.update(
            _filter_nearby_parts(secrets, non_secrets, reach),
            _filter_nearby_parts(non_secrets, secrets, reach),
        )
    return [
        (
            detector.kind,
            part.start,
            part.end,
            detector.role,
            detector.weak,
            part.scope,
            part in linked,
        )
        for part in parts
        if not (detector := DETECTORS[part.rank]).weak or part in linked
    ]


def _filter_nearby_parts(
    parts: list[_CredentialPart], other_parts: list[_CredentialPart], reach: int
) -> list[_CredentialPart]:
    """Return the parts within ``reach`` of any of ``other_parts`` (an interval semi-join).

    After widening by ``reach``, a part has an overlap if more of ``other_parts`` start by its end
    than end before its start.
    """
    starts = [p.start for p in other_parts]
    ends = sorted(p.end for p in other_parts)
    return [
        part
        for part in parts
        if bisect_right(starts, part.end + reach)
        > bisect_left(ends, part.start - reach)
    ]
