"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.operators.frames import create_local_df

SYLLABLES_BY_LANGUAGE = {
    "aa": "ta ko mi ru se na po li ka tu".split(),
    "bb": "sch ung ein ver ach keit ber ö lich en".split(),
    "cc": "eau ment é tion que ou lle oi aux è".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "12 34 !?",
    "no\N{NO-BREAK SPACE}break\x1cseparator\x85next\0null",
    "\N{ZERO WIDTH NO-BREAK SPACE}😀 ΟΔΟΣ İstanbul e\N{COMBINING ACUTE ACCENT} 漢字",
    "x" * 30_000,
    "same " * 3000,
]
# Column names that the operators use internally and that may also appear in their input.
CONFLICTING_COLUMNS = "id key record digest Size found repeats node spans ids score tokens carried".split()


def words(rng: Random, count: int, language: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    syllables = SYLLABLES_BY_LANGUAGE[language]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def random_text(rng: Random, count: int, language: str = "aa") -> str:
    return " ".join(words(rng, count, language))


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def corpus(spark: SparkSession, documents: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) pairs."""
    return create_local_df(spark, documents, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def naive_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
