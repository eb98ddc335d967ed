"""Test decontamination against a full-matrix edit distance. The edited copies are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lapsewise.llm import contamination, jobs
from lapsewise.llm.cgk import Sequences, best_distances
from lapsewise.llm.contamination import (
    ItemIndex,
    MatchTolerance,
    drop_contaminated,
    flag_contaminated,
)
from lapsewise.llm.inputs import read_table
from lapsewise.operators.frames import create_local_df
from tests.llm.samples import EDGE_CASE_TEXTS, corpus, random_text, words
from tests.support import physical_plan, rows, sorted_rows


def substring_edit_distance(item: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, start=1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[j] + 1)
            )
    return min(row)


def apply_random_edits(rng: Random, item: list[str], num_edits: int) -> list[str]:
    edited = list(item)
    for _ in range(num_edits):
        pos, (removed, added) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        edited[pos : pos + removed] = words(rng, added)
    return edited


def build_item_index(items: list[list[str]]) -> ItemIndex:
    table = pa.table(
        {"item_id": range(len(items)), "text": [" ".join(item) for item in items]}
    )
    return ItemIndex(table, MatchTolerance())


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def test_distances_are_exact():
    rng = np.random.default_rng(0)
    patterns = Sequences(rng.integers(1, 4, 21, np.uint32), np.array([0, 1, 5, 12, 21]))
    text = rng.integers(1, 4, 100, np.uint32)
    pattern_ids = rng.integers(4, size=200)
    starts = rng.integers(80, size=200)
    ends = starts + rng.integers(20, size=200)
    pattern_arrays = np.split(patterns.symbols, patterns.offsets[1:-1])
    expected = [
        substring_edit_distance(pattern_arrays[p], text[a:b])
        for p, a, b in zip(pattern_ids, starts, ends)
    ]
    assert (
        best_distances(patterns, pattern_ids, text, starts, ends).tolist() == expected
    )


@pytest.mark.parametrize("lengths", [range(1, 13), range(13, 64), range(64, 260, 28)])
def test_meets_recall_target_at_max_edits_without_false_positives(lengths):
    rng = Random(0)
    items = [words(rng, length) for length in lengths]
    injected_ids = [rng.randrange(len(items)) for _ in range(12_000 // max(lengths))]
    texts = []
    for item in map(items.__getitem__, injected_ids):
        num_edits = min(len(item) // 5 + rng.choice([0, 0, 3]), len(item) - 1)
        prefix, suffix = (words(rng, rng.choice([0, 9])) for _ in range(2))
        texts.append(prefix + apply_random_edits(rng, item, num_edits) + suffix)

    results = build_item_index(items).search(pa.array(map(" ".join, texts))).to_pylist()
    hits = []
    for text, item_id, matches in zip(texts, injected_ids, results):
        for match in matches:
            item = items[match["item_id"]]
            assert (
                substring_edit_distance(item, text)
                == match["distance"]
                <= len(item) // 5
            )
        if substring_edit_distance(items[item_id], text) <= len(items[item_id]) // 5:
            hits.append(item_id in [match["item_id"] for match in matches])
    assert np.mean(hits) >= 0.97


@pytest.mark.parametrize("removed, added", [(1, 0), (0, 1), (1, 1)])
def test_meets_recall_target_with_contiguous_edits(removed, added):
    rng = Random(4)
    items = [words(rng, length) for length in range(10, 64)]
    injected_ids, texts = [*range(len(items))] * 8, []
    for item in map(items.__getitem__, injected_ids):
        num_edits = len(item) // 5
        pos = rng.randrange(len(item) - num_edits)
        edited = (
            item[:pos]
            + words(rng, added * num_edits)
            + item[pos + removed * num_edits :]
        )
        texts.append(words(rng, 15) + edited + words(rng, 15))
    results = build_item_index(items).search(pa.array(map(" ".join, texts))).to_pylist()
    hits = [
        item_id in [m["item_id"] for m in matches]
        for item_id, matches in zip(injected_ids, results)
    ]
    assert np.mean(hits) >= 0.97


def test_finds_every_item_among_thousands_of_equal_length():
    rng = Random(2)
    items = [words(rng, 13) for _ in range(2500)]
    results = build_item_index(items).search(pa.array(map(" ".join, items))).to_pylist()
    assert results == [
        [{"item_id": item_id, "distance": 0}] for item_id in range(len(items))
    ]


def test_skips_comparison_for_texts_sharing_only_item_template(monkeypatch):
    rng, compared_ids = Random(3), []
    template = words(rng, 12)
    items = [
        template + [f"w{item_id:03}x{pos}" for pos in range(8)]
        for item_id in range(300)
    ]
    texts = [template + words(rng, 30) for _ in range(100)]
    texts += [template + words(rng, 4) + items[7][16:], items[8][:16] + words(rng, 4)]

    def spy_best_distances(patterns, pattern_ids, *args):
        compared_ids.extend(pattern_ids.tolist())
        return best_distances(patterns, pattern_ids, *args)

    monkeypatch.setattr(contamination, "best_distances", spy_best_distances)
    results = build_item_index(items).search(pa.array(map(" ".join, texts))).to_pylist()
    assert results == [[]] * 100 + [
        [{"item_id": item_id, "distance": 4}] for item_id in (7, 8)
    ]
    assert set(compared_ids) == {7, 8}


@pytest.mark.parametrize("block_bytes", [10**6, 300])
def test_flags_documents_ignoring_case_and_punctuation(spark, block_bytes):
    rng = Random(1)
    first = words(rng, 20, "cc")
    second = words(rng, 30)
    items = [
        (1, " ".join(first)),
        (2, " ".join(second)),
        (2, " ".join(second)),
        (3, None),
    ]
    items += [(None, ", ".join(first)), (4, "?!")]
    documents = [
        (1, f"{random_text(rng, 5000)} «{'!! '.join(first).upper()}»"),
        (2, " ".join(second[:15])),
        (3, " ".join(second[15:])),
        *[(None, " ".join(second[:7] + second[8:]))] * 2,
        (1, random_text(rng, 100)),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    input_dfs = corpus(spark, documents), make_benchmark_df(spark, items)

    flagged_df = flag_contaminated(*input_dfs, block_bytes=block_bytes)
    assert flagged_df.count() == len(documents)
    matches_df = flagged_df.filter("contaminated").select(
        "doc_id", "matches.item_id", "matches.distance"
    )
    assert sorted_rows(matches_df) == [
        (1, [None, 1], [0, 0]),
        (None, [2], [1]),
        (None, [2], [1]),
    ]
    clean_df = flagged_df.filter("NOT contaminated").select("doc_id", "text")
    assert sorted_rows(
        drop_contaminated(*input_dfs, block_bytes=block_bytes)
    ) == sorted_rows(clean_df)


@pytest.mark.parametrize("operator", [flag_contaminated, drop_contaminated])
def test_single_item_block_uses_one_scan_and_no_shuffle(spark, typical, operator):
    plan = physical_plan(
        operator(read_table(spark, typical), make_benchmark_df(spark, [(1, "a b c")]))
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan and "Join" not in plan


def test_empty_benchmark_flags_nothing(spark):
    documents_df = corpus(spark, enumerate(EDGE_CASE_TEXTS))
    assert drop_contaminated(documents_df, make_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_TEXTS
    )


def test_job_flags_all_documents_containing_benchmark_items(spark, typical):
    items = [text.lower() for _, text in rows(read_table(spark, typical, "benchmark"))]
    documents = rows(read_table(spark, typical).select("doc_id", "text"))
    exact_match_ids = {
        doc_id
        for doc_id, text in documents
        if any(item in text.lower() for item in items)
    }
    flagged = (
        jobs.benchmark_contamination(spark, typical).filter("contaminated").collect()
    )
    assert exact_match_ids and exact_match_ids <= {row.doc_id for row in flagged}
    assert len(flagged) <= 1.2 * len(exact_match_ids)
