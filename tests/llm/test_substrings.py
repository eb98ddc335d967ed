"""Tests for substring deduplication against a naive reference that tracks every word window."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from lapsewise.llm import jobs, sql, substrings
from lapsewise.llm.substrings import remove_repeated_passages
from tests.llm.samples import EDGE_CASE_TEXTS, corpus, random_text, split
from tests.support import assert_frames_equal, run_sql, setting, sorted_rows


def naive_deduplicate_substrings(
    texts: list[str | None], width: int
) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(split, texts):
        removed_positions = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return deduplicated


@pytest.mark.parametrize(
    "bucket_bytes, fan_out, batch_rows",
    [(10**7, 100, 10_000), (3000, 100, 4), (3000, 4, 4)],
    ids=["one bucket", "one shuffle", "three shuffles"],
)
def test_removes_words_in_previously_seen_windows(
    spark, bucket_bytes, fan_out, batch_rows
):
    rng = Random(0)
    passages = [random_text(rng, count) for count in (19, 20, 21, 60)]
    parts_per_text = [
        [rng.choice([*passages, random_text(rng, 7)]) for _ in range(3)]
        for _ in range(120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(rng.choice([" ", "\n", "\t "]).join(parts) for parts in parts_per_text),
    ]

    with setting(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        documents = corpus(spark, enumerate(texts, start=-50))
        result = remove_repeated_passages(
            documents, bucket_bytes=bucket_bytes, fan_out=fan_out
        )
        result = result.orderBy("doc_id").collect()
    assert [split(row.kept_text) for row in result] == naive_deduplicate_substrings(
        texts, 20
    )
    for row in result:
        assert (
            row.n_words
            == len(split(row.text))
            == row.n_removed + len(split(row.kept_text))
        )
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))
        assert row.removed or row.kept_text == row.text


def test_shuffle_records_stay_densely_packed_at_100_tb_scale():
    rng = Random(1)
    texts = [random_text(rng, 519) for _ in range(1000)]
    batch = pa.record_batch({"id": range(1000), "tie": [0] * 1000, "text": texts})
    first_stage, last_stage = substrings._plan_shuffle_stages(
        20_000_000, fan_out=32_768
    )
    shuffle_records = pa.concat_batches(
        substrings._partition_windows(iter([batch]), 20, first_stage)
    )
    assert (first_stage.after, last_stage.after) == (
        last_stage.before,
        1,
    ) and first_stage.before >= 20_000_000
    assert len(shuffle_records) < 5000
    assert shuffle_records.nbytes < 16 * 500_000


def test_merges_adjacent_windows_and_preserves_whitespace(spark):
    documents = corpus(spark, [(1, "a b . c d"), (2, "x\ta b c  d\ny\n\nz a b")])
    result = (
        remove_repeated_passages(documents, window_words=2).filter("doc_id = 2").first()
    )
    assert [tuple(interval) for interval in result.removed] == [(1, 5), (7, 9)]
    assert result.kept_text == "x\ty\n\nz "


@pytest.mark.parametrize("layout", [{}, {"bucket_bytes": 3, "fan_out": 3}])
def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark, layout):
    records = [(None, "a b c"), (5, "a b"), (5, "a b"), (7, "p q r"), (7, "p q s")]
    result = remove_repeated_passages(corpus(spark, records), window_words=2, **layout)
    removed_counts = sorted_rows(result.select("doc_id", "n_removed"))
    assert removed_counts == [(5, 0), (5, 0), (7, 0), (7, 2), (None, 2)]


def test_repeated_passages_job_matches_reference_sql(spark, typical):
    assert_frames_equal(
        jobs.repeated_passages(spark, typical), run_sql(sql.REPEATED_PASSAGES, typical)
    )
