"""End-to-end pipeline tests, plus operator checks on empty tables, edge cases and column name conflicts."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lapsewise.cli import discover_jobs
from lapsewise.llm import jobs
from lapsewise.llm.credentials import scan_for_credentials
from lapsewise.llm.inputs import read_table
from lapsewise.llm.sharding import assign_shards
from lapsewise.llm.substrings import remove_repeated_passages
from lapsewise.operators.frames import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
JOBS = [*discover_jobs("llm").values()]


def write_folder(spark, folder, documents, benchmark_items=()) -> str:
    tables = {
        "documents": create_local_df(spark, documents, DOCUMENT_SCHEMA),
        "benchmark": create_local_df(
            spark, benchmark_items, "item_id long, text string"
        ),
        "embeddings": create_local_df(
            spark, [], "vec_id long, embedding array<float>, label int"
        ),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory) -> str:
    return write_folder(spark, tmp_path_factory.mktemp("no_rows"), [])


def test_each_stage_is_applied_and_preserves_columns(spark, tmp_path):
    rng = Random(0)
    clean_texts = [random_text(rng, 80) for _ in range(10)]
    benchmark_text = random_text(rng, 25)
    texts = dict(enumerate(clean_texts))
    texts |= {20: None, 21: "1234 !!", 30: clean_texts[0], 31: f"{clean_texts[1]} tako"}
    # The email address is synthetic.
    texts |= {
        40: f"{random_text(rng, 50)} {benchmark_text}",
        50: "tako ann@example.org miru",
    }
    records = [(n, text, "aa", None, text and len(text)) for n, text in texts.items()]
    records += [records[2], (None, random_text(rng, 30), None, None, None)]
    source = write_folder(spark, tmp_path, records, [(1, benchmark_text)])

    documents, dropped_ids_by_stage = read_table(spark, source), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, documents, source).write.parquet(f"{tmp_path}/{name}")
        input_df, documents = documents, spark.read.parquet(f"{tmp_path}/{name}")
        assert documents.dtypes == input_df.dtypes
        assert {row[5:] for row in rows(documents)} == {rows(input_df)[0][5:]}
        dropped_df = input_df.select("doc_id").exceptAll(documents.select("doc_id"))
        dropped_ids_by_stage.append(sorted(doc_id for (doc_id,) in rows(dropped_df)))
    assert dropped_ids_by_stage == [[20, 21], [2, 30, 31], [40], []]

    result = {row.doc_id: row for row in corpus_pipeline.run(spark, source).collect()}
    assert set(result) == {*range(10), 50, None}
    assert [result[doc_id].text for doc_id in range(10)] == clean_texts
    assert (result[50].text, result[50].n_chars) == ("tako [EMAIL] miru", 17)
    assert result[50].n_tokens == len(result[50].ids) == len(result[50].decoded.split())


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, no_rows, job):
    assert rows(job(spark, no_rows)) == []


@pytest.fixture(scope="module")
def odd_rows(spark, tmp_path_factory) -> str:
    """Write each edge-case text twice with one ID and once with a null ID, plus synthetic invalid UTF-8."""
    keyed_records = [
        (doc_id, text, "aa", None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    records = [
        *keyed_records,
        *keyed_records,
        *((None, text, None, None, None) for text in EDGE_CASE_TEXTS),
    ]
    source = write_folder(
        spark, tmp_path_factory.mktemp("odd"), records, enumerate(EDGE_CASE_TEXTS[:9])
    )
    invalid_utf8 = F.lit(b"ta\xff token=abcdefg ann@example.org \xe2").cast("string")
    corrupt_df = read_table(spark, source).limit(1).withColumn("text", invalid_utf8)
    corrupt_df.write.parquet(f"{source}/documents.parquet", mode="append")
    return source


@pytest.mark.parametrize(
    "job", [job for job in JOBS if job != jobs.near_duplicate_embeddings]
)
def test_returns_one_row_per_edge_case_document(spark, odd_rows, job):
    id_counts = Counter(row.doc_id for row in job(spark, odd_rows).collect())
    assert id_counts == Counter(
        n for (n,) in rows(read_table(spark, odd_rows).select("doc_id"))
    )


@pytest.mark.parametrize(
    "operator",
    [
        remove_repeated_passages,
        scan_for_credentials,
        lambda documents: assign_shards(documents, 2),
    ],
)
def test_preserves_input_columns_that_conflict_with_helper_columns(spark, operator):
    documents = with_conflicting_columns(
        corpus(spark, enumerate(EDGE_CASE_TEXTS))
    ).drop("Size")
    passthrough_df = operator(documents).select(
        [F.col(f"`{name}`") for name in documents.columns]
    )
    assert sorted(rows(passthrough_df)) == sorted(rows(documents))
