"""Test cross-parsing against naive substring search, and language identification on unseen text."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest

from lapsewise.llm import jobs
from lapsewise.llm.inputs import read_table
from lapsewise.llm.languages import (
    SuffixAutomaton,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from lapsewise.operators.frames import create_local_df
from tests.llm.samples import SYLLABLES_BY_LANGUAGE, corpus, random_text
from tests.support import rows, setting, sorted_rows


def naive_phrase_count(text: bytes, exemplar: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in exemplar:
            end += 1
        count, start = count + 1, end
    return count


def make_labelled_df(spark, examples):
    return create_local_df(spark, examples, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    doc_counts = {"aa": 300, "bb": 30, "cc": 5}
    examples = [
        (lang, random_text(rng, 60, lang))
        for lang in doc_counts
        for _ in range(doc_counts[lang])
    ]
    invalid = [(None, "words without a label"), ("dd", None), ("dd", "1234")]
    duplicates = [("bb", "schung")] * 2000
    return train_language_model(
        make_labelled_df(spark, examples + invalid + duplicates), sample_rows=100
    )


@pytest.mark.parametrize("seed", range(4))
def test_automaton_phrase_counts_match_naive_search(seed):
    rng = Random(seed)
    exemplar = bytes(rng.choices(b"aab\xff", k=10 ** (seed + 1)))
    texts = [bytes(rng.choices(b"aaaaaaabbbb\xff\xffz", k=size)) for size in range(200)]
    columns = np.array([list(text.ljust(200, b"\0")) for text in texts], np.uint8).T
    counts = SuffixAutomaton.of(exemplar).count_phrases(columns)
    assert counts.tolist() == [naive_phrase_count(text, exemplar) for text in texts]


def test_classifies_unseen_texts_despite_imbalanced_training_data(spark, model):
    rng = Random(1)
    sizes = [3, 10, 100, 5000] * 5
    unseen = [
        (lang, random_text(rng, size, lang).upper())
        for lang in SYLLABLES_BY_LANGUAGE
        for size in sizes
    ]
    result = identify_languages(make_labelled_df(spark, unseen), model).collect()
    assert list(model.automata) == list(SYLLABLES_BY_LANGUAGE)
    assert all(row.lang == row.lang_pred and 0.5 < row.score <= 1 for row in result)


def test_prediction_uses_entire_text(spark, model):
    rng = Random(2)
    text = f"{random_text(rng, 2000, 'aa')} {random_text(rng, 6000, 'cc')}"
    assert (
        identify_languages(corpus(spark, [(1, text)]), model).first().lang_pred == "cc"
    )


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    texts = [None, "", "12 ?! 😀 ²", "совсем другой язык", "tako miru sena"]
    documents_df = corpus(spark, enumerate(texts))
    result = identify_languages(documents_df, model).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.score) for row in result[:3]] == [("und", 0.0)] * 3
    assert result[3].lang_pred in SYLLABLES_BY_LANGUAGE
    assert rows(filter_by_language_score(documents_df, model)) == [(4, texts[4])]


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_df = make_labelled_df(spark, [("zz", "tako"), ("yy", "tako")])
    assert (
        identify_languages(tied_df, train_language_model(tied_df)).first().lang_pred
        == "yy"
    )
    assert (
        identify_languages(tied_df, train_language_model(tied_df.limit(0)))
        .first()
        .lang_pred
        == "und"
    )


def test_filter_keeps_all_texts_with_letters_when_corpus_is_unlabelled(spark):
    unlabelled_df = make_labelled_df(
        spark, [(None, "tako miru"), (None, "12 ?!"), (None, None)]
    )
    assert rows(
        filter_by_language_score(unlabelled_df, train_language_model(unlabelled_df))
    ) == [(None, "tako miru")]


def test_long_text_does_not_displace_short_texts_from_exemplar(spark):
    rng = Random(3)
    short_texts = [random_text(rng, 20) for _ in range(30)]
    examples_df = make_labelled_df(
        spark, [("aa", text) for text in [*short_texts, "zzz " * 500_000]]
    )
    automaton = train_language_model(examples_df, exemplar_bytes=10_000).automata["aa"]
    columns = np.array(
        [list(f" {text}".encode().ljust(300, b"\0")) for text in short_texts], np.uint8
    ).T
    assert automaton.exemplar_bytes == 10_000
    assert automaton.count_phrases(columns).tolist() == [1] * len(short_texts)

    with setting(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        retrained = train_language_model(
            examples_df.repartition(5), exemplar_bytes=10_000
        ).automata["aa"]
    assert np.array_equal(retrained.table, automaton.table)


def test_job_is_accurate_on_held_out_documents(spark, typical):
    labels = dict(rows(read_table(spark, typical).select("doc_id", "lang")))
    result = sorted_rows(jobs.document_languages(spark, typical))
    expected_split = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in sorted(labels)
    ]
    assert [row[:2] for row in result] == expected_split
    assert (
        np.mean(
            [labels[doc_id] == pred for doc_id, held_out, pred, _ in result if held_out]
        )
        >= 0.98
    )
