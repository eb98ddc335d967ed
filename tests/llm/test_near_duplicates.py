"""Test near-duplicate clustering against brute-force pairwise Jaccard similarity."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from lapsewise.llm import jobs, near_duplicates, sql
from lapsewise.llm.components import find_roots
from lapsewise.llm.execution import working_tables
from lapsewise.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from lapsewise.llm.shingles import NearDuplicateConfig
from lapsewise.operators.frames import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    naive_connected_components,
    split,
    words,
)
from tests.support import assert_frames_equal, rows, run_sql, sorted_rows


def shingles(text: str | None) -> set[tuple]:
    tokens = [word.encode().lower() for word in split(text)]
    return {
        tuple(tokens[pos : pos + 5]) for pos in range(max(len(tokens) - 4, 1)) if tokens
    }


def brute_force_clusters(documents: list[tuple]) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in documents}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in {*map(tuple, inverted_index.values())}
        for pair in combinations(ids, 2)
    }
    sizes = {
        (a, b): (len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in candidate_pairs
    }
    edges = [
        pair
        for pair, (intersection, union) in sizes.items()
        if 100 * intersection >= 75 * union
    ]
    roots = naive_connected_components(sets, edges)
    return sorted(
        (doc_id, len(sets[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in sets
    )


def make_near_duplicate_texts() -> list[str | None]:
    """Generate a dense cluster, a long chain, pairs at the threshold and texts sharing a passage."""
    rng = Random(0)
    base_words = words(rng, 90)
    chain_words = words(rng, 400)
    passage = random_text(rng, 50)
    cluster = [
        " ".join(
            word if rng.random() > 0.025 else random_text(rng, 1) for word in base_words
        )
        for _ in range(150)
    ]
    chain = [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 8)]
    borderline = [
        " ".join(tokens[:size]) for tokens in [words(rng, 44)] for size in (44, 34, 26)
    ]
    overlapping = [
        f"{passage} {random_text(rng, rng.randint(6, 30))}" for _ in range(80)
    ]
    texts = [
        *cluster,
        *chain,
        *borderline,
        *overlapping,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É a",
        "é A",
        "é\ta",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("block_nodes", [1000, 7])
def test_clusters_match_brute_force_for_each_block_size(spark, block_nodes):
    documents = list(enumerate(make_near_duplicate_texts()))
    result_df = near_duplicate_classes(
        corpus(spark, documents), block_nodes=block_nodes
    )
    assert sorted_rows(result_df) == brute_force_clusters(documents)


def test_templated_texts_avoid_pairwise_block_comparison(spark, monkeypatch):
    rng = Random(3)
    row_counts = []
    original_compare = near_duplicates._compare
    template = random_text(rng, 100)
    documents = [
        (doc_id, f"{template} {random_text(rng, 20)}") for doc_id in range(600)
    ]

    def spy_compare(assignments_df, *args):
        row_counts.append(assignments_df.count())
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", spy_compare)
    result_df = near_duplicate_classes(corpus(spark, documents), block_nodes=20)
    assert result_df.filter("kept").count() == len(documents)
    assert sum(row_counts) < 1.2 * len(documents)


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    rng = Random(1)
    first, second, third = (random_text(rng, 40) for _ in range(3))
    records = [
        (None, first),
        (4, first),
        (4, first),
        (4, f"{first} more"),
        (4, second),
        (9, second),
    ]
    records += [(None, third), (None, third.upper()), (5, None), (6, None)]
    documents_df = corpus(spark, records)

    deduplicated_ids = sorted_rows(drop_near_duplicates(documents_df).select("doc_id"))
    assert deduplicated_ids == [(4,), (4,), (5,), (6,), (None,)]
    components = sorted_rows(
        near_duplicate_classes(documents_df).select("doc_id", "component_id")
    )
    assert components == [
        *[(4, 4)] * 4,
        (5, 5),
        (6, 6),
        (9, 4),
        (None, 4),
        *[(None, None)] * 2,
    ]


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    rng = np.random.default_rng(0)
    config = NearDuplicateConfig()
    unions = rng.integers(1 << 64, size=(2000, 4), dtype=np.uint64)
    estimates = (
        config.signatures(unions[:, :3]) == config.signatures(unions[:, 1:])
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.8 * 0.5 * 0.5 / (config.bands * config.band_rows)


def test_finds_connected_components_across_many_tasks(spark):
    rng = Random(2)
    nodes = rng.sample(range(-500, 500), 400)
    edges = [*pairwise(nodes[:150]), *((nodes[150], leaf) for leaf in nodes[150:300])]
    edges += [tuple(rng.sample(nodes[300:], 2)) for _ in range(60)]
    with working_tables("test") as store:
        roots_df = find_roots(
            create_local_df(spark, edges, "node long, root long"), store, 100
        )
        expected = naive_connected_components(nodes, edges).items()
        assert sorted(rows(roots_df)) == sorted(
            pair for pair in expected if pair[0] != pair[1]
        )


def test_job_matches_reference_sql(spark, typical):
    expected = run_sql(sql.NEAR_DUPLICATE_DOCUMENTS, typical)
    assert_frames_equal(jobs.near_duplicate_documents(spark, typical), expected)
