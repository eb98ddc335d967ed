"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lapsewise.llm import embeddings as embedding_dedup
from lapsewise.llm import jobs, sql
from lapsewise.llm.binary_codes import Quantizer, normalize_rows
from lapsewise.llm.embeddings import SimilarityConfig, near_duplicate_vectors
from lapsewise.operators.frames import create_local_df
from tests.llm.samples import naive_connected_components
from tests.support import assert_frames_equal, rows, run_sql, sorted_rows

SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
]


def brute_force_clusters(vectors: list[tuple]) -> list[tuple]:
    unit_vectors = {
        vec_id: (np.array(vector) / np.linalg.norm(vector), (label, len(vector)))
        for vec_id, vector, label in vectors
        if label is not None
        and any(vector or [])
        and np.isfinite(np.array(vector, float)).all()
    }
    edges = [
        (a, b)
        for a, (left, left_group) in unit_vectors.items()
        for b, (right, right_group) in unit_vectors.items()
        if a != b and left_group == right_group and left @ right >= 0.93
    ]
    roots = naive_connected_components([row[0] for row in vectors], edges)
    degrees = np.bincount([a for a, _ in edges], minlength=max(roots) + 1)
    return sorted(
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    )


def make_edge_case_vectors() -> list[tuple]:
    """Generate clusters near the cosine threshold, duplicates, mixed dimensions and invalid rows."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 32))[np.minimum(rng.integers(18, size=500), 11)]
    points = (centroids + rng.normal(0, 0.3, centroids.shape)) * rng.uniform(
        0.1, 9, (500, 1)
    )
    vectors = [
        *points.tolist(),
        *points[:5].tolist() * 20,
        *rng.normal(size=(40, 2)).tolist(),
    ]
    vectors += [
        [1.0],
        [2.0],
        [-1.0],
        [3e38, 3e38],
        [1e-44, 1e-44],
        *INVALID_EMBEDDINGS,
    ] * 3
    labels = rng.choice([1, 1, 1, 1, 2, None], len(vectors))
    return list(zip(rng.permutation(len(vectors)).tolist(), vectors, labels))


@pytest.mark.parametrize(
    "closeness, block_nodes",
    [
        (SimilarityConfig(), 2048),
        (SimilarityConfig(), 60),
        (SimilarityConfig(shipping_cost=4), 25),
    ],
    ids=["one cell", "tiles", "hyperplanes"],
)
def test_clusters_match_brute_force_for_each_partitioning_strategy(
    spark, closeness, block_nodes
):
    embeddings_df = create_local_df(
        spark, make_edge_case_vectors(), SCHEMA
    ).repartition(3)
    result_df = near_duplicate_vectors(
        embeddings_df, closeness, block_nodes=block_nodes
    )
    assert sorted_rows(result_df) == brute_force_clusters(rows(embeddings_df))


@pytest.mark.parametrize(
    "closeness", [SimilarityConfig(), SimilarityConfig(shipping_cost=4)]
)
def test_variable_density_cluster_matches_brute_force(spark, closeness):
    rng = np.random.default_rng(2)
    noise = rng.normal(size=(400, 32)) * rng.uniform(0, 0.5, (400, 1))
    cluster = (rng.normal(size=32) + noise).tolist()
    vectors = [*cluster, *cluster[:50], *rng.normal(size=(100, 32)).tolist()]
    embeddings_df = create_local_df(
        spark, [(n, v, n % 7 // 6) for n, v in enumerate(vectors)], SCHEMA
    )
    result_df = near_duplicate_vectors(embeddings_df, closeness, block_nodes=90)
    assert sorted_rows(result_df) == brute_force_clusters(rows(embeddings_df))


def test_dense_cluster_avoids_pairwise_block_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    row_counts = []
    original_tiles = embedding_dedup._tiles
    cluster = rng.normal(size=32) + rng.normal(0, 0.05, (1000, 32))
    vectors = [*cluster.tolist(), *rng.normal(size=(20, 32)).tolist()]

    def spy_tiles(*args):
        assignments_df = original_tiles(*args)
        row_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    embeddings_df = create_local_df(
        spark, [(n, vector, 1) for n, vector in enumerate(vectors)], SCHEMA
    )
    result_df = near_duplicate_vectors(embeddings_df, block_nodes=50)
    assert result_df.where("n_links = 999 AND component_id = 0").count() == 1000
    assert sum(row_counts) < 1.5 * len(vectors)


def test_cosine_estimates_are_unbiased_and_above_lower_bound():
    pair = np.zeros((2, 64))
    pair[0, 0], pair[1, :2] = 1, (0.93, math.sqrt(1 - 0.93**2))
    estimates = []
    for quantizer in (Quantizer(64, seed) for seed in range(500)):
        codes, factors = quantizer.encode(pair[:1])
        estimates.append(quantizer.estimate(codes, factors, pair[1:]).item())
        assert estimates[-1] >= quantizer.lowest_estimate(factors, 0.93, 6).item()
    assert np.mean(estimates) == pytest.approx(0.93, abs=0.005)


def test_lower_bound_prunes_nearly_all_unrelated_pairs():
    unit_vectors = normalize_rows(np.random.default_rng(1).normal(size=(1000, 64)))
    quantizer = Quantizer(64, 0)
    codes, factors = quantizer.encode(unit_vectors[:500])
    bounds = quantizer.lowest_estimate(factors, 0.93, 6)
    assert (
        quantizer.estimate(codes, factors, unit_vectors[500:]) >= bounds[:, None]
    ).mean() < 1e-4


def test_links_duplicate_rows_and_prefers_non_null_component_ids(spark):
    records = [
        (3, [1, 0], 1),
        (3, [1, 0], 2),
        (None, [1, 0.1], None),
        (None, [0, 1], 1),
    ]
    result_df = near_duplicate_vectors(
        create_local_df(spark, records, SCHEMA), label_column=None
    )
    null_id_rows = [(None, 0, None, True), (None, 2, 3, False)]
    assert sorted_rows(result_df) == [(3, 2, 3, True), (3, 2, 3, True), *null_id_rows]


def test_job_matches_reference_sql(spark, typical, tmp_path):
    create_local_df(
        spark, make_edge_case_vectors()[:600], SCHEMA
    ).toPandas().to_parquet(tmp_path / "embeddings.parquet")
    for source in (typical, str(tmp_path)):
        expected = run_sql(sql.NEAR_DUPLICATE_EMBEDDINGS, source)
        assert_frames_equal(jobs.near_duplicate_embeddings(spark, source), expected)
