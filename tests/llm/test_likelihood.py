"""Test the masked language model's normalization, bidirectional context and perplexity scoring."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO
from random import Random

import numpy as np
import pytest

from lapsewise.llm import jobs, likelihood, window_network
from lapsewise.llm.inputs import read_table
from lapsewise.llm.likelihood import TrainingConfig, score_documents, train_model
from lapsewise.llm.window_network import CodeTree, WindowNetwork, _Adagrad
from tests.llm.samples import EDGE_CASE_TEXTS, corpus, with_conflicting_columns
from tests.support import rows

TRAINING_CONFIG = TrainingConfig(
    vocabulary_size=40, steps=2, epochs=2, mask_rate=0.5, lane_tokens=12_000
)


def make_markov_texts(rng: Random, count: int) -> list[list[str]]:
    """Generate texts from a Markov chain in which each word has two possible successors."""
    steps = [[rng.randrange(30), *rng.choices([1, 7], k=400)] for _ in range(count)]
    return [
        [f"w{state % 30}" for state in states] for states in np.cumsum(steps, axis=1)
    ]


def compute_perplexities(spark, model, texts) -> list[float]:
    scored_df = score_documents(corpus(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    return [row.perplexity for row in scored_df.collect()]


@pytest.fixture(scope="module")
def training_texts(spark):
    return corpus(
        spark,
        enumerate(
            [*map(" ".join, make_markov_texts(Random(0), 600)), *EDGE_CASE_TEXTS]
        ),
    )


@pytest.fixture(scope="module")
def model(training_texts):
    return train_model(training_texts, TRAINING_CONFIG)


def test_probabilities_sum_to_one_and_use_bidirectional_context_window():
    network = WindowNetwork(CodeTree.huffman(np.arange(1, 21)), 2, 4, 8)
    weights = np.random.default_rng(0).normal(0, 0.5, len(network.initial_weights(0)))

    def predict_probs(left_context: list[int], right_context: list[int]) -> np.ndarray:
        texts = np.array(
            [[*left_context, token, *right_context] for token in range(20)]
        )
        sequence, positions = network.lay_out(
            texts.ravel(), np.full(20, texts.shape[1])
        )
        masked = positions.reshape(texts.shape)[:, len(left_context)]
        return np.exp(
            network.log_probabilities(weights.astype(np.float32), sequence, masked)
        )

    baseline = predict_probs([1, 2, 3], [4, 5, 6])
    assert baseline.sum() == pytest.approx(1, abs=1e-5)
    assert predict_probs([9, 2, 3], [4, 5, 9]) == pytest.approx(baseline)
    assert predict_probs([1, 9, 3], [4, 5, 6]) != pytest.approx(baseline)
    assert predict_probs([1, 2, 3], [4, 9, 6]) != pytest.approx(baseline)


@pytest.mark.parametrize("width", [5, 16])
def test_sparse_update_is_exact_and_scatter_adds_only_duplicate_rows(
    monkeypatch, width
):
    rng = np.random.default_rng(0)
    add_sizes = []
    original_add = _Adagrad._add
    layer, row_grads = (
        rng.normal(size=(n, width)).astype(np.float32) for n in (200, 300)
    )
    row_indices = rng.integers(200, size=300)
    gradient = np.zeros((200, width))
    np.add.at(gradient, row_indices, row_grads)
    rates = 0.1 / np.sqrt(1 + np.einsum("ij,ij->i", gradient, gradient) / width)
    expected = (layer + gradient * rates[:, None]).astype(np.float32)

    def spy_add(self, totals, indices, values):
        add_sizes.append(len(indices))
        original_add(self, totals, indices, values)

    monkeypatch.setattr(_Adagrad, "_add", spy_add)
    _Adagrad(layer, 0.1).climb_rows(row_indices, row_grads)
    assert np.array_equal(layer, expected)
    assert add_sizes == [300 - len(set(row_indices))]


@pytest.mark.parametrize(
    "size, embedding_size, hidden_size", [(2, 4, 8), (300, 4, 8), (300, 3, 5)]
)
def test_training_step_matches_manual_backpropagation(
    size, embedding_size, hidden_size
):
    tree = CodeTree.huffman(1000 // np.arange(1, size + 1))
    rng = np.random.default_rng(0)
    network = WindowNetwork(tree, 1, embedding_size, hidden_size)
    weights = rng.normal(0, 0.5, len(network.initial_weights(0))).astype(np.float32)
    sequence, positions = network.lay_out(rng.integers(size, size=400), np.array([400]))
    layers = network.layers(weights)
    gradients = network.layers(np.zeros(len(weights)))
    log_probs = []
    for pos in positions:
        context = sequence[[pos - 1, pos + 1]]
        path = slice(*tree.offsets[sequence[pos] : sequence[pos] + 2])
        nodes = tree.nodes[path]
        branch_signs = tree.turns[path]
        inputs = layers.embeddings[context].ravel()
        hidden = np.append(1, np.maximum(inputs @ layers.hidden, 0)[1:])
        branch_probs = 1 / (1 + np.exp(-branch_signs * (layers.output[nodes] @ hidden)))
        log_probs.append(np.log(branch_probs).sum())
        logit_grads = branch_signs * (1 - branch_probs)
        hidden_grads = np.append(
            0, (logit_grads @ layers.output[nodes] * (hidden > 0))[1:]
        )
        gradients.output[nodes] += np.outer(logit_grads, hidden)
        gradients.hidden[:] += np.outer(inputs, hidden_grads)
        np.add.at(
            gradients.embeddings, context, (layers.hidden @ hidden_grads).reshape(2, -1)
        )

    assert network.log_probabilities(weights, sequence, positions) == pytest.approx(
        log_probs, abs=1e-5
    )
    trained = network.layers(network.train(weights, sequence, positions, 0.1))
    for before, gradient, after in zip(layers, gradients, trained):
        step = 0.1 * gradient / np.sqrt(1 + (gradient**2).mean(axis=1, keepdims=True))
        assert after == pytest.approx(before + step, abs=1e-5)


def test_batches_path_lookups_across_steps_without_changing_results(monkeypatch):
    network = WindowNetwork(CodeTree.huffman(1000 // np.arange(1, 301)), 2, 4, 8)
    tokens = np.random.default_rng(0).integers(300, size=20_000)
    sequence, positions = network.lay_out(tokens, np.array([1, 0, 19_999]))
    lookup_sizes = []
    original_ranges = window_network.ranges

    def spy_ranges(starts, lengths):
        lookup_sizes.append(len(starts))
        return original_ranges(starts, lengths)

    monkeypatch.setattr(window_network, "ranges", spy_ranges)
    weights = network.train(network.initial_weights(0), sequence, positions, 0.1)
    assert sum(lookup_sizes) == 20_000 and len(lookup_sizes) == 2
    log_probs = network.log_probabilities(weights, sequence, positions)

    monkeypatch.setattr(
        window_network, "_PLACES_PER_BLOCK", window_network._EXAMPLES_PER_STEP
    )
    monkeypatch.setattr(window_network, "_TURNS_AT_ONCE", 30)
    assert np.array_equal(
        network.train(network.initial_weights(0), sequence, positions, 0.1), weights
    )
    assert network.log_probabilities(weights, sequence, positions) == pytest.approx(
        log_probs, abs=1e-5
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_or_unknown_words(
    spark, model
):
    rng = Random(1)
    held_out = make_markov_texts(rng, 10)
    # Synthetic data: the same words in random order, and out-of-vocabulary words.
    shuffled = [rng.sample(text, len(text)) for text in held_out]
    unknown = [[f"x{word}" for word in text] for text in held_out]
    texts = map(" ".join, held_out + shuffled + unknown)
    perplexities = np.reshape(compute_perplexities(spark, model, texts), (3, -1))
    assert perplexities[0].max() < 10 < 30 < perplexities[1:].min()


def test_rare_tokens_split_class_probability_by_frequency(spark):
    # Synthetic data: words with known counts, two of them tied at the vocabulary cutoff.
    counts = {"the": 50, "ash": 9, "elm": 9, "oak": 4, "yew": 1}
    texts = [word for word, count in counts.items() for _ in range(count)]
    model = train_model(
        corpus(spark, enumerate(texts)), TrainingConfig(vocabulary_size=2, steps=1)
    )
    eval_texts = [*counts, "zzqx", "oak the oak yew", "zzqx the zzqy zzqz"]
    *word_perplexities, rare_perplexity, unknown_perplexity = compute_perplexities(
        spark, model, eval_texts
    )
    probs = {
        word: 1 / perplexity for word, perplexity in zip(eval_texts, word_perplexities)
    }

    assert probs["oak"] / probs["yew"] == pytest.approx(4, rel=1e-5)
    assert probs["yew"] / probs["zzqx"] == pytest.approx(2, rel=1e-5)
    assert sum(probs.values()) == pytest.approx(1, rel=1e-5)
    assert (unknown_perplexity / rare_perplexity) ** 4 == pytest.approx(
        8 * 8 * 2, rel=1e-5
    )


def test_joins_only_rarest_tokens_without_changing_scores(spark, monkeypatch):
    # Synthetic data: 14 occurrences of rare words, and one word not seen in training.
    texts = ["the " * 50, "ash " * 9, "oak " * 4, "yew"]
    model = train_model(
        corpus(spark, enumerate(texts)), TrainingConfig(vocabulary_size=1, steps=1)
    )
    eval_df = corpus(spark, enumerate(["ash oak the oak yew ash zzqx", "the", None]))
    joined_counts = []
    original_scores = likelihood._scores
    results = []

    def spy_scores(predictions_df, gains):
        joined_counts.append(sum(len(row.rare) for row in predictions_df.collect()))
        return original_scores(predictions_df, gains)

    monkeypatch.setattr(likelihood, "_scores", spy_scores)
    for limit in (1, 2, 4, 15):
        monkeypatch.setattr(likelihood, "_MOST_GAINS_IN_TASKS", limit)
        results.append(score_documents(eval_df, model).orderBy("doc_id").collect())
    assert joined_counts == [4, 3, 2, 1]
    assert results == [results[0]] * 4


def test_score_join_does_not_shuffle_text_column(spark, model, tmp_path):
    corpus(spark, [(1, "w1 w2"), (2, "w3")]).write.parquet(str(tmp_path / "texts"))
    documents_df = spark.read.parquet(str(tmp_path / "texts")).hint("merge")
    scored_df = score_documents(documents_df, model).select("doc_id", "perplexity")
    with redirect_stdout(StringIO()) as plan:
        scored_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan.getvalue())
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)


def test_every_token_is_a_training_target_by_default(spark):
    # Each word occurs once, in a pair, so its embedding is updated only if the other is a target.
    texts = [f"a{i} b{i}" for i in range(200)]
    model = train_model(
        corpus(spark, enumerate(texts)), TrainingConfig(steps=1, epochs=2)
    )
    network = model.network
    initial_embeddings = network.layers(
        network.initial_weights(TrainingConfig().seed)
    ).embeddings
    is_updated = (network.layers(model.weights).embeddings != initial_embeddings).any(
        axis=1
    )
    assert is_updated[1 : network.edge].sum() == 400


def test_scoring_preserves_duplicate_rows_and_input_columns(spark, model):
    documents_df = with_conflicting_columns(
        corpus(spark, [(1, "w1 one"), (1, "w1 one"), (None, None)])
    )
    scored_df = score_documents(documents_df, model)
    assert scored_df.columns == [
        *documents_df.columns,
        "n_tokens",
        "log_likelihood",
        "perplexity",
    ]
    assert sorted(row.n_tokens for row in scored_df.collect()) == [0, 2, 2]
    empty_df = documents_df.limit(0)
    assert score_documents(empty_df, train_model(empty_df)).collect() == []


def test_edge_case_texts_have_well_defined_scores(spark, model):
    scored_df = score_documents(
        corpus(spark, enumerate(EDGE_CASE_TEXTS)), model
    ).orderBy("doc_id")
    result = rows(scored_df.select("n_tokens", "log_likelihood", "perplexity"))
    assert result[:3] == [(0, 0.0, None)] * 3
    assert result[3] == pytest.approx(result[4])
    assert all(
        log_likelihood < 0 and 1 < perplexity < np.inf
        for _, log_likelihood, perplexity in result[3:]
    )
    assert result[-1][0] == 3000


def test_training_is_independent_of_partitioning(training_texts, model):
    retrained = train_model(training_texts.repartition(7), TRAINING_CONFIG)
    assert np.array_equal(retrained.weights, model.weights)


def test_job_separates_low_quality_documents_by_perplexity(spark, typical):
    scored_df = jobs.pseudo_likelihoods(spark, typical)
    labelled_df = scored_df.join(read_table(spark, typical, "labels"), "doc_id")
    medians = dict(rows(labelled_df.groupBy("quality").agg({"perplexity": "median"})))
    # Low-quality samples are padded with repeated symbols and lines, which are easy to predict.
    assert medians[0] < medians[1] / 2
