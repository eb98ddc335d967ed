"""Score documents by pseudo-log-likelihood under a masked language model trained on the corpus.

A document's score is the sum of its token log-probabilities, each predicted by ``window_network``
from the context on both sides. Both extremes indicate low quality: garbled or foreign-language
text scores unusually low, and repetitive filler unusually high.

Every corpus token has its own probability. The network predicts frequent tokens directly and groups
the rest into one out-of-vocabulary (OOV) class, whose probability is split in proportion to token
counts. Those counts grow with the corpus, so they stay in a table and are joined to the texts. A
bounded number of the most frequent OOV tokens are broadcast instead, which reduces join skew.

All documents are used for both the vocabulary and training. Each training step processes its own
subset of the corpus, hash-partitioned into shards of bounded size (the ``lane`` column). Each shard
trains a replica of the network in one task, and Spark averages the replicas' weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.arrays import lengths_to_offsets, parent_indices, make_struct_array
from lapsewise.llm.columns import unique_column_name, text_digest, with_struct_fields
from lapsewise.llm.execution import (
    Store,
    limit_arrow_batch_size,
    keep,
    broadcast_model,
    make_text_udf,
    working_tables,
)
from lapsewise.llm.window_network import CodeTree, WindowNetwork
from lapsewise.llm.words import PUNCTUATION_BYTE_CLASSES, TokenizedTexts

_COPIES = "lane long, examples long, weights binary"
_COPIES_PER_AVERAGE = 8
_PREDICTIONS = "n_tokens long, predicted double, gain long, rare array<struct<token:long,times:long>>"
# Pseudocount that makes an unseen token less likely than a token seen once.
_UNSEEN_COUNT = 0.5
# Use fixed-point integers so that sums do not depend on aggregation order.
_UNITS_PER_NAT = 1 << 24
_MOST_GAINS_IN_TASKS = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters.

    Each of the ``epochs`` is one pass over all distinct texts, split into ``steps`` subsets, with
    every token as a target. A context window excludes its target, so a ``mask_rate`` below 1 only
    saves compute, by sampling that fraction of targets. A shard holds about ``lane_tokens`` tokens.
    The ``vocabulary_size`` most frequent tokens get learned weights; the rest are modelled by count.
    """

    vocabulary_size: int = 32_000
    reach: int = 3
    embedding_size: int = 12
    hidden_size: int = 16
    epochs: int = 1
    steps: int = 4
    mask_rate: float = 1.0
    learning_rate: float = 0.1
    lane_tokens: int = 2_000_000
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.vocabulary_size < 1 << 16:
            raise ValueError("The vocabulary must have between 1 and 65,535 tokens")


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A vocabulary of token hashes and its network, sized by ``TrainingConfig``.

    Token id 0 is the class of all rare (OOV) tokens, which occur ``rare_total`` times in total. Its
    probability is split according to the ``rare_counts`` table, which is not broadcast.
    """

    vocabulary: pd.Index
    rare_total: int
    network: WindowNetwork
    weights: np.ndarray
    rare_counts: DataFrame | None = None

    def tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        hashes, lengths = _hash_tokens(texts)
        return self._tokens(hashes), lengths

    def predict(self, texts: pa.Array, gains: pd.Series) -> pa.Array:
        """Return each text's log-likelihood with rare tokens treated as unseen, plus corrections.

        ``gain`` sums the per-token corrections in ``gains``; ``rare`` lists the other rare tokens.
        """
        hashes, lengths = _hash_tokens(texts)
        tokens = self._tokens(hashes)
        text_indices = parent_indices(lengths)
        sequence, positions = self.network.lay_out(tokens, lengths)
        log_probs = self.network.log_probabilities(self.weights, sequence, positions)
        oov = np.flatnonzero(tokens == 0)
        log_probs[oov] += math.log(_UNSEEN_COUNT / (self.rare_total + _UNSEEN_COUNT))
        totals = np.bincount(text_indices, log_probs, len(texts)).astype(np.float64)
        gain_indices = gains.index.get_indexer(hashes[oov])
        gain = np.zeros(len(texts), np.int64)
        has_gain = gain_indices >= 0
        np.add.at(
            gain, text_indices[oov[has_gain]], gains.to_numpy()[gain_indices[has_gain]]
        )
        unmatched = oov[~has_gain]
        rare = _count_tokens_per_text(
            hashes[unmatched], text_indices[unmatched], len(texts)
        )
        return make_struct_array(
            n_tokens=lengths, predicted=totals, gain=gain, rare=rare
        )

    def _tokens(self, hashes: np.ndarray) -> np.ndarray:
        return (self.vocabulary.get_indexer(hashes) + 1).astype(np.uint16)


def train_model(
    documents: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
) -> MaskedLanguageModel:
    """Train on all texts, untruncated. Tokens are lowercase words and runs of ASCII punctuation.

    Duplicate texts count towards the vocabulary, where the smaller hash breaks ties, but are
    deduplicated for training. Null and empty texts are ignored, and an empty corpus gives a model
    that treats every token as rare. The result does not depend on row order or partitioning.
    """
    spark = documents.sparkSession
    texts = documents.select(F.make_valid_utf8(text_column).alias("text"))
    with working_tables("masked-model") as store:
        model, rare_counts = _init_model(texts, config, store)
        model_bc = broadcast_model(spark, model)
        tokenize_udf = make_text_udf(spark, partial(_pack_tokens, model_bc), "binary")
        corpus = store(
            texts.select(tokenize_udf("text").alias("tokens"))
            .distinct()
            .select(
                "tokens",
                F.xxhash64("tokens").alias("draw"),
                F.length("tokens").alias("bytes"),
            )
        )
        n_tokens = (corpus.agg(F.sum("bytes")).first()[0] or 0) // 2
        n_shards = math.ceil(n_tokens / config.steps / config.lane_tokens)
        for step in range(config.epochs * config.steps if n_tokens else 0):
            subset = corpus.where(
                F.pmod("draw", F.lit(config.steps)) == step % config.steps
            )
            model = _train_step(model, subset, n_shards, config, step)
        model_bc.destroy()
    return replace(model, rare_counts=rare_counts)


def score_documents(
    documents: DataFrame, model: MaskedLanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``n_tokens``, ``log_likelihood`` and ``perplexity`` columns.

    The log-likelihood is in nats, and the perplexity is ``exp(-log_likelihood / n_tokens)``. A null
    or empty text has no tokens, log-likelihood 0 and a null perplexity. Rows are scored
    independently, so duplicates are preserved and empty input gives empty output. Tokens not seen
    in training get a pseudocount of 0.5.
    """
    spark = documents.sparkSession
    top_gains, tail_gains = _compute_rare_token_gains(model)
    predict_bc = broadcast_model(
        spark, partial(replace(model, rare_counts=None).predict, gains=top_gains)
    )
    predict_udf = make_text_udf(
        spark, lambda texts: predict_bc.value(texts), _PREDICTIONS
    )
    text = F.col(text_column)
    with working_tables("masked-scores") as store:
        per_row = documents.select(
            text_digest(text).alias("digest"), predict_udf(text).alias("record")
        )
        distinct = per_row.select("digest", "record.*").dropDuplicates(["digest"])
        predictions = store(
            distinct.withColumn("number", F.monotonically_increasing_id())
        )
        scores = keep(_scores(predictions, tail_gains), "masked-scores")
    predict_bc.destroy()

    digest_column = unique_column_name(documents, "digest")
    score_column = unique_column_name(documents, "score")
    # Join on a digest column so the text is hashed once and shuffled only if selected downstream.
    keyed = documents.withColumn(digest_column, text_digest(text))
    scored = keyed.join(scores.toDF(digest_column, score_column), digest_column, "left")
    return with_struct_fields(scored, F.col(score_column)).drop(
        digest_column, score_column
    )


def _compute_rare_token_gains(
    model: MaskedLanguageModel,
) -> tuple[pd.Series, DataFrame]:
    """Compute each rare ``token``'s log-probability ``gain`` over an unseen token.

    Returns the largest gains as a Series to broadcast, and the rest as a DataFrame to join.
    """
    gain = (
        (F.log(F.col("count") / _UNSEEN_COUNT) * _UNITS_PER_NAT)
        .cast("long")
        .alias("gain")
    )
    # This bounds the broadcast size: fewer than n tokens can each exceed 1/n of the total.
    is_frequent = F.col("count") > model.rare_total // _MOST_GAINS_IN_TASKS
    top_gains = model.rare_counts.where(is_frequent).select("token", gain).toArrow()
    tail_gains = model.rare_counts.where(~is_frequent).select("token", gain)
    return (
        pd.Series(top_gains["gain"].to_numpy(), top_gains["token"].to_numpy()),
        tail_gains,
    )


def _scores(predictions: DataFrame, gains: DataFrame) -> DataFrame:
    """Return the ``score`` for each ``digest``, corrected for the counts of its rare tokens."""
    joined_gains = (
        predictions.select("number", F.inline("rare"))
        # Force a sort-merge join: the counts are small on disk but several times larger broadcast.
        .join(gains.hint("merge"), "token")
        .groupBy("number")
        .agg(F.sum(F.col("times") * F.col("gain")).alias("joined"))
    )
    total = (
        F.col("predicted")
        + (F.col("gain") + F.coalesce("joined", F.lit(0))) / _UNITS_PER_NAT
    )
    perplexity = F.exp(F.try_divide(-total, "n_tokens"))
    score = F.struct(
        "n_tokens", total.alias("log_likelihood"), perplexity.alias("perplexity")
    )
    return predictions.join(joined_gains, "number", "left").select(
        "digest", score.alias("score")
    )


def _count_tokens_per_text(
    hashes: np.ndarray, text_indices: np.ndarray, texts: int
) -> pa.Array:
    """Return a list per text of each distinct ``token`` and its count, ``times``."""
    occurrences = pa.table({"text": text_indices, "token": hashes})
    grouped = occurrences.group_by(["text", "token"], use_threads=False)
    counted = grouped.aggregate([([], "count_all")]).sort_by("text")
    text_ids, tokens, counts = (
        counted[name].to_numpy() for name in ("text", "token", "count_all")
    )
    offsets = lengths_to_offsets(np.bincount(text_ids, minlength=texts))
    return pa.ListArray.from_arrays(
        offsets, make_struct_array(token=tokens, times=counts)
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokenized = TokenizedTexts.of(pc.utf8_lower(texts), PUNCTUATION_BYTE_CLASSES)
    return tokenized.hashes().view(np.int64), tokenized.counts


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, counts = np.unique(_hash_tokens(batch["text"])[0], return_counts=True)
        yield pa.record_batch({"token": tokens, "count": counts})


def _init_model(
    texts: DataFrame, config: TrainingConfig, store: Store
) -> tuple[MaskedLanguageModel, DataFrame]:
    """Return an untrained model built from token counts, and each rare ``token``'s ``count``."""
    limit_arrow_batch_size(texts.sparkSession)
    batch_counts = texts.mapInArrow(_count_tokens, "token long, count long")
    counts = store(batch_counts.groupBy("token").agg(F.sum("count").alias("count")))
    total = counts.agg(F.sum("count")).first()[0] or 0
    top_tokens = counts.orderBy(F.desc("count"), "token").take(config.vocabulary_size)
    # The Huffman tree needs two leaves, so an empty corpus gets an unused placeholder token.
    hashes, frequencies = np.array(top_tokens or [(0, 1)], np.int64).T
    rare_total = total - sum(count for _, count in top_tokens)
    tree = CodeTree.huffman(np.append(rare_total + 1, frequencies))
    network = WindowNetwork(
        tree, config.reach, config.embedding_size, config.hidden_size
    )
    weights = network.initial_weights(config.seed)
    last_hash = int(hashes[-1])
    min_count = int(frequencies[-1])
    is_rare = (F.col("count") < min_count) | (
        (F.col("count") == min_count) & (F.col("token") > last_hash)
    )
    rare_counts = keep(counts.where(is_rare), "masked-model")
    return (
        MaskedLanguageModel(pd.Index(hashes), rare_total, network, weights),
        rare_counts,
    )


def _pack_tokens(model: Broadcast, texts: pa.Array) -> pa.Array:
    tokens, lengths = model.value.tokenize(texts)
    packed = [
        tokens[start:end].tobytes()
        for start, end in pairwise(lengths_to_offsets(lengths))
    ]
    return pa.array(packed, pa.binary())


def _train_step(
    model: MaskedLanguageModel,
    subset: DataFrame,
    n_shards: int,
    config: TrainingConfig,
    step: int,
) -> MaskedLanguageModel:
    """Train one replica per shard, then average them by tree aggregation to bound task fan-in."""
    model_bc = broadcast_model(subset.sparkSession, model)

    def train_shard(texts: pa.Table) -> pa.Table:
        return _train_replica(model_bc.value, texts, config, step)

    sharded = subset.withColumn(
        "lane", F.pmod(F.xxhash64("draw", F.lit(step)), F.lit(n_shards))
    )
    replicas = sharded.groupBy("lane").applyInArrow(train_shard, _COPIES)
    while n_shards > 1:
        n_shards = math.ceil(n_shards / _COPIES_PER_AVERAGE)
        regrouped = replicas.withColumn("lane", F.col("lane") % n_shards).groupBy(
            "lane"
        )
        replicas = regrouped.applyInArrow(_average_replicas, _COPIES)
    averaged = replicas.collect()
    model_bc.destroy()
    if not averaged:
        return model
    return replace(model, weights=np.frombuffer(averaged[0].weights, np.float32))


def _train_replica(
    model: MaskedLanguageModel, texts: pa.Table, config: TrainingConfig, step: int
) -> pa.Table:
    texts, shard_id = texts.sort_by("draw"), texts["lane"][0].as_py()
    tokens = np.frombuffer(b"".join(texts["tokens"].to_pylist()), np.uint16)
    sequence, positions = model.network.lay_out(tokens, texts["bytes"].to_numpy() // 2)
    rng = np.random.default_rng([config.seed, step, shard_id])
    masked = rng.permutation(positions[rng.random(len(positions)) < config.mask_rate])
    weights = model.network.train(model.weights, sequence, masked, config.learning_rate)
    return pa.table(
        {
            "lane": [shard_id],
            "examples": [len(masked) + 1],
            "weights": [weights.tobytes()],
        }
    )


def _average_replicas(copies: pa.Table) -> pa.Table:
    copies = copies.sort_by("weights")
    examples = copies["examples"].to_numpy()
    replica_weights = (
        np.frombuffer(weights.as_buffer(), np.float32) for weights in copies["weights"]
    )
    mean = sum(
        weights * fraction
        for weights, fraction in zip(replica_weights, examples / examples.sum())
    )
    weights = [mean.astype(np.float32).tobytes()]
    return pa.table(
        {"lane": copies["lane"][:1], "examples": [examples.sum()], "weights": weights}
    )
