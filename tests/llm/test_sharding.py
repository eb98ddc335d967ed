"""Tests that sharding balances bytes, tokens and rows, co-locates duplicates and preserves every row."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewise.llm import jobs
from lapsewise.llm.inputs import read_table
from lapsewise.llm.sharding import assign_shards, pack_bins, write_shards
from tests.llm.samples import EDGE_CASE_TEXTS, corpus, random_text
from tests.support import assert_frames_equal, rows, sorted_rows


def mixed_texts(count: int) -> list[str]:
    """Generate texts whose byte size is a poor predictor of their token count."""
    rng = Random(0)
    texts = [random_text(rng, int(rng.lognormvariate(3, 1)) + 1) for _ in range(count)]
    return [rng.choice([text, text.replace(" ", ""), " ".join(text)]) for text in texts]


def spread(sharded_df) -> np.ndarray:
    """Return the maximum relative deviation of any shard from the mean for bytes, tokens and rows."""
    totals_df = sharded_df.groupBy("shard").agg(
        F.sum("size"), F.sum("n_tokens"), F.count("*")
    )
    loads = np.array(rows(totals_df.drop("shard")))
    return np.abs(loads / loads.mean(axis=0) - 1).max(axis=0)


def assert_contiguous_slots(sharded_df) -> None:
    for (slots,) in rows(
        sharded_df.groupBy("shard").agg(F.collect_list("slot")).drop("shard")
    ):
        assert sorted(slots) == list(range(len(slots)))


def test_pack_bins_picks_bin_with_most_capacity_in_item_dimensions():
    capacity = np.array([[1.0, 0.0, 0.0], [0.0, 3.0, 0.0]])
    bins, remaining_capacity = pack_bins(
        np.array([[0.0, 0.5, 0.0], [0.5, 0.0, 0.0]]), capacity
    )
    assert bins.tolist() == [1, 0]
    assert remaining_capacity.tolist() == [[0.5, 0.0, 0.0], [0.0, 2.5, 0.0]]


@pytest.mark.parametrize("groups_per_lane", [100_000, 700])
def test_balances_all_metrics_and_colocates_duplicates(spark, groups_per_lane):
    texts = mixed_texts(3000)
    documents = corpus(spark, enumerate(texts + texts[:200] * 3))
    sharded_df = assign_shards(documents, 8, groups_per_lane=groups_per_lane)

    assert (spread(sharded_df) < [0.01, 0.03, 0.05]).all()
    assert sharded_df.select("text", "shard").distinct().count() == len(set(texts))
    assert_contiguous_slots(sharded_df)
    assert_frames_equal(sharded_df.select("doc_id", "text"), documents)
    rerun_df = assign_shards(
        documents.repartition(5), 8, groups_per_lane=groups_per_lane
    )
    assert_frames_equal(rerun_df, sharded_df)


@pytest.mark.parametrize("ids", [range(5000, 6000), [None] * 1000])
def test_splits_skewed_group_across_shards(spark, ids):
    hot_key_rows = [(doc_id, "one and the same text " * 20) for doc_id in ids]
    sharded_df = assign_shards(
        corpus(spark, [*enumerate(mixed_texts(2000)), *hot_key_rows]), 8
    )
    assert (spread(sharded_df) < 0.05).all()
    assert_contiguous_slots(sharded_df)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    documents = corpus(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (3, "one")])
    token_counts_df = documents.withColumn("given", F.length("text"))
    sharded_df = assign_shards(token_counts_df, 20, tokens_column="given")
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_frames_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        sharded_df,
    )
    assert sharded_df.count() == len(EDGE_CASE_TEXTS) + 2
    assert sharded_df.filter("n_tokens != coalesce(given, 0)").isEmpty()


def test_job_plans_forty_shards_balanced_by_bytes(spark, typical):
    shard_plan = jobs.balanced_shards(spark, typical)
    documents = sorted_rows(read_table(spark, typical).select("doc_id", "text"))
    expected = [
        (n, len(text.encode()) + 16, zlib.crc32(text.encode())) for n, text in documents
    ]
    assert sorted_rows(shard_plan.select("doc_id", "size", "text_crc32")) == expected
    assert sorted_rows(shard_plan.select("shard").distinct()) == [
        (shard,) for shard in range(40)
    ]
    assert spread(shard_plan)[0] < 0.03


@pytest.mark.parametrize("spread", [0, 1.5])
def test_per_lane_imbalance_does_not_accumulate_in_one_shard(spark, spread):
    length = F.least(F.exp(F.randn(0) * spread + 3), F.lit(2000)).cast("int")
    text = F.concat(F.format_string("%05d", "id"), F.repeat(F.lit(" word"), length))
    documents = spark.range(0, 20_000, 1, 4).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    sharded_df = assign_shards(documents, 40, carry=["doc_id"], groups_per_lane=300)
    sizes = [size for _, size in sharded_df.groupBy("shard").sum("size").collect()]
    assert len(sizes) == 40 and max(sizes) <= 1.05 * min(sizes)
