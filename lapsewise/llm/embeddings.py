"""Near-duplicate embedding detection, with binary quantization to prune exact cosine comparisons.

1. Identical vectors are deduplicated into one node, which is quantized once by ``binary_codes``.
2. Each label's nodes are assigned to buckets (``cells``). A small label uses a single bucket. A
   large one uses random-hyperplane locality-sensitive hashing (LSH) with multiple hash tables, so
   its cost grows far slower than its number of pairs.
3. Oversized buckets are split into blocks. Each pair of blocks to compare forms a tile.
4. Within a tile, pairs whose estimated similarity is below the confidence bound are pruned, and the
   rest are verified in double precision. A tile returns one row per linked node, never pairs.

A label may contain a huge dense cluster of near-duplicates that hyperplanes cannot split. Nodes
within half the threshold angle of its centre are guaranteed to be linked to each other, so their
links are counted without comparison, and they are only compared with nodes outside the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.arrays import run_offsets
from lapsewise.llm.binary_codes import Quantizer, normalize_rows
from lapsewise.llm.components import (
    find_roots,
    find_local_roots,
    with_component_minimum,
)
from lapsewise.llm.execution import (
    Store,
    make_batch_udf,
    limit_arrow_batch_size,
    keep,
    working_tables,
)

BLOCK_NODES = 2048

_MAX_BITS = 30
# Vectors sampled per label to locate its dense cluster. This does not affect the result.
_SCOUTS = 64
_ROWS_AT_ONCE = 256
_NUMBERS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    At six ``deviations``, a pair exactly at the threshold is wrongly pruned less than once in 60
    million times. In a large label, it shares no LSH bucket with probability ``miss_rate``.
    ``shipping_cost`` is the cost of shuffling a vector to one more bucket, in similarity estimates.
    """

    threshold: float = 0.93
    deviations: float = 6.0
    miss_rate: float = 1e-6
    shipping_cost: float = 2000.0
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1")

    @property
    def crowd_threshold(self) -> float:
        """The cosine of half the threshold angle, with a margin for rounding."""
        return math.cos(math.acos(self.threshold) / 2) + 1e-9

    def cheapest_cutting(self, node_count: Column) -> Column:
        """Return the LSH hash ``bits`` and number of ``tables`` with the lowest estimated cost."""
        collision_prob = 1 - math.acos(self.threshold) / math.pi
        options = []
        for bits in range(_MAX_BITS + 1):
            tables = (
                math.ceil(math.log(self.miss_rate, 1 - collision_prob**bits))
                if bits
                else 1
            )
            cost = (node_count / 2**bits + self.shipping_cost) * tables
            lsh_params = F.lit(bits).alias("bits"), F.lit(tables).cast("long").alias(
                "tables"
            )
            options.append(F.struct(cost.alias("cost"), *lsh_params))
        return F.least(*options)


def near_duplicate_vectors(
    embeddings: DataFrame,
    closeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Group near-duplicates and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows that are directly linked. ``component_id`` is the smallest
    id in the row's connected component, and ``kept`` is true if that is the row's own id. Only
    vectors with the same dimension and label are compared; ``label_column=None`` ignores labels.

    A row has no links if its label is null, or its vector is null, empty or zero or has a null or
    non-finite element. Duplicate rows are linked to each other. ``component_id`` is null only if
    all ids in the component are null. Other columns are not read; empty input returns no rows.
    """
    spark = embeddings.sparkSession
    limit_arrow_batch_size(spark)
    label = F.col(label_column) if label_column else F.lit(0)
    vector = F.col(vector_column)
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        label.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    group_key = F.struct(label.alias("label"), F.size(vector).alias("dimension"))
    digest = F.struct(
        *(F.xxhash64(F.lit(seed), group_key, vector).alias(seed) for seed in "ab")
    )
    hashed = embeddings.select(
        F.col(id_column).alias("id"),
        group_key.alias("group"),
        vector.alias("vector"),
        F.when(is_valid, digest).alias("digest"),
    )
    with working_tables("near-vectors") as store:
        valid = hashed.filter("digest IS NOT NULL")
        nodes = store(
            valid.groupBy("digest", "group")
            .agg(F.min("id"), F.count("*"), F.first("vector"))
            .toDF("digest", "group", "id", "copies", "vector")
            .withColumn("node", F.monotonically_increasing_id())
        )
        coded = _quantize_nodes(nodes, closeness, block_nodes, store)
        tile_links = _tiles(coded, block_nodes, store).mapInArrow(
            partial(_compare_tiles, closeness), "node long, root long, links long"
        )
        edges = store(tile_links.unionByName(_link_dense_clusters(coded, store)))
        components = with_component_minimum(
            nodes.drop("vector"), find_roots(edges, store), "id", store
        )
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        stats = components.join(link_counts, "node", "left").select(
            "digest", n_links.alias("n"), "smallest"
        )
        result = keep(
            valid.join(stats, "digest").select("id", "n", "smallest"), "near-vectors"
        )
    invalid = hashed.filter("digest IS NULL").select("id", F.lit(0), "id")
    result = result.union(invalid).toDF(id_column, "n_links", "component_id")
    return result.withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))


def _quantize_nodes(
    nodes: DataFrame, closeness: SimilarityConfig, block_nodes: int, store: Store
) -> DataFrame:
    """Add ``code``, ``factor``, ``cells`` (one LSH bucket per hash table) and ``in_crowd``."""
    centre_udf = make_batch_udf(
        nodes.sparkSession, partial(_find_cluster_centres, closeness), "array<double>"
    )
    group_params = (
        nodes.groupBy("group", F.pmod("digest.a", F.lit(_SCOUTS)))
        .agg(F.count("*").alias("count"), F.min_by("vector", "digest").alias("scout"))
        .groupBy("group")
        .agg(F.sum("count").alias("count"), F.collect_list("scout").alias("scouts"))
        .withColumn("cutting", closeness.cheapest_cutting(F.col("count")))
        .withColumn(
            "centre", centre_udf(F.when(F.col("count") > block_nodes, F.col("scouts")))
        )
        .select("group", "cutting.bits", "cutting.tables", "centre")
    )
    nodes_with_params = nodes.join(store(group_params), "group")
    added_fields = "code binary, factor float, cells array<int>, in_crowd boolean"
    schema = f"{nodes_with_params.drop('bits', 'tables', 'centre').schema.toDDL()}, {added_fields}"
    return store(
        nodes_with_params.mapInArrow(partial(_encode_batches, closeness), schema)
    )


def _find_cluster_centres(closeness: SimilarityConfig, samples: pa.Array) -> pa.Array:
    """Return the normalized centroid of the densest neighbourhood in each sample of vectors."""

    def find_centre(sample: pa.Array) -> np.ndarray:
        unit_vectors = normalize_rows(_to_matrix(sample))
        is_similar = (unit_vectors @ unit_vectors.T >= closeness.threshold) | np.eye(
            len(unit_vectors), dtype=bool
        )
        return normalize_rows(
            is_similar[[is_similar.sum(axis=1).argmax()]] @ unit_vectors
        )[0]

    centres = [
        find_centre(sample.values) if sample.is_valid else None for sample in samples
    ]
    return pa.array(centres, pa.list_(pa.float64()))


def _encode_batches(
    closeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_quantizer = cache(partial(Quantizer, seed=closeness.seed))
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"])
        shapes = np.column_stack([dimensions, batch["bits"], batch["tables"]])
        for shape in np.unique(shapes, axis=0):
            dimension, bits, tables = shape.tolist()
            sub_batch = batch.filter((shapes == shape).all(axis=1))
            unit_vectors = normalize_rows(_to_matrix(sub_batch["vector"]))
            codes, factors = get_quantizer(dimension).encode(unit_vectors)
            rng = np.random.default_rng([closeness.seed, *shape])
            hyperplanes = (rng.normal(size=(dimension, bits)) for _ in range(tables))
            buckets = [
                (unit_vectors @ normals > 0) @ (1 << np.arange(bits))
                for normals in hyperplanes
            ]
            offsets = np.arange(len(sub_batch) + 1) * tables
            buckets = pa.ListArray.from_arrays(
                offsets, np.array(buckets, np.int32).T.ravel()
            )
            coded = sub_batch.drop_columns(["bits", "tables", "centre"])
            coded = coded.append_column(
                "code", pa.array([code.tobytes() for code in codes])
            )
            coded = coded.append_column("factor", pa.array(factors)).append_column(
                "cells", buckets
            )
            yield coded.append_column(
                "in_crowd",
                _is_in_dense_cluster(unit_vectors, sub_batch["centre"], closeness),
            )


def _is_in_dense_cluster(
    unit_vectors: np.ndarray, centres: pa.Array, closeness: SimilarityConfig
) -> pa.Array:
    has_centre = centres.is_valid().to_numpy(zero_copy_only=False)
    cosines = np.zeros(len(unit_vectors))
    valid_centres = centres.flatten().to_numpy().reshape(-1, unit_vectors.shape[1])
    cosines[has_centre] = np.einsum("ij,ij->i", unit_vectors[has_centre], valid_centres)
    return pa.array(cosines >= closeness.crowd_threshold)


def _link_dense_clusters(coded: DataFrame, store: Store) -> DataFrame:
    """Return each dense cluster member's ``root`` (smallest node) and in-cluster link count."""
    members = coded.filter("in_crowd")
    clusters = members.groupBy("group").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n")
    )
    return members.join(store(clusters), "group").selectExpr(
        "node", "root", "n - copies AS links"
    )


def _tiles(coded: DataFrame, block_nodes: int, store: Store) -> DataFrame:
    """Replicate each node to every tile containing its block, then partition and sort by tile.

    A bucket's regular blocks are numbered from 0, and its dense cluster blocks from -1 downwards.
    """
    bucket_keys = ["group", "table", "cell"]
    in_cluster = F.col("in_crowd")
    members = coded.select("*", F.posexplode("cells").alias("table", "cell"))
    bucket_sizes = members.groupBy(*bucket_keys).agg(
        F.count_if(in_cluster).alias("inside"), F.count_if(~in_cluster).alias("outside")
    )
    bucket_sizes = store(bucket_sizes.filter("outside > 0 AND inside + outside > 1"))
    n_cluster_blocks, n_blocks = (
        F.ceil(F.col(side) / block_nodes) for side in ("inside", "outside")
    )
    node_hash = F.xxhash64("digest")
    block = F.when(in_cluster, -1 - F.pmod(node_hash, n_cluster_blocks)).otherwise(
        F.pmod(node_hash, n_blocks)
    )
    min_other_block = F.when(in_cluster, 0).otherwise(-n_cluster_blocks)
    tile_key = F.struct(
        *bucket_keys, F.least("block", "other"), F.greatest("block", "other")
    )
    return (
        members.join(bucket_sizes, bucket_keys)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(min_other_block, n_blocks - 1)))
        .withColumn("tile", F.unhex(F.md5(F.to_json(tile_key))))
        .drop("group", "cell", "digest", "id", "in_crowd", "inside", "outside")
        .repartition("tile")
        .sortWithinPartitions("tile", "block", "node")
    )


def _compare_tiles(
    closeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_quantizer = cache(partial(Quantizer, seed=closeness.seed))
    for tile in _iter_complete_tiles(batches):
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right in _iter_similar_pairs(
            tile, get_quantizer(len(tile["vector"][0])), closeness
        ):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = find_local_roots(len(tile), roots[left], roots[right])[roots]
        if link_counts.any():
            result = pa.record_batch(
                {"node": nodes, "root": nodes[roots], "links": link_counts}
            )
            yield result.filter(link_counts > 0)


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tile_slices = []
    for batch in batches:
        offsets = run_offsets(batch["tile"].to_numpy(zero_copy_only=False))
        for start, end in zip(offsets, offsets[1:]):
            if tile_slices and tile_slices[0]["tile"][0] != batch["tile"][start]:
                yield pa.concat_batches(tile_slices)
                tile_slices = []
            tile_slices.append(batch[start:end])
    if tile_slices:
        yield pa.concat_batches(tile_slices)


def _iter_similar_pairs(
    tile: pa.RecordBatch, quantizer: Quantizer, closeness: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that meet the similarity threshold.

    To avoid double counting, a pair is emitted only for the first hash table in which it collides.
    """
    unit_vectors = normalize_rows(_to_matrix(tile["vector"]))
    factors = tile["factor"].to_numpy()
    codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    earlier_buckets = _to_matrix(tile["cells"])[:, : tile["table"][0].as_py()]
    lower_bounds = quantizer.lowest_estimate(
        factors, closeness.threshold, closeness.deviations
    )
    blocks = tile["block"].to_numpy()
    other_blocks = tile["other"].to_numpy()
    left_size = np.count_nonzero(blocks <= other_blocks)
    pair_batch_size = (
        _NUMBERS_AT_ONCE // (unit_vectors.shape[1] + earlier_buckets.shape[1]) + 1
    )
    for start in range(0, left_size, _ROWS_AT_ONCE):
        left_rows = slice(start, min(start + _ROWS_AT_ONCE, left_size))
        right_start = start if blocks[0] == other_blocks[0] else left_size
        estimates = quantizer.estimate(
            codes[left_rows], factors[left_rows], unit_vectors[right_start:]
        )
        candidates = np.argwhere(estimates >= lower_bounds[left_rows, None]) + (
            start,
            right_start,
        )
        candidates = candidates[candidates[:, 0] < candidates[:, 1]]
        for offset in range(0, len(candidates), pair_batch_size):
            left, right = candidates[offset : offset + pair_batch_size].T
            is_new = (earlier_buckets[left] != earlier_buckets[right]).all(axis=1)
            left, right = left[is_new], right[is_new]
            is_similar = (
                np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                >= closeness.threshold
            )
            yield left[is_similar], right[is_similar]


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
