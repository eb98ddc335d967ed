"""Cluster near-duplicate documents using min-max hashing with exact verification.

1. Sketch each text once. Documents with identical shingle sets collapse into one node.
2. Treat nodes that share an LSH bucket as candidates. Assign each to an anchor, the most central
   node in any of its buckets, and partition each anchor's nodes into blocks of bounded size.
3. Compare the nodes of each block with each other and with their anchor. This connects a cluster
   of near-duplicates of any size while shuffling each text once.
4. Compare nodes that still share a bucket across blocks and components in tiles (block pairs). In
   large buckets, shared shingle counts first prune texts that only have a template in common.

Buckets are never capped and pairs are never materialised: a tile emits one edge per merged
component. Both sides of each join on a bucket or component are materialised first, so Spark can
split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.columns import document_key, unique_column_name
from lapsewise.llm.components import find_roots, with_component_minimum
from lapsewise.llm.execution import Store, make_batch_udf, keep, working_tables
from lapsewise.llm.shingles import NearDuplicateConfig

BLOCK_NODES = 1000
# A shingle set larger than this counts as multiple nodes when sizing blocks.
_SHINGLES_PER_NODE = 500
# A bucket is considered large if its node count exceeds this fraction of the block size.
_CROWDED = 0.1


def near_duplicate_classes(
    documents: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true
    if that is the document's own id. ``block_nodes`` bounds the work of one comparison step.

    Null texts and texts without words have no shingles or edges. A null id identifies a component
    only if it has no other id. Duplicate rows get the same result, and different texts sharing an
    id are evaluated separately. Other columns are not read, and empty input gives empty output.
    """
    components = _assign_components(
        documents, config, id_column, text_column, block_nodes
    )
    return components.select(
        F.col("key.id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.col("smallest.id").alias("component_id"),
        F.col("key.id").eqNullSafe(F.col("smallest.id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_classes`` component, with all its columns.

    The row with the smallest id is kept; a hash of the text breaks ties. Rows with the same id and
    text are deduplicated. Each document without words forms a singleton component.
    """
    components = _assign_components(
        documents, config, id_column, text_column, block_nodes
    )
    key_column = unique_column_name(documents, "key")
    canonical_keys = (
        components.filter("key = smallest")
        .select(F.col("key").alias(key_column))
        .distinct()
    )
    keyed = documents.withColumn(key_column, document_key(id_column, text_column))
    return (
        keyed.dropDuplicates([key_column])
        .join(canonical_keys, key_column, "left_semi")
        .drop(key_column)
    )


def _assign_components(
    documents: DataFrame,
    rule: NearDuplicateConfig,
    id_column: str,
    text_column: str,
    block_nodes: int,
) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and the ``smallest`` key in its component."""
    keyed = documents.select(
        document_key(id_column, text_column).alias("key"),
        F.col(text_column).alias("text"),
    )
    sketch_udf = make_batch_udf(
        documents.sparkSession,
        rule.sketch,
        "size long, digest binary, buckets array<long>",
    )
    with working_tables("near-duplicates") as store:
        sketches = store(
            keyed.select("key", sketch_udf("text").alias("s")).select("key", "s.*")
        )
        nodes = store(
            sketches.filter("size > 0")
            .groupBy("digest", "size")
            .agg(F.min("key").alias("key"), F.first("buckets").alias("buckets"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        roots = _find_component_roots(nodes, keyed, rule, block_nodes, store)
        labelled = with_component_minimum(
            nodes.select("node", "digest", "key"), roots, "key", store
        )
        components = sketches.join(
            labelled.select("digest", "smallest"), "digest", "left"
        )
        min_key = F.coalesce("smallest", "key").alias("smallest")
        return keep(components.select("key", "size", min_key), "near-duplicates")


def _find_component_roots(
    nodes: DataFrame,
    keyed: DataFrame,
    rule: NearDuplicateConfig,
    block_nodes: int,
    store: Store,
) -> DataFrame:
    """Return the component root of each node that is connected to a smaller node."""
    candidates = store(_find_candidates(nodes, store))
    node_blocks = store(_assign_blocks(candidates, block_nodes, store))
    candidate_keys = nodes.select("node", "key").join(node_blocks, "node", "left_semi")
    texts = store(
        keyed.dropDuplicates(["key"]).join(candidate_keys, "key").select("node", "text")
    )

    block_members = node_blocks.select(
        F.explode(F.array("node", "anchor")).alias("node"), "block"
    ).distinct()
    intra_block_tiles = block_members.selectExpr(
        "block AS tile", "node", "node AS label", "node AS side"
    )
    roots = find_roots(_compare(intra_block_tiles, texts, rule), store)

    labelled = candidates.join(node_blocks, "node").join(roots, "node", "left")
    labelled = store(labelled.withColumn("label", F.coalesce("root", "node")))
    members = store(_find_unresolved_members(labelled, store))
    is_large_bucket = F.col("count") > block_nodes * _CROWDED
    overlap_bounds = members.filter(~is_large_bucket).withColumn(
        "common", F.col("size")
    )
    if not members.filter(is_large_bucket).isEmpty():
        overlap_bounds = overlap_bounds.unionByName(
            _count_shared_shingles(members.filter(is_large_bucket), texts, rule, store)
        )
    cross_block_tiles = _assign_tiles(overlap_bounds, rule, store)
    return find_roots(
        roots.unionByName(_compare(cross_block_tiles, texts, rule)), store
    )


def _find_candidates(nodes: DataFrame, store: Store) -> DataFrame:
    """Return the nodes with shared ``buckets``; ``pull`` is the total size of those buckets."""
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = store(members.groupBy("bucket").count().filter("count > 1"))
    return (
        members.join(shared_buckets, "bucket")
        .groupBy("node", "size")
        .agg(F.collect_list("bucket").alias("buckets"), F.sum("count").alias("pull"))
    )


def _assign_blocks(candidates: DataFrame, block_nodes: int, store: Store) -> DataFrame:
    """Assign an ``anchor`` and a ``block`` to each candidate."""
    members = candidates.withColumn("bucket", F.explode("buckets"))
    bucket_anchors = store(
        members.groupBy("bucket").agg(F.max(F.struct("pull", "node")).alias("leader"))
    )
    node_anchors = store(
        members.join(bucket_anchors, "bucket")
        .groupBy("node", "size")
        .agg(F.max("leader")["node"].alias("anchor"))
    )
    load = F.sum(F.greatest("size", F.lit(_SHINGLES_PER_NODE)))
    n_blocks = F.ceil(load / (block_nodes * _SHINGLES_PER_NODE)).alias("blocks")
    block_counts = store(node_anchors.groupBy("anchor").agg(n_blocks))
    block_id = F.xxhash64("anchor", F.pmod(F.xxhash64("node"), F.col("blocks")))
    return node_anchors.join(block_counts, "anchor").select(
        "node", "anchor", block_id.alias("block")
    )


def _find_unresolved_members(labelled: DataFrame, store: Store) -> DataFrame:
    """Return the members of buckets that span multiple blocks and components.

    ``inside`` flags the members of the bucket's main component.
    """
    members = labelled.withColumn("bucket", F.explode("buckets"))
    is_unresolved = (F.min("block") < F.max("block")) & (
        F.min("label") < F.max("label")
    )
    bucket_stats = members.groupBy("bucket").agg(
        is_unresolved.alias("spans"),
        F.max_by("label", "pull").alias("main"),
        F.count("*").alias("count"),
        F.min("size").alias("smallest"),
    )
    return members.join(store(bucket_stats.filter("spans")), "bucket").selectExpr(
        "bucket",
        "node",
        "size",
        "block",
        "label",
        "count",
        "smallest",
        "label = main AS inside",
    )


def _count_shared_shingles(
    members: DataFrame, texts: DataFrame, rule: NearDuplicateConfig, store: Store
) -> DataFrame:
    """Add ``common``, the number of shingles a node shares with members of other components."""

    def compute_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(
            [s.view(np.int64) for s in rule.shingle_sets(batch)], pa.list_(pa.int64())
        )

    shingle = F.explode(
        make_batch_udf(texts.sparkSession, compute_shingles, "array<long>")("text")
    )
    labelled = members.select("node", "label").distinct().join(texts, "node")
    shingles = store(labelled.select("node", "label", shingle.alias("shingle")))
    shingle_stats = shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("crosses")
    )
    shared_shingles = shingles.join(store(shingle_stats.filter("crosses")), "shingle")
    return members.join(
        shared_shingles.groupBy("node").agg(F.count("*").alias("common")), "node"
    )


def _assign_tiles(
    members: DataFrame, rule: NearDuplicateConfig, store: Store
) -> DataFrame:
    """Assign each node to one tile for every other block that may contain a new match.

    A node that shares at most ``common`` shingles can only match sets up to a maximum size, its
    ``reach``. Nodes in a bucket's main component are joined only with blocks that contain other
    components, so the cost is linear for a huge component with only a few nodes outside it.
    """
    numerator, denominator = rule.threshold.as_integer_ratio()
    members = members.withColumn(
        "reach", F.expr(f"common * {numerator + denominator} div {numerator} - size")
    )
    members = store(members.filter("reach >= greatest(common, smallest)"))
    target_blocks = members.groupBy(
        "bucket", F.col("block").alias("host"), "inside"
    ).agg(
        F.min("size").alias("least"),
        F.max("reach").alias("furthest"),
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("sole_label"),
    )
    probe_flags = F.when(F.col("inside"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    target_blocks = store(target_blocks.withColumn("inside", F.explode(probe_flags)))
    tile_id = F.xxhash64(F.least("block", "host"), F.greatest("block", "host"))
    return (
        members.join(target_blocks, ["bucket", "inside"])
        .filter("block != host AND label IS DISTINCT FROM sole_label")
        .filter("reach >= least AND furthest >= size")
        .select(tile_id.alias("tile"), "node", "label", F.col("block").alias("side"))
        .distinct()
    )


def _compare(
    visits: DataFrame, texts: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Compare texts within each tile and return edges between the labels of verified matches."""
    tiles = visits.join(texts, "node").repartition("tile").sortWithinPartitions("tile")
    return tiles.mapInArrow(partial(_compare_tiles, rule=rule), "node long, root long")


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], rule: NearDuplicateConfig
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            id_columns = (
                batch[column].to_pylist() for column in ("tile", "label", "side")
            )
            yield from zip(*id_columns, rule.shingle_sets(batch["text"]))

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, tile_rows in groupby(iter_rows(), key=lambda row: row[0]):
            _, labels, sides, shingle_sets = zip(*tile_rows)
            roots = rule.connect(
                shingle_sets, np.array(labels), np.array(sides)
            ).tolist()
            yield from {
                (label, root) for label, root in zip(labels, roots) if label != root
            }

    for edge_batch in batched(iter_edges(), 10_000):
        yield pa.record_batch(list(zip(*edge_batch)), ["node", "root"])
