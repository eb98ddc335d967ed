"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.execution import Store

EDGES_PER_TASK = 1_000_000


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node in ``0 .. num_nodes - 1``."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def find_roots(
    edges: DataFrame, store: Store, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``edges`` holds undirected edges in the long columns ``node`` and ``root``. In each iteration,
    every task contracts a bounded batch of edges into stars centred on their smallest nodes, then
    pointer jumping redirects each edge to its root's root. Edges are partitioned by their larger
    endpoint, so the centre of a large component does not become a hot key. The number of
    iterations is logarithmic in the path length.
    """
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    edges = store(edges.filter("node != root").select(*endpoints))

    def contract_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _contract_edge_batches(batches, at_once=2 * edges_per_task)

    while True:
        num_buckets = edges.count() // edges_per_task + 1
        bucketed_edges = edges.withColumn(
            "lot", F.pmod(F.xxhash64("node"), F.lit(num_buckets))
        ).groupBy("lot")
        star_edges = store(
            bucketed_edges.applyInArrow(contract_bucket, "node long, root long")
        )
        if num_buckets == 1:
            return star_edges
        parents = store(
            star_edges.groupBy(F.col("node").alias("via")).agg(
                F.min("root").alias("next"),
                (F.min("root") < F.max("root")).alias("forks"),
            )
        )
        joined = star_edges.join(parents, F.col("root") == F.col("via"), "left")
        edges = store(
            joined.select("node", F.coalesce("next", "root").alias("root")).distinct()
        )
        if (
            parents.filter("forks").isEmpty()
            and joined.filter("next IS NOT NULL").isEmpty()
        ):
            return edges


def with_component_minimum(
    nodes: DataFrame, roots: DataFrame, column: str, store: Store
) -> DataFrame:
    """Add ``smallest``, the minimum of ``column`` over all ``nodes`` in the same component."""
    nodes_with_root = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    nodes_with_root = store(nodes_with_root)
    minima = store(nodes_with_root.groupBy("root").agg(F.min(column).alias("smallest")))
    return nodes_with_root.join(minima, "root").drop("root")


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        num_edges += len(batch)
        if num_edges >= at_once:
            yield _contract_to_stars(np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = nodes[find_local_roots(len(nodes), *endpoints.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )
