"""Shard assignment by vector bin packing, balancing bytes, tokens and row counts together.

Rows with identical text form a group, whose load is a vector of those three measures. Groups are
assigned largest first, each to the shard whose remaining capacity has the highest dot product with
its load. Groups are processed in size tiers, starting with the few heavy ones. Each tier is
hash-partitioned into lanes of bounded size, and one task packs each lane into a proportional share
of the remaining capacity. Each tier thus corrects the imbalance left by the previous one.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.columns import text_digest
from lapsewise.llm.execution import Store, make_batch_udf, working_tables
from lapsewise.llm.words import TokenizedTexts
from lapsewise.operators.frames import union_all
from lapsewise.operators.ordering import assign_surrogate_key

# Per-row overhead in bytes, excluding the text.
ROW_BYTES = 16
GROUPS_PER_LANE = 100_000

_MEASURES = ("size", "n_tokens", "rows")
# When the measures cannot all be balanced, prioritize bytes, then tokens, then rows.
_WEIGHTS = np.array([1.0, 0.2, 0.02])
# A group is heavy if it fills at least this fraction of a shard in any measure, so there are at
# most 3 * 64 heavy groups per shard.
_HEAVY_FILL_THRESHOLD = 1 / 64
# A group that would fill this fraction of its lane's share of a shard moves to an earlier tier.
_OVERSIZED_FILL_THRESHOLD = 1 / 4
# Groups of up to this many duplicates are never split, even if they exceed a shard's capacity.
_NO_SPLIT_THRESHOLD = 64


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    carry: Sequence[str] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens_column: str | None = None,
    groups_per_lane: int = GROUPS_PER_LANE,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Returns the ``carry`` columns (all by default) plus ``size``, ``n_tokens``, ``shard`` and
    ``slot``, which replace input columns of the same name. ``size`` is the text's UTF-8 byte length
    plus ``ROW_BYTES``. Token counts come from ``tokens_column`` if given, and are word counts
    otherwise. Slots are ordered by id.

    Identical texts share a shard, unless their group has more than 64 rows and exceeds one shard's
    capacity, in which case it is split across shards. Null text is treated as empty and a null
    token count as 0. Null ids sort last, and duplicate rows each get their own slot. Ties between
    shards go to the first in the lane's order. With fewer groups than shards, some shards stay
    empty. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    added_columns = ("size", "n_tokens", "shard", "slot")
    carry_columns = [
        c for c in (carry or documents.columns) if c.lower() not in added_columns
    ]
    text = F.col(text_column)
    count_words = make_batch_udf(documents.sparkSession, _count_words, "long")
    token_count = (
        F.col(tokens_column).cast("long") if tokens_column else count_words(text)
    )
    measured_df = documents.select(
        F.struct(*(f"`{column}`" for column in carry_columns)).alias("carried"),
        F.col(id_column).alias("id"),
        F.monotonically_increasing_id().alias("serial"),
        text_digest(text).alias("digest"),
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES).alias(
            "size"
        ),
        F.coalesce(token_count, F.lit(0)).alias("n_tokens"),
        F.lit(1).alias("rows"),
    )
    with working_tables("sharding") as store:
        measured_df = store(measured_df)
        totals = measured_df.agg(*_sum_measures()).first()
        capacity = np.array([max(total or 0, 1) for total in totals]) / num_shards
        salted_df = _split_oversized(measured_df, capacity)
        groups_df = store(salted_df.groupBy("digest", "part").agg(*_sum_measures()))
        assignments_df = _assign_groups_to_shards(
            groups_df, capacity, num_shards, groups_per_lane, store
        )
        sharded_df = salted_df.join(assignments_df, ["digest", "part"]).drop(
            "serial", "rows", "part"
        )
        numbered_df = assign_surrogate_key(
            sharded_df, ["shard", "id", "digest"], "number", start=0
        )

    shard_offsets = dict(numbered_df.groupBy("shard").agg(F.min("number")).collect())
    offsets_json = json.dumps(
        [shard_offsets.get(shard, 0) for shard in range(num_shards)]
    )
    slot = F.col("number") - F.get(
        F.from_json(F.lit(offsets_json), "array<bigint>"), "shard"
    )
    return numbered_df.select(
        "carried.*", "size", "n_tokens", "shard", slot.alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    A ``shard=<n>`` partition may have several files, each with a sorted, contiguous slot range.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def pack_bins(
    loads: np.ndarray, free_capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack ``loads``, returning each load's bin and each bin's remaining capacity."""
    free_capacity = free_capacity.copy()
    weighted_loads = loads * _WEIGHTS
    bins = np.zeros(len(loads), np.int32)
    for item in np.argsort(-weighted_loads.sum(axis=1), kind="stable").tolist():
        bins[item] = best_bin = free_capacity.dot(weighted_loads[item]).argmax()
        free_capacity[best_bin] -= loads[item]
    return bins, free_capacity


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(TokenizedTexts.of(texts).counts)


def _sum_measures() -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in _MEASURES]


def _fill_ratio(capacity: np.ndarray) -> Column:
    """Return a group's highest ratio of load to shard capacity across all measures."""
    return F.greatest(
        *(F.col(m) / float(limit) for m, limit in zip(_MEASURES, capacity))
    )


def _split_oversized(measured_df: DataFrame, capacity: np.ndarray) -> DataFrame:
    """Add a ``part`` salt column that splits oversized groups and is 0 for all other rows."""
    oversized_df = (
        measured_df.groupBy("digest")
        .agg(*_sum_measures(), (F.min("id") < F.max("id")).alias("ids_differ"))
        .filter((_fill_ratio(capacity) > 1) & (F.col("rows") > _NO_SPLIT_THRESHOLD))
        .select(
            "digest",
            "ids_differ",
            F.ceil(_fill_ratio(capacity) / _HEAVY_FILL_THRESHOLD).alias("parts"),
        )
    )
    salt_key = F.when(F.col("ids_differ"), F.xxhash64("id")).otherwise(F.col("serial"))
    part = F.coalesce(F.pmod(salt_key, F.col("parts")), F.lit(0)).alias("part")
    # Safe to broadcast: there are fewer than three oversized groups per shard.
    return measured_df.join(F.broadcast(oversized_df), "digest", "left").select(
        *measured_df.columns, part
    )


def _assign_groups_to_shards(
    groups_df: DataFrame,
    capacity: np.ndarray,
    num_shards: int,
    groups_per_lane: int,
    store: Store,
) -> DataFrame:
    free_capacity = np.ones((num_shards, len(_MEASURES)))
    assigned_dfs = []
    for tier_df, num_lanes in _split_into_tiers(
        groups_df, _fill_ratio(capacity), groups_per_lane
    ):
        if assigned_dfs:
            for shard, *load in (
                assigned_dfs[-1].groupBy("shard").agg(*_sum_measures()).collect()
            ):
                free_capacity[shard] -= load / capacity
        assigned_dfs.append(
            store(_pack_in_lanes(tier_df, num_lanes, capacity, free_capacity))
        )
    return store(union_all(assigned_dfs).drop(*_MEASURES))


def _split_into_tiers(
    groups_df: DataFrame, fill_ratio: Column, groups_per_lane: int
) -> list[tuple[DataFrame, int]]:
    """Split groups into ``fill_ratio`` ranges and return (tier, lane count), heaviest first."""
    tiers, lower_bound = [], 0.0
    while lower_bound < _HEAVY_FILL_THRESHOLD:
        num_lanes = (
            groups_df.filter(fill_ratio >= lower_bound).count() // groups_per_lane + 1
        )
        upper_bound = min(
            max(_OVERSIZED_FILL_THRESHOLD / num_lanes, 2 * lower_bound),
            _HEAVY_FILL_THRESHOLD,
        )
        tiers.append(
            (
                groups_df.filter(
                    (fill_ratio >= lower_bound) & (fill_ratio < upper_bound)
                ),
                num_lanes,
            )
        )
        lower_bound = upper_bound
    return [
        (groups_df.filter(fill_ratio >= _HEAVY_FILL_THRESHOLD), 1),
        *reversed(tiers),
    ]


def _pack_in_lanes(
    groups_df: DataFrame,
    num_lanes: int,
    capacity: np.ndarray,
    free_capacity: np.ndarray,
) -> DataFrame:
    """Add each group's ``shard``, sharing ``free_capacity`` among lanes in proportion to load.

    Each lane rotates the shard order so that ties do not favour the same shard in every lane.
    """

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([("digest", "ascending"), ("part", "ascending")])
        loads = (
            np.column_stack([lane[measure].to_numpy() for measure in _MEASURES])
            / capacity
        )
        lane_capacity = (
            free_capacity
            * loads.sum(axis=0)
            / np.maximum(free_capacity.sum(axis=0), 1e-12)
        )
        first_shard = lane["lane"][0].as_py() * len(free_capacity) // num_lanes
        bins, _ = pack_bins(loads, np.roll(lane_capacity, -first_shard, axis=0))
        return lane.drop_columns("lane").append_column(
            "shard", [(bins + first_shard) % len(free_capacity)]
        )

    lanes_df = groups_df.withColumn(
        "lane", F.pmod(F.xxhash64("digest", "part"), F.lit(num_lanes))
    )
    return lanes_df.groupBy("lane").applyInArrow(
        pack_lane, f"{groups_df.schema.toDDL()}, shard int"
    )
