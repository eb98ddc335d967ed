"""Global row numbers and running totals that avoid a single-partition window."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.sources.scratch import truncate_lineage

# monotonically_increasing_id stores the row position in its low bits and the partition ID above.
_POSITION_BITS = 33


def assign_surrogate_key(
    df: DataFrame, order_by: Sequence[str], key_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive IDs from ``start``, ascending by ``order_by`` with nulls last.

    A range sort produces evenly sized partitions, and each ID is the row's position in its
    partition plus that partition's offset. The input partition ID is the final sort key, so even
    a large group of equal rows spans several partitions. Range boundaries are sampled and vary
    between runs, so the sorted data is materialized before the partitions are counted.
    """
    sort_cols = [F.asc_nulls_last(column) for column in order_by]
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *sort_cols, "_origin"
    )
    indexed_df = sorted_df.select(
        *df.columns, F.monotonically_increasing_id().alias("_slot")
    )
    materialized_df = truncate_lineage(indexed_df, "numbering")

    partition_id = F.shiftright("_slot", _POSITION_BITS).cast("int")
    position = F.col("_slot") % (1 << _POSITION_BITS)
    row_counts = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    offset_array = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")
    return materialized_df.select(
        (F.get(offset_array, partition_id) + position).alias(key_col), *df.columns
    )


def with_cumulative_counts(
    frequencies: DataFrame, value_col: str, coarse: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``below`` and ``population`` to a table of distinct values and their ``count``.

    For each ``within`` group, ``below`` sums the counts of all smaller values and ``population``
    sums all counts. ``coarse`` buckets the values and must be monotonically non-decreasing.
    Buckets are summed independently, so only their totals are processed in a single task.
    """
    bucketed_df = frequencies.withColumn("_range", coarse)
    group_window = Window.partitionBy(*within)
    bucket_totals = bucketed_df.groupBy(*within, "_range").agg(
        F.sum("count").alias("size")
    )
    offsets_df = bucket_totals.select(
        *within,
        "_range",
        (F.sum("size").over(group_window.orderBy("_range")) - F.col("size")).alias(
            "_offset"
        ),
        F.sum("size").over(group_window).alias("population"),
    )
    bucket_window = Window.partitionBy(*within, "_range").orderBy(value_col)
    count_below = F.col("_offset") + F.sum("count").over(bucket_window) - F.col("count")
    joined_df = bucketed_df.join(offsets_df, [*within, "_range"])
    return joined_df.select(
        *frequencies.columns, count_below.alias("below"), "population"
    )


def log_bucket(value_col: str) -> Column:
    """Return a log-scale bucket for ``with_cumulative_counts``.

    Uses 256 buckets per factor of e, which suits both rates and large totals.
    """
    return F.floor(F.signum(value_col) * F.log1p(F.abs(value_col)) * 256)
