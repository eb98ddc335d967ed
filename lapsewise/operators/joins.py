"""Join helpers that salt skewed keys or use a broadcast to avoid shuffling a large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.frames import create_local_df

ROWS_PER_SLICE = 10_000
MAX_SLICES = 10_000
# Caps the broadcast list of skewed keys. A key beyond the cap accounts for at most
# 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000
# Sampling this many rows per salt bucket estimates a skewed key's size to within about 10%.
_COUNTED_PER_SLICE = 100
# Keys are IDs and dates, so a broadcast of this size takes tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def get_distinct_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct keys for a semi or anti join, broadcast if ``df`` is small enough."""
    keys_df = df.select(*columns).distinct()
    return F.broadcast(keys_df) if df.count() <= MAX_BROADCAST_KEYS else keys_df


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    condition: Column | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
    spread_lookup_by: str | None = None,
) -> DataFrame:
    """Perform an inner, left or anti join on ``keys`` and ``condition``, salting skewed keys.

    A sampling pass estimates which keys have more than ``rows_per_slice`` rows. Their rows are
    assigned to salt buckets by hashing ``spread_by``, a column that distinguishes them, and their
    ``lookup_df`` rows are replicated to each bucket. The estimate affects only partitioning,
    never the result. The salt is deterministic, so a retried task assigns the same buckets.

    For an inner join, set ``spread_lookup_by`` to also salt skewed keys on the lookup side.
    """
    if spread_lookup_by and how != "inner":
        raise ValueError("Only an inner join can be split on both sides")
    lookup_cols = (
        [] if how == "left_anti" else [c for c in lookup_df.columns if c not in keys]
    )
    output_cols = [*df.columns, *lookup_cols]
    join_keys = list(keys)
    skewed_keys = _find_skewed_keys(df, keys, rows_per_slice)
    skewed_lookup_keys = (
        _find_skewed_keys(lookup_df, keys, rows_per_slice) if spread_lookup_by else None
    )
    if skewed_keys is not None:
        df, lookup_df = _add_salt(df, lookup_df, skewed_keys, spread_by, "_row_slice")
        join_keys.append("_row_slice")
    if skewed_lookup_keys is not None:
        lookup_df, df = _add_salt(
            lookup_df, df, skewed_lookup_keys, spread_lookup_by, "_lookup_slice"
        )
        join_keys.append("_lookup_slice")
    if spread_lookup_by and len(join_keys) > len(keys):
        # Spark sizes partitions by input size, but these buckets fan out to far more rows.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df, lookup_df = (
            side.repartition(num_partitions, *join_keys) for side in (df, lookup_df)
        )

    key_aliases = {key: f"_matched_{key}" for key in join_keys}
    join_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).select(*output_cols)


def _find_skewed_keys(
    df: DataFrame, keys: Sequence[str], rows_per_slice: int
) -> DataFrame | None:
    """Return skewed keys with their salt bucket count (``_slices``), or None if none are found."""
    samples_per_bucket = min(_COUNTED_PER_SLICE, rows_per_slice)
    sample_counts = (
        df.sample(samples_per_bucket / rows_per_slice, seed=0).groupBy(*keys).count()
    )
    num_buckets = F.least(
        F.ceil(F.col("count") / samples_per_bucket), F.lit(MAX_SLICES)
    ).cast("int")
    top_keys = (
        sample_counts.filter(num_buckets > 1)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    skewed_keys = top_keys.select(*keys, num_buckets.alias("_slices"))
    key_rows = skewed_keys.collect()
    return (
        F.broadcast(create_local_df(df.sparkSession, key_rows, skewed_keys.schema))
        if key_rows
        else None
    )


def _add_salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    skewed_keys: DataFrame,
    spread_by: str,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt each ``skewed_df`` row and copy each ``replicated_df`` row for every salt of its key."""
    key_aliases = {
        key: f"_hot_{key}" for key in skewed_keys.columns if key != "_slices"
    }
    # Null keys never match, but without salting they would all land in one partition.
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    num_buckets = F.coalesce("_slices", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            skewed_keys.withColumnsRenamed(key_aliases), join_conditions, "left"
        )
        return joined_df.select(*df.columns, salt.alias(name))

    return (
        with_salt(skewed_df, F.pmod(F.xxhash64(spread_by), num_buckets).cast("int")),
        with_salt(replicated_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
    )
