"""Primary key helpers: null filtering, deduplication and validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType

from lapsewise.functions import bitmaps


class PrimaryKeyError(ValueError):
    """Raised when a table has null or duplicate primary keys."""

    def __init__(
        self, table: str, key: Sequence[str], null_key_rows: int, duplicate_keys: int
    ):
        super().__init__(
            f"{table} breaks its key ({', '.join(key)}): "
            f"{null_key_rows} rows with a null key, {duplicate_keys} repeated keys"
        )


def drop_null_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``.

    Spark pushes a plain filter below the projection that computes its columns, which would
    parse every ID and date twice. A single-row generator blocks predicate pushdown on ``columns``.
    """
    other_cols = [column for column in rows.columns if column not in columns]
    projected_df = rows.select(F.stack(F.lit(1), *columns).alias(*columns), *other_cols)
    return projected_df.filter(_all_not_null(columns)).select(*rows.columns)


def group_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Return each key's ``row_count``, whether its rows are identical (``agree``) and one ``row``.

    Rows are identical if their minimum equals their maximum. Unlike a distinct count, min and
    max are partially aggregated before the shuffle, however many rows share a key.
    """
    row_struct = F.struct(*(column for column in rows.columns if column != key))
    return rows.groupBy(key).agg(
        F.count("*").alias("row_count"),
        (F.min(row_struct) == F.max(row_struct)).alias("agree"),
        F.min(row_struct).alias("row"),
    )


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate identical rows and drop keys with conflicting rows instead of picking one."""
    return group_by_key(rows, key).filter("agree").select(key, "row.*")


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``count``."""
    return rows.groupBy(*key).count().filter("count > 1")


def audit_primary_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row with ``row_count``, ``null_key_rows``, ``duplicate_keys`` and ``accepted``."""
    key_not_null = _all_not_null(key)
    metrics_df = (
        rows.groupBy(*key)
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS row_count",
            f"coalesce(sum(count) FILTER (WHERE NOT ({key_not_null})), 0) AS null_key_rows",
            f"count_if({key_not_null} AND count > 1) AS duplicate_keys",
        )
    )
    return metrics_df.selectExpr(
        "*", "null_key_rows = 0 AND duplicate_keys = 0 AS accepted"
    )


def holds_key(rows: DataFrame, key: Sequence[str]) -> bool:
    """Return whether the key is non-null and unique across all rows.

    Compares row counts with bitmaps of the last key column. When adjacent IDs or dates are
    colocated, as in the largest fact tables, this shuffles far less than ``audit_primary_key``.
    """
    if not isinstance(rows.schema[key[-1]].dataType, (IntegralType, DateType)):
        return audit_primary_key(rows, key).first().accepted
    return summarize_key_blocks(rows, key).filter("broken").count() == 0


def summarize_key_blocks(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count rows by the leading key columns and the bitmap block of the last (an ID or date).

    ``broken`` flags groups that contain null or duplicate keys.
    """
    *leading_cols, last_col = key
    ordinal = (
        F.unix_date(last_col)
        if isinstance(rows.schema[last_col].dataType, DateType)
        else F.col(last_col)
    )
    distinct_count = F.bit_count(
        bitmaps.bitmask_agg(ordinal, where=F.expr(_all_not_null(key)))
    )
    blocks = rows.groupBy(*leading_cols, bitmaps.block(ordinal))
    return blocks.agg(
        F.count("*").alias("count"), (F.count("*") > distinct_count).alias("broken")
    )


def enforce_primary_key(rows: DataFrame, key: Sequence[str], table: str) -> DataFrame:
    """Return ``rows``, or raise ``PrimaryKeyError`` if any key is null or duplicated."""
    if key and not holds_key(rows, key):
        audit = audit_primary_key(rows, key).first()
        raise PrimaryKeyError(table, key, audit.null_key_rows, audit.duplicate_keys)
    return rows


def _all_not_null(columns: Sequence[str]) -> str:
    return " AND ".join(f"`{column}` IS NOT NULL" for column in columns)
