"""Repartitioning by row count, so that per-task memory does not grow with the table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# A hash table of this many narrow rows takes about 100 MB.
ROWS_PER_TASK = 1_000_000


def spread(df: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Hash-partition about ``row_count`` rows by ``key`` into partitions of bounded size.

    Use before an aggregation or join to replace Spark's own shuffle, ahead of which each task
    would partially aggregate its whole input split in memory. Best for keys with few rows each,
    where partial aggregation saves little.
    """
    if row_count <= ROWS_PER_TASK:
        return df
    return df.repartition(_get_partition_count(df.sparkSession, row_count), *key)


def repartition_by_range(df: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Range-partition about ``row_count`` rows by ``key`` into partitions of bounded size."""
    if row_count <= ROWS_PER_TASK:
        return df.repartitionByRange(*key)
    return df.repartitionByRange(_get_partition_count(df.sparkSession, row_count), *key)


def _get_partition_count(spark: SparkSession, row_count: int) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(row_count / ROWS_PER_TASK))
