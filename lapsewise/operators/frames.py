"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name; ``fill_missing`` fills missing columns with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from unions and joins."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(null_cols).limit(0)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    if not records:
        return create_empty_df(spark, struct_type)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def explode_records(*records: Mapping[str, Column]) -> Column:
    """Explode each input row into one row per record. All records must have the same keys."""
    structs = [
        F.struct(*(value.alias(name) for name, value in r.items())) for r in records
    ]
    return F.inline(F.array(*structs))
