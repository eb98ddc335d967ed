"""Column helpers shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null composite key that identifies documents even with duplicate or null ids.

    Keys sort by id with nulls last, then by text hash. Rows with the same id and text are treated
    as duplicates of one document.
    """
    return F.struct(
        F.col(id_column).isNull().alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    )


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text, treating null as an empty string."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any with the same names."""
    temp_name = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_name, struct_column)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)
