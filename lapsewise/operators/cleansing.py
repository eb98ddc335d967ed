"""Column cleaning for any table, applied as a single projection without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_columns(
    df: DataFrame, rule: Callable[[Column], Column], column_mapping: Mapping[str, str]
) -> DataFrame:
    """Apply a parser or vocabulary to string columns, given as ``{source: output}``."""
    return df.withColumns(
        {output: rule(F.col(source)) for source, output in column_mapping.items()}
    )


def repair_date_range(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Set the end date to null where it precedes the start date.

    The dates are not swapped, because there is no way to tell which one is wrong.
    """
    return df.withColumn(
        end_col,
        F.when(F.col(end_col) < F.col(start_col), None).otherwise(F.col(end_col)),
    )
