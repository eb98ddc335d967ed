"""Statistical aggregates that handle constant columns without floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def deviation(column: Column | str) -> Column:
    """Aggregate: return the population standard deviation, or 0 if no two values differ.

    Spark's ``stddev_pop`` can return about 1e-16 for a constant column after merging partials.
    """
    return F.when(F.min(column) < F.max(column), F.stddev_pop(column)).otherwise(0.0)


def correlation(col1: Column | str, col2: Column | str) -> Column:
    """Aggregate: return the Pearson correlation, or null if either column is constant."""
    return F.try_divide(F.covar_pop(col1, col2), deviation(col1) * deviation(col2))
