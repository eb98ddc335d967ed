"""Ratios and means in decimal arithmetic, rounded half away from zero.

Doubles can round ties incorrectly: 23 / 80 is 28.75%, which they round to 28.7 instead of 28.8.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_TYPE = "decimal(5,4)"
PERCENT_TYPE = "decimal(4,1)"
TOTAL_TYPE = "decimal(20,2)"


def ratio(
    numerator: Column | str, denominator: Column | str, result_type: str = RATE_TYPE
) -> Column:
    """Return the quotient cast to ``result_type``, or null if the denominator is 0.

    The division keeps 16 decimal places, enough to round ties correctly for denominators
    below 10^12.
    """
    quotient = F.try_divide(
        _to_column(numerator).cast("decimal(24,4)"),
        _to_column(denominator).cast("decimal(20,2)"),
    )
    return quotient.cast(result_type)


def percent(
    numerator: Column | str, denominator: Column | str, result_type: str = PERCENT_TYPE
) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``."""
    return ratio(_to_column(numerator) * 100, denominator, result_type)


def mean(column: Column | str, result_type: str) -> Column:
    """Aggregate function: return the mean of integers or decimals with a scale of at most 4."""
    return ratio(F.sum(column), F.count(column), result_type)


def mean_of_quotients(column: Column | str, result_type: str) -> Column:
    """Aggregate function: return the mean of doubles approximating exact quotients, like mean fees.

    Summing as decimals makes the result independent of row order. Rounding to 10 decimal places
    before the final cast removes floating-point error, so repeating fractions (such as thirds)
    that add up to a tie are rounded as a tie.
    """
    exact_sum = F.sum(_to_column(column).cast("decimal(24,15)"))
    return (
        F.try_divide(exact_sum, F.count(column))
        .cast("decimal(20,10)")
        .cast(result_type)
    )


def sum_or_zero(
    column: Column | str, where: Column | None = None, result_type: str = TOTAL_TYPE
) -> Column:
    """Aggregate function: sum the rows matching ``where``, returning 0 instead of null."""
    filtered_values = (
        _to_column(column) if where is None else F.when(where, _to_column(column))
    )
    return F.coalesce(F.sum(filtered_values), F.lit(0)).cast(result_type)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
