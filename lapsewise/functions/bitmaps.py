"""Exact integer sets, stored as one 64-bit bitmask per block of 64 consecutive values.

Grouping by ``block`` instead of by the value itself shuffles one row for up to 64 days or IDs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def block(value: Column) -> Column:
    """Return the index of the 64-value block containing ``value``."""
    return F.shiftright(value, 6)


def bitmask_agg(value: Column, where: Column | None = None) -> Column:
    """Aggregate one block into a bitmask, setting a bit per value in rows matching ``where``."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
    return F.bit_or(bit if where is None else F.when(where, bit).otherwise(0))
