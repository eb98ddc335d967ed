"""Write whole month partitions of the daily usage fact table with a single shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.spreading import repartition_by_range
from lapsewise.plans.core import merge_usage_days
from lapsewise.plans.tables import FACT_USAGE_DAILY
from lapsewise.sources.warehouse import StagedWrite, Warehouse


def stage_usage_days(
    warehouse: Warehouse,
    usage: DataFrame,
    row_count: int,
    months: Sequence[str] | None = None,
) -> StagedWrite:
    """Aggregate usage per customer and day, and stage the whole fact table or only ``months``.

    ``usage`` holds roughly ``row_count`` records or daily rows. The range shuffle that sets the
    file layout also co-locates the rows for each customer and day. It samples ``usage`` first,
    so the input should be read from materialized tables.
    """
    table = FACT_USAGE_DAILY
    with_month_df = usage.withColumn("_month", F.expr(table.partition_by))
    repartitioned_df = repartition_by_range(
        with_month_df, row_count, "_month", *table.key
    )
    daily_df = merge_usage_days(repartitioned_df, "_month").drop("_month")
    return replace(
        warehouse.stage(replace(table, distribution="none"), daily_df, months),
        table=table,
    )
