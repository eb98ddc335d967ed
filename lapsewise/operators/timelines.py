"""Daily and monthly time series operators with windows bounded by date range, not data volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.dates import month_start


def merge_intervals(intervals: DataFrame, key: str, max_gap_days: int) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap_days`` apart.

    Intervals run from ``first_day`` through ``last_day``; all other columns are summed. Each
    merged interval also gets a chronological ``number`` and the ``gap`` in days since the
    previous one. Intervals are pre-aggregated by start date, so even a skewed key contributes
    at most one row per day to the window.
    """
    sum_cols = [c for c in intervals.columns if c not in (key, "first_day", "last_day")]
    agg_exprs = [
        F.max("last_day").alias("last_day"),
        *(F.sum(c).alias(c) for c in sum_cols),
    ]
    window = Window.partitionBy(key).orderBy("first_day")
    prev_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = F.expr(f"gap IS NULL OR gap > {max_gap_days}")
    numbered_df = (
        intervals.groupBy(key, "first_day")
        .agg(*agg_exprs)
        .withColumn("gap", F.datediff("first_day", prev_max_end))
        .withColumn("number", F.count_if(is_new_interval).over(window).cast("int"))
    )
    return numbered_df.groupBy(key, "number").agg(
        F.min("first_day").alias("first_day"),
        F.min_by("gap", "first_day").alias("gap"),
        *agg_exprs,
    )


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Join each event to the latest state for its key on or before its ``date_col``.

    Uses a union and a window instead of a join. Both inputs must have at most one row per key
    and day, so that window partitions stay small even for skewed keys.
    """
    state = F.struct(
        *(column for column in states.columns if column not in (key, date_col))
    )
    combined_df = events.unionByName(
        states.select(key, date_col, state.alias("_state")), True
    )
    # The default window frame includes all rows with the same date, regardless of tie order.
    latest_state = F.last("_state", ignorenulls=True).over(
        Window.partitionBy(key).orderBy(date_col)
    )
    joined_df = combined_df.withColumn("_latest", latest_state).filter("_state IS NULL")
    return joined_df.select(*events.columns, "_latest.*")


def accumulate_changes(
    changes: DataFrame,
    period_col: str,
    cumulative_cols: Sequence[str],
    last_period: Column,
) -> DataFrame:
    """Expand deltas indexed by day or month into one row per period through ``last_period``.

    ``cumulative_cols`` become forward-filled running totals; other columns count only in their
    own period. An interval spanning years thus needs two deltas instead of one row per period.
    """
    per_period_cols = [
        column
        for column in changes.columns
        if column not in (period_col, *cumulative_cols)
    ]
    net_changes = changes.groupBy(period_col).agg(
        *(F.sum(c).alias(c) for c in (*cumulative_cols, *per_period_cols))
    )
    window = Window.orderBy(period_col)
    intervals = net_changes.select(
        F.col(period_col).alias("_from"),
        F.lead(period_col).over(window).alias("_next"),
        last_period.alias("_last"),
        *(F.sum(column).over(window).alias(column) for column in cumulative_cols),
        *per_period_cols,
    )
    periods_df = intervals.filter("_from <= _last").withColumn(
        period_col, F.expr("explode(sequence(_from, least(_next - 1, _last)))")
    )
    return periods_df.selectExpr(
        period_col,
        *cumulative_cols,
        *(f"if({period_col} = _from, {c}, 0) AS {c}" for c in per_period_cols),
    )


def aggregate_monthly_activity(usage: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate usage by ``customer_id`` and ``month`` into a ``day_mask`` plus ``agg_exprs``.

    Bit n of the mask is set for usage on day n + 1. This preserves the exact set of active days
    while shuffling one integer per month instead of individual rows.
    """
    day_mask = F.expr("bit_or(shiftleft(1, dayofmonth(usage_date_clean) - 1))").alias(
        "day_mask"
    )
    monthly_groups = usage.groupBy(
        "customer_id", month_start("usage_date_clean").alias("month")
    )
    return monthly_groups.agg(day_mask, *agg_exprs)


def active_days(activity: DataFrame) -> DataFrame:
    """Explode ``aggregate_monthly_activity`` rows into one per active ``day``, with its ``bit``."""
    exploded_df = activity.withColumn("bit", F.expr("explode(sequence(0, 30))"))
    return exploded_df.filter("getbit(day_mask, bit) = 1").withColumn(
        "day", F.date_add("month", "bit")
    )


def first_active_day(day_mask: str = "day_mask") -> Column:
    """Return the earliest day of ``month`` set in a mask (a SQL expression), or null if empty."""
    return F.expr(
        f"date_add(month, bit_count(nullif({day_mask} & -{day_mask}, 0) - 1))"
    )


def last_active_day() -> Column:
    """Return the latest day of ``month`` set in ``day_mask``."""
    return F.expr("date_add(month, length(bin(day_mask)) - 1)")
