"""Engagement metrics: active customers, usage dips and usage decline before churn."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.dates import date_literal
from lapsewise.functions.decimals import TOTAL_TYPE, ratio
from lapsewise.operators.timelines import (
    accumulate_changes,
    active_days,
    first_active_day,
    aggregate_monthly_activity,
)

WEEKS_BEFORE_CHURN = 12
BASELINE_WEEKS = 7
# Minimum active days per month for each engagement level.
ENGAGEMENT_LEVELS = {"idle": 0, "light": 1, "regular": 4, "heavy": 10}


def engagement_level_index(days_active: Column) -> Column:
    """Return the zero-based index in ``ENGAGEMENT_LEVELS`` for a number of active days."""
    return sum(
        (days_active >= min_days).cast("int")
        for min_days in ENGAGEMENT_LEVELS.values()
        if min_days
    )


def rolling_active_customers(usage: DataFrame) -> DataFrame:
    """Count exact daily, weekly and monthly active customers for each day in the usage date range.

    Each active day counts its customer until it drops out of the window or is superseded by the
    customer's next active day. A cumulative sum of these entry and exit deltas gives rolling
    distinct counts without exploding each row into every window that contains it.
    """
    next_month = F.lead(first_active_day()).over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    days = active_days(
        aggregate_monthly_activity(usage).withColumn("in_later_month", next_month)
    )
    next_day_in_month = first_active_day(
        "shiftleft(shiftright(day_mask, bit + 1), bit + 1)"
    )
    gap_days = F.datediff(F.coalesce(next_day_in_month, "in_later_month"), "day")
    activity_counts = days.groupBy(
        F.unix_date("day").alias("day"), F.least(gap_days, F.lit(30)).alias("pause")
    ).count()
    deltas = activity_counts.selectExpr("""stack(3,
            day, count, count, count,
            day + least(pause, 7), 0L, -count, 0L,
            day + pause, 0L, 0L, -count
        ) AS (day, active_1d, active_7d, active_30d)""")
    last_day = F.expr("max(if(active_1d > 0, day, NULL)) OVER ()")
    return accumulate_changes(
        deltas, "day", ["active_7d", "active_30d"], last_day
    ).select(
        F.date_from_unix_date("day").alias("usage_date"),
        "active_1d",
        "active_7d",
        "active_30d",
        ratio("active_1d", "active_30d").alias("stickiness"),
    )


def usage_dips(
    customers: DataFrame, usage: DataFrame, end_date: date | None
) -> DataFrame:
    """Find consecutive days on which a country's active customers were below half the baseline.

    The baseline is the median for the same weekday over the previous seven weeks.
    """
    activity = aggregate_monthly_activity(usage).join(customers, "customer_id")
    counts = active_days(activity).groupBy("country_clean", "day").count()
    # Fan out each count to the days whose baseline includes it, even days with no usage.
    exploded = counts.withColumn(
        "weeks", F.expr(f"explode(sequence(0, {BASELINE_WEEKS}))")
    )
    observed, *lagged_counts = [
        F.expr(f"sum(if(weeks = {weeks}, count, 0))")
        for weeks in range(BASELINE_WEEKS + 1)
    ]
    median = F.sort_array(F.array(*lagged_counts))[BASELINE_WEEKS // 2]
    dip_days = (
        exploded.groupBy(
            "country_clean", F.expr("date_add(day, 7 * weeks)").alias("day")
        )
        .agg(observed.alias("observed"), median.alias("expected"))
        .filter("2 * observed < expected")
        .filter(F.col("day") <= date_literal(end_date))
    )
    row_num = F.row_number().over(Window.partitionBy("country_clean").orderBy("day"))
    runs = dip_days.withColumn("run", F.date_sub("day", row_num)).groupBy(
        "country_clean", "run"
    )
    return runs.agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").cast("int").alias("days"),
        F.sum("observed").alias("observed_customer_days"),
        F.sum("expected").alias("expected_customer_days"),
    ).drop("run")


def usage_before_churn(
    dim_customer: DataFrame,
    fact_usage_daily: DataFrame,
    lookback_weeks: int = WEEKS_BEFORE_CHURN,
) -> DataFrame:
    """Aggregate usage by plan and week before churn; week 1 ends on the customer's churn date."""
    churned = dim_customer.filter("churned = 1")
    group_keys = ["plan_type_clean", "weeks_before"]
    customer_usage = (
        fact_usage_daily.join(churned, "customer_id")
        .withColumn("days_before", F.datediff("churn_date", "usage_date_clean"))
        .filter(f"days_before BETWEEN 0 AND {7 * lookback_weeks - 1}")
        .withColumn("weeks_before", F.expr("int(days_before div 7 + 1)"))
        .groupBy("customer_id", *group_keys)
        .agg(F.count("*").alias("days"), F.sum("minutes_used_clean").alias("minutes"))
    )
    weekly_usage = customer_usage.groupBy(*group_keys).agg(
        F.count("*").alias("active_customers"),
        F.sum("days").alias("usage_days"),
        F.sum("minutes").alias("total_minutes"),
    )
    plan_counts = churned.groupBy("plan_type_clean").agg(
        F.count("*").alias("customers")
    )
    grid = plan_counts.withColumn(
        "weeks_before", F.expr(f"explode(sequence(1, {lookback_weeks}))")
    )
    filled = grid.join(weekly_usage, group_keys, "left").fillna(0)
    return filled.withColumn(
        "avg_minutes", ratio("total_minutes", "customers", TOTAL_TYPE)
    )
