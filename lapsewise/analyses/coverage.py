"""Reconcile payments and usage with subscription periods, and detect overlapping subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.analyses.lifecycle import accumulate_by_month_end, get_coverage_periods
from lapsewise.functions.dates import date_literal, month_number, month_start
from lapsewise.functions.decimals import ratio, sum_or_zero
from lapsewise.operators.frames import explode_records, union_all
from lapsewise.operators.timelines import as_of_join, merge_intervals
from lapsewise.plans.labels import ChurnRule


def billing_gaps(
    fact_subscriptions: DataFrame, payments: DataFrame, rule: ChurnRule
) -> DataFrame:
    """Count each month's full-month subscribers and those among them with no payment."""
    intervals = _merge_coverage_intervals(fact_subscriptions)
    full_months = intervals.select(
        (month_number(F.date_sub("day", 1)) + 1).alias("first"),
        month_number(F.date_add("covered_through", 1)).alias("after_last"),
    ).filter("first < after_last")
    subscriber_deltas = full_months.selectExpr(
        "stack(2, first, 1, after_last, -1) AS (month, subscribers)"
    )

    paid_months = payments.select(
        "customer_id", month_start("payment_date_clean").alias("day")
    )
    billed = (
        as_of_join(paid_months.distinct(), intervals, "customer_id", "day")
        .filter("covered_through >= last_day(day)")
        .select(month_number("day").alias("month"), F.lit(1).alias("billed"))
    )
    deltas = union_all([subscriber_deltas, billed], fill_missing=True).fillna(0)
    monthly_counts = accumulate_by_month_end(deltas, ["subscribers"], rule).filter(
        "subscribers > 0"
    )
    gaps = monthly_counts.selectExpr(
        "month_end", "subscribers", "subscribers - billed AS unbilled"
    )
    return gaps.withColumn("unbilled_rate", ratio("unbilled", "subscribers"))


def usage_by_subscription_state(
    fact_subscriptions: DataFrame, fact_usage_daily: DataFrame, grace_days: int
) -> DataFrame:
    """Aggregate monthly usage by the customer's subscription state on the usage date."""
    usage = fact_usage_daily.withColumnRenamed("usage_date_clean", "day")
    state = F.expr(f"""CASE
            WHEN covered_through IS NULL THEN 'not_yet_subscribed'
            WHEN day <= covered_through THEN 'subscribed'
            WHEN datediff(day, covered_through) <= {grace_days} THEN 'in_grace'
            ELSE 'lapsed'
        END""")
    joined = as_of_join(
        usage, _merge_coverage_intervals(fact_subscriptions), "customer_id", "day"
    )
    return joined.groupBy(month_start("day").alias("month"), state.alias("state")).agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count("*").alias("usage_days"),
        sum_or_zero("minutes_used_clean", result_type="bigint").alias("total_minutes"),
    )


def overlapping_subscriptions(
    fact_subscriptions: DataFrame, rule: ChurnRule
) -> DataFrame:
    """Find customers with concurrent subscriptions, up to the analysis date.

    A sweep line over start and end events keeps a running count of active subscriptions,
    which avoids a self-join.
    """
    analysis_date = date_literal(rule.analysis_date)
    endpoints = explode_records(
        {"day": F.col("first_day"), "change": F.lit(1)},
        {"day": F.date_add(F.least("last_day", analysis_date), 1), "change": F.lit(-1)},
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    intervals = (
        get_coverage_periods(fact_subscriptions)
        .filter(F.col("first_day") <= analysis_date)
        .select("customer_id", endpoints)
        .groupBy("customer_id", "day")
        .agg(F.sum("change").alias("change"))
        .withColumn("held", F.sum("change").over(customer_window))
        .withColumn("until", F.lead("day").over(customer_window))
    )
    return (
        intervals.filter("held > 1")
        .groupBy("customer_id")
        .agg(
            F.min("day").alias("first_overlap_day"),
            F.date_sub(F.max("until"), 1).alias("last_overlap_day"),
            F.sum(F.datediff("until", "day")).alias("overlap_days"),
            F.max("held").alias("peak_subscriptions"),
        )
    )


def _merge_coverage_intervals(fact_subscriptions: DataFrame) -> DataFrame:
    """Merge subscriptions into contiguous intervals from ``day`` to ``covered_through``."""
    periods = get_coverage_periods(fact_subscriptions).select(
        "customer_id", "first_day", "last_day"
    )
    merged = merge_intervals(periods, "customer_id", max_gap_days=1)
    return merged.selectExpr(
        "customer_id", "first_day AS day", "last_day AS covered_through"
    )
