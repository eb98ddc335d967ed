"""Datasets for the five business questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.decimals import PERCENT_TYPE, percent, ratio
from lapsewise.reports.measures import churn_segment, build_measures

AT_RISK_CUSTOMER_LIMIT = 20


def channel_loyalty(profiles: DataFrame) -> DataFrame:
    """Aggregate tenure, churn and lifetime value by marketing channel, lowest churn rate first."""
    measures = build_measures(
        total_customers="customers",
        avg_tenure_days="tenure",
        churn_rate_pct="churn_pct",
        avg_lifetime_value="lifetime_value",
    )
    by_channel = profiles.groupBy(F.col("marketing_channel_clean").alias("channel"))
    return by_channel.agg(*measures).orderBy("churn_rate_pct", "channel")


def churned_vs_retained(features: DataFrame) -> DataFrame:
    """Average customer features by churn segment, retained customers first."""
    measures = build_measures(
        customers="customers",
        avg_tenure_days="tenure",
        avg_monthly_fee="monthly_fee",
        avg_lifetime_value="lifetime_value",
        avg_late_pmt_pct="late_pct",
        avg_daily_minutes="daily_minutes",
        avg_usage_days="usage_days",
        mobile_pct="mobile_pct",
    )
    return features.groupBy(churn_segment()).agg(*measures).orderBy(F.desc("segment"))


def student_churn(profiles: DataFrame) -> DataFrame:
    """Aggregate churn, monthly fee and daily usage by student status, highest churn rate first."""
    measures = build_measures(
        total_customers="customers",
        churned_customers="churned",
        churn_rate_pct="churn_pct",
        avg_monthly_fee="monthly_fee",
        avg_daily_minutes="daily_minutes",
    )
    by_status = profiles.groupBy(F.col("is_student_clean").alias("student_status"))
    return by_status.agg(*measures).orderBy(F.desc("churn_rate_pct"), "student_status")


def with_growth(monthly_revenue: DataFrame) -> DataFrame:
    """Add revenue change and growth columns relative to the previous month present in the data.

    The denominator is clamped to at least 1, so growth is defined after a zero-revenue month. An
    unpartitioned window is safe because there is only one row per month.
    """
    prev_revenue = F.lag("revenue").over(Window.orderBy("month"))
    change = F.col("revenue") - F.col("prev_month_revenue")
    growth = percent(
        change, F.greatest("prev_month_revenue", F.lit(1)), "decimal(22,1)"
    )
    return monthly_revenue.withColumn("prev_month_revenue", prev_revenue).withColumns(
        {"revenue_change": change, "mom_growth_pct": growth}
    )


def revenue_trend(monthly_revenue: DataFrame) -> DataFrame:
    """Return monthly revenue, average payment amount and month-over-month change."""
    avg_payment = ratio("revenue", "payment_count", "decimal(10,2)").alias(
        "avg_payment_amount"
    )
    trend = with_growth(monthly_revenue).select(
        "month",
        "revenue",
        "payment_count",
        avg_payment,
        "revenue_change",
        "mom_growth_pct",
    )
    return trend.orderBy("month")


def current_customers(features: DataFrame) -> DataFrame:
    """Filter to customers who have not churned and have an active subscription."""
    return features.filter("churned = 0 AND has_active_subscription = 1")


def at_risk_customers(
    profiles: DataFrame, limit: int = AT_RISK_CUSTOMER_LIMIT
) -> DataFrame:
    """Return top current customers by lowest usage, highest late payment rate, shortest tenure."""
    ranked_customers = current_customers(profiles).orderBy(
        "avg_minutes_per_active_day",
        F.desc("late_payment_rate"),
        "tenure_days",
        "customer_id",
    )
    return ranked_customers.limit(limit).select(
        "customer_id",
        F.col("plan_type_clean").alias("plan"),
        F.col("country_clean").alias("country"),
        "tenure_days",
        "avg_minutes_per_active_day",
        "usage_days_count",
        (F.col("late_payment_rate") * 100).cast(PERCENT_TYPE).alias("late_pmt_pct"),
        "has_active_subscription",
        F.col("total_payments_amount").alias("lifetime_value"),
    )
