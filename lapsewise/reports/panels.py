"""Datasets for the eight dashboard panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.decimals import PERCENT_TYPE, percent, ratio
from lapsewise.functions.vocabularies import CANCELLED_STATUSES
from lapsewise.reports.measures import churn_segment, build_measures
from lapsewise.reports.questions import with_growth


def scorecard(features: DataFrame) -> DataFrame:
    """Aggregate all customers into a single row of KPIs."""
    measures = build_measures(
        total_customers="customers",
        total_churned="churned",
        total_retained="retained",
        overall_churn_rate_pct="churn_pct",
        avg_tenure_days="tenure",
        avg_lifetime_value="lifetime_value",
        avg_monthly_fee="monthly_fee",
    )
    return features.agg(*measures)


def churn_by_segment(churn_rates: DataFrame, segment_col: str) -> DataFrame:
    """Return each segment's churn rate as a percentage, highest first.

    The percentage is derived from the stored four-decimal rate, so the panel matches the KPI table.
    """
    return churn_rates.orderBy(F.desc("churn_rate"), segment_col).select(
        F.col(segment_col).alias(segment_col.removesuffix("_clean")),
        "customers",
        "churned_customers",
        (F.col("churn_rate") * 100).cast(PERCENT_TYPE).alias("churn_rate_pct"),
    )


def revenue_trend(monthly_revenue: DataFrame) -> DataFrame:
    """Return monthly revenue with previous-month revenue and month-over-month growth."""
    columns = (
        "month",
        "revenue",
        "payment_count",
        "prev_month_revenue",
        "mom_growth_pct",
    )
    return with_growth(monthly_revenue).select(*columns).orderBy("month")


def engagement(usage_summary: DataFrame) -> DataFrame:
    """Return monthly active customers with total and per-customer usage minutes."""
    avg_minutes = ratio("total_minutes_used", "active_customers", "decimal(20,1)")
    monthly_usage = usage_summary.select(
        "month", "active_customers", "total_minutes_used"
    )
    return monthly_usage.withColumn("avg_minutes_per_customer", avg_minutes).orderBy(
        "month"
    )


def channel_performance(profiles: DataFrame) -> DataFrame:
    """Aggregate acquisition, churn and value metrics by marketing channel, most customers first."""
    measures = build_measures(
        customers_acquired="customers",
        churned="churned",
        churn_rate_pct="churn_pct",
        avg_lifetime_value="lifetime_value",
        avg_monthly_fee="monthly_fee",
    )
    by_channel = profiles.groupBy(F.col("marketing_channel_clean").alias("channel"))
    return by_channel.agg(*measures).orderBy(F.desc("customers_acquired"), "channel")


def segment_profile(features: DataFrame) -> DataFrame:
    """Aggregate customer features by churn segment, retained customers first."""
    measures = build_measures(
        customers="customers",
        avg_tenure_days="tenure",
        avg_subscriptions="subscriptions",
        avg_monthly_fee="monthly_fee",
        avg_lifetime_value="lifetime_value",
        avg_late_pmt_pct="late_pct",
        avg_daily_minutes="daily_minutes",
        avg_active_days="usage_days",
        mobile_pct="mobile_pct",
    )
    return features.groupBy(churn_segment()).agg(*measures).orderBy(F.desc("segment"))


def cancellation_reasons(fact_subscriptions: DataFrame) -> DataFrame:
    """Return each reason's share of cancellations with a known reason, most frequent first."""
    reason = F.col("cancellation_reason_clean")
    is_cancelled = F.col("status_clean").isin(*CANCELLED_STATUSES)
    cancellations = fact_subscriptions.filter(is_cancelled & (reason != "unknown"))
    counts = cancellations.groupBy(reason.alias("reason")).agg(
        F.count("*").alias("occurrences")
    )
    share = percent("occurrences", F.sum("occurrences").over(Window.partitionBy()))
    return counts.withColumn("pct_of_cancellations", share).orderBy(
        F.desc("occurrences"), "reason"
    )
