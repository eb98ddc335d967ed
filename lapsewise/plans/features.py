"""Per-customer features: tenure, subscriptions, spending and engagement.

Each fact table is aggregated to one row per customer before any join. This prevents join fan-out,
and skewed keys such as shared accounts are partially aggregated before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions import bitmaps
from lapsewise.functions.dates import date_literal
from lapsewise.functions.decimals import TOTAL_TYPE, ratio

FEATURES = (
    "tenure_days",
    "has_active_subscription",
    "subscription_count",
    "avg_monthly_fee",
    "total_payments_amount",
    "payment_count",
    "late_payment_rate",
    "usage_days_count",
    "total_minutes_used",
    "avg_minutes_per_active_day",
    "mobile_user_share",
)


def build_subscription_features(
    fact_subscriptions: DataFrame, analysis_date: date | None
) -> DataFrame:
    """Compute each customer's active subscription flag, subscription count and average fee."""
    end_date = F.col("end_date_clean")
    is_active = end_date.isNull() | (end_date >= date_literal(analysis_date))
    # Use a single division of whole numbers so that equal averages always give the same double.
    total_cents = (F.sum("monthly_fee_clean") * 100).cast("double")
    return fact_subscriptions.groupBy("customer_id").agg(
        (F.count_if(is_active) > 0).cast("int").alias("has_active_subscription"),
        F.count("*").alias("subscription_count"),
        F.try_divide(total_cents, F.count("monthly_fee_clean") * 100).alias(
            "avg_monthly_fee"
        ),
    )


def payment_features(payments: DataFrame) -> DataFrame:
    """Compute each customer's total paid across currencies, payment count and late payment rate."""
    late_count = F.count_if(F.col("late_payment_flag_clean") == "TRUE")
    return payments.groupBy("customer_id").agg(
        F.sum("amount_clean").alias("total_payments_amount"),
        F.count("*").alias("payment_count"),
        ratio(late_count, F.count("*")).alias("late_payment_rate"),
    )


def usage_features(fact_usage_daily: DataFrame) -> DataFrame:
    """Compute usage days and minutes per customer. Days without minutes count in both ratios."""
    mobile_days = F.count_if(F.col("is_mobile_user_clean") == "TRUE")
    return _aggregate_usage_by_customer(fact_usage_daily, F.count("*"), mobile_days)


def build_usage_features_from_records(records: DataFrame) -> DataFrame:
    """Compute ``usage_features`` without first aggregating the records to one row per day."""
    epoch_day = F.unix_date("usage_date_clean")
    mobile_flag = F.col("is_mobile_user_clean")
    bitmaps_df = records.groupBy("customer_id", bitmaps.block(epoch_day)).agg(
        bitmaps.bitmask_agg(epoch_day).alias("used"),
        bitmaps.bitmask_agg(epoch_day, mobile_flag == "TRUE").alias("mobile"),
        bitmaps.bitmask_agg(epoch_day, mobile_flag == "UNKNOWN").alias("in_doubt"),
        F.sum("minutes_used_clean").alias("minutes_used_clean"),
    )
    mobile_days = F.expr("sum(bit_count(mobile & ~in_doubt))")
    return _aggregate_usage_by_customer(
        bitmaps_df, F.sum(F.bit_count("used")), mobile_days
    )


def build_customer_profiles(
    dim_customer: DataFrame, analysis_date: date | None, *feature_sets: DataFrame
) -> DataFrame:
    """Add tenure and the given feature sets to the dimension, filling null features with 0.

    Tenure runs to the analysis date even after churn, and facts are not cut off at that date.
    For point-in-time features without data leakage, see ``lapsewise.analyses.snapshots``.
    """
    analysis_date_lit = date_literal(analysis_date)
    profiles = dim_customer.withColumns(
        {
            "analysis_date": analysis_date_lit,
            "tenure_days": F.datediff(analysis_date_lit, "signup_date_clean"),
        }
    )
    for features in feature_sets:
        profiles = profiles.join(features, "customer_id", "left")
    return profiles.fillna(
        0, [column for column in profiles.columns if column in FEATURES]
    )


def customer_features(profiles: DataFrame) -> DataFrame:
    """Select the churn label and all eleven features, excluding customer attributes."""
    return profiles.select(
        "customer_id", "churned", "churn_date", "analysis_date", *FEATURES
    )


def _aggregate_usage_by_customer(
    usage: DataFrame, active_days: Column, mobile_days: Column
) -> DataFrame:
    total_minutes = F.sum("minutes_used_clean")
    return usage.groupBy("customer_id").agg(
        active_days.alias("usage_days_count"),
        total_minutes.alias("total_minutes_used"),
        ratio(total_minutes, active_days, TOTAL_TYPE).alias(
            "avg_minutes_per_active_day"
        ),
        ratio(mobile_days, active_days).alias("mobile_user_share"),
    )
