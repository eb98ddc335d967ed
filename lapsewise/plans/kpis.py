"""KPI tables: churn per segment, and revenue and usage per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.dates import month_start
from lapsewise.functions.decimals import ratio


def count_churn_by_segment(customers: DataFrame, *segment_cols: str) -> DataFrame:
    """Count ``customers`` and ``churned_customers``, grouped by the segment columns."""
    return customers.groupBy(*segment_cols).agg(
        F.count("*").alias("customers"), F.sum("churned").alias("churned_customers")
    )


def with_churn_rate(counts_df: DataFrame) -> DataFrame:
    """Add ``churn_rate`` (four decimals) to counts with the ``count_churn_by_segment`` schema."""
    return counts_df.withColumn("churn_rate", ratio("churned_customers", "customers"))


def compute_churn_rate_by(dim_customer: DataFrame, segment_col: str) -> DataFrame:
    """Return the customer count, churned count and churn rate per value of ``segment_col``."""
    return with_churn_rate(count_churn_by_segment(dim_customer, segment_col))


def monthly_revenue(payments: DataFrame) -> DataFrame:
    """Return monthly revenue and payment counts. Amounts are summed without currency conversion."""
    dated_df = payments.filter("payment_date_clean IS NOT NULL")
    return dated_df.groupBy(month_start("payment_date_clean").alias("month")).agg(
        F.sum("amount_clean").alias("revenue"), F.count("*").alias("payment_count")
    )


def usage_summary(usage: DataFrame) -> DataFrame:
    """Aggregate records or daily rows into monthly minutes and exact active customer counts."""
    return usage.groupBy(month_start("usage_date_clean").alias("month")).agg(
        F.sum("minutes_used_clean").alias("total_minutes_used"),
        F.count_distinct("customer_id").alias("active_customers"),
    )
