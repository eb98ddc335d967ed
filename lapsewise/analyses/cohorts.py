"""Monthly signup cohort metrics, up to and including the month of the analysis date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.dates import date_literal, month_number, month_start
from lapsewise.functions.decimals import TOTAL_TYPE, ratio


def cohort_retention(
    customers: DataFrame, usage: DataFrame, end_date: date | None
) -> DataFrame:
    """Compute the share of each cohort that was active in each month since signup."""
    months = usage.select(
        "customer_id", month_number("usage_date_clean").alias("month")
    ).distinct()
    grid = _aggregate_by_cohort_month(
        customers, [], months.withColumn("amount", F.lit(1)), end_date
    )
    active_counts = grid.withColumnRenamed("amount", "active_customers")
    return active_counts.withColumn(
        "retention_rate", ratio("active_customers", "cohort_size")
    )


def cohort_lifetime_value(
    customers: DataFrame, payments: DataFrame, end_date: date | None
) -> DataFrame:
    """Compute cumulative revenue per acquired customer by channel and cohort."""
    month = month_number("payment_date_clean").alias("month")
    revenue = payments.groupBy("customer_id", month).agg(
        F.sum("amount_clean").alias("amount")
    )
    with_channel = customers.withColumnRenamed("marketing_channel_clean", "channel")
    cohort_window = Window.partitionBy("channel", "cohort_month").orderBy(
        "months_since_signup"
    )
    return (
        _aggregate_by_cohort_month(with_channel, ["channel"], revenue, end_date)
        .withColumn("revenue", F.col("amount").cast(TOTAL_TYPE))
        .withColumn(
            "cumulative_revenue", F.sum("revenue").over(cohort_window).cast(TOTAL_TYPE)
        )
        .withColumn(
            "value_per_customer", ratio("cumulative_revenue", "cohort_size", TOTAL_TYPE)
        )
        .drop("amount")
    )


def _aggregate_by_cohort_month(
    customers: DataFrame,
    segment_cols: list[str],
    monthly_amounts: DataFrame,
    end_date: date | None,
) -> DataFrame:
    """Sum per-customer ``amount`` by cohort and ``month``, filling missing months with 0."""
    cohort_keys = [*segment_cols, "cohort_month"]
    members = customers.withColumn("cohort_month", month_start("signup_date_clean"))
    signup_month = month_number("cohort_month")
    age_months = month_number(date_literal(end_date)) - signup_month
    sizes = (
        members.groupBy(*cohort_keys)
        .agg(F.count("*").alias("cohort_size"))
        .filter(age_months >= 0)
    )
    grid = sizes.withColumn(
        "months_since_signup", F.explode(F.sequence(F.lit(0), age_months))
    )
    amounts = (
        monthly_amounts.join(members, "customer_id")
        .groupBy(
            *cohort_keys, (F.col("month") - signup_month).alias("months_since_signup")
        )
        .agg(F.sum("amount").alias("amount"))
    )
    return grid.join(amounts, [*cohort_keys, "months_since_signup"], "left").fillna(
        0, "amount"
    )
