"""Distinct counts, intersections, quantiles and heavy hitters from Spark's mergeable sketches.

Each task partially aggregates its own rows, so only sketches are shuffled and shared accounts
do not cause data skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.dates import month_start
from lapsewise.operators.frames import explode_records
from lapsewise.operators.spreading import spread
from lapsewise.sources.warehouse import Table

DAILY_CUSTOMER_SKETCHES = Table("analytics", "daily_customer_sketches", ("usage_date",))

# Sketches with 2^14 entries have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Tracking this many accounts per month keeps each overestimate below 0.1% of the month's records.
MAX_TRACKED_ACCOUNTS = 3000
HEAVY_HITTER_PERCENT = 1


def daily_customer_sketches(usage_df: DataFrame) -> DataFrame:
    """Return each day's exact ``record_count`` and a HyperLogLog sketch of its ``customers``."""
    return usage_df.groupBy(F.col("usage_date_clean").alias("usage_date")).agg(
        F.count("*").alias("record_count"),
        F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("customers"),
    )


def active_customers_by_period(daily_sketches_df: DataFrame) -> DataFrame:
    """Estimate active customers per day, month, quarter and year by merging daily sketches."""
    starts = {"day": F.col("usage_date")}
    starts |= {
        grain: F.trunc("usage_date", grain) for grain in ("month", "quarter", "year")
    }
    periods = explode_records(
        *({"grain": F.lit(g), "period_start": start} for g, start in starts.items())
    )
    return (
        daily_sketches_df.select("record_count", "customers", periods)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "active_customers"
            ),
        )
    )


def returning_customers(usage_df: DataFrame, horizon_months: int = 12) -> DataFrame:
    """Estimate each month's customer overlap with each of the next ``horizon_months`` months."""
    monthly_df = usage_df.groupBy(month_start("usage_date_clean").alias("month")).agg(
        F.theta_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("customers")
    )
    earlier_df = monthly_df.withColumn(
        "months_apart", F.expr(f"explode(sequence(1, {horizon_months}))")
    )
    later_df = monthly_df.selectExpr(
        "month AS later_month", "customers AS later_customers"
    )
    overlap = F.theta_sketch_estimate(
        F.theta_intersection("customers", "later_customers")
    )
    pairs_df = earlier_df.join(
        later_df, F.add_months("month", "months_apart") == F.col("later_month")
    )
    returning_count = overlap.alias("returning_customers")
    return pairs_df.select("month", "later_month", "months_apart", returning_count)


def usage_quantiles(
    customers: DataFrame, fact_usage_daily: DataFrame, max_row_count: int | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of daily minutes per plan and month.

    ``max_row_count`` is an upper bound on the fact table's row count. Passing it avoids running
    a count to size the partitions.
    """
    row_count = fact_usage_daily.count() if max_row_count is None else max_row_count
    minutes = F.col("minutes_used_clean")
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        minutes, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    daily_df = spread(
        fact_usage_daily.filter(minutes.isNotNull()), row_count, "customer_id"
    )
    daily_df = daily_df.join(spread(customers, row_count, "customer_id"), "customer_id")
    return daily_df.groupBy(
        "plan_type_clean", month_start("usage_date_clean").alias("month")
    ).agg(
        F.count("*").alias("usage_days"),
        F.max(minutes).alias("max_minutes"),
        *(estimates[i].alias(f"p{p}_minutes") for i, p in enumerate(percentiles)),
    )


def heavy_hitter_accounts(usage_df: DataFrame) -> DataFrame:
    """Return the accounts with at least 1% of a month's records.

    The sketch never underestimates, so there are no false negatives. Accounts just below the
    threshold may appear as false positives.
    """
    # Use twice the number of accounts that can reach the threshold, to allow for false positives.
    top_k = 2 * 100 // HEAVY_HITTER_PERCENT
    monthly_df = usage_df.groupBy(month_start("usage_date_clean").alias("month")).agg(
        F.count("*").alias("month_records"),
        F.expr(f"approx_top_k(customer_id, {top_k}, {MAX_TRACKED_ACCOUNTS})").alias(
            "largest"
        ),
    )
    accounts_df = monthly_df.selectExpr(
        "*", "inline(largest) AS (customer_id, estimated_records)"
    )
    heavy_hitters_df = accounts_df.filter(
        f"100 * estimated_records >= {HEAVY_HITTER_PERCENT} * month_records"
    )
    return heavy_hitters_df.select(
        "month", "customer_id", "month_records", "estimated_records"
    )
