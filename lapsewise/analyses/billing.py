"""Revenue breakdown by currency and payment method, and payment-to-subscription matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.analyses.lifecycle import get_coverage_periods
from lapsewise.functions.dates import month_start
from lapsewise.functions.decimals import sum_or_zero
from lapsewise.operators.joins import ROWS_PER_SLICE, salted_join

_METHODS = ("credit_card", "paypal", "bank_transfer", "other", "unknown")
# Range join bucket size: a payment is compared only with its customer's intervals in that bucket.
_BUCKET_DAYS = 256


def revenue_by_currency(payments: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by currency, without conversion, split by payment method."""
    method = F.col("payment_method_clean")
    is_late = F.col("late_payment_flag_clean") == "TRUE"
    dated = payments.filter("payment_date_clean IS NOT NULL")
    return dated.groupBy(
        month_start("payment_date_clean").alias("month"), "currency_clean"
    ).agg(
        F.count("*").alias("payment_count"),
        sum_or_zero("amount_clean").alias("revenue"),
        *(
            sum_or_zero("amount_clean", method == name).alias(f"{name}_revenue")
            for name in _METHODS
        ),
        sum_or_zero("amount_clean", is_late).alias("late_revenue"),
    )


def match_payments_to_subscriptions(
    fact_payments: DataFrame,
    fact_subscriptions: DataFrame,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Match each payment to the subscription active on its date, or the most recently ended one.

    Joining on the customer alone would cause a row explosion for large accounts. Subscriptions
    are first resolved into non-overlapping intervals, so each date has at most one match.
    """
    payments = fact_payments.withColumn(
        "day", _day_number("payment_date_clean")
    ).withColumn("block", F.expr(f"coalesce(day div {_BUCKET_DAYS}, -1)"))
    payment_ranges = (
        payments.filter("day IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.min("block").alias("first_paid"), F.max("block").alias("last_paid"))
    )
    first_bucket = F.expr(f"greatest(from_day div {_BUCKET_DAYS}, first_paid)")
    last_bucket = F.expr(f"least(through_day div {_BUCKET_DAYS}, last_paid)")
    buckets = F.when(first_bucket <= last_bucket, F.sequence(first_bucket, last_bucket))
    intervals = (
        build_subscription_timeline(fact_subscriptions)
        .join(payment_ranges, "customer_id")
        .withColumn("block", F.explode(buckets))
    )
    matched = salted_join(
        payments,
        intervals,
        ["customer_id", "block"],
        spread_by="payment_id",
        how="left",
        condition=F.expr("day BETWEEN from_day AND through_day"),
        rows_per_slice=rows_per_slice,
    )
    return matched.selectExpr(
        "payment_id",
        "customer_id",
        "coalesce(match_kind, if(day IS NULL, 'undated', 'none')) AS match_kind",
        "subscription_id",
        "amount_clean - monthly_fee_clean AS fee_difference",
    )


def build_subscription_timeline(fact_subscriptions: DataFrame) -> DataFrame:
    """Split each customer's timeline into intervals with a single billable subscription.

    Each interval gets the active subscription with the latest start ('covered') or, if none is
    active, the most recently ended one ('after_end'). Ties go to the highest id. ``from_day``
    and ``through_day`` are inclusive bounds, expressed as day numbers.

    This is a centred interval tree, evaluated with window functions. A subscription's ``level``
    is the highest bit in which its start and exclusive end differ. With blocks of 2^level days,
    it covers a suffix of one block and a prefix of the next, so running maxima within each
    block find the latest subscription active on a given day. There is at most one row per
    customer, day and level, regardless of the number of subscriptions.
    """
    intervals = get_coverage_periods(fact_subscriptions).select(
        "customer_id",
        _day_number("first_day").alias("start"),
        (_day_number("last_day") + 1).alias("stop"),
        F.struct("first_day", "subscription_id", "monthly_fee_clean").alias("by_start"),
        F.struct("subscription_id", "monthly_fee_clean").alias("by_id"),
    )
    endpoints = intervals.selectExpr(
        "customer_id",
        "length(bin(start ^ stop)) - 1 AS level",
        "stack(2, start, by_start, NULL, NULL, stop, NULL, by_start, by_id)"
        " AS (day, opens, closes, ended)",
    )
    change_points = endpoints.groupBy("customer_id", "level", "day").agg(
        *(F.max(column).alias(column) for column in ("opens", "closes", "ended"))
    )

    # Probe each change point at every tree level present for the customer.
    customer_window = Window.partitionBy("customer_id")
    with_levels = change_points.withColumn(
        "levels", F.collect_set("level").over(customer_window)
    )
    probes = with_levels.withColumn("probed", F.explode("levels"))
    block_window = Window.partitionBy(
        "customer_id", "probed", F.expr("shiftright(day, probed)")
    )
    prefix_window = block_window.orderBy("day")
    suffix_window = block_window.orderBy(F.desc("day")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    active_subscription = F.greatest(
        F.max(F.expr("if(level = probed, opens, NULL)")).over(prefix_window),
        F.max(F.expr("if(level = probed, closes, NULL)")).over(suffix_window),
    )
    interval_starts = (
        probes.withColumn("covering", active_subscription)
        .groupBy("customer_id", "day")
        .agg(F.max("covering").alias("covering"), F.max("ended").alias("ended"))
    )

    # At the start of a coverage gap, ``ended`` already holds the most recently ended subscription.
    next_change = F.lead("day", default=2**31 - 1).over(customer_window.orderBy("day"))
    return interval_starts.withColumn("through_day", next_change - 1).selectExpr(
        "customer_id",
        "day AS from_day",
        "through_day",
        "if(covering IS NULL, 'after_end', 'covered') AS match_kind",
        *(
            f"if(covering IS NULL, ended.{column}, covering.{column}) AS {column}"
            for column in ("subscription_id", "monthly_fee_clean")
        ),
    )


def _day_number(date_col: str) -> Column:
    return F.expr(f"datediff({date_col}, DATE '0001-01-01')")
