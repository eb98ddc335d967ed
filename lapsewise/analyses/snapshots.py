"""Point-in-time subscriber snapshots with outcome labels.

Unlike the feature table, snapshot features use no facts dated after the cutoff, so churn
signals can be evaluated and models trained without data leakage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.analyses.lifecycle import get_coverage_periods
from lapsewise.functions.dates import date_literal
from lapsewise.functions.decimals import ratio, sum_or_zero
from lapsewise.plans import tables
from lapsewise.plans.core import merge_usage_days
from lapsewise.plans.model import Model
from lapsewise.sources.warehouse import Table, Warehouse

CUSTOMER_SNAPSHOTS = Table(
    "analytics",
    "customer_snapshots",
    key=("cutoff", "customer_id"),
    partition_by="int(replace(cutoff, '-'))",
    distribution="none",
)
CUTOFFS = (date(2025, 7, 1), date(2026, 1, 1))
SNAPSHOT_FEATURES = (
    "tenure_days",
    "monthly_fee",
    "late_payment_rate",
    "paid_90d",
    "usage_days_90d",
    "usage_days_30d",
    "minutes_30d",
)
# A subscriber has lapsed if no subscription overlaps this window, given in days after the cutoff.
LAPSE_WINDOW_START_DAY = 90
OUTCOME_DAYS = 120


def customer_snapshots(model: Model, cutoffs: Sequence[date] = CUTOFFS) -> DataFrame:
    """Return one row per cutoff and known customer with an active subscription on that date."""
    cutoffs = sorted(set(cutoffs))
    join_keys = list(CUSTOMER_SNAPSHOTS.key)
    snapshots = (
        _build_subscription_features(model[tables.FACT_SUBSCRIPTIONS], cutoffs)
        .join(
            _build_payment_features(model.payments_with("payment_date_clean"), cutoffs),
            join_keys,
            "left",
        )
        .join(_build_usage_features(model, cutoffs), join_keys, "left")
        .join(model.customers, "customer_id")
        .withColumn("tenure_days", F.datediff("cutoff", "signup_date_clean"))
    )
    return snapshots.select(
        *join_keys, *SNAPSHOT_FEATURES, "lapsed", "paid_next"
    ).fillna(0)


def store_snapshots(
    warehouse: Warehouse, model: Model, cutoffs: Sequence[date]
) -> DataFrame:
    """Overwrite only the partitions for the given cutoffs and return their stored rows."""
    partitions = sorted({str(int(cutoff.strftime("%Y%m%d"))) for cutoff in cutoffs})
    snapshots = customer_snapshots(model, cutoffs)
    warehouse.publish(warehouse.stage(CUSTOMER_SNAPSHOTS, snapshots, partitions))
    return warehouse.read(CUSTOMER_SNAPSHOTS, partitions)


def _expand_by_cutoff(
    df: DataFrame, cutoffs: Sequence[date], **date_columns: str
) -> DataFrame:
    """Repeat each row per ``cutoff`` and add each date column's offset from it in days."""
    exploded = df.withColumn("cutoff", F.explode(F.array(*map(date_literal, cutoffs))))
    return exploded.withColumns(
        {name: F.datediff(column, "cutoff") for name, column in date_columns.items()}
    )


def _build_subscription_features(
    fact_subscriptions: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    coverage_periods = get_coverage_periods(fact_subscriptions)
    periods = _expand_by_cutoff(
        coverage_periods, cutoffs, opens="first_day", ends="last_day"
    )
    active_at_cutoff = F.expr("opens <= 0 AND ends >= 0")
    overlaps_lapse_window = F.expr(
        f"opens <= {OUTCOME_DAYS} AND ends >= {LAPSE_WINDOW_START_DAY}"
    )
    grouped = periods.filter(active_at_cutoff | overlaps_lapse_window).groupBy(
        "cutoff", "customer_id"
    )
    return grouped.agg(
        F.bool_or(active_at_cutoff).alias("subscribed"),
        sum_or_zero("monthly_fee_clean", active_at_cutoff).alias("monthly_fee"),
        (~F.bool_or(overlaps_lapse_window)).cast("int").alias("lapsed"),
    ).filter("subscribed")


def _build_payment_features(payments: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    payments_by_cutoff = _expand_by_cutoff(
        payments, cutoffs, day="payment_date_clean"
    ).filter(f"day <= {OUTCOME_DAYS}")
    late_count = F.expr("count_if(day <= 0 AND late_payment_flag_clean = 'TRUE')")
    return payments_by_cutoff.groupBy("cutoff", "customer_id").agg(
        ratio(late_count, F.expr("count_if(day <= 0)")).alias("late_payment_rate"),
        sum_or_zero("amount_clean", F.expr("day > -90 AND day <= 0")).alias("paid_90d"),
        sum_or_zero("amount_clean", F.expr("day > 0")).alias("paid_next"),
    )


def _build_usage_features(model: Model, cutoffs: Sequence[date]) -> DataFrame:
    usage = model.usage_within(
        *((cutoff - timedelta(89), cutoff) for cutoff in cutoffs)
    )
    daily_usage = (
        usage
        if model.warehouse.has(tables.FACT_USAGE_DAILY)
        else merge_usage_days(usage)
    )
    usage_by_cutoff = _expand_by_cutoff(daily_usage, cutoffs, day="usage_date_clean")
    return (
        usage_by_cutoff.filter("day > -90 AND day <= 0")
        .groupBy("cutoff", "customer_id")
        .agg(
            F.count("*").alias("usage_days_90d"),
            F.expr("count_if(day > -30)").alias("usage_days_30d"),
            F.expr("sum(minutes_used_clean) FILTER (WHERE day > -30)").alias(
                "minutes_30d"
            ),
        )
    )
