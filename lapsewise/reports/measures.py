"""Shared definitions of the aggregate customer measures used in reports.

Means weight customers equally and include missing feature values that were filled with 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewise.functions.decimals import (
    PERCENT_TYPE,
    TOTAL_TYPE,
    mean,
    mean_of_quotients,
    percent,
)

_MEASURES: dict[str, Callable[[], Column]] = {
    "customers": lambda: F.count("*"),
    "churned": lambda: F.sum("churned"),
    "retained": lambda: F.count("*") - F.sum("churned"),
    "churn_pct": lambda: percent(F.sum("churned"), F.count("*")),
    "tenure": lambda: mean("tenure_days", "decimal(10,0)"),
    "subscriptions": lambda: mean("subscription_count", "decimal(20,1)"),
    "monthly_fee": lambda: mean_of_quotients("avg_monthly_fee", "decimal(10,2)"),
    "lifetime_value": lambda: mean("total_payments_amount", TOTAL_TYPE),
    "late_pct": lambda: percent(F.sum("late_payment_rate"), F.count("*"), PERCENT_TYPE),
    "daily_minutes": lambda: mean("avg_minutes_per_active_day", "decimal(20,1)"),
    "usage_days": lambda: mean("usage_days_count", "decimal(10,0)"),
    "mobile_pct": lambda: percent(
        F.sum("mobile_user_share"), F.count("*"), PERCENT_TYPE
    ),
}


def build_measures(**columns: str) -> list[Column]:
    """Build aggregate expressions over customer features from ``output_column="measure"`` pairs."""
    return [_MEASURES[measure]().alias(name) for name, measure in columns.items()]


def churn_segment() -> Column:
    """Return a ``segment`` column labelling each customer 'Churned' or 'Retained'."""
    return F.expr("if(churned = 1, 'Churned', 'Retained')").alias("segment")
