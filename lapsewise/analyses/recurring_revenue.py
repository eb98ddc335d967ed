"""Monthly recurring revenue (MRR): total fees of subscriptions active on the last day of a month.

No grace period applies. Rows are generated only for months in which a customer's fees change, so
the cost does not grow with subscription duration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.analyses.lifecycle import (
    accumulate_by_month_end,
    get_coverage_periods,
    last_complete_month,
)
from lapsewise.functions.dates import month_number
from lapsewise.functions.decimals import TOTAL_TYPE, ratio
from lapsewise.operators.frames import explode_records
from lapsewise.plans.labels import ChurnRule

RETENTION_MONTHS = 12

_MRR_MOVEMENT_EXPRS = {
    "new_mrr": "before = 0 AND NOT paid_earlier",
    "reactivated_mrr": "before = 0 AND paid_earlier",
    "expansion_mrr": "before > 0 AND after > before",
    "contraction_mrr": "after > 0 AND after < before",
    "lost_mrr": "after = 0",
}
_MRR_RETENTION_EXPRS = {
    "starting_mrr": "earlier",
    "gross_retained_mrr": "least(earlier, now)",
    "net_retained_mrr": "if(earlier > 0, now, 0)",
}


def mrr_movements(fact_subscriptions: DataFrame, rule: ChurnRule) -> DataFrame:
    """Return MRR at each month end, with its change broken down by movement type."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    running_mrr = F.sum("mrr").over(customer_window)
    customer_mrr = _compute_mrr_deltas(fact_subscriptions, rule).withColumns(
        {
            "after": running_mrr,
            "before": running_mrr - F.col("mrr"),
            "paid_earlier": F.count_if(F.col("mrr") != 0).over(customer_window) > 1,
        }
    )
    movements = customer_mrr.selectExpr(
        "month",
        "mrr",
        *(
            f"if({condition}, abs(mrr), 0) AS {name}"
            for name, condition in _MRR_MOVEMENT_EXPRS.items()
        ),
    )
    return _cast_amounts_to_total_type(
        accumulate_by_month_end(movements, ["mrr"], rule)
    )


def net_revenue_retention(
    fact_subscriptions: DataFrame, rule: ChurnRule, months: int = RETENTION_MONTHS
) -> DataFrame:
    """Return gross and net revenue retention at each month end, relative to ``months`` earlier.

    Net retention counts all current MRR from customers who were paying at the start of the period,
    so expansion can push it above 1. Gross retention caps each customer at their starting MRR.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    month = F.col("month")
    mrr_delta = F.col("mrr")
    zero = F.lit(0)
    current_and_lagged = explode_records(
        {"month": month, "now": mrr_delta, "earlier": zero},
        {"month": month + months, "now": zero, "earlier": mrr_delta},
    )
    mrr_deltas = _compute_mrr_deltas(fact_subscriptions, rule).select(
        "customer_id", current_and_lagged
    )
    customer_mrr = mrr_deltas.withColumns(
        {c: F.sum(c).over(customer_window) for c in ("now", "earlier")}
    )
    retention_deltas = customer_mrr.select(
        "month",
        *(
            (F.expr(expr) - F.lag(F.expr(expr), default=0).over(customer_window)).alias(
                name
            )
            for name, expr in _MRR_RETENTION_EXPRS.items()
        ),
    )
    history = _cast_amounts_to_total_type(
        accumulate_by_month_end(retention_deltas, list(_MRR_RETENTION_EXPRS), rule)
    ).filter("starting_mrr > 0")
    return history.withColumns(
        {
            "gross_retention": ratio("gross_retained_mrr", "starting_mrr"),
            "net_retention": ratio("net_retained_mrr", "starting_mrr", "decimal(24,4)"),
        }
    )


def _compute_mrr_deltas(fact_subscriptions: DataFrame, rule: ChurnRule) -> DataFrame:
    """Return each customer's month-over-month change in month-end MRR, as ``mrr`` per ``month``."""
    fee = F.expr("coalesce(monthly_fee_clean, 0)")
    fee_deltas = explode_records(
        {"month": month_number("first_day"), "fee": fee},
        {"month": month_number(F.date_add("last_day", 1)), "fee": -fee},
    )
    return (
        get_coverage_periods(fact_subscriptions)
        .select("customer_id", fee_deltas)
        .filter(F.col("month") <= last_complete_month(rule))
        .groupBy("customer_id", "month")
        .agg(F.sum("fee").alias("mrr"))
    )


def _cast_amounts_to_total_type(history: DataFrame) -> DataFrame:
    amount_columns = [column for column in history.columns if column != "month_end"]
    return history.withColumns(
        {column: F.col(column).cast(TOTAL_TYPE) for column in amount_columns}
    )
