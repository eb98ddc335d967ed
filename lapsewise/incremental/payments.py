"""Append new and late-arriving payments to the payment fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lapsewise.incremental.feeds import (
    PAYMENT_FEED,
    stage_increments,
    stage_new_records,
)
from lapsewise.operators.ordering import assign_surrogate_key
from lapsewise.plans.kpis import monthly_revenue
from lapsewise.plans.tables import (
    APPENDED_PAYMENT_RECORDS,
    FACT_PAYMENTS,
    MONTHLY_REVENUE,
)
from lapsewise.session import run_concurrently
from lapsewise.sources.warehouse import Warehouse


def append_payment_feed(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Append each record once, continuing the ``payment_id`` sequence in ``record_id`` order.

    Existing payments are neither rewritten nor renumbered. Revenue for the affected months is
    updated incrementally and published in the same commit. Returns the appended payments.
    """
    spark = warehouse.spark
    accepted_df = PAYMENT_FEED.accepted(deliveries)
    staged_records, staged_rejected, existing_count = run_concurrently(
        spark,
        lambda: stage_new_records(warehouse, APPENDED_PAYMENT_RECORDS, accepted_df),
        lambda: PAYMENT_FEED.stage_rejected(warehouse, deliveries),
        warehouse.read(FACT_PAYMENTS).count,
    )
    new_records_df = warehouse.read_staged(staged_records).drop("exported_at")
    payments_df = assign_surrogate_key(
        new_records_df, ["record_id"], "payment_id", start=existing_count + 1
    )
    staged_payments, staged_revenue = run_concurrently(
        spark,
        lambda: warehouse.stage_append(FACT_PAYMENTS, payments_df),
        lambda: stage_increments(
            warehouse, MONTHLY_REVENUE, monthly_revenue(new_records_df), "month"
        ),
    )
    warehouse.publish(staged_payments, staged_revenue, staged_records, staged_rejected)
    return warehouse.read_staged(staged_payments)
