"""Source-to-target row count reconciliation and cross-table consistency checks."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.dates import date_literal
from lapsewise.functions.decimals import TOTAL_TYPE, sum_or_zero
from lapsewise.functions.vocabularies import CANCELLED_STATUSES, PAYMENT_METHOD
from lapsewise.operators.frames import create_local_df, union_all
from lapsewise.operators.keys import group_by_key
from lapsewise.plans import staging, tables
from lapsewise.plans.build import SOURCE_VIEWS, NATURAL_KEY_TABLES
from lapsewise.plans.labels import ChurnRule
from lapsewise.plans.model import Model
from lapsewise.sources.warehouse import Table, Warehouse


class ReconciliationError(ValueError):
    """The row counts of a stored table and its quarantine do not reconcile with the export."""


def account_for_raw_rows(warehouse: Warehouse) -> DataFrame:
    """Count the raw rows loaded, merged or rejected (by reason) for each core table.

    Loaded and rejected rows are counted in the stored table and its quarantine, and merged rows in
    the export. Raises ``ReconciliationError`` if they do not add up to the export's row count,
    which happens when a row is lost or a feed has added one.
    """
    model = Model(warehouse)

    def build_outcomes(table: Table, view: staging.StagingView) -> DataFrame:
        outcome_dfs = [
            model[view.raw].selectExpr("'raw' AS outcome", "1L AS weight"),
            model[table].selectExpr("'loaded' AS outcome", "1L AS weight"),
            model[tables.quarantine(view.raw.name)].selectExpr(
                "reason AS outcome", "1L AS weight"
            ),
        ]
        if table != tables.FACT_PAYMENTS:
            group_counts = _count_merged_rows(table, view.keyed(model[view.table]))
            outcome_dfs.append(
                group_counts.selectExpr(
                    "'merged' AS outcome", "row_count - 1 AS weight"
                )
            )
        return union_all(outcome_dfs).withColumn("table_name", F.lit(table.name))

    outcomes_df = union_all(
        build_outcomes(table, view) for table, view in SOURCE_VIEWS.items()
    )
    totals = outcomes_df.groupBy("table_name", "outcome").agg(
        F.sum("weight").alias("row_count")
    )
    outcome_counts = totals.collect()
    missing_counts = Counter()
    for name, outcome, count in outcome_counts:
        missing_counts[name] += count if outcome == "raw" else -count
    if mismatches := [
        f"{name} is off by {-count:+}"
        for name, count in missing_counts.items()
        if count
    ]:
        raise ReconciliationError(
            f"The stored rows do not match the exports: {', '.join(mismatches)}"
        )
    result_rows = [
        row for row in outcome_counts if row.outcome != "raw" and row.row_count
    ]
    return create_local_df(warehouse.spark, result_rows, totals.schema)


def _count_merged_rows(table: Table, cleaned_df: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each group of cleaned rows that is merged into one stored row."""
    if table in NATURAL_KEY_TABLES:
        return group_by_key(cleaned_df, *table.key).filter("agree")
    return cleaned_df.groupBy(*table.key).agg(F.count("*").alias("row_count"))


def reconcile_labels(manual_labels: DataFrame, derived_labels: DataFrame) -> DataFrame:
    """Cross-tabulate manual and derived churn labels for the customers in either input."""
    manual_df = staging.MANUAL_CHURN_LABELS.keyed(manual_labels).selectExpr(
        "customer_id", "churn_date_clean AS day", "churn_flag AS flag", "true AS noted"
    )
    derived_df = derived_labels.selectExpr(
        "customer_id", "churn_date AS day", "churned"
    )
    per_day = (
        manual_df.unionByName(derived_df, allowMissingColumns=True)
        .groupBy("customer_id", "day")
        .agg(
            F.min("flag").alias("least_flag"),
            *(F.max(column).alias(column) for column in ("flag", "noted", "churned")),
        )
    )
    manual_status = """CASE
        WHEN max(noted) IS NULL THEN 'absent'
        WHEN max(flag) IS NULL THEN 'unreadable'
        WHEN max(flag) != min(least_flag) THEN 'conflicting'
        WHEN max(flag) = 1 THEN 'churned'
        ELSE 'retained'
    END"""
    derived_status = "CASE max(churned) WHEN 1 THEN 'churned' WHEN 0 THEN 'retained' ELSE 'absent' END"
    per_customer = per_day.groupBy("customer_id").agg(
        F.expr(manual_status).alias("supplied"),
        F.expr(derived_status).alias("derived"),
        F.expr("count(day) FILTER (WHERE noted AND churned IS NOT NULL)").alias(
            "same_date"
        ),
    )
    return per_customer.groupBy("supplied", "derived").agg(
        F.count("*").alias("customers"), F.sum("same_date").alias("same_date_customers")
    )


def find_orphan_customers(model: Model) -> DataFrame:
    """Return customer ids with facts but no dimension row, and the totals the features omit."""
    exported_customers = staging.CUSTOMERS.keyed(model[tables.CUSTOMERS_CLEAN])
    customer_dfs = [
        *map(model.features_from, tables.FACTS),
        exported_customers.selectExpr("customer_id", "true AS exported"),
        model.customers.selectExpr("customer_id", "true AS in_dimension"),
    ]
    count_cols = ("subscription_count", "payment_count", "usage_days_count")
    by_customer = union_all(customer_dfs, fill_missing=True).groupBy("customer_id")
    totals = by_customer.agg(
        F.expr("if(count(exported) > 0, 'rejected', 'unknown')").alias("cause"),
        *(
            sum_or_zero(column, result_type="bigint").alias(column)
            for column in count_cols
        ),
        sum_or_zero("total_payments_amount").alias("total_payments_amount"),
        F.count("in_dimension").alias("known"),
    )
    return totals.filter((F.col("known") == 0) & (F.greatest(*count_cols) > 0)).drop(
        "known"
    )


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Find duplicates by customer, date, amount and currency, and the potential excess revenue."""
    key_cols = ("customer_id", "payment_date_clean", "amount_clean", "currency_clean")
    # Use one flag per method instead of collect_set so Spark can use hash aggregation.
    methods = [
        F.when(F.bool_or(F.col("payment_method_clean") == method), method)
        for method in sorted(PAYMENT_METHOD.categories)
    ]
    payment_counts = (
        payments.filter("payment_date_clean IS NOT NULL AND amount_clean IS NOT NULL")
        .groupBy(*key_cols)
        .agg(F.count("*").alias("copies"), F.concat_ws(",", *methods).alias("methods"))
    )
    excess = (
        (F.col("amount_clean") * (F.col("copies") - 1))
        .cast(TOTAL_TYPE)
        .alias("excess_amount")
    )
    return payment_counts.filter("copies > 1").select(
        *key_cols, "copies", excess, "methods"
    )


def audit_subscription_status(
    fact_subscriptions: DataFrame, rule: ChurnRule
) -> DataFrame:
    """Cross-tabulate reported and date-derived subscription status as of the analysis date.

    Churn is derived from dates alone, so ``contradicting`` marks the rows where the labels and the
    source system disagree: active but lapsed, or cancelled with no end date.
    """
    end_date = F.col("end_date_clean")
    status = F.col("status_clean")
    derived_status = (
        F.when(end_date.isNull(), "open_ended")
        .when(rule.has_lapsed(end_date), "lapsed")
        .when(end_date < date_literal(rule.analysis_date), "in_grace")
        .otherwise("running")
    )
    status_totals = fact_subscriptions.groupBy(
        status, derived_status.alias("by_dates")
    ).agg(
        F.count("*").alias("subscriptions"),
        sum_or_zero("monthly_fee_clean").alias("monthly_fees"),
    )
    active_but_lapsed = (status == "active") & (F.col("by_dates") == "lapsed")
    cancelled_but_open = status.isin(*CANCELLED_STATUSES) & (
        F.col("by_dates") == "open_ended"
    )
    return status_totals.withColumn(
        "contradicting", active_but_lapsed | cancelled_but_open
    )
