"""The 24 post-build validation checks. Failures are recorded in the report rather than raised."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from lapsewise.operators.frames import union_all
from lapsewise.plans import tables
from lapsewise.plans.model import Model
from lapsewise.quality.findings import (
    INVERTED_RANGES,
    NEGATIVE_TENURES,
    ORPHANED_ROWS,
    ROW_COUNT,
    ROWS_WITHOUT_CUSTOMER,
    ROWS_WITHOUT_SUBSCRIPTION,
    find_core_violations,
    duplicates,
    findings,
)
from lapsewise.sources.warehouse import Table, Warehouse

EARLIEST_SIGNUP = date(2015, 1, 1)
# Default inclusive upper bound for valid signup dates; callers can override it.
CHECK_DATE = date(2026, 8, 1)

# Labels and messages used in the validation report.
PASS = "PASS"
FAIL = "FAIL — "
SWAPPED_DATES_CHECK = "end_before_start (informational — fixed in core)"
SWAPPED_DATES_RESULT = " rows with swapped dates (nulled in core.fact_subscriptions)"


def validate(model: Model, today: date) -> DataFrame:
    """Return all check results as ``layer``, ``table_name``, ``check_name`` and ``result``."""
    layer_reports = [
        validate_staging(model, today),
        validate_core(model),
        validate_analytics(model),
    ]
    return union_all(layer_reports)


def store_report(warehouse: Warehouse, today: date) -> None:
    """Validate the current warehouse state and overwrite the stored validation report."""
    warehouse.materialize(tables.VALIDATION_REPORT, validate(Model(warehouse), today))


def validate_staging(model: Model, today: date) -> DataFrame:
    """Check for null IDs, out-of-range signup dates, inverted date ranges and negative amounts."""
    customer_id_check = {
        "null_customer_id": _expect_no_violations(ROWS_WITHOUT_CUSTOMER)
    }
    checks = {
        tables.CUSTOMERS_CLEAN: {
            **customer_id_check,
            "signup_date_range": _check_signup_range(today),
        },
        tables.SUBSCRIPTIONS_CLEAN: {
            "null_subscription_id": _expect_no_violations(ROWS_WITHOUT_SUBSCRIPTION),
            **customer_id_check,
            SWAPPED_DATES_CHECK: f"concat({INVERTED_RANGES}, '{SWAPPED_DATES_RESULT}')",
        },
        tables.PAYMENTS_CLEAN: {
            **customer_id_check,
            "negative_amounts": _expect_no_violations("count_if(amount_clean < 0)"),
        },
        tables.USAGE_CLEAN: customer_id_check,
    }
    return _build_report(
        *(findings(view, model[view], checks[view]) for view in checks)
    )


def validate_core(model: Model) -> DataFrame:
    """Check for null or duplicate primary keys, inverted date ranges and orphaned fact rows."""
    row_checks = {
        tables.DIM_CUSTOMER: {"null_pk": _expect_no_violations(ROWS_WITHOUT_CUSTOMER)},
        tables.FACT_SUBSCRIPTIONS: {
            "end_before_start": _expect_no_violations(INVERTED_RANGES)
        },
    }
    orphan_check = {
        "orphan_customer_id": _expect_no_violations(ORPHANED_ROWS, "orphans")
    }
    duplicate_keys, orphans = find_core_violations(model)
    return _build_report(
        *_check_unique_keys(duplicate_keys),
        *(findings(table, model[table], row_checks[table]) for table in row_checks),
        *(findings(fact, orphans[fact], orphan_check) for fact in tables.FACTS),
    )


def validate_analytics(model: Model) -> DataFrame:
    """Check for duplicate customers, invalid or inconsistent churn labels and negative tenure."""
    labels = tables.CHURN_LABELS
    features = tables.CUSTOMER_FEATURES
    label_checks = {
        "churned_values": _expect_no_violations(
            "count_if(churned NOT IN (0, 1))", "invalid"
        ),
        "churn_date_when_not_churned": _expect_no_violations(
            "count(churn_date) FILTER (WHERE churned = 0)"
        ),
        "churn_date_when_churned": _expect_no_violations(
            "count_if(churned = 1 AND churn_date IS NULL)"
        ),
    }
    expected_labels = model[tables.DIM_CUSTOMER].selectExpr(
        "customer_id", "churned AS expected"
    )
    joined_labels = model[features].join(expected_labels, "customer_id")
    mismatch_check = _expect_no_violations(
        "count_if(churned != expected)", "mismatches"
    )
    return _build_report(
        *_check_unique_keys(duplicates(model, labels, features)),
        findings(labels, model[labels], label_checks),
        findings(
            features,
            model[features],
            {"negative_tenure": _expect_no_violations(NEGATIVE_TENURES)},
        ),
        findings(
            features, joined_labels, {"churned_mismatch_with_dim": mismatch_check}
        ),
    )


def _build_report(*results: DataFrame) -> DataFrame:
    return union_all(results).withColumnRenamed("value", "result")


def _expect_no_violations(count_expr: str, unit: str = "rows") -> str:
    return f"if({count_expr} = 0, '{PASS}', concat('{FAIL}', {count_expr}, ' {unit}'))"


def _check_unique_keys(duplicate_keys: dict[Table, DataFrame]) -> list[DataFrame]:
    check = {"duplicate_pk": _expect_no_violations(ROW_COUNT, "dupes")}
    return [findings(table, df, check) for table, df in duplicate_keys.items()]


def _check_signup_range(today: date) -> str:
    min_date = "min(signup_date_clean)"
    max_date = "max(signup_date_clean)"
    in_range = (
        f"{min_date} >= DATE '{EARLIEST_SIGNUP}' AND {max_date} <= DATE '{today}'"
    )
    return f"if({in_range}, '{PASS}', concat('{FAIL}range: ', {min_date}, ' to ', {max_date}))"
