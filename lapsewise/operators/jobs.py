"""Jobs that apply one cleaning rule to a full export and show raw and cleaned values side by side.

Use them to preview a rule's effect on new data before running a build.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from lapsewise.functions import parsing, vocabularies
from lapsewise.operators import cleansing, ordering
from lapsewise.plans.model import open_model
from lapsewise.plans.tables import (
    PAYMENTS_CLEAN,
    RAW_CHURN_LABELS,
    RAW_CUSTOMERS,
    RAW_PAYMENTS,
    RAW_SUBSCRIPTIONS,
    RAW_USAGE,
    SUBSCRIPTIONS_CLEAN,
)
from lapsewise.sources.warehouse import Table


def clean_ids(spark: SparkSession, source: str) -> DataFrame:
    """Parse subscription and customer IDs by stripping non-digit characters."""
    columns = ("subscription_id", "customer_id")
    return _preview_cleaning(
        spark, source, RAW_SUBSCRIPTIONS, parsing.parse_id, *columns
    )


def clean_dates(spark: SparkSession, source: str) -> DataFrame:
    """Parse payment dates in year-first or day-first format."""
    return _preview_cleaning(
        spark, source, RAW_PAYMENTS, parsing.parse_date, "payment_date"
    )


def clean_ambiguous_dates(spark: SparkSession, source: str) -> DataFrame:
    """Parse usage dates, falling back to month-first where day-first is invalid."""
    return _preview_cleaning(
        spark, source, RAW_USAGE, parsing.parse_usage_date, "usage_date"
    )


def clean_label_dates(spark: SparkSession, source: str) -> DataFrame:
    """Parse churn label dates, accepting only dash-separated formats."""
    return _preview_cleaning(
        spark, source, RAW_CHURN_LABELS, parsing.parse_label_date, "churn_date"
    )


def clean_unsigned_ints(spark: SparkSession, source: str) -> DataFrame:
    """Parse ages, accepting digits only."""
    return _preview_cleaning(
        spark, source, RAW_CUSTOMERS, parsing.parse_unsigned_int, "age"
    )


def clean_floored_ints(spark: SparkSession, source: str) -> DataFrame:
    """Parse renewal counts, clamping negative values to 0."""
    return _preview_cleaning(
        spark, source, RAW_SUBSCRIPTIONS, parsing.parse_floored_int, "renewal_count"
    )


def clean_rounded_counts(spark: SparkSession, source: str) -> DataFrame:
    """Parse the usage counters, rounding fractions half up."""
    counters = ("logins", "minutes_used", "core_features_used")
    return _preview_cleaning(
        spark, source, RAW_USAGE, parsing.parse_rounded_count, *counters
    )


def clean_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Parse payment amounts formatted as plain unsigned numbers."""
    return _preview_cleaning(
        spark, source, RAW_PAYMENTS, parsing.parse_amount, "amount"
    )


def clean_money(spark: SparkSession, source: str) -> DataFrame:
    """Parse fees that may contain a currency symbol or a decimal comma."""
    return _preview_cleaning(
        spark, source, RAW_SUBSCRIPTIONS, parsing.parse_money, "monthly_fee"
    )


def normalize_country(spark: SparkSession, source: str) -> DataFrame:
    """Map country names and codes to the six markets."""
    return _preview_cleaning(
        spark, source, RAW_CUSTOMERS, vocabularies.COUNTRY, "country"
    )


def normalize_channel(spark: SparkSession, source: str) -> DataFrame:
    """Map campaign names to marketing channels."""
    return _preview_cleaning(
        spark, source, RAW_CUSTOMERS, vocabularies.CHANNEL, "marketing_channel"
    )


def normalize_plan(spark: SparkSession, source: str) -> DataFrame:
    """Map plan names to the four available plans."""
    return _preview_cleaning(
        spark, source, RAW_CUSTOMERS, vocabularies.PLAN, "plan_type"
    )


def normalize_student(spark: SparkSession, source: str) -> DataFrame:
    """Map the student flag to student, not_student or unknown."""
    return _preview_cleaning(
        spark, source, RAW_CUSTOMERS, vocabularies.STUDENT, "is_student"
    )


def normalize_status(spark: SparkSession, source: str) -> DataFrame:
    """Map subscription statuses to active, cancelled, churned, other or unknown."""
    return _preview_cleaning(
        spark, source, RAW_SUBSCRIPTIONS, vocabularies.STATUS, "status"
    )


def normalize_cancellation_reason(spark: SparkSession, source: str) -> DataFrame:
    """Map known cancellation phrases to standard reasons; free text maps to other."""
    reasons = vocabularies.CANCELLATION_REASON
    return _preview_cleaning(
        spark, source, RAW_SUBSCRIPTIONS, reasons, "cancellation_reason"
    )


def normalize_payment_method(spark: SparkSession, source: str) -> DataFrame:
    """Map payment method aliases to their canonical names."""
    return _preview_cleaning(
        spark, source, RAW_PAYMENTS, vocabularies.PAYMENT_METHOD, "payment_method"
    )


def normalize_currency(spark: SparkSession, source: str) -> DataFrame:
    """Convert currency codes to uppercase."""
    return _preview_cleaning(
        spark, source, RAW_PAYMENTS, vocabularies.currency_code, "currency"
    )


def normalize_tristate(spark: SparkSession, source: str) -> DataFrame:
    """Map the late payment flag to TRUE, FALSE or UNKNOWN."""
    return _preview_cleaning(
        spark, source, RAW_PAYMENTS, vocabularies.TRISTATE, "late_payment_flag"
    )


def normalize_churn_flag(spark: SparkSession, source: str) -> DataFrame:
    """Map the churn flag to 1 or 0. Only lowercase spellings are recognized."""
    return _preview_cleaning(
        spark, source, RAW_CHURN_LABELS, vocabularies.CHURN_FLAG, "churn_flag"
    )


def repair_date_range(spark: SparkSession, source: str) -> DataFrame:
    """Show each subscription's end date before and after repairing inverted ranges."""
    dates_df = open_model(spark, source)[SUBSCRIPTIONS_CLEAN].selectExpr(
        "subscription_id",
        "start_date_clean",
        "end_date_clean",
        "end_date_clean AS repaired_end",
    )
    return cleansing.repair_date_range(dates_df, "start_date_clean", "repaired_end")


def assign_surrogate_key(spark: SparkSession, source: str) -> DataFrame:
    """Assign consecutive IDs to all cleaned payments, with null customer IDs sorted last."""
    payments = open_model(spark, source)[PAYMENTS_CLEAN]
    return ordering.assign_surrogate_key(payments, payments.columns, "row_id")


def _preview_cleaning(
    spark: SparkSession,
    source: str,
    table: Table,
    rule: Callable[[Column], Column],
    *columns: str,
) -> DataFrame:
    raw_df = open_model(spark, source)[table].select(*columns)
    return cleansing.clean_columns(
        raw_df, rule, {column: f"{column}_clean" for column in columns}
    )
