"""Declared schemas for all exports. Business columns arrive as strings; types are not inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class ExportError(ValueError):
    """Raised when an export is missing or does not match its declared schema."""


def _string_schema(*columns: str) -> StructType:
    return StructType([StructField(column, StringType()) for column in columns])


def _feed_schema(id_column: str, export_schema: StructType) -> StructType:
    envelope = [
        StructField(id_column, LongType()),
        StructField("exported_at", TimestampType()),
    ]
    return StructType(envelope + export_schema.fields)


CUSTOMERS = _string_schema(
    "customer_id",
    "signup_date",
    "age",
    "country",
    "marketing_channel",
    "plan_type",
    "is_student",
)
SUBSCRIPTIONS = _string_schema(
    "subscription_id",
    "customer_id",
    "start_date",
    "end_date",
    "status",
    "cancellation_reason",
    "renewal_count",
    "monthly_fee",
)
PAYMENTS = _string_schema(
    "customer_id",
    "payment_date",
    "amount",
    "currency",
    "payment_method",
    "late_payment_flag",
)
USAGE = _string_schema(
    "customer_id",
    "usage_date",
    "logins",
    "minutes_used",
    "core_features_used",
    "is_mobile_user",
)
CHURN_LABELS = _string_schema("customer_id", "churn_date", "churn_flag")

EXPORTS = {
    "customers": CUSTOMERS,
    "subscriptions": SUBSCRIPTIONS,
    "payments": PAYMENTS,
    "usage": USAGE,
    "churn_labels": CHURN_LABELS,
}

# Feed records may arrive late or more than once. Rows with the same ID are duplicates.
FEEDS = {
    "subscription_updates": _feed_schema("update_id", SUBSCRIPTIONS),
    "payment_feed": _feed_schema("record_id", PAYMENTS),
    "usage_feed": _feed_schema("record_id", USAGE),
}
SOURCE_SCHEMAS = {**EXPORTS, **FEEDS}


def raise_on_schema_mismatch(name: str, errors: list[str]) -> None:
    """Raise ``ExportError`` if there are any schema errors for the named export or feed."""
    if errors:
        raise ExportError(
            f"Export {name} departs from its declared schema: {', '.join(errors)}"
        )
