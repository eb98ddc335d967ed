"""Warehouse tables and views, with their keys and storage layout."""

from __future__ import annotations

from datetime import date

from lapsewise.sources.warehouse import Table


def by_month(date_expr: str) -> str:
    """Return a SQL expression that partitions by month in yyyyMM format, e.g. 202607.

    Mistyped years outside this century are clamped to two partitions, capping the total at 1,202.
    """
    return (
        f"least(greatest(year({date_expr}) * 100 + month({date_expr}), 200000), 210000)"
    )


def month_partitions_between(start: date, end: date) -> set[str]:
    """Return the ``by_month`` partition values covering ``start`` through ``end``, inclusive."""
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return {
        str(min(max(n // 12 * 100 + n % 12 + 1, 200000), 210000)) for n in month_indices
    }


def by_hash(column: str, num_buckets: int = 16) -> str:
    """Return a uniform hash partition expression. Large buckets are still written by many tasks."""
    return f"pmod(hash({column}), {num_buckets})"


def define_feed_log(layer: str, name: str, id_column: str) -> Table:
    """Define an append-only table of feed records, partitioned by UTC export month."""
    export_date_expr = (
        "date_from_unix_date(int(floor(unix_seconds(exported_at) / 86400)))"
    )
    return Table(
        layer, name, (id_column,), by_month(export_date_expr), distribution="none"
    )


_CUSTOMER_KEY = ("customer_id",)
_SUBSCRIPTION_KEY = ("subscription_id",)
_CUSTOMER_DAY_KEY = ("customer_id", "usage_date_clean")

RAW_CUSTOMERS = Table("raw", "customers")
RAW_SUBSCRIPTIONS = Table("raw", "subscriptions")
RAW_PAYMENTS = Table("raw", "payments")
RAW_USAGE = Table("raw", "usage")
RAW_CHURN_LABELS = Table("raw", "churn_labels")
RAW = (RAW_CUSTOMERS, RAW_SUBSCRIPTIONS, RAW_PAYMENTS, RAW_USAGE, RAW_CHURN_LABELS)

CUSTOMERS_CLEAN = Table("staging", "customers_clean")
SUBSCRIPTIONS_CLEAN = Table("staging", "subscriptions_clean")
PAYMENTS_CLEAN = Table("staging", "payments_clean")
USAGE_CLEAN = Table("staging", "usage_clean")
CHURN_LABELS_CLEAN = Table("staging", "churn_labels_clean")
STAGING = (
    CUSTOMERS_CLEAN,
    SUBSCRIPTIONS_CLEAN,
    PAYMENTS_CLEAN,
    USAGE_CLEAN,
    CHURN_LABELS_CLEAN,
)

DIM_CUSTOMER = Table("core", "dim_customer", _CUSTOMER_KEY, sort_by=_CUSTOMER_KEY)
FACT_SUBSCRIPTIONS = Table(
    "core",
    "fact_subscriptions",
    _SUBSCRIPTION_KEY,
    by_hash("subscription_id"),
    sort_by=_CUSTOMER_KEY,
)
FACT_PAYMENTS = Table("core", "fact_payments", ("payment_id",))
FACT_USAGE_DAILY = Table(
    "core",
    "fact_usage_daily",
    _CUSTOMER_DAY_KEY,
    by_month("usage_date_clean"),
    sort_by=_CUSTOMER_KEY,
    distribution="range",
)
FACTS = (FACT_SUBSCRIPTIONS, FACT_PAYMENTS, FACT_USAGE_DAILY)
CORE = (DIM_CUSTOMER, *FACTS)

CHURN_LABELS = Table("analytics", "churn_labels", _CUSTOMER_KEY)
CUSTOMER_FEATURES = Table("analytics", "customer_features", _CUSTOMER_KEY)
CHURN_RATE_BY_PLAN_TYPE = Table("analytics", "churn_rate_by_plan_type")
CHURN_RATE_BY_COUNTRY = Table("analytics", "churn_rate_by_country")
CHURN_RATE_BY_MARKETING_CHANNEL = Table("analytics", "churn_rate_by_marketing_channel")
MONTHLY_REVENUE = Table("analytics", "monthly_revenue")
USAGE_SUMMARY = Table("analytics", "usage_summary")
KPIS = (
    CHURN_RATE_BY_PLAN_TYPE,
    CHURN_RATE_BY_COUNTRY,
    CHURN_RATE_BY_MARKETING_CHANNEL,
    MONTHLY_REVENUE,
    USAGE_SUMMARY,
)
ANALYTICS = (CHURN_LABELS, CUSTOMER_FEATURES, *KPIS)

MATERIALIZED = (*CORE, *ANALYTICS)

VALIDATION_REPORT = Table("quality", "validation_suite")

# Feed records that have already been applied to the fact tables and churn labels.
MERGED_USAGE_RECORDS = define_feed_log("feeds", "merged_usage_records", "record_id")
APPENDED_PAYMENT_RECORDS = define_feed_log(
    "feeds", "appended_payment_records", "record_id"
)
LABELLED_UPDATES = Table("feeds", "labelled_updates", _SUBSCRIPTION_KEY)


def quarantine(source: str) -> Table:
    """Return the quarantine table for rows rejected from an export or feed."""
    return Table("quarantine", source)
