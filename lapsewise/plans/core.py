"""The star schema: a customer dimension and facts for subscriptions, payments and daily usage.

Orphan facts, whose customer is missing from the dimension, are kept; the quality checks count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.cleansing import repair_date_range
from lapsewise.operators.joins import salted_join
from lapsewise.operators.keys import deduplicate_by_key
from lapsewise.operators.ordering import assign_surrogate_key
from lapsewise.operators.spreading import spread
from lapsewise.plans import staging

USAGE_COUNTERS = ("logins_clean", "minutes_used_clean", "core_features_used_clean")
# Mobile flags in ascending precedence. Each day takes the highest among its records.
MOBILE_PRECEDENCE = ("FALSE", "TRUE", "UNKNOWN")


def deduplicate_customers(customers_clean: DataFrame) -> DataFrame:
    """Return one row per customer, dropping customers with conflicting source rows."""
    return deduplicate_by_key(staging.CUSTOMERS.keyed(customers_clean), "customer_id")


def dim_customer(customers_clean: DataFrame, churn_labels: DataFrame) -> DataFrame:
    """Build the customer dimension from deduplicated customers and their churn labels."""
    return with_churn_label(deduplicate_customers(customers_clean), churn_labels)


def with_churn_label(customers: DataFrame, churn_labels: DataFrame) -> DataFrame:
    """Add ``churned`` and ``churn_date``. Customers who never subscribed count as retained."""
    labels = churn_labels.select("customer_id", "churned", "churn_date")
    return customers.join(labels, "customer_id", "left").fillna(0, "churned")


def fact_subscriptions(subscriptions_clean: DataFrame) -> DataFrame:
    """Deduplicate subscriptions, dropping conflicting keys and repairing inverted date ranges."""
    valid_df = staging.SUBSCRIPTIONS.keyed(subscriptions_clean)
    return repair_subscription_dates(deduplicate_by_key(valid_df, "subscription_id"))


def repair_subscription_dates(subscriptions: DataFrame) -> DataFrame:
    """Set the end date to null where it precedes the start date."""
    return repair_date_range(subscriptions, "start_date_clean", "end_date_clean")


def fact_payments(payments_clean: DataFrame) -> DataFrame:
    """Return payments that have a customer ID, numbered 1 to N by customer and date.

    The remaining columns break ties, so IDs are deterministic across rebuilds.
    """
    sort_cols = [field.name for field in staging.PAYMENTS.fields]
    return assign_surrogate_key(
        staging.PAYMENTS.keyed(payments_clean), sort_cols, "payment_id"
    )


def fact_usage_daily(usage_clean: DataFrame) -> DataFrame:
    """Aggregate usage to one row per customer and active day."""
    return merge_usage_records(staging.USAGE.keyed(usage_clean), usage_clean.count())


def merge_usage_records(usage: DataFrame, row_count: int) -> DataFrame:
    """Apply ``merge_usage_days`` to up to ``row_count`` records in partitions of bounded size."""
    return merge_usage_days(spread(usage, row_count, "customer_id", "usage_date_clean"))


def merge_usage_days(usage: DataFrame, *within: str) -> DataFrame:
    """Aggregate usage records or daily totals by customer, day and any ``within`` columns."""
    # The max of a numeric rank allows hash aggregation; the max of a string would force a sort.
    flags = F.lit(list(MOBILE_PRECEDENCE))
    max_rank = F.max(F.array_position(flags, F.col("is_mobile_user_clean")))
    return usage.groupBy(*within, "customer_id", "usage_date_clean").agg(
        *(F.sum(counter).alias(counter) for counter in USAGE_COUNTERS),
        F.element_at(flags, max_rank.cast("int")).alias("is_mobile_user_clean"),
    )


def get_rejected_rows(
    view: staging.StagingView, raw_df: DataFrame, loaded_df: DataFrame
) -> DataFrame:
    """Return raw Parquet rows with a missing key, or whose first key is not in ``loaded_df``.

    Each row keeps its raw values and gets a rejection ``reason``.
    """
    key = view.keys[0]
    keyed_df = raw_df.select(
        *raw_df.columns,
        F.when(view.has_keys, key.value()).alias("_key"),
        # Exact duplicates can only be distinguished by file name and row index.
        F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("_place"),
    )
    loaded_keys = loaded_df.select(F.col(key.name).alias("_key"))
    rejected_df = salted_join(
        keyed_df, loaded_keys, ["_key"], spread_by="_place", how="left_anti"
    )
    reason = F.nvl2("_key", F.lit(staging.CONFLICTING_KEY), F.lit(staging.MISSING_KEY))
    return rejected_df.select(*raw_df.columns, reason.alias("reason"))
