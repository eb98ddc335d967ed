"""Jobs that apply the feeds in ``source`` to the warehouse in ``target``.

Tables missing from the target are first built from the exports in ``source``. Without a target,
the job performs a dry run in scratch space.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewise.incremental import history, payments, refresh, subscriptions, usage
from lapsewise.incremental.feeds import PAYMENT_FEED, SUBSCRIPTION_UPDATES, USAGE_FEED
from lapsewise.plans import tables
from lapsewise.plans.build import WarehouseBuild, get_or_build_target
from lapsewise.plans.jobs import build_warehouse
from lapsewise.plans.labels import GRACE_DAYS
from lapsewise.plans.model import Model, open_model
from lapsewise.quality.comparison import audit_changes
from lapsewise.quality.counters import count_table_rows
from lapsewise.quality.validation import CHECK_DATE, store_report
from lapsewise.sources.exports import read_feed
from lapsewise.sources.warehouse import Warehouse, open_target


def refresh_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    analysis_date: date | None = None,
    grace_days: int = GRACE_DAYS,
    today: date = CHECK_DATE,
) -> DataFrame:
    """Refresh all eleven tables from the exports and all three feeds, and return row counts."""
    warehouse = open_target(spark, target)
    refresh.refresh_warehouse(
        WarehouseBuild(Warehouse(spark, source), warehouse, analysis_date, grace_days)
    )
    store_report(warehouse, today)
    return count_table_rows(Model(warehouse), tables.MATERIALIZED)


def audit_rebuild(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date = CHECK_DATE,
) -> DataFrame:
    """Rebuild a refreshed warehouse from the exports alone, and count the differences.

    The keys of the added, removed and changed rows are stored in ``quality.rebuild_differences``.
    """
    baseline = open_target(spark, target)
    if not all(map(baseline.has, tables.MATERIALIZED)):
        refresh.refresh_warehouse(WarehouseBuild(Warehouse(spark, source), baseline))
    build_warehouse(spark, source, baseline.root.uri, today=today)
    return audit_changes(baseline, Warehouse(spark, baseline.root.uri))


def merge_subscription_updates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert changed and new subscriptions into the subscription facts."""
    warehouse = get_or_build_target(spark, source, target, tables.FACT_SUBSCRIPTIONS)
    deliveries = read_feed(spark, source, SUBSCRIPTION_UPDATES.name)
    return subscriptions.merge_subscription_updates(warehouse, deliveries)


def subscription_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each subscription's status, fee and end date."""
    snapshot_df = open_model(spark, source).derive(tables.FACT_SUBSCRIPTIONS)
    updates_df = SUBSCRIPTION_UPDATES.accepted(
        read_feed(spark, source, SUBSCRIPTION_UPDATES.name)
    )
    history_df = history.subscription_history(snapshot_df, updates_df)
    return open_target(spark, target).materialize(
        history.SUBSCRIPTION_HISTORY, history_df
    )


def refresh_churn_labels(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the churn labels from subscription updates, and return the label changes."""
    warehouse = get_or_build_target(spark, source, target, tables.CHURN_LABELS)
    deliveries = read_feed(spark, source, SUBSCRIPTION_UPDATES.name)
    return subscriptions.refresh_churn_labels(warehouse, deliveries)


def merge_usage_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge new and late-arriving usage into the daily facts, and return the affected rows."""
    warehouse = get_or_build_target(spark, source, target, tables.FACT_USAGE_DAILY)
    return usage.merge_usage_feed(warehouse, read_feed(spark, source, USAGE_FEED.name))


def replay_rejected_usage(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    date_formats: Sequence[str] = ("MM-DD-YYYY", "YYYY/MM/DD"),
) -> DataFrame:
    """Reprocess quarantined usage records using additional date formats."""
    warehouse = get_or_build_target(
        spark, source, target, tables.FACT_USAGE_DAILY, tables.USAGE_SUMMARY
    )
    return usage.replay_rejected_usage(warehouse, date_formats)


def append_payment_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append new and late-arriving payments, update monthly revenue, and return the new rows."""
    warehouse = get_or_build_target(
        spark, source, target, tables.FACT_PAYMENTS, tables.MONTHLY_REVENUE
    )
    return payments.append_payment_feed(
        warehouse, read_feed(spark, source, PAYMENT_FEED.name)
    )
