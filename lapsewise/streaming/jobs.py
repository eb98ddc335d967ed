"""Streaming jobs that ingest Parquet files from ``<source>/<export or feed>/``.

Each job loads the files added since its last run into ``target`` and returns the table it
maintains. Given an ``interval`` such as '1 hour', it keeps running and polls at that interval.
With ``keep_versions``, it deletes its own output once superseded for more than that many commits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapsewise.plans import tables
from lapsewise.plans.model import open_model
from lapsewise.sources.warehouse import Table, open_target
from lapsewise.streaming import payments, subscriptions, usage
from lapsewise.streaming.runner import read_deliveries


def stream_usage_daily(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Update the daily usage fact table from raw usage records."""
    runner = _StreamJobRunner(
        spark, source, target, files_per_batch, interval, keep_versions
    )
    return runner.catch_up(tables.FACT_USAGE_DAILY, usage.stream_usage_daily, "usage")


def stream_activity_periods(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Update each customer's activity periods, split on inactivity gaps of over 30 days."""
    runner = _StreamJobRunner(
        spark, source, target, files_per_batch, interval, keep_versions
    )
    return runner.catch_up(
        usage.ACTIVITY_PERIODS, usage.stream_activity_periods, "usage"
    )


def stream_feed_quality(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Clean the usage feed and monitor duplicates, missing keys and late records per hour."""
    runner = _StreamJobRunner(
        spark, source, target, files_per_batch, interval, keep_versions
    )
    return runner.catch_up(usage.FEED_QUALITY, usage.stream_feed_quality, "usage_feed")


def stream_monthly_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Update monthly revenue from raw payments, restating past months for late-arriving data."""
    runner = _StreamJobRunner(
        spark, source, target, files_per_batch, interval, keep_versions
    )
    revenue_df = runner.catch_up(
        tables.MONTHLY_REVENUE, payments.stream_monthly_revenue, "payments"
    )
    return revenue_df.orderBy("month")


def stream_late_payment_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    keep_versions: int | None = None,
    customers: str | None = None,
) -> DataFrame:
    """Alert the retention team when a current customer pays late.

    ``customers`` is the warehouse or exports path for customer lookups. It defaults to the target.
    """
    model = open_model(spark, customers) if customers else None
    start_query = partial(payments.stream_late_payment_alerts, customers=model)
    runner = _StreamJobRunner(
        spark, source, target, files_per_batch, interval, keep_versions
    )
    return runner.catch_up(payments.LATE_PAYMENT_ALERTS, start_query, "payment_feed")


def stream_charges_after_cancellation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Flag customers who are charged within 30 days after a cancellation."""
    return _StreamJobRunner(
        spark, source, target, files_per_batch, interval, keep_versions
    ).catch_up(
        payments.CHARGES_AFTER_CANCELLATION,
        payments.stream_charges_after_cancellation,
        "subscription_updates",
        "payment_feed",
    )


def stream_subscription_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Maintain each subscription's latest state, handling late and duplicate updates."""
    return _StreamJobRunner(
        spark, source, target, files_per_batch, interval, keep_versions
    ).catch_up(
        subscriptions.SUBSCRIPTION_STATE,
        subscriptions.stream_subscription_state,
        "subscription_updates",
    )


def stream_cancellation_windows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Aggregate cancellation counts and fees by reason over sliding 24-hour windows."""
    return _StreamJobRunner(
        spark, source, target, files_per_batch, interval, keep_versions
    ).catch_up(
        subscriptions.CANCELLATION_WINDOWS,
        subscriptions.stream_cancellation_windows,
        "subscription_updates",
    )


@dataclass(frozen=True)
class _StreamJobRunner:
    spark: SparkSession
    source: str
    target: str | None
    files_per_batch: int | None
    interval: str | None
    keep_versions: int | None

    def catch_up(
        self,
        table: Table,
        start_query: Callable[..., StreamingQuery],
        *source_names: str,
    ) -> DataFrame:
        warehouse = open_target(self.spark, self.target, self.keep_versions)
        streams = [
            read_deliveries(
                self.spark, f"{self.source}/{name}", name, self.files_per_batch
            )
            for name in source_names
        ]
        start_query(warehouse, *streams, interval=self.interval).awaitTermination()
        return warehouse.read(table)
