"""Subscription update streams: latest state and sliding-window cancellation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewise.functions.decimals import sum_or_zero
from lapsewise.functions.vocabularies import CANCELLED_STATUSES
from lapsewise.incremental.feeds import (
    SUBSCRIPTION_UPDATES,
    stage_increments,
    stage_new_records,
    stage_upsert,
)
from lapsewise.incremental.subscriptions import to_subscription_states, latest_states
from lapsewise.plans import tables
from lapsewise.plans.core import repair_subscription_dates
from lapsewise.session import run_concurrently
from lapsewise.sources.warehouse import StagedWrite, Table, Warehouse
from lapsewise.streaming.runner import start_foreach_batch_query

SUBSCRIPTION_STATE = Table(
    "live",
    "subscription_state",
    ("subscription_id",),
    tables.by_hash("subscription_id"),
)
APPLIED_UPDATES = tables.define_feed_log("feeds", "applied_updates", "update_id")
CANCELLATION_WINDOWS = Table("live", "cancellation_windows", ("window_start", "reason"))
COUNTED_CANCELLATIONS = tables.define_feed_log(
    "feeds", "counted_cancellations", "update_id"
)

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"


def cancellations(subscription_updates: DataFrame) -> DataFrame:
    """Return the valid updates with a cancelled or churned status."""
    valid_df = SUBSCRIPTION_UPDATES.accepted(subscription_updates)
    return valid_df.filter(F.col("status_clean").isin(*CANCELLED_STATUSES))


def stream_subscription_state(
    warehouse: Warehouse, subscription_updates: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain each subscription's latest state and update count, regardless of arrival order."""

    def merge_states(states_df: DataFrame) -> DataFrame:
        return latest_states(states_df, update_count=F.sum("update_count"))

    def stage_accepted(batch_df: DataFrame) -> list[StagedWrite]:
        new_records_write = stage_new_records(
            warehouse, APPLIED_UPDATES, SUBSCRIPTION_UPDATES.accepted(batch_df)
        )
        states_df = repair_subscription_dates(
            to_subscription_states(warehouse.read_staged(new_records_write))
        )
        updates_df = states_df.withColumn("update_count", F.lit(1))
        return [
            new_records_write,
            stage_upsert(warehouse, SUBSCRIPTION_STATE, updates_df, merge_states),
        ]

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        accepted_writes, rejected_write = run_concurrently(
            warehouse.spark,
            lambda: stage_accepted(batch_df),
            lambda: SUBSCRIPTION_UPDATES.stage_rejected(warehouse, batch_df),
        )
        return [*accepted_writes, rejected_write]

    return start_foreach_batch_query(
        warehouse, "subscription_state", subscription_updates, stage_batch, interval
    )


def stream_cancellation_windows(
    warehouse: Warehouse, subscription_updates: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Aggregate cancellation counts and fees by reason in 24-hour windows sliding every 6 hours."""

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        new_records_write = stage_new_records(
            warehouse, COUNTED_CANCELLATIONS, batch_df
        )
        windowed_df = warehouse.read_staged(new_records_write).select(
            "*", F.window("exported_at", WINDOW_LENGTH, WINDOW_SLIDE)
        )
        group_keys = {
            "window_start": "window.start",
            "window_end": "window.end",
            "reason": "cancellation_reason_clean",
        }
        totals_df = windowed_df.groupBy(
            *(F.col(c).alias(name) for name, c in group_keys.items())
        ).agg(
            F.count("*").alias("cancellations"),
            sum_or_zero("monthly_fee_clean").alias("cancelled_fees"),
        )
        return [
            new_records_write,
            stage_increments(warehouse, CANCELLATION_WINDOWS, totals_df, *group_keys),
        ]

    required_columns = (
        "update_id",
        "exported_at",
        "cancellation_reason_clean",
        "monthly_fee_clean",
    )
    cancellations_df = cancellations(subscription_updates).select(*required_columns)
    return start_foreach_batch_query(
        warehouse, "cancellation_windows", cancellations_df, stage_batch, interval
    )
