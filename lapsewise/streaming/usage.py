"""Usage streams: daily facts, activity periods and feed data quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewise.functions.dates import utc_date, utc_hour
from lapsewise.functions.decimals import sum_or_zero
from lapsewise.incremental.feeds import (
    USAGE_FEED,
    stage_increments,
    stage_new_records,
    stage_upsert,
    get_affected_rows,
)
from lapsewise.operators import joins
from lapsewise.operators.frames import union_all
from lapsewise.operators.timelines import (
    first_active_day,
    last_active_day,
    merge_intervals,
    aggregate_monthly_activity,
)
from lapsewise.plans import staging, tables
from lapsewise.plans.core import merge_usage_days
from lapsewise.plans.usage_days import stage_usage_days
from lapsewise.session import run_concurrently
from lapsewise.sources.scratch import stored_briefly
from lapsewise.sources.warehouse import (
    StagedWrite,
    Table,
    Warehouse,
    get_affected_partitions,
)
from lapsewise.streaming.runner import start_foreach_batch_query

ACTIVITY_PERIODS = Table(
    "live",
    "activity_periods",
    ("customer_id", "first_day"),
    tables.by_hash("customer_id"),
    patch_by=("customer_id",),
)
DAYS_SEEN = Table(
    "feeds", "days_seen", ("customer_id", "month"), tables.by_month("month")
)
CLEAN_USAGE_RECORDS = tables.define_feed_log("live", "usage_records", "record_id")
FEED_QUALITY = Table("live", "usage_feed_quality", ("hour_start",))

# No gap within a calendar month can exceed this, so a month is never split across periods.
MAX_SILENCE_DAYS = 30
LATE_AFTER_DAYS = 2
# Write amplification limit: a batch rewrites at most this many daily rows per input record.
MAX_DAYS_REWRITTEN = 4


def stream_usage_daily(
    warehouse: Warehouse, usage: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge raw usage records into the daily usage fact table, however late they arrive."""

    def stage_daily_usage(batch_df: DataFrame) -> StagedWrite:
        valid_df = staging.USAGE.keyed(staging.USAGE.clean(batch_df))
        with stored_briefly(valid_df, "usage-records") as materialized_df:
            return _stage_usage(warehouse, materialized_df)

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        rejected_df = staging.USAGE.unkeyed(batch_df)
        return run_concurrently(
            warehouse.spark,
            lambda: stage_daily_usage(batch_df),
            lambda: warehouse.stage_append(tables.quarantine("usage"), rejected_df),
        )

    return start_foreach_batch_query(
        warehouse, "usage_daily", usage, stage_batch, interval
    )


def _stage_usage(warehouse: Warehouse, records: DataFrame) -> StagedWrite:
    """Stage materialized records into the daily facts, as a patch or a partition overwrite.

    If the batch is too large to broadcast, the existing rows of the affected months are shuffled
    either way. Overwriting those months takes fewer shuffles and avoids merge-on-read, so it is
    preferred unless the existing rows far outnumber the new records.
    """
    table = tables.FACT_USAGE_DAILY
    record_count = records.count()
    if record_count > joins.MAX_BROADCAST_KEYS:
        partitions = get_affected_partitions(table, records)
        existing_df = (
            warehouse.read(table, partitions)
            if warehouse.has(table)
            else records.limit(0)
        )
        existing_count = existing_df.count()
        if existing_count <= MAX_DAYS_REWRITTEN * record_count:
            return stage_usage_days(
                warehouse,
                existing_df.unionByName(records),
                existing_count + record_count,
                partitions,
            )
    return stage_upsert(warehouse, table, records, merge_usage_days)


def stream_activity_periods(
    warehouse: Warehouse, usage: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Sessionize each customer's usage into activity periods, split on gaps of over 30 days.

    New days are merged into existing periods as intervals, so a late record can bridge two periods.
    Bitmasks of previously seen days prevent a day from being counted twice.
    """
    month_keys = list(DAYS_SEEN.key)

    def merge_masks(masks_df: DataFrame) -> DataFrame:
        return masks_df.groupBy(*month_keys).agg(F.bit_or("day_mask").alias("day_mask"))

    def merge_periods(periods_df: DataFrame) -> DataFrame:
        # A customer has at most two intervals per month, so one shuffle suffices for the merge.
        partitioned_df = periods_df.repartition("customer_id")
        return merge_intervals(partitioned_df, "customer_id", MAX_SILENCE_DAYS).drop(
            "number", "gap"
        )

    def to_intervals(activity_df: DataFrame) -> DataFrame:
        with_seen_df = activity_df.withColumn("seen", F.lit(0))
        if warehouse.has(DAYS_SEEN):
            seen_df = get_affected_rows(warehouse, DAYS_SEEN, activity_df)
            with_seen_df = activity_df.join(
                seen_df.withColumnRenamed("day_mask", "seen"), month_keys, "left"
            )
        return with_seen_df.select(
            "customer_id",
            first_active_day().alias("first_day"),
            last_active_day().alias("last_day"),
            F.expr("bit_count(day_mask & ~coalesce(seen, 0))").alias("active_days"),
            "total_minutes",
        )

    def stage_periods(activity_df: DataFrame) -> StagedWrite:
        with stored_briefly(to_intervals(activity_df), "intervals") as intervals_df:
            return stage_upsert(
                warehouse, ACTIVITY_PERIODS, intervals_df, merge_periods
            )

    def stage_batch(records: DataFrame) -> list[StagedWrite]:
        total_minutes = sum_or_zero("minutes_used_clean", result_type="bigint").alias(
            "total_minutes"
        )
        with stored_briefly(
            aggregate_monthly_activity(records, total_minutes), "activity"
        ) as activity_df:
            return run_concurrently(
                warehouse.spark,
                lambda: stage_upsert(warehouse, DAYS_SEEN, activity_df, merge_masks),
                lambda: stage_periods(activity_df),
            )

    valid_df = staging.USAGE.keyed(staging.USAGE.clean(usage))
    stream_df = valid_df.select("customer_id", "usage_date_clean", "minutes_used_clean")
    return start_foreach_batch_query(
        warehouse, "activity_periods", stream_df, stage_batch, interval
    )


def stream_feed_quality(
    warehouse: Warehouse, usage_feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Split the usage feed into clean and quarantine tables, and track hourly quality metrics."""

    def stage_batch(deliveries: DataFrame) -> list[StagedWrite]:
        accepted_write, rejected_write = run_concurrently(
            warehouse.spark,
            lambda: stage_new_records(
                warehouse, CLEAN_USAGE_RECORDS, USAGE_FEED.accepted(deliveries)
            ),
            lambda: USAGE_FEED.stage_rejected(warehouse, deliveries),
        )
        quarantined_df = USAGE_FEED.clean(warehouse.read_staged(rejected_write))
        metrics_df = hourly_feed_quality(
            deliveries, warehouse.read_staged(accepted_write).union(quarantined_df)
        )
        return [
            accepted_write,
            rejected_write,
            stage_increments(warehouse, FEED_QUALITY, metrics_df, "hour_start"),
        ]

    return start_foreach_batch_query(
        warehouse, "feed_quality", usage_feed, stage_batch, interval
    )


def hourly_feed_quality(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Count raw rows, and quality issues in the deduplicated typed records, per UTC export hour."""
    hour_start = utc_hour("exported_at").alias("hour_start")
    delay_days = F.datediff(utc_date("exported_at"), "usage_date_clean").alias("delay")
    tagged_dfs = [
        records.select(
            hour_start, F.lit(True).alias("is_record"), "customer_id", delay_days
        ),
        deliveries.select(hour_start, F.lit(False).alias("is_record")),
    ]
    combined_df = union_all(tagged_dfs, fill_missing=True)
    metric_conditions = {
        "deliveries": "NOT is_record",
        "records": "is_record",
        "null_customer_records": "is_record AND customer_id IS NULL",
        "null_date_records": "is_record AND delay IS NULL",
        "accepted_records": "customer_id IS NOT NULL AND delay IS NOT NULL",
        "late_records": f"customer_id IS NOT NULL AND delay >= {LATE_AFTER_DAYS}",
        "future_records": "customer_id IS NOT NULL AND delay < 0",
    }
    count_exprs = (
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in metric_conditions.items()
    )
    return combined_df.groupBy("hour_start").agg(*count_exprs)
