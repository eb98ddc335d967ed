"""Merge new, late-arriving and recovered usage records into the daily usage table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.parsing import is_id, parse_date
from lapsewise.incremental.feeds import USAGE_FEED, stage_new_records, get_affected_rows
from lapsewise.plans import staging
from lapsewise.plans.core import merge_usage_days
from lapsewise.plans.kpis import usage_summary
from lapsewise.plans.tables import (
    FACT_USAGE_DAILY,
    MERGED_USAGE_RECORDS,
    USAGE_SUMMARY,
    quarantine,
)
from lapsewise.session import run_concurrently
from lapsewise.sources.scratch import truncate_lineage
from lapsewise.sources.warehouse import StagedWrite, Warehouse, get_affected_partitions

_DAILY_USAGE_KEY = list(FACT_USAGE_DAILY.key)


def merge_usage_feed(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Merge each record into its customer-day row exactly once, writing only affected rows.

    The merged records are published atomically with their totals, so rerunning an interrupted job
    does not double-count. Returns the rows changed by this run, marked 'inserted' or 'updated'.
    """
    staged_records, staged_rejected = run_concurrently(
        warehouse.spark,
        lambda: stage_new_records(
            warehouse, MERGED_USAGE_RECORDS, USAGE_FEED.accepted(deliveries)
        ),
        lambda: USAGE_FEED.stage_rejected(warehouse, deliveries),
    )
    existing_df, staged_usage = _stage_daily_usage_upsert(
        warehouse, warehouse.read_staged(staged_records)
    )
    warehouse.publish(staged_usage, staged_records, staged_rejected)
    warehouse.compact(FACT_USAGE_DAILY)
    updated_keys = existing_df.select(
        *_DAILY_USAGE_KEY, F.lit("updated").alias("action")
    )
    return (
        warehouse.read_staged(staged_usage)
        .join(updated_keys, _DAILY_USAGE_KEY, "left")
        .fillna("inserted", "action")
    )


def replay_rejected_usage(
    warehouse: Warehouse, date_formats: Sequence[str]
) -> DataFrame:
    """Move quarantined records with a customer id and a date in ``date_formats`` into the facts.

    The facts, monthly summary and quarantine are updated atomically, so no record is lost or
    double-counted. Returns the updated daily rows with their ``recovered_records`` count.
    """
    rejected_df = warehouse.read(quarantine("usage"))
    parsed_date = parse_date(F.col("usage_date"), formats=date_formats)
    is_recoverable = is_id(F.col("customer_id")) & parsed_date.isNotNull()
    reparsed_df = rejected_df.filter(is_recoverable).withColumn(
        "usage_date", parsed_date.cast("string")
    )
    recovered_df = truncate_lineage(staging.USAGE.clean(reparsed_df), "recovered-usage")
    (_, staged_usage), staged_summary, staged_quarantine = run_concurrently(
        warehouse.spark,
        lambda: _stage_daily_usage_upsert(warehouse, recovered_df),
        lambda: warehouse.stage(
            USAGE_SUMMARY,
            recompute_usage_summary(warehouse, recovered_df, merged=False),
        ),
        lambda: warehouse.stage(
            quarantine("usage"), rejected_df.filter(~is_recoverable)
        ),
    )
    warehouse.publish(staged_usage, staged_summary, staged_quarantine)
    counts_df = recovered_df.groupBy(*_DAILY_USAGE_KEY).agg(
        F.count("*").alias("recovered_records")
    )
    return warehouse.read_staged(staged_usage).join(counts_df, _DAILY_USAGE_KEY)


def recompute_usage_summary(
    warehouse: Warehouse, usage_df: DataFrame, merged: bool = True
) -> DataFrame:
    """Return the stored usage summary with the months in ``usage_df`` recomputed.

    ``merged`` indicates whether the stored facts already include those rows.
    """
    facts_df = warehouse.read(
        FACT_USAGE_DAILY, get_affected_partitions(FACT_USAGE_DAILY, usage_df)
    )
    recomputed_df = usage_summary(
        facts_df if merged else facts_df.unionByName(usage_df)
    )
    return (
        warehouse.read(USAGE_SUMMARY)
        .join(recomputed_df, "month", "left_anti")
        .union(recomputed_df)
    )


def _stage_daily_usage_upsert(
    warehouse: Warehouse, records_df: DataFrame
) -> tuple[DataFrame, StagedWrite]:
    """Return the affected daily rows and a staged patch that merges the records into them."""
    existing_df = get_affected_rows(warehouse, FACT_USAGE_DAILY, records_df)
    merged_df = merge_usage_days(
        existing_df.unionByName(records_df.select(*existing_df.columns))
    )
    return existing_df, warehouse.stage_patch(FACT_USAGE_DAILY, merged_df)
