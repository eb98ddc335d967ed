"""Tests that jobs avoid unnecessary scans, shuffles and writes."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path
from threading import Lock

import pytest

from lapsewise.analyses import billing, snapshots
from lapsewise.incremental import feeds
from lapsewise.incremental.subscriptions import merge_subscription_updates
from lapsewise.operators import joins
from lapsewise.plans import tables
from lapsewise.plans.build import build_tables
from lapsewise.plans.model import Model, open_model
from lapsewise.quality.jobs import row_count_summary
from lapsewise.sources.warehouse import Warehouse
from lapsewise.streaming import jobs as streams
from lapsewise.streaming.subscriptions import SUBSCRIPTION_STATE
from lapsewise.streaming.usage import ACTIVITY_PERIODS, DAYS_SEEN
from tests.support import (
    assert_frames_equal,
    physical_plan,
    reopen,
    setting,
    count_shuffled_rows,
)

STORED, CHANGED = 100_000, 100


def updates(spark, count: int, day: int):
    attribute_columns = (
        "status",
        "cancellation_reason",
        "renewal_count",
        "monthly_fee",
    )
    return spark.range(count).selectExpr(
        f"id + {day * STORED} AS update_id",
        f"TIMESTAMP '2026-07-0{day}' AS exported_at",
        *(f"string(id) AS {column}" for column in ("subscription_id", "customer_id")),
        *(f"'2026-07-0{day}' AS {column}" for column in ("start_date", "end_date")),
        *(f"'{day}' AS {column}" for column in attribute_columns),
    )


def usage(spark, count: int, day: int):
    usage_columns = ("logins", "minutes_used", "core_features_used", "is_mobile_user")
    return spark.range(count).selectExpr(
        "string(id) AS customer_id",
        "'2026-07-01' AS usage_date",
        *(f"'{day}' AS {column}" for column in usage_columns),
    )


@pytest.fixture
def patches(spark, monkeypatch):
    """Record the shuffled row count of each table's latest patch, with auto-broadcast disabled."""
    shuffle_counts = {}
    stage_patch = Warehouse.stage_patch
    lock = Lock()

    def stage_patch_spy(warehouse, table, rows):
        with lock:
            shuffle_counts[table] = count_shuffled_rows(rows)
        return stage_patch(warehouse, table, rows)

    monkeypatch.setattr(Warehouse, "stage_patch", stage_patch_spy)
    with setting(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield shuffle_counts


def assert_incremental_write(before: Warehouse, table, shuffle_counts) -> None:
    after = reopen(before)
    new_folders = set(after.folders(table)) - set(before.folders(table))
    assert set(before.folders(table)) < set(after.folders(table))
    written_df = after.spark.read.parquet(
        *(f"{after.root.locate(folder)}/*" for folder in new_folders)
    )
    assert written_df.count() == CHANGED
    assert 0 < shuffle_counts[table] <= 5 * CHANGED
    assert after.read(table).count() == STORED


def test_merge_does_not_shuffle_or_rewrite_unchanged_rows(spark, warehouse, patches):
    merge_subscription_updates(warehouse, updates(spark, STORED, day=1))
    merged_df = merge_subscription_updates(
        reopen(warehouse), updates(spark, CHANGED, day=2)
    )
    assert merged_df.filter("monthly_fee_clean = 2").count() == CHANGED
    assert_incremental_write(warehouse, tables.FACT_SUBSCRIPTIONS, patches)


@pytest.mark.parametrize(
    "job, folder, deliver, changed",
    [
        (
            streams.stream_subscription_state,
            "subscription_updates",
            updates,
            [SUBSCRIPTION_STATE],
        ),
        (streams.stream_usage_daily, "usage", usage, [tables.FACT_USAGE_DAILY]),
        (
            streams.stream_activity_periods,
            "usage",
            usage,
            [ACTIVITY_PERIODS, DAYS_SEEN],
        ),
    ],
)
def test_stream_does_not_shuffle_or_rewrite_unchanged_rows(
    spark, tmp_path, warehouse, patches, job, folder, deliver, changed
):
    for count, day in ((STORED, 1), (CHANGED, 2)):
        before = reopen(warehouse)
        deliver(spark, count, day).write.parquet(str(tmp_path / folder), mode="append")
        job(spark, str(tmp_path), warehouse.root.uri)
    for table in changed:
        assert_incremental_write(before, table, patches)


def test_affected_rows_are_correct_when_batch_exceeds_broadcast_limit(
    spark, six_built, monkeypatch
):
    warehouse = Warehouse(spark, six_built)
    table = tables.FACT_SUBSCRIPTIONS
    batch_df = warehouse.read(table).filter("customer_id = 1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    with setting(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        affected_df = feeds.get_affected_rows(warehouse, table, batch_df)
        assert "Broadcast" not in physical_plan(affected_df)
        assert_frames_equal(affected_df, batch_df)


def test_row_count_summary_writes_no_checkpoints_and_parses_usage_once(spark, six):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/*"))
    with setting(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(row_count_summary(spark, six))
    assert set(checkpoint_dir.glob("*/*")) == before
    assert len(re.findall(r"FileScan parquet \[\w[^\n]*raw_usage", plan)) == 1


def test_joins_keyed_only_on_customer_id_have_no_block_predicate(spark, six_built):
    model = open_model(spark, six_built)
    subscriptions_df = model[tables.FACT_SUBSCRIPTIONS]
    matched_df = billing.match_payments_to_subscriptions(
        model.payments, subscriptions_df
    )
    customer_joins = re.findall(
        r"Join \[customer_id#\w+\],[^\n]*", physical_plan(matched_df)
    )
    assert customer_joins and not any(
        " block#" in join or "(block#" in join for join in customer_joins
    )


def test_usage_reads_prune_monthly_partitions(spark, messy):
    def get_input_months(df) -> list[int]:
        partitions = re.findall(
            r"fact_usage_daily/\w+/part=(\d+)", " ".join(df.inputFiles())
        )
        return sorted(set(map(int, partitions)))

    model = Model(
        build_tables(spark, messy, None, [*tables.RAW, tables.FACT_USAGE_DAILY])
    )
    usage_df = model.usage_within((date(2025, 3, 31), date(2025, 5, 1)))
    assert get_input_months(usage_df) == [202503, 202504, 202505]
    assert_frames_equal(
        usage_df,
        model.usage.filter("usage_date_clean BETWEEN '2025-03-31' AND '2025-05-01'"),
    )
    snapshot_df = snapshots.customer_snapshots(model, [date(2025, 7, 1)])
    assert get_input_months(snapshot_df) == [202504, 202505, 202506, 202507]
