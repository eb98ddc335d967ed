"""Tests that feed jobs produce the same tables regardless of batching, replays or interruptions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from lapsewise.incremental import (
    feeds,
    history,
    jobs,
    payments,
    refresh,
    sql,
    subscriptions,
    usage,
)
from lapsewise.plans import core, kpis, staging, tables
from lapsewise.plans import sql as plans_sql
from lapsewise.plans.build import BUILT, WarehouseBuild, build_tables
from lapsewise.plans.jobs import fact_payments
from lapsewise.plans.model import TABLE_DEFINITIONS, Model, open_model
from lapsewise.quality.jobs import validation_suite
from lapsewise.sources.exports import read_feed
from lapsewise.sources.schemas import ExportError
from lapsewise.sources.warehouse import Warehouse
from tests.samples import SIX_CUSTOMERS, generate_dirty_dataset
from tests.support import (
    Stopped,
    assert_frames_equal,
    reopen,
    rows,
    run_sql,
    sorted_rows,
    write_rows,
    write_source,
)


def split_overlapping_batches(feed_df):
    """Split a feed into two batches with overlapping export dates, the newer batch first."""
    return [
        feed_df.filter("exported_at > '2026-07-15'"),
        feed_df.filter("exported_at < '2026-07-20'"),
    ]


def fail_before_publish(job, warehouse: Warehouse, job_input) -> None:
    def fail_publish(*args, **kwargs):
        raise Stopped

    failing_warehouse = reopen(warehouse)
    failing_warehouse.publish = fail_publish
    with pytest.raises(Stopped):
        job(failing_warehouse, job_input)


def assert_quarantined_once(warehouse: Warehouse, feed: feeds.Feed, feed_df) -> None:
    expected_df = feed.view.unkeyed(feed_df.distinct())
    assert not expected_df.isEmpty()
    assert_frames_equal(warehouse.read(feed.quarantine), expected_df)


def test_late_arriving_update_does_not_overwrite_newer_record(spark, messy):
    warehouse = build_tables(spark, messy, None, [tables.FACT_SUBSCRIPTIONS])
    feed_df = read_feed(spark, messy, "subscription_updates")
    fail_before_publish(subscriptions.merge_subscription_updates, warehouse, feed_df)
    for batch_df in split_overlapping_batches(feed_df):
        merged_df = subscriptions.merge_subscription_updates(
            reopen(warehouse), batch_df
        )

    assert_frames_equal(merged_df, run_sql(sql.MERGED_SUBSCRIPTIONS, messy))
    assert_frames_equal(
        subscriptions.merge_subscription_updates(reopen(warehouse), feed_df), merged_df
    )
    assert_quarantined_once(reopen(warehouse), feeds.SUBSCRIPTION_UPDATES, feed_df)


@pytest.mark.parametrize("slice_seconds", [1, 3 * 86400, 10**10])
def test_history_is_independent_of_time_slice_size(spark, messy, slice_seconds):
    snapshot_df = open_model(spark, messy)[tables.FACT_SUBSCRIPTIONS]
    updates_df = feeds.SUBSCRIPTION_UPDATES.accepted(
        read_feed(spark, messy, "subscription_updates")
    )
    history_df = history.subscription_history(snapshot_df, updates_df, slice_seconds)
    assert_frames_equal(history_df, run_sql(sql.SUBSCRIPTION_HISTORY, messy))


@pytest.mark.parametrize("slice_seconds", [1, 2, 3, 5, 100])
def test_unchanged_state_creates_no_new_version_across_time_slices(
    spark, slice_seconds
):
    statuses = "aaaabbabbbbbbbca"
    updates_df = spark.range(len(statuses)).selectExpr(
        "id AS update_id",
        "timestamp_seconds(id) AS exported_at",
        "1L AS subscription_id",
        f"substr('{statuses}', int(id) + 1, 1) AS status_clean",
        "cast(NULL AS decimal(10,2)) AS monthly_fee_clean",
        "date(NULL) AS start_date_clean",
        "date(NULL) AS end_date_clean",
    )
    history_df = history.subscription_history(
        updates_df.filter("id = 0"), updates_df, slice_seconds
    )
    periods_df = history_df.selectExpr(
        "version", "unix_seconds(valid_from)", "unix_seconds(valid_to)"
    )
    boundaries = [None, 4, 6, 7, 14, 15, None]
    assert sorted_rows(periods_df) == [
        (n, boundaries[n - 1], boundaries[n]) for n in range(1, 7)
    ]


def test_label_refresh_is_independent_of_batching_and_idempotent(spark, messy):
    feed_df = read_feed(spark, messy, "subscription_updates")
    single_batch, multi_batch = (
        build_tables(spark, messy, None, [tables.CHURN_LABELS]) for _ in range(2)
    )
    changes_df = subscriptions.refresh_churn_labels(single_batch, feed_df)
    for batch_df in split_overlapping_batches(feed_df):
        subscriptions.refresh_churn_labels(multi_batch, batch_df)
    assert_frames_equal(
        multi_batch.read(tables.CHURN_LABELS), single_batch.read(tables.CHURN_LABELS)
    )

    assert_frames_equal(
        subscriptions.refresh_churn_labels(reopen(single_batch), feed_df), changes_df
    )
    for table in (tables.CHURN_LABELS, subscriptions.CHURN_LABEL_CHANGES):
        assert reopen(single_batch).folders(table) == single_batch.folders(table)


def test_refresh_preserves_pinned_analysis_date(spark, messy):
    pinned_date = date(2025, 9, 1)
    warehouse = build_tables(spark, messy, None, [tables.CHURN_LABELS], pinned_date)
    subscriptions.refresh_churn_labels(
        warehouse, read_feed(spark, messy, "subscription_updates")
    )
    analysis_dates_df = (
        warehouse.read(tables.CHURN_LABELS).select("analysis_date").distinct()
    )
    assert rows(analysis_dates_df) == [(pinned_date,)]


def test_usage_merge_matches_full_rebuild_without_double_counting(spark, messy):
    warehouse = build_tables(spark, messy, None, [tables.FACT_USAGE_DAILY])
    feed_df = read_feed(spark, messy, "usage_feed")
    fail_before_publish(usage.merge_usage_feed, warehouse, feed_df)
    for batch_df in split_overlapping_batches(feed_df):
        usage.merge_usage_feed(reopen(warehouse), batch_df)
    assert usage.merge_usage_feed(reopen(warehouse), feed_df).isEmpty()

    deduplicated_df = feed_df.distinct().drop("record_id", "exported_at")
    all_usage_df = staging.USAGE.clean(
        warehouse.read(tables.RAW_USAGE).union(deduplicated_df)
    )
    assert_frames_equal(
        reopen(warehouse).read(tables.FACT_USAGE_DAILY),
        core.fact_usage_daily(all_usage_df),
    )
    assert_quarantined_once(reopen(warehouse), feeds.USAGE_FEED, feed_df)


def test_merge_writes_only_affected_partitions_and_invalidates_only_downstream_tables(
    spark, messy
):
    warehouse = build_tables(
        spark, messy, None, [tables.FACT_USAGE_DAILY, tables.USAGE_SUMMARY]
    )
    before = set(warehouse.folders(tables.FACT_USAGE_DAILY))
    july_df = read_feed(spark, messy, "usage_feed").filter(
        "usage_date LIKE '2025-07-%'"
    )
    usage.merge_usage_feed(warehouse, july_df)

    changed_folders = before ^ set(warehouse.folders(tables.FACT_USAGE_DAILY))
    assert [folder.rpartition("=")[2] for folder in changed_folders] == ["202507"]
    actions = WarehouseBuild(Warehouse(spark, messy), warehouse, keep_feeds=True).run(
        [tables.USAGE_SUMMARY]
    )
    assert [table for table in actions if actions[table] == BUILT] == [
        tables.USAGE_SUMMARY
    ]


def test_appended_payments_continue_surrogate_key_sequence_and_restate_revenue(
    spark, messy
):
    warehouse = build_tables(
        spark, messy, None, [tables.FACT_PAYMENTS, tables.MONTHLY_REVENUE]
    )
    original_df = warehouse.read(tables.FACT_PAYMENTS)
    feed_df = read_feed(spark, messy, "payment_feed")
    fail_before_publish(payments.append_payment_feed, warehouse, feed_df)
    for batch_df in split_overlapping_batches(feed_df):
        payments.append_payment_feed(reopen(warehouse), batch_df)
    assert payments.append_payment_feed(reopen(warehouse), feed_df).isEmpty()

    model = Model(reopen(warehouse))
    expected_count = (
        original_df.count() + run_sql(sql.APPENDED_PAYMENTS, messy).num_rows
    )
    assert sorted_rows(model.payments.select("payment_id")) == [
        (n + 1,) for n in range(expected_count)
    ]
    assert_frames_equal(
        model.payments.filter("record_id IS NULL").drop("record_id"), original_df
    )
    assert_frames_equal(
        model[tables.MONTHLY_REVENUE], kpis.monthly_revenue(model.payments)
    )
    assert_quarantined_once(model.warehouse, feeds.PAYMENT_FEED, feed_df)


def test_refresh_propagates_feeds_to_features_and_kpis_idempotently(
    spark, messy, warehouse, monkeypatch
):
    build = WarehouseBuild(Warehouse(spark, messy), warehouse)
    build.run()
    stale_df = warehouse.read(tables.CUSTOMER_FEATURES)
    with monkeypatch.context() as incremental_only:
        for table in (
            tables.MONTHLY_REVENUE,
            tables.USAGE_SUMMARY,
            tables.CUSTOMER_FEATURES,
        ):
            incremental_only.setitem(
                TABLE_DEFINITIONS, table, replace(TABLE_DEFINITIONS[table], derive=None)
            )
        refresh.refresh_warehouse(build)

    model = Model(reopen(warehouse))
    assert sorted_rows(model[tables.CUSTOMER_FEATURES]) != sorted_rows(stale_df)
    for table in (tables.DIM_CUSTOMER, tables.CUSTOMER_FEATURES, *tables.KPIS):
        assert_frames_equal(model[table], model.derive(table))
    refresh.refresh_warehouse(build)
    for table in tables.MATERIALIZED:
        assert_frames_equal(warehouse.read(table), model[table])


def test_refresh_backfills_features_for_late_arriving_customer(
    spark, tmp_path, warehouse
):
    all_customers = SIX_CUSTOMERS["raw_customers"]
    source = write_source(
        tmp_path / "exports", {**SIX_CUSTOMERS, "raw_customers": all_customers[1:]}
    )
    build = WarehouseBuild(Warehouse(spark, source), warehouse)
    build.run()
    write_rows(
        tmp_path / "exports" / "raw_customers.parquet", "raw_customers", all_customers
    )
    refresh.refresh_warehouse(build)

    features = (
        warehouse.read(tables.CUSTOMER_FEATURES).filter("customer_id = 1").first()
    )
    assert (features.payment_count, features.usage_days_count) == (2, 2)


def test_dry_run_does_not_modify_source_warehouse(spark, tmp_path):
    root = write_source(tmp_path, generate_dirty_dataset())
    warehouse = build_tables(spark, root, root, [tables.FACT_SUBSCRIPTIONS])
    merged_df = jobs.merge_subscription_updates(spark, root)
    assert_frames_equal(merged_df, run_sql(sql.MERGED_SUBSCRIPTIONS, root))
    before, after = (
        w.folders(tables.FACT_SUBSCRIPTIONS) for w in (warehouse, reopen(warehouse))
    )
    assert after == before


def test_feed_with_missing_column_raises_instead_of_merging_nulls(
    spark, messy, tmp_path
):
    incomplete_df = read_feed(spark, messy, "subscription_updates").drop("end_date")
    incomplete_df.write.parquet(str(tmp_path / "subscription_updates.parquet"))
    with pytest.raises(
        ExportError, match="subscription_updates .* end_date is missing"
    ):
        read_feed(spark, str(tmp_path), "subscription_updates")


def test_rebuild_reverts_feeds_reports_changes_and_allows_replay(
    spark, messy, warehouse
):
    root = warehouse.root.uri
    jobs.refresh_warehouse(spark, messy, root)
    refreshed = reopen(warehouse)
    assert_frames_equal(
        refreshed.read(tables.VALIDATION_REPORT), validation_suite(spark, root)
    )
    audit = {row[0]: row[1:] for row in rows(jobs.audit_rebuild(spark, messy, root))}
    rebuilt = reopen(warehouse)
    assert_frames_equal(
        rebuilt.read(tables.VALIDATION_REPORT), validation_suite(spark, root)
    )
    refresh.refresh_warehouse(
        WarehouseBuild(Warehouse(spark, messy), reopen(warehouse))
    )

    for table in tables.MATERIALIZED:
        expected = run_sql({**plans_sql.CORE, **plans_sql.ANALYTICS}[table.name], messy)
        assert_frames_equal(rebuilt.read(table), expected)
        assert_frames_equal(reopen(warehouse).read(table), refreshed.read(table))
        key_length = len(table.key) or 1
        old, new = (
            {
                row[:key_length]: row
                for row in rows(version.read(table).select(expected.column_names))
            }
            for version in (refreshed, rebuilt)
        )
        matches = [old[key] == new[key] for key in old.keys() & new.keys()]
        counts = (
            len(new.keys() - old),
            len(old.keys() - new),
            matches.count(False),
            matches.count(True),
        )
        assert audit[table.name] == (*counts, expected.num_columns)


def test_payment_replay_after_table_overwrite_does_not_double_count(
    spark, messy, warehouse
):
    jobs.append_payment_feed(spark, messy, warehouse.root.uri)
    rebuilt_df = fact_payments(spark, messy, warehouse.root.uri)
    assert_frames_equal(rebuilt_df, run_sql(plans_sql.FACT_PAYMENTS, messy))

    jobs.append_payment_feed(spark, messy, warehouse.root.uri)
    model = Model(reopen(warehouse))
    assert_frames_equal(
        model[tables.MONTHLY_REVENUE], kpis.monthly_revenue(model.payments)
    )
    actions = WarehouseBuild(Warehouse(spark, messy), model.warehouse).run(
        [tables.MONTHLY_REVENUE]
    )
    assert (actions[tables.FACT_PAYMENTS], actions[tables.MONTHLY_REVENUE]) == (
        BUILT,
        BUILT,
    )


def test_replayed_usage_is_removed_from_quarantine_and_counted_once(
    spark, tmp_path, warehouse
):
    raw_dates = [
        "03-04-2025",
        "2025/04/03",
        " 04-13-2025 ",
        "05-31-2025",
        "02-30-2025",
        "2025/4/3",
    ]
    usage_rows = [("1", day, "1", "10", "1", "y") for day in raw_dates] + [
        ("?", raw_dates[1], *"1111")
    ]
    source = write_source(tmp_path / "exports", {"raw_usage": usage_rows})
    root = warehouse.root.uri
    build_tables(spark, source, root, [tables.FACT_USAGE_DAILY, tables.USAGE_SUMMARY])
    fail_before_publish(usage.replay_rejected_usage, warehouse, ["YYYY/MM/DD"])

    assert sorted_rows(jobs.replay_rejected_usage(spark, source, root)) == [
        (1, date(2025, 4, 3), 2, 20, 2, "TRUE", 1),
        (1, date(2025, 4, 13), 1, 10, 1, "TRUE", 1),
        (1, date(2025, 5, 31), 1, 10, 1, "TRUE", 1),
    ]
    assert jobs.replay_rejected_usage(spark, source, root).isEmpty()
    model = Model(reopen(warehouse))
    expected_summary = [(date(2025, 4, 1), 30, 1), (date(2025, 5, 1), 10, 1)]
    assert sorted_rows(model[tables.USAGE_SUMMARY]) == expected_summary
    rejected_df = model[tables.quarantine("usage")].drop("reason")
    assert sorted_rows(rejected_df) == usage_rows[4:]
