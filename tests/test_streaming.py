"""Test that streams match brute-force results despite late data, duplicates and restarts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from lapsewise.incremental import feeds
from lapsewise.incremental import sql as feed_sql
from lapsewise.operators import joins, spreading
from lapsewise.plans import sql, staging, tables
from lapsewise.plans.jobs import monthly_revenue
from lapsewise.plans.model import open_model
from lapsewise.reports.sql import PROFILES
from lapsewise.sources import schemas
from lapsewise.sources.exports import read_feed
from lapsewise.streaming import jobs, payments, subscriptions, usage
from lapsewise.streaming.runner import read_deliveries
from tests.samples import generate_dirty_dataset
from tests.support import (
    Stopped,
    format_rows,
    assert_frames_equal,
    reopen,
    rows,
    run_sql,
    write_rows,
)

BATCHES = 3


@pytest.fixture
def run_with_stops(spark, tmp_path, warehouse):
    """Stream the dirty dataset in three batches, injecting failures after and before a publish."""

    def run(start_query, *source_names):
        for name in source_names:
            export_name = name if name in schemas.FEEDS else f"raw_{name}"
            for batch_id in range(BATCHES):
                batch_rows = generate_dirty_dataset()[export_name][batch_id::BATCHES]
                write_rows(
                    tmp_path / name / f"{batch_id}.parquet", export_name, batch_rows
                )
        streams = [
            read_deliveries(spark, str(tmp_path / name), name, 1)
            for name in source_names
        ]

        for fail_after_publish in (True, False):
            failing_warehouse = reopen(warehouse)
            failing_warehouse.publish = partial(
                inject_failure, failing_warehouse.publish, fail_after_publish
            )
            with pytest.raises(StreamingQueryException, match="Stopped"):
                start_query(failing_warehouse, *streams).awaitTermination()
        start_query(reopen(warehouse), *streams).awaitTermination()
        return reopen(warehouse)

    def inject_failure(publish, fail_after_publish, *loads, **options):
        if fail_after_publish:
            publish(*loads, **options)
        raise Stopped

    return run


def records(query: str, source: str) -> list[SimpleNamespace]:
    return [SimpleNamespace(**row) for row in run_sql(query, source).to_pylist()]


def cancellations(source: str) -> list[SimpleNamespace]:
    updates = records(feed_sql.ACCEPTED_UPDATES, source)
    return [
        update for update in updates if update.status_clean in ("cancelled", "churned")
    ]


def assert_rows(actual_df, expected: list[tuple]) -> None:
    assert expected
    assert Counter(rows(actual_df)) == Counter(expected)


def test_daily_usage(spark, messy, run_with_stops):
    warehouse = run_with_stops(usage.stream_usage_daily, "usage")
    assert_frames_equal(
        warehouse.read(tables.FACT_USAGE_DAILY), run_sql(sql.FACT_USAGE_DAILY, messy)
    )
    rejected_df = staging.USAGE.unkeyed(open_model(spark, messy)[tables.RAW_USAGE])
    assert_frames_equal(warehouse.read(tables.quarantine("usage")), rejected_df)


@pytest.mark.parametrize("days_per_record, is_patched", [(4, False), (0, True)])
def test_large_usage_batches_rewrite_partitions_unless_rewrite_limit_is_exceeded(
    messy, run_with_stops, monkeypatch, days_per_record, is_patched
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(usage, "MAX_DAYS_REWRITTEN", days_per_record)
    warehouse = run_with_stops(usage.stream_usage_daily, "usage")
    assert_frames_equal(
        warehouse.read(tables.FACT_USAGE_DAILY), run_sql(sql.FACT_USAGE_DAILY, messy)
    )
    assert any(is_patch for *_, is_patch in warehouse.inventory()) == is_patched


def test_monthly_revenue(messy, run_with_stops):
    warehouse = run_with_stops(payments.stream_monthly_revenue, "payments")
    assert_frames_equal(
        warehouse.read(tables.MONTHLY_REVENUE), run_sql(sql.MONTHLY_REVENUE, messy)
    )


def test_subscription_state(messy, run_with_stops):
    warehouse = run_with_stops(
        subscriptions.stream_subscription_state, "subscription_updates"
    )
    state_df = warehouse.read(subscriptions.SUBSCRIPTION_STATE)

    latest_updates_sql = (
        f"SELECT * REPLACE ({sql.REPAIRED_END}) FROM ({feed_sql.LATEST_UPDATES})"
    )
    assert_frames_equal(
        state_df.drop("last_exported_at", "update_count"),
        run_sql(latest_updates_sql, messy),
    )
    export_times = defaultdict(list)
    for update in records(feed_sql.ACCEPTED_UPDATES, messy):
        export_times[update.subscription_id].append(update.exported_at)
    assert_rows(
        state_df.select("subscription_id", "last_exported_at", "update_count"),
        [
            (subscription_id, max(times), len(times))
            for subscription_id, times in export_times.items()
        ],
    )


def test_cancellation_windows(messy, run_with_stops):
    warehouse = run_with_stops(
        subscriptions.stream_cancellation_windows, "subscription_updates"
    )

    fees_by_key = defaultdict(list)
    for update in cancellations(messy):
        midnight = update.exported_at.replace(hour=0, minute=0, second=0, microsecond=0)
        for hours in range(-18, 24, 6):
            start = midnight + timedelta(hours=hours)
            end = midnight + timedelta(hours=hours + 24)
            if start <= update.exported_at < end:
                fees_by_key[start, end, update.cancellation_reason_clean].append(
                    update.monthly_fee_clean
                )
    expected = [
        (*key, len(fees), sum(filter(None, fees))) for key, fees in fees_by_key.items()
    ]
    assert_rows(warehouse.read(subscriptions.CANCELLATION_WINDOWS), expected)


def test_late_payment_alerts(spark, messy, run_with_stops):
    start_query = partial(
        payments.stream_late_payment_alerts, customers=open_model(spark, messy)
    )
    warehouse = run_with_stops(start_query, "payment_feed")

    active_profiles = {
        c.customer_id: (c.plan_type_clean, c.late_payment_rate, c.total_payments_amount)
        for c in records(PROFILES, messy)
        if c.has_active_subscription and not c.churned
    }
    expected = [
        (
            p.record_id,
            p.exported_at,
            p.customer_id,
            p.payment_date_clean,
            p.amount_clean,
        )
        + active_profiles[p.customer_id]
        for p in records(feed_sql.ACCEPTED_PAYMENT_RECORDS, messy)
        if p.late_payment_flag_clean == "TRUE" and p.customer_id in active_profiles
    ]
    assert_rows(warehouse.read(payments.LATE_PAYMENT_ALERTS), expected)


def test_charges_after_cancellation(spark, messy, run_with_stops):
    start_query = payments.stream_charges_after_cancellation
    warehouse = run_with_stops(start_query, "subscription_updates", "payment_feed")

    charges = records(feed_sql.ACCEPTED_PAYMENT_RECORDS, messy)
    expected = [
        (c.update_id, p.record_id, c.customer_id, c.subscription_id)
        + (c.exported_at, p.exported_at, p.amount_clean)
        for c in cancellations(messy)
        for p in charges
        if c.customer_id == p.customer_id
        and timedelta(0) < p.exported_at - c.exported_at <= timedelta(hours=720)
    ]
    assert_rows(warehouse.read(payments.CHARGES_AFTER_CANCELLATION), expected)
    join_inputs = map(
        warehouse.read, (payments.SEEN_CANCELLATIONS, payments.SEEN_CHARGES)
    )
    assert_rows(payments.charges_after(*join_inputs, records_per_slice=3), expected)


def test_activity_periods(messy, run_with_stops):
    warehouse = run_with_stops(usage.stream_activity_periods, "usage")

    periods = []
    for row in records(f"FROM ({sql.FACT_USAGE_DAILY}) ORDER BY 1, 2", messy):
        customer_id = row.customer_id
        first_day = row.usage_date_clean
        active_days = 0
        minutes = 0
        if (
            periods
            and periods[-1][0] == customer_id
            and (first_day - periods[-1][2]).days <= 30
        ):
            _, first_day, _, active_days, minutes = periods.pop()
        minutes += row.minutes_used_clean or 0
        periods.append(
            (customer_id, first_day, row.usage_date_clean, active_days + 1, minutes)
        )
    assert_rows(warehouse.read(usage.ACTIVITY_PERIODS), periods)


def test_feed_quality(spark, messy, run_with_stops):
    warehouse = run_with_stops(usage.stream_feed_quality, "usage_feed")

    rows_by_hour = defaultdict(list)
    cleaned_usage_sql = (
        f"SELECT record_id, exported_at, {sql.USAGE_COLUMNS} FROM usage_feed"
    )
    for row in records(cleaned_usage_sql, messy):
        rows_by_hour[row.exported_at.replace(minute=0, second=0, microsecond=0)].append(
            row
        )
    expected = []
    for hour, hour_rows in rows_by_hour.items():
        keys = list(
            {
                r.record_id: (r.customer_id, r.usage_date_clean) for r in hour_rows
            }.values()
        )
        null_counts = [column.count(None) for column in zip(*keys)]
        delays = [(hour.date() - key[1]).days for key in keys if None not in key]
        timeliness_counts = (
            len(delays),
            sum(d >= 2 for d in delays),
            sum(d < 0 for d in delays),
        )
        expected.append(
            (hour, len(hour_rows), len(keys), *null_counts, *timeliness_counts)
        )
    assert_rows(warehouse.read(usage.FEED_QUALITY), expected)

    deduplicated_df = read_feed(spark, messy, "usage_feed").distinct()
    assert_frames_equal(
        warehouse.read(usage.CLEAN_USAGE_RECORDS),
        feeds.USAGE_FEED.accepted(deduplicated_df),
    )
    assert_frames_equal(
        warehouse.read(feeds.USAGE_FEED.quarantine),
        staging.USAGE.unkeyed(deduplicated_df),
    )


def test_late_data_merges_activity_periods_across_runs(spark, tmp_path, warehouse):
    def ingest_batch(name: str, *days: str) -> list[str]:
        usage_rows = [("1", day, "1", "10", "1", "n") for day in days]
        write_rows(tmp_path / "usage" / f"{name}.parquet", "raw_usage", usage_rows)
        periods_df = jobs.stream_activity_periods(
            spark, str(tmp_path), warehouse.root.uri
        )
        return format_rows(periods_df.orderBy("first_day"))

    assert ingest_batch("first", "2025-01-01", "2025-01-31", "2025-03-03") == [
        "1 2025-01-01 2025-01-31 2 20",
        "1 2025-03-03 2025-03-03 1 10",
    ]
    assert ingest_batch("second", "2025-02-01", "2025-01-31") == [
        "1 2025-01-01 2025-03-03 4 50"
    ]


def test_ingests_new_file_with_old_modification_time(spark, tmp_path, warehouse):
    payment = ("1", "2025-01-05", "10", "EUR", "cc", "0")
    write_rows(tmp_path / "payments" / "recent.parquet", "raw_payments", [payment])
    jobs.stream_monthly_revenue(spark, str(tmp_path), warehouse.root.uri)

    write_rows(tmp_path / "payments" / "restored.parquet", "raw_payments", [payment])
    os.utime(tmp_path / "payments" / "restored.parquet", (10**9, 10**9))
    revenue_df = jobs.stream_monthly_revenue(spark, str(tmp_path), warehouse.root.uri)
    assert format_rows(revenue_df) == ["2025-01-01 20.00 2"]


def test_running_stream_ingests_new_files(spark, tmp_path, warehouse):
    input_dir = tmp_path / "payments"
    input_dir.mkdir()
    payments_df = read_deliveries(spark, str(input_dir), "payments")
    query = payments.stream_monthly_revenue(
        warehouse, payments_df, interval="100 milliseconds"
    )
    try:
        for name, expected in (
            ("first", "2025-01-01 10.00 1"),
            ("second", "2025-01-01 20.00 2"),
        ):
            write_rows(
                tmp_path / name, "raw_payments", [("1", "2025-01-05", "10", "", "", "")]
            )
            (tmp_path / name).rename(input_dir / name)
            query.processAllAvailable()
            assert format_rows(reopen(warehouse).read(tables.MONTHLY_REVENUE)) == [
                expected
            ]
    finally:
        query.stop()


def test_stream_fails_when_checkpoint_is_missing(spark, tmp_path, warehouse):
    write_rows(tmp_path / "payments" / "0.parquet", "raw_payments", [])
    warehouse.publish(
        notes={"stream:monthly_revenue": {"id": "an earlier stream", "batch": 0}}
    )
    with pytest.raises(
        StreamingQueryException, match="checkpoint of monthly_revenue is lost"
    ):
        jobs.stream_monthly_revenue(spark, str(tmp_path), warehouse.root.uri)


def test_stream_resumes_after_batch_build_overwrites_its_output(
    spark, six, tmp_path, warehouse
):
    root = warehouse.root.uri
    payment = ("1", "2024-01-05", "10", "EUR", "cc", "0")
    batch_result = format_rows(monthly_revenue(spark, six, root))
    for name in ("first", "second"):
        write_rows(tmp_path / "payments" / f"{name}.parquet", "raw_payments", [payment])
        streamed_df = jobs.stream_monthly_revenue(spark, str(tmp_path), root)
        assert format_rows(streamed_df)[0] == "2024-01-01 39.98 3"
        assert format_rows(monthly_revenue(spark, six, root)) == batch_result


@pytest.mark.parametrize("column", ["update_id", "exported_at", "renewal_count"])
def test_stream_fails_when_input_file_is_missing_a_column(
    spark, messy, tmp_path, warehouse, column
):
    input_dir = tmp_path / "subscription_updates"
    updates_df = read_feed(spark, messy, input_dir.name)
    updates_df.write.parquet(str(input_dir))
    updates_df.drop(column).write.parquet(str(input_dir), mode="append")
    with pytest.raises(
        StreamingQueryException, match=f"subscription_updates lacks {column}"
    ):
        jobs.stream_cancellation_windows(spark, str(tmp_path), warehouse.root.uri)
    assert not reopen(warehouse).has(subscriptions.CANCELLATION_WINDOWS)
