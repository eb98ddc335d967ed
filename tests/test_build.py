"""Tests for the warehouse build: hand-computed results, quarantine and restarts."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from lapsewise.plans import jobs, sql, tables
from lapsewise.plans.build import BUILT, KEPT, WarehouseBuild
from lapsewise.plans.model import Model
from lapsewise.sources.schemas import ExportError
from lapsewise.sources.warehouse import Warehouse
from tests.samples import SIX_CUSTOMERS
from tests.support import (
    Stopped,
    format_rows,
    assert_frames_equal,
    reopen,
    rows,
    run_sql,
    sorted_rows,
    write_rows,
    write_source,
)


def read_stored_rows(spark, root: str, table) -> list[str]:
    df = Warehouse(spark, root).read(table)
    return format_rows(df.orderBy(*(table.key or df.columns)))


def rebuild_tables(spark, source: str, warehouse: Warehouse, **options) -> set[str]:
    actions = WarehouseBuild(
        Warehouse(spark, source), reopen(warehouse), **options
    ).run()
    return {table.name for table in tables.MATERIALIZED if actions[table] == BUILT}


def test_churn_starts_on_day_31_and_uses_uncorrected_end_dates(spark, six_built):
    assert read_stored_rows(spark, six_built, tables.CHURN_LABELS) == [
        "1 2024-06-30 2024-05-30 1 2024-05-30",
        "2 2024-06-30 2024-05-31 0 -",
        "3 2024-06-30 2024-01-01 1 2024-01-01",
        "5 2024-06-30 2024-06-30 0 -",
        "6 2024-06-30 - 0 -",
    ]


def test_payment_ids_are_ordered_by_customer_and_date_nulls_last(spark, six_built):
    assert read_stored_rows(spark, six_built, tables.FACT_PAYMENTS) == [
        "1 1 2024-01-05 19.99 USD credit_card TRUE",
        "2 1 2024-02-05 20.01 EUR paypal FALSE",
        "3 2 2024-01-10 9.99 UNKNOWN bank_transfer UNKNOWN",
        "4 2 2024-04-10 - USD other TRUE",
        "5 5 2024-04-15 15.00 USD credit_card FALSE",
        "6 5 - 15.00 USD unknown FALSE",
    ]


def test_aggregates_usage_by_customer_and_day(spark, six_built):
    assert read_stored_rows(spark, six_built, tables.FACT_USAGE_DAILY) == [
        "1 2024-01-13 4 31 3 UNKNOWN",
        "1 2024-02-03 1 - 0 TRUE",
        "2 2024-01-20 - 45 3 FALSE",
        "5 2024-02-20 3 45 2 TRUE",
    ]


def test_missing_features_default_to_zero(spark, six_built):
    assert read_stored_rows(spark, six_built, tables.CUSTOMER_FEATURES) == [
        "1 1 2024-05-30 2024-06-30 532 1 2 24.995 40.00 2 0.5000 2 31 15.50 0.5000",
        "2 0 - 2024-06-30 515 0 1 9.99 9.99 2 0.5000 1 45 45.00 0.0000",
        "3 1 2024-01-01 2024-06-30 483 1 1 0.0 0.00 0 0.0000 0 0 0.00 0.0000",
        "4 0 - 2024-06-30 0 0 0 0.0 0.00 0 0.0000 0 0 0.00 0.0000",
        "5 0 - 2024-06-30 417 1 1 15.0 30.00 2 0.0000 1 45 45.00 1.0000",
        "6 0 - 2024-06-30 395 1 1 1.23 0.00 0 0.0000 0 0 0.00 0.0000",
    ]


def test_build_creates_layers_and_writes_validation_report(spark, six_built):
    assert {"raw", "staging", "core", "analytics"} <= {
        p.name for p in Path(six_built).iterdir()
    }
    assert len(read_stored_rows(spark, six_built, tables.VALIDATION_REPORT)) == 24


def test_published_views_are_queryable(spark, six_built):
    jobs.publish_views(spark, six_built)
    result = spark.sql(
        "SELECT count(*) FROM dim_customer JOIN payments_clean USING (customer_id) "
        "WHERE churned = 1"
    )
    assert rows(result) == [(2,)]


def test_quarantined_rows_include_raw_values_and_reason(spark, tmp_path, warehouse):
    def make_subscription(subscription_id, customer_id, fee):
        return (
            subscription_id,
            customer_id,
            "2024-01-01",
            None,
            "active",
            None,
            "0",
            fee,
        )

    raw_rows = [
        make_subscription("1", "9", "10"),
        make_subscription("SUB-01", "9", "10.00"),
        make_subscription("1", "n/a", "99"),
        make_subscription("2", "9", "10"),
        make_subscription(" 2", "9", "11"),
        make_subscription("", "9", "12"),
    ]
    source = write_source(tmp_path / "exports", {"raw_subscriptions": raw_rows})
    loaded_df = jobs.fact_subscriptions(spark, source, warehouse.root.uri)

    rejected_df = reopen(warehouse).read(tables.quarantine("subscriptions"))
    assert rows(loaded_df.select("subscription_id")) == [(1,)]
    assert sorted_rows(
        rejected_df.select("monthly_fee", "subscription_id", "reason")
    ) == [
        ("10", "2", "conflicting_key"),
        ("11", " 2", "conflicting_key"),
        ("12", "", "missing_key"),
        ("99", "1", "missing_key"),
    ]


def test_build_fails_on_missing_export_or_schema_mismatch(spark, tmp_path):
    with pytest.raises(ExportError, match="payments is missing"):
        jobs.fact_payments(spark, str(tmp_path))
    spark.range(1).toDF("customer_id").write.parquet(
        str(tmp_path / "raw_payments.parquet")
    )
    with pytest.raises(
        ExportError, match="customer_id is bigint, payment_date is missing"
    ):
        jobs.fact_payments(spark, str(tmp_path))


def test_build_resumes_after_failure_between_write_and_publish(
    spark, messy, warehouse, monkeypatch
):
    original_publish = warehouse.publish

    def fail_on_dim_customer(*loads, **options):
        if loads[0].table == tables.DIM_CUSTOMER:
            raise Stopped
        original_publish(*loads, **options)

    monkeypatch.setattr(warehouse, "publish", fail_on_dim_customer)
    with pytest.raises(Stopped):
        WarehouseBuild(Warehouse(spark, messy), warehouse).run()
    published = {
        table: warehouse.folders(table)
        for table in tables.MATERIALIZED
        if warehouse.has(table)
    }

    report_df = jobs.resume_warehouse_build(spark, messy, warehouse.root.uri)
    resumed = reopen(warehouse)
    assert tables.DIM_CUSTOMER not in published
    skipped_tables = {
        row.table_name for row in report_df.collect() if row.action == "kept"
    }
    assert skipped_tables == {table.name for table in published}
    assert {table: resumed.folders(table) for table in published} == published
    for table in tables.MATERIALIZED:
        assert_frames_equal(
            resumed.read(table),
            run_sql({**sql.CORE, **sql.ANALYTICS}[table.name], messy),
        )


def test_only_tables_downstream_of_a_change_are_rebuilt(spark, tmp_path, warehouse):
    source = write_source(tmp_path / "exports", SIX_CUSTOMERS)
    assert len(rebuild_tables(spark, source, warehouse)) == 11
    assert rebuild_tables(spark, source, warehouse) == set()

    write_rows(
        Path(source, "raw_usage.parquet"), "raw_usage", SIX_CUSTOMERS["raw_usage"][:2]
    )
    usage_dependents = {"fact_usage_daily", "usage_summary", "customer_features"}
    assert rebuild_tables(spark, source, warehouse) == usage_dependents

    churn_kpis = {table.name for table in tables.KPIS if table.name.startswith("churn")}
    date_dependents = {"churn_labels", "dim_customer", "customer_features", *churn_kpis}
    assert (
        rebuild_tables(spark, source, warehouse, analysis_date=date(2025, 1, 1))
        == date_dependents
    )
    assert Model(reopen(warehouse)).rule.analysis_date == date(2025, 1, 1)
    assert len(rebuild_tables(spark, source, warehouse, force=True)) == 11


def test_single_table_build_detects_upstream_changes_without_materializing_inputs(
    spark, tmp_path, warehouse
):
    source = write_source(tmp_path / "exports", SIX_CUSTOMERS)
    features = tables.CUSTOMER_FEATURES

    def build_features(**options) -> str:
        return WarehouseBuild(Warehouse(spark, source), warehouse, **options).run(
            [features]
        )[features]

    assert (build_features(), build_features(), build_features(grace_days=29)) == (
        BUILT,
        KEPT,
        BUILT,
    )
    assert list(filter(warehouse.has, tables.MATERIALIZED)) == [features]
    assert Model(reopen(warehouse)).rule.grace_days == 29
    write_rows(Path(source, "raw_usage.parquet"), "raw_usage", [])
    assert build_features(grace_days=29) == BUILT


def test_refreshes_stale_materialized_inputs_before_reading(spark, tmp_path, warehouse):
    source = write_source(tmp_path / "exports", SIX_CUSTOMERS)
    target = warehouse.root.uri
    jobs.fact_payments(spark, source, target)
    first_payment = SIX_CUSTOMERS["raw_payments"][:1]
    write_rows(Path(source, "raw_payments.parquet"), "raw_payments", first_payment)
    assert format_rows(jobs.monthly_revenue(spark, source, target)) == [
        "2024-01-01 19.99 1"
    ]


def test_strict_view_raises_on_invalid_value(spark, six, messy):
    assert_frames_equal(
        jobs.usage_clean(spark, six, strict=True), jobs.usage_clean(spark, six)
    )
    with pytest.raises(PySparkException, match="impossible or out of range"):
        jobs.usage_clean(spark, messy, strict=True).collect()


def test_grace_period_is_configurable(spark, six, warehouse):
    WarehouseBuild(Warehouse(spark, six), warehouse, grace_days=29).run(
        [tables.CHURN_LABELS]
    )
    churned_df = (
        warehouse.read(tables.CHURN_LABELS).filter("churned = 1").select("customer_id")
    )
    assert sorted_rows(churned_df) == [(1,), (2,), (3,)]
