"""Test that quality checks detect bad data and primary key validation rejects invalid tables."""

from __future__ import annotations

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapsewise.operators.frames import union_all
from lapsewise.operators.keys import PrimaryKeyError
from lapsewise.plans import tables
from lapsewise.plans.build import build_tables
from lapsewise.plans.model import Model
from lapsewise.quality import jobs
from lapsewise.quality.reconciliation import ReconciliationError, account_for_raw_rows
from lapsewise.sources.schemas import ExportError
from lapsewise.sources.warehouse import Warehouse
from tests.samples import SIX_CUSTOMERS
from tests.support import assert_frames_equal, reopen, rows, sorted_rows, write_source

SWAPPED_DATES_CHECK = "end_before_start (informational — fixed in core)"

# Synthetic invalid rows, each defined as column overrides on the table's first row.
INVALID_ROWS = {
    tables.CUSTOMERS_CLEAN: [{"customer_id": None, "signup_date_clean": "2014-12-31"}],
    tables.SUBSCRIPTIONS_CLEAN: [{"customer_id": None}]
    + [{"subscription_id": None}] * 2,
    tables.PAYMENTS_CLEAN: [{"amount_clean": -1}],
    tables.USAGE_CLEAN: [{"customer_id": None}],
    tables.DIM_CUSTOMER: [{"customer_id": None}] + [{"customer_id": 77}] * 3,
    tables.FACT_PAYMENTS: [{"customer_id": 99}] * 2,
    tables.FACT_SUBSCRIPTIONS: [{"customer_id": 99}, {"end_date_clean": "2000-01-01"}],
    tables.FACT_USAGE_DAILY: [{"customer_id": 99}] * 3,
    tables.CHURN_LABELS: [
        {"churned": 2},
        {"churned": None},
        {"churned": 0},
        {"churn_date": None},
    ],
    tables.CUSTOMER_FEATURES: [{"tenure_days": -1}, {"churned": 0}],
}


@pytest.fixture(scope="module")
def faulty(spark, six_built, tmp_path_factory) -> str:
    root = shutil.copytree(six_built, tmp_path_factory.mktemp("faulty") / "warehouse")
    model = Model(Warehouse(spark, str(root)))

    def add_invalid_rows(table):
        original_df = model[table]
        template_df = (
            original_df.filter("customer_id = 1").orderBy(original_df.columns).limit(1)
        )
        schema = original_df.schema
        invalid_dfs = (
            template_df.withColumns(
                {c: F.lit(v).cast(schema[c].dataType) for c, v in overrides.items()}
            )
            for overrides in INVALID_ROWS[table]
        )
        return union_all([original_df, *invalid_dfs])

    model.warehouse.publish(
        *model.warehouse.stage_all({t: add_invalid_rows(t) for t in INVALID_ROWS})
    )
    return str(root)


def get_non_passing_checks(report_df) -> dict[tuple[str, str], str]:
    return {
        (table, check): result
        for _, table, check, result in rows(report_df)
        if result != "PASS"
    }


def test_baseline_warehouse_fails_only_on_known_invalid_payment(spark, six_built):
    assert get_non_passing_checks(jobs.validation_suite(spark, six_built)) == {
        ("payments_clean", "null_customer_id"): "FAIL — 1 rows",
        ("subscriptions_clean", SWAPPED_DATES_CHECK): (
            "1 rows with swapped dates (nulled in core.fact_subscriptions)"
        ),
    }


def test_validation_suite_reports_all_injected_violations(spark, faulty):
    failed = get_non_passing_checks(jobs.validation_suite(spark, faulty))
    del failed["subscriptions_clean", SWAPPED_DATES_CHECK]
    assert {
        check: result.removeprefix("FAIL — ") for check, result in failed.items()
    } == {
        ("customers_clean", "null_customer_id"): "1 rows",
        ("customers_clean", "signup_date_range"): "range: 2014-12-31 to 2023-06-01",
        ("subscriptions_clean", "null_customer_id"): "1 rows",
        ("subscriptions_clean", "null_subscription_id"): "2 rows",
        ("payments_clean", "null_customer_id"): "1 rows",
        ("payments_clean", "negative_amounts"): "1 rows",
        ("usage_clean", "null_customer_id"): "1 rows",
        ("dim_customer", "duplicate_pk"): "1 dupes",
        ("dim_customer", "null_pk"): "1 rows",
        ("fact_payments", "duplicate_pk"): "1 dupes",
        ("fact_payments", "orphan_customer_id"): "2 orphans",
        ("fact_subscriptions", "duplicate_pk"): "1 dupes",
        ("fact_subscriptions", "end_before_start"): "1 rows",
        ("fact_subscriptions", "orphan_customer_id"): "1 orphans",
        ("fact_usage_daily", "duplicate_pk"): "1 dupes",
        ("fact_usage_daily", "orphan_customer_id"): "3 orphans",
        ("churn_labels", "duplicate_pk"): "1 dupes",
        ("churn_labels", "churned_values"): "1 invalid",
        ("churn_labels", "churn_date_when_not_churned"): "1 rows",
        ("churn_labels", "churn_date_when_churned"): "1 rows",
        ("customer_features", "duplicate_pk"): "1 dupes",
        ("customer_features", "negative_tenure"): "1 rows",
        ("customer_features", "churned_mismatch_with_dim"): "1 mismatches",
    }


def test_table_checks_count_injected_violations(spark, faulty):
    checks_df = jobs.core_table_checks(spark, faulty).union(
        jobs.analytics_table_checks(spark, faulty)
    )
    counts = {(table, check): value for table, check, value in rows(checks_df)}
    assert counts["dim_customer", "duplicate_customer_id"] == 1
    assert counts["dim_customer", "null_customer_id"] == 1
    assert counts["fact_subscriptions", "end_before_start"] == 1
    assert counts["fact_usage_daily", "duplicate_composite_key"] == 1
    assert counts["fact_usage_daily", "orphan_customer_id"] == 3
    assert counts["customer_features", "negative_tenure"] == 1


def test_future_signup_date_fails_range_check(spark, six):
    check = ("customers_clean", "signup_date_range")
    assert check not in get_non_passing_checks(
        jobs.validate_staging(spark, six, today=date(2023, 6, 1))
    )
    assert check in get_non_passing_checks(
        jobs.validate_staging(spark, six, today=date(2023, 5, 31))
    )


def test_enforce_keys_keeps_previous_version_of_rejected_table(
    spark, six, six_built, tmp_path, warehouse
):
    target = warehouse.root.uri
    assert all(
        result.accepted for result in jobs.enforce_keys(spark, six, target).collect()
    )
    features_df = Warehouse(spark, six_built).read(tables.CUSTOMER_FEATURES)
    assert_frames_equal(reopen(warehouse).read(tables.CUSTOMER_FEATURES), features_df)

    overrides = {
        "raw_customers": SIX_CUSTOMERS["raw_customers"] * 2,
        "raw_payments": [],
    }
    source_with_duplicates = write_source(
        tmp_path / "exports", {**SIX_CUSTOMERS, **overrides}
    )
    with pytest.raises(
        PrimaryKeyError, match=r"core.dim_customer breaks its key \(customer_id\)"
    ):
        jobs.enforce_keys(spark, source_with_duplicates, target, strict=True)
    assert reopen(warehouse).read(tables.FACT_PAYMENTS).count() == 6

    rejected_df = jobs.enforce_keys(spark, source_with_duplicates, target).filter(
        "NOT accepted"
    )
    assert {r.table_name for r in rejected_df.collect()} == {
        "dim_customer",
        "customer_features",
    }
    assert_frames_equal(reopen(warehouse).read(tables.CUSTOMER_FEATURES), features_df)
    assert reopen(warehouse).read(tables.FACT_PAYMENTS).count() == 0


def test_build_overwrites_tables_published_by_enforce_keys(
    spark, six, empty, warehouse
):
    build_tables(spark, six, warehouse.root.uri, [tables.FACT_PAYMENTS])
    jobs.enforce_keys(spark, empty, warehouse.root.uri)
    rebuilt = build_tables(spark, six, warehouse.root.uri, [tables.FACT_PAYMENTS])
    assert rebuilt.read(tables.FACT_PAYMENTS).count() == 6


def test_compare_builds_counts_added_removed_and_changed_rows(
    spark, six_built, tmp_path
):
    _, second, *others = SIX_CUSTOMERS["raw_customers"]
    customers = [(*second[:2], "28", *second[3:]), *others, ("7", *second[1:])]
    modified_source = write_source(
        tmp_path, {**SIX_CUSTOMERS, "raw_customers": customers}
    )
    diff_df = jobs.compare_builds(spark, six_built, modified_source)
    assert sorted_rows(
        diff_df.filter("row_count > 0 AND difference != 'unchanged'")
    ) == [
        ("customer_features", "added", 1),
        ("customer_features", "removed", 1),
        ("dim_customer", "added", 1),
        ("dim_customer", "changed_age_clean", 1),
        ("dim_customer", "removed", 1),
    ]


def test_reconciliation_fails_on_missing_rows(spark, six):
    warehouse = build_tables(spark, six, None, tables.CORE)
    for table in (tables.FACT_PAYMENTS, tables.FACT_USAGE_DAILY):
        warehouse.materialize(table, warehouse.read(table).filter("customer_id != 2"))
    with pytest.raises(
        ReconciliationError, match="fact_payments is off by -2"
    ) as exc_info:
        account_for_raw_rows(warehouse)
    exc_info.match("fact_usage_daily is off by -1")


@pytest.mark.parametrize("sound_files", [0, 3])
def test_file_with_missing_column_is_reported_and_rejected(
    spark, six, tmp_path, sound_files
):
    shutil.copy(f"{six}/raw_customers.parquet", tmp_path)
    table_dir = tmp_path / "raw_subscriptions.parquet"
    subscriptions = pq.read_table(f"{six}/{table_dir.name}")
    table_dir.mkdir()
    for i in range(sound_files):
        pq.write_table(subscriptions, table_dir / f"{i}.parquet")
    pq.write_table(subscriptions.drop_columns("end_date"), table_dir / "1a.parquet")

    with pytest.raises(ExportError, match="subscriptions .* end_date is missing"):
        jobs.churned_distribution(spark, str(tmp_path))
    assert sorted_rows(jobs.check_deliveries(spark, str(tmp_path))) == [
        ("raw_customers", tmp_path.name, "", "", True, 6, 5),
        ("raw_subscriptions", tmp_path.name, "end_date", "", False, None, None),
    ]
