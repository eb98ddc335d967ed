"""Tests that each job with a reference query in its package's ``sql`` module returns the same result."""

from __future__ import annotations

import inspect
from importlib import import_module

import pytest

from lapsewise.cli import discover_jobs
from lapsewise.incremental import sql as incremental
from lapsewise.plans import sql as plans
from lapsewise.plans.jobs import build_warehouse
from lapsewise.quality import sql as quality
from lapsewise.reports import sql as reports
from tests.support import (
    assert_frames_equal,
    documented_columns,
    physical_plan,
    run_sql,
)

# These queries are named after their result, while their jobs are named after the action.
SQL_OVERRIDES = {
    "build_warehouse": plans.ROW_COUNT_SUMMARY,
    "row_count_summary": plans.ROW_COUNT_SUMMARY,
    "publish_views": plans.VIEW_ROW_COUNTS,
    "publish_reports": reports.DATASET_SIZES,
    "enforce_keys": quality.KEY_UNIQUENESS_CHECKS,
    "account_for_raw_rows": quality.RAW_ROW_OUTCOMES,
    "refresh_warehouse": incremental.REFRESHED_ROW_COUNTS,
    "merge_subscription_updates": incremental.MERGED_SUBSCRIPTIONS,
    "refresh_churn_labels": incremental.LABEL_CHANGES,
    "merge_usage_feed": incremental.MERGED_USAGE_DAYS,
    "append_payment_feed": incremental.APPENDED_PAYMENTS,
    "replay_rejected_usage": incremental.RECOVERED_USAGE_DAYS,
}
# Jobs whose result depends on more than the exported rows.
JOBS_WITHOUT_SQL = {
    "resume_warehouse_build",
    "run_sql",
    "compare_builds",
    "audit_rebuild",
    "check_deliveries",
}
CASES = {
    name: (
        job,
        SQL_OVERRIDES.get(name)
        or vars(import_module(f"lapsewise.{package}.sql"))[name.upper()],
    )
    for package in (
        "operators",
        "plans",
        "reports",
        "quality",
        "incremental",
        "analyses",
    )
    for name, job in discover_jobs(package).items()
    if name not in JOBS_WITHOUT_SQL
}
ORDERED_JOBS = {
    *plans.KPIS,
    *discover_jobs("reports"),
    "build_warehouse",
    "row_count_summary",
} - {"publish_reports"}
READ_ONLY_JOBS = [
    name
    for package in ("reports", "quality", "analyses")
    for name, job in discover_jobs(package).items()
    if "target" not in inspect.signature(job).parameters
]
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_matches_sql(spark, name: str, source: str, exports: str) -> None:
    job, query = CASES[name]
    result = job(spark, source)
    assert not [node for node in UNSCALABLE_OPERATORS if node in physical_plan(result)]
    assert_frames_equal(result, run_sql(query, exports), ordered=name in ORDERED_JOBS)


@pytest.fixture(scope="module", params=["typical", "empty"])
def built(request, spark, tmp_path_factory) -> tuple[str, str]:
    """Build a warehouse from a folder of exports and return the export and warehouse paths."""
    exports = request.getfixturevalue(request.param)
    target = str(tmp_path_factory.mktemp("built"))
    build_warehouse(spark, exports, target)
    return exports, target


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_dirty_exports(spark, messy, name):
    assert_matches_sql(spark, name, messy, messy)


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_using_materialized_tables_where_possible(spark, built, name):
    exports, warehouse = built
    assert_matches_sql(
        spark, name, warehouse if name in READ_ONLY_JOBS else exports, exports
    )


def test_documented_columns_match_sql(empty):
    sql_columns = {
        name: run_sql(sql, empty).column_names for name, (_, sql) in CASES.items()
    }
    assert {name: documented_columns(name) for name in CASES} == sql_columns
