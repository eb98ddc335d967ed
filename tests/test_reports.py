"""Test reports against hand-calculated results, and check rounding and atomic publishing."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from lapsewise.operators.frames import create_local_df
from lapsewise.plans import kpis
from lapsewise.reports import datasets, jobs, panels, questions
from lapsewise.sources.warehouse import Warehouse
from tests.support import Stopped, format_rows, assert_frames_equal, reopen

EXPECTED_ROWS = {
    jobs.churned_vs_retained: [
        "Retained 4 332 6.56 10.00 12.5 22.5 1 25.0",
        "Churned 2 508 12.50 20.00 25.0 7.8 1 25.0",
    ],
    jobs.revenue_trend: [
        "2024-01-01 29.98 2 14.99 - -",
        "2024-02-01 20.01 1 20.01 -9.97 -33.3",
        "2024-04-01 15.00 2 7.50 -5.01 -25.0",
    ],
    jobs.at_risk_customers: [
        "6 basic DE 395 0.00 0 0.0 1 0.00",
        "5 pro UK 417 45.00 1 0.0 1 30.00",
    ],
    jobs.panel_scorecard: ["6 2 4 33.3 390 13.33 8.54"],
    jobs.panel_churn_by_plan: [
        "unknown 1 1 100.0",
        "pro 2 1 50.0",
        "basic 2 0 0.0",
        "starter 1 0 0.0",
    ],
    jobs.panel_engagement: ["2024-01-01 2 76 38.0", "2024-02-01 2 45 22.5"],
    jobs.panel_cancellation_reasons: [
        "competition 1 33.3",
        "high_price 1 33.3",
        "low_usage 1 33.3",
    ],
}


@pytest.mark.parametrize("report", EXPECTED_ROWS)
def test_report_matches_expected_rows(spark, six_built, report):
    assert format_rows(report(spark, six_built)) == EXPECTED_ROWS[report]


def test_churn_panel_double_rounds_churn_rate(spark):
    data = [("pro", int(n < 6)) for n in range(11)]
    customers_df = create_local_df(spark, data, "plan string, churned int")
    panel_df = panels.churn_by_segment(
        kpis.compute_churn_rate_by(customers_df, "plan"), "plan"
    )
    assert format_rows(panel_df) == ["pro 11 6 54.6"]


def test_revenue_growth_replaces_zero_denominator_with_one_and_propagates_nulls(spark):
    revenues = [Decimal(0), Decimal(50), None, Decimal(10)]
    monthly_revenue_df = create_local_df(
        spark,
        [
            (date(2024, month, 1), revenue, 1)
            for month, revenue in enumerate(revenues, 1)
        ],
        "month date, revenue decimal(20,2), payment_count bigint",
    )
    growth_df = questions.revenue_trend(monthly_revenue_df).select("mom_growth_pct")
    assert format_rows(growth_df) == ["-", "5000.0", "-", "-"]


def test_interrupted_refresh_preserves_published_datasets(
    spark, six_built, warehouse, monkeypatch
):
    jobs.publish_reports(spark, six_built, warehouse.root.uri)
    published = reopen(warehouse)
    for name in datasets.DATASETS:
        dataset_df = published.read(datasets.dataset_table(name))
        assert_frames_equal(dataset_df, vars(jobs)[name](spark, six_built))

    def interrupt_refresh(model):
        raise Stopped

    monkeypatch.setitem(datasets.DATASETS, "panel_engagement", interrupt_refresh)
    with pytest.raises(Stopped):
        datasets.publish_datasets(Warehouse(spark, six_built), reopen(warehouse))
    for table in map(datasets.dataset_table, datasets.DATASETS):
        assert reopen(warehouse).folders(table) == published.folders(table)
