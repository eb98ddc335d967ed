"""Tests for edge cases in the analyses that random data would rarely cover."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import pytest

from lapsewise.analyses import billing, churn, jobs, snapshots, sql
from lapsewise.plans import tables
from lapsewise.plans.model import open_model
from tests.support import (
    format_rows,
    assert_frames_equal,
    reopen,
    run_sql,
    write_source,
)


def make_subscription(
    subscription_id: int, customer_id: int, start, end, fee: str | None = "10"
) -> tuple:
    return (
        str(subscription_id),
        str(customer_id),
        str(start),
        end and str(end),
        "active",
        None,
        "0",
        fee,
    )


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write three accounts with many short, nested and adjacent subscriptions and daily payments."""
    rng, base_date = Random(1), date(2024, 1, 1)
    subscriptions = [
        make_subscription(1000, 1, date.min, date.min),
        make_subscription(1001, 2, "2025-06-01", None),
    ]
    for subscription_id in range(400):
        start = base_date + timedelta(rng.randrange(500))
        end = start + timedelta(rng.choice([0, 0, 1, 2, 3, 7, 8, 20]))
        fee = rng.choice([None, "0", "5", "12.5"])
        customer_id = rng.choice([1, 1, 1, 1, 1, 1, 2, 2, 3])
        subscriptions.append(
            make_subscription(subscription_id, customer_id, start, end, fee)
        )
    days = [date.min, date.max, *(base_date + timedelta(n) for n in range(-3, 560))]
    payments = [
        (str(c), str(day), "10", "EUR", "cc", "0") for c in (1, 2, 3, 4) for day in days
    ]
    rows_by_table = {"raw_subscriptions": subscriptions, "raw_payments": payments}
    return write_source(tmp_path_factory.mktemp("crowded"), rows_by_table)


def test_payment_matching_equals_naive_join_for_high_volume_accounts(spark, crowded):
    model = open_model(spark, crowded)
    matched_df = billing.match_payments_to_subscriptions(
        model[tables.FACT_PAYMENTS], model[tables.FACT_SUBSCRIPTIONS], rows_per_slice=50
    )
    assert_frames_equal(
        matched_df, run_sql(sql.MATCH_PAYMENTS_TO_SUBSCRIPTIONS, crowded)
    )


@pytest.mark.parametrize(
    "name",
    [
        "subscription_spells",
        "monthly_churn_history",
        "mrr_movements",
        "net_revenue_retention",
        "overlapping_subscriptions",
        "billing_gaps",
        "win_back_rates",
    ],
)
def test_lifecycle_jobs_match_sql_for_high_volume_accounts_and_extreme_dates(
    spark, crowded, name
):
    assert_frames_equal(
        getattr(jobs, name)(spark, crowded),
        run_sql(getattr(sql, name.upper()), crowded),
    )


def test_tracks_customer_through_grace_period_churn_and_reactivation(spark, tmp_path):
    subscriptions = [
        make_subscription(1, 1, "2024-01-10", "2024-03-01", "10"),
        make_subscription(2, 1, "2024-06-30", "2024-07-31", "15"),
    ]
    source = write_source(tmp_path, {"raw_subscriptions": subscriptions})
    assert format_rows(
        jobs.monthly_churn_history(spark, source).orderBy("month_end")
    ) == [
        "2024-01-31 1 0 0 0 0",
        "2024-02-29 1 0 0 0 0",
        "2024-03-31 0 1 0 0 0",
        "2024-04-30 0 0 1 1 0",
        "2024-05-31 0 0 1 0 0",
        "2024-06-30 1 0 0 0 1",
        "2024-07-31 1 0 0 0 0",
    ]
    movements_df = jobs.mrr_movements(spark, source).filter(
        "new_mrr + reactivated_mrr + lost_mrr > 0"
    )
    assert format_rows(movements_df.orderBy("month_end")) == [
        "2024-01-31 10.00 10.00 0.00 0.00 0.00 0.00",
        "2024-03-31 0.00 0.00 0.00 0.00 0.00 10.00",
        "2024-06-30 15.00 0.00 15.00 0.00 0.00 0.00",
    ]


def test_usage_dips_include_days_with_no_usage(spark, tmp_path):
    start = date(2024, 1, 1)
    days = [start + timedelta(n) for n in range(90) if n not in (60, 61, 62)]
    rows_by_table = {
        "raw_customers": [("1", "2024-01-01", "30", "DE", "google", "pro", "no")],
        "raw_subscriptions": [make_subscription(1, 1, start, days[-1])],
        "raw_usage": [("1", str(day), "1", "1", "1", "n") for day in days],
    }
    dips_df = jobs.usage_dips(spark, write_source(tmp_path, rows_by_table))
    assert format_rows(dips_df) == ["DE 2024-03-01 2024-03-03 3 0 3"]


@pytest.mark.parametrize(
    ("degrees", "critical"),
    [(1, 3.841459), (2, 5.991465), (5, 11.070498), (6, 12.591587)],
)
def test_chi_square_p_value_matches_published_critical_values(degrees, critical):
    assert churn.chi_square_p_value(critical, degrees) == pytest.approx(0.05, abs=1e-7)
    assert churn.chi_square_p_value(0.0, degrees) == 1
    assert churn.chi_square_p_value(1e9, degrees) == 0


def test_rerunning_one_cutoff_overwrites_only_its_rows(spark, messy, empty, warehouse):
    earlier_cutoff, later_cutoff = snapshots.CUTOFFS
    snapshots_df = jobs.customer_snapshots(spark, messy, warehouse.root.uri)
    jobs.customer_snapshots(spark, messy, warehouse.root.uri, [later_cutoff])
    assert_frames_equal(
        reopen(warehouse).read(snapshots.CUSTOMER_SNAPSHOTS), snapshots_df
    )

    jobs.customer_snapshots(spark, empty, warehouse.root.uri, [later_cutoff])
    expected_df = snapshots_df.filter(f"cutoff = '{earlier_cutoff}'")
    assert not expected_df.isEmpty()
    assert_frames_equal(
        reopen(warehouse).read(snapshots.CUSTOMER_SNAPSHOTS), expected_df
    )
