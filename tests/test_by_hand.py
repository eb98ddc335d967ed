"""Hand-computed test cases based on each job's intended behaviour. All rows are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from lapsewise.analyses import jobs as analyses
from lapsewise.quality import jobs as quality
from tests.support import format_rows, write_source


def customer(number, signup="2024-01-01", plan="pro", channel="google") -> tuple:
    return str(number), signup, "30", "de", channel, plan, "no"


def held(
    number, customer_id, start, end, fee="10", status="active", reason=None
) -> tuple:
    return str(number), str(customer_id), start, end, status, reason, "0", fee


def paid(customer_id, payment_date, amount, currency="EUR") -> tuple:
    return str(customer_id), payment_date, amount, currency, "cc", "0"


def used(customer_id, *days, minutes="10") -> list[tuple]:
    return [(str(customer_id), day, "1", minutes, "1", "0") for day in days]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given exports and return its rows as sorted, formatted strings."""

    def run_job(job, *args, **exports) -> list[str]:
        source = write_source(
            tmp_path, {f"raw_{name}": rows for name, rows in exports.items()}
        )
        result = job(spark, source, *args)
        select_exprs = (
            f"round({c}, 4)" if dtype == "double" else c for c, dtype in result.dtypes
        )
        return sorted(format_rows(result.selectExpr(*select_exprs)))

    return run_job


def test_customers_in_grace_lists_all_customers_about_to_churn(run):
    subscriptions = [
        held(1, 1, "2024-01-01", "2024-06-30"),
        held(2, 2, "2024-01-01", "2024-06-29", "12", reason="too expensive"),
        held(3, 3, "2024-01-01", "2024-05-31"),
        held(4, 3, "2024-06-01", None, "99"),
        held(5, 4, "2024-01-01", "2024-05-30"),
        held(6, 5, "2024-06-25", "2024-06-20"),
        held("none", 6, "2024-01-01", "2024-06-10"),
        held(8, 99, "2024-01-01", "2024-06-10"),
    ]
    assert run(
        analyses.customers_in_grace,
        customers=[customer(customer_id) for customer_id in range(1, 7)],
        subscriptions=subscriptions,
        usage=used(2, "2024-06-01", "2024-06-30", "2024-07-01"),
    ) == [
        "2 pro 2024-06-29 29 False 12.00 high_price 2024-06-30",
        "3 pro 2024-05-31 0 True 10.00 unknown -",
        "5 pro 2024-06-20 20 True - - -",
        "6 pro 2024-06-10 10 False - - -",
    ]


def test_uncounted_revenue_parses_common_amount_formats_and_counts_unparseable_values(
    run,
):
    raw_amounts = [
        "2e1",
        ".99",
        "1,234.56",
        "1.234,56 €",
        "$9,5",
        "7.",
        "1,234",
        "free",
        "-3.10",
        "5",
    ]
    payments = [
        paid(1, "2024-01-01", amount, currency)
        for amount, currency in zip(raw_amounts, "ABCDEFGHIJ")
    ]
    payments += [
        paid("n/a", "2024-01-01", "4"),
        paid(1, "soon", "6"),
        paid(1, "soon", None),
    ]
    assert run(quality.uncounted_revenue, payments=payments) == [
        "no_customer EUR 1 4.00 0",
        "no_date EUR 2 6.00 1",
        "refund I 1 -3.10 0",
        "unreadable_amount A 1 20.00 0",
        "unreadable_amount B 1 0.99 0",
        "unreadable_amount C 1 1234.56 0",
        "unreadable_amount D 1 1234.56 0",
        "unreadable_amount E 1 9.50 0",
        "unreadable_amount F 1 7.00 0",
        "unreadable_amount G 1 - 1",
        "unreadable_amount H 1 - 1",
    ]


def test_onboarding_uses_30_day_usage_and_180_day_retention_windows(run):
    subscriptions = [
        held(1, 1, "2024-01-01", "2024-06-29"),
        held(2, 2, "2024-01-01", "2024-06-28"),
        held(3, 3, "2024-01-01", None),
        held(4, 4, "2024-01-02", "2024-07-29"),
    ]
    usage = (
        used(1, "2024-01-30")
        + used(2, "2024-01-01")
        + used(3, "2023-12-31", "2024-01-31")
    )
    result = run(
        analyses.onboarding_activation, subscriptions=subscriptions, usage=usage
    )
    assert result == ["idle 1 1 1.0000", "light 2 1 0.5000"]


def test_usage_is_in_grace_for_30_days_after_subscription_ends(run):
    days = (
        "2023-12-31",
        "2024-01-01",
        "2024-01-31",
        "2024-02-01",
        "2024-03-01",
        "2024-03-02",
    )
    assert run(
        analyses.usage_by_subscription_state,
        subscriptions=[held(1, 1, "2024-01-01", "2024-01-31")],
        usage=used(1, *days),
    ) == [
        "2023-12-01 not_yet_subscribed 1 1 10",
        "2024-01-01 subscribed 1 2 20",
        "2024-02-01 in_grace 1 1 10",
        "2024-03-01 in_grace 1 1 10",
        "2024-03-01 lapsed 1 1 10",
    ]


def test_status_audit_flags_active_but_lapsed_and_cancelled_without_end_date(run):
    end_dates = ["2024-06-30", "2024-05-31", "2024-05-30", "2024-05-01"]
    subscriptions = [held(i, 1, "2024-01-01", end) for i, end in enumerate(end_dates)]
    subscriptions.append(held(9, 2, "2024-01-01", None, "5", status="cancelled"))
    assert run(quality.subscription_status_audit, subscriptions=subscriptions) == [
        "active in_grace 1 10.00 False",
        "active lapsed 2 20.00 True",
        "active running 1 10.00 False",
        "cancelled open_ended 1 5.00 True",
    ]


def test_id_format_audit_reports_decimal_id_as_orphaned(run):
    payments = [
        paid(raw_id, None, None) for raw_id in ("CUST-012", "CUST-13", "12.0", "n/a")
    ]
    assert run(
        quality.id_format_audit, customers=[customer(12)], payments=payments
    ) == [
        "raw_customers 9 1 0 0",
        "raw_payments 9.9 1 0 1",
        "raw_payments CUST-9 2 0 1",
        "raw_payments n/a 1 1 0",
    ]


def test_feature_drift_computes_kolmogorov_smirnov_statistic(run):
    subscriptions = [
        held(1, 1, "2024-01-01", "2024-03-01", "10"),
        held(2, 2, "2024-01-01", None, "20"),
        held(3, 3, "2024-03-02", None, "30"),
        held(4, 4, "2024-04-01", None, "40"),
    ]
    result = run(
        analyses.feature_drift,
        date(2024, 3, 1),
        date(2024, 4, 1),
        customers=[customer(customer_id) for customer_id in range(1, 5)],
        subscriptions=subscriptions,
    )
    assert "monthly_fee 15.0 30.0 0.6667 False" in result
    assert "tenure_days 60.0 91.0 1.0 False" in result


def test_pinned_analysis_date_flips_only_labels_crossing_30_day_grace_period(run):
    end_dates = ["2024-06-30", "2024-06-01", "2024-05-31", "2024-01-01"]
    subscriptions = [held(i, i, "2024-01-01", end) for i, end in enumerate(end_dates)]
    assert run(
        quality.analysis_date_impact, date(2024, 7, 1), subscriptions=subscriptions
    ) == [
        "churn_labels added 0",
        "churn_labels changed_analysis_date 4",
        "churn_labels changed_churn_date 1",
        "churn_labels changed_churned 1",
        "churn_labels changed_last_end_date 0",
        "churn_labels removed 0",
        "churn_labels unchanged 0",
    ]


def test_every_raw_row_has_one_outcome_and_payments_are_never_deduplicated(run):
    assert run(
        quality.account_for_raw_rows,
        customers=[*map(customer, (1, "C-1", "01", 2, "?")), customer(2, plan="basic")],
        payments=[paid(1, "2024-01-01", "5")] * 2 + [paid("", "2024-01-01", "5")],
        usage=used(1, "2024-01-01", "01/01/2024", "2024-01-02", "never"),
    ) == [
        "dim_customer conflicting_key 2",
        "dim_customer loaded 1",
        "dim_customer merged 2",
        "dim_customer missing_key 1",
        "fact_payments loaded 2",
        "fact_payments missing_key 1",
        "fact_usage_daily loaded 2",
        "fact_usage_daily merged 1",
        "fact_usage_daily missing_key 1",
    ]


def test_customer_censored_on_event_day_remains_in_risk_set(run):
    subscriptions = [
        held(1, 1, "2024-01-01", "2024-01-11"),
        held(2, 2, "2024-05-10", "2024-05-30"),
        held(3, 3, "2024-05-21", "2024-05-31"),
        held(4, 4, "2024-06-20", "2024-06-30"),
    ]
    customers = [customer(customer_id) for customer_id in range(1, 5)]
    result = run(
        analyses.survival_by_plan, customers=customers, subscriptions=subscriptions
    )
    assert result == ["pro 10 4 1 0.75", "pro 20 2 1 0.375"]


def test_cohorts_include_every_month_through_analysis_date(run):
    exports = {
        "customers": [
            *map(customer, (1, 2)),
            customer(3, "2024-01-31"),
            customer(4, "2024-04-01"),
        ],
        "subscriptions": [held(1, 1, "2024-01-01", "2024-03-01")],
    }
    usage = used(1, "2023-12-31", "2024-01-05", "2024-01-31", "2024-03-31") + used(
        2, "2024-03-01"
    )
    assert run(analyses.cohort_retention, **exports, usage=usage) == [
        "2024-01-01 0 3 1 0.3333",
        "2024-01-01 1 3 0 0.0000",
        "2024-01-01 2 3 2 0.6667",
    ]
    payments = [
        paid(1, day, "10") for day in ("2024-01-31", "2024-03-31", "2024-04-01", None)
    ]
    assert run(analyses.cohort_lifetime_value, **exports, payments=payments) == [
        "google 2024-01-01 0 3 10.00 10.00 3.33",
        "google 2024-01-01 1 3 0.00 10.00 3.33",
        "google 2024-01-01 2 3 10.00 20.00 6.67",
    ]


def test_rolling_active_customers_uses_7_and_30_day_windows(run):
    usage = used(1, "2024-01-01", "2024-01-01") + used(2, "2024-02-01")
    result = run(analyses.rolling_active_customers, usage=usage)
    assert [result[day] for day in (0, 6, 7, 29, 30, 31)] == [
        "2024-01-01 1 1 1 1.0000",
        "2024-01-07 0 1 1 0.0000",
        "2024-01-08 0 0 1 0.0000",
        "2024-01-30 0 0 1 0.0000",
        "2024-01-31 0 0 0 -",
        "2024-02-01 1 1 1 1.0000",
    ]
    assert len(result) == 32


def test_outlier_affects_pearson_but_not_spearman_correlation(run):
    payments = [
        paid(1, None, "1"),
        *[paid(2, None, "1")] * 2,
        *[paid(3, None, "3")] * 3,
    ]
    customers = [customer(customer_id) for customer_id in (1, 2, 3)]
    result = run(analyses.feature_correlations, customers=customers, payments=payments)
    # Pearson correlation of counts (1, 2, 3) and totals (1, 2, 9) is 8 / sqrt(2 * 38).
    assert "payment_count total_payments_amount 0.9177 1.0" in result
    assert "churned payment_count - -" in result
