"""Analysis jobs. ``source`` is either a built warehouse or a directory of raw exports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewise.analyses import (
    billing,
    churn,
    cohorts,
    correlations,
    coverage,
    drift,
    engagement,
    lifecycle,
    recurring_revenue,
    retention,
    snapshots,
)
from lapsewise.plans import tables
from lapsewise.plans.labels import GRACE_DAYS
from lapsewise.plans.model import open_model
from lapsewise.sources.warehouse import open_target


def churn_rate_cube(spark: SparkSession, source: str) -> DataFrame:
    """Compute churn for every combination of plan, country, channel and student status."""
    return churn.churn_rate_cube(open_model(spark, source)[tables.DIM_CUSTOMER])


def churn_segment_significance(spark: SparkSession, source: str) -> DataFrame:
    """Test whether churn differs significantly by plan, country, channel or student status."""
    return churn.churn_segment_significance(
        open_model(spark, source)[tables.DIM_CUSTOMER]
    )


def churn_by_fee_band(spark: SparkSession, source: str) -> DataFrame:
    """Compute churn by monthly fee decile."""
    return churn.churn_by_fee_band(
        open_model(spark, source).features(tables.FACT_SUBSCRIPTIONS)
    )


def grace_period_sensitivity(spark: SparkSession, source: str) -> DataFrame:
    """Measure the sensitivity of the churn rate to the grace period."""
    model = open_model(spark, source)
    features = model.features(tables.FACT_SUBSCRIPTIONS)
    return churn.grace_period_sensitivity(
        features, model[tables.CHURN_LABELS], model.rule
    )


def monthly_churn_history(spark: SparkSession, source: str) -> DataFrame:
    """Count the subscribers who were active, in grace or churned at each month end."""
    model = open_model(spark, source)
    return lifecycle.monthly_churn_history(model[tables.FACT_SUBSCRIPTIONS], model.rule)


def subscription_spells(
    spark: SparkSession, source: str, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Merge each customer's subscriptions into spells to distinguish short gaps from win-backs."""
    subscriptions = open_model(spark, source)[tables.FACT_SUBSCRIPTIONS]
    return lifecycle.subscription_spells(subscriptions, grace_days)


def survival_by_plan(spark: SparkSession, source: str) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve for each plan."""
    model = open_model(spark, source)
    spells = lifecycle.get_first_spells(
        model.customers, model[tables.FACT_SUBSCRIPTIONS], model.rule
    )
    return lifecycle.survival_curves(spells, "plan_type_clean")


def mrr_movements(spark: SparkSession, source: str) -> DataFrame:
    """Break down changes in monthly recurring revenue (MRR) by movement type."""
    model = open_model(spark, source)
    return recurring_revenue.mrr_movements(model[tables.FACT_SUBSCRIPTIONS], model.rule)


def net_revenue_retention(
    spark: SparkSession, source: str, months: int = recurring_revenue.RETENTION_MONTHS
) -> DataFrame:
    """Compute net revenue retention (NRR), year over year by default."""
    model = open_model(spark, source)
    subscriptions = model[tables.FACT_SUBSCRIPTIONS]
    return recurring_revenue.net_revenue_retention(subscriptions, model.rule, months)


def onboarding_activation(
    spark: SparkSession, source: str, stay_days: int = retention.RETENTION_DAYS
) -> DataFrame:
    """Compute six-month retention by usage in a subscriber's first 30 days."""
    model = open_model(spark, source)
    subscriptions = model[tables.FACT_SUBSCRIPTIONS]
    return retention.onboarding_activation(
        subscriptions, model.usage, model.rule, stay_days
    )


def customers_in_grace(spark: SparkSession, source: str) -> DataFrame:
    """List customers who will churn unless they resubscribe before their grace period ends."""
    return retention.customers_in_grace(open_model(spark, source))


def win_back_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute win-back rates by cancellation reason."""
    model = open_model(spark, source)
    return retention.win_back_rates(model[tables.FACT_SUBSCRIPTIONS], model.rule)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of each signup cohort that was active in each month since signup."""
    model = open_model(spark, source)
    return cohorts.cohort_retention(
        model.customers, model.usage, model.rule.analysis_date
    )


def cohort_lifetime_value(spark: SparkSession, source: str) -> DataFrame:
    """Compute cumulative revenue per acquired customer by channel and signup month."""
    model = open_model(spark, source)
    return cohorts.cohort_lifetime_value(
        model.customers, model.payments, model.rule.analysis_date
    )


def rolling_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Count exact daily, weekly and monthly active customers for every day."""
    return engagement.rolling_active_customers(open_model(spark, source).usage)


def usage_dips(spark: SparkSession, source: str) -> DataFrame:
    """Find consecutive days on which a country's usage fell far below its baseline."""
    model = open_model(spark, source)
    return engagement.usage_dips(model.customers, model.usage, model.rule.analysis_date)


def usage_before_churn(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate weekly usage by plan over the twelve weeks before churn."""
    model = open_model(spark, source)
    return engagement.usage_before_churn(
        model[tables.DIM_CUSTOMER], model[tables.FACT_USAGE_DAILY]
    )


def revenue_by_currency(spark: SparkSession, source: str) -> DataFrame:
    """Split monthly revenue by currency and payment method."""
    payments = open_model(spark, source).payments_with("payment_date_clean")
    return billing.revenue_by_currency(payments)


def match_payments_to_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    """Match payments to subscriptions to find charges after the end date and fee mismatches."""
    model = open_model(spark, source)
    payments = model[tables.FACT_PAYMENTS]
    subscriptions = model[tables.FACT_SUBSCRIPTIONS]
    return billing.match_payments_to_subscriptions(payments, subscriptions)


def billing_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Count customers who were subscribed for a full month but made no payment that month."""
    model = open_model(spark, source)
    return coverage.billing_gaps(
        model[tables.FACT_SUBSCRIPTIONS], model.payments, model.rule
    )


def usage_by_subscription_state(
    spark: SparkSession, source: str, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Break down monthly usage by subscription state to measure usage by non-subscribers."""
    model = open_model(spark, source)
    subscriptions = model[tables.FACT_SUBSCRIPTIONS]
    usage = model[tables.FACT_USAGE_DAILY]
    return coverage.usage_by_subscription_state(subscriptions, usage, grace_days)


def overlapping_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    """List customers with concurrent subscriptions, indicating team accounts or double billing."""
    model = open_model(spark, source)
    return coverage.overlapping_subscriptions(
        model[tables.FACT_SUBSCRIPTIONS], model.rule
    )


def feature_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations among the customer features and the churn label."""
    return correlations.feature_correlations(
        open_model(spark, source)[tables.CUSTOMER_FEATURES]
    )


def customer_snapshots(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoffs: Sequence[date] = snapshots.CUTOFFS,
) -> DataFrame:
    """Write point-in-time snapshots of subscriber features with their outcome labels."""
    return snapshots.store_snapshots(
        open_target(spark, target), open_model(spark, source), cutoffs
    )


def feature_drift(
    spark: SparkSession,
    source: str,
    earlier: date = snapshots.CUTOFFS[0],
    later: date = snapshots.CUTOFFS[-1],
) -> DataFrame:
    """Measure drift in each snapshot feature to detect when models need retraining."""
    feature_snapshots = snapshots.customer_snapshots(
        open_model(spark, source), [earlier, later]
    )
    return drift.feature_drift(feature_snapshots, earlier, later)
