"""Retention analyses: onboarding activation, customers in the grace period and win-back rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.analyses.engagement import ENGAGEMENT_LEVELS, engagement_level_index
from lapsewise.analyses.lifecycle import subscription_spells
from lapsewise.functions.dates import date_literal
from lapsewise.functions.decimals import ratio
from lapsewise.operators.timelines import active_days, aggregate_monthly_activity
from lapsewise.plans import tables
from lapsewise.plans.labels import ChurnRule
from lapsewise.plans.model import Model

ONBOARDING_DAYS = 30
RETENTION_DAYS = 180
WIN_BACK_DAYS = (90, 180, 365)


def onboarding_activation(
    fact_subscriptions: DataFrame,
    usage: DataFrame,
    rule: ChurnRule,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Return the share of first spells lasting ``retention_days``, by first-30-day engagement.

    Only includes spells that started early enough for the outcome to be known by the analysis date.
    """
    outcome_date = F.date_add("spell_start", retention_days + rule.grace_days)
    first_spells = (
        subscription_spells(fact_subscriptions, rule.grace_days)
        .filter(
            (F.col("spell_number") == 1)
            & (outcome_date <= date_literal(rule.analysis_date))
        )
        .select("customer_id", "spell_start", "spell_end")
    )
    onboarding_months = (
        aggregate_monthly_activity(usage)
        .join(first_spells, "customer_id")
        .filter(
            f"month BETWEEN trunc(spell_start, 'month') AND spell_start + {ONBOARDING_DAYS}"
        )
    )
    onboarding_usage = (
        active_days(onboarding_months)
        .filter(f"datediff(day, spell_start) BETWEEN 0 AND {ONBOARDING_DAYS - 1}")
        .groupBy("customer_id")
        .count()
    )
    level = F.get(
        F.lit(list(ENGAGEMENT_LEVELS)),
        engagement_level_index(F.coalesce("count", F.lit(0))),
    )
    is_retained = F.expr(
        f"spell_end IS NULL OR datediff(spell_end, spell_start) >= {retention_days}"
    )
    return (
        first_spells.join(onboarding_usage, "customer_id", "left")
        .groupBy(level.alias("early_engagement"))
        .agg(
            F.count("*").alias("customers"),
            F.count_if(is_retained).alias("stayed_customers"),
        )
        .withColumn("stay_rate", ratio("stayed_customers", "customers"))
    )


def customers_in_grace(model: Model) -> DataFrame:
    """Return known customers who will be labeled as churned unless a later end date arrives.

    Includes customers who also have an open subscription, since the churn label ignores it. The fee
    and cancellation reason come from the subscription fact with the latest end date, if any.
    """
    analysis_date = date_literal(model.rule.analysis_date)
    in_grace = model[tables.CHURN_LABELS].filter(
        "churned = 0 AND last_end_date < analysis_date"
    )
    end_date = F.col("end_date_clean")
    detail_columns = ("monthly_fee_clean", "cancellation_reason_clean")
    subscription_summary = (
        model[tables.FACT_SUBSCRIPTIONS]
        .groupBy("customer_id")
        .agg(
            F.bool_or(end_date.isNull()).alias("is_open"),
            F.max(
                F.when(
                    end_date.isNotNull(),
                    F.struct(end_date, "subscription_id", *detail_columns),
                )
            ).alias("last"),
        )
    )
    last_usage = (
        model.usage.filter(F.col("usage_date_clean") <= analysis_date)
        .groupBy("customer_id")
        .agg(F.max("usage_date_clean").alias("last_usage_date"))
    )
    known_customers = in_grace.join(
        model.customers.select("customer_id", "plan_type_clean"), "customer_id"
    )
    return (
        known_customers.join(subscription_summary, "customer_id", "left")
        .join(last_usage, "customer_id", "left")
        .select(
            "customer_id",
            F.col("plan_type_clean").alias("plan"),
            "last_end_date",
            (model.rule.grace_days - F.datediff(analysis_date, "last_end_date")).alias(
                "days_left"
            ),
            F.coalesce("is_open", F.lit(False)).alias("has_open_subscription"),
            F.col("last.monthly_fee_clean").alias("monthly_fee"),
            F.col("last.cancellation_reason_clean").alias("reason"),
            "last_usage_date",
        )
    )


def win_back_rates(
    fact_subscriptions: DataFrame,
    rule: ChurnRule,
    horizons: Sequence[int] = WIN_BACK_DAYS,
) -> DataFrame:
    """Return the share of ended spells followed by a new one, by horizon and cancellation reason.

    The reason comes from the last subscription to end in the spell. A spell counts towards a
    horizon only if it ended at least that many days before the analysis date, so recently ended
    spells don't bias the rate downwards.
    """
    days_to_next_spell = F.lead("days_away").over(
        Window.partitionBy("customer_id").orderBy("spell_number")
    )
    spells = subscription_spells(fact_subscriptions, rule.grace_days).withColumn(
        "away", days_to_next_spell
    )
    by_end_date = fact_subscriptions.groupBy(
        "customer_id", F.col("end_date_clean").alias("spell_end")
    )
    reasons = by_end_date.agg(
        F.max_by("cancellation_reason_clean", "subscription_id").alias("reason")
    )
    observed_days = F.datediff(date_literal(rule.analysis_date), "spell_end")
    return (
        spells.join(reasons, ["customer_id", "spell_end"])
        .withColumn("within_days", F.explode(F.lit(list(horizons))))
        .filter(observed_days >= F.col("within_days"))
        .groupBy("reason", "within_days")
        .agg(
            F.count("*").alias("ended_spells"),
            F.expr("count_if(away <= within_days)").alias("won_back"),
        )
        .withColumn("win_back_rate", ratio("won_back", "ended_spells"))
    )
