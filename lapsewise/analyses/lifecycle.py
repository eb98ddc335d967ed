"""Subscriber lifecycle analyses: spells, survival curves and monthly churn history.

Subscription start and end dates are inclusive. A null end date means the subscription is
open-ended; subscriptions with a null start date are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.dates import (
    date_literal,
    open_end_date,
    month_number,
    month_number_to_date,
)
from lapsewise.operators.timelines import accumulate_changes, merge_intervals
from lapsewise.plans.labels import GRACE_DAYS, ChurnRule

_STATES = ("active", "grace", "churned")


def get_coverage_periods(fact_subscriptions: DataFrame) -> DataFrame:
    """Return subscriptions with a start date, adding inclusive ``first_day`` and ``last_day``."""
    return fact_subscriptions.filter("start_date_clean IS NOT NULL").withColumns(
        {
            "first_day": F.col("start_date_clean"),
            "last_day": F.coalesce("end_date_clean", open_end_date()),
        }
    )


def subscription_spells(
    fact_subscriptions: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Merge each customer's subscriptions into spells, ignoring gaps within the grace period."""
    periods = get_coverage_periods(fact_subscriptions).selectExpr(
        "customer_id", "first_day", "last_day", "1 AS subscription_count"
    )
    return merge_intervals(periods, "customer_id", grace_days).select(
        "customer_id",
        F.col("number").alias("spell_number"),
        F.col("first_day").alias("spell_start"),
        F.nullif("last_day", open_end_date()).alias("spell_end"),
        "subscription_count",
        F.col("gap").alias("days_away"),
    )


def get_first_spells(
    customers: DataFrame, fact_subscriptions: DataFrame, rule: ChurnRule
) -> DataFrame:
    """Return customers with their first spell's ``duration_days`` and churn flag ``ended``.

    Spells that have not lapsed by the analysis date are right-censored at that date.
    """
    analysis_date = date_literal(rule.analysis_date)
    spells = subscription_spells(fact_subscriptions, rule.grace_days)
    first_spells = spells.filter(
        (F.col("spell_number") == 1) & (F.col("spell_start") <= analysis_date)
    )
    ended = rule.has_lapsed("spell_end")
    duration = F.datediff(
        F.when(ended, F.col("spell_end")).otherwise(analysis_date), "spell_start"
    )
    durations = first_spells.select(
        "customer_id", ended.alias("ended"), duration.alias("duration_days")
    )
    return customers.join(durations, "customer_id")


def survival_curves(spells: DataFrame, segment: str) -> DataFrame:
    """Compute the Kaplan-Meier estimate per segment at each duration with a churn event."""
    durations = spells.groupBy(segment, "duration_days").agg(
        F.count("*").alias("stays"), F.count_if("ended").alias("events")
    )
    window = Window.partitionBy(segment)
    at_risk = F.sum("stays").over(window.orderBy(F.desc("duration_days")))
    survival = F.product(F.expr("1 - events / at_risk")).over(
        window.orderBy("duration_days")
    )
    event_times = durations.withColumn("at_risk", at_risk).filter("events > 0")
    return event_times.select(
        segment, "duration_days", "at_risk", "events", survival.alias("survival")
    )


def monthly_churn_history(fact_subscriptions: DataFrame, rule: ChurnRule) -> DataFrame:
    """Count active, in-grace, churned, newly churned and won-back subscribers at each month end."""
    starts = (
        get_coverage_periods(fact_subscriptions)
        .groupBy("customer_id", month_number("first_day").alias("start_month"))
        .agg(F.max("last_day").alias("last_day"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("start_month")
    covered_through = F.max("last_day").over(customer_window)
    # State transitions take effect at these month ends, unless another subscription starts first.
    transitions = starts.withColumns(
        {
            "grace_month": month_number(F.date_add(covered_through, 1)),
            "churn_month": month_number(
                F.date_add(covered_through, rule.grace_days + 1)
            ),
            "next_start": F.lead("start_month").over(customer_window),
        }
    )
    state_intervals = transitions.selectExpr(
        "customer_id",
        """stack(3,
            'active', start_month, least(grace_month, next_start),
            'grace', greatest(grace_month, start_month), least(churn_month, next_start),
            'churned', greatest(churn_month, start_month), next_start
        ) AS (state, month, until)""",
    ).filter("until IS NULL OR month < until")

    previous_state = F.lag("state", default="none").over(
        customer_window.orderBy("month")
    )
    deltas = state_intervals.withColumn("previous", previous_state).selectExpr(
        "month",
        *(
            f"int(state = '{s}') - int(previous = '{s}') AS {s}_customers"
            for s in _STATES
        ),
        "int(state = 'churned' AND previous != 'churned') AS newly_churned",
        "int(state != 'churned' AND previous = 'churned') AS won_back",
    )
    return accumulate_by_month_end(
        deltas, [f"{state}_customers" for state in _STATES], rule
    )


def last_complete_month(rule: ChurnRule) -> Column:
    """Return the month number of the last complete month as of the analysis date."""
    return month_number(F.date_add(date_literal(rule.analysis_date), 1)) - 1


def accumulate_by_month_end(
    deltas: DataFrame, cumulative_cols: list[str], rule: ChurnRule
) -> DataFrame:
    """Accumulate deltas by ``month`` number into one ``month_end`` row per complete month."""
    monthly_totals = accumulate_changes(
        deltas, "month", cumulative_cols, last_complete_month(rule)
    )
    with_month_end = monthly_totals.withColumn(
        "month", F.last_day(month_number_to_date("month"))
    )
    return with_month_end.withColumnRenamed("month", "month_end")
