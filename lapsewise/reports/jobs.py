"""Report jobs. ``source`` is a built warehouse or a directory of raw exports to query directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewise.plans import tables
from lapsewise.plans.build import get_or_build_source
from lapsewise.plans.model import open_model
from lapsewise.reports import questions
from lapsewise.reports.datasets import (
    DATASETS,
    REPORT_SOURCE_TABLES,
    list_datasets,
    publish_datasets,
)
from lapsewise.sources.warehouse import open_target


def channel_loyalty(spark: SparkSession, source: str) -> DataFrame:
    """Rank marketing channels by customer retention."""
    return DATASETS["channel_loyalty"](open_model(spark, source))


def churned_vs_retained(spark: SparkSession, source: str) -> DataFrame:
    """Compare average metrics for churned and retained customers."""
    return DATASETS["churned_vs_retained"](open_model(spark, source))


def student_churn(spark: SparkSession, source: str) -> DataFrame:
    """Compare churn rates by student status."""
    return DATASETS["student_churn"](open_model(spark, source))


def revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly revenue and its month-over-month change."""
    return DATASETS["revenue_trend"](open_model(spark, source))


def at_risk_customers(
    spark: SparkSession, source: str, length: int = questions.AT_RISK_CUSTOMER_LIMIT
) -> DataFrame:
    """List the current customers whom the retention team should contact first."""
    return questions.at_risk_customers(
        open_model(spark, source).profiles(*tables.FACTS), length
    )


def panel_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Return the dashboard's overall KPIs: customers, churn, tenure, lifetime value and fee."""
    return DATASETS["panel_scorecard"](open_model(spark, source))


def panel_churn_by_plan(spark: SparkSession, source: str) -> DataFrame:
    """Return panel data for churn rate by plan."""
    return DATASETS["panel_churn_by_plan"](open_model(spark, source))


def panel_churn_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Return panel data for churn rate by country."""
    return DATASETS["panel_churn_by_country"](open_model(spark, source))


def panel_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return panel data for monthly revenue, previous-month revenue and growth rate."""
    return DATASETS["panel_revenue_trend"](open_model(spark, source))


def panel_engagement(spark: SparkSession, source: str) -> DataFrame:
    """Return panel data for monthly active customers and minutes per customer."""
    return DATASETS["panel_engagement"](open_model(spark, source))


def panel_channel_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return panel data for customer count, churn and lifetime value by marketing channel."""
    return DATASETS["panel_channel_performance"](open_model(spark, source))


def panel_segment_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return panel data comparing retained and churned customers."""
    return DATASETS["panel_segment_profile"](open_model(spark, source))


def panel_cancellation_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Return panel data for subscription cancellations by reason."""
    return DATASETS["panel_cancellation_reasons"](open_model(spark, source))


def publish_reports(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Atomically publish all thirteen datasets to ``target`` and return a summary of each."""
    output = open_target(spark, target)
    publish_datasets(get_or_build_source(spark, source, *REPORT_SOURCE_TABLES), output)
    return list_datasets(output)
