"""Define the thirteen report datasets and their inputs, and publish them atomically."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.frames import union_all
from lapsewise.plans.model import Model
from lapsewise.plans.tables import (
    ANALYTICS,
    CHURN_RATE_BY_COUNTRY,
    CHURN_RATE_BY_PLAN_TYPE,
    DIM_CUSTOMER,
    FACT_PAYMENTS,
    FACT_SUBSCRIPTIONS,
    FACT_USAGE_DAILY,
    FACTS,
    MONTHLY_REVENUE,
    USAGE_SUMMARY,
)
from lapsewise.reports import panels, questions
from lapsewise.session import run_concurrently
from lapsewise.sources.warehouse import StagedWrite, Table, Warehouse

# These materialized tables cover every dataset without scanning the payment or usage facts.
REPORT_SOURCE_TABLES = (DIM_CUSTOMER, FACT_SUBSCRIPTIONS, *ANALYTICS)

DATASETS: dict[str, Callable[[Model], DataFrame]] = {
    "channel_loyalty": lambda m: questions.channel_loyalty(m.profiles(FACT_PAYMENTS)),
    "churned_vs_retained": lambda m: questions.churned_vs_retained(m.features(*FACTS)),
    "student_churn": lambda m: questions.student_churn(
        m.profiles(FACT_SUBSCRIPTIONS, FACT_USAGE_DAILY)
    ),
    "revenue_trend": lambda m: questions.revenue_trend(m[MONTHLY_REVENUE]),
    "at_risk_customers": lambda m: questions.at_risk_customers(m.profiles(*FACTS)),
    "panel_scorecard": lambda m: panels.scorecard(
        m.features(FACT_SUBSCRIPTIONS, FACT_PAYMENTS)
    ),
    "panel_churn_by_plan": lambda m: panels.churn_by_segment(
        m[CHURN_RATE_BY_PLAN_TYPE], "plan_type_clean"
    ),
    "panel_churn_by_country": lambda m: panels.churn_by_segment(
        m[CHURN_RATE_BY_COUNTRY], "country_clean"
    ),
    "panel_revenue_trend": lambda m: panels.revenue_trend(m[MONTHLY_REVENUE]),
    "panel_engagement": lambda m: panels.engagement(m[USAGE_SUMMARY]),
    "panel_channel_performance": lambda m: panels.channel_performance(
        m.profiles(FACT_SUBSCRIPTIONS, FACT_PAYMENTS)
    ),
    "panel_segment_profile": lambda m: panels.segment_profile(m.features(*FACTS)),
    "panel_cancellation_reasons": lambda m: panels.cancellation_reasons(
        m[FACT_SUBSCRIPTIONS]
    ),
}


def dataset_table(name: str) -> Table:
    """Return the dataset's output table, in the ``panel`` or ``question`` layer."""
    return Table("panel" if name.startswith("panel_") else "question", name)


def publish_datasets(warehouse: Warehouse, output: Warehouse) -> None:
    """Refresh every dataset from a single warehouse snapshot.

    The datasets are published atomically, so reporting tools never see a mix of old and new
    data, even if a refresh is interrupted.
    """
    model = Model(warehouse)

    def stage(name: str) -> StagedWrite:
        return output.stage(dataset_table(name), DATASETS[name](model))

    output.publish(
        *run_concurrently(output.spark, *(partial(stage, name) for name in DATASETS))
    )


def list_datasets(output: Warehouse) -> DataFrame:
    """Return the kind, row count and column count of each published dataset."""

    def describe(table: Table) -> DataFrame:
        df = output.read(table)
        return df.select(
            F.lit(table.name).alias("dataset"),
            F.lit(table.layer).alias("kind"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )

    return union_all(describe(dataset_table(name)) for name in DATASETS)
