"""Jobs that build all or part of the warehouse from a directory of exports.

Each job returns its published table or view. Tables are always overwritten, and feed updates are
rolled back in their materialized inputs. Without a ``target``, tables are built in scratch space.
A ``strict`` view raises on an invalid date or numeric overflow instead of returning null.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.operators.frames import create_local_df
from lapsewise.plans import labels, staging, tables
from lapsewise.plans.build import WarehouseBuild, build_tables
from lapsewise.plans.labels import PINNED_DATE
from lapsewise.plans.model import Model, open_model, view_name
from lapsewise.quality.counters import row_count_summary, count_table_rows
from lapsewise.quality.validation import CHECK_DATE, store_report
from lapsewise.sources.warehouse import Table, Warehouse, open_target


def build_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    analysis_date: date | None = None,
    grace_days: int = labels.GRACE_DAYS,
    today: date = CHECK_DATE,
) -> DataFrame:
    """Rebuild and validate all tables, and return row counts for the 16 tables and views."""
    warehouse = open_target(spark, target)
    build = WarehouseBuild(
        Warehouse(spark, source), warehouse, analysis_date, grace_days, force=True
    )
    _run_full_build(build, today)
    return row_count_summary(Model(warehouse))


def resume_warehouse_build(
    spark: SparkSession,
    source: str,
    target: str,
    analysis_date: date | None = None,
    grace_days: int = labels.GRACE_DAYS,
    today: date = CHECK_DATE,
) -> DataFrame:
    """Resume an interrupted build and report whether each table was reused or built."""
    warehouse = Warehouse(spark, target)
    build = WarehouseBuild(
        Warehouse(spark, source), warehouse, analysis_date, grace_days
    )
    actions = _run_full_build(build, today)
    action_rows = [(table.name, actions[table]) for table in tables.MATERIALIZED]
    return (
        count_table_rows(Model(warehouse), tables.MATERIALIZED)
        .join(
            create_local_df(spark, action_rows, "table_name string, action string"),
            "table_name",
        )
        .select("layer", "table_name", "action", "row_count")
    )


def customers_clean(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Publish the typed customers view with normalized country, channel, plan and student flag."""
    return _publish_staging_view(spark, source, staging.CUSTOMERS, strict)


def subscriptions_clean(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Publish the typed subscriptions view with normalized status, reason, renewals and fee."""
    return _publish_staging_view(spark, source, staging.SUBSCRIPTIONS, strict)


def payments_clean(spark: SparkSession, source: str, strict: bool = False) -> DataFrame:
    """Publish the typed payments view with normalized amount, currency, method and late flag."""
    return _publish_staging_view(spark, source, staging.PAYMENTS, strict)


def usage_clean(spark: SparkSession, source: str, strict: bool = False) -> DataFrame:
    """Publish the typed usage view with parsed dates and integer counters."""
    return _publish_staging_view(spark, source, staging.USAGE, strict)


def churn_labels_clean(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Publish the view of manual churn labels, which are used only for comparison."""
    return _publish_staging_view(spark, source, staging.MANUAL_CHURN_LABELS, strict)


def publish_views(spark: SparkSession, source: str) -> DataFrame:
    """Register the raw, staging and materialized tables as temp views and return row counts."""
    model = open_model(spark, source)
    return count_table_rows(model, _publish_all(model))


def run_sql(spark: SparkSession, source: str, statement: str) -> DataFrame:
    """Run a Spark SQL query against the raw tables, staging views and materialized tables."""
    _publish_all(open_model(spark, source))
    return spark.sql(statement)


def analysis_date(spark: SparkSession, source: str) -> DataFrame:
    """Return the default churn analysis date, which is the latest subscription end date."""
    return labels.get_latest_end_date(
        open_model(spark, source)[tables.SUBSCRIPTIONS_CLEAN]
    )


def churn_labels(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Label each subscriber as churned or retained as of the latest end date in the data."""
    return _build_and_read(spark, source, target, tables.CHURN_LABELS)


def churn_labels_as_of(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    analysis_date: date = PINNED_DATE,
) -> DataFrame:
    """Build churn labels as of a pinned date so that the run is reproducible."""
    return _build_and_read(spark, source, target, tables.CHURN_LABELS, analysis_date)


def dim_customer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the dimension table: one row per customer, with cleaned attributes and churn status."""
    return _build_and_read(spark, source, target, tables.DIM_CUSTOMER)


def fact_subscriptions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the subscription fact table, nulling end dates that precede the start date."""
    return _build_and_read(spark, source, target, tables.FACT_SUBSCRIPTIONS)


def fact_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the payment fact table, with a gapless surrogate key ordered by customer and date."""
    return _build_and_read(spark, source, target, tables.FACT_PAYMENTS)


def fact_usage_daily(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the usage fact table by aggregating records per customer and day."""
    return _build_and_read(spark, source, target, tables.FACT_USAGE_DAILY)


def subscription_features(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate subscriptions per customer ID, including IDs missing from the dimension."""
    return open_model(spark, source).features_from(tables.FACT_SUBSCRIPTIONS)


def payment_features(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate payments per customer ID, including IDs missing from the dimension."""
    return open_model(spark, source).features_from(tables.FACT_PAYMENTS)


def usage_features(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate usage per customer ID, including IDs missing from the dimension."""
    return open_model(spark, source).features_from(tables.FACT_USAGE_DAILY)


def customer_features(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build one row per customer with the churn label and eleven features."""
    return _build_and_read(spark, source, target, tables.CUSTOMER_FEATURES)


def customer_features_as_of(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    analysis_date: date = PINNED_DATE,
) -> DataFrame:
    """Build the churn labels, customer dimension and features as of the same pinned date."""
    tables_to_build = (
        tables.CHURN_LABELS,
        tables.DIM_CUSTOMER,
        tables.CUSTOMER_FEATURES,
    )
    warehouse = build_tables(spark, source, target, tables_to_build, analysis_date)
    return warehouse.read(tables.CUSTOMER_FEATURES)


def churn_rate_by_plan_type(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the KPI table of churn per plan, highest rate first."""
    kpi_df = _build_and_read(spark, source, target, tables.CHURN_RATE_BY_PLAN_TYPE)
    return kpi_df.orderBy(F.desc("churn_rate"), "plan_type_clean")


def churn_rate_by_country(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the KPI table of churn per country, highest rate first."""
    kpi_df = _build_and_read(spark, source, target, tables.CHURN_RATE_BY_COUNTRY)
    return kpi_df.orderBy(F.desc("churn_rate"), "country_clean")


def churn_rate_by_marketing_channel(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the KPI table of churn per marketing channel, highest rate first."""
    kpi_df = _build_and_read(
        spark, source, target, tables.CHURN_RATE_BY_MARKETING_CHANNEL
    )
    return kpi_df.orderBy(F.desc("churn_rate"), "marketing_channel_clean")


def monthly_revenue(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the KPI table of revenue and payment count per month."""
    return _build_and_read(spark, source, target, tables.MONTHLY_REVENUE).orderBy(
        "month"
    )


def usage_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the KPI table of minutes used and active customers per month."""
    return _build_and_read(spark, source, target, tables.USAGE_SUMMARY).orderBy("month")


def _run_full_build(build: WarehouseBuild, today: date) -> dict[Table, str]:
    actions = build.run()
    Model(build.target).publish_views(*tables.STAGING)
    store_report(build.target, today)
    return actions


def _publish_staging_view(
    spark: SparkSession, source: str, view: staging.StagingView, strict: bool
) -> DataFrame:
    cleaned_df = view.clean(open_model(spark, source)[view.raw], strict=strict)
    cleaned_df.createOrReplaceTempView(view_name(view.table))
    return cleaned_df


def _publish_all(model: Model) -> list[Table]:
    relations = [
        *tables.RAW,
        *tables.STAGING,
        *filter(model.warehouse.has, tables.MATERIALIZED),
    ]
    model.publish_views(*relations)
    return relations


def _build_and_read(
    spark: SparkSession,
    source: str,
    target: str | None,
    table: Table,
    pinned_date: date | None = None,
) -> DataFrame:
    return build_tables(spark, source, target, [table], pinned_date).read(table)
