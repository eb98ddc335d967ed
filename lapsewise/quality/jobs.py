"""Data quality jobs. ``source`` is a built warehouse or a folder of exports.

Checks of core and analytics tables always read materialized data. Given only exports, they first
build the required tables in a temporary location, which makes them a dry run of the next build.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators.frames import union_all
from lapsewise.plans import tables
from lapsewise.plans.build import build_tables, get_or_build_source
from lapsewise.plans.labels import PINNED_DATE
from lapsewise.plans.model import Model, open_model
from lapsewise.quality import (
    cleaning_audits,
    counters,
    gate,
    reconciliation,
    validation,
)
from lapsewise.quality.comparison import compare_table
from lapsewise.quality.deliveries import validate_delivery
from lapsewise.quality.validation import CHECK_DATE
from lapsewise.sources.warehouse import Table, open_target


def validation_suite(
    spark: SparkSession, source: str, today: date = CHECK_DATE
) -> DataFrame:
    """Run all 24 checks over the staging, core and analytics layers."""
    required_tables = (*tables.CORE, tables.CHURN_LABELS, tables.CUSTOMER_FEATURES)
    return validation.validate(
        _open_materialized_model(spark, source, *required_tables), today
    )


def validate_staging(
    spark: SparkSession, source: str, today: date = CHECK_DATE
) -> DataFrame:
    """Check the staging views for null ids, implausible dates and negative amounts."""
    return validation.validate_staging(open_model(spark, source), today)


def validate_core(spark: SparkSession, source: str) -> DataFrame:
    """Check the star schema for key violations, inverted date ranges and orphaned fact rows."""
    return validation.validate_core(
        _open_materialized_model(spark, source, *tables.CORE)
    )


def validate_analytics(spark: SparkSession, source: str) -> DataFrame:
    """Check labels and features for duplicate keys, inconsistencies and negative tenure."""
    required_tables = (
        tables.DIM_CUSTOMER,
        tables.CHURN_LABELS,
        tables.CUSTOMER_FEATURES,
    )
    return validation.validate_analytics(
        _open_materialized_model(spark, source, *required_tables)
    )


def core_table_checks(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows, duplicate keys, null keys and orphans in each core table."""
    return counters.check_core_tables(
        _open_materialized_model(spark, source, *tables.CORE)
    )


def analytics_table_checks(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows and violations in the label, feature and KPI tables."""
    return counters.check_analytics_tables(
        _open_materialized_model(spark, source, *tables.ANALYTICS)
    )


def row_count_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows of the five staging views and eleven tables."""
    return counters.row_count_summary(open_model(spark, source))


def kpi_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows of the five KPI tables."""
    counts = counters.count_table_rows(open_model(spark, source), tables.KPIS)
    return counts.selectExpr("table_name AS kpi", "row_count AS rows")


def churned_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count churned and retained customers in the dimension, label and feature tables."""
    model = open_model(spark, source)
    return counters.compute_churn_distribution(
        {
            tables.DIM_CUSTOMER: model[tables.DIM_CUSTOMER],
            tables.CHURN_LABELS: model[tables.CHURN_LABELS],
            tables.CUSTOMER_FEATURES: model.features(),
        }
    )


def staging_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the staging views: row counts, missing values and date ranges."""
    return counters.profile_staging(open_model(spark, source))


def staging_distributions(spark: SparkSession, source: str) -> DataFrame:
    """Count the cleaned statuses, late flags, mobile flags and manual churn flags."""
    return counters.compute_staging_distributions(open_model(spark, source))


def check_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Validate the schema of every export and feed in a folder, and report all mismatches."""
    return validate_delivery(spark, source)


def enforce_keys(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load only the keyed tables that have no primary key violations."""
    candidates = gate.build_unvalidated_tables(open_model(spark, source))
    return gate.validate_and_publish(open_target(spark, target), candidates, strict)


def label_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Compare the manual churn labels with the derived labels."""
    model = open_model(spark, source)
    manual_labels = model[tables.CHURN_LABELS_CLEAN]
    derived_labels = model[tables.CHURN_LABELS]
    return reconciliation.reconcile_labels(manual_labels, derived_labels)


def account_for_raw_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the core tables and account for every raw row as loaded, merged or rejected."""
    return reconciliation.account_for_raw_rows(
        build_tables(spark, source, target, tables.CORE)
    )


def orphan_customers(spark: SparkSession, source: str) -> DataFrame:
    """List the customer ids that have fact rows but no dimension row."""
    return reconciliation.find_orphan_customers(open_model(spark, source))


def duplicate_payments(spark: SparkSession, source: str) -> DataFrame:
    """Find suspected duplicate payments."""
    payments = open_model(spark, source).payments_with(
        "payment_date_clean", "amount_clean"
    )
    return reconciliation.find_duplicate_payments(payments)


def subscription_status_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the subscriptions whose status contradicts their dates."""
    model = open_model(spark, source)
    return reconciliation.audit_subscription_status(
        model[tables.FACT_SUBSCRIPTIONS], model.rule
    )


def unparsed_values(spark: SparkSession, source: str) -> DataFrame:
    """List the raw ids, numbers and dates that cannot be parsed."""
    return cleaning_audits.find_unparsed_values(open_model(spark, source))


def category_mapping_audit(spark: SparkSession, source: str) -> DataFrame:
    """Show which raw values map to each category."""
    return cleaning_audits.audit_category_mappings(open_model(spark, source))


def date_format_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report the distribution of date formats, including ambiguous dates."""
    return cleaning_audits.audit_date_formats(open_model(spark, source))


def id_format_audit(spark: SparkSession, source: str) -> DataFrame:
    """Show which customer id formats fail to match a customer."""
    return cleaning_audits.audit_id_formats(open_model(spark, source))


def uncounted_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Sum the refunds and unparseable payments that are excluded from revenue."""
    return cleaning_audits.audit_excluded_revenue(
        open_model(spark, source)[tables.RAW_PAYMENTS]
    )


def compare_builds(spark: SparkSession, source: str, other: str) -> DataFrame:
    """Count keyed table differences between ``source`` and another warehouse or export folder."""
    old_model = open_model(spark, source)
    new_model = open_model(spark, other)
    keyed_tables = (table for table in tables.MATERIALIZED if table.key)
    return union_all(
        compare_table(table, old_model[table], new_model[table])
        for table in keyed_tables
    )


def analysis_date_impact(
    spark: SparkSession, source: str, analysis_date: date = PINNED_DATE
) -> DataFrame:
    """Count the churn labels that would change if the analysis date were pinned."""
    model = open_model(spark, source)
    pinned_model = Model(
        model.warehouse, replace(model.rule, analysis_date=analysis_date, pinned=True)
    )
    labels = tables.CHURN_LABELS
    return compare_table(labels, model.derive(labels), pinned_model.derive(labels))


def _open_materialized_model(
    spark: SparkSession, source: str, *required_tables: Table
) -> Model:
    return Model(get_or_build_source(spark, source, *required_tables))
