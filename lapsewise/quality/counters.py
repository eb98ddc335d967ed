"""Count metrics for warehouse tables and views, used to monitor changes between builds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.frames import union_all
from lapsewise.operators.timelines import aggregate_monthly_activity
from lapsewise.plans import tables
from lapsewise.plans.model import Model
from lapsewise.quality.findings import (
    INVERTED_RANGES,
    NEGATIVE_TENURES,
    ORPHANED_ROWS,
    ROW_COUNT,
    ROWS_WITHOUT_CUSTOMER,
    ROWS_WITHOUT_SUBSCRIPTION,
    find_core_violations,
    duplicates,
    findings,
)
from lapsewise.sources.warehouse import Table

# Profile metrics for each staging view, in addition to the row and null customer id counts.
_PROFILE_METRICS = {
    tables.CUSTOMERS_CLEAN: {
        "min_signup": "min(signup_date_clean)",
        "max_signup": "max(signup_date_clean)",
        "null_age": "count_if(age_clean IS NULL)",
        "unknown_country": "count_if(country_clean = 'UNKNOWN')",
    },
    tables.SUBSCRIPTIONS_CLEAN: {
        "null_subscription_id": ROWS_WITHOUT_SUBSCRIPTION,
        "min_start": "min(start_date_clean)",
        "max_end": "max(end_date_clean)",
        "null_end_date": "count_if(end_date_clean IS NULL)",
    },
    tables.PAYMENTS_CLEAN: {
        "min_date": "min(payment_date_clean)",
        "max_date": "max(payment_date_clean)",
        "null_amount": "count_if(amount_clean IS NULL)",
    },
    tables.USAGE_CLEAN: {
        "min_date": "min(usage_date_clean)",
        "max_date": "max(usage_date_clean)",
        "null_logins": "count_if(logins_clean IS NULL)",
    },
    tables.CHURN_LABELS_CLEAN: {
        "min_churn_date": "min(churn_date_clean)",
        "max_churn_date": "max(churn_date_clean)",
        "null_flag": "count_if(churn_flag IS NULL)",
    },
}
_DISTRIBUTIONS = {
    "status_dist": (tables.SUBSCRIPTIONS_CLEAN, "status_clean"),
    "late_flag_dist": (tables.PAYMENTS_CLEAN, "late_payment_flag_clean"),
    "mobile_dist": (tables.USAGE_CLEAN, "is_mobile_user_clean"),
    "churn_flag_dist": (tables.CHURN_LABELS_CLEAN, "churn_flag"),
}
_ROW_COUNT = {"row_count": ROW_COUNT}
_NULL_CUSTOMERS = {"null_customer_id": ROWS_WITHOUT_CUSTOMER}


def count_table_rows(model: Model, relations: Iterable[Table]) -> DataFrame:
    """Return the ``layer``, ``table_name`` and ``row_count`` of each relation."""

    def get_df_to_count(table: Table) -> DataFrame:
        if table == tables.FACT_PAYMENTS:
            return model.payments
        return model.features() if table == tables.CUSTOMER_FEATURES else model[table]

    counts = union_all(
        findings(table, get_df_to_count(table), _ROW_COUNT) for table in relations
    )
    return counts.selectExpr("layer", "table_name", "value AS row_count")


def row_count_summary(model: Model) -> DataFrame:
    """Return staging view and stored table row counts, as strings for the validation report."""
    usage_tables = (tables.FACT_USAGE_DAILY, tables.USAGE_SUMMARY)
    derived_tables = () if any(map(model.warehouse.has, usage_tables)) else usage_tables
    counts = count_table_rows(
        model,
        (t for t in (*tables.STAGING, *tables.MATERIALIZED) if t not in derived_tables),
    )
    if derived_tables:
        by_month = aggregate_monthly_activity(model.usage).groupBy("month")
        usage_counts = by_month.agg(
            F.sum(F.bit_count("day_mask")).alias("days")
        ).selectExpr(
            "stack(2, 'core', 'fact_usage_daily', coalesce(sum(days), 0),"
            " 'analytics', 'usage_summary', count(*))"
        )
        counts = counts.union(usage_counts)
    summary_df = counts.withColumn("row_count", F.col("row_count").cast("string"))
    # Sort the 16 rows in one partition; a global sort would compute them again to sample ranges.
    return summary_df.repartition(1).sortWithinPartitions("layer", "table_name")


def check_core_tables(model: Model) -> DataFrame:
    """Count rows, duplicate keys, null keys and orphans in the dimension and fact tables."""
    row_checks = {
        tables.DIM_CUSTOMER: {**_ROW_COUNT, **_NULL_CUSTOMERS},
        tables.FACT_PAYMENTS: _ROW_COUNT,
        tables.FACT_SUBSCRIPTIONS: {
            **_ROW_COUNT,
            **_NULL_CUSTOMERS,
            "null_subscription_id": ROWS_WITHOUT_SUBSCRIPTION,
            "end_before_start": INVERTED_RANGES,
        },
        tables.FACT_USAGE_DAILY: _NULL_CUSTOMERS,
    }
    orphan_checks = {"orphan_customer_id": ORPHANED_ROWS}
    duplicate_keys, orphans = find_core_violations(model)
    return _union_counters(
        *(findings(table, model[table], row_checks[table]) for table in row_checks),
        *_duplicate_counters(duplicate_keys),
        *(findings(fact, orphans[fact], orphan_checks) for fact in tables.FACTS),
    )


def check_analytics_tables(model: Model) -> DataFrame:
    """Count rows per analytics table, plus key and tenure violations in labels and features."""
    key_checks = {**_ROW_COUNT, **_NULL_CUSTOMERS}
    row_checks = {
        tables.CHURN_LABELS: key_checks,
        tables.CUSTOMER_FEATURES: {**key_checks, "negative_tenure": NEGATIVE_TENURES},
        **dict.fromkeys(tables.KPIS, _ROW_COUNT),
    }
    return _union_counters(
        *(findings(table, model[table], row_checks[table]) for table in row_checks),
        *_duplicate_counters(
            duplicates(model, tables.CHURN_LABELS, tables.CUSTOMER_FEATURES)
        ),
    )


def compute_churn_distribution(labelled_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the churned and retained rows in each table."""
    labels = union_all(
        df.select(F.lit(table.name).alias("table_name"), "churned")
        for table, df in labelled_dfs.items()
    )
    return labels.groupBy("table_name", "churned").agg(F.count("*").alias("value"))


def profile_staging(model: Model) -> DataFrame:
    """Return row counts, missing value counts and date ranges of the staging views as strings."""

    def profile_view(view: Table) -> DataFrame:
        metrics = {"total_rows": ROW_COUNT, **_NULL_CUSTOMERS, **_PROFILE_METRICS[view]}
        return findings(
            view,
            model[view],
            {name: f"string({expr})" for name, expr in metrics.items()},
        )

    return _union_counters(*map(profile_view, _PROFILE_METRICS))


def compute_staging_distributions(model: Model) -> DataFrame:
    """Count the occurrences of each cleaned status and flag value."""
    categories = union_all(
        model[view].selectExpr(
            f"'{name}' AS check_name", f"string({column}) AS category"
        )
        for name, (view, column) in _DISTRIBUTIONS.items()
    )
    return categories.groupBy("check_name", "category").agg(F.count("*").alias("value"))


def _union_counters(*dfs: DataFrame) -> DataFrame:
    return union_all(dfs).drop("layer")


def _duplicate_counters(
    duplicate_keys: Mapping[Table, DataFrame],
) -> Iterator[DataFrame]:
    for table, duplicates_df in duplicate_keys.items():
        key_name = table.key[0] if len(table.key) == 1 else "composite_key"
        yield findings(table, duplicates_df, {f"duplicate_{key_name}": ROW_COUNT})
