"""Quality gate that rejects an entire table if it has any primary key violation.

The regular build quarantines invalid rows and continues. The gate is for sources that are
expected to be clean, where such rows mean that the whole export is suspect.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lapsewise.operators.frames import create_local_df
from lapsewise.operators.keys import PrimaryKeyError, audit_primary_key, drop_null_rows
from lapsewise.plans import core, features, labels, tables
from lapsewise.plans.build import FEED_STATE_TABLES, signature_note
from lapsewise.plans.model import Model
from lapsewise.session import run_concurrently
from lapsewise.sources.warehouse import Table, Warehouse

_RESULT_SCHEMA = (
    "table_name string, row_count bigint, null_key_rows bigint, duplicate_keys bigint, "
    "accepted boolean"
)


def build_unvalidated_tables(model: Model) -> dict[Table, DataFrame]:
    """Build the six keyed tables without rejecting rows that violate the primary key."""
    analysis_date = model.rule.analysis_date
    churn_labels = labels.label_churn_by_last_end_date(
        model[tables.SUBSCRIPTIONS_CLEAN], model.rule
    )
    customers = core.with_churn_label(model[tables.CUSTOMERS_CLEAN], churn_labels)
    subscriptions = core.repair_subscription_dates(
        drop_null_rows(model[tables.SUBSCRIPTIONS_CLEAN], "customer_id")
    )
    payments = model.derive(tables.FACT_PAYMENTS)
    usage_records = model[tables.USAGE_CLEAN]
    usage = core.merge_usage_records(
        drop_null_rows(usage_records, "customer_id"), usage_records.count()
    )
    profiles = features.build_customer_profiles(
        customers,
        analysis_date,
        features.build_subscription_features(subscriptions, analysis_date),
        features.payment_features(payments),
        features.usage_features(usage),
    )
    return {
        tables.CHURN_LABELS: churn_labels,
        tables.DIM_CUSTOMER: customers,
        tables.FACT_SUBSCRIPTIONS: subscriptions,
        tables.FACT_PAYMENTS: payments,
        tables.FACT_USAGE_DAILY: usage,
        tables.CUSTOMER_FEATURES: features.customer_features(profiles),
    }


def validate_and_publish(
    warehouse: Warehouse, candidates: Mapping[Table, DataFrame], strict: bool = False
) -> DataFrame:
    """Publish the candidates with a valid primary key, and return every table's audit result.

    A rejected table keeps its previous version. With ``strict``, any rejection raises
    ``PrimaryKeyError`` before anything is written.
    """
    spark = warehouse.spark
    results = run_concurrently(
        spark, *(audit_primary_key(df, t.key).first for t, df in candidates.items())
    )
    audits = dict(zip(candidates, results))
    for table, audit in audits.items():
        if strict and not audit.accepted:
            raise PrimaryKeyError(
                str(table), table.key, audit.null_key_rows, audit.duplicate_keys
            )

    accepted = {table: df for table, df in candidates.items() if audits[table].accepted}
    warehouse.publish(
        *warehouse.stage_all(accepted),
        # Clear the signatures so a later build does not treat these tables as its own output.
        notes=dict.fromkeys(map(signature_note, accepted)),
        retire=[
            state for table in accepted for state in FEED_STATE_TABLES.get(table, ())
        ],
    )
    return create_local_df(
        spark, [(table.name, *audit) for table, audit in audits.items()], _RESULT_SCHEMA
    )
