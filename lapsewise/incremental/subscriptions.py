"""Apply subscription updates to the subscription fact table and the churn labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.dates import date_literal
from lapsewise.incremental.feeds import SUBSCRIPTION_UPDATES, stage_upsert
from lapsewise.operators.joins import salted_join
from lapsewise.plans import labels, staging, tables
from lapsewise.plans.core import repair_subscription_dates
from lapsewise.plans.model import CHURN_RULE_METADATA_KEY, Model
from lapsewise.session import run_concurrently
from lapsewise.sources.scratch import truncate_lineage, stored_briefly
from lapsewise.sources.warehouse import Table, Warehouse

CHURN_LABEL_CHANGES = Table("analytics", "churn_label_changes", ("customer_id",))

_ATTRIBUTES = [
    f.name for f in staging.SUBSCRIPTIONS.fields if f.name != "subscription_id"
]


def to_subscription_states(updates_df: DataFrame) -> DataFrame:
    """Convert accepted updates to subscription rows that reference their source update."""
    column_mapping = {"update_id": "last_update_id", "exported_at": "last_exported_at"}
    return updates_df.withColumnsRenamed(column_mapping)


def latest_states(states: DataFrame, **totals: Column) -> DataFrame:
    """Return each subscription's latest state by export time, breaking ties by highest update id.

    Both columns are null for rows from the full export, so any update takes precedence.
    """
    latest = F.max(F.struct("last_exported_at", "last_update_id", *_ATTRIBUTES)).alias(
        "latest"
    )
    extra_aggs = (total.alias(name) for name, total in totals.items())
    grouped_df = states.groupBy("subscription_id").agg(latest, *extra_aggs)
    fields = [
        f"latest.{name}"
        for name in (*_ATTRIBUTES, "last_update_id", "last_exported_at")
    ]
    return grouped_df.select("subscription_id", *fields, *totals)


def merge_subscription_updates(
    warehouse: Warehouse, deliveries: DataFrame
) -> DataFrame:
    """Upsert updates into the subscription facts, and return the merged table.

    Each row tracks its last applied update, so an older update never overwrites it in a later
    run and the merge is idempotent.
    """
    states = repair_subscription_dates(
        to_subscription_states(SUBSCRIPTION_UPDATES.accepted(deliveries))
    )
    with stored_briefly(states, "updates") as materialized_df:
        staged_writes = run_concurrently(
            warehouse.spark,
            lambda: stage_upsert(
                warehouse, tables.FACT_SUBSCRIPTIONS, materialized_df, latest_states
            ),
            lambda: SUBSCRIPTION_UPDATES.stage_rejected(warehouse, deliveries),
        )
    warehouse.publish(*staged_writes)
    warehouse.compact(tables.FACT_SUBSCRIPTIONS)
    return warehouse.read(tables.FACT_SUBSCRIPTIONS).drop("last_exported_at")


def refresh_churn_labels(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Recompute all churn labels after applying updates, and return the label changes.

    Unless pinned, the analysis date is derived from the data, so labels can also change for
    customers without an update. If no update is newer, the labels and previous changes are kept.
    """
    states = to_subscription_states(SUBSCRIPTION_UPDATES.accepted(deliveries))
    model = Model(warehouse)
    applied_df = (
        model[tables.LABELLED_UPDATES]
        if warehouse.has(tables.LABELLED_UPDATES)
        else None
    )
    candidates_df = states if applied_df is None else states.unionByName(applied_df)
    staged_updates = warehouse.stage(
        tables.LABELLED_UPDATES, latest_states(candidates_df)
    )
    latest_updates_df = warehouse.read_staged(staged_updates)
    if (
        applied_df is not None
        and latest_updates_df.join(applied_df, "last_update_id", "left_anti").isEmpty()
    ):
        return warehouse.read(CHURN_LABEL_CHANGES)

    end_dates_df = _get_updated_latest_end_dates(
        model[tables.SUBSCRIPTIONS_CLEAN], latest_updates_df
    )
    pinned_date = model.rule.analysis_date if model.rule.pinned else None
    rule = labels.churn_rule(end_dates_df, pinned_date, model.rule.grace_days)
    staged_labels = warehouse.stage(
        tables.CHURN_LABELS, labels.churn_labels(end_dates_df, rule)
    )
    changes_df = diff_labels(
        model[tables.CHURN_LABELS], warehouse.read_staged(staged_labels), rule
    )
    warehouse.publish(
        staged_labels,
        staged_updates,
        warehouse.stage(CHURN_LABEL_CHANGES, changes_df),
        notes={CHURN_RULE_METADATA_KEY: rule.to_json()},
    )
    return warehouse.read(CHURN_LABEL_CHANGES)


def diff_labels(
    old_df: DataFrame, new_df: DataFrame, rule: labels.ChurnRule
) -> DataFrame:
    """Return the customers whose label differs between two label tables, with the change type."""
    before_df = old_df.selectExpr(
        "customer_id", "churned AS was_churned", "churn_date AS old_churn_date"
    )
    after_df = new_df.selectExpr(
        "customer_id", "churned AS is_churned", "churn_date AS new_churn_date"
    )
    change_type = F.expr("""CASE
            WHEN was_churned IS NULL THEN 'added'
            WHEN is_churned IS NULL THEN 'removed'
            WHEN is_churned > was_churned THEN 'churned'
            WHEN is_churned < was_churned THEN 'retained'
            WHEN old_churn_date != new_churn_date THEN 'redated'
        END""")
    diff_df = before_df.join(after_df, "customer_id", "full").select(
        "customer_id",
        change_type.alias("change"),
        date_literal(rule.analysis_date).alias("analysis_date"),
        "old_churn_date",
        "new_churn_date",
    )
    return diff_df.filter("change IS NOT NULL")


def _get_updated_latest_end_dates(
    snapshot_df: DataFrame, latest_updates_df: DataFrame
) -> DataFrame:
    """Return each customer's latest end date after applying the updates to the exported rows."""
    max_end_date = F.max("end_date_clean").alias("end_date_clean")
    existing_df = snapshot_df.groupBy("subscription_id", "customer_id").agg(
        max_end_date
    )
    updated_keys = latest_updates_df.select("subscription_id")
    unchanged_df = salted_join(
        existing_df,
        updated_keys,
        ["subscription_id"],
        spread_by="customer_id",
        how="left_anti",
    )
    end_dates_df = (
        unchanged_df.unionByName(latest_updates_df.select(*unchanged_df.columns))
        .groupBy("customer_id")
        .agg(max_end_date)
    )
    return truncate_lineage(end_dates_df, "last-ends")
