"""Routine refresh of features and KPIs from the latest exports and feeds."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from lapsewise.incremental import feeds, payments, subscriptions, usage
from lapsewise.operators.joins import get_distinct_keys
from lapsewise.plans import features, tables
from lapsewise.plans.build import WarehouseBuild
from lapsewise.plans.model import Model
from lapsewise.session import run_concurrently
from lapsewise.sources.exports import read_feed

_FEED_TARGET_TABLES = (*tables.FACTS, tables.CHURN_LABELS, tables.MONTHLY_REVENUE)
_MERGES = (
    (subscriptions.merge_subscription_updates, feeds.SUBSCRIPTION_UPDATES),
    (subscriptions.refresh_churn_labels, feeds.SUBSCRIPTION_UPDATES),
    (payments.append_payment_feed, feeds.PAYMENT_FEED),
    (usage.merge_usage_feed, feeds.USAGE_FEED),
)
_RECOMPUTED_TABLES = (
    tables.MONTHLY_REVENUE,
    tables.USAGE_SUMMARY,
    tables.CUSTOMER_FEATURES,
)


def refresh_warehouse(build: WarehouseBuild) -> None:
    """Merge the source feeds into the facts and labels, then update the downstream tables.

    The facts are first rebuilt from the exports only if the exports have changed. Revenue and
    usage are recomputed only for affected months, and their features only for affected customers.
    A table that was already stale, e.g. after an interrupted run, is fully rebuilt instead, so
    rerunning an interrupted refresh completes it.
    """
    build, warehouse = replace(build, keep_feeds=True), build.target
    spark = warehouse.spark
    source = build.source.root.uri
    merge_tasks = [
        partial(merge, warehouse, read_feed(spark, source, feed.name))
        for merge, feed in _MERGES
    ]
    build.run([*tables.RAW, *_FEED_TARGET_TABLES])
    up_to_date_tables = list(filter(build.is_up_to_date, _RECOMPUTED_TABLES))
    _, _, new_payments_df, changed_usage_df = run_concurrently(spark, *merge_tasks)

    if tables.MONTHLY_REVENUE in up_to_date_tables:
        build.adopt(tables.MONTHLY_REVENUE)
    if tables.USAGE_SUMMARY in up_to_date_tables:
        build.adopt(
            tables.USAGE_SUMMARY,
            usage.recompute_usage_summary(warehouse, changed_usage_df),
        )
    if tables.CUSTOMER_FEATURES in up_to_date_tables:
        build.run([tables.DIM_CUSTOMER])
        build.adopt(
            tables.CUSTOMER_FEATURES,
            _recompute_features(Model(warehouse), new_payments_df, changed_usage_df),
        )
    build.run()


def _recompute_features(
    model: Model, new_payments_df: DataFrame, changed_usage_df: DataFrame
) -> DataFrame:
    """Recompute payment and usage features for the affected customers.

    Label, tenure and subscription features depend on the analysis date, so they are recomputed
    for all customers.
    """
    feature_sets = [model.features_from(tables.FACT_SUBSCRIPTIONS)]
    for fact_table, changed_df, compute_features in (
        (tables.FACT_PAYMENTS, new_payments_df, features.payment_features),
        (tables.FACT_USAGE_DAILY, changed_usage_df, features.usage_features),
    ):
        affected_keys = get_distinct_keys(changed_df, "customer_id")
        recomputed_df = compute_features(
            model.warehouse.read(fact_table, only=affected_keys)
        )
        existing_df = model[tables.CUSTOMER_FEATURES].select(*recomputed_df.columns)
        feature_sets.append(
            existing_df.join(affected_keys, "customer_id", "left_anti").unionByName(
                recomputed_df
            )
        )
    dim_customer = model[tables.DIM_CUSTOMER]
    analysis_date = model.rule.analysis_date
    return features.customer_features(
        features.build_customer_profiles(dim_customer, analysis_date, *feature_sets)
    )
