"""Shared SQL aggregates and helpers for data quality checks."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lapsewise.operators.frames import create_local_df
from lapsewise.operators.keys import (
    holds_key,
    summarize_key_blocks,
    find_duplicate_keys,
)
from lapsewise.plans import tables
from lapsewise.plans.model import Model
from lapsewise.session import run_concurrently
from lapsewise.sources.warehouse import Table

ROW_COUNT = "count(*)"
ORPHANED_ROWS = "coalesce(sum(count), 0)"
ROWS_WITHOUT_CUSTOMER = "count_if(customer_id IS NULL)"
ROWS_WITHOUT_SUBSCRIPTION = "count_if(subscription_id IS NULL)"
INVERTED_RANGES = "count_if(end_date_clean < start_date_clean)"
NEGATIVE_TENURES = "count_if(tenure_days < 0)"


def findings(table: Table, df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Evaluate SQL aggregates of the same type in one pass over ``df``, returning a row per check.

    The columns are ``layer`` and ``table_name`` (from ``table``), ``check_name`` and ``value``.
    """
    entries = ", ".join(f"'{name}', {aggregate}" for name, aggregate in checks.items())
    return df.selectExpr(f"map({entries}) AS results").selectExpr(
        f"'{table.layer}' AS layer",
        f"'{table.name}' AS table_name",
        "explode(results) AS (check_name, value)",
    )


def duplicates(model: Model, *keyed: Table) -> dict[Table, DataFrame]:
    """Return the duplicate primary key values of each table, one row per value.

    Finding them shuffles every key, so it is done only for tables that fail a much cheaper check.
    """
    key_checks = (partial(holds_key, model[table], table.key) for table in keyed)
    return {
        table: find_duplicate_keys(
            model[table].limit(0) if is_valid else model[table], table.key
        )
        for table, is_valid in zip(
            keyed, run_concurrently(model.warehouse.spark, *key_checks)
        )
    }


def find_core_violations(
    model: Model,
) -> tuple[dict[Table, DataFrame], dict[Table, DataFrame]]:
    """Return the duplicate keys per core table and the ``count`` of orphaned rows per fact table.

    The usage table is by far the largest, so both of its checks share a single pass.
    """
    usage = tables.FACT_USAGE_DAILY
    spark = model.warehouse.spark
    known_ids = model[tables.DIM_CUSTOMER].select(
        "customer_id", F.lit(True).alias("known")
    )

    def check_usage() -> Row:
        by_customer = summarize_key_blocks(model[usage], usage.key).groupBy(
            "customer_id"
        )
        totals = by_customer.agg(
            F.sum("count").alias("count"), F.bool_or("broken").alias("broken")
        )
        orphan_sum = F.expr("sum(count) FILTER (WHERE known IS NULL)")
        return (
            totals.join(known_ids, "customer_id", "left")
            .agg(orphan_sum, F.bool_or("broken"))
            .first()
        )

    other_tables = [table for table in tables.CORE if table != usage]
    duplicate_keys, (orphan_count, has_key_violation) = run_concurrently(
        spark, partial(duplicates, model, *other_tables), check_usage
    )
    duplicate_keys[usage] = find_duplicate_keys(
        model[usage] if has_key_violation else model[usage].limit(0), usage.key
    )
    orphans = {
        fact: model[fact]
        .groupBy("customer_id")
        .count()
        .join(known_ids, "customer_id", "left_anti")
        for fact in other_tables
        if fact in tables.FACTS
    }
    return duplicate_keys, {
        **orphans,
        usage: create_local_df(spark, [(orphan_count,)], "count bigint"),
    }
