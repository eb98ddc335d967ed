"""Sketch jobs. ``source`` is a built warehouse or a folder of exports to query directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewise.plans import staging, tables
from lapsewise.plans.model import open_model
from lapsewise.sketches import usage
from lapsewise.sources.warehouse import open_target


def approx_active_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Materialize daily customer sketches and merge them to estimate active customers by period."""
    sketches_df = usage.daily_customer_sketches(_read_usage_records(spark, source))
    stored_df = open_target(spark, target).materialize(
        usage.DAILY_CUSTOMER_SKETCHES, sketches_df
    )
    return usage.active_customers_by_period(stored_df)


def approx_returning_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how many of a month's customers are active again in each of the next 12 months."""
    return usage.returning_customers(open_model(spark, source).usage)


def approx_usage_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quantiles of daily minutes, which shared accounts skew less than the mean."""
    model = open_model(spark, source)
    daily_df = model[tables.FACT_USAGE_DAILY]
    sizing_df = (
        daily_df
        if model.warehouse.has(tables.FACT_USAGE_DAILY)
        else model[tables.RAW_USAGE]
    )
    return usage.usage_quantiles(model.customers, daily_df, sizing_df.count())


def heavy_usage_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Find heavy hitters: shared or automated accounts with a large share of a month's records."""
    return usage.heavy_hitter_accounts(_read_usage_records(spark, source))


def _read_usage_records(spark: SparkSession, source: str) -> DataFrame:
    return staging.USAGE.keyed(open_model(spark, source)[tables.USAGE_CLEAN])
