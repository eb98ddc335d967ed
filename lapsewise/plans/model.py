"""Uniform access to all tables and views, whether materialized or derived from the exports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators.keys import drop_null_rows
from lapsewise.plans import core, features, kpis, labels, staging, tables
from lapsewise.sources.exports import read_export
from lapsewise.sources.warehouse import Table, Warehouse

CHURN_RULE_METADATA_KEY = "churn_rule"


class Model:
    """The tables and views of an export directory or a partially or fully built warehouse.

    ``model[table]`` reads the table if it is published, and otherwise derives it lazily from
    its inputs. This lets the same report run on a warehouse or directly on exports.
    """

    def __init__(self, warehouse: Warehouse, rule: labels.ChurnRule | None = None):
        self.warehouse = warehouse
        self._given_rule = rule
        self._relations: dict[Table, DataFrame] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._relations:
            exists = self.warehouse.has(table)
            self._relations[table] = (
                self.warehouse.read(table) if exists else self.derive(table)
            )
        return self._relations[table]

    def derive(self, table: Table) -> DataFrame:
        """Compute the table from its inputs, even if a published version exists."""
        if table in tables.RAW:
            return read_export(self.warehouse, table)
        if table in staging.VIEWS:
            view = staging.VIEWS[table]
            return view.clean(self[view.raw])
        return TABLE_DEFINITIONS[table].derive(self)

    @cached_property
    def rule(self) -> labels.ChurnRule:
        """The explicit churn rule, else the one stored with the labels, else the default."""
        if self._given_rule:
            return self._given_rule
        if stored_rule := self.warehouse.note(CHURN_RULE_METADATA_KEY):
            return labels.ChurnRule.from_json(stored_rule)
        return labels.churn_rule(self[tables.SUBSCRIPTIONS_CLEAN])

    @property
    def customers(self) -> DataFrame:
        """The customer dimension rows, for jobs that do not need the churn label."""
        if self.warehouse.has(tables.DIM_CUSTOMER):
            return self[tables.DIM_CUSTOMER]
        return core.deduplicate_customers(self[tables.CUSTOMERS_CLEAN])

    @property
    def payments(self) -> DataFrame:
        """The payment facts, for jobs that do not need ``payment_id``, which requires a sort."""
        if self.warehouse.has(tables.FACT_PAYMENTS):
            return self[tables.FACT_PAYMENTS]
        return staging.PAYMENTS.keyed(self[tables.PAYMENTS_CLEAN])

    def payments_with(self, *required_cols: str) -> DataFrame:
        """Return ``payments`` with non-null ``required_cols``, parsing each column at most once."""
        if self.warehouse.has(tables.FACT_PAYMENTS):
            return self.payments.filter(
                " AND ".join(f"{col} IS NOT NULL" for col in required_cols)
            )
        return drop_null_rows(
            self[tables.PAYMENTS_CLEAN], "customer_id", *required_cols
        )

    @property
    def usage(self) -> DataFrame:
        """The usage facts, for jobs that can handle multiple rows per customer and day."""
        if self.warehouse.has(tables.FACT_USAGE_DAILY):
            return self[tables.FACT_USAGE_DAILY]
        return staging.USAGE.keyed(self[tables.USAGE_CLEAN])

    def usage_within(self, *date_ranges: tuple[date, date]) -> DataFrame:
        """Filter ``usage`` to the inclusive (start, end) ranges, pruning other month partitions."""
        pruned_df = None
        if self.warehouse.has(tables.FACT_USAGE_DAILY):
            months = set().union(
                *(tables.month_partitions_between(*r) for r in date_ranges)
            )
            pruned_df = self.warehouse.read(tables.FACT_USAGE_DAILY, months)
        predicates = (
            f"usage_date_clean BETWEEN DATE '{start}' AND DATE '{end}'"
            for start, end in date_ranges
        )
        return (self.usage if pruned_df is None else pruned_df).filter(
            " OR ".join(predicates)
        )

    def features_from(self, fact: Table) -> DataFrame:
        """Return the customer features derived from one fact table."""
        if fact == tables.FACT_SUBSCRIPTIONS:
            return features.build_subscription_features(
                self[fact], self.rule.analysis_date
            )
        if fact == tables.FACT_PAYMENTS:
            return features.payment_features(self.payments)
        if self.warehouse.has(fact):
            return features.usage_features(self[fact])
        return features.build_usage_features_from_records(self.usage)

    def features(self, *facts: Table) -> DataFrame:
        """Return each customer's label, tenure and at least the features derived from ``facts``."""
        if self.warehouse.has(tables.CUSTOMER_FEATURES):
            return self[tables.CUSTOMER_FEATURES]
        return _derive_profiles(self, *facts)

    def profiles(self, *facts: Table) -> DataFrame:
        """Return ``features`` joined with the customer dimension attributes."""
        if self.warehouse.has(tables.CUSTOMER_FEATURES):
            attributes_df = self[tables.DIM_CUSTOMER].drop("churned", "churn_date")
            return self[tables.CUSTOMER_FEATURES].join(attributes_df, "customer_id")
        return _derive_profiles(self, *facts)

    def publish_views(self, *relations: Table) -> None:
        """Create or replace a Spark SQL temp view named after each relation."""
        for table in relations:
            self[table].createOrReplaceTempView(view_name(table))


def open_model(spark: SparkSession, source: str) -> Model:
    """Open a model over an export directory or a warehouse."""
    return Model(Warehouse(spark, source))


def view_name(table: Table) -> str:
    """Return the table's Spark SQL view name. Raw tables are prefixed with ``raw_``."""
    return f"raw_{table.name}" if table.layer == "raw" else table.name


def _derive_profiles(model: Model, *facts: Table) -> DataFrame:
    feature_sets = [model.features_from(fact) for fact in facts]
    analysis_date = model.rule.analysis_date
    return features.build_customer_profiles(
        model[tables.DIM_CUSTOMER], analysis_date, *feature_sets
    )


@dataclass(frozen=True)
class TableDefinition:
    """A table's materialized dependencies and the function that derives it from them."""

    inputs: tuple[Table, ...]
    derive: Callable[[Model], DataFrame]


def _define_churn_rate_table(segment_col: str) -> TableDefinition:
    return TableDefinition(
        (tables.DIM_CUSTOMER,),
        lambda m: kpis.compute_churn_rate_by(m[tables.DIM_CUSTOMER], segment_col),
    )


# Listed in dependency order: every table comes after its inputs.
TABLE_DEFINITIONS = {
    tables.CHURN_LABELS: TableDefinition(
        (tables.RAW_SUBSCRIPTIONS,),
        lambda m: labels.churn_labels(m[tables.SUBSCRIPTIONS_CLEAN], m.rule),
    ),
    tables.DIM_CUSTOMER: TableDefinition(
        (tables.RAW_CUSTOMERS, tables.CHURN_LABELS),
        lambda m: core.dim_customer(m[tables.CUSTOMERS_CLEAN], m[tables.CHURN_LABELS]),
    ),
    tables.FACT_PAYMENTS: TableDefinition(
        (tables.RAW_PAYMENTS,), lambda m: core.fact_payments(m[tables.PAYMENTS_CLEAN])
    ),
    tables.FACT_SUBSCRIPTIONS: TableDefinition(
        (tables.RAW_SUBSCRIPTIONS,),
        lambda m: core.fact_subscriptions(m[tables.SUBSCRIPTIONS_CLEAN]),
    ),
    tables.FACT_USAGE_DAILY: TableDefinition(
        (tables.RAW_USAGE,), lambda m: core.fact_usage_daily(m[tables.USAGE_CLEAN])
    ),
    tables.CUSTOMER_FEATURES: TableDefinition(
        tables.CORE,
        lambda m: features.customer_features(_derive_profiles(m, *tables.FACTS)),
    ),
    tables.CHURN_RATE_BY_PLAN_TYPE: _define_churn_rate_table("plan_type_clean"),
    tables.CHURN_RATE_BY_COUNTRY: _define_churn_rate_table("country_clean"),
    tables.CHURN_RATE_BY_MARKETING_CHANNEL: _define_churn_rate_table(
        "marketing_channel_clean"
    ),
    tables.MONTHLY_REVENUE: TableDefinition(
        (tables.FACT_PAYMENTS,),
        lambda m: kpis.monthly_revenue(m.payments_with("payment_date_clean")),
    ),
    tables.USAGE_SUMMARY: TableDefinition(
        (tables.FACT_USAGE_DAILY,), lambda m: kpis.usage_summary(m.usage)
    ),
}
