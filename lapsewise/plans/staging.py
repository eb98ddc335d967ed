"""Staging views: typed projections of the raw tables that preserve every row."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions import parsing, vocabularies
from lapsewise.operators.keys import drop_null_rows
from lapsewise.plans import tables
from lapsewise.sources.scratch import stored_briefly
from lapsewise.sources.warehouse import Table

MISSING_KEY = "missing_key"
CONFLICTING_KEY = "conflicting_key"


@dataclass(frozen=True)
class Field:
    """A raw source column, its cleaned column name and the cleaning rule to apply."""

    source: str
    name: str
    rule: Callable[..., Column]

    def value(self, strict: bool = False) -> Column:
        """Return the expression that computes the cleaned value from the raw table."""
        return _build_cleaning_expr(self, strict and isinstance(self, ParsedField))


class ParsedField(Field):
    """A numeric or date field that is null when the raw string cannot be parsed."""


class CategoricalField(Field):
    """A field normalized to a controlled vocabulary."""


@dataclass(frozen=True)
class KeyField(ParsedField):
    """An ID or date required to load a row, with a cheap validity check on the raw string."""

    is_readable: Callable[[Column], Column]


@dataclass(frozen=True)
class StagingView:
    """The cleaning specification for one raw table."""

    table: Table
    raw: Table
    fields: tuple[Field, ...]

    @property
    def keys(self) -> list[KeyField]:
        """The key fields required to load a row."""
        return [field for field in self.fields if isinstance(field, KeyField)]

    @cached_property
    def has_keys(self) -> Column:
        """A predicate that is true if all keys of a raw row are parseable. Never null."""
        return reduce(and_, (key.is_readable(F.col(key.source)) for key in self.keys))

    def clean(
        self, raw_df: DataFrame, keep: Sequence[str] = (), strict: bool = False
    ) -> DataFrame:
        """Select the ``keep`` columns, then the typed fields. ``strict`` raises if out of range."""
        typed_cols = (
            _isolate_codegen(field.value(strict)).alias(field.name)
            for field in self.fields
        )
        return raw_df.select(*keep, *typed_cols)

    def keyed(self, cleaned_df: DataFrame) -> DataFrame:
        """Return the cleaned rows whose keys are all non-null."""
        return drop_null_rows(cleaned_df, *(key.name for key in self.keys))

    def unkeyed(self, raw_df: DataFrame) -> DataFrame:
        """Return the raw rows that ``keyed`` drops, with a rejection ``reason``."""
        return raw_df.filter(~self.has_keys).withColumn("reason", F.lit(MISSING_KEY))

    @contextmanager
    def sorted_out(self, raw_df: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield ``keyed`` and ``unkeyed`` rows from one pass, materialized until context exit."""
        cleaned_df = self.clean(
            raw_df.withColumn("_raw", F.struct(*raw_df.columns)), keep=["_raw"]
        )
        has_keys = reduce(and_, (F.isnotnull(key.name) for key in self.keys))
        checked_df = cleaned_df.withColumn("_raw", F.when(~has_keys, F.col("_raw")))
        with stored_briefly(checked_df, self.table.name) as stored_df:
            rejected_df = stored_df.filter(~has_keys).select(
                "_raw.*", F.lit(MISSING_KEY).alias("reason")
            )
            yield stored_df.filter(has_keys).drop("_raw"), rejected_df


@cache
def _build_cleaning_expr(field: Field, strict: bool) -> Column:
    # Cached: building a rule takes hundreds of JVM calls, and streams need it in every micro-batch.
    raw_col = F.col(field.source)
    return field.rule(raw_col, strict=True) if strict else field.rule(raw_col)


def _isolate_codegen(expr: Column) -> Column:
    # Subexpression elimination evaluates a repeated expression once, in its own generated method.
    # Otherwise all rules share one huge method, which the JIT compiles slowly and skips above 8 KB.
    return F.greatest(expr, expr)


_CUSTOMER_ID = KeyField("customer_id", "customer_id", parsing.parse_id, parsing.is_id)

CUSTOMERS = StagingView(
    tables.CUSTOMERS_CLEAN,
    tables.RAW_CUSTOMERS,
    fields=(
        _CUSTOMER_ID,
        ParsedField("signup_date", "signup_date_clean", parsing.parse_date),
        ParsedField("age", "age_clean", parsing.parse_unsigned_int),
        CategoricalField("country", "country_clean", vocabularies.COUNTRY),
        CategoricalField(
            "marketing_channel", "marketing_channel_clean", vocabularies.CHANNEL
        ),
        CategoricalField("plan_type", "plan_type_clean", vocabularies.PLAN),
        CategoricalField("is_student", "is_student_clean", vocabularies.STUDENT),
    ),
)
SUBSCRIPTIONS = StagingView(
    tables.SUBSCRIPTIONS_CLEAN,
    tables.RAW_SUBSCRIPTIONS,
    fields=(
        KeyField("subscription_id", "subscription_id", parsing.parse_id, parsing.is_id),
        _CUSTOMER_ID,
        ParsedField("start_date", "start_date_clean", parsing.parse_date),
        ParsedField("end_date", "end_date_clean", parsing.parse_date),
        CategoricalField("status", "status_clean", vocabularies.STATUS),
        CategoricalField(
            "cancellation_reason",
            "cancellation_reason_clean",
            vocabularies.CANCELLATION_REASON,
        ),
        ParsedField("renewal_count", "renewal_count_clean", parsing.parse_floored_int),
        ParsedField("monthly_fee", "monthly_fee_clean", parsing.parse_money),
    ),
)
PAYMENTS = StagingView(
    tables.PAYMENTS_CLEAN,
    tables.RAW_PAYMENTS,
    fields=(
        _CUSTOMER_ID,
        ParsedField("payment_date", "payment_date_clean", parsing.parse_date),
        ParsedField("amount", "amount_clean", parsing.parse_amount),
        CategoricalField("currency", "currency_clean", vocabularies.currency_code),
        CategoricalField(
            "payment_method", "payment_method_clean", vocabularies.PAYMENT_METHOD
        ),
        CategoricalField(
            "late_payment_flag", "late_payment_flag_clean", vocabularies.TRISTATE
        ),
    ),
)
USAGE = StagingView(
    tables.USAGE_CLEAN,
    tables.RAW_USAGE,
    fields=(
        _CUSTOMER_ID,
        KeyField(
            "usage_date",
            "usage_date_clean",
            parsing.parse_usage_date,
            parsing.is_usage_date,
        ),
        ParsedField("logins", "logins_clean", parsing.parse_rounded_count),
        ParsedField("minutes_used", "minutes_used_clean", parsing.parse_rounded_count),
        ParsedField(
            "core_features_used",
            "core_features_used_clean",
            parsing.parse_rounded_count,
        ),
        CategoricalField(
            "is_mobile_user", "is_mobile_user_clean", vocabularies.TRISTATE
        ),
    ),
)
MANUAL_CHURN_LABELS = StagingView(
    tables.CHURN_LABELS_CLEAN,
    tables.RAW_CHURN_LABELS,
    fields=(
        _CUSTOMER_ID,
        ParsedField("churn_date", "churn_date_clean", parsing.parse_label_date),
        Field("churn_flag", "churn_flag", vocabularies.CHURN_FLAG),
    ),
)

VIEWS = {
    view.table: view
    for view in (CUSTOMERS, SUBSCRIPTIONS, PAYMENTS, USAGE, MANUAL_CHURN_LABELS)
}
