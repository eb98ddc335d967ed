"""Audits of how raw values are cleaned, used to find unsupported formats and synonyms.

Low-cardinality columns are aggregated by value before the cleaning rules are applied, so each
rule runs once per distinct value instead of once per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.decimals import TOTAL_TYPE
from lapsewise.functions.parsing import parse_date, parse_id, parse_formatted_amount
from lapsewise.functions.vocabularies import trim_or_empty
from lapsewise.operators.frames import explode_records, union_all
from lapsewise.operators.keys import drop_null_rows
from lapsewise.plans.model import Model, view_name
from lapsewise.plans.staging import (
    CUSTOMERS,
    PAYMENTS,
    VIEWS,
    CategoricalField,
    Field,
    ParsedField,
    StagingView,
)
from lapsewise.plans.tables import RAW

_DAY_FIRST_FORMATS = ("DD/MM/YYYY", "DD-MM-YYYY")
_MONTH_FIRST_FORMATS = ("MM/DD/YYYY", "MM-DD-YYYY")


def find_unparsed_values(model: Model) -> DataFrame:
    """Return the non-blank raw ids, numbers and dates that parse to null, with their counts."""

    def candidate_value(field: Field) -> Column:
        # Ids are high-cardinality, so null out the parseable ones before aggregating.
        raw_value = F.col(field.source)
        return (
            F.when(field.value().isNull(), raw_value)
            if field.rule is parse_id
            else raw_value
        )

    def find_unparsed_in_view(view: StagingView) -> DataFrame:
        fields = [
            field for field in view.fields if not isinstance(field, CategoricalField)
        ]
        value_counts = _count_values(model[view.raw], fields, candidate_value)
        return value_counts.filter("cleaned IS NULL AND trim(raw_value) != ''").select(
            F.lit(view_name(view.raw)).alias("table_name"),
            "column_name",
            "raw_value",
            "occurrences",
        )

    return union_all(map(find_unparsed_in_view, VIEWS.values()))


def audit_category_mappings(model: Model) -> DataFrame:
    """Return each raw categorical value with its mapped category and share of that category."""
    value_counts = _count_values_across_tables(
        model,
        lambda field: isinstance(field, CategoricalField),
        lambda f: trim_or_empty(F.col(f.source)),
    ).selectExpr(
        "column_name", "raw_value AS spelling", "cleaned AS category", "occurrences"
    )
    # Free text can skew the 'other' category. A join can split skewed partitions; a window cannot.
    category_totals = value_counts.groupBy("column_name", "category").agg(
        F.sum("occurrences").alias("size")
    )
    return value_counts.join(category_totals, ["column_name", "category"]).selectExpr(
        *value_counts.columns, "occurrences / size AS share_of_category"
    )


def audit_date_formats(model: Model) -> DataFrame:
    """Count total and successfully parsed values by date column and format."""
    value_counts = _count_values_across_tables(
        model,
        lambda field: isinstance(field, ParsedField) and field.source.endswith("_date"),
        lambda field: F.col(field.source),
    )
    raw_value = F.col("raw_value")
    parsed_dates = value_counts.withColumns(
        {
            "iso": parse_date(raw_value, formats=["YYYY-MM-DD"]),
            "day_first": parse_date(raw_value, formats=_DAY_FIRST_FORMATS),
            "month_first": parse_date(raw_value, formats=_MONTH_FIRST_FORMATS),
        }
    )
    date_format = F.expr("""CASE
            WHEN raw_value IS NULL OR trim(raw_value) = '' THEN 'blank'
            WHEN iso IS NOT NULL THEN 'iso'
            WHEN day_first = month_first THEN 'either'
            WHEN day_first != month_first THEN 'ambiguous'
            WHEN day_first IS NOT NULL THEN 'day_first'
            WHEN month_first IS NOT NULL THEN 'month_first'
            ELSE 'unreadable'
        END""")
    return parsed_dates.groupBy("column_name", date_format.alias("date_form")).agg(
        F.sum("occurrences").alias("row_count"),
        F.expr("sum(if(cleaned IS NULL, 0, occurrences))").alias("parsed_count"),
    )


def audit_id_formats(model: Model) -> DataFrame:
    """Count total, unparseable and unmatched rows by table and customer id format.

    The format is the raw id with each run of digits replaced by 9. Parsing keeps only the digits,
    so a format such as '9.9' turns customer 12 into 120. Such formats show up here as ids that
    match no exported customer.
    """
    customer_id = F.col("customer_id")
    id_format = F.regexp_replace(trim_or_empty(customer_id), "[0-9]+", "9").alias(
        "id_form"
    )
    raw_ids = union_all(
        model[table].select(F.lit(view_name(table)).alias("table_name"), customer_id)
        for table in RAW
    )
    id_counts = raw_ids.groupBy("table_name", customer_id).count()
    # Hash unparseable ids to avoid skew. The hash is made negative so it never matches a real id.
    join_key = F.coalesce(
        parse_id(customer_id), F.xxhash64(customer_id).bitwiseOR(-(2**63))
    ).alias("number")
    exported_ids = (
        CUSTOMERS.keyed(model[CUSTOMERS.table])
        .select(customer_id.alias("known"))
        .distinct()
    )
    joined_df = id_counts.select("table_name", id_format, join_key, "count").join(
        exported_ids, F.col("number") == F.col("known"), "left"
    )
    return joined_df.groupBy("table_name", "id_form").agg(
        F.sum("count").alias("row_count"),
        F.expr("sum(if(number < 0, count, 0))").alias("unreadable_rows"),
        F.expr("sum(if(number >= 0 AND known IS NULL, count, 0))").alias(
            "unknown_customer_rows"
        ),
    )


def audit_excluded_revenue(raw_payments: DataFrame) -> DataFrame:
    """Count and sum the payments excluded from monthly revenue, by cause and currency.

    Amounts are parsed from any common format, and refunds count as negative. Payments whose
    amount still cannot be parsed are counted in ``unknown_amounts``.
    """
    is_refund = F.col("amount").rlike("^[^0-9]*-[^0-9]*[0-9]")
    cause = (
        F.when(is_refund, "refund")
        .when(F.isnull("customer_id"), "no_customer")
        .when(F.isnull("payment_date_clean"), "no_date")
        .when(F.isnull("amount_clean"), "unreadable_amount")
    )
    payments = PAYMENTS.clean(raw_payments, keep=["amount"]).withColumn("cause", cause)
    amount = parse_formatted_amount(F.col("amount")) * F.when(is_refund, -1).otherwise(
        1
    )
    grouped = drop_null_rows(payments, "cause").groupBy("cause", "currency_clean")
    return grouped.agg(
        F.count("*").alias("payment_count"),
        F.sum(amount).cast(TOTAL_TYPE).alias("amount"),
        F.count_if(amount.isNull()).alias("unknown_amounts"),
    )


def _count_values_across_tables(
    model: Model,
    field_filter: Callable[[Field], bool],
    get_raw_value: Callable[[Field], Column],
) -> DataFrame:
    fields_by_table = {
        view.raw: list(filter(field_filter, view.fields)) for view in VIEWS.values()
    }
    return union_all(
        _count_values(model[table], fields, get_raw_value)
        for table, fields in fields_by_table.items()
        if fields
    )


def _count_values(
    raw_df: DataFrame, fields: Sequence[Field], get_raw_value: Callable[[Field], Column]
) -> DataFrame:
    """Count ``occurrences`` by ``column_name`` and ``raw_value``, adding the ``cleaned`` string."""
    unpivot_expr = explode_records(
        *(
            {"column_name": F.lit(f.source), "raw_value": get_raw_value(f)}
            for f in fields
        )
    )
    counts = raw_df.select(unpivot_expr).groupBy("column_name", "raw_value").count()
    # Each rule reads its own raw column. The generator blocks filter pushdown below the aggregate.
    with_source_cols = counts.withColumns(
        {field.source: F.col("raw_value") for field in fields}
    )
    cleaned = F.coalesce(
        *(
            F.when(F.col("column_name") == f.source, f.value().cast("string"))
            for f in fields
        )
    )
    return with_source_cols.select(
        "column_name",
        "raw_value",
        explode_records({"occurrences": F.col("count"), "cleaned": cleaned}),
    )
