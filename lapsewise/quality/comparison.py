"""Compare two versions of a table to assess the impact of a new export, rule or date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.frames import create_local_df, union_all
from lapsewise.operators.spreading import spread
from lapsewise.plans import tables
from lapsewise.plans.model import Model
from lapsewise.quality.counters import count_table_rows
from lapsewise.quality.findings import findings
from lapsewise.sources.warehouse import Table, Warehouse

REBUILD_DIFFERENCES = Table("quality", "rebuild_differences")
# Absolute tolerance for comparing doubles.
TOLERANCE = 1e-6


def compare_table(table: Table, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Join on the primary key; count added, removed and unchanged rows, and changes per column."""
    common_cols = [
        column
        for column in old_df.columns
        if column in new_df.columns and column not in table.key
    ]
    before = old_df.select(*table.key, F.struct(*common_cols).alias("before"))
    after = new_df.select(*table.key, F.struct(*common_cols).alias("after"))
    in_both = "before IS NOT NULL AND after IS NOT NULL"
    conditions = {
        "added": "before IS NULL",
        "removed": "after IS NULL",
        "unchanged": "before = after",
        **{
            f"changed_{c}": f"{in_both} AND before.{c} IS DISTINCT FROM after.{c}"
            for c in common_cols
        },
    }
    joined_df = before.join(after, list(table.key), "full")
    counts = findings(
        table,
        joined_df,
        {name: f"count_if({cond})" for name, cond in conditions.items()},
    )
    return counts.selectExpr(
        "table_name", "check_name AS difference", "value AS row_count"
    )


def audit_changes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Write the keys of rows that differ from ``before`` to ``after``, and count them by table.

    Columns added only by feeds are not compared.
    """
    diff_df = union_all(
        _diff_rows(t, before.read(t), after.read(t)) for t in tables.MATERIALIZED
    )
    change_types = ("added", "removed", "changed")
    counts = after.materialize(REBUILD_DIFFERENCES, diff_df).groupBy("table_name")
    counts = counts.agg(
        *(F.count_if(F.col("difference") == c).alias(f"{c}_rows") for c in change_types)
    )
    column_counts = [
        (table.name, len(after.read(table).columns)) for table in tables.MATERIALIZED
    ]
    return (
        create_local_df(
            after.spark, column_counts, "table_name string, column_count int"
        )
        .join(count_table_rows(Model(after), tables.MATERIALIZED), "table_name")
        .join(counts, "table_name", "left")
        .fillna(0)
        .selectExpr(
            *counts.columns,
            "row_count - added_rows - changed_rows AS unchanged_rows",
            "column_count",
        )
    )


def _diff_rows(table: Table, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    # KPI tables are unique on their first column.
    key_cols = list(table.key or new_df.columns[:1])
    value_dtypes = {
        column: dtype for column, dtype in new_df.dtypes if column not in key_cols
    }
    values_match = " AND ".join(
        f"(before.{c} <=> after.{c}"
        + (
            f" OR abs(before.{c} - after.{c}) <= {TOLERANCE})"
            if dtype == "double"
            else ")"
        )
        for c, dtype in value_dtypes.items()
    )
    row_count = new_df.count()
    before, after = (
        spread(
            df.select(*key_cols, *value_dtypes, F.lit(True).alias("_found")),
            row_count,
            *key_cols,
        ).alias(side)
        for side, df in (("before", old_df), ("after", new_df))
    )
    # A primary key is never null, and only plain equality lets the join reuse the partitioning.
    equality_op = "=" if table.key else "<=>"
    join_conditions = [F.expr(f"before.{c} {equality_op} after.{c}") for c in key_cols]
    coalesced_keys = ", ".join(
        f"coalesce(before.{c}, after.{c}) AS {c}" for c in key_cols
    )
    # Partitions of the new table are bounded in size, so use a shuffle hash join to avoid a sort.
    diff_df = before.join(
        after.hint("shuffle_hash"), join_conditions, "full"
    ).selectExpr(
        f"'{table.name}' AS table_name",
        f"""CASE WHEN before._found IS NULL THEN 'added' WHEN after._found IS NULL THEN 'removed'
                 WHEN ({values_match}) IS NOT TRUE THEN 'changed' END AS difference""",
        f"to_json(struct({coalesced_keys})) AS key",
    )
    return diff_df.filter("difference IS NOT NULL")
