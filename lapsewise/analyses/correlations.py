"""Pearson and Spearman correlations between all pairs of customer features."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.statistics import correlation
from lapsewise.operators.frames import create_local_df
from lapsewise.operators.joins import salted_join
from lapsewise.operators.ordering import with_cumulative_counts, log_bucket
from lapsewise.plans.features import FEATURES
from lapsewise.sources.scratch import truncate_lineage

VARIABLES = ("churned", *FEATURES)


def feature_correlations(
    features: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Return one row per variable pair. Correlations are null if either variable is constant."""
    names = sorted(variables)
    as_doubles = features.selectExpr(
        "customer_id", *(f"double({n}) AS {n}" for n in names)
    )
    values = truncate_lineage(as_doubles, "correlations").select(
        "customer_id", F.posexplode(F.array(*names)).alias("variable", "value")
    )
    ranked = salted_join(
        values, _mean_ranks(values), ["variable", "value"], "customer_id"
    )

    def pivot_to_array(column: str) -> str:
        elements = (
            f"max(if(variable = {n}, {column}, NULL))" for n in range(len(names))
        )
        return f"array({', '.join(elements)}) AS {column}s"

    pairs = list(combinations(range(len(names)), 2))
    pairs_expr = (
        f"inline(array({', '.join(f'({a} AS a, {b} AS b)' for a, b in pairs)}))"
    )
    correlations = (
        ranked.groupBy("customer_id")
        .agg(F.expr(pivot_to_array("value")), F.expr(pivot_to_array("rank")))
        .selectExpr("values", "ranks", pairs_expr)
        .groupBy("a", "b")
        .agg(
            correlation(F.expr("values[a]"), F.expr("values[b]")).alias("pearson"),
            correlation(F.expr("ranks[a]"), F.expr("ranks[b]")).alias("spearman"),
        )
    )
    feature_pairs = create_local_df(
        features.sparkSession,
        [(a, b, names[a], names[b]) for a, b in pairs],
        "a int, b int, feature_a string, feature_b string",
    )
    return feature_pairs.join(correlations, ["a", "b"], "left").drop("a", "b")


def _mean_ranks(values: DataFrame) -> DataFrame:
    """Compute the ``rank`` of each distinct value per variable, using the average rank for ties."""
    frequencies = values.groupBy("variable", "value").count()
    cumulative = with_cumulative_counts(
        frequencies, "value", log_bucket("value"), within=["variable"]
    )
    ranks = cumulative.selectExpr(
        "variable", "value", "below + (count + 1) / 2 AS rank"
    )
    return truncate_lineage(ranks, "ranks")
