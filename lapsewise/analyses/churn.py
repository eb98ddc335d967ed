"""Churn rates by segment and their sensitivity to the churn definition."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.parsing import MONEY_TYPE
from lapsewise.operators.frames import explode_records, create_local_df
from lapsewise.operators.ordering import with_cumulative_counts
from lapsewise.plans.kpis import count_churn_by_segment, with_churn_rate
from lapsewise.plans.labels import ChurnRule

ATTRIBUTES = (
    "plan_type_clean",
    "country_clean",
    "marketing_channel_clean",
    "is_student_clean",
)
GRACE_PERIODS = (0, 7, 14, 30, 60, 90)
FEE_BANDS = 10
SIGNIFICANCE_LEVEL = 0.05


def churn_rate_cube(dim_customer: DataFrame) -> DataFrame:
    """Compute churn for every combination of the four attributes; 'ALL' marks a subtotal.

    The 16 grouping sets run over a few hundred pre-aggregated rows instead of all customers.
    """
    cube = (
        count_churn_by_segment(dim_customer, *ATTRIBUTES)
        .cube(*ATTRIBUTES)
        .agg(*_customer_count_aggs())
    )
    return with_churn_rate(cube.fillna("ALL", list(ATTRIBUTES)))


def churn_segment_significance(
    dim_customer: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run Pearson's chi-square test of churn against each attribute and report Cramer's V."""
    unpivoted = dim_customer.unpivot("churned", list(ATTRIBUTES), "attribute", "value")
    # Safe to collect: the categories are fixed, so there are about 20 rows at any data volume.
    counts = count_churn_by_segment(unpivoted, "attribute", "value").collect()
    results = []
    for attribute in ATTRIBUTES:
        segments = [
            (c.customers, c.churned_customers)
            for c in counts
            if c.attribute == attribute
        ]
        statistic = _chi_square_statistic(segments)
        if statistic is None:
            results.append((attribute, len(segments), None, None, False))
            continue
        cramers_v = math.sqrt(statistic / sum(size for size, _ in segments))
        significant = chi_square_p_value(statistic, len(segments) - 1) < alpha
        results.append((attribute, len(segments), statistic, cramers_v, significant))
    schema = "attribute string, segments int, chi_square double, cramers_v double, significant boolean"
    return create_local_df(dim_customer.sparkSession, results, schema)


def chi_square_p_value(statistic: float, degrees_of_freedom: int) -> float:
    """Compute the upper-tail chi-square p-value using a finite series expansion."""
    half = statistic / 2
    odd = degrees_of_freedom % 2
    powers = (term + odd / 2 for term in range(degrees_of_freedom // 2))
    series = sum(half**power / math.gamma(power + 1) for power in powers)
    return odd * math.erfc(math.sqrt(half)) + math.exp(-half) * series


def churn_by_fee_band(features: DataFrame, bands: int = FEE_BANDS) -> DataFrame:
    """Compute churn by average fee decile. Equal fees share a band; zero fees are excluded."""
    payers = features.withColumn(
        "fee", F.col("avg_monthly_fee").cast(MONEY_TYPE)
    ).filter("fee > 0")
    fee_counts = count_churn_by_segment(payers, "fee").withColumn(
        "count", F.col("customers")
    )
    ranked = with_cumulative_counts(fee_counts, "fee", coarse=F.expr("fee div 1000"))
    banded = ranked.groupBy(
        F.expr(f"int(1 + {bands} * below div population)").alias("band")
    ).agg(
        F.min("fee").alias("min_fee"),
        F.max("fee").alias("max_fee"),
        *_customer_count_aggs(),
    )
    return with_churn_rate(banded)


def grace_period_sensitivity(
    features: DataFrame,
    churn_labels: DataFrame,
    rule: ChurnRule,
    grace_periods: Sequence[int] = GRACE_PERIODS,
) -> DataFrame:
    """Compute churn per grace period and count churned customers with an active subscription."""

    def build_churn_aggs(grace_days: int) -> dict[str, Column]:
        churned = replace(rule, grace_days=grace_days).has_lapsed("last_end_date")
        return {
            "grace_days": F.lit(grace_days),
            "customers": F.count("*"),
            "churned_customers": F.count_if(churned),
            "churned_but_active": F.count_if(
                churned & (F.col("has_active_subscription") == 1)
            ),
        }

    last_end_dates = churn_labels.select("customer_id", "last_end_date")
    customers = features.join(last_end_dates, "customer_id", "left")
    counts = customers.select(explode_records(*map(build_churn_aggs, grace_periods)))
    return with_churn_rate(counts).fillna(0, "churn_rate")


def _customer_count_aggs() -> list[Column]:
    return [
        F.sum(column).alias(column) for column in ("customers", "churned_customers")
    ]


def _chi_square_statistic(segments: Sequence[tuple[int, int]]) -> float | None:
    total = sum(n for n, _ in segments)
    total_churned = sum(churned for _, churned in segments)
    if len(segments) < 2 or total_churned in (0, total):
        return None
    numerator = math.fsum(
        (churned * total - n * total_churned) ** 2 / n for n, churned in segments
    )
    return numerator / (total_churned * (total - total_churned))
