"""Estimate how much churn a lower fee would have prevented in each plan.

Comparing the mean fees of churned and retained customers is confounded: customers who never
subscribed count as retained at a fee of 0, plans differ in both price and retention, and recent
customers pay newer prices but have had less time to churn. This module instead compares paying
customers within each plan, controlling for tenure, country, channel and behaviour. The estimate is
still observational, so any unobserved confounder of fee and churn biases it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.vocabularies import CHANNEL, COUNTRY
from lapsewise.models import linear
from lapsewise.operators.frames import create_local_df
from lapsewise.sources.scratch import truncate_lineage

FEE_CUTS_PCT = (5, 10, 20)
CONTROL_VARIABLES = {
    # Both prices and churn vary with signup date, so model tenure as a piecewise linear effect.
    **{
        f"tenure_to_{upper}": f"least(greatest(tenure_days, {lower}), {upper})"
        for lower, upper in pairwise((0, 90, 180, 365, 730, 3650))
    },
    **{
        f"from_{country}": f"country_clean = '{country}'"
        for country in COUNTRY.spellings
    },
    **{
        f"via_{channel}": f"marketing_channel_clean = '{channel}'"
        for channel in CHANNEL.spellings
    },
    "unknown_signup": "signup_date_clean IS NULL",
    "student": "is_student_clean = 'student'",
    "lateness": "late_payment_rate",
    "mobile_share": "mobile_user_share",
    "log_daily_minutes": "log1p(avg_minutes_per_active_day)",
}
# A weak prior on every weight keeps the fit finite in plans where all or none have churned.
_PRIOR_VARIANCE = 25.0
_Z_95 = 1.959964


def estimate_price_effect_on_churn(
    profiles: DataFrame, cuts_pct: Sequence[int] = FEE_CUTS_PCT
) -> DataFrame:
    """Estimate prevented churn, its 95% confidence interval and its cost, per plan and fee cut.

    A logistic model with a fee slope for each plan predicts every customer's churn at the current
    and the discounted fee; ``prevented_churn`` sums the differences. ``monthly_revenue_change`` is
    the revenue from prevented churn net of the discount for all retained customers.
    ``extrapolated_share`` is the share of customers whose discounted fee is below their plan's
    1st percentile. The estimates are null for a plan with no variation in fee or in outcome.
    """
    feature_exprs = {"fee": "avg_monthly_fee", **CONTROL_VARIABLES}
    paying_profiles = profiles.filter("avg_monthly_fee > 0")
    features = linear.select_features(
        paying_profiles, feature_exprs, "plan_type_clean", "churned"
    )
    training_df = truncate_lineage(features, "pricing")
    scored_df, slopes = _fit_fee_slopes(training_df)

    fee_multiplier = 1 - F.col("fee_cut_pct") / 100
    baseline_churn = linear.probability(F.col("log_odds"))

    def churn_after_cut(z_score: float) -> Column:
        slope = F.col("slope") + z_score * F.col("standard_error")
        return linear.probability(F.col("log_odds") + slope * F.log(fee_multiplier))

    revenue_change = F.col("fee") * (
        fee_multiplier * (1 - churn_after_cut(0)) - (1 - baseline_churn)
    )
    is_extrapolated = F.col("fee") * fee_multiplier < F.col("low_fee")
    effects = (
        scored_df.join(F.broadcast(slopes), "plan_type_clean", "left")
        .withColumn("fee_cut_pct", F.explode(F.lit(list(cuts_pct))))
        .groupBy("plan_type_clean", "fee_cut_pct")
        .agg(
            F.count("*").alias("customers"),
            F.sum("churned").alias("churned_customers"),
            F.avg("fee").alias("avg_monthly_fee"),
            F.sum(baseline_churn - churn_after_cut(0)).alias("prevented_churn"),
            F.sum(baseline_churn - churn_after_cut(-_Z_95)).alias("prevented_low"),
            F.sum(baseline_churn - churn_after_cut(_Z_95)).alias("prevented_high"),
            F.sum(revenue_change).alias("monthly_revenue_change"),
            F.avg(is_extrapolated.cast("int")).alias("extrapolated_share"),
        )
    )
    return effects.selectExpr(
        "*",
        "churned_customers / customers AS churn_rate",
        "(churned_customers - prevented_churn) / customers AS expected_churn_rate",
        "coalesce(prevented_low > 0 OR prevented_high < 0, false) AS significant",
    ).orderBy("plan_type_clean", "fee_cut_pct")


def _fit_fee_slopes(training_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the customers with fitted ``log_odds``, and each estimable plan's log-fee slope."""
    spark = training_df.sparkSession
    schema = (
        "plan_type_clean string, slope double, standard_error double, low_fee double"
    )
    plan_stats = training_df.groupBy("plan_type_clean").agg(
        F.avg(F.log("fee")).alias("centre"),
        F.percentile_approx("fee", 0.01).alias("low_fee"),
        F.expr("min(fee) < max(fee) AND min(churned) < max(churned)").alias(
            "estimable"
        ),
    )
    terms, low_fee_by_plan = {}, {}
    for plan, mean_log_fee, low_fee, is_estimable in plan_stats.collect():
        terms[f"in_{plan}"] = f"plan_type_clean = '{plan}'"
        if is_estimable:
            terms[f"fee_in_{plan}"] = (
                f"if(plan_type_clean = '{plan}', ln(fee) - {mean_log_fee}D, 0)"
            )
            low_fee_by_plan[plan] = low_fee
    if not low_fee_by_plan:
        return training_df.withColumn("log_odds", F.lit(0.0)), create_local_df(
            spark, [], schema
        )

    control_cols = list(CONTROL_VARIABLES)
    scaling = linear.ScalingStats.fit(training_df, control_cols)
    design_df = linear.select_features(
        scaling.apply(training_df, control_cols), terms, "*"
    )
    l2_penalty = 1 / (_PRIOR_VARIANCE * scaling.row_count)
    model = linear.fit_logistic(
        design_df, [*sorted(terms), *control_cols], "churned", l2_penalty
    )
    scored_df = design_df.withColumn("log_odds", model.score())
    std_errors = _standard_errors(scored_df, list(model.weights))
    slopes = [
        (plan, model.weights[f"fee_in_{plan}"], std_errors[f"fee_in_{plan}"], low_fee)
        for plan, low_fee in low_fee_by_plan.items()
    ]
    return scored_df, create_local_df(spark, slopes, schema)


def _standard_errors(scored_df: DataFrame, feature_cols: list[str]) -> dict[str, float]:
    """Compute standard errors by inverting the information matrix, aggregated in one Spark pass."""
    columns = [F.lit(1.0), *map(F.col, feature_cols)]
    churn_prob = linear.probability(F.col("log_odds"))
    exploded_df = scored_df.select(
        *feature_cols,
        (churn_prob * (1 - churn_prob)).alias("variance"),
        F.posexplode(F.array(*columns)),
    )
    sums = exploded_df.groupBy("pos").agg(
        *(F.sum(F.expr("variance * col") * c) for c in columns)
    )
    information = np.array(sorted(sums.collect()))[:, 1:]
    information[1:, 1:] += np.eye(len(feature_cols)) / _PRIOR_VARIANCE
    return dict(
        zip(feature_cols, np.sqrt(np.diag(np.linalg.inv(information)))[1:].tolist())
    )
