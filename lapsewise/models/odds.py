"""Churn odds ratios for each feature, controlling for the other features."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.models import linear
from lapsewise.sources.scratch import truncate_lineage

FEATURE_EXPRS = {
    "tenure_days": "tenure_days",
    "subscription_count": "subscription_count",
    "avg_monthly_fee": "avg_monthly_fee",
    "late_payment_rate": "late_payment_rate",
    "mobile_user_share": "mobile_user_share",
    "avg_minutes_per_active_day": "log1p(avg_minutes_per_active_day)",
}
L2_PENALTY = 0.01
# Maximum distance of a weight from its optimum, roughly the odds ratio's relative error.
WEIGHT_TOLERANCE = 5e-4


def estimate_churn_odds_ratios(
    features: DataFrame, max_iterations: int = linear.MAX_ITERATIONS
) -> DataFrame:
    """Estimate the churn odds ratio for an increase of one standard deviation in each feature.

    Returns no rows unless both classes occur. Raises ``FitError`` if the fit does not converge.
    """
    feature_cols = list(FEATURE_EXPRS)
    training_df = truncate_lineage(
        linear.select_features(features, FEATURE_EXPRS, "churned"), "odds"
    )
    scaling = linear.ScalingStats.fit(training_df, [*feature_cols, "churned"])
    churn_rate = scaling.mean("churned")
    if not 0 < churn_rate < 1:
        return _odds_ratios(features, linear.LinearModel(0.0, {})).limit(0)

    scaled_df = scaling.apply(training_df, feature_cols)
    model = linear.fit_logistic(
        scaled_df, feature_cols, "churned", L2_PENALTY, max_iterations=max_iterations
    )
    # Curvature comes from the L2 penalty for the weights and the label variance for the intercept.
    curvature = min(L2_PENALTY, churn_rate * (1 - churn_rate))
    grad_norm = _gradient_norm(scaled_df, model)
    if not grad_norm <= WEIGHT_TOLERANCE * curvature:
        raise linear.FitError(
            f"The churn odds did not converge: the gradient is still {grad_norm:.1e}"
        )
    return _odds_ratios(features, model)


def _gradient_norm(scaled_df: DataFrame, model: linear.LinearModel) -> float:
    residuals = scaled_df.withColumn(
        "error", linear.probability(model.score()) - F.col("churned")
    )
    gradient_exprs = (
        f"avg(error * {name}) + {L2_PENALTY * w}D" for name, w in model.weights.items()
    )
    return math.hypot(*residuals.selectExpr("avg(error)", *gradient_exprs).first())


def _odds_ratios(features: DataFrame, model: linear.LinearModel) -> DataFrame:
    return model.to_frame(features.sparkSession).selectExpr(
        "term", "exp(weight) AS odds_ratio"
    )
