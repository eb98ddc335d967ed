"""Per-subscriber prediction models, trained on one snapshot and applied to a later one."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.models import linear
from lapsewise.models.linear import LinearModel, ScalingStats
from lapsewise.operators.ordering import with_cumulative_counts
from lapsewise.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class Predictor:
    """A prediction task on snapshots: its label, features, and fit and evaluation functions.

    ``fit`` takes the training data and the moments of its label. ``evaluate`` takes the scores
    and the baseline, a constant prediction equal to the mean training label.
    """

    name: str
    outcome: str
    prediction: str
    inputs: Mapping[str, str]
    fit: Callable[[DataFrame, ScalingStats], LinearModel]
    from_score: Callable[[Column], Column]
    evaluate: Callable[[DataFrame, float], DataFrame]

    def table(self, artifact: str) -> Table:
        """Return the table that stores the predictor's 'model', 'scores' or 'report'."""
        return Table("models", f"{self.name}_{artifact}")

    def score(
        self, model_df: DataFrame, snapshot: DataFrame, *passthrough_cols: str
    ) -> DataFrame:
        """Score the customers in any snapshot with a stored model."""
        prediction = self.from_score(LinearModel.load(model_df).score())
        features = linear.select_features(
            snapshot, self.inputs, "customer_id", *passthrough_cols
        )
        return features.select(
            "customer_id", *passthrough_cols, prediction.alias(self.prediction)
        )

    def train(self, snapshot: DataFrame) -> tuple[DataFrame, float]:
        """Fit on the snapshot and return the serialized model and the baseline prediction."""
        training = linear.select_features(
            snapshot, {**self.inputs, self.outcome: self.outcome}
        )
        moments = ScalingStats.fit(training, [self.outcome])
        model_df = self.fit(training, moments).to_frame(snapshot.sparkSession)
        return model_df, moments.mean(self.outcome)

    def train_and_score(
        self, warehouse: Warehouse, training_df: DataFrame, scoring_df: DataFrame
    ) -> DataFrame:
        """Train and score, then publish the model, scores and evaluation report together."""
        model_df, baseline = self.train(training_df)
        staged_model = warehouse.stage(self.table("model"), model_df)
        scored_df = self.score(
            warehouse.read_staged(staged_model), scoring_df, self.outcome
        )
        staged_scores = warehouse.stage(self.table("scores"), scored_df)
        report_df = self.evaluate(warehouse.read_staged(staged_scores), baseline)
        warehouse.publish(
            staged_model,
            staged_scores,
            warehouse.stage(self.table("report"), report_df),
        )
        return warehouse.read(self.table("scores"))


_RISK_FEATURES = {
    "log_tenure": "log1p(greatest(tenure_days, 0))",
    "log_fee": "log1p(monthly_fee)",
    "lateness": "late_payment_rate",
    "log_paid_90d": "log1p(paid_90d)",
    "log_days_90d": "log1p(usage_days_90d)",
    "log_days_30d": "log1p(usage_days_30d)",
    "log_minutes_30d": "log1p(minutes_30d)",
    # 1/3 for steady usage, lower when usage is declining.
    "recent_share": "(usage_days_30d + 1) / (usage_days_90d + 3)",
}
# Prior strength in equivalent training rows, so regularization weakens as the training set grows.
_RISK_PRIOR_ROWS = 5


def _fit_risk(training: DataFrame, moments: ScalingStats) -> LinearModel:
    lapse_rate = moments.mean("lapsed")
    if lapse_rate in (0, 1):
        return LinearModel(math.inf if lapse_rate else -math.inf, {})
    l2_penalty = _RISK_PRIOR_ROWS / moments.row_count
    return linear.fit_logistic(
        training, list(_RISK_FEATURES), "lapsed", l2_penalty, scale_inputs=True
    )


def _evaluate_risk(scores: DataFrame, baseline: float) -> DataFrame:
    def log_loss(probability: str) -> Column:
        likelihood = f"if(lapsed = 1, {probability}, 1 - {probability})"
        return F.expr(f"sum(-ln(greatest({likelihood}, 1e-15)))")

    totals_by_score = scores.groupBy("churn_probability").agg(
        F.sum("lapsed").cast("double").alias("lapsed"),
        F.sum(1 - F.col("lapsed")).cast("double").alias("count"),
        log_loss("churn_probability").alias("model_loss"),
        log_loss(f"{baseline}D").alias("baseline_loss"),
    )
    # For AUC, count only negatives (retained customers); each positive outranks those scored lower.
    ranked_df = with_cumulative_counts(
        totals_by_score,
        "churn_probability",
        F.floor(F.col("churn_probability") * 10_000),
    )
    return ranked_df.selectExpr("""stack(2,
            'roc_auc', try_divide(sum(lapsed * (below + count / 2)), sum(lapsed) * sum(count)),
                       0.5D,
            'log_loss', sum(model_loss) / sum(lapsed + count),
                        sum(baseline_loss) / sum(lapsed + count)
        ) AS (metric, model, baseline)""")


def compute_risk_deciles(scores: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Compute predicted and actual lapse rates per score decile, highest risk first.

    Tied scores share a decile. ``lift`` is the decile's lapse rate divided by the overall rate.
    ``lapses_reached`` is the cumulative gain: the share of all lapses in this or a riskier decile.
    """
    totals_by_score = scores.groupBy((-F.col("churn_probability")).alias("order")).agg(
        F.count("*").alias("count"), F.sum("lapsed").alias("lapsed")
    )
    ranked_df = with_cumulative_counts(
        totals_by_score, "order", coarse=F.floor(F.col("order") * 10_000)
    )
    decile = F.expr(f"int(1 + {num_buckets} * below div population)").alias("decile")
    deciles = ranked_df.groupBy(decile).agg(
        F.sum("count").alias("customers"),
        F.sum("lapsed").alias("lapsed_customers"),
        (F.sum(-F.col("order") * F.col("count")) / F.sum("count")).alias(
            "predicted_rate"
        ),
        (F.sum("lapsed") / F.sum("count")).alias("lapse_rate"),
    )
    lapses_sql = "sum(lapsed_customers)"
    return deciles.selectExpr(
        "*",
        f"try_divide(lapse_rate * sum(customers) OVER (), {lapses_sql} OVER ()) AS lift",
        f"try_divide({lapses_sql} OVER (ORDER BY decile), {lapses_sql} OVER ()) AS lapses_reached",
    ).orderBy("decile")


# Monthly account value. Interacting it with behaviour features lets large accounts extrapolate well.
_ACCOUNT_SIZE = "(monthly_fee + paid_90d / 3) / 2"
_VALUE_FEATURES = {
    "fee": "monthly_fee",
    "paid_monthly": "paid_90d / 3",
    "size_by_lateness": f"{_ACCOUNT_SIZE} * late_payment_rate",
    "size_by_tenure": f"{_ACCOUNT_SIZE} * log1p(greatest(tenure_days, 0))",
    "size_by_days_90d": f"{_ACCOUNT_SIZE} * log1p(usage_days_90d)",
    "size_by_days_30d": f"{_ACCOUNT_SIZE} * log1p(usage_days_30d)",
    "log_minutes_30d": "log1p(minutes_30d)",
}
_VALUE_PENALTY = 0.01


def _fit_value(training: DataFrame, moments: ScalingStats) -> LinearModel:
    mean, stddev = moments.moments["paid_next"]
    if not stddev:
        return LinearModel(mean, {})
    # Downweight large accounts, since payment variance grows with account size.
    weight = F.expr(f"1 / ({mean}D + 2 * (fee + paid_monthly))")
    feature_cols = list(_VALUE_FEATURES)
    return linear.fit_least_squares(
        training, feature_cols, "paid_next", weight, _VALUE_PENALTY
    )


def _evaluate_value(scores: DataFrame, baseline: float) -> DataFrame:
    return scores.selectExpr(
        "'mean_absolute_error' AS metric",
        "avg(abs(predicted_value - paid_next)) AS model",
        f"avg(abs({baseline}D - paid_next)) AS baseline",
    )


CHURN_RISK = Predictor(
    name="churn_risk",
    outcome="lapsed",
    prediction="churn_probability",
    inputs=_RISK_FEATURES,
    fit=_fit_risk,
    from_score=linear.probability,
    evaluate=_evaluate_risk,
)
FUTURE_VALUE = Predictor(
    name="future_value",
    outcome="paid_next",
    prediction="predicted_value",
    inputs=_VALUE_FEATURES,
    fit=_fit_value,
    from_score=lambda score: F.greatest(score, F.lit(0.0)),
    evaluate=_evaluate_value,
)


def rank_retention_priorities(
    risk_model: DataFrame, snapshot: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` subscribers by fee at risk (monthly fee times churn probability)."""
    context_cols = ("monthly_fee", "usage_days_30d", "late_payment_rate")
    scored_df = CHURN_RISK.score(risk_model, snapshot, *context_cols)
    fee_at_risk_df = scored_df.withColumn(
        "fee_at_risk", F.col("churn_probability") * F.col("monthly_fee")
    )
    return fee_at_risk_df.orderBy(F.desc("fee_at_risk"), "customer_id").limit(limit)
