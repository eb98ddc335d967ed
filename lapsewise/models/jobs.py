"""Model jobs. ``source`` is a built warehouse, or a directory of exports to query directly."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lapsewise.analyses import snapshots
from lapsewise.analyses.lifecycle import get_first_spells
from lapsewise.models import forecasts, hazards, odds, predictions, pricing, segments
from lapsewise.plans import tables
from lapsewise.plans.model import Model, open_model
from lapsewise.sources.scratch import truncate_lineage
from lapsewise.sources.warehouse import open_target

TRAINING_CUTOFF, SCORING_CUTOFF = snapshots.CUTOFFS
BASE_MONTH = date(2026, 6, 1)
FIRST_FORECAST_MONTH = date(2026, 1, 1)


def churn_driver_odds(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each feature's churn odds ratio, controlling for the other features."""
    return odds.estimate_churn_odds_ratios(
        open_model(spark, source)[tables.CUSTOMER_FEATURES]
    )


def churn_hazard_ratios(spark: SparkSession, source: str) -> DataFrame:
    """Estimate churn hazard ratios for plan, channel and student status."""
    model = open_model(spark, source)
    spells = get_first_spells(
        model.customers, model[tables.FACT_SUBSCRIPTIONS], model.rule
    )
    return hazards.estimate_hazard_ratios(spells)


def price_effect_on_churn(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how much churn a 5, 10 or 20 percent fee cut would prevent in each plan."""
    return pricing.estimate_price_effect_on_churn(
        open_model(spark, source).profiles(*tables.FACTS)
    )


def customer_segments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by spending and usage, and store the assignments."""
    features = open_model(spark, source)[tables.CUSTOMER_FEATURES]
    return segments.segment_customers(open_target(spark, target), features)


def churn_risk_scores(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    train_at: date = TRAINING_CUTOFF,
    score_at: date = SCORING_CUTOFF,
) -> DataFrame:
    """Train a churn model at one cutoff date and predict churn probabilities at a later one."""
    training_df, scoring_df = _build_snapshots(
        open_model(spark, source), train_at, score_at
    )
    return predictions.CHURN_RISK.train_and_score(
        open_target(spark, target), training_df, scoring_df
    )


def churn_risk_deciles(
    spark: SparkSession,
    source: str,
    train_at: date = TRAINING_CUTOFF,
    score_at: date = SCORING_CUTOFF,
) -> DataFrame:
    """Report lift and cumulative gain by churn risk decile, to guide retention targeting."""
    return predictions.compute_risk_deciles(
        churn_risk_scores(spark, source, None, train_at, score_at)
    )


def retention_priorities(
    spark: SparkSession,
    source: str,
    train_at: date | None = None,
    score_at: date | None = None,
    length: int = 100,
) -> DataFrame:
    """List the subscribers with the highest monthly fee at risk, for the retention team to contact.

    Scoring defaults to the analysis date, and churned customers are always excluded. Reuses the
    model that ``churn_risk_scores`` stored in the source, if any. Otherwise trains one, by default
    at the latest cutoff date with a complete outcome window.
    """
    model = open_model(spark, source)
    model_table = predictions.CHURN_RISK.table("model")
    score_at = score_at or model.rule.analysis_date or date.today()
    if model.warehouse.has(model_table):
        risk_model = model[model_table]
        scoring_df = snapshots.customer_snapshots(model, [score_at])
    else:
        train_at = train_at or score_at - timedelta(snapshots.OUTCOME_DAYS)
        training_df, scoring_df = _build_snapshots(model, train_at, score_at)
        risk_model, _ = predictions.CHURN_RISK.train(training_df)
    churned_df = model[tables.CHURN_LABELS].filter("churned = 1")
    active_df = scoring_df.join(churned_df, "customer_id", "left_anti")
    return predictions.rank_retention_priorities(risk_model, active_df, length)


def future_value_estimates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    train_at: date = TRAINING_CUTOFF,
    score_at: date = SCORING_CUTOFF,
) -> DataFrame:
    """Predict what each subscriber will pay in the next 120 days."""
    training_df, scoring_df = _build_snapshots(
        open_model(spark, source), train_at, score_at
    )
    return predictions.FUTURE_VALUE.train_and_score(
        open_target(spark, target), training_df, scoring_df
    )


def engagement_forecast(
    spark: SparkSession, source: str, base_month: date = BASE_MONTH
) -> DataFrame:
    """Forecast the distribution of existing customers by engagement level for the next year."""
    return forecasts.forecast_engagement(open_model(spark, source), base_month)


def revenue_forecast(
    spark: SparkSession, source: str, first_month: date = FIRST_FORECAST_MONTH
) -> DataFrame:
    """Forecast six months of revenue from payment history and report it with the actuals."""
    revenue = open_model(spark, source)[tables.MONTHLY_REVENUE]
    return forecasts.forecast_revenue(revenue, first_month)


def _build_snapshots(model: Model, train_at: date, score_at: date) -> list[DataFrame]:
    """Build the training and scoring snapshots in one pass over the fact tables."""
    if (score_at - train_at).days < snapshots.OUTCOME_DAYS:
        raise ValueError(f"The outcomes of {train_at} are not yet known on {score_at}")
    snapshots_df = truncate_lineage(
        snapshots.customer_snapshots(model, [train_at, score_at]), "snapshots"
    )
    return [
        snapshots_df.filter(f"cutoff = DATE '{cutoff}'")
        for cutoff in (train_at, score_at)
    ]
