"""Test models against reference implementations, out-of-time baselines, and edge cases."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lapsewise.analyses import snapshots
from lapsewise.analyses.sql import CUSTOMER_SNAPSHOTS, FIRST_STAYS
from lapsewise.models import forecasts, hazards, jobs, odds, pricing, segments
from lapsewise.models.linear import FitError
from lapsewise.models.predictions import CHURN_RISK, FUTURE_VALUE, compute_risk_deciles
from lapsewise.operators.frames import create_local_df
from lapsewise.plans import sql
from lapsewise.plans.model import open_model
from lapsewise.sources.scratch import truncate_lineage
from tests.samples import generate_dirty_dataset
from tests.support import assert_frames_equal, reopen, rows, run_sql, write_source


@pytest.fixture(params=["messy", "typical"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def snapshot(spark, messy):
    snapshot_df = snapshots.customer_snapshots(
        open_model(spark, messy), [date(2025, 7, 1)]
    )
    return truncate_lineage(snapshot_df, "snapshot")


def load_features(source: str) -> pd.DataFrame:
    return run_sql(
        f"FROM ({sql.CUSTOMER_FEATURES}) ORDER BY customer_id", source
    ).to_pandas()


def compute_z_scores(
    features: pd.DataFrame, raw_cols: list[str], log_cols: list[str]
) -> np.ndarray:
    values = np.c_[
        features[raw_cols].astype(float), np.log1p(features[log_cols].astype(float))
    ]
    return (values - values.mean(axis=0)) / values.std(axis=0)


def test_odds_ratios_match_full_batch_gradient_descent(spark, source):
    features = load_features(source)
    terms = list(odds.FEATURE_EXPRS)
    inputs = np.c_[
        compute_z_scores(features, terms[:5], terms[5:]), np.ones(len(features))
    ]
    weights = np.zeros(7)
    penalty_mask = np.r_[np.ones(6), 0]
    for _ in range(5000):
        errors = 1 / (1 + np.exp(-inputs @ weights)) - features.churned.to_numpy()
        weights -= inputs.T @ errors / len(features) + 0.01 * penalty_mask * weights

    expected = dict(zip([*terms, "intercept"], np.exp(weights)))
    assert dict(rows(jobs.churn_driver_odds(spark, source))) == pytest.approx(
        expected, rel=1e-4
    )


def test_odds_ratios_handle_constant_feature_single_class_and_non_convergence(
    spark, messy
):
    features_df = spark.createDataFrame(run_sql(sql.CUSTOMER_FEATURES, messy))
    constant_fee_df = features_df.withColumn("avg_monthly_fee", F.lit(9.99))
    assert (
        dict(rows(odds.estimate_churn_odds_ratios(constant_fee_df)))["avg_monthly_fee"]
        == 1
    )
    assert odds.estimate_churn_odds_ratios(features_df.where("churned = 1")).isEmpty()
    with pytest.raises(FitError, match="did not converge"):
        odds.estimate_churn_odds_ratios(features_df, max_iterations=1)


def test_hazard_ratios_have_zero_penalized_partial_likelihood_gradient(spark, source):
    terms = ", ".join(
        f"({expr})::INTEGER AS {name}" for name, expr in hazards.COVARIATES.items()
    )
    query = f"SELECT ended, duration_days, {terms} FROM ({FIRST_STAYS})"
    spells = run_sql(query, source).to_pandas()
    result = jobs.churn_hazard_ratios(spark, source).toPandas().set_index("term")
    inputs = spells[result.index].to_numpy()
    weights = np.log(result.hazard_ratio.to_numpy())

    gradient = -weights
    for event_idx in np.flatnonzero(spells.ended):
        risk_set = inputs[spells.duration_days >= spells.duration_days[event_idx]]
        gradient += inputs[event_idx] - np.average(
            risk_set, axis=0, weights=np.exp(risk_set @ weights)
        )
    assert np.abs(gradient).max() < 1e-4
    assert list(result.customers) == list(inputs.sum(axis=0))
    assert list(result.events) == list(inputs[spells.ended].sum(axis=0))


def test_hazard_ratios_handle_no_events_and_non_convergence(spark, messy):
    spells_df = spark.createDataFrame(run_sql(FIRST_STAYS, messy))
    for no_events_df in (spells_df.where("NOT ended"), spells_df.limit(0)):
        assert [
            r.hazard_ratio
            for r in hazards.estimate_hazard_ratios(no_events_df).collect()
        ] == [1] * 9
    with pytest.raises(FitError, match="did not converge"):
        hazards.estimate_hazard_ratios(spells_df, max_steps=1)


def test_segments_are_compact_deterministic_and_assignable_from_saved_model(
    spark, typical, warehouse
):
    segments_df = jobs.customer_segments(spark, typical, warehouse.root.uri)
    result = segments_df.orderBy("customer_id").toPandas()
    log_cols = ["avg_monthly_fee", "total_payments_amount", "usage_days_count"]
    points = compute_z_scores(
        load_features(typical),
        ["late_payment_rate", "mobile_user_share"],
        [*log_cols, "avg_minutes_per_active_day"],
    )
    centroids = pd.DataFrame(points).groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert list(result.segment.value_counts().index) == [1, 2, 3, 4, 5]
    assert np.allclose(result.distance, distances[result.index, result.segment - 1])
    assert (distances.argmin(axis=1) + 1 == result.segment).mean() >= 0.99
    assert (result.distance**2).sum() <= 0.55 * (points**2).sum()

    repartitioned_df = spark.createDataFrame(
        run_sql(sql.CUSTOMER_FEATURES, typical)
    ).repartition(5)
    assigned_df = segments.assign_segments(reopen(warehouse), repartitioned_df).orderBy(
        "customer_id"
    )
    assert list(assigned_df.toPandas().segment) == list(distances.argmin(axis=1) + 1)
    assert_frames_equal(
        segments.segment_customers(reopen(warehouse), repartitioned_df), segments_df
    )


@pytest.mark.parametrize(
    ("fees", "expected"),
    [
        ([], []),
        ([5, 9, 5], [1, 2, 1]),
        ([1] * 200, [1] * 200),
        ([1] * 200 + [1.01, 1.02, 1.03, 9000], [1] * 200 + [2, 3, 4, 5]),
    ],
)
def test_segment_count_matches_distinct_point_count(spark, warehouse, fees, expected):
    other_cols = (
        "late_payment_rate",
        "mobile_user_share",
        "total_payments_amount",
        "usage_days_count",
    )
    constants = dict.fromkeys([*other_cols, "avg_minutes_per_active_day"], F.lit(0.1))
    features_df = create_local_df(
        spark, enumerate(fees), "customer_id bigint, avg_monthly_fee double"
    )
    result_df = segments.segment_customers(
        warehouse, features_df.withColumns(constants)
    )
    assert [
        row.segment for row in result_df.orderBy("customer_id").collect()
    ] == expected


def test_risk_scores_beat_baseline_out_of_time(spark, typical, warehouse):
    scores = jobs.churn_risk_scores(spark, typical, warehouse.root.uri).toPandas()
    positives, negatives = (
        scores.churn_probability[scores.lapsed == n].to_numpy() for n in (1, 0)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    loss = -(np.log(positives).sum() + np.log(1 - negatives).sum()) / len(scores)

    report = {
        r.metric: r
        for r in reopen(warehouse).read(CHURN_RISK.table("report")).collect()
    }
    assert auc >= 0.7 and report["roc_auc"].model == pytest.approx(auc, abs=1e-12)
    assert (
        loss == pytest.approx(report["log_loss"].model)
        and loss < report["log_loss"].baseline
    )


def test_risk_deciles_match_pandas_ranking(spark, source):
    scores_df = jobs.churn_risk_scores(spark, source)
    tied_scores_df = scores_df.withColumn(
        "churn_probability", F.round("churn_probability", 2)
    )
    customers = tied_scores_df.toPandas()
    risk_rank = (
        customers.churn_probability.rank(method="min", ascending=False).astype(int) - 1
    )
    deciles = customers.groupby(1 + 10 * risk_rank // len(customers))
    expected = np.c_[
        list(deciles.groups),
        deciles.size(),
        deciles.lapsed.sum(),
        deciles.churn_probability.mean(),
        deciles.lapsed.mean(),
        deciles.lapsed.mean() / customers.lapsed.mean(),
        deciles.lapsed.sum().cumsum() / customers.lapsed.sum(),
    ]
    assert np.allclose(rows(compute_risk_deciles(tied_scores_df)), expected)
    assert compute_risk_deciles(scores_df.limit(0)).isEmpty()


def test_retention_priorities_match_full_sort_and_reuse_saved_model(spark, tmp_path):
    root = write_source(tmp_path, generate_dirty_dataset())
    score_at = jobs.SCORING_CUTOFF
    priorities_df = jobs.retention_priorities(
        spark, root, jobs.TRAINING_CUTOFF, score_at, length=5
    )
    scores = jobs.churn_risk_scores(spark, root, root).toPandas()
    fees = run_sql(
        f"FROM ({CUSTOMER_SNAPSHOTS}) WHERE cutoff = '2026-01-01'", root
    ).to_pandas()
    fees = fees.merge(
        run_sql(f"FROM ({sql.CHURN_LABELS}) WHERE churned = 0", root).to_pandas()
    )
    ranked = sorted(
        (-row.churn_probability * float(row.monthly_fee), row.customer_id)
        for row in scores.merge(fees, on="customer_id").itertuples()
    )
    assert [row.customer_id for row in priorities_df.collect()] == [
        id_ for _, id_ in ranked[:5]
    ]

    rescored_df = jobs.retention_priorities(spark, root, date(2000, 1, 1), score_at, 5)
    assert_frames_equal(rescored_df, priorities_df, ordered=True)


def test_retention_priorities_include_only_active_non_churned_customers(spark, typical):
    priorities = jobs.retention_priorities(spark, typical).toPandas()
    current_features = load_features(typical).merge(priorities[["customer_id"]])
    assert len(current_features) == 100
    assert (current_features.churned == 0).all() and (
        current_features.has_active_subscription == 1
    ).all()


def test_roc_auc_distinguishes_scores_at_sixth_decimal_place(spark):
    data = [(0.300001, 0), (0.300002, 1), (0.300002, 0), (0.300003, 1)]
    scores_df = create_local_df(spark, data, "churn_probability double, lapsed int")
    assert (
        CHURN_RISK.evaluate(scores_df, 0.5).where("metric = 'roc_auc'").first().model
        == 3.5 / 4
    )


def test_value_estimates_beat_baseline_out_of_time(spark, typical, warehouse):
    scores = jobs.future_value_estimates(spark, typical, warehouse.root.uri).toPandas()
    mae = (scores.predicted_value - scores.paid_next.astype(float)).abs().mean()

    report = reopen(warehouse).read(FUTURE_VALUE.table("report")).first()
    assert (scores.predicted_value >= 0).all()
    assert mae == pytest.approx(report.model) and mae <= 0.7 * report.baseline


@pytest.mark.parametrize("predictor", [CHURN_RISK, FUTURE_VALUE], ids=lambda p: p.name)
def test_predictions_are_finite_and_ignore_scoring_labels(
    warehouse, snapshot, predictor
):
    scores_df = predictor.train_and_score(warehouse, snapshot, snapshot).drop(
        predictor.outcome
    )
    relabeled_df = snapshot.withColumn(predictor.outcome, F.lit(1))
    rescored_df = predictor.train_and_score(warehouse, snapshot, relabeled_df)
    assert_frames_equal(rescored_df.select(scores_df.columns), scores_df)
    assert np.isfinite(scores_df.toPandas()[predictor.prediction]).all()


@pytest.mark.parametrize("predictor", [CHURN_RISK, FUTURE_VALUE], ids=lambda p: p.name)
def test_predictions_fall_back_to_baseline_on_empty_or_constant_data(
    warehouse, snapshot, predictor
):
    def get_distinct_predictions(train_df) -> list[float]:
        scores_df = predictor.train_and_score(warehouse, train_df, snapshot)
        return [
            value
            for (value,) in rows(scores_df.select(predictor.prediction).distinct())
        ]

    assert get_distinct_predictions(snapshot.limit(0)) == [0]
    assert get_distinct_predictions(
        snapshot.withColumn(predictor.outcome, F.lit(1))
    ) == [1]
    constant_features_df = snapshot.withColumns(
        dict.fromkeys(snapshots.SNAPSHOT_FEATURES, F.lit(1))
    )
    label_mean = snapshot.selectExpr(f"avg(double({predictor.outcome}))").first()[0]
    assert get_distinct_predictions(constant_features_df) == [
        pytest.approx(label_mean, rel=1e-3)
    ]


def test_training_raises_when_labels_are_not_yet_observed(spark, messy):
    with pytest.raises(ValueError, match="not yet known"):
        jobs.churn_risk_scores(
            spark, messy, train_at=date(2025, 12, 1), score_at=date(2026, 1, 1)
        )


def test_engagement_forecast_matches_reference_markov_chain(spark, source):
    def to_month_index(day: date) -> int:
        return (day.year - 2025) * 12 + day.month - 6

    usage = run_sql(sql.FACT_USAGE_DAILY, source).to_pandas()
    active_days = (
        usage.groupby(["customer_id", usage.usage_date_clean.map(to_month_index)])
        .size()
        .to_dict()
    )
    transition_counts = np.zeros((4, 4))
    state_counts = np.zeros(4)
    for customer_id, signup, *_ in rows(run_sql(sql.ACCEPTED_CUSTOMERS, source)):
        if signup and to_month_index(signup) <= 12:
            months = range(max(to_month_index(signup), 0), 13)
            levels = np.digitize(
                [active_days.get((customer_id, month), 0) for month in months],
                [1, 4, 10],
            )
            np.add.at(transition_counts, (levels[:-1], levels[1:]), 1)
            state_counts[levels[-1]] += 1
    transition_matrix = np.array(
        [
            r / r.sum() if r.any() else np.eye(4)[n]
            for n, r in enumerate(transition_counts)
        ]
    )

    result = rows(jobs.engagement_forecast(spark, source))
    expected_keys = [
        (n, state) for n in range(13) for state in forecasts.ENGAGEMENT_LEVELS
    ]
    assert [row[:2] for row in result] == expected_keys
    expected = np.concatenate(
        [state_counts @ np.linalg.matrix_power(transition_matrix, n) for n in range(13)]
    )
    assert [row[2] for row in result] == pytest.approx(expected)


def test_forecasts_are_zero_for_empty_input(spark, empty):
    assert [row[2] for row in rows(jobs.engagement_forecast(spark, empty))] == [0] * 52
    assert [row[1:] for row in rows(jobs.revenue_forecast(spark, empty))] == [
        (None, 0)
    ] * 6


def test_price_effect_returns_no_rows_for_empty_input(spark, empty):
    assert jobs.price_effect_on_churn(spark, empty).isEmpty()


def test_revenue_forecast_is_close_to_actuals(spark, large):
    months, actual, forecast = zip(*rows(jobs.revenue_forecast(spark, large)))
    assert months == tuple(date(2026, month, 1) for month in range(1, 7))
    assert np.abs(np.array(actual, float) - forecast).sum() <= 0.05 * float(sum(actual))


def test_revenue_forecast_ignores_post_cutoff_months_and_outlier(spark):
    months = pd.period_range("2024-01", "2026-06", freq="M")
    revenue = {
        month.start_time.date(): Decimal(100 * month.days_in_month) for month in months
    }
    expected = list(revenue.values())[-6:]
    revenue |= {date(2025, 11, 1): Decimal(10**8), date(2026, 2, 1): Decimal(7)}
    history_df = create_local_df(
        spark, revenue.items(), "month date, revenue decimal(20,2)"
    )
    result = rows(forecasts.forecast_revenue(history_df, date(2026, 1, 1)))
    assert [row[2] for row in result] == pytest.approx(list(map(float, expected)))


def test_revenue_forecast_has_no_lookback_limit(spark):
    revenue = [(date(year, 1, 1), Decimal(3100)) for year in (1900, 2021, 2022, 2023)]
    history_df = create_local_df(spark, revenue, "month date, revenue decimal(20,2)")
    forecast_df = forecasts.forecast_revenue(history_df, date(2026, 1, 1), months=2)
    assert [row[2] for row in rows(forecast_df)] == pytest.approx([3100, 2800])


def test_price_effect_detects_true_effect_and_controls_for_confounding(spark):
    rng, size = np.random.default_rng(3), 30_000
    plan = rng.choice(["pro", "basic", "starter"], size)
    tenure = rng.integers(30, 1200, size)
    # Tenure is a confounder that raises both fee and churn; the fee affects churn only for pro.
    fee = np.where(
        plan == "starter", 8, 20 * np.exp(tenure / 3000 + rng.normal(0, 0.15, size))
    )
    slope = 2.0 * (plan == "pro")

    def churn_probability(fees: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(2 - tenure / 400 - slope * np.log(fees / 20)))

    profiles = pd.DataFrame(
        {"plan_type_clean": plan, "tenure_days": tenure, "avg_monthly_fee": fee}
    )
    profiles = profiles.assign(
        churned=(rng.random(size) < churn_probability(fee)).astype(int),
        signup_date_clean=date(2024, 1, 1),
        country_clean=rng.choice(["DE", "OTHER"], size),
        marketing_channel_clean="other",
        is_student_clean="unknown",
        late_payment_rate=rng.random(size),
        mobile_user_share=0.5,
        avg_minutes_per_active_day=30.0,
    )
    result = pricing.estimate_price_effect_on_churn(
        spark.createDataFrame(profiles), [10]
    ).collect()
    basic, pro, starter = result

    true_effect = (churn_probability(fee) - churn_probability(0.9 * fee)).sum()
    assert pro.significant and pro.prevented_low < true_effect < pro.prevented_high
    assert pro.prevented_high - pro.prevented_low < true_effect / 2
    assert not basic.significant and basic.monthly_revenue_change < 0
    assert starter.prevented_churn is None
    assert 0.01 < pro.extrapolated_share < 0.1


def test_price_effect_covers_every_paying_customer(spark, source):
    result = jobs.price_effect_on_churn(spark, source).toPandas()
    payer_count = (load_features(source).avg_monthly_fee > 0).sum()
    assert list(result.groupby("fee_cut_pct").customers.sum()) == [payer_count] * 3
    estimates = result.dropna()
    interval = (estimates.prevented_low, estimates.prevented_high)
    assert estimates.prevented_churn.between(*interval).all()
