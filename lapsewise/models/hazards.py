"""A Cox proportional hazards model of time to churn."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.models.linear import FitError
from lapsewise.operators.frames import create_local_df

# The reference categories are the starter plan, the google channel and everyone except students.
COVARIATES = {
    "plan_basic": "plan_type_clean = 'basic'",
    "plan_pro": "plan_type_clean = 'pro'",
    "plan_enterprise": "plan_type_clean = 'enterprise'",
    "plan_unknown": "plan_type_clean = 'unknown'",
    "channel_instagram": "marketing_channel_clean = 'instagram'",
    "channel_linkedin": "marketing_channel_clean = 'linkedin'",
    "channel_other": "marketing_channel_clean = 'other'",
    "channel_unknown": "marketing_channel_clean = 'unknown'",
    "student": "is_student_clean = 'student'",
}
MAX_ITERATIONS = 100
_STEP_TOLERANCE = 1e-7


def estimate_hazard_ratios(
    spells: DataFrame, max_steps: int = MAX_ITERATIONS
) -> DataFrame:
    """Return the customer count, churn event count and hazard ratio for each covariate.

    The likelihood depends on the data only through a life table: spell and event counts per
    duration for each of the 50 covariate patterns. Spark builds that table in one pass. Its size
    is bounded by the date range, not the customer count, so the solver needs no further pass.
    """
    profile_sql = " + ".join(
        f"{1 << bit} * int({predicate})"
        for bit, predicate in enumerate(COVARIATES.values())
    )
    life_table = spells.groupBy(
        "duration_days", F.expr(profile_sql).alias("profile")
    ).agg(F.count("*").alias("stays"), F.count_if("ended").alias("events"))
    arrow_table = life_table.toArrow()
    durations, row_idx = np.unique(arrow_table["duration_days"], return_inverse=True)
    profiles, col_idx = np.unique(arrow_table["profile"], return_inverse=True)
    spell_counts, events = np.zeros((2, len(durations), len(profiles)), dtype=np.int64)
    spell_counts[row_idx, col_idx], events[row_idx, col_idx] = (
        arrow_table["stays"],
        arrow_table["events"],
    )

    covariates = (profiles[:, None] >> np.arange(len(COVARIATES))) & 1
    at_risk = spell_counts[::-1].cumsum(axis=0)[::-1]
    weights = _maximise_partial_likelihood(covariates, at_risk, events, max_steps)
    metrics = (
        spell_counts.sum(axis=0) @ covariates,
        events.sum(axis=0) @ covariates,
        np.exp(weights),
    )
    return create_local_df(
        spells.sparkSession,
        zip(COVARIATES, *(metric.tolist() for metric in metrics)),
        "term string, customers bigint, events bigint, hazard_ratio double",
    )


def _maximise_partial_likelihood(
    covariates: np.ndarray, at_risk: np.ndarray, events: np.ndarray, max_steps: int
) -> np.ndarray:
    """Maximise Breslow's partial log likelihood by Newton's method, with L2 penalty ||w||^2 / 2."""
    events_by_duration = events.sum(axis=1)
    events_by_profile = events.sum(axis=0)

    def compute_derivatives(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        risk = at_risk * np.exp(covariates @ weights)
        risk_shares = risk / risk.sum(axis=1, keepdims=True)
        expected = events_by_duration @ risk_shares
        covariate_means = risk_shares @ covariates
        gradient = (events_by_profile - expected) @ covariates - weights
        information = (covariates.T * expected) @ covariates - (
            covariate_means.T * events_by_duration
        ) @ covariate_means
        return gradient, information + np.eye(len(weights))

    weights = np.zeros(covariates.shape[1])
    for _ in range(max_steps):
        gradient, information = compute_derivatives(weights)
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return weights
        step /= max(1.0, np.abs(step).max())
        while np.linalg.norm(compute_derivatives(weights + step)[0]) > np.linalg.norm(
            gradient
        ):
            step /= 2
        weights = weights + step
    raise FitError(f"The hazard ratios did not converge in {max_steps} steps")
