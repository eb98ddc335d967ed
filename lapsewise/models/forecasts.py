"""Aggregate forecasts of engagement levels and monthly revenue."""

from __future__ import annotations

from calendar import monthrange
from datetime import date, timedelta
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.analyses.engagement import ENGAGEMENT_LEVELS, engagement_level_index
from lapsewise.functions.dates import month_number
from lapsewise.operators.frames import create_local_df
from lapsewise.operators.timelines import aggregate_monthly_activity
from lapsewise.plans.model import Model

OBSERVED_TRANSITIONS = 12

# Hyperparameter grid for the revenue trend: the half-life of the observation weights in months,
# and the fraction of the slope retained each month.
HALF_LIVES = (4, 2, 8)
DAMPING_FACTORS = (0.95, 1.0, 0.8)
BACKTEST_MONTHS = 12


def forecast_engagement(
    model: Model, base_month: date, months_ahead: int = 12
) -> DataFrame:
    """Forecast how many of the base month's customers will be at each engagement level per month.

    Uses a Markov chain with transition probabilities estimated from the previous twelve months.
    Spark aggregates the customer histories into the sixteen transition counts.
    """
    first_month = _add_months(base_month, -OBSERVED_TRANSITIONS)
    usage = model.usage_within((first_month, _add_months(base_month, 1) - timedelta(1)))
    customers = model.customers
    start_index = month_number(F.lit(first_month))
    monthly_activity = aggregate_monthly_activity(usage).withColumns(
        {
            "step": month_number("month") - start_index,
            "level": engagement_level_index(F.bit_count("day_mask")),
        }
    )
    level_exprs = (
        F.expr(f"max(if(step = {step}, level, 0))")
        for step in range(OBSERVED_TRANSITIONS + 1)
    )
    histories = monthly_activity.groupBy("customer_id").agg(
        F.array(*level_exprs).alias("levels")
    )
    # The base month has no outgoing transition; a null destination marks the initial distribution.
    pair_counts = (
        customers.select(
            "customer_id",
            (month_number("signup_date_clean") - start_index).alias("joined"),
        )
        .filter(f"joined <= {OBSERVED_TRANSITIONS}")
        .join(histories, "customer_id", "left")
        .withColumn(
            "step",
            F.expr(f"explode(sequence(greatest(joined, 0), {OBSERVED_TRANSITIONS}))"),
        )
        .groupBy(
            F.expr("coalesce(levels[step], 0)"),
            F.expr(
                f"if(step < {OBSERVED_TRANSITIONS}, coalesce(levels[step + 1], 0), NULL)"
            ),
        )
        .count()
    )

    distribution, transition_counts = np.zeros(len(ENGAGEMENT_LEVELS)), np.zeros(
        (len(ENGAGEMENT_LEVELS), len(ENGAGEMENT_LEVELS))
    )
    for origin, destination, count in pair_counts.collect():
        if destination is None:
            distribution[origin] = count
        else:
            transition_counts[origin, destination] = count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    forecast_rows = []
    for month in range(months_ahead + 1):
        forecast_rows += [
            (month, *level) for level in zip(ENGAGEMENT_LEVELS, distribution.tolist())
        ]
        distribution = distribution @ transition_matrix
    schema = "months_ahead int, state string, expected_customers double"
    return create_local_df(customers.sparkSession, forecast_rows, schema)


def forecast_revenue(
    monthly_revenue: DataFrame, first_month: date, months: int = 6
) -> DataFrame:
    """Forecast monthly revenue starting at ``first_month`` and return it with the actuals.

    Revenue is converted to a daily rate to adjust for month length. A damped linear trend is
    fitted to all earlier months with non-null revenue, weighting recent months more heavily. The
    half-life and damping factor are chosen by backtesting on the last twelve of those months.
    """
    forecast_months = [_add_months(first_month, offset) for offset in range(months)]
    revenue_df = monthly_revenue.filter(F.col("month") <= forecast_months[-1])
    actuals = dict(revenue_df.select("month", "revenue").collect())

    train_months = sorted(
        m
        for m, amount in actuals.items()
        if m < forecast_months[0] and amount is not None
    )
    times = np.array([_months_since(first_month, month) for month in train_months])
    daily_revenue = np.array(
        [float(actuals[month]) / _days_in_month(month) for month in train_months]
    )
    best_params = min(
        product(HALF_LIVES, DAMPING_FACTORS),
        key=lambda p: _backtest(times, daily_revenue, months, *p),
    )
    forecasts = _extrapolate(
        times, daily_revenue, np.arange(months), *best_params
    ).tolist()
    return create_local_df(
        monthly_revenue.sparkSession,
        [
            (m, actuals.get(m), value * _days_in_month(m))
            for m, value in zip(forecast_months, forecasts)
        ],
        "month date, actual_revenue decimal(20,2), forecast_revenue double",
    )


def _extrapolate(
    times: np.ndarray,
    series: np.ndarray,
    future_times: np.ndarray,
    half_life: float,
    damping: float,
) -> np.ndarray:
    if len(series) < 2:
        return np.full(len(future_times), series.sum())
    # Use weighted medians of slopes and levels (Theil-Sen) so the trend is robust to an outlier
    # month. Each month is paired with the twelve before it.
    ages = times[-1] - times
    weights = 0.5 ** (ages / half_life)
    end_idx, lag = np.nonzero(np.arange(len(series))[:, None] > np.arange(12))
    start_idx = end_idx - lag - 1
    slopes = (series[end_idx] - series[start_idx]) / (times[end_idx] - times[start_idx])
    slope = _weighted_median(slopes, weights[end_idx] * 0.5 ** (lag / half_life))
    level = _weighted_median(series + slope * ages, weights)
    damped_steps = np.cumsum(damping ** np.arange(1, future_times[-1] - times[-1] + 1))
    return np.maximum(level + slope * damped_steps[future_times - times[-1] - 1], 0.0)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")


def _backtest(
    times: np.ndarray,
    series: np.ndarray,
    horizon: int,
    half_life: float,
    damping: float,
) -> float:
    error = 0.0
    for origin in range(max(2, len(series) - BACKTEST_MONTHS), len(series)):
        train = slice(origin)
        test = slice(origin, origin + horizon)
        forecast = _extrapolate(
            times[train], series[train], times[test], half_life, damping
        )
        error += np.abs(forecast - series[test]).sum()
    return error


def _days_in_month(month: date) -> int:
    return monthrange(month.year, month.month)[1]


def _months_since(start: date, month: date) -> int:
    return (month.year - start.year) * 12 + month.month - start.month


def _add_months(month: date, count: int) -> date:
    year, index = divmod(month.year * 12 + month.month - 1 + count, 12)
    return date(year, index + 1, 1)
