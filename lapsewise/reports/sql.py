"""DuckDB SQL for the report datasets."""

from __future__ import annotations

from lapsewise.functions.sql import build_query, ratio
from lapsewise.plans import sql as plans

# Average fees are fixed-point integers: cents multiplied by this factor, rounded up.
_FEE_SCALE_FACTOR = f"{10**18}::HUGEINT"

PROFILES = build_query(
    """
    SELECT * EXCLUDE (fee_units), coalesce(fee_units, 0) AS fee_units
    FROM features
    JOIN (SELECT * EXCLUDE (churned, churn_date) FROM dimension) USING (customer_id)
    LEFT JOIN fees USING (customer_id)
    """,
    features=plans.CUSTOMER_FEATURES,
    dimension=plans.DIM_CUSTOMER,
    fees=f"""
        SELECT customer_id,
               ((sum(monthly_fee_clean) * 100)::HUGEINT * {_FEE_SCALE_FACTOR} + count(*) - 1)
                   // count(*) AS fee_units
        FROM ({plans.FACT_SUBSCRIPTIONS}) WHERE monthly_fee_clean IS NOT NULL GROUP BY 1
    """,
)


def rounded_avg_fee(fee_units: str, customers: str = "1") -> str:
    """Build SQL to average fixed-point fee units per customer, rounded half up to cents."""
    cents = f"(2 * {fee_units} + {customers} * {_FEE_SCALE_FACTOR}) // (2 * {customers} * {_FEE_SCALE_FACTOR})"
    return f"(({cents})::DECIMAL(18,0) * 0.01)::DECIMAL(10,2)"


def _mean(feature: str, precision: int, scale: int) -> str:
    return ratio(f"sum({feature})", "count(*)", precision, scale)


_CHURNED_COUNT = "sum(churned)::BIGINT"
_CHURN_PCT = _mean("100 * churned", 4, 1)
_AVG_TENURE_DAYS = f"{_mean('tenure_days', 10, 0)} AS avg_tenure_days"
_AVG_MONTHLY_FEE = f"{rounded_avg_fee('sum(fee_units)', 'count(*)')} AS avg_monthly_fee"
_AVG_LIFETIME_VALUE = f"{_mean('total_payments_amount', 20, 2)} AS avg_lifetime_value"
_AVG_LATE_PAYMENT_PCT = f"{_mean('100 * late_payment_rate', 4, 1)} AS avg_late_pmt_pct"
_AVG_DAILY_MINUTES = (
    f"{_mean('avg_minutes_per_active_day', 20, 1)} AS avg_daily_minutes"
)
_AVG_USAGE_DAYS = _mean("usage_days_count", 10, 0)
_MOBILE_PCT = f"{_mean('100 * mobile_user_share', 4, 1)} AS mobile_pct"
_SEGMENT = "['Retained', 'Churned'][churned + 1] AS segment"

_REVENUE_GROWTH = f"""
    SELECT *, (revenue - before)::DECIMAL(21,2) AS revenue_change,
           {ratio("100 * (revenue - before)", "greatest(before, 1)", 22, 1)} AS mom_growth_pct
    FROM (SELECT *, lag(revenue) OVER (ORDER BY month) AS before FROM ({plans.MONTHLY_REVENUE}))
"""

CHANNEL_LOYALTY = f"""
    SELECT marketing_channel_clean AS channel, count(*) AS total_customers, {_AVG_TENURE_DAYS},
           {_CHURN_PCT} AS churn_rate_pct, {_AVG_LIFETIME_VALUE}
    FROM ({PROFILES}) GROUP BY 1 ORDER BY churn_rate_pct, 1
"""
CHURNED_VS_RETAINED = f"""
    SELECT {_SEGMENT}, count(*) AS customers, {_AVG_TENURE_DAYS}, {_AVG_MONTHLY_FEE}, {_AVG_LIFETIME_VALUE}, {_AVG_LATE_PAYMENT_PCT}, {_AVG_DAILY_MINUTES},
           {_AVG_USAGE_DAYS} AS avg_usage_days, {_MOBILE_PCT}
    FROM ({PROFILES}) GROUP BY 1 ORDER BY 1 DESC
"""
STUDENT_CHURN = f"""
    SELECT is_student_clean AS student_status, count(*) AS total_customers,
           {_CHURNED_COUNT} AS churned_customers, {_CHURN_PCT} AS churn_rate_pct, {_AVG_MONTHLY_FEE}, {_AVG_DAILY_MINUTES}
    FROM ({PROFILES}) GROUP BY 1 ORDER BY churn_rate_pct DESC, 1
"""
REVENUE_TREND = f"""
    SELECT month, revenue, payment_count,
           {ratio("revenue", "payment_count", 10, 2)} AS avg_payment_amount,
           revenue_change, mom_growth_pct
    FROM ({_REVENUE_GROWTH}) ORDER BY month
"""
AT_RISK_CUSTOMERS = f"""
    SELECT customer_id, plan_type_clean AS plan, country_clean AS country, tenure_days,
           avg_minutes_per_active_day, usage_days_count,
           {ratio("100 * late_payment_rate", "1", 4, 1)} AS late_pmt_pct,
           has_active_subscription, total_payments_amount AS lifetime_value
    FROM ({PROFILES}) WHERE (churned, has_active_subscription) = (0, 1)
    ORDER BY avg_minutes_per_active_day, -late_payment_rate, tenure_days, customer_id LIMIT 20
"""
PANEL_SCORECARD = f"""
    SELECT count(*) AS total_customers, {_CHURNED_COUNT} AS total_churned,
           sum(1 - churned)::BIGINT AS total_retained, {_CHURN_PCT} AS overall_churn_rate_pct,
           {_AVG_TENURE_DAYS}, {_AVG_LIFETIME_VALUE}, {_AVG_MONTHLY_FEE}
    FROM ({PROFILES})
"""


def _churn_pct_sql(kpi_query: str, segment: str) -> str:
    return f"""
        SELECT {segment}_clean AS {segment}, customers, churned_customers,
               {ratio("100 * churn_rate", "1", 4, 1)} AS churn_rate_pct
        FROM ({kpi_query}) ORDER BY churn_rate DESC, 1
    """


PANEL_CHURN_BY_PLAN = _churn_pct_sql(plans.CHURN_RATE_BY_PLAN_TYPE, "plan_type")
PANEL_CHURN_BY_COUNTRY = _churn_pct_sql(plans.CHURN_RATE_BY_COUNTRY, "country")
PANEL_REVENUE_TREND = f"""
    SELECT month, revenue, payment_count, before AS prev_month_revenue, mom_growth_pct
    FROM ({_REVENUE_GROWTH}) ORDER BY month
"""
PANEL_ENGAGEMENT = f"""
    SELECT month, active_customers, total_minutes_used,
           {ratio("total_minutes_used", "active_customers", 20, 1)} AS avg_minutes_per_customer
    FROM ({plans.USAGE_SUMMARY}) ORDER BY month
"""
PANEL_CHANNEL_PERFORMANCE = f"""
    SELECT marketing_channel_clean AS channel, count(*) AS customers_acquired,
           {_CHURNED_COUNT} AS churned, {_CHURN_PCT} AS churn_rate_pct, {_AVG_LIFETIME_VALUE}, {_AVG_MONTHLY_FEE}
    FROM ({PROFILES}) GROUP BY 1 ORDER BY 2 DESC, 1
"""
PANEL_SEGMENT_PROFILE = f"""
    SELECT {_SEGMENT}, count(*) AS customers, {_AVG_TENURE_DAYS},
           {_mean("subscription_count", 20, 1)} AS avg_subscriptions, {_AVG_MONTHLY_FEE}, {_AVG_LIFETIME_VALUE}, {_AVG_LATE_PAYMENT_PCT},
           {_AVG_DAILY_MINUTES}, {_AVG_USAGE_DAYS} AS avg_active_days, {_MOBILE_PCT}
    FROM ({PROFILES}) GROUP BY 1 ORDER BY 1 DESC
"""
PANEL_CANCELLATION_REASONS = build_query(
    f"""
    SELECT reason, count(*) AS occurrences,
           {ratio("100 * count(*)", "SELECT count(*) FROM stated", 4, 1)} AS pct_of_cancellations
    FROM stated GROUP BY 1 ORDER BY 2 DESC, 1
    """,
    stated=f"""
        SELECT cancellation_reason_clean AS reason FROM ({plans.FACT_SUBSCRIPTIONS})
        WHERE status_clean IN ('cancelled', 'churned') AND reason != 'unknown'
    """,
)

# Maps each dataset name to its kind, SQL query and column count.
_DATASETS = {
    "channel_loyalty": ("question", CHANNEL_LOYALTY, 5),
    "churned_vs_retained": ("question", CHURNED_VS_RETAINED, 9),
    "student_churn": ("question", STUDENT_CHURN, 6),
    "revenue_trend": ("question", REVENUE_TREND, 6),
    "at_risk_customers": ("question", AT_RISK_CUSTOMERS, 9),
    "panel_scorecard": ("panel", PANEL_SCORECARD, 7),
    "panel_churn_by_plan": ("panel", PANEL_CHURN_BY_PLAN, 4),
    "panel_churn_by_country": ("panel", PANEL_CHURN_BY_COUNTRY, 4),
    "panel_revenue_trend": ("panel", PANEL_REVENUE_TREND, 5),
    "panel_engagement": ("panel", PANEL_ENGAGEMENT, 4),
    "panel_channel_performance": ("panel", PANEL_CHANNEL_PERFORMANCE, 6),
    "panel_segment_profile": ("panel", PANEL_SEGMENT_PROFILE, 10),
    "panel_cancellation_reasons": ("panel", PANEL_CANCELLATION_REASONS, 3),
}
DATASET_SIZES = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, '{kind}' AS kind, count(*) AS row_count,
        {column_count} AS column_count FROM ({query})"""
    for name, (kind, query, column_count) in _DATASETS.items()
)
