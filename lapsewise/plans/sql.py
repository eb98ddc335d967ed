"""DuckDB SQL definitions of the warehouse tables and views."""

from __future__ import annotations

from lapsewise.functions.sql import (
    day,
    identifier,
    month,
    number,
    build_query,
    ratio,
    trimmed,
)

_DATE_FORMATS = ("%Y-%m-%d", "%d-%m-%Y", "%d/%m/%Y")
_DECIMAL_PATTERN = r"[0-9]+(\.[0-9]+)?"


def _normalize_text(column: str) -> str:
    return f"lower(coalesce({trimmed(column)}, ''))"


def _parse_flag(column: str) -> str:
    return f"""CASE WHEN {_normalize_text(column)} SIMILAR TO '1|true|t|yes|y' THEN 'TRUE'
        WHEN {_normalize_text(column)} SIMILAR TO '0|false|f|no|n' THEN 'FALSE' ELSE 'UNKNOWN' END"""


def _parse_counter(column: str) -> str:
    return f"try_cast({number(column, _DECIMAL_PATTERN, 'DECIMAL(18,0)')} AS INTEGER)"


_RENEWALS = number("renewal_count", "-?[0-9]+", "INTEGER")
_FEE_DIGITS = "translate(regexp_replace(monthly_fee, '[^0-9.,]', '', 'g'), ',', '.')"

# The SQL cleaning expression for each raw column.
CLEANING_EXPRS = {
    "customer_id": identifier("customer_id"),
    "subscription_id": identifier("subscription_id"),
    "signup_date": day("signup_date", *_DATE_FORMATS),
    "start_date": day("start_date", *_DATE_FORMATS),
    "end_date": day("end_date", *_DATE_FORMATS),
    "payment_date": day("payment_date", *_DATE_FORMATS),
    "usage_date": day("usage_date", *_DATE_FORMATS, "%m/%d/%Y"),
    "churn_date": day("churn_date", "%Y-%m-%d", "%d-%m-%Y"),
    "age": number("age", "[0-9]+", "INTEGER"),
    "renewal_count": f"if({_RENEWALS} < 0, 0, {_RENEWALS})",
    "logins": _parse_counter("logins"),
    "minutes_used": _parse_counter("minutes_used"),
    "core_features_used": _parse_counter("core_features_used"),
    "amount": number("amount", _DECIMAL_PATTERN, "DECIMAL(10,2)"),
    "monthly_fee": number(_FEE_DIGITS, _DECIMAL_PATTERN, "DECIMAL(10,2)"),
    "country": f"""coalesce(MAP {{
        'de': 'DE', 'germany': 'DE', 'fr': 'FR', 'france': 'FR', 'uk': 'UK',
        'united kingdom': 'UK', 'nl': 'NL', 'netherlands': 'NL', 'pl': 'PL', 'poland': 'PL',
        'it': 'IT', 'italy': 'IT', '': 'UNKNOWN'}}[{_normalize_text("country")}], 'OTHER')""",
    "marketing_channel": f"""coalesce(MAP {{
        'instagram ads': 'instagram', 'insta_ads': 'instagram', 'insta': 'instagram',
        'google': 'google', 'google_ads': 'google', 'linkedin': 'linkedin',
        'linkedin ads': 'linkedin', 'unkwn': 'unknown', 'unknown': 'unknown', '': 'unknown'
        }}[{_normalize_text("marketing_channel")}], 'other')""",
    "plan_type": f"""if({_normalize_text("plan_type")} SIMILAR TO 'pro|basic|enterprise|starter',
        {_normalize_text("plan_type")}, 'unknown')""",
    "is_student": f"""CASE WHEN {_normalize_text("is_student")} SIMILAR TO 'yes|y|1|true' THEN 'student'
        WHEN {_normalize_text("is_student")} SIMILAR TO 'no|n|0|false' THEN 'not_student'
        ELSE 'unknown' END""",
    "status": f"""coalesce(MAP {{
        'active': 'active', 'cancelled': 'cancelled', 'churned': 'churned', '': 'unknown'
        }}[{_normalize_text("status")}], 'other')""",
    "cancellation_reason": f"""coalesce(MAP {{
        'too expensive': 'high_price', 'lack of use': 'low_usage',
        'switched to competitor': 'competition', 'technical issues': 'technical_issues',
        'n/a': 'unknown', '': 'unknown'}}[{_normalize_text("cancellation_reason")}], 'other')""",
    "currency": f"if({_normalize_text('currency')} = '', 'UNKNOWN', upper({trimmed('currency')}))",
    "payment_method": f"""coalesce(MAP {{
        'paypal': 'paypal', 'credit_card': 'credit_card', 'credit card': 'credit_card',
        'cc': 'credit_card', 'bank_transfer': 'bank_transfer', 'bank transfer': 'bank_transfer',
        '': 'unknown'}}[{_normalize_text("payment_method")}], 'other')""",
    "late_payment_flag": _parse_flag("late_payment_flag"),
    "is_mobile_user": _parse_flag("is_mobile_user"),
    "churn_flag": f"""CASE WHEN {trimmed("churn_flag")} SIMILAR TO '1|true|yes|y' THEN 1
        WHEN {trimmed("churn_flag")} SIMILAR TO '0|false|no|n' THEN 0 END""",
}


def _select_cleaned(columns: str) -> str:
    return ", ".join(
        f"{CLEANING_EXPRS[c.removesuffix('_clean')]} AS {c}" for c in columns.split()
    )


_CUSTOMER_COLUMNS = _select_cleaned(
    "customer_id signup_date_clean age_clean country_clean marketing_channel_clean "
    "plan_type_clean is_student_clean"
)
SUBSCRIPTION_COLUMNS = _select_cleaned(
    "subscription_id customer_id start_date_clean end_date_clean status_clean "
    "cancellation_reason_clean renewal_count_clean monthly_fee_clean"
)
PAYMENT_COLUMNS = _select_cleaned(
    "customer_id payment_date_clean amount_clean currency_clean payment_method_clean "
    "late_payment_flag_clean"
)
USAGE_COLUMNS = _select_cleaned(
    "customer_id usage_date_clean logins_clean minutes_used_clean core_features_used_clean "
    "is_mobile_user_clean"
)
REPAIRED_END = (
    "if(end_date_clean < start_date_clean, NULL, end_date_clean) AS end_date_clean"
)

CUSTOMERS_CLEAN = f"SELECT {_CUSTOMER_COLUMNS} FROM raw_customers"
SUBSCRIPTIONS_CLEAN = f"SELECT {SUBSCRIPTION_COLUMNS} FROM raw_subscriptions"
PAYMENTS_CLEAN = f"SELECT {PAYMENT_COLUMNS} FROM raw_payments"
USAGE_CLEAN = f"SELECT {USAGE_COLUMNS} FROM raw_usage"
CHURN_LABELS_CLEAN = f"SELECT {_select_cleaned('customer_id churn_date_clean churn_flag')} FROM raw_churn_labels"

ANALYSIS_DATE = (
    f"SELECT max(end_date_clean) AS analysis_date FROM ({SUBSCRIPTIONS_CLEAN})"
)
_PINNED_DATE = "SELECT DATE '2026-01-01' AS analysis_date"

_LABELS = """
    SELECT customer_id, analysis_date, last_end_date,
           coalesce(analysis_date - last_end_date > 30, false)::INTEGER AS churned,
           if(churned = 1, last_end_date, NULL) AS churn_date
    FROM (SELECT customer_id, max(end_date_clean) AS last_end_date,
                 (FROM judged_at) AS analysis_date
          FROM cleaned WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""
CHURN_LABELS = build_query(
    _LABELS, cleaned=SUBSCRIPTIONS_CLEAN, judged_at=ANALYSIS_DATE
)
CHURN_LABELS_AS_OF = build_query(
    _LABELS, cleaned=SUBSCRIPTIONS_CLEAN, judged_at=_PINNED_DATE
)

ACCEPTED_CUSTOMERS = f"""
    SELECT * FROM (SELECT DISTINCT * FROM ({CUSTOMERS_CLEAN}) WHERE customer_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
"""
_DIMENSION = """
    SELECT customers.*, coalesce(churned, 0) AS churned, churn_date
    FROM customers LEFT JOIN churn USING (customer_id)
"""
DIM_CUSTOMER = build_query(_DIMENSION, customers=ACCEPTED_CUSTOMERS, churn=CHURN_LABELS)

FACT_SUBSCRIPTIONS = f"""
    SELECT * REPLACE ({REPAIRED_END})
    FROM (SELECT DISTINCT * FROM ({SUBSCRIPTIONS_CLEAN})
          WHERE subscription_id IS NOT NULL AND customer_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY subscription_id) = 1
"""
FACT_PAYMENTS = f"""
    SELECT row_number() OVER (
               ORDER BY customer_id, payment_date_clean NULLS LAST, amount_clean NULLS LAST,
                        currency_clean, payment_method_clean, late_payment_flag_clean
           ) AS payment_id, *
    FROM ({PAYMENTS_CLEAN}) WHERE customer_id IS NOT NULL
"""
DAILY_USAGE_AGGREGATION = """
    SELECT customer_id, usage_date_clean,
           sum(logins_clean)::BIGINT AS logins_clean,
           sum(minutes_used_clean)::BIGINT AS minutes_used_clean,
           sum(core_features_used_clean)::BIGINT AS core_features_used_clean,
           max(is_mobile_user_clean) AS is_mobile_user_clean
    FROM records WHERE customer_id IS NOT NULL AND usage_date_clean IS NOT NULL GROUP BY ALL
"""
FACT_USAGE_DAILY = build_query(DAILY_USAGE_AGGREGATION, records=USAGE_CLEAN)

_SUBSCRIPTION_TOTALS = """
    SELECT customer_id,
           coalesce(bool_or(end_date_clean IS NULL OR end_date_clean >= (FROM judged_at)),
                    false)::INTEGER AS has_active_subscription,
           count(*) AS subscription_count, avg(monthly_fee_clean) AS avg_monthly_fee
    FROM subscriptions GROUP BY customer_id
"""
SUBSCRIPTION_FEATURES = build_query(
    _SUBSCRIPTION_TOTALS, subscriptions=FACT_SUBSCRIPTIONS, judged_at=ANALYSIS_DATE
)
PAYMENT_FEATURES = f"""
    SELECT customer_id, sum(amount_clean)::DECIMAL(20,2) AS total_payments_amount,
           count(*) AS payment_count,
           {ratio("count_if(late_payment_flag_clean = 'TRUE')", "count(*)")} AS late_payment_rate
    FROM ({FACT_PAYMENTS}) GROUP BY customer_id
"""
USAGE_FEATURES = f"""
    SELECT customer_id, count(*) AS usage_days_count,
           sum(minutes_used_clean)::BIGINT AS total_minutes_used,
           {ratio("sum(minutes_used_clean)", "count(*)", 20, 2)} AS avg_minutes_per_active_day,
           {ratio("count_if(is_mobile_user_clean = 'TRUE')", "count(*)")} AS mobile_user_share
    FROM ({FACT_USAGE_DAILY}) GROUP BY customer_id
"""


def _build_features_query(analysis_date_query: str, labels_query: str) -> str:
    return build_query(
        """
        SELECT customer_id, churned, churn_date, (FROM judged_at) AS analysis_date,
               coalesce(COLUMNS(* EXCLUDE (customer_id, churned, churn_date)), '0')
        FROM (SELECT *
              FROM (SELECT customer_id, churned, churn_date,
                           ((FROM judged_at) - signup_date_clean)::INTEGER AS tenure_days
                    FROM dimension)
              LEFT JOIN held USING (customer_id)
              LEFT JOIN paid USING (customer_id)
              LEFT JOIN used USING (customer_id))
        """,
        judged_at=analysis_date_query,
        dimension=build_query(
            _DIMENSION, customers=ACCEPTED_CUSTOMERS, churn=labels_query
        ),
        held=build_query(_SUBSCRIPTION_TOTALS, subscriptions=FACT_SUBSCRIPTIONS),
        paid=PAYMENT_FEATURES,
        used=USAGE_FEATURES,
    )


CUSTOMER_FEATURES = _build_features_query(ANALYSIS_DATE, CHURN_LABELS)
CUSTOMER_FEATURES_AS_OF = _build_features_query(_PINNED_DATE, CHURN_LABELS_AS_OF)

CHURN_METRICS = f"""count(*) AS customers, sum(churned)::BIGINT AS churned_customers,
    {ratio("sum(churned)", "count(*)")} AS churn_rate"""


def _build_churn_rate_query(segment_col: str) -> str:
    return f"""SELECT {segment_col}, {CHURN_METRICS} FROM ({DIM_CUSTOMER})
        GROUP BY 1 ORDER BY churn_rate DESC, 1"""


CHURN_RATE_BY_PLAN_TYPE = _build_churn_rate_query("plan_type_clean")
CHURN_RATE_BY_COUNTRY = _build_churn_rate_query("country_clean")
CHURN_RATE_BY_MARKETING_CHANNEL = _build_churn_rate_query("marketing_channel_clean")
MONTHLY_REVENUE = f"""
    SELECT {month("payment_date_clean")} AS month, sum(amount_clean)::DECIMAL(20,2) AS revenue,
           count(*) AS payment_count
    FROM ({FACT_PAYMENTS}) WHERE payment_date_clean IS NOT NULL GROUP BY 1 ORDER BY 1
"""
USAGE_SUMMARY = f"""
    SELECT {month("usage_date_clean")} AS month,
           sum(minutes_used_clean)::BIGINT AS total_minutes_used,
           count(DISTINCT customer_id) AS active_customers
    FROM ({FACT_USAGE_DAILY}) GROUP BY 1 ORDER BY 1
"""

STAGING = {
    "customers_clean": CUSTOMERS_CLEAN,
    "subscriptions_clean": SUBSCRIPTIONS_CLEAN,
    "payments_clean": PAYMENTS_CLEAN,
    "usage_clean": USAGE_CLEAN,
    "churn_labels_clean": CHURN_LABELS_CLEAN,
}
CORE = {
    "dim_customer": DIM_CUSTOMER,
    "fact_subscriptions": FACT_SUBSCRIPTIONS,
    "fact_payments": FACT_PAYMENTS,
    "fact_usage_daily": FACT_USAGE_DAILY,
}
KPIS = {
    "churn_rate_by_plan_type": CHURN_RATE_BY_PLAN_TYPE,
    "churn_rate_by_country": CHURN_RATE_BY_COUNTRY,
    "churn_rate_by_marketing_channel": CHURN_RATE_BY_MARKETING_CHANNEL,
    "monthly_revenue": MONTHLY_REVENUE,
    "usage_summary": USAGE_SUMMARY,
}
ANALYTICS = {
    "churn_labels": CHURN_LABELS,
    "customer_features": CUSTOMER_FEATURES,
    **KPIS,
}
_RAW = {
    name: f"FROM raw_{name}"
    for name in (view.removesuffix("_clean") for view in STAGING)
}


def build_row_counts_query(**layers: dict[str, str]) -> str:
    """Build a query that counts the rows of each table or view in the given layers."""
    return " UNION ALL ".join(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM ({query})"
        for layer, queries in layers.items()
        for name, query in queries.items()
    )


VIEW_ROW_COUNTS = build_row_counts_query(raw=_RAW, staging=STAGING)
ROW_COUNT_SUMMARY = f"""
    SELECT layer, table_name, row_count::VARCHAR AS row_count
    FROM ({build_row_counts_query(staging=STAGING, core=CORE, analytics=ANALYTICS)}) ORDER BY 1, 2
"""
