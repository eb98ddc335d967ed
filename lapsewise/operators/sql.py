"""DuckDB SQL equivalents of the cleaning rule preview jobs."""

from __future__ import annotations

from lapsewise.plans.sql import CLEANING_EXPRS, PAYMENTS_CLEAN, SUBSCRIPTIONS_CLEAN


def _build_preview_query(table: str, *columns: str) -> str:
    clean_exprs = (f"{CLEANING_EXPRS[column]} AS {column}_clean" for column in columns)
    return f"SELECT {', '.join(columns)}, {', '.join(clean_exprs)} FROM raw_{table}"


CLEAN_IDS = _build_preview_query("subscriptions", "subscription_id", "customer_id")
CLEAN_DATES = _build_preview_query("payments", "payment_date")
CLEAN_AMBIGUOUS_DATES = _build_preview_query("usage", "usage_date")
CLEAN_LABEL_DATES = _build_preview_query("churn_labels", "churn_date")
CLEAN_UNSIGNED_INTS = _build_preview_query("customers", "age")
CLEAN_FLOORED_INTS = _build_preview_query("subscriptions", "renewal_count")
CLEAN_ROUNDED_COUNTS = _build_preview_query(
    "usage", "logins", "minutes_used", "core_features_used"
)
CLEAN_AMOUNTS = _build_preview_query("payments", "amount")
CLEAN_MONEY = _build_preview_query("subscriptions", "monthly_fee")
NORMALIZE_COUNTRY = _build_preview_query("customers", "country")
NORMALIZE_CHANNEL = _build_preview_query("customers", "marketing_channel")
NORMALIZE_PLAN = _build_preview_query("customers", "plan_type")
NORMALIZE_STUDENT = _build_preview_query("customers", "is_student")
NORMALIZE_STATUS = _build_preview_query("subscriptions", "status")
NORMALIZE_CANCELLATION_REASON = _build_preview_query(
    "subscriptions", "cancellation_reason"
)
NORMALIZE_PAYMENT_METHOD = _build_preview_query("payments", "payment_method")
NORMALIZE_CURRENCY = _build_preview_query("payments", "currency")
NORMALIZE_TRISTATE = _build_preview_query("payments", "late_payment_flag")
NORMALIZE_CHURN_FLAG = _build_preview_query("churn_labels", "churn_flag")

REPAIR_DATE_RANGE = f"""
    SELECT subscription_id, start_date_clean, end_date_clean,
           if(end_date_clean < start_date_clean, NULL, end_date_clean) AS repaired_end
    FROM ({SUBSCRIPTIONS_CLEAN})
"""
ASSIGN_SURROGATE_KEY = f"""
    SELECT row_number() OVER (
               ORDER BY customer_id NULLS LAST, payment_date_clean NULLS LAST,
                        amount_clean NULLS LAST, currency_clean, payment_method_clean,
                        late_payment_flag_clean
           ) AS row_id, *
    FROM ({PAYMENTS_CLEAN})
"""
