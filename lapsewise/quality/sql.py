"""DuckDB SQL for the data quality checks, metrics and audits."""

from __future__ import annotations

from lapsewise.functions.sql import day, build_query, trimmed
from lapsewise.plans import sql as plans

_FACTS = ("fact_payments", "fact_subscriptions", "fact_usage_daily")
_PRIMARY_KEYS = {
    "dim_customer": "customer_id",
    "fact_payments": "payment_id",
    "fact_subscriptions": "subscription_id",
    "fact_usage_daily": "customer_id, usage_date_clean",
    "churn_labels": "customer_id",
    "customer_features": "customer_id",
}
_NULL_CUSTOMER_ID = "customer_id IS NULL"
_NULL_SUBSCRIPTION_ID = "subscription_id IS NULL"
_INVERTED_DATE_RANGE = "start_date_clean > end_date_clean"
_ORPHANED = "customer_id NOT IN (SELECT customer_id FROM dim_customer)"


def _rows(table: str, condition: str = "true") -> str:
    return f"(SELECT count(*) FROM {table} WHERE {condition})"


def _count_duplicate_keys(table: str) -> str:
    return _rows(
        f"(SELECT count(*) AS held FROM {table} GROUP BY {_PRIMARY_KEYS[table]})",
        "held > 1",
    )


def _union_checks(*checks: tuple[str, str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS check_name, {value} AS value"
        for table, name, value in checks
    )


def _build_count_check(
    table: str, name: str, condition: str = "true"
) -> tuple[str, str, str]:
    return table, name, _rows(table, condition)


def _to_pass_fail_check(
    check: tuple[str, str, str], unit: str = "rows"
) -> tuple[str, str, str]:
    table, name, count = check
    return (
        table,
        name,
        f"coalesce('FAIL — ' || nullif({count}, 0) || ' {unit}', 'PASS')",
    )


def _build_report_query(layer: str, *checks: tuple[str, str, str]) -> str:
    return f"""SELECT '{layer}' AS layer, table_name, check_name, value AS result
        FROM ({_union_checks(*checks)})"""


_SIGNUP_RANGE_CHECK = """(
    SELECT if(bool_and(signup_date_clean BETWEEN '2015-01-01' AND '2026-08-01'), 'PASS',
              format('FAIL — range: {} to {}', min(signup_date_clean), max(signup_date_clean)))
    FROM customers_clean)"""
_INVERTED_DATES_CHECK = (
    "subscriptions_clean",
    "end_before_start (informational — fixed in core)",
    f"""{_rows("subscriptions_clean", _INVERTED_DATE_RANGE)}
        || ' rows with swapped dates (nulled in core.fact_subscriptions)'""",
)
_LOADED_VIEWS = {
    view: query for view, query in plans.STAGING.items() if view != "churn_labels_clean"
}

VALIDATE_STAGING = build_query(
    _build_report_query(
        "staging",
        *(
            _to_pass_fail_check(
                _build_count_check(view, "null_customer_id", _NULL_CUSTOMER_ID)
            )
            for view in _LOADED_VIEWS
        ),
        _to_pass_fail_check(
            _build_count_check(
                "subscriptions_clean", "null_subscription_id", _NULL_SUBSCRIPTION_ID
            )
        ),
        _to_pass_fail_check(
            _build_count_check("payments_clean", "negative_amounts", "amount_clean < 0")
        ),
        ("customers_clean", "signup_date_range", _SIGNUP_RANGE_CHECK),
        _INVERTED_DATES_CHECK,
    ),
    **_LOADED_VIEWS,
)
VALIDATE_CORE = build_query(
    _build_report_query(
        "core",
        *(
            _to_pass_fail_check(
                (table, "duplicate_pk", _count_duplicate_keys(table)), "dupes"
            )
            for table in plans.CORE
        ),
        *(
            _to_pass_fail_check(
                _build_count_check(fact, "orphan_customer_id", _ORPHANED), "orphans"
            )
            for fact in _FACTS
        ),
        _to_pass_fail_check(
            _build_count_check("dim_customer", "null_pk", _NULL_CUSTOMER_ID)
        ),
        _to_pass_fail_check(
            _build_count_check(
                "fact_subscriptions", "end_before_start", _INVERTED_DATE_RANGE
            )
        ),
    ),
    **plans.CORE,
)
_RETAINED_WITH_CHURN_DATE = "churn_date IS NOT NULL AND churned = 0"
_CHURNED_WITHOUT_DATE = "churn_date IS NULL AND churned = 1"
_DIM_CUSTOMER_MISMATCH = (
    "(customer_id, churned) NOT IN (SELECT customer_id, churned FROM dim_customer)"
)
VALIDATE_ANALYTICS = build_query(
    _build_report_query(
        "analytics",
        _to_pass_fail_check(
            ("churn_labels", "duplicate_pk", _count_duplicate_keys("churn_labels")),
            "dupes",
        ),
        _to_pass_fail_check(
            (
                "customer_features",
                "duplicate_pk",
                _count_duplicate_keys("customer_features"),
            ),
            "dupes",
        ),
        _to_pass_fail_check(
            _build_count_check(
                "churn_labels", "churned_values", "churned NOT IN (0, 1)"
            ),
            "invalid",
        ),
        _to_pass_fail_check(
            _build_count_check(
                "churn_labels", "churn_date_when_not_churned", _RETAINED_WITH_CHURN_DATE
            )
        ),
        _to_pass_fail_check(
            _build_count_check(
                "churn_labels", "churn_date_when_churned", _CHURNED_WITHOUT_DATE
            )
        ),
        _to_pass_fail_check(
            _build_count_check(
                "customer_features", "negative_tenure", "tenure_days < 0"
            )
        ),
        _to_pass_fail_check(
            _build_count_check(
                "customer_features", "churned_mismatch_with_dim", _DIM_CUSTOMER_MISMATCH
            ),
            "mismatches",
        ),
    ),
    dim_customer=plans.DIM_CUSTOMER,
    churn_labels=plans.CHURN_LABELS,
    customer_features=plans.CUSTOMER_FEATURES,
)
VALIDATION_SUITE = " UNION ALL ".join(
    f"FROM ({query})" for query in (VALIDATE_STAGING, VALIDATE_CORE, VALIDATE_ANALYTICS)
)

CORE_TABLE_CHECKS = build_query(
    _union_checks(
        *(
            _build_count_check(table, "row_count")
            for table in plans.CORE
            if table != "fact_usage_daily"
        ),
        *(
            _build_count_check(t, "null_customer_id", _NULL_CUSTOMER_ID)
            for t in plans.CORE
            if t != "fact_payments"
        ),
        *(_build_count_check(fact, "orphan_customer_id", _ORPHANED) for fact in _FACTS),
        (
            "dim_customer",
            "duplicate_customer_id",
            _count_duplicate_keys("dim_customer"),
        ),
        (
            "fact_payments",
            "duplicate_payment_id",
            _count_duplicate_keys("fact_payments"),
        ),
        (
            "fact_subscriptions",
            "duplicate_subscription_id",
            _count_duplicate_keys("fact_subscriptions"),
        ),
        (
            "fact_usage_daily",
            "duplicate_composite_key",
            _count_duplicate_keys("fact_usage_daily"),
        ),
        _build_count_check(
            "fact_subscriptions", "null_subscription_id", _NULL_SUBSCRIPTION_ID
        ),
        _build_count_check(
            "fact_subscriptions", "end_before_start", _INVERTED_DATE_RANGE
        ),
    ),
    **plans.CORE,
)
_CUSTOMER_GRAIN_TABLES = ("churn_labels", "customer_features")
ANALYTICS_TABLE_CHECKS = build_query(
    _union_checks(
        *(_build_count_check(table, "row_count") for table in plans.ANALYTICS),
        *(
            _build_count_check(table, "null_customer_id", _NULL_CUSTOMER_ID)
            for table in _CUSTOMER_GRAIN_TABLES
        ),
        *(
            (table, "duplicate_customer_id", _count_duplicate_keys(table))
            for table in _CUSTOMER_GRAIN_TABLES
        ),
        _build_count_check("customer_features", "negative_tenure", "tenure_days < 0"),
    ),
    **plans.ANALYTICS,
)
KPI_ROW_COUNTS = f"""
    SELECT table_name AS kpi, row_count AS rows FROM ({plans.build_row_counts_query(analytics=plans.KPIS)})
"""
CHURNED_DISTRIBUTION = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, churned, count(*) AS value FROM ({query}) GROUP BY ALL"
    for name, query in {**plans.CORE, **plans.ANALYTICS}.items()
    if name in ("dim_customer", *_CUSTOMER_GRAIN_TABLES)
)


def _min_max_check(view: str, name: str, column: str) -> tuple[str, str, str]:
    return view, name, f"(SELECT {name[:3]}({column}) FROM {view})"


_PROFILE_METRICS = (
    *(_build_count_check(view, "total_rows") for view in plans.STAGING),
    *(
        _build_count_check(view, "null_customer_id", _NULL_CUSTOMER_ID)
        for view in plans.STAGING
    ),
    _min_max_check("customers_clean", "min_signup", "signup_date_clean"),
    _min_max_check("customers_clean", "max_signup", "signup_date_clean"),
    _build_count_check("customers_clean", "null_age", "age_clean IS NULL"),
    _build_count_check(
        "customers_clean", "unknown_country", "country_clean = 'UNKNOWN'"
    ),
    _build_count_check(
        "subscriptions_clean", "null_subscription_id", _NULL_SUBSCRIPTION_ID
    ),
    _min_max_check("subscriptions_clean", "min_start", "start_date_clean"),
    _min_max_check("subscriptions_clean", "max_end", "end_date_clean"),
    _build_count_check(
        "subscriptions_clean", "null_end_date", "end_date_clean IS NULL"
    ),
    _min_max_check("payments_clean", "min_date", "payment_date_clean"),
    _min_max_check("payments_clean", "max_date", "payment_date_clean"),
    _build_count_check("payments_clean", "null_amount", "amount_clean IS NULL"),
    _min_max_check("usage_clean", "min_date", "usage_date_clean"),
    _min_max_check("usage_clean", "max_date", "usage_date_clean"),
    _build_count_check("usage_clean", "null_logins", "logins_clean IS NULL"),
    _min_max_check("churn_labels_clean", "min_churn_date", "churn_date_clean"),
    _min_max_check("churn_labels_clean", "max_churn_date", "churn_date_clean"),
    _build_count_check("churn_labels_clean", "null_flag", "churn_flag IS NULL"),
)
STAGING_PROFILE = build_query(
    _union_checks(
        *((view, name, f"{value}::VARCHAR") for view, name, value in _PROFILE_METRICS)
    ),
    **plans.STAGING,
)
STAGING_DISTRIBUTIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, {column}::VARCHAR AS category, count(*) AS value
        FROM ({query}) GROUP BY ALL"""
    for name, query, column in (
        ("status_dist", plans.SUBSCRIPTIONS_CLEAN, "status_clean"),
        ("late_flag_dist", plans.PAYMENTS_CLEAN, "late_payment_flag_clean"),
        ("mobile_dist", plans.USAGE_CLEAN, "is_mobile_user_clean"),
        ("churn_flag_dist", plans.CHURN_LABELS_CLEAN, "churn_flag"),
    )
)

# Each table's key values before rows with invalid keys are rejected; null if any key column is null.
_CANDIDATE_KEYS = {
    "dim_customer": "SELECT customer_id FROM customers_clean",
    "customer_features": "SELECT customer_id FROM customers_clean",
    "churn_labels": "SELECT DISTINCT customer_id FROM subscriptions_clean",
    "fact_subscriptions": (
        f"SELECT subscription_id FROM subscriptions_clean WHERE NOT {_NULL_CUSTOMER_ID}"
    ),
    "fact_payments": "SELECT payment_id FROM fact_payments",
    "fact_usage_daily": f"""SELECT customer_id || '/' || usage_date_clean FROM usage_clean
        WHERE NOT {_NULL_CUSTOMER_ID} GROUP BY customer_id, usage_date_clean""",
}
KEY_UNIQUENESS_CHECKS = build_query(
    " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, coalesce(sum(held), 0)::BIGINT AS row_count,
               coalesce(sum(held) FILTER (id IS NULL), 0)::BIGINT AS null_key_rows,
               count(id) FILTER (held > 1) AS duplicate_keys,
               null_key_rows + duplicate_keys = 0 AS accepted
        FROM (SELECT id, count(*) AS held FROM ({keys_query}) candidate(id) GROUP BY id)
        """ for table, keys_query in _CANDIDATE_KEYS.items()),
    fact_payments=plans.FACT_PAYMENTS,
    **_LOADED_VIEWS,
)

LABEL_RECONCILIATION = build_query(
    """
    SELECT CASE WHEN days IS NULL THEN 'absent' WHEN flags = 0 THEN 'unreadable'
                WHEN flags = 2 THEN 'conflicting' ELSE ['retained', 'churned'][flag + 1]
           END AS supplied,
           coalesce(['retained', 'churned'][churned + 1], 'absent') AS derived,
           count(*) AS customers,
           count(*) FILTER (list_contains(days, churn_date)) AS same_date_customers
    FROM notes FULL JOIN churn USING (customer_id) GROUP BY ALL
    """,
    churn=plans.CHURN_LABELS,
    notes=f"""
        SELECT customer_id, count(DISTINCT churn_flag) AS flags, max(churn_flag) AS flag,
               list(churn_date_clean) AS days
        FROM ({plans.CHURN_LABELS_CLEAN}) WHERE customer_id IS NOT NULL GROUP BY 1
    """,
)


def _row_outcomes_sql(
    table: str, view: str, null_key_expr: str, key: str | None, check_conflicts: bool
) -> str:
    is_conflict = (
        f"count(DISTINCT {view}) OVER (PARTITION BY {key}) > 1"
        if check_conflicts
        else "false"
    )
    is_duplicate = f"row_number() OVER (PARTITION BY {key}) > 1" if key else "false"
    return f"""
        SELECT '{table}' AS table_name, outcome, count(*) AS row_count
        FROM (SELECT 'missing_key' AS outcome FROM {view} WHERE {null_key_expr}
              UNION ALL
              SELECT if({is_conflict}, 'conflicting_key', if({is_duplicate}, 'merged', 'loaded'))
              FROM {view} WHERE NOT ({null_key_expr}))
        GROUP BY ALL
    """


RAW_ROW_OUTCOMES = build_query(
    " UNION ALL ".join(
        _row_outcomes_sql(
            table,
            view,
            null_key_expr,
            _PRIMARY_KEYS[table] if deduplicate else None,
            check_conflicts,
        )
        for table, view, null_key_expr, deduplicate, check_conflicts in (
            ("dim_customer", "customers_clean", _NULL_CUSTOMER_ID, True, True),
            (
                "fact_subscriptions",
                "subscriptions_clean",
                f"{_NULL_CUSTOMER_ID} OR {_NULL_SUBSCRIPTION_ID}",
                True,
                True,
            ),
            ("fact_payments", "payments_clean", _NULL_CUSTOMER_ID, False, False),
            (
                "fact_usage_daily",
                "usage_clean",
                f"{_NULL_CUSTOMER_ID} OR usage_date_clean IS NULL",
                True,
                False,
            ),
        )
    ),
    **_LOADED_VIEWS,
)

ORPHAN_CUSTOMERS = build_query(
    f"""
    SELECT id AS customer_id,
           if({_rows("customers_clean", "customer_id = id")} > 0, 'rejected', 'unknown') AS cause,
           {_rows("fact_subscriptions", "customer_id = id")} AS subscription_count,
           {_rows("fact_payments", "customer_id = id")} AS payment_count,
           {_rows("fact_usage_daily", "customer_id = id")} AS usage_days_count,
           coalesce((SELECT sum(amount_clean) FROM fact_payments WHERE customer_id = id),
                    0)::DECIMAL(20,2) AS total_payments_amount
    FROM (({" UNION ".join(f"SELECT customer_id FROM {fact}" for fact in _FACTS)})
          EXCEPT SELECT customer_id FROM dim_customer) orphans(id)
    """,
    customers_clean=plans.CUSTOMERS_CLEAN,
    **plans.CORE,
)
DUPLICATE_PAYMENTS = f"""
    SELECT customer_id, payment_date_clean, amount_clean, currency_clean, count(*) AS copies,
           (sum(amount_clean) - amount_clean)::DECIMAL(20,2) AS excess_amount,
           string_agg(DISTINCT payment_method_clean, ',' ORDER BY payment_method_clean) AS methods
    FROM ({plans.FACT_PAYMENTS}) WHERE payment_date_clean IS NOT NULL AND amount_clean IS NOT NULL
    GROUP BY 1, 2, 3, 4 HAVING copies > 1
"""


def _cells(**columns_by_export: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT 'raw_{export}' AS table_name, '{column}' AS column_name, {column} AS raw_value,
            ({plans.CLEANING_EXPRS[column]})::VARCHAR AS cleaned FROM raw_{export}"""
        for export, columns in columns_by_export.items()
        for column in columns.split()
    )


UNPARSED_VALUES = build_query(
    f"""
    SELECT table_name, column_name, raw_value, count(*) AS occurrences
    FROM cells WHERE cleaned IS NULL AND {trimmed("raw_value")} != '' GROUP BY ALL
    """,
    cells=_cells(
        customers="customer_id signup_date age",
        subscriptions="subscription_id customer_id start_date end_date renewal_count monthly_fee",
        payments="customer_id payment_date amount",
        usage="customer_id usage_date logins minutes_used core_features_used",
        churn_labels="customer_id churn_date churn_flag",
    ),
)
CATEGORY_MAPPING_AUDIT = build_query(
    f"""
    SELECT column_name, coalesce({trimmed("raw_value")}, '') AS spelling, cleaned AS category,
           count(*) AS occurrences,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name, cleaned) AS share_of_category
    FROM cells GROUP BY 1, 2, 3
    """,
    cells=_cells(
        customers="country marketing_channel plan_type is_student",
        subscriptions="status cancellation_reason",
        payments="currency payment_method late_payment_flag",
        usage="is_mobile_user",
    ),
)
DATE_FORMAT_AUDIT = build_query(
    f"""
    SELECT column_name,
           CASE WHEN coalesce({trimmed("raw_value")}, '') = '' THEN 'blank'
                WHEN {day("raw_value", "%Y-%m-%d")} IS NOT NULL THEN 'iso'
                WHEN by_day IS NULL THEN if(by_month IS NULL, 'unreadable', 'month_first')
                WHEN by_month IS NULL THEN 'day_first'
                ELSE if(by_day = by_month, 'either', 'ambiguous')
           END AS date_form,
           count(*) AS row_count, count(cleaned) AS parsed_count
    FROM (SELECT *, {day("raw_value", "%d/%m/%Y", "%d-%m-%Y")} AS by_day,
                 {day("raw_value", "%m/%d/%Y", "%m-%d-%Y")} AS by_month FROM cells)
    GROUP BY 1, 2
    """,
    cells=_cells(
        customers="signup_date",
        subscriptions="start_date end_date",
        payments="payment_date",
        usage="usage_date",
        churn_labels="churn_date",
    ),
)
SUBSCRIPTION_STATUS_AUDIT = f"""
    SELECT status_clean,
           CASE WHEN lapse <= 0 THEN 'running' WHEN lapse <= 30 THEN 'in_grace'
                WHEN lapse > 30 THEN 'lapsed' ELSE 'open_ended' END AS by_dates,
           count(*) AS subscriptions,
           coalesce(sum(monthly_fee_clean), 0)::DECIMAL(20,2) AS monthly_fees,
           status_clean || ' ' || by_dates
               IN ('active lapsed', 'cancelled open_ended', 'churned open_ended') AS contradicting
    FROM (SELECT *, ({plans.ANALYSIS_DATE}) - end_date_clean AS lapse
          FROM ({plans.FACT_SUBSCRIPTIONS}))
    GROUP BY 1, 2
"""
ID_FORMAT_AUDIT = build_query(
    f"""
    SELECT table_name, id_form, count(*) AS row_count,
           count(*) FILTER (number IS NULL) AS unreadable_rows,
           count(number) FILTER (number NOT IN (FROM exported)) AS unknown_customer_rows
    FROM (SELECT table_name, {plans.CLEANING_EXPRS["customer_id"]} AS number,
                 regexp_replace(coalesce(trim(customer_id, ' '), ''), '[0-9]+', '9', 'g') AS id_form
          FROM written)
    GROUP BY 1, 2
    """,
    exported=f"SELECT customer_id FROM ({plans.CUSTOMERS_CLEAN}) WHERE customer_id IS NOT NULL",
    written=" UNION ALL ".join(
        f"SELECT 'raw_{name}' AS table_name, customer_id FROM raw_{name}"
        for name in ("customers", "subscriptions", "payments", "usage", "churn_labels")
    ),
)
UNCOUNTED_REVENUE = rf"""
    SELECT CASE WHEN refund THEN 'refund' WHEN customer_id IS NULL THEN 'no_customer'
                WHEN payment_date_clean IS NULL THEN 'no_date'
                ELSE 'unreadable_amount' END AS cause,
           currency_clean, count(*) AS payment_count,
           sum(if(refund, -lenient, lenient))::DECIMAL(20,2) AS amount,
           count(*) - count(lenient) AS unknown_amounts
    FROM (SELECT {plans.PAYMENT_COLUMNS},
                 regexp_extract(amount, '^[^\d.,]*([\d.,]+([eE][+-]?\d\d?)?)\D*$', 1) AS written,
                 CASE WHEN written ~ '[1-9]\d?\d?,\d\d\d' THEN NULL
                      WHEN written ~ '[1-9]\d?\d?(,\d\d\d)+(\.\d*)?' THEN replace(written, ',', '')
                      WHEN written ~ '[1-9]\d?\d?(\.\d\d\d)+,\d+' THEN translate(written, ',.', '.')
                      WHEN written ~ '.*\d.*' THEN replace(written, ',', '.') END AS plain,
                 try_cast(try_cast(plain AS DECIMAL(38,20)) AS DECIMAL(10,2)) AS lenient,
                 contains(regexp_extract(amount, '^([^0-9]*)[0-9]', 1), '-') AS refund
          FROM raw_payments)
    WHERE customer_id IS NULL OR payment_date_clean IS NULL OR amount_clean IS NULL GROUP BY 1, 2
"""
_LABEL_DIFFERENCES = {
    "added": "a.customer_id IS NULL",
    "removed": "b.customer_id IS NULL",
    "unchanged": "a.analysis_date = b.analysis_date",
    **{
        f"changed_{column}": f"a.{column} IS DISTINCT FROM b.{column}"
        for column in ("analysis_date", "last_end_date", "churned", "churn_date")
    },
}
ANALYSIS_DATE_IMPACT = build_query(
    " UNION ALL ".join(
        f"""SELECT 'churn_labels' AS table_name, '{name}' AS difference, count(*) AS row_count
            FROM a FULL JOIN b USING (customer_id) WHERE {condition}"""
        for name, condition in _LABEL_DIFFERENCES.items()
    ),
    a=plans.CHURN_LABELS,
    b=plans.CHURN_LABELS_AS_OF,
)
