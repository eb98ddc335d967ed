"""DuckDB SQL reference queries for the feed jobs."""

from __future__ import annotations

from lapsewise.functions.sql import month, build_query
from lapsewise.plans import sql as plans

ACCEPTED_UPDATES = f"""
    FROM (SELECT DISTINCT update_id, exported_at, {plans.SUBSCRIPTION_COLUMNS}
          FROM subscription_updates)
    WHERE subscription_id IS NOT NULL AND customer_id IS NOT NULL
"""
ACCEPTED_PAYMENT_RECORDS = f"""
    FROM (SELECT DISTINCT record_id, exported_at, {plans.PAYMENT_COLUMNS} FROM payment_feed)
    WHERE customer_id IS NOT NULL
"""
LATEST_UPDATES = f"""
    SELECT * EXCLUDE (update_id, exported_at), update_id AS last_update_id FROM ({ACCEPTED_UPDATES})
    QUALIFY row_number() OVER (PARTITION BY subscription_id
                               ORDER BY exported_at DESC, update_id DESC) = 1
"""
_UPDATED_SUBSCRIPTIONS = f"""
    FROM ({LATEST_UPDATES}) UNION ALL BY NAME
    FROM ({plans.SUBSCRIPTIONS_CLEAN}) ANTI JOIN ({LATEST_UPDATES}) USING (subscription_id)
"""
_DEDUPLICATED_USAGE_FEED = (
    f"SELECT {plans.USAGE_COLUMNS} FROM (SELECT DISTINCT * FROM usage_feed)"
)

MERGED_SUBSCRIPTIONS = build_query(
    f"""
    SELECT * REPLACE ({plans.REPAIRED_END}) FROM winners
    UNION ALL BY NAME FROM stored ANTI JOIN winners USING (subscription_id)
    """,
    stored=plans.FACT_SUBSCRIPTIONS,
    winners=LATEST_UPDATES,
)
SUBSCRIPTION_HISTORY = build_query(
    """
    SELECT subscription_id, (row_number() OVER timeline)::INTEGER AS version, status_clean,
           monthly_fee_clean, end_date_clean, exported_at AS valid_from,
           lead(exported_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current
    FROM (SELECT * FROM states
          QUALIFY (status_clean, monthly_fee_clean, end_date_clean) IS DISTINCT FROM
                  lag((status_clean, monthly_fee_clean, end_date_clean))
                      OVER (PARTITION BY subscription_id ORDER BY exported_at NULLS FIRST))
    WINDOW timeline AS (PARTITION BY subscription_id ORDER BY exported_at NULLS FIRST)
    """,
    states=f"""
        FROM ({plans.FACT_SUBSCRIPTIONS}) UNION ALL BY NAME
        SELECT * REPLACE ({plans.REPAIRED_END}) FROM ({ACCEPTED_UPDATES})
        QUALIFY update_id = max(update_id) OVER (PARTITION BY subscription_id, exported_at)
    """,
)
LABEL_CHANGES = build_query(
    """
    SELECT customer_id,
           CASE WHEN earlier.customer_id IS NULL THEN 'added'
                WHEN later.customer_id IS NULL THEN 'removed'
                WHEN churn_date IS NULL THEN 'churned'
                ELSE if(new_churn_date IS NULL, 'retained', 'redated')
           END AS change,
           (FROM judged_at) AS analysis_date, churn_date AS old_churn_date, new_churn_date
    FROM earlier FULL JOIN later USING (customer_id)
    WHERE (earlier.customer_id, churn_date) IS DISTINCT FROM (later.customer_id, new_churn_date)
    """,
    earlier=plans.CHURN_LABELS,
    updated=_UPDATED_SUBSCRIPTIONS,
    judged_at="SELECT max(end_date_clean) FROM updated",
    later="""
        SELECT customer_id, if((FROM judged_at) - last_end > 30, last_end, NULL) AS new_churn_date
        FROM (SELECT customer_id, max(end_date_clean) AS last_end FROM updated GROUP BY 1)
        WHERE customer_id IS NOT NULL
    """,
)
MERGED_USAGE_DAYS = build_query(
    f"""
    SELECT days.*, if(stored.customer_id IS NULL, 'inserted', 'updated') AS action
    FROM ({plans.DAILY_USAGE_AGGREGATION}) days
    SEMI JOIN fed USING (customer_id, usage_date_clean)
    LEFT JOIN stored USING (customer_id, usage_date_clean)
    """,
    stored=plans.FACT_USAGE_DAILY,
    fed=_DEDUPLICATED_USAGE_FEED,
    records=f"FROM fed UNION ALL {plans.USAGE_CLEAN}",
)
APPENDED_PAYMENTS = f"""
    SELECT (SELECT count(*) FROM ({plans.FACT_PAYMENTS}))
               + row_number() OVER (ORDER BY record_id) AS payment_id, * EXCLUDE (exported_at)
    FROM ({ACCEPTED_PAYMENT_RECORDS})
"""
REFRESHED_ROW_COUNTS = build_query(
    plans.build_row_counts_query(
        core={
            **plans.CORE,
            "fact_subscriptions": MERGED_SUBSCRIPTIONS,
            "fact_payments": "FROM all_payments",
            "fact_usage_daily": "FROM all_days",
        },
        analytics={
            **plans.ANALYTICS,
            "churn_labels": "SELECT DISTINCT customer_id FROM updated WHERE customer_id NOT NULL",
            "monthly_revenue": f"""SELECT DISTINCT {month("payment_date_clean")} FROM all_payments
                WHERE payment_date_clean IS NOT NULL""",
            "usage_summary": f"SELECT DISTINCT {month('usage_date_clean')} FROM all_days",
        },
    ),
    updated=_UPDATED_SUBSCRIPTIONS,
    all_payments=f"FROM ({plans.FACT_PAYMENTS}) UNION ALL BY NAME FROM ({APPENDED_PAYMENTS})",
    all_days=build_query(
        plans.DAILY_USAGE_AGGREGATION,
        records=f"{_DEDUPLICATED_USAGE_FEED} UNION ALL {plans.USAGE_CLEAN}",
    ),
)
RECOVERED_USAGE_DAYS = build_query(
    f"""
    FROM ({plans.DAILY_USAGE_AGGREGATION})
    JOIN (SELECT customer_id, usage_date_clean, count(*) AS recovered_records
          FROM recovered GROUP BY 1, 2) USING (customer_id, usage_date_clean)
    """,
    recovered=rf"""
        SELECT * EXCLUDE (written)
               REPLACE (try_strptime(written, ['%m-%d-%Y', '%Y/%m/%d'])::DATE AS usage_date_clean)
        FROM (SELECT {plans.USAGE_COLUMNS}, trim(usage_date, ' ') AS written FROM raw_usage)
        WHERE usage_date_clean IS NULL AND NOT contains(written, '0000')
          AND written ~ '\d\d-\d\d-\d\d\d\d|\d\d\d\d/\d\d/\d\d'
    """,
    records=f"FROM recovered UNION ALL {plans.USAGE_CLEAN}",
)
