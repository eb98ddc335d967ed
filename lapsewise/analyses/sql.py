"""Brute-force reference implementations of the analyses in DuckDB SQL."""

from __future__ import annotations

from lapsewise.functions.sql import month, build_query, ratio
from lapsewise.plans import sql as plans
from lapsewise.reports.sql import PROFILES, rounded_avg_fee

_ATTRIBUTES = (
    "plan_type_clean, country_clean, marketing_channel_clean, is_student_clean"
)
# The 95% quantiles of the chi-square distribution with 1 to 7 degrees of freedom.
_CRITICAL_VALUES = [
    3.841459,
    5.991465,
    7.814728,
    9.487729,
    11.070498,
    12.591587,
    14.067140,
]
_PERIODS = f"""
    SELECT *, start_date_clean AS opens, coalesce(end_date_clean, DATE '10000-01-01') AS ends
    FROM ({plans.FACT_SUBSCRIPTIONS}) WHERE opens IS NOT NULL
"""


def _sum_money_sql(amount_expr: str, condition: str = "true") -> str:
    return f"coalesce(sum({amount_expr}) FILTER ({condition}), 0)::DECIMAL(20,2)"


def _date_series_sql(start: str, end: str, step: str) -> str:
    return f"unnest(generate_series({start}, {end}, INTERVAL 1 {step}))::DATE"


_MONTH_ENDS = f"""
    FROM (SELECT last_day({_date_series_sql(month("min(opens)"), "(FROM judged_at)", "MONTH")})
                     AS month_end
          FROM periods)
    WHERE month_end <= (FROM judged_at)
"""

CHURN_RATE_CUBE = f"""
    SELECT coalesce(COLUMNS('_clean$'), 'ALL'), customers, churned_customers, churn_rate
    FROM (SELECT {_ATTRIBUTES}, {plans.CHURN_METRICS} FROM ({plans.DIM_CUSTOMER})
          GROUP BY CUBE ({_ATTRIBUTES}))
    WHERE customers > 0
"""


def _chi_square_sql(attribute: str) -> str:
    return f"""
        SELECT '{attribute}' AS attribute, count(*)::INTEGER AS segments,
               if(segments > 1, sum((lost - size * rate) ** 2 / nullif(size * rate, 0)
                                  + (lost - size * rate) ** 2 / nullif(size * (1 - rate), 0)),
                  NULL) AS chi_square,
               sqrt(chi_square / sum(size)) AS cramers_v,
               coalesce(chi_square > {_CRITICAL_VALUES}[segments - 1], false) AS significant
        FROM (SELECT count(*) AS size, sum(churned) AS lost,
                     (SELECT avg(churned) FROM dimension) AS rate
              FROM dimension GROUP BY {attribute})
    """


CHURN_SEGMENT_SIGNIFICANCE = build_query(
    " UNION ALL ".join(map(_chi_square_sql, _ATTRIBUTES.split(", "))),
    dimension=plans.DIM_CUSTOMER,
)
CHURN_BY_FEE_BAND = f"""
    SELECT band::INTEGER AS band, min(fee) AS min_fee, max(fee) AS max_fee, {plans.CHURN_METRICS}
    FROM (SELECT *, 1 + 10 * (rank() OVER (ORDER BY fee) - 1) // count(*) OVER () AS band
          FROM (SELECT churned, {rounded_avg_fee("fee_units")} AS fee FROM ({PROFILES})) WHERE fee > 0)
    GROUP BY 1
"""
GRACE_PERIOD_SENSITIVITY = build_query(
    " UNION ALL ".join(f"""
        SELECT {days} AS grace_days, count(*) AS customers,
               count(*) FILTER (lapse > {days}) AS churned_customers,
               count(*) FILTER (lapse > {days} AND active = 1) AS churned_but_active,
               {ratio("churned_customers", "greatest(customers, 1)")} AS churn_rate
        FROM lapses
        """ for days in (0, 7, 14, 30, 60, 90)),
    lapses=f"""
        SELECT has_active_subscription AS active, churn.analysis_date - last_end_date AS lapse
        FROM ({plans.CUSTOMER_FEATURES}) LEFT JOIN ({plans.CHURN_LABELS}) churn USING (customer_id)
    """,
)
MONTHLY_CHURN_HISTORY = build_query(
    """
    SELECT month_end, count(*) FILTER (lapse <= 0) AS active_customers,
           count(*) FILTER (lapse BETWEEN 1 AND 30) AS grace_customers,
           count(*) FILTER (lapse > 30) AS churned_customers,
           count(*) FILTER (lapse > 30 AND earlier <= 30) AS newly_churned,
           count(*) FILTER (lapse <= 30 AND earlier > 30) AS won_back
    FROM (SELECT *, lag(lapse, 1, 0) OVER (PARTITION BY customer_id ORDER BY month_end) AS earlier
          FROM (SELECT customer_id, month_end, month_end - max(ends) AS lapse
                FROM periods JOIN month_ends ON opens <= month_end GROUP BY 1, 2))
    GROUP BY 1
    """,
    periods=_PERIODS,
    judged_at=plans.ANALYSIS_DATE,
    month_ends=_MONTH_ENDS,
)
MRR_MOVEMENTS = build_query(
    f"""
    SELECT month_end, {_sum_money_sql("worth")} AS mrr,
           {_sum_money_sql("worth", "peak = 0")} AS new_mrr,
           {_sum_money_sql("worth", "earlier = 0 AND peak > 0")} AS reactivated_mrr,
           {_sum_money_sql("worth - earlier", "worth > earlier AND earlier > 0")} AS expansion_mrr,
           {_sum_money_sql("earlier - worth", "earlier > worth AND worth > 0")} AS contraction_mrr,
           {_sum_money_sql("earlier", "worth = 0")} AS lost_mrr
    FROM (SELECT *, coalesce(lag(worth) OVER months, 0) AS earlier,
                 coalesce(max(worth) OVER (months ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW),
                          0) AS peak
          FROM (SELECT customer_id, month_end,
                       {_sum_money_sql("monthly_fee_clean", "ends >= month_end")} AS worth
                FROM periods JOIN month_ends ON opens <= month_end GROUP BY 1, 2)
          WINDOW months AS (PARTITION BY customer_id ORDER BY month_end))
    GROUP BY 1
    """,
    periods=_PERIODS,
    judged_at=plans.ANALYSIS_DATE,
    month_ends=_MONTH_ENDS,
)
SUBSCRIPTION_SPELLS = build_query(
    """
    SELECT customer_id, (row_number() OVER spells)::INTEGER AS spell_number, spell_start, spell_end,
           subscription_count, (spell_start - lag(spell_end) OVER spells)::INTEGER AS days_away
    FROM (SELECT periods.customer_id, spell_start, count(*) AS subscription_count,
                 nullif(max(ends), DATE '10000-01-01') AS spell_end
          FROM periods ASOF JOIN openings
               ON periods.customer_id = openings.customer_id AND opens >= spell_start
          GROUP BY 1, 2)
    WINDOW spells AS (PARTITION BY customer_id ORDER BY spell_start)
    """,
    periods=_PERIODS,
    openings="""
        SELECT DISTINCT later.customer_id, later.opens AS spell_start
        FROM periods later ANTI JOIN periods earlier ON earlier.customer_id = later.customer_id
             AND earlier.opens < later.opens AND later.opens - earlier.ends <= 30
    """,
)
FIRST_STAYS = build_query(
    """
    SELECT customers.*, coalesce(today - spell_end > 30, false) AS ended,
           (if(ended, spell_end, today) - spell_start)::INTEGER AS duration_days
    FROM customers JOIN spells USING (customer_id) WHERE spell_number = 1 AND spell_start <= today
    """,
    customers=plans.ACCEPTED_CUSTOMERS,
    spells=f"SELECT *, ({plans.ANALYSIS_DATE}) AS today FROM ({SUBSCRIPTION_SPELLS})",
)
SURVIVAL_BY_PLAN = build_query(
    """
    SELECT *, product(1 - events / at_risk)
                  OVER (PARTITION BY plan_type_clean ORDER BY duration_days) AS survival
    FROM (SELECT plan_type_clean, step.duration_days, count(*) AS at_risk,
                 count(*) FILTER (ended AND stays.duration_days = step.duration_days) AS events
          FROM (SELECT DISTINCT plan_type_clean, duration_days FROM stays WHERE ended) step
          JOIN stays USING (plan_type_clean)
          WHERE stays.duration_days >= step.duration_days GROUP BY 1, 2)
    """,
    stays=FIRST_STAYS,
)

_MEMBER_MONTHS = f"""
    SELECT *, date_diff('month', cohort_month, month)::INTEGER AS months_since_signup
    FROM (SELECT customer_id, marketing_channel_clean AS channel,
                 {month("signup_date_clean")} AS cohort_month,
                 {_date_series_sql("cohort_month", f"({plans.ANALYSIS_DATE})", "MONTH")} AS month
          FROM ({plans.ACCEPTED_CUSTOMERS}))
"""
COHORT_RETENTION = build_query(
    f"""
    SELECT cohort_month, months_since_signup, count(*) AS cohort_size,
           count(used.month) AS active_customers,
           {ratio("active_customers", "cohort_size")} AS retention_rate
    FROM members LEFT JOIN used USING (customer_id, month) GROUP BY 1, 2
    """,
    members=_MEMBER_MONTHS,
    used=f"""SELECT DISTINCT customer_id, {month("usage_date_clean")} AS month
        FROM ({plans.FACT_USAGE_DAILY})""",
)
COHORT_LIFETIME_VALUE = build_query(
    f"""
    SELECT *, sum(revenue) OVER (PARTITION BY channel, cohort_month ORDER BY months_since_signup)
                  ::DECIMAL(20,2) AS cumulative_revenue,
           {ratio("cumulative_revenue", "cohort_size", 20, 2)} AS value_per_customer
    FROM (SELECT channel, cohort_month, months_since_signup,
                 count(DISTINCT customer_id) AS cohort_size, {_sum_money_sql("amount_clean")} AS revenue
          FROM members LEFT JOIN paid USING (customer_id, month) GROUP BY 1, 2, 3)
    """,
    members=_MEMBER_MONTHS,
    paid=f"SELECT *, {month('payment_date_clean')} AS month FROM ({plans.FACT_PAYMENTS})",
)

ROLLING_ACTIVE_CUSTOMERS = build_query(
    f"""
    SELECT usage_date, count(DISTINCT customer_id) FILTER (age < 1) AS active_1d,
           count(DISTINCT customer_id) FILTER (age < 7) AS active_7d,
           count(DISTINCT customer_id) AS active_30d,
           {ratio("active_1d", "active_30d")} AS stickiness
    FROM (SELECT {_date_series_sql("min(usage_date_clean)", "max(usage_date_clean)", "DAY")} AS usage_date
          FROM used)
    LEFT JOIN (SELECT *, unnest(range(30))::INTEGER AS age FROM used)
         ON usage_date = usage_date_clean + age
    GROUP BY 1
    """,
    used=plans.FACT_USAGE_DAILY,
)
_SAME_WEEKDAYS = ", ".join(
    f"lag(observed, {7 * weeks}, 0) OVER days" for weeks in range(1, 8)
)
USAGE_DIPS = build_query(
    """
    SELECT country_clean, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days,
           sum(observed)::BIGINT AS observed_customer_days,
           sum(expected)::BIGINT AS expected_customer_days
    FROM (SELECT *, count(*) FILTER (NOT low) OVER (PARTITION BY country_clean ORDER BY day) AS run
          FROM judged)
    WHERE low GROUP BY country_clean, run
    """,
    used=f"""
        SELECT customer_id, country_clean, usage_date_clean AS day
        FROM ({plans.FACT_USAGE_DAILY}) JOIN ({plans.ACCEPTED_CUSTOMERS}) USING (customer_id)
    """,
    counts=f"""
        SELECT country_clean, day, count(customer_id) AS observed
        FROM (SELECT country_clean,
                     {_date_series_sql("min(day)", f"({plans.ANALYSIS_DATE})", "DAY")} AS day
              FROM used GROUP BY 1)
        LEFT JOIN used USING (country_clean, day) GROUP BY 1, 2
    """,
    judged=f"""
        SELECT *, list_median([{_SAME_WEEKDAYS}]) AS expected, observed < expected / 2 AS low
        FROM counts WINDOW days AS (PARTITION BY country_clean ORDER BY day)
    """,
)
USAGE_BEFORE_CHURN = build_query(
    f"""
    SELECT plan_type_clean, weeks_before, count(DISTINCT weeks.customer_id) AS customers,
           count(DISTINCT used.customer_id) AS active_customers,
           count(used.customer_id) AS usage_days,
           coalesce(sum(minutes_used_clean), 0)::BIGINT AS total_minutes,
           {ratio("total_minutes", "customers", 20, 2)} AS avg_minutes
    FROM weeks LEFT JOIN used ON used.customer_id = weeks.customer_id
         AND churn_date - usage_date_clean BETWEEN 7 * weeks_before - 7 AND 7 * weeks_before - 1
    GROUP BY 1, 2
    """,
    weeks=f"""SELECT *, unnest(range(1, 13))::INTEGER AS weeks_before
        FROM ({plans.DIM_CUSTOMER}) WHERE churned = 1""",
    used=plans.FACT_USAGE_DAILY,
)

_BY_METHOD = ", ".join(
    f"""{_sum_money_sql("amount_clean", f"payment_method_clean = '{method}'")} AS {method}_revenue"""
    for method in ("credit_card", "paypal", "bank_transfer", "other", "unknown")
)
REVENUE_BY_CURRENCY = f"""
    SELECT {month("payment_date_clean")} AS month, currency_clean, count(*) AS payment_count,
           {_sum_money_sql("amount_clean")} AS revenue, {_BY_METHOD},
           {_sum_money_sql("amount_clean", "late_payment_flag_clean = 'TRUE'")} AS late_revenue
    FROM ({plans.FACT_PAYMENTS}) WHERE payment_date_clean IS NOT NULL GROUP BY 1, 2
"""
MATCH_PAYMENTS_TO_SUBSCRIPTIONS = build_query(
    """
    SELECT payment_id, paid.customer_id,
           CASE WHEN payment_date_clean IS NULL THEN 'undated' WHEN opens IS NULL THEN 'none'
                ELSE if(ends >= payment_date_clean, 'covered', 'after_end') END AS match_kind,
           subscription_id, (amount_clean - monthly_fee_clean)::DECIMAL(11,2) AS fee_difference
    FROM paid LEFT JOIN periods
         ON paid.customer_id = periods.customer_id AND opens <= payment_date_clean
    QUALIFY row_number() OVER (
        PARTITION BY payment_id
        ORDER BY match_kind = 'covered' DESC, if(match_kind = 'covered', opens, ends) DESC,
                 subscription_id DESC) = 1
    """,
    paid=plans.FACT_PAYMENTS,
    periods=_PERIODS,
)

_VARIABLES = (
    "churned tenure_days has_active_subscription subscription_count avg_monthly_fee "
    "total_payments_amount payment_count late_payment_rate usage_days_count total_minutes_used "
    "avg_minutes_per_active_day mobile_user_share"
).split()
FEATURE_CORRELATIONS = build_query(
    f"""
    SELECT feature_a, feature_b, nullif(corr(a.value, b.value), 'NaN') AS pearson,
           nullif(corr(a.mean_rank, b.mean_rank), 'NaN') AS spearman
    FROM unnest({_VARIABLES}) one(feature_a)
    JOIN unnest({_VARIABLES}) other(feature_b) ON feature_a < feature_b
    LEFT JOIN ranked a ON a.name = feature_a
    LEFT JOIN ranked b ON b.name = feature_b AND a.customer_id = b.customer_id
    GROUP BY 1, 2
    """,
    profiles=PROFILES,
    ranked=" UNION ALL ".join(
        f"""SELECT customer_id, '{name}' AS name, {name}::DOUBLE AS value,
            rank() OVER (ORDER BY {sort_key}) + (count(*) OVER (PARTITION BY {sort_key}) - 1) / 2
            AS mean_rank FROM profiles"""
        for name, sort_key in (
            (n, n.replace("avg_monthly_fee", "fee_units")) for n in _VARIABLES
        )
    ),
)


def _snapshot_sql(cutoff: str) -> str:
    def customer_subquery(aggregate: str, table: str, condition: str = "true") -> str:
        predicate = f"customer_id = c.customer_id AND {condition}"
        return f"(SELECT {aggregate} FROM {table} WHERE {predicate})"

    def in_day_range(column: str, start_offset: int, end_offset: int) -> str:
        return f"{column} - DATE '{cutoff}' BETWEEN {start_offset} AND {end_offset}"

    active_at_cutoff = f"DATE '{cutoff}' BETWEEN opens AND ends"
    overlaps_lapse_window = (
        f"opens <= DATE '{cutoff}' + 120 AND ends >= DATE '{cutoff}' + 90"
    )
    late_rate = ratio(
        "count(*) FILTER (late_payment_flag_clean = 'TRUE')", "greatest(count(*), 1)"
    )
    total_minutes = "coalesce(sum(minutes_used_clean), 0)::BIGINT"
    return f"""
        SELECT DATE '{cutoff}' AS cutoff, customer_id,
            coalesce(DATE '{cutoff}' - signup_date_clean, 0)::INTEGER AS tenure_days,
            {customer_subquery(_sum_money_sql("monthly_fee_clean"), "periods", active_at_cutoff)} AS monthly_fee,
            {customer_subquery(late_rate, "paid", f"payment_date_clean <= '{cutoff}'")} AS late_payment_rate,
            {customer_subquery(_sum_money_sql("amount_clean"), "paid", in_day_range("payment_date_clean", -89, 0))} AS paid_90d,
            {customer_subquery("count(*)", "used", in_day_range("usage_date_clean", -89, 0))} AS usage_days_90d,
            {customer_subquery("count(*)", "used", in_day_range("usage_date_clean", -29, 0))} AS usage_days_30d,
            {customer_subquery(total_minutes, "used", in_day_range("usage_date_clean", -29, 0))} AS minutes_30d,
            ({customer_subquery("count(*)", "periods", overlaps_lapse_window)} = 0)::INTEGER AS lapsed,
            {customer_subquery(_sum_money_sql("amount_clean"), "paid", in_day_range("payment_date_clean", 1, 120))} AS paid_next
        FROM customers c WHERE {customer_subquery("count(*)", "periods", active_at_cutoff)} > 0
    """


CUSTOMER_SNAPSHOTS = build_query(
    " UNION ALL ".join(map(_snapshot_sql, ("2025-07-01", "2026-01-01"))),
    customers=plans.ACCEPTED_CUSTOMERS,
    periods=_PERIODS,
    paid=plans.FACT_PAYMENTS,
    used=plans.FACT_USAGE_DAILY,
)
_SNAPSHOT_FEATURES = (
    "tenure_days monthly_fee late_payment_rate paid_90d usage_days_90d usage_days_30d minutes_30d"
).split()
FEATURE_DRIFT = build_query(
    """
    SELECT feature, avg(value) FILTER (early) AS earlier_mean,
           avg(value) FILTER (NOT early) AS later_mean, max(abs(gap)) AS distance,
           distance > 1.358 * sqrt(1 / count_if(early) + 1 / count_if(NOT early)) AS significant
    FROM (SELECT *, sum(early) OVER so_far / sum(early) OVER everyone
                  - sum(NOT early) OVER so_far / sum(NOT early) OVER everyone AS gap
          FROM cells
          WINDOW everyone AS (PARTITION BY feature),
                 so_far AS (PARTITION BY feature ORDER BY value))
    GROUP BY 1 HAVING count(DISTINCT early) = 2
    """,
    snapshots=CUSTOMER_SNAPSHOTS,
    cells=" UNION ALL ".join(
        f"""SELECT '{name}' AS feature, {name}::DOUBLE AS value, cutoff = '2025-07-01' AS early
            FROM snapshots"""
        for name in _SNAPSHOT_FEATURES
    ),
)

NET_REVENUE_RETENTION = build_query(
    f"""
    SELECT now.month_end, {_sum_money_sql("earlier.worth")} AS starting_mrr,
           {_sum_money_sql("least(earlier.worth, now.worth)")} AS gross_retained_mrr,
           {_sum_money_sql("now.worth")} AS net_retained_mrr,
           {ratio("gross_retained_mrr", "starting_mrr")} AS gross_retention,
           {ratio("net_retained_mrr", "starting_mrr", 24, 4)} AS net_retention
    FROM worths earlier JOIN worths now ON now.customer_id = earlier.customer_id
         AND now.month_end = last_day(earlier.month_end + INTERVAL 12 MONTHS)
    WHERE earlier.worth > 0 GROUP BY 1
    """,
    periods=_PERIODS,
    judged_at=plans.ANALYSIS_DATE,
    month_ends=_MONTH_ENDS,
    worths=f"""
        SELECT customer_id, month_end, {_sum_money_sql("monthly_fee_clean", "ends >= month_end")} AS worth
        FROM periods JOIN month_ends ON opens <= month_end GROUP BY 1, 2
    """,
)
ONBOARDING_ACTIVATION = build_query(
    f"""
    SELECT CASE WHEN days = 0 THEN 'idle' WHEN days < 4 THEN 'light' WHEN days < 10 THEN 'regular'
                ELSE 'heavy' END AS early_engagement,
           count(*) AS customers, count(*) FILTER (stayed) AS stayed_customers,
           {ratio("stayed_customers", "customers")} AS stay_rate
    FROM (SELECT coalesce(spell_end - spell_start >= 180, true) AS stayed,
                 (SELECT count(*) FROM used WHERE customer_id = spells.customer_id
                  AND usage_date_clean - spell_start BETWEEN 0 AND 29) AS days
          FROM spells WHERE spell_number = 1 AND ({plans.ANALYSIS_DATE}) - spell_start >= 210)
    GROUP BY 1
    """,
    spells=SUBSCRIPTION_SPELLS,
    used=plans.FACT_USAGE_DAILY,
)
CUSTOMERS_IN_GRACE = build_query(
    """
    SELECT customer_id, plan_type_clean AS plan, last_end_date,
           (last_end_date + 30 - analysis_date)::INTEGER AS days_left,
           EXISTS (FROM held WHERE customer_id = labels.customer_id AND end_date_clean IS NULL)
               AS has_open_subscription,
           monthly_fee_clean AS monthly_fee, cancellation_reason_clean AS reason,
           (SELECT max(usage_date_clean) FROM used WHERE customer_id = labels.customer_id
            AND usage_date_clean <= analysis_date) AS last_usage_date
    FROM labels JOIN customers USING (customer_id) LEFT JOIN latest USING (customer_id)
    WHERE analysis_date - last_end_date BETWEEN 1 AND 30
    """,
    labels=plans.CHURN_LABELS,
    customers=plans.ACCEPTED_CUSTOMERS,
    used=plans.FACT_USAGE_DAILY,
    held=plans.FACT_SUBSCRIPTIONS,
    latest="""SELECT DISTINCT ON (customer_id) * FROM held WHERE end_date_clean IS NOT NULL
        ORDER BY end_date_clean DESC, subscription_id DESC""",
)
WIN_BACK_RATES = build_query(
    f"""
    SELECT reason, within_days, count(*) AS ended_spells,
           count(*) FILTER (returned - spell_end <= within_days) AS won_back,
           {ratio("won_back", "ended_spells")} AS win_back_rate
    FROM (SELECT spell_end, unnest([90, 180, 365]) AS within_days,
                 (SELECT min(start_date_clean) FROM held WHERE customer_id = spells.customer_id
                  AND start_date_clean > spell_end) AS returned,
                 (SELECT arg_max(cancellation_reason_clean, subscription_id) FROM held
                  WHERE customer_id = spells.customer_id AND end_date_clean = spell_end) AS reason
          FROM spells)
    WHERE ({plans.ANALYSIS_DATE}) - spell_end >= within_days GROUP BY 1, 2
    """,
    spells=SUBSCRIPTION_SPELLS,
    held=plans.FACT_SUBSCRIPTIONS,
)

_SUBSCRIPTIONS_HELD_DAILY = f"""
    SELECT customer_id, day, count(*) AS held
    FROM (SELECT customer_id, {_date_series_sql("opens", "least(ends, today)", "DAY")} AS day
          FROM (SELECT *, ({plans.ANALYSIS_DATE}) AS today FROM ({_PERIODS})) WHERE opens <= today)
    GROUP BY 1, 2
"""
OVERLAPPING_SUBSCRIPTIONS = f"""
    SELECT customer_id, min(day) AS first_overlap_day, max(day) AS last_overlap_day,
           count(*) AS overlap_days, max(held) AS peak_subscriptions
    FROM ({_SUBSCRIPTIONS_HELD_DAILY}) WHERE held > 1 GROUP BY 1
"""
BILLING_GAPS = build_query(
    f"""
    SELECT month_end, count(*) AS subscribers, count(*) - count(paid.month_end) AS unbilled,
           {ratio("unbilled", "subscribers")} AS unbilled_rate
    FROM whole_months LEFT JOIN paid USING (customer_id, month_end) GROUP BY 1
    """,
    whole_months=f"""SELECT customer_id, last_day(day) AS month_end
        FROM ({_SUBSCRIPTIONS_HELD_DAILY}) GROUP BY 1, 2 HAVING count(*) = dayofmonth(month_end)""",
    paid=f"""SELECT DISTINCT customer_id, last_day(payment_date_clean) AS month_end
        FROM ({plans.FACT_PAYMENTS})""",
)
USAGE_BY_SUBSCRIPTION_STATE = build_query(
    f"""
    SELECT {month("usage_date_clean")} AS month,
           CASE WHEN lapse <= 0 THEN 'subscribed' WHEN lapse <= 30 THEN 'in_grace'
                WHEN lapse > 30 THEN 'lapsed' ELSE 'not_yet_subscribed' END AS state,
           count(DISTINCT customer_id) AS customers, count(*) AS usage_days,
           coalesce(sum(minutes_used_clean), 0)::BIGINT AS total_minutes
    FROM (SELECT *, usage_date_clean - (SELECT max(ends) FROM periods
                    WHERE customer_id = used.customer_id AND opens <= usage_date_clean) AS lapse
          FROM used)
    GROUP BY 1, 2
    """,
    periods=_PERIODS,
    used=plans.FACT_USAGE_DAILY,
)
