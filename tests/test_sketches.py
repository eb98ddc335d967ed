"""Test that estimates stay within error bounds, even on data far exceeding sketch capacity."""

from __future__ import annotations

import pandas as pd
import pytest

from lapsewise.plans import sql
from lapsewise.sketches import jobs
from tests.support import rows, run_sql

GRAINS = {"day": "D", "month": "M", "quarter": "Q", "year": "Y"}


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory) -> str:
    """Write three months of usage for 150,000 IDs, with heavy hitters just above and below 1%."""
    source_dir = tmp_path_factory.mktemp("crowd")
    heavy_hitter_cases = (
        "WHEN id % 3 = 0 THEN 1 WHEN id % 61 = 0 THEN 2 WHEN id % 149 = 0 THEN 3"
    )
    spark.range(400_000).selectExpr(
        f"string(CASE {heavy_hitter_cases} ELSE pmod(hash(id), 150000) END) AS customer_id",
        "string(DATE '2025-11-15' + pmod(hash(id, 1), 75)) AS usage_date",
        "string(int(pow(pmod(hash(id, 2), 1000), 1.5))) AS minutes_used",
    ).toPandas().assign(
        logins="1", core_features_used="1", is_mobile_user="n"
    ).to_parquet(
        source_dir / "raw_usage.parquet"
    )
    attributes = ("signup_date", "age", "country", "marketing_channel", "is_student")
    pd.DataFrame({"customer_id": map(str, range(100_000)), "plan_type": "pro"}).assign(
        **dict.fromkeys(attributes, "")
    ).to_parquet(source_dir / "raw_customers.parquet")
    return str(source_dir)


@pytest.fixture(scope="module", params=["messy", "typical", "crowd"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def records(source) -> pd.DataFrame:
    query = f"""SELECT customer_id, usage_date_clean::TIMESTAMP AS day,
        date_trunc('month', day)::DATE AS month FROM ({sql.USAGE_CLEAN})
        WHERE customer_id IS NOT NULL AND day IS NOT NULL"""
    return run_sql(query, source).to_pandas()


def test_active_customers(spark, source, records):
    exact = {
        (grain, period.start_time.date()): (len(group), group.customer_id.nunique())
        for grain, freq in GRAINS.items()
        for period, group in records.groupby(records.day.dt.to_period(freq))
    }
    estimates = rows(jobs.approx_active_customers(spark, source))
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for grain, start, record_count, customer_count in estimates:
        assert record_count == exact[grain, start][0]
        assert customer_count == pytest.approx(exact[grain, start][1], rel=0.05)


def test_returning_customers(spark, source, records):
    active = records.groupby("month").customer_id.agg(set)
    month_offsets = {
        (a, b): (b.year - a.year) * 12 + b.month - a.month
        for a in active.index
        for b in active.index
    }
    estimates = rows(jobs.approx_returning_customers(spark, source))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*pair, offset) for pair, offset in month_offsets.items() if 1 <= offset <= 12
    )
    for month, later_month, _, estimate in estimates:
        intersection = active[month] & active[later_month]
        union = active[month] | active[later_month]
        assert estimate == pytest.approx(len(intersection), abs=0.05 * len(union))


def test_usage_quantiles(spark, source):
    query = f"""SELECT plan_type_clean AS plan, date_trunc('month', usage_date_clean)::DATE AS month,
        minutes_used_clean AS minutes FROM ({sql.FACT_USAGE_DAILY})
        JOIN ({sql.ACCEPTED_CUSTOMERS}) USING (customer_id) WHERE minutes IS NOT NULL"""
    groups = run_sql(query, source).to_pandas().groupby(["plan", "month"]).minutes
    estimates = rows(jobs.approx_usage_quantiles(spark, source))
    assert len(estimates) == groups.ngroups
    for plan, month, count, max_minutes, *quantiles in estimates:
        minutes = groups.get_group((plan, month))
        assert (count, max_minutes) == (len(minutes), minutes.max())
        for rank, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (minutes == value).any()
            assert (minutes < value).mean() <= rank + 0.005
            assert (minutes <= value).mean() >= rank - 0.005


def test_heavy_usage_accounts(spark, source, records):
    totals = records.groupby("month").size()
    counts = records.groupby(["month", "customer_id"]).size()
    shares = counts / totals
    heavy_hitters = rows(jobs.heavy_usage_accounts(spark, source))
    assert set(shares.index[shares >= 0.01]) <= {row[:2] for row in heavy_hitters}
    for month, customer_id, month_total, estimate in heavy_hitters:
        assert shares[month, customer_id] >= 0.005
        assert month_total == totals[month]
        assert estimate == pytest.approx(
            counts[month, customer_id], abs=0.005 * month_total
        )


@pytest.mark.parametrize(
    "job",
    [
        jobs.approx_active_customers,
        jobs.approx_returning_customers,
        jobs.approx_usage_quantiles,
        jobs.heavy_usage_accounts,
    ],
)
def test_empty_usage_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()
