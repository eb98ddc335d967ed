"""Tests for parsers, vocabularies and exact arithmetic. All malformed values are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lapsewise.functions import dates, decimals, parsing, statistics, vocabularies
from lapsewise.operators.cleansing import clean_columns
from lapsewise.operators.frames import create_local_df
from tests.support import utc_timestamp, rows, setting

FEBRUARY_3 = date(2024, 2, 3)
JANUARY_13 = date(2024, 1, 13)

# Rule name -> (rule, expected value for blanks, {input: expected}). Malformed inputs are synthetic.
CASES = {
    "id": (
        parsing.parse_id,
        None,
        {
            "CUST-007": 7,
            "-5": 5,
            "12.0": 120,
            "n/a": None,
            "１２": None,
            "0" * 40 + "3": 3,
            str(2**63 - 1): 2**63 - 1,
            str(2**63): None,
        },
    ),
    "date": (
        parsing.parse_date,
        None,
        {
            **dict.fromkeys(("2024-02-03", " 03-02-2024", "03/02/2024  "), FEBRUARY_3),
            "29/02/2024": date(2024, 2, 29),
            "01/01/0001": date.min,
            "9999-12-31": date.max,
            "1582-10-10": date(1582, 10, 10),
            **dict.fromkeys(
                ("2024/02/03", "3/2/2024", "2024-2-3", "2024", "03-02/2024")
            ),
            **dict.fromkeys(("31/02/2024", "12-25-2024", "01/13/2024", "0000-01-01")),
            **dict.fromkeys(("2024-02-03\n", "\t2024-02-03", "2024-02-03 10:00:00")),
        },
    ),
    "usage date": (
        parsing.parse_usage_date,
        None,
        {
            "13/01/2024": JANUARY_13,
            "01/13/2024": JANUARY_13,
            "03/02/2024": FEBRUARY_3,
            **dict.fromkeys(("13/13/2024", "01-13-2024", "02/30/2024")),
        },
    ),
    "label date": (
        parsing.parse_label_date,
        None,
        {"03-02-2024": FEBRUARY_3, "2024-02-03": FEBRUARY_3, "03/02/2024": None},
    ),
    "unsigned int": (
        parsing.parse_unsigned_int,
        None,
        {
            " 34 ": 34,
            "999": 999,
            **dict.fromkeys(("27.0", "-3", "12\n", "12\t", "2147483648")),
        },
    ),
    "floored int": (
        parsing.parse_floored_int,
        None,
        {"3": 3, "-1": 0, **dict.fromkeys(("+2", "2.0", "x", "-2147483649"))},
    ),
    "rounded count": (
        parsing.parse_rounded_count,
        None,
        {
            "7": 7,
            "007": 7,
            "2.5": 3,
            "2.49": 2,
            "0.4" + "9" * 60: 0,
            "2147483647.4": 2**31 - 1,
            **dict.fromkeys(("-1", ".5", "5.", "1e3", "2147483647.5", "9" * 60)),
        },
    ),
    "amount": (
        parsing.parse_amount,
        None,
        {
            "20.005": Decimal("20.01"),
            "0": Decimal(0),
            **dict.fromkeys(
                ("-5", "$9.99", "9,99", "123456789", "99999999.995", "NaN")
            ),
        },
    ),
    "money": (
        parsing.parse_money,
        None,
        {
            "€19,99": Decimal("19.99"),
            "30 USD": Decimal(30),
            "-15": Decimal(15),
            "1,234": Decimal("1.23"),
            **dict.fromkeys(("1,234.56", "free", "ca. 9.99")),
        },
    ),
    "country": (
        vocabularies.COUNTRY,
        "UNKNOWN",
        {" Germany ": "DE", "united kingdom": "UK", "GB": "OTHER", "de\t": "OTHER"},
    ),
    "channel": (
        vocabularies.CHANNEL,
        "unknown",
        {
            "Insta": "instagram",
            "instagram": "other",
            "google ads": "other",
            "unkwn": "unknown",
        },
    ),
    "plan": (vocabularies.PLAN, "unknown", {"PRO": "pro", "premium": "unknown"}),
    "status": (
        vocabularies.STATUS,
        "unknown",
        {"Cancelled": "cancelled", "canceled": "other"},
    ),
    "reason": (
        vocabularies.CANCELLATION_REASON,
        "unknown",
        {
            "Too Expensive": "high_price",
            "N/A": "unknown",
            "unknown": "other",
            "moved": "other",
        },
    ),
    "method": (
        vocabularies.PAYMENT_METHOD,
        "unknown",
        {"CC": "credit_card", "Bank Transfer": "bank_transfer", "crypto": "other"},
    ),
    "currency": (
        vocabularies.currency_code,
        "UNKNOWN",
        {" usd ": "USD", "zł": "ZŁ", "€": "€"},
    ),
    "student": (
        vocabularies.STUDENT,
        "unknown",
        {"Y": "student", "FALSE": "not_student", "t": "unknown"},
    ),
    "tristate": (
        vocabularies.TRISTATE,
        "UNKNOWN",
        {"T": "TRUE", "no": "FALSE", "1.0": "UNKNOWN"},
    ),
    "churn flag": (
        vocabularies.CHURN_FLAG,
        None,
        {"yes": 1, " n": 0, "Yes": None, "t": None},
    ),
}


def cleaned(spark, rule, raw_values) -> dict:
    raw_df = create_local_df(
        spark, [(text,) for text in raw_values], "text string"
    ).repartition(1)
    return dict(rows(clean_columns(raw_df, rule, {"text": "value"})))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", CASES)
def test_rule_returns_expected_values(spark, name, ansi):
    rule, default, cases = CASES[name]
    expected = {**cases, None: default, "": default, "  ": default}
    with setting(spark, {"spark.sql.ansi.enabled": ansi}):
        assert cleaned(spark, rule, expected) == expected


@pytest.mark.parametrize(
    ("rule", "impossible"),
    [
        (parsing.parse_id, "9" * 20),
        (parsing.parse_date, "31/02/2024"),
        (parsing.parse_usage_date, "13/13/2024"),
        (parsing.parse_rounded_count, "99999999999"),
        (parsing.parse_money, "123456789"),
    ],
)
def test_strict_parsing_raises_only_on_well_formed_out_of_range_values(
    spark, rule, impossible
):
    def parse_strict(text):
        return rule(text, strict=True)

    assert cleaned(spark, parse_strict, ["n/a", None]) == {"n/a": None, None: None}
    with pytest.raises(PySparkException, match=impossible):
        create_local_df(spark, [(impossible,)], "text string").select(
            parse_strict(F.col("text"))
        ).collect()


def test_slash_dates_are_month_first_only_if_second_field_exceeds_12(spark):
    def get_expected_date(first: int, second: int) -> date | None:
        day, month = (second, first) if first <= 12 < second else (first, second)
        try:
            return date(2024, month, day)
        except ValueError:
            return None

    cases = {
        f"{a:02d}/{b:02d}/2024": get_expected_date(a, b)
        for a in range(40)
        for b in range(40)
    }
    assert cleaned(spark, parsing.parse_usage_date, cases) == cases


@pytest.mark.parametrize(
    ("is_readable", "parse"),
    [
        (parsing.is_id, parsing.parse_id),
        (parsing.is_usage_date, parsing.parse_usage_date),
    ],
)
def test_key_validity_checks_agree_with_parsers(spark, is_readable, parse):
    ids = [
        f"{prefix}{n}"
        for prefix in ("", "ID-000")
        for n in (0, 10**18, 2**63 - 1, 2**63)
    ]
    raw_dates = [
        template.format(first, second, year)
        for template in (
            "{:02}/{:02}/{}",
            "{:02}-{:02}-{}",
            " {2}-{0:02}-{1:02}",
            "{:02}-{:02}/{}",
        )
        for first in range(33)
        for second in range(33)
        for year in ("0000", "1900", "2024")
    ]
    raw_values = [
        None,
        "",
        "n/a",
        "no digit in this long text",
        "１２",
        "2024-01-01\n",
        *ids,
        *raw_dates,
    ]
    expected = {
        text: value is not None
        for text, value in cleaned(spark, parse, raw_values).items()
    }
    assert cleaned(spark, is_readable, raw_values) == expected


def test_percentages_round_half_away_from_zero_exactly(spark):
    numerators = (*range(-30, 90), 10**6, 10**6 - 1)
    pairs = [(n, d) for d in (*range(1, 90), 2 * 10**9) for n in numerators]
    result = create_local_df(spark, pairs, "n bigint, d bigint").select(
        "n", "d", decimals.percent("n", "d", "decimal(22,1)")
    )
    for n, d, percentage in rows(result):
        tenths = int(abs(Fraction(1000 * n, d)) + Fraction(1, 2))
        assert percentage * 10 == (tenths if n > 0 else -tenths)


def test_mean_of_quotients_rounds_half_up_with_repeating_decimals(spark):
    fees_df = create_local_df(spark, [(1000 / 300,), (2003 / 300,)], "fee double")
    mean_df = fees_df.agg(decimals.mean_of_quotients("fee", "decimal(10,2)"))
    assert rows(mean_df) == [(Decimal("5.01"),)]


def test_constant_has_zero_stddev_and_null_correlation_regardless_of_partitioning(
    spark,
):
    samples_df = spark.range(400, numPartitions=4).selectExpr(
        "id", "explode(sequence(id, 400)) AS sample", "if(id < 0, 0D, 9.99D) AS fee"
    )
    stats_df = samples_df.groupBy("sample").agg(
        statistics.deviation("fee"), statistics.correlation("fee", "id")
    )
    assert set(rows(stats_df.drop("sample"))) == {(0, None)}


def test_utc_helpers_ignore_session_time_zone(spark):
    timestamps = [
        (utc_timestamp("2026-07-01 23:59:59.999999"),),
        (utc_timestamp("1969-12-31 23:59:59.5"),),
    ]
    result = create_local_df(spark, timestamps, "at timestamp").select(
        dates.utc_hour("at"), dates.utc_date("at")
    )
    assert rows(result) == [
        (utc_timestamp("2026-07-01 23:00"), date(2026, 7, 1)),
        (utc_timestamp("1969-12-31 23:00"), date(1969, 12, 31)),
    ]
