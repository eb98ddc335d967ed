"""Two small synthetic business datasets for the tests. Malformed values are intentional."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from tests.support import utc_timestamp

# Six customers, small enough that every result can be computed by hand.
SIX_CUSTOMERS = {
    "raw_customers": [
        ("CUST-001", "15/01/2023", "34", " Germany ", "insta_ads", "PRO", "Y"),
        (" 2 ", "2023-02-01", "27.0", "fr", "Google", "basic", "no"),
        ("3", "05-03-2023", None, "Spain", "instagram", "premium", "t"),
        ("4", "2023/04/01", "41", "", None, "starter", "0"),
        ("5", "2023-05-10", "19", "UK", "google_ads", "pro", "true"),
        ("6", "2023-06-01", "-3", "de", "linkedin ads", "basic", "N"),
    ],
    "raw_subscriptions": [
        (
            "S-10",
            "1",
            "2023-01-15",
            "30/05/2024",
            "Cancelled",
            "Too expensive",
            "3",
            "€19,99",
        ),
        ("S-11", "1", "01-06-2024", None, "active", "n/a", "-1", "$30.00"),
        (
            "20",
            "2",
            "2023-02-01",
            "2024-05-31",
            "cancelled",
            "lack of use",
            "1",
            "9.99",
        ),
        (
            "30",
            "3",
            "2024-03-01",
            "2024-01-01",
            "churned",
            "Switched to competitor",
            "x",
            "1,2.5",
        ),
        ("50", "5", "2023-05-10", "2024-06-30", "active", None, "2", "-15"),
        ("60", "6", "2023-06-01", "", "canceled", "moved", "0", "1,234"),
    ],
    "raw_payments": [
        ("1", "2024-01-05", "19.99", "usd", "cc", "yes"),
        ("1", "05/02/2024", "20.005", "EUR", "PayPal", "0"),
        ("2", "10-01-2024", "9.99", "", "bank transfer", None),
        ("2", "2024-04-10", "$9.99", "usd", "crypto", "T"),
        ("5", "2024-04-15", "15", "usd", "credit card", "n"),
        ("5", "soon", "15", "usd", None, "f"),
        ("n/a", "2024-01-01", "5", "usd", "cc", "1"),
    ],
    "raw_usage": [
        ("1", "13/01/2024", "1", "10.5", "2", "y"),
        ("1", "01/13/2024", "2.5", "20", "1", None),
        ("1", "03/02/2024", "1", None, "0", "true"),
        ("2", "2024-01-20", "-1", "45", "3", "no"),
        ("5", "20-02-2024", "2", "30", "1", "F"),
        ("5", "2024-02-20", "1", "15", "1", "1"),
    ],
    "raw_churn_labels": [
        ("1", "30-05-2024", "1"),
        ("2", "31/05/2024", "yes"),
        ("3", "2024-01-01", "Yes"),
        ("5", None, "0"),
    ],
}

HOT_CUSTOMER = 7
_INVALID_VALUES = (
    None,
    None,
    "",
    "  ",
    "n/a",
    "\t1",
    "1\n",
    "１２",
    "9" * 25,
    "-",
    "1e3",
)
_BAD_DATES = (
    "31/02/2025",
    "0000-01-01",
    "2025-1-5",
    "13-13-2025",
    "2025-03-04\n",
    "2025",
)
_FLAGS = ("1", "0", "true", "FALSE", " Y ", "n", "t", "f", "yes", "no")


class _DirtyValueGenerator:
    """Generates raw export values that are often duplicated, malformed or missing."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def one_of(self, *values: str | None) -> str | None:
        return self.random.choice(
            _INVALID_VALUES if self.random.random() < 0.06 else values
        )

    def identifier(self, numeric_id: int) -> str | None:
        return self.one_of(
            str(numeric_id), str(numeric_id), f"ID-{numeric_id:06d}", f" {numeric_id} "
        )

    def customer(self) -> str | None:
        use_hot_key = self.random.random() < 1 / 3
        return self.identifier(
            HOT_CUSTOMER if use_hot_key else self.random.randrange(70)
        )

    def day(self, min_offset: int = 0, max_offset: int = 640) -> date:
        return date(2024, 10, 1) + timedelta(
            self.random.randint(min_offset, max_offset)
        )

    def written(self, day: date) -> str | None:
        if self.random.random() < 0.03:
            return self.random.choice(_BAD_DATES)
        formats = ("%Y-%m-%d",) * 6 + (" %Y-%m-%d ", "%d/%m/%Y", "%d-%m-%Y")
        month_first = ("%m/%d/%Y",) if day.day > 12 else ()
        return self.one_of(*(day.strftime(fmt) for fmt in formats + month_first))

    def customer_row(self, customer_id: int) -> tuple:
        return (
            self.identifier(customer_id),
            self.written(self.day(-60, 700)),
            self.one_of("34", "0", "999", "27.0"),
            self.one_of("DE", " germany", "FR", "Österreich"),
            self.one_of("google", "Insta", "LinkedIn Ads", "unkwn", "utm," * 200),
            self.one_of("starter", "Basic", "PRO", "enterprise", "legacy"),
            self.one_of(*_FLAGS),
        )

    def subscription_row(self, subscription_id: int) -> tuple:
        start = self.day(0, 600)
        duration_days = self.random.choice((-9, 0, 1, 29, 30, 31, 60, 200, 400))
        end = min(start + timedelta(duration_days), date(2026, 6, 30))
        return (
            self.identifier(subscription_id),
            self.customer(),
            self.written(start),
            self.written(end),
            self.one_of("active", "Cancelled", "churned", "canceled"),
            self.one_of(
                "too expensive", "Lack of use", "technical issues", 'said "no",\nleft'
            ),
            self.one_of("0", "3", "-2", "-99999999999"),
            self.one_of(
                "9.99", "€19,99", "0", "10", "10.01", "24.995", "1,234.56", "35 EUR"
            ),
        )

    def payment_row(self) -> tuple:
        return (
            self.customer(),
            self.written(self.day()),
            self.one_of(
                "9.99", "19.99", "0", "20.005", "-5", "99999999.994", "99999999.995"
            ),
            self.one_of("EUR", " eur", "€", "zł"),
            self.one_of("cc", "PayPal", "bank transfer", "cheque"),
            self.one_of(*_FLAGS),
        )

    def usage_row(self) -> tuple:
        is_peak_season = self.random.random() < 0.7
        return (
            self.customer(),
            self.written(self.day(230, 330) if is_peak_season else self.day()),
            self.one_of("1", "2.5", "2147483647", "2147483647.5"),
            self.one_of("0", "10.49", "45", "300", "-1"),
            self.one_of("0", "3"),
            self.one_of(*_FLAGS),
        )

    def export(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def feed(self, rows: list[tuple]) -> list[tuple]:
        start = utc_timestamp("2026-06-25")
        offsets = [timedelta(hours=12 * self.random.randrange(90)) for _ in rows]
        jitter_micros = self.random.choices(
            (0, 0, 0, 1, -1, 1_500_000_000), k=len(rows)
        )
        timestamps = [
            start + offset + timedelta(microseconds=n)
            for offset, n in zip(offsets, jitter_micros)
        ]
        return self.export(
            [(n, ts, *row) for n, (ts, row) in enumerate(zip(timestamps, rows), 1)]
        )


def generate_dirty_dataset(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate dirty exports and feeds, skewed so that one customer has a third of all fact rows."""
    gen = _DirtyValueGenerator(seed)
    churn_labels = [
        (gen.customer(), gen.written(gen.day()), gen.one_of(*_FLAGS)) for _ in range(80)
    ]
    subscriptions = [gen.subscription_row(n) for n in (*range(200), 3, 3, 5)]
    updated_ids = [11] * 40 + [gen.random.randrange(230) for _ in range(90)]
    return {
        "raw_customers": gen.export(
            [gen.customer_row(n) for n in (*range(64), 2, 4, 2**40)]
        ),
        "raw_subscriptions": gen.export(subscriptions),
        "raw_payments": gen.export([gen.payment_row() for _ in range(900)]),
        "raw_usage": gen.export([gen.usage_row() for _ in range(2500)]),
        "raw_churn_labels": gen.export(
            churn_labels + [(s[1], s[3], "1") for s in subscriptions[:60]]
        ),
        "subscription_updates": gen.feed(
            [gen.subscription_row(n) for n in updated_ids]
        ),
        "payment_feed": gen.feed([gen.payment_row() for _ in range(150)]),
        "usage_feed": gen.feed([gen.usage_row() for _ in range(300)]),
    }
