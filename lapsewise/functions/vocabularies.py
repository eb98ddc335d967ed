"""Controlled vocabularies that map raw export values to standard categories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Categories and their accepted spellings. Call it on a string column to get the category.

    Leading and trailing spaces are ignored. Null and empty values map to ``blank``, and
    unrecognised values map to ``other``.
    """

    spellings: Mapping[str | int, Sequence[str]]
    blank: str | None
    other: str | None
    ignore_case: bool = True

    @property
    def categories(self) -> set[str | int | None]:
        """All possible output values of the vocabulary."""
        return {*self.spellings, self.blank, self.other}

    def __call__(self, text: Column) -> Column:
        entries = [F.lit(""), F.lit(self.blank)]
        for category, spellings in self.spellings.items():
            for spelling in spellings:
                entries += [F.lit(spelling), F.lit(category)]
        trimmed = trim_or_empty(text)
        lookup_key = F.lower(trimmed) if self.ignore_case else trimmed
        return F.coalesce(
            F.try_element_at(F.create_map(*entries), lookup_key), F.lit(self.other)
        )


def trim_or_empty(text: Column) -> Column:
    """Trim leading and trailing spaces, and replace null with an empty string."""
    return F.coalesce(F.trim(text), F.lit(""))


def currency_code(text: Column) -> Column:
    """Trim and uppercase a currency code ('UNKNOWN' if blank), with no validation or conversion."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", F.upper(trimmed)).otherwise("UNKNOWN")


# The spellings recognised in each categorical column of the exports.
COUNTRY = Vocabulary(
    {
        "DE": ("de", "germany"),
        "FR": ("fr", "france"),
        "UK": ("uk", "united kingdom"),
        "NL": ("nl", "netherlands"),
        "PL": ("pl", "poland"),
        "IT": ("it", "italy"),
    },
    blank="UNKNOWN",
    other="OTHER",
)
CHANNEL = Vocabulary(
    {
        "instagram": ("instagram ads", "insta_ads", "insta"),
        "google": ("google", "google_ads"),
        "linkedin": ("linkedin", "linkedin ads"),
        "unknown": ("unkwn", "unknown"),
    },
    blank="unknown",
    other="other",
)
PLAN = Vocabulary(
    {
        "pro": ("pro",),
        "basic": ("basic",),
        "enterprise": ("enterprise",),
        "starter": ("starter",),
    },
    blank="unknown",
    other="unknown",
)
STUDENT = Vocabulary(
    {"student": ("yes", "y", "1", "true"), "not_student": ("no", "n", "0", "false")},
    blank="unknown",
    other="unknown",
)
STATUS = Vocabulary(
    {"active": ("active",), "cancelled": ("cancelled",), "churned": ("churned",)},
    blank="unknown",
    other="other",
)
CANCELLATION_REASON = Vocabulary(
    {
        "high_price": ("too expensive",),
        "low_usage": ("lack of use",),
        "competition": ("switched to competitor",),
        "technical_issues": ("technical issues",),
        "unknown": ("n/a",),
    },
    blank="unknown",
    other="other",
)
PAYMENT_METHOD = Vocabulary(
    {
        "paypal": ("paypal",),
        "credit_card": ("credit_card", "credit card", "cc"),
        "bank_transfer": ("bank_transfer", "bank transfer"),
    },
    blank="unknown",
    other="other",
)
TRISTATE = Vocabulary(
    {"TRUE": ("1", "true", "t", "yes", "y"), "FALSE": ("0", "false", "f", "no", "n")},
    blank="UNKNOWN",
    other="UNKNOWN",
)
CHURN_FLAG = Vocabulary(
    {1: ("1", "true", "yes", "y"), 0: ("0", "false", "no", "n")},
    blank=None,
    other=None,
    ignore_case=False,
)

# Statuses indicating that the customer ended the subscription.
CANCELLED_STATUSES = ("cancelled", "churned")
