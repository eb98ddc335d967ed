"""Churn labels: a customer has churned if their last subscription ended over 30 days ago."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.dates import date_literal
from lapsewise.operators.keys import drop_null_rows

GRACE_DAYS = 30
# Default analysis date for jobs that run as of a pinned date.
PINNED_DATE = date(2026, 1, 1)


@dataclass(frozen=True)
class ChurnRule:
    """The analysis date and grace period used to label churn.

    ``analysis_date`` is None only if it is not ``pinned`` and no subscription has an end date.
    """

    analysis_date: date | None
    grace_days: int = GRACE_DAYS
    pinned: bool = False

    def has_lapsed(self, end_date: Column | str) -> Column:
        """Return whether the grace period after ``end_date`` has expired. False for a null date."""
        days_since_end = F.datediff(date_literal(self.analysis_date), end_date)
        return F.coalesce(days_since_end > self.grace_days, F.lit(False))

    def to_json(self) -> dict:
        """Serialize the rule to a JSON-compatible dict, to be stored with the labels."""
        analysis_date = self.analysis_date
        return {
            **asdict(self),
            "analysis_date": analysis_date and analysis_date.isoformat(),
        }

    @classmethod
    def from_json(cls, data: dict) -> ChurnRule:
        """Deserialize a rule from the output of ``to_json``."""
        iso_date = data["analysis_date"]
        return cls(
            **{**data, "analysis_date": iso_date and date.fromisoformat(iso_date)}
        )


def get_latest_end_date(subscriptions_clean: DataFrame) -> DataFrame:
    """Return the default ``analysis_date`` as one row: the max end date, null-key rows included."""
    return subscriptions_clean.agg(F.max("end_date_clean").alias("analysis_date"))


def churn_rule(
    subscriptions_clean: DataFrame,
    pinned_date: date | None = None,
    grace_days: int = GRACE_DAYS,
) -> ChurnRule:
    """Build the rule as of ``pinned_date`` (for reproducible runs) or else the latest end date."""
    analysis_date = (
        pinned_date or get_latest_end_date(subscriptions_clean).first().analysis_date
    )
    return ChurnRule(analysis_date, grace_days, pinned_date is not None)


def churn_labels(subscriptions_clean: DataFrame, rule: ChurnRule) -> DataFrame:
    """Label every customer with a subscription, including those missing from the dimension."""
    return label_churn_by_last_end_date(
        drop_null_rows(subscriptions_clean, "customer_id"), rule
    )


def label_churn_by_last_end_date(
    subscriptions: DataFrame, rule: ChurnRule
) -> DataFrame:
    """Label churn for each ``customer_id`` based on its latest end date.

    End dates are used as exported, even if they precede the start date. Status is ignored, and
    an open-ended subscription does not prevent churn if the latest non-null end date has lapsed.
    """
    last_end_date = F.max("end_date_clean").alias("last_end_date")
    latest_df = subscriptions.groupBy("customer_id").agg(last_end_date)
    is_churned = rule.has_lapsed("last_end_date")
    return latest_df.select(
        "customer_id",
        date_literal(rule.analysis_date).alias("analysis_date"),
        "last_end_date",
        is_churned.cast("int").alias("churned"),
        F.when(is_churned, F.col("last_end_date")).alias("churn_date"),
    )
