"""SCD Type 2 history of each subscription's status, fee and end date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.dates import HOUR_SECONDS, period_number
from lapsewise.plans.core import repair_subscription_dates
from lapsewise.sources.warehouse import Table

SUBSCRIPTION_HISTORY = Table(
    "core", "subscription_history", ("subscription_id", "version")
)
TRACKED_COLUMNS = ("status_clean", "monthly_fee_clean", "end_date_clean")

_SLICE_KEY = ["subscription_id", "slice"]
_MIN_UPDATE_SENTINEL = -(2**62)


def subscription_history(
    fact_subscriptions: DataFrame,
    updates_df: DataFrame,
    slice_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Build one row per version from each subscription's exported row and its accepted updates.

    A new version starts whenever a tracked column changes. Updates can be heavily skewed towards
    one subscription, so changes are detected independently within time slices. The slices are
    then linked using only one summary row each.
    """
    state = F.struct(*TRACKED_COLUMNS)
    initial_states_df = fact_subscriptions.select(
        "subscription_id", state.alias("state")
    )
    updated_states_df = (
        repair_subscription_dates(updates_df)
        .groupBy("subscription_id", F.col("exported_at").alias("valid_from"))
        .agg(F.max_by(state, "update_id").alias("state"))
    )
    time_slice = F.coalesce(
        period_number("valid_from", slice_seconds), F.lit(_MIN_UPDATE_SENTINEL)
    )
    states_df = updated_states_df.unionByName(
        initial_states_df, allowMissingColumns=True
    ).withColumn("slice", time_slice)

    changes_df = _detect_changes_within_slices(states_df)
    versions_df = changes_df.join(
        _resolve_slice_boundaries(changes_df), _SLICE_KEY
    ).filter("place > continued")
    valid_to = "coalesce(next_in_slice, next_after_slice)"
    return versions_df.selectExpr(
        "subscription_id",
        "int(versions_before + place - continued) AS version",
        "state.*",
        "valid_from",
        f"{valid_to} AS valid_to",
        f"{valid_to} IS NULL AS is_current",
    )


def _detect_changes_within_slices(states_df: DataFrame) -> DataFrame:
    """Drop consecutive duplicate states within each slice and number the remaining rows."""
    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy("valid_from")
    return (
        states_df.withColumn("previous", F.lag("state").over(slice_window))
        .filter("state IS DISTINCT FROM previous")
        .withColumn("place", F.row_number().over(slice_window))
        .withColumn("next_in_slice", F.lead("valid_from").over(slice_window))
    )


def _resolve_slice_boundaries(changes_df: DataFrame) -> DataFrame:
    """Compute each slice's version offset and the start of the first version after it.

    ``continued`` is 1 if the slice's first state equals the previous slice's last state.
    """
    summaries_df = changes_df.groupBy(*_SLICE_KEY).agg(
        F.count("*").alias("places"),
        F.min_by("state", "place").alias("first_state"),
        F.max_by("state", "place").alias("last_state"),
        F.min("valid_from").alias("first_from"),
        F.min("next_in_slice").alias("second_from"),
    )
    subscription_window = Window.partitionBy("subscription_id").orderBy("slice")
    later_slices_window = subscription_window.orderBy(F.desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    continued = (
        F.col("first_state")
        .eqNullSafe(F.lag("last_state").over(subscription_window))
        .cast("int")
    )
    new_version_count = F.expr("places - continued")
    first_version_start = F.expr("if(continued = 1, second_from, first_from)")
    return summaries_df.withColumn("continued", continued).select(
        *_SLICE_KEY,
        "continued",
        (F.sum(new_version_count).over(subscription_window) - new_version_count).alias(
            "versions_before"
        ),
        F.min(first_version_start).over(later_slices_window).alias("next_after_slice"),
    )
