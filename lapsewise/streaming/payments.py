"""Payment streams: monthly revenue, late payment alerts and charges after a cancellation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewise.functions.dates import HOUR_SECONDS, period_number
from lapsewise.incremental.feeds import (
    PAYMENT_FEED,
    stage_increments,
    stage_new_records,
    get_new_records,
)
from lapsewise.operators.frames import union_all
from lapsewise.operators.joins import salted_join
from lapsewise.plans import staging, tables
from lapsewise.plans.kpis import monthly_revenue
from lapsewise.plans.model import Model
from lapsewise.reports.questions import current_customers
from lapsewise.session import run_concurrently
from lapsewise.sources.scratch import truncate_lineage
from lapsewise.sources.warehouse import (
    StagedWrite,
    Table,
    Warehouse,
    get_affected_partitions,
)
from lapsewise.streaming.runner import start_foreach_batch_query
from lapsewise.streaming.subscriptions import cancellations

LATE_PAYMENT_ALERTS = tables.define_feed_log("live", "late_payment_alerts", "record_id")
CHARGES_AFTER_CANCELLATION = Table(
    "live", "charges_after_cancellation", ("update_id", "record_id")
)
SEEN_CANCELLATIONS = tables.define_feed_log("feeds", "seen_cancellations", "update_id")
SEEN_CHARGES = tables.define_feed_log("feeds", "seen_charges", "record_id")

WATCH_WINDOW_HOURS = 720
# The join is many-to-many, so skewed customers are salted at a low threshold.
RECORDS_PER_SLICE = 500


def stream_monthly_revenue(
    warehouse: Warehouse, payments: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Add raw payments to monthly revenue, restating past months for late-arriving data."""

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        revenue_df = monthly_revenue(batch_df)
        return [
            stage_increments(warehouse, tables.MONTHLY_REVENUE, revenue_df, "month")
        ]

    valid_df = staging.PAYMENTS.keyed(staging.PAYMENTS.clean(payments))
    stream_df = valid_df.select("payment_date_clean", "amount_clean")
    return start_foreach_batch_query(
        warehouse, "monthly_revenue", stream_df, stage_batch, interval
    )


def stream_late_payment_alerts(
    warehouse: Warehouse,
    payment_feed: DataFrame,
    interval: str | None = None,
    customers: Model | None = None,
) -> StreamingQuery:
    """Emit one alert per late payment by a current customer, enriched with their history.

    Customer data is read once at stream start, from ``customers`` if given or else the warehouse.
    """
    model = customers or Model(warehouse)
    current_df = current_customers(
        model.profiles(tables.FACT_SUBSCRIPTIONS, tables.FACT_PAYMENTS)
    )
    history_df = current_df.selectExpr(
        "customer_id",
        "plan_type_clean AS plan",
        "late_payment_rate",
        "total_payments_amount AS lifetime_value",
    )
    lookup_df = truncate_lineage(history_df, "current-customers")
    payment_columns = (
        "record_id",
        "exported_at",
        "customer_id",
        "payment_date_clean",
        "amount_clean",
    )

    def stage_batch(deliveries: DataFrame) -> list[StagedWrite]:
        new_payments_df = get_new_records(warehouse, LATE_PAYMENT_ALERTS, deliveries)
        enriched_df = salted_join(
            new_payments_df, lookup_df, ["customer_id"], spread_by="record_id"
        )
        alerts_df = enriched_df.select(
            *payment_columns, *lookup_df.drop("customer_id").columns
        )
        return [warehouse.stage_append(LATE_PAYMENT_ALERTS, alerts_df)]

    late_df = PAYMENT_FEED.accepted(payment_feed).filter(
        "late_payment_flag_clean = 'TRUE'"
    )
    return start_foreach_batch_query(
        warehouse,
        "late_payment_alerts",
        late_df.select(*payment_columns),
        stage_batch,
        interval,
    )


def stream_charges_after_cancellation(
    warehouse: Warehouse,
    subscription_updates: DataFrame,
    payment_feed: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Join each cancellation to the customer's charges in the following 30 days.

    Records may arrive in any order. A match is appended by the batch in which its second record
    arrives.
    """
    cancellations_df = cancellations(subscription_updates).select(
        "update_id", "exported_at", "customer_id", "subscription_id"
    )
    charges_df = PAYMENT_FEED.accepted(payment_feed).select(
        "record_id", "exported_at", "customer_id", "amount_clean"
    )

    def stage_join_side(
        batch_df: DataFrame, table: Table, columns: list[str]
    ) -> StagedWrite:
        return stage_new_records(
            warehouse, table, batch_df.dropna(subset=table.key).select(*columns)
        )

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        state_writes = run_concurrently(
            warehouse.spark,
            lambda: stage_join_side(
                batch_df, SEEN_CANCELLATIONS, cancellations_df.columns
            ),
            lambda: stage_join_side(batch_df, SEEN_CHARGES, charges_df.columns),
        )
        new_cancellations_df, new_charges_df = map(warehouse.read_staged, state_writes)
        old_cancellation_dfs = _read_partitions_in_window(
            warehouse, SEEN_CANCELLATIONS, new_charges_df, -WATCH_WINDOW_HOURS
        )
        old_charge_dfs = _read_partitions_in_window(
            warehouse, SEEN_CHARGES, new_cancellations_df, WATCH_WINDOW_HOURS
        )
        all_cancellations_df = union_all([new_cancellations_df, *old_cancellation_dfs])
        matched_dfs = run_concurrently(
            warehouse.spark,
            partial(charges_after, all_cancellations_df, new_charges_df),
            *(
                partial(charges_after, new_cancellations_df, df)
                for df in old_charge_dfs
            ),
        )
        return [
            *state_writes,
            warehouse.stage_append(CHARGES_AFTER_CANCELLATION, union_all(matched_dfs)),
        ]

    stream_df = cancellations_df.unionByName(charges_df, allowMissingColumns=True)
    return start_foreach_batch_query(
        warehouse, "charges_after_cancellation", stream_df, stage_batch, interval
    )


def charges_after(
    cancelled: DataFrame, charged: DataFrame, records_per_slice: int = RECORDS_PER_SLICE
) -> DataFrame:
    """Join each cancellation to the same customer's charges up to 720 hours later.

    The range join uses time buckets of that length, so a cancellation is compared only with
    charges in its own bucket and the next, rather than the customer's full history.
    """
    time_bucket = period_number("exported_at", WATCH_WINDOW_HOURS * HOUR_SECONDS)
    charges_df = charged.withColumn("span", time_bucket).withColumnRenamed(
        "exported_at", "charged_at"
    )
    cancellations_df = cancelled.withColumn(
        "span", F.explode(F.array(time_bucket, time_bucket + 1))
    )
    matched_df = salted_join(
        charges_df,
        cancellations_df.withColumnRenamed("exported_at", "cancelled_at"),
        ["customer_id", "span"],
        spread_by="record_id",
        condition=F.expr(
            "unix_micros(charged_at) - unix_micros(cancelled_at) "
            f"BETWEEN 1 AND {WATCH_WINDOW_HOURS * HOUR_SECONDS * 10**6}"
        ),
        rows_per_slice=records_per_slice,
        spread_lookup_by="update_id",
    )
    return matched_df.select(
        *CHARGES_AFTER_CANCELLATION.key,
        "customer_id",
        "subscription_id",
        "cancelled_at",
        "charged_at",
        "amount_clean",
    )


def _read_partitions_in_window(
    warehouse: Warehouse, table: Table, df: DataFrame, offset_hours: int
) -> list[DataFrame]:
    """Read the monthly partitions between each row's export time and ``offset_hours`` from it.

    Return an empty list if ``table`` is not published.
    """
    if not warehouse.has(table):
        return []
    offsets = F.expr(
        f"explode(sequence(0, {offset_hours}, {24 if offset_hours > 0 else -24}))"
    )
    hours_df = df.select(
        period_number("exported_at", HOUR_SECONDS).alias("hour")
    ).distinct()
    timestamps_df = hours_df.withColumn("offset", offsets).selectExpr(
        f"timestamp_seconds((hour + offset) * {HOUR_SECONDS}) AS exported_at"
    )
    return [warehouse.read(table, get_affected_partitions(table, timestamps_df))]
