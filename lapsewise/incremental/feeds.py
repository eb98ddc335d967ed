"""The three feed definitions, and the append and upsert helpers shared by all feed jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.joins import get_distinct_keys
from lapsewise.plans import staging, tables
from lapsewise.sources.warehouse import (
    StagedWrite,
    Table,
    Warehouse,
    get_affected_partitions,
)


@dataclass(frozen=True)
class Feed:
    """A source of records with an id and export timestamp, which may be late or duplicated."""

    name: str
    id_column: str
    view: staging.StagingView

    @property
    def quarantine(self) -> Table:
        """The quarantine table for records with a missing key."""
        return tables.define_feed_log("quarantine", self.name, self.id_column)

    def clean(self, deliveries: DataFrame) -> DataFrame:
        """Parse all delivered records into the column types of the corresponding full export."""
        return self.view.clean(deliveries, keep=(self.id_column, "exported_at"))

    def accepted(self, deliveries: DataFrame) -> DataFrame:
        """Return the cleaned records with valid keys, without deduplicating them."""
        return self.view.keyed(self.clean(deliveries))

    def stage_rejected(
        self, warehouse: Warehouse, deliveries: DataFrame
    ) -> StagedWrite:
        """Stage a deduplicated append of raw records with a missing key to the quarantine table."""
        return stage_new_records(
            warehouse, self.quarantine, self.view.unkeyed(deliveries)
        )


SUBSCRIPTION_UPDATES = Feed("subscription_updates", "update_id", staging.SUBSCRIPTIONS)
PAYMENT_FEED = Feed("payment_feed", "record_id", staging.PAYMENTS)
USAGE_FEED = Feed("usage_feed", "record_id", staging.USAGE)


def get_new_records(
    warehouse: Warehouse, table: Table, deliveries: DataFrame
) -> DataFrame:
    """Return the deduplicated records that are not yet in the table.

    Duplicates are identical in every column, so they share a partition. Only the partitions and
    id range of the incoming records are scanned, regardless of when the original was loaded.
    """
    (id_column,) = table.key
    deduplicated_df = deliveries.dropDuplicates([id_column])
    if not warehouse.has(table):
        return deduplicated_df
    partitions_agg = F.collect_set(F.expr(table.partition_by).cast("string"))
    partitions, min_id, max_id = deliveries.agg(
        partitions_agg, F.min(id_column), F.max(id_column)
    ).first()
    existing_df = warehouse.read(table, partitions).filter(
        F.col(id_column).between(min_id, max_id)
    )
    return deduplicated_df.join(existing_df, id_column, "left_anti")


def stage_new_records(
    warehouse: Warehouse, table: Table, deliveries: DataFrame
) -> StagedWrite:
    """Stage an append of the records returned by ``get_new_records``."""
    return warehouse.stage_append(table, get_new_records(warehouse, table, deliveries))


def get_affected_rows(
    warehouse: Warehouse, table: Table, updates_df: DataFrame
) -> DataFrame:
    """Return the existing rows that a patch built from ``updates_df`` would replace.

    Only the affected partitions are scanned. Non-matching rows are filtered out during the scan,
    unless ``updates_df`` is too large to broadcast.
    """
    keys = get_distinct_keys(updates_df, *(table.patch_by or table.key))
    return warehouse.read(table, get_affected_partitions(table, updates_df), only=keys)


def stage_upsert(
    warehouse: Warehouse,
    table: Table,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> StagedWrite:
    """Stage a patch by applying ``merge_fn`` to the union of the updates and the affected rows.

    ``updates_df`` is read several times, so it should be materialized.
    """
    if not warehouse.has(table):
        return warehouse.stage(table, merge_fn(updates_df))
    combined_df = get_affected_rows(warehouse, table, updates_df).unionByName(
        updates_df, allowMissingColumns=True
    )
    return warehouse.stage_patch(table, merge_fn(combined_df))


def stage_increments(
    warehouse: Warehouse, table: Table, increments_df: DataFrame, *group_cols: str
) -> StagedWrite:
    """Add increments to the stored totals per ``group_cols``, restaging a small date-grain table."""
    measures = [field for field in increments_df.schema if field.name not in group_cols]
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in measures
    ]
    combined_df = (
        warehouse.read(table).unionByName(increments_df)
        if warehouse.has(table)
        else increments_df
    )
    return warehouse.stage(table, combined_df.groupBy(*group_cols).agg(*sums))
