"""Resumable builds of a warehouse's materialized tables from the exports."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators.keys import enforce_primary_key
from lapsewise.plans import core, labels, staging, tables
from lapsewise.plans.model import CHURN_RULE_METADATA_KEY, TABLE_DEFINITIONS, Model
from lapsewise.plans.usage_days import stage_usage_days
from lapsewise.session import run_concurrently
from lapsewise.sources import exports, schemas
from lapsewise.sources.warehouse import StagedWrite, Table, Warehouse, open_target

BUILT = "built"
KEPT = "kept"

# The staging view that each core table is loaded from.
SOURCE_VIEWS = {
    tables.DIM_CUSTOMER: staging.CUSTOMERS,
    tables.FACT_SUBSCRIPTIONS: staging.SUBSCRIPTIONS,
    tables.FACT_PAYMENTS: staging.PAYMENTS,
    tables.FACT_USAGE_DAILY: staging.USAGE,
}
# Core tables with a natural key from the export, on which source rows can conflict.
NATURAL_KEY_TABLES = (tables.DIM_CUSTOMER, tables.FACT_SUBSCRIPTIONS)

# Each table's log of applied feed records, followed by any other tables that feed updates.
# All of them are invalidated when the table is rebuilt.
FEED_STATE_TABLES = {
    tables.FACT_USAGE_DAILY: (tables.MERGED_USAGE_RECORDS,),
    tables.FACT_PAYMENTS: (tables.APPENDED_PAYMENT_RECORDS, tables.MONTHLY_REVENUE),
    tables.CHURN_LABELS: (tables.LABELLED_UPDATES,),
}


@dataclass(frozen=True)
class WarehouseBuild:
    """A build of ``target`` from the exports in ``source``; the two may be the same.

    Each table is published with a signature of its inputs and parameters. It is skipped while the
    signature matches and nothing else has modified it, so rerunning an interrupted build resumes
    it. ``force`` always rebuilds the requested tables. ``keep_feeds`` also preserves tables
    modified by feeds or streams.

    Rebuilding a table clears its log of applied feed records. Streams keep their progress: their
    rows have no IDs, and the export is assumed to include the files they have already processed.
    """

    source: Warehouse
    target: Warehouse
    analysis_date: date | None = None
    grace_days: int = labels.GRACE_DAYS
    force: bool = False
    keep_feeds: bool = False

    def run(
        self, requested_tables: Sequence[Table] = (*tables.RAW, *tables.MATERIALIZED)
    ) -> dict[Table, str]:
        """Refresh the requested tables and return each table's status, ``BUILT`` or ``KEPT``.

        Dependencies stored in the target are refreshed first. The rest are computed on the fly
        and not materialized, so a KPI table can be built without writing its upstream facts.
        """
        self.target.create_layers()
        materialized_tables = {
            *requested_tables,
            *filter(self.target.has, TABLE_DEFINITIONS),
        }
        build_order = _resolve_dependencies(requested_tables)
        futures: dict[Table, Future[str]] = {}
        with ThreadPoolExecutor(len(build_order)) as pool:
            for table in build_order:
                if table in tables.RAW or table in materialized_tables:
                    upstream = [
                        futures[t]
                        for t in _resolve_dependencies([table])
                        if t in futures
                    ]
                    update_fn = inheritable_thread_target(self.target.spark)(
                        self._update
                    )
                    is_forced = self.force and table in requested_tables
                    futures[table] = pool.submit(update_fn, table, upstream, is_forced)
            return {table: future.result() for table, future in futures.items()}

    def is_up_to_date(self, table: Table) -> bool:
        """Return whether the table and its stored dependencies reflect the last linked exports."""
        materialized_tables = (
            t
            for t in _resolve_dependencies([table])
            if t in TABLE_DEFINITIONS and self.target.has(t)
        )
        return self.target.has(table) and all(
            map(self._is_current, materialized_tables)
        )

    def adopt(self, table: Table, df: DataFrame | None = None) -> None:
        """Mark a table as up to date with its inputs, overwriting it with ``df`` if given."""
        staged_writes = [] if df is None else [self.target.stage_checked(table, df)]
        self.target.publish(
            *staged_writes, notes={signature_note(table): self._signature(table)}
        )

    def _update(
        self, table: Table, upstream: list[Future[str]], is_forced: bool
    ) -> str:
        for future in upstream:
            future.result()
        if table in tables.RAW:
            return self._link_export(table)
        return (
            self._build_table(table)
            if is_forced or not self._is_current(table)
            else KEPT
        )

    def _link_export(self, table: Table) -> str:
        spark = self.target.spark
        schema = schemas.EXPORTS[table.name]
        locations = exports.locate_export(self.source, table)
        signature, _ = run_concurrently(
            spark,
            lambda: exports.fingerprint(spark, locations),
            lambda: exports.read_validated(spark, table.name, locations),
        )
        if (
            self.target.has(table)
            and self.target.note(signature_note(table)) == signature
        ):
            return KEPT
        metadata = {signature_note(table): signature}
        self.target.publish(
            self.target.stage_link(table, schema, locations), notes=metadata
        )
        return BUILT

    def _build_table(self, table: Table) -> str:
        model = Model(self.target)
        metadata = {signature_note(table): self._signature(table)}
        if self._labels_churn(table):
            subscriptions = model[tables.SUBSCRIPTIONS_CLEAN]
            rule = labels.churn_rule(subscriptions, self.analysis_date, self.grace_days)
            model, metadata[CHURN_RULE_METADATA_KEY] = (
                Model(self.target, rule),
                rule.to_json(),
            )
        staged_writes = self._stage_with_rejects(model, table)
        metadata[_build_metadata_key(table)] = staged_writes[0].version
        has_feed_state = table in FEED_STATE_TABLES and self.target.has(
            FEED_STATE_TABLES[table][0]
        )
        self.target.publish(
            *staged_writes,
            notes=metadata,
            retire=FEED_STATE_TABLES[table] if has_feed_state else (),
        )
        return BUILT

    def _labels_churn(self, table: Table) -> bool:
        """Return whether the table is derived using the churn rule rather than stored labels."""
        unmaterialized_deps = (
            dep for dep in _get_dependencies(table) if not self.target.has(dep)
        )
        return table == tables.CHURN_LABELS or any(
            map(self._labels_churn, unmaterialized_deps)
        )

    def _stage_with_rejects(self, model: Model, table: Table) -> list[StagedWrite]:
        target = self.target
        if table not in SOURCE_VIEWS:
            return [target.stage_checked(table, model.derive(table))]
        view = SOURCE_VIEWS[table]
        raw_df = model[view.raw]
        quarantine = tables.quarantine(view.raw.name)
        if table in NATURAL_KEY_TABLES:
            staged_write = target.stage_checked(table, model.derive(table))
            rejected_df = core.get_rejected_rows(
                view, raw_df, target.read_staged(staged_write)
            )
            return [staged_write, target.stage(quarantine, rejected_df)]
        # Parsing costs far more than storing its result, and a range shuffle reads its input twice.
        with view.sorted_out(raw_df) as (valid_df, missing_key_df):
            return run_concurrently(
                target.spark,
                lambda: self._stage_facts(table, valid_df, raw_df.count()),
                lambda: target.stage(quarantine, missing_key_df),
            )

    def _stage_facts(
        self, table: Table, records: DataFrame, row_count: int
    ) -> StagedWrite:
        if table == tables.FACT_PAYMENTS:
            return self.target.stage_checked(table, core.fact_payments(records))
        staged_write = stage_usage_days(self.target, records, row_count)
        enforce_primary_key(
            self.target.read_staged(staged_write), table.key, str(table)
        )
        return staged_write

    def _signature(self, table: Table) -> str:
        parts = [self._version_of(dep) for dep in _get_dependencies(table)]
        if table == tables.CHURN_LABELS:
            parts += [str(self.analysis_date), self.grace_days]
        return hashlib.sha256(json.dumps(parts).encode()).hexdigest()

    def _version_of(self, table: Table) -> str:
        if table in tables.RAW:
            return self.target.note(signature_note(table))
        return (
            self.target.version(table)
            if self.target.has(table)
            else self._signature(table)
        )

    def _is_current(self, table: Table) -> bool:
        target = self.target
        if not target.has(table) or target.note(
            signature_note(table)
        ) != self._signature(table):
            return False
        return self.keep_feeds or target.note(
            _build_metadata_key(table)
        ) == target.version(table)


def build_tables(
    spark: SparkSession,
    source: str,
    target: str | None,
    requested_tables: Sequence[Table],
    analysis_date: date | None = None,
) -> Warehouse:
    """Rebuild the requested tables in ``target`` from the exports and return the warehouse."""
    warehouse = open_target(spark, target)
    WarehouseBuild(Warehouse(spark, source), warehouse, analysis_date, force=True).run(
        requested_tables
    )
    return warehouse


def get_or_build_target(
    spark: SparkSession, source: str, target: str | None, *required_tables: Table
) -> Warehouse:
    """Return the target warehouse, building ``required_tables`` first if any are missing.

    Tables are built from the exports, in scratch space if no target is given.
    """
    warehouse = open_target(spark, target)
    if not all(map(warehouse.has, required_tables)):
        WarehouseBuild(Warehouse(spark, source), warehouse, keep_feeds=True).run(
            required_tables
        )
    return warehouse


def get_or_build_source(
    spark: SparkSession, source: str, *required_tables: Table
) -> Warehouse:
    """Return ``source`` if it has all ``required_tables``, or else build them in scratch space."""
    warehouse = Warehouse(spark, source)
    if all(map(warehouse.has, required_tables)):
        return warehouse
    return build_tables(spark, source, None, required_tables)


def signature_note(table: Table) -> str:
    """Return the metadata key that stores the signature of a table's inputs."""
    return f"signature:{table}"


def _build_metadata_key(table: Table) -> str:
    return f"built:{table}"


def _get_dependencies(table: Table) -> tuple[Table, ...]:
    return TABLE_DEFINITIONS[table].inputs if table in TABLE_DEFINITIONS else ()


def _resolve_dependencies(requested_tables: Sequence[Table]) -> list[Table]:
    required_tables = set(requested_tables)
    for table in reversed(TABLE_DEFINITIONS):
        if table in required_tables:
            required_tables.update(_get_dependencies(table))
    return [
        table for table in (*tables.RAW, *TABLE_DEFINITIONS) if table in required_tables
    ]
