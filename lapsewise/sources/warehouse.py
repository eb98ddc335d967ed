"""A directory of Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old table before the new one is complete. Instead, a job
*stages* its rows in a new folder and then *publishes* them by adding a versioned manifest, a
small JSON file that lists the current folders of every table. A job that fails before publishing
has no visible effect, and tables published together become visible atomically.

An upsert writes only the changed rows, as a *patch*. Patches are merged on read, with the latest
patch for a key superseding older rows. ``compact`` merges accumulated patches into the base data.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewise.operators.frames import create_empty_df, union_all
from lapsewise.operators.keys import enforce_primary_key
from lapsewise.session import run_concurrently
from lapsewise.sources.files import Folder
from lapsewise.sources.scratch import scratch_folder

LAYERS = ("raw", "staging", "core", "analytics")
MAX_FOLDERS = 64

_MANIFEST_DIR = "_manifests"
_PARTITION_COLUMN = "part"
_PATCH_NUMBER_COLUMN = "_patch"
_WHOLE_TABLE = ""
_PUBLISH_LOCK = threading.Lock()

log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has published a table since this job started modifying it."""


@dataclass(frozen=True)
class Table:
    """A table's name and storage layout.

    ``partition_by`` is a SQL expression over the table's columns that returns a non-null integer;
    partitions can be read and overwritten individually. ``sort_by`` sorts each file, which enables
    data skipping for lookups on those columns.

    ``distribution`` controls how a write is shuffled so that each task does not create a small file
    in every partition: 'hash' on the partition, 'range' on the partition and ``sort_by``, which
    also clusters adjacent rows in one file, or 'none' if writes span only a few partitions.

    A patch replaces all rows that match on ``patch_by``, which defaults to the primary key. Those
    columns must determine the partition.
    """

    layer: str
    name: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    distribution: Literal["hash", "range", "none"] = "hash"
    patch_by: tuple[str, ...] = ()

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


@dataclass(frozen=True)
class StagedWrite:
    """Staged data and the partitions it overwrites when published (None for the whole table).

    ``basis`` is the table's manifest entry at staging time, if any. ``version`` identifies the
    table's contents after publishing.
    """

    table: Table
    basis: dict | None
    schema: StructType
    folders: Mapping[str, Sequence[str]]
    version: str
    supersedes: Sequence[str] | None = None
    is_patch: bool = False


class Warehouse:
    """A snapshot of the tables under one root, taken on open and updated on publish or refresh.

    If ``keep_versions`` is set, folders written by this instance are deleted once they have been
    superseded for more than that many commits. Other folders are never deleted.
    """

    def __init__(
        self, spark: SparkSession, root: str, keep_versions: int | None = None
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self._keep_versions = keep_versions
        self._replaced: list[set[str]] = []
        latest = self.root.last_match(f"{_MANIFEST_DIR}/*.json")
        self._version = int(latest.removesuffix(".json")) if latest else 0
        self._manifest = self._read_manifest(self._version)

    def create_layers(self) -> None:
        """Create the four layer folders if they do not exist."""
        for layer in LAYERS:
            self.root.make_folder(layer)

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        with _PUBLISH_LOCK:
            latest = self._latest_from(self._version)
            if latest > self._version:
                self._version, self._manifest = latest, self._read_manifest(latest)

    def has(self, table: Table) -> bool:
        """Return whether the table is published."""
        return _get_manifest_entry(self._manifest, table) is not None

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value from the manifest, or ``default`` if it is not set."""
        return self._manifest["notes"].get(name, default)

    def version(self, table: Table) -> str:
        """Return the table's version ID, which changes whenever its data may have changed."""
        return self._entry(table).get("version", "")

    def folders(
        self, table: Table, partitions: Iterable[str] | None = None
    ) -> list[str]:
        """Return the data folders of a table or the given partitions, relative to the root."""
        entry = self._entry(table)
        selected = _resolve_partitions(entry, partitions)
        return _list_folders(entry, "folders", selected) + _list_folders(
            entry, "patches", selected
        )

    def read(
        self,
        table: Table,
        partitions: Iterable[str] | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Read a snapshot of a table or the given partitions, unaffected by later commits.

        ``only`` holds key values to filter on. The filter is applied before any shuffle.
        """
        entry = self._entry(table)
        schema = StructType.fromJson(entry["schema"])
        selected = _resolve_partitions(entry, partitions)
        patched = [
            partition for partition in selected if partition in entry.get("patches", {})
        ]

        def scan(
            read_schema: StructType, kind: str, scan_partitions: Iterable[str]
        ) -> DataFrame:
            df = self._scan(read_schema, _list_folders(entry, kind, scan_partitions))
            if only is None:
                return df
            return df.join(only, only.columns, "left_semi").select(*read_schema.names)

        unpatched_df = scan(
            schema, "folders", (p for p in selected if p not in patched)
        )
        if not patched:
            return unpatched_df
        merge_keys = list(table.patch_by or table.key)
        patches_df = scan(
            StructType([*schema]).add(_PATCH_NUMBER_COLUMN, "integer"),
            "patches",
            patched,
        )
        unchanged_df = scan(schema, "folders", patched).join(
            patches_df.select(*merge_keys), merge_keys, "left_anti"
        )
        patch_rank = F.rank().over(
            Window.partitionBy(*merge_keys).orderBy(F.desc(_PATCH_NUMBER_COLUMN))
        )
        latest_df = patches_df.withColumn(_PATCH_NUMBER_COLUMN, patch_rank).filter(
            F.col(_PATCH_NUMBER_COLUMN) == 1
        )
        return union_all(
            [unpatched_df, unchanged_df, latest_df.drop(_PATCH_NUMBER_COLUMN)]
        )

    def read_staged(self, write: StagedWrite) -> DataFrame:
        """Read the rows of a staged write, whether or not it has been published."""
        return self._scan(
            write.schema, [f for folders in write.folders.values() for f in folders]
        )

    def stage(
        self, table: Table, df: DataFrame, partitions: Sequence[str] | None = None
    ) -> StagedWrite:
        """Stage ``df`` as an overwrite of the table or the given partitions."""
        base_entry = _get_manifest_entry(self._manifest, table)
        folder = self.root.new_name(f"{table.layer}/{table.name}")
        location = self.root.locate(folder)
        if table.partition_by is None:
            sorted_df = df.sortWithinPartitions(*table.sort_by) if table.sort_by else df
            sorted_df.write.parquet(location)
            return StagedWrite(
                table,
                base_entry,
                df.schema,
                {_WHOLE_TABLE: [folder]},
                folder,
                partitions,
            )
        partitioned_df = df.withColumn(_PARTITION_COLUMN, F.expr(table.partition_by))
        if table.distribution == "range":
            partitioned_df = partitioned_df.repartitionByRange(
                _PARTITION_COLUMN, *table.sort_by
            )
        elif table.distribution == "hash":
            # Unlike repartitioning, rebalancing splits a skewed partition across multiple tasks.
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        sorted_df = partitioned_df.sortWithinPartitions(
            _PARTITION_COLUMN, *table.sort_by
        )
        sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(location)
        folders = {
            partition: [path] for partition, path in self._partitions_in(folder).items()
        }
        return StagedWrite(table, base_entry, df.schema, folders, folder, partitions)

    def stage_append(self, table: Table, df: DataFrame) -> StagedWrite:
        """Stage ``df`` as an append to the table. New columns are null in existing rows."""
        return self.stage(table, df, partitions=())

    def stage_patch(self, table: Table, df: DataFrame) -> StagedWrite:
        """Stage ``df`` as an upsert that replaces rows with matching keys and inserts the rest."""
        write = self.stage_append(
            table, df.withColumn(_PATCH_NUMBER_COLUMN, F.lit(self._version))
        )
        return replace(write, schema=df.schema, is_patch=True)

    def stage_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> list[StagedWrite]:
        """Stage overwrites of several tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.stage, *item) for item in dfs_by_table.items())
        )

    def stage_link(
        self, table: Table, schema: StructType, locations: Sequence[str]
    ) -> StagedWrite:
        """Stage existing Parquet files as the table's contents without copying them."""
        folders = [location.removeprefix(f"{self.root.uri}/") for location in locations]
        base_entry = _get_manifest_entry(self._manifest, table)
        return StagedWrite(
            table, base_entry, schema, {_WHOLE_TABLE: folders}, uuid.uuid4().hex
        )

    def stage_checked(self, table: Table, df: DataFrame) -> StagedWrite:
        """Stage an overwrite, raising ``PrimaryKeyError`` if it violates the primary key."""
        write = self.stage(table, df)
        enforce_primary_key(self.read_staged(write), table.key, str(table))
        return write

    def materialize(self, table: Table, df: DataFrame) -> DataFrame:
        """Validate the primary key, overwrite the table and return the stored data."""
        self.publish(self.stage_checked(table, df))
        return self.read(table)

    def publish(
        self,
        *writes: StagedWrite,
        notes: Mapping[str, Any] | None = None,
        retire: Sequence[Table] = (),
    ) -> None:
        """Atomically commit the staged writes and notes, and unpublish the ``retire`` tables."""
        with _PUBLISH_LOCK:
            version, manifest = self._version, self._manifest
            while True:
                new_manifest = _apply_manifest_changes(
                    manifest, writes, notes or {}, retire
                )
                version += 1
                if self.root.create_text(
                    _manifest_file(version), json.dumps(new_manifest)
                ):
                    break
                version = self._latest_from(version)
                manifest = self._read_manifest(version)
            self._version, self._manifest = version, new_manifest
            if self._keep_versions is not None:
                self._expire(
                    _list_all_folders(manifest) - _list_all_folders(new_manifest)
                )
        log.info(
            "Published %s in %s",
            ", ".join(str(write.table) for write in writes),
            self.root.uri,
        )

    def compact(self, table: Table, max_folders: int = MAX_FOLDERS) -> None:
        """Rewrite partitions that appends and patches have fragmented across too many folders."""
        partitions = _resolve_partitions(self._entry(table))
        fragmented = [
            p for p in partitions if len(self.folders(table, [p])) > max_folders
        ]
        if fragmented:
            write = self.stage(table, self.read(table, fragmented), fragmented)
            self.publish(replace(write, version=self.version(table)))

    def inventory(self) -> Iterator[tuple[str, str, bool, bool]]:
        """Yield ``(table, location, is_current, is_patch)`` for all folders of published tables."""
        current_folders = _list_all_folders(self._manifest)
        for name, entry in self._manifest["tables"].items():
            table_folder = name.replace(".", "/")
            patches = _list_folders(entry, "patches", _resolve_partitions(entry))
            for write_id in self.root.entries(table_folder):
                folder = f"{table_folder}/{write_id}"
                for path in self._partitions_in(folder).values() or [folder]:
                    yield name, self.root.locate(
                        path
                    ), path in current_folders, path in patches

    def _expire(self, replaced_folders: set[str]) -> None:
        self._replaced.append(replaced_folders)
        if len(self._replaced) > self._keep_versions:
            for folder in self._replaced.pop(0):
                self.root.remove_if_own(folder)

    def _partitions_in(self, folder: str) -> dict[str, str]:
        prefix = f"{_PARTITION_COLUMN}="
        names = (name for name in self.root.entries(folder) if name.startswith(prefix))
        return {name.removeprefix(prefix): f"{folder}/{name}" for name in names}

    def _entry(self, table: Table) -> dict:
        if not self.has(table):
            raise LookupError(f"{table} is not published in {self.root.uri}")
        return _get_manifest_entry(self._manifest, table)

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self.root.locate, folders))

    def _latest_from(self, version: int) -> int:
        while self.root.has(_manifest_file(version + 1)):
            version += 1
        return version

    def _read_manifest(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "notes": {}}
        return json.loads(self.root.read_text(_manifest_file(version)))


def open_target(
    spark: SparkSession, target: str | None, keep_versions: int | None = None
) -> Warehouse:
    """Open the warehouse at ``target``, or a temporary one for a trial run if none is given."""
    return Warehouse(spark, target or scratch_folder(spark, "warehouse"), keep_versions)


def get_affected_partitions(table: Table, df: DataFrame) -> list[str]:
    """Return the partitions of ``table`` that the rows of ``df`` belong to."""
    return [
        str(row[0]) for row in df.selectExpr(table.partition_by).distinct().collect()
    ]


def _manifest_file(version: int) -> str:
    return f"{_MANIFEST_DIR}/{version:010d}.json"


def _get_manifest_entry(manifest: dict, table: Table) -> dict | None:
    return manifest["tables"].get(str(table))


def _resolve_partitions(
    entry: dict, requested: Iterable[str] | None = None
) -> list[str]:
    return sorted(
        {*entry["folders"], *entry.get("patches", {})}
        if requested is None
        else requested
    )


def _list_folders(entry: dict, kind: str, partitions: Iterable[str]) -> list[str]:
    """List the base ('folders') or patch ('patches') folders of the given partitions."""
    return [
        folder
        for partition in partitions
        for folder in entry.get(kind, {}).get(partition, ())
    ]


def _list_all_folders(manifest: dict) -> set[str]:
    return {
        folder
        for entry in manifest["tables"].values()
        for kind in ("folders", "patches")
        for folder in _list_folders(entry, kind, _resolve_partitions(entry))
    }


def _apply_manifest_changes(
    manifest: dict,
    writes: Sequence[StagedWrite],
    notes: Mapping[str, Any],
    retire: Sequence[Table],
) -> dict:
    retired = {str(table) for table in retire}
    tables = {
        name: entry for name, entry in manifest["tables"].items() if name not in retired
    }
    for write in writes:
        name = str(write.table)
        if _get_manifest_entry(manifest, write.table) != write.basis:
            raise ConcurrentWriteError(
                f"Another job has changed {name}; run this again"
            )
        entry = {"schema": write.schema.jsonValue(), "version": write.version}
        for kind in ("folders", "patches"):
            existing = (
                {} if write.supersedes is None else tables.get(name, {}).get(kind, {})
            )
            entry[kind] = {
                p: folders
                for p, folders in existing.items()
                if p not in write.supersedes
            }
        folders_by_partition = entry["patches" if write.is_patch else "folders"]
        for partition, new_folders in write.folders.items():
            folders_by_partition[partition] = [
                *folders_by_partition.get(partition, ()),
                *new_folders,
            ]
        tables[name] = entry
    return {"tables": tables, "notes": {**manifest["notes"], **notes}}
