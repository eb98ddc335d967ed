"""Test that publishing is atomic and affects only the data being replaced."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from lapsewise.operators.keys import PrimaryKeyError
from lapsewise.sources.jobs import stored_folders
from lapsewise.sources.scratch import truncate_lineage, scratch_folder, scratch_space
from lapsewise.sources.warehouse import (
    ConcurrentWriteError,
    Table,
    Warehouse,
    get_affected_partitions,
)
from tests.support import reopen

UNPARTITIONED_TABLE = Table("core", "plain", ("id",))
PARTITIONED_TABLE = Table("core", "split", ("id",), partition_by="id div 10")


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_staged_rows_are_invisible_until_published(spark, warehouse):
    loads = warehouse.stage_all(
        {UNPARTITIONED_TABLE: spark.range(3), PARTITIONED_TABLE: spark.range(0)}
    )
    with pytest.raises(LookupError, match="core.plain is not published"):
        reopen(warehouse).read(UNPARTITIONED_TABLE)

    warehouse.publish(*loads, notes={"batch": 4})
    reopened = reopen(warehouse)
    assert (
        ids(reopened.read(UNPARTITIONED_TABLE)),
        ids(reopened.read(PARTITIONED_TABLE)),
    ) == ([0, 1, 2], [])
    assert reopened.note("batch") == 4


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, warehouse):
    original_df = warehouse.materialize(UNPARTITIONED_TABLE, spark.range(2))
    updated_df = warehouse.materialize(
        UNPARTITIONED_TABLE, original_df.selectExpr("id + 5 AS id")
    )
    assert (ids(original_df), ids(updated_df)) == ([0, 1], [5, 6])


def test_primary_key_violation_preserves_previous_version(spark, warehouse):
    warehouse.materialize(UNPARTITIONED_TABLE, spark.range(2))
    with pytest.raises(PrimaryKeyError):
        warehouse.materialize(
            UNPARTITIONED_TABLE, spark.range(4).selectExpr("id % 3 AS id")
        )
    assert ids(reopen(warehouse).read(UNPARTITIONED_TABLE)) == [0, 1]


def test_partition_overwrite_replaces_or_clears_only_target_partitions(
    spark, warehouse
):
    warehouse.materialize(PARTITIONED_TABLE, spark.range(0, 30, 5))
    unaffected_folders = warehouse.folders(PARTITIONED_TABLE, ["0"])
    assert get_affected_partitions(PARTITIONED_TABLE, spark.range(11, 13)) == ["1"]

    warehouse.publish(
        warehouse.stage(PARTITIONED_TABLE, spark.range(11, 13), partitions=["1", "2"])
    )
    assert ids(warehouse.read(PARTITIONED_TABLE)) == [0, 5, 11, 12]
    assert warehouse.folders(PARTITIONED_TABLE, ["0"]) == unaffected_folders


def test_append_supports_schema_evolution(spark, warehouse):
    warehouse.materialize(UNPARTITIONED_TABLE, spark.range(1))
    extra_column_df = spark.range(1, 2).selectExpr("id", "7 AS extra")
    warehouse.publish(warehouse.stage_append(UNPARTITIONED_TABLE, extra_column_df))
    assert sorted(warehouse.read(UNPARTITIONED_TABLE).collect()) == [(0, None), (1, 7)]


def test_compaction_rewrites_only_partitions_over_folder_limit_and_preserves_rows(
    spark, warehouse
):
    for row_id in (1, 2, 3, 11, 12):
        warehouse.publish(
            warehouse.stage_append(PARTITIONED_TABLE, spark.range(row_id, row_id + 1))
        )
    unaffected_folders = warehouse.folders(PARTITIONED_TABLE, ["1"])

    warehouse.compact(PARTITIONED_TABLE, max_folders=2)
    assert (
        len(warehouse.folders(PARTITIONED_TABLE, ["0"])),
        warehouse.folders(PARTITIONED_TABLE, ["1"]),
    ) == (1, unaffected_folders)
    assert ids(reopen(warehouse).read(PARTITIONED_TABLE)) == [1, 2, 3, 11, 12]


def test_stored_folders_distinguishes_current_from_superseded_and_orphaned_data(
    spark, warehouse
):
    warehouse.materialize(PARTITIONED_TABLE, spark.range(5, 20, 10))
    warehouse.publish(
        warehouse.stage(PARTITIONED_TABLE, spark.range(16, 17), partitions=["1"])
    )
    warehouse.stage(PARTITIONED_TABLE, spark.range(99, 100))

    all_folders = stored_folders(spark, warehouse.root.uri).collect()
    for is_current, expected in ((True, [5, 16]), (False, [15, 99])):
        paths = [
            folder.location for folder in all_folders if folder.is_current == is_current
        ]
        assert ids(spark.read.parquet(*paths)) == expected


def test_concurrent_writers_conflict_only_on_same_table(spark, warehouse):
    second_writer = reopen(warehouse)
    third_writer = reopen(warehouse)
    warehouse.materialize(UNPARTITIONED_TABLE, spark.range(1))
    second_writer.materialize(PARTITIONED_TABLE, spark.range(2))
    with pytest.raises(ConcurrentWriteError, match="core.plain"):
        third_writer.materialize(UNPARTITIONED_TABLE, spark.range(9))

    warehouse.refresh()
    assert (
        ids(warehouse.read(UNPARTITIONED_TABLE)),
        ids(warehouse.read(PARTITIONED_TABLE)),
    ) == ([0], [0, 1])


def test_rejects_load_staged_on_stale_version_within_same_job(spark, warehouse):
    first_load, second_load = (
        warehouse.stage(UNPARTITIONED_TABLE, spark.range(size)) for size in (1, 2)
    )
    warehouse.publish(first_load)
    with pytest.raises(ConcurrentWriteError, match="core.plain"):
        warehouse.publish(second_load)
    assert ids(reopen(warehouse).read(UNPARTITIONED_TABLE)) == [0]


def test_root_path_may_contain_spaces(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "churn data"))
    warehouse.materialize(PARTITIONED_TABLE, spark.range(12))
    assert len(ids(reopen(warehouse).read(PARTITIONED_TABLE))) == 12


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    assert scratch_folder(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_space_deletes_only_its_own_files_on_exit(spark):
    outer_df = truncate_lineage(spark.range(2), "kept")
    with scratch_space():
        files = truncate_lineage(spark.range(2), "removed").inputFiles()
    assert files and not any(Path(urlparse(file).path).exists() for file in files)
    assert ids(outer_df) == [0, 1]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "work")


def test_reads_latest_upsert_per_key_before_and_after_compaction(spark, warehouse):
    def upsert(label: str, *row_ids: int) -> None:
        updates_df = (
            spark.range(40)
            .filter(f"id IN {row_ids}")
            .selectExpr("id", f"'{label}' AS label")
        )
        warehouse.publish(warehouse.stage_patch(PARTITIONED_TABLE, updates_df))

    warehouse.materialize(PARTITIONED_TABLE, spark.range(0, 20, 5))
    upsert("first", 0, 5)
    upsert("second", 5, 31)
    expected = [(0, "first"), (5, "second"), (10, None), (15, None), (31, "second")]
    assert sorted(reopen(warehouse).read(PARTITIONED_TABLE).collect()) == expected
    assert (
        sorted(warehouse.read(PARTITIONED_TABLE, only=spark.range(5, 11)).collect())
        == expected[1:3]
    )

    version = warehouse.version(PARTITIONED_TABLE)
    warehouse.compact(PARTITIONED_TABLE, max_folders=1)
    assert (
        len(warehouse.folders(PARTITIONED_TABLE)),
        warehouse.version(PARTITIONED_TABLE),
    ) == (3, version)
    assert sorted(reopen(warehouse).read(PARTITIONED_TABLE).collect()) == expected


def test_retention_expires_only_versions_written_by_same_job(spark, warehouse):
    warehouse.materialize(UNPARTITIONED_TABLE, spark.range(1))
    writer_with_retention = Warehouse(spark, warehouse.root.uri, keep_versions=1)
    for row_id in range(1, 5):
        writer_with_retention.materialize(
            UNPARTITIONED_TABLE, spark.range(row_id, row_id + 1)
        )

    remaining_paths = [
        folder.location
        for folder in stored_folders(spark, warehouse.root.uri).collect()
    ]
    assert ids(spark.read.parquet(*remaining_paths)) == [0, 3, 4]
