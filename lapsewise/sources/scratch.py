"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from lapsewise.sources.files import Folder

_scratch_scopes: list[ExitStack] = []


class _TempFolder(Folder):
    """A uniquely named temporary folder. The library only deletes folders it generated itself."""

    def __init__(self, spark: SparkSession, purpose: str):
        checkpoint_dir = _get_checkpoint_dir(spark).rstrip("/")
        self.location = f"{checkpoint_dir}/lapsewise/{purpose}-{uuid.uuid4().hex}"
        super().__init__(spark, self.location)

    def discard(self) -> None:
        self._files.delete(self._new_path(self.uri), True)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """An unused location under ``spark.checkpoint.dir``."""
    folder = _TempFolder(spark, purpose)
    if _scratch_scopes:
        _scratch_scopes[-1].callback(folder.discard)
    return folder.location


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, delete the scratch folders this process created while the context was active.

    DataFrames may read lazily from those folders, so consume or write them inside the block.
    """
    with ExitStack() as scope:
        _scratch_scopes.append(scope)
        scope.callback(_scratch_scopes.remove, scope)
        yield


def truncate_lineage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` to a scratch table and return a DataFrame that reads from it."""
    return _write_and_read(rows, scratch_folder(rows.sparkSession, purpose))


@contextmanager
def stored_briefly(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``truncate_lineage``, but delete the table on exit so streams do not leak files."""
    folder = _TempFolder(rows.sparkSession, purpose)
    try:
        yield _write_and_read(rows, folder.location)
    finally:
        folder.discard()


def _write_and_read(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    local_dir = tempfile.mkdtemp(prefix="lapsewise-")
    atexit.register(shutil.rmtree, local_dir, ignore_errors=True)
    sc.setCheckpointDir(f"file://{local_dir}")
    return sc.getCheckpointDir()
