"""Spark execution helpers: memory-bounded Arrow UDFs, model broadcasts and materialization."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lapsewise.sources.scratch import truncate_lineage, stored_briefly

Store = Callable[[DataFrame], DataFrame]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SLICE_BYTES = 1 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already configures a limit.

    A task's intermediate arrays are tens of times larger than its input batch of text.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def make_batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that evaluates each row only once.

    Python workers are reused across tasks and retain their peak memory. To limit this, batches are
    processed in slices of about 1 MB, and unused Arrow memory is released to the OS.
    """
    limit_arrow_batch_size(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        n_rows = len(columns[0])
        step = (
            n_rows // (sum(column.nbytes for column in columns) // _SLICE_BYTES + 1) + 1
        )
        slices = (
            [column[i : i + step] for column in columns]
            for i in range(0, n_rows or 1, step)
        )
        result = pa.concat_arrays([func(*sliced) for sliced in slices])
        pa.default_memory_pool().release_unused()
        return result

    # Mark as nondeterministic, or the optimizer repeats the UDF for each filter and field using it.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Like ``make_batch_udf``, but replace invalid UTF-8 in the first column with U+FFFD."""
    batch_udf = make_batch_udf(spark, func, return_type)
    return lambda text, *other_columns: batch_udf(
        F.make_valid_utf8(text), *other_columns
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)


@contextmanager
def working_tables(purpose: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames as shared scratch tables, deleted on exit."""
    with ExitStack() as stack:

        def store(df: DataFrame) -> DataFrame:
            with _shuffle_cleanup_enabled(df.sparkSession):
                return stack.enter_context(stored_briefly(df, purpose))

        yield store


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a result to shared storage so it outlives the scratch tables it depends on."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return truncate_lineage(df, purpose)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files, which waste disk once a table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
