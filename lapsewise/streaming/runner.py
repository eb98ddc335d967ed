"""Read source files as a stream and commit each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewise.sources import schemas
from lapsewise.sources.exports import (
    missing_column_names,
    has_missing_columns,
    with_sentinel_defaults,
)
from lapsewise.sources.warehouse import StagedWrite, Warehouse


def read_deliveries(
    spark: SparkSession,
    folder: str,
    source_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder using the schema of the named export or feed.

    A file with a missing column fails the stream before its batch is committed.
    """
    schema = schemas.SOURCE_SCHEMAS[source_name]
    reader = spark.readStream.schema(with_sentinel_defaults(schema))
    # By default Spark skips files over a week older than the newest, which would drop backfills.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    error_message = F.concat(
        F.lit(f"A delivery of {source_name} lacks "), missing_column_names(schema)
    )
    has_all_columns = F.when(
        has_missing_columns(schema), F.raise_error(error_message)
    ).otherwise(True)
    validated_df = reader.parquet(folder).filter(has_all_columns)
    # Clear the sentinel default metadata so it does not leak into stored table schemas.
    for column in schema.names:
        validated_df = validated_df.withMetadata(column, {})
    return validated_df


def start_foreach_batch_query(
    warehouse: Warehouse,
    query_name: str,
    stream_df: DataFrame,
    stage_batch: Callable[[DataFrame], Sequence[StagedWrite]],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes the writes returned by ``stage_batch`` for each micro-batch.

    The writes are committed atomically with the batch ID. Spark replays the last batch after a
    restart, so the ID is used to skip batches that are already committed. Without a trigger
    ``interval`` such as '1 minute', the query stops after processing all available data.
    """
    progress_key = f"stream:{query_name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.refresh()
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_commit = warehouse.note(progress_key, {"id": query_id, "batch": -1})
        if last_commit["id"] != query_id:
            raise RuntimeError(
                f"The checkpoint of {query_name} is lost; going on would count rows twice"
            )
        if batch_id > last_commit["batch"]:
            writes = stage_batch(batch_df)
            warehouse.publish(
                *writes, notes={progress_key: {"id": query_id, "batch": batch_id}}
            )
            for write in writes:
                warehouse.compact(write.table)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option(
            "checkpointLocation", warehouse.root.locate(f"_checkpoints/{query_name}")
        )
        .trigger(**trigger)
        .start()
    )
