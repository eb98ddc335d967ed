"""Ingest the five standard CSV exports into the raw layer, with all columns as strings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.operators.frames import create_local_df, union_all
from lapsewise.session import run_concurrently
from lapsewise.sources import schemas
from lapsewise.sources.csv_records import read_csv
from lapsewise.sources.files import Folder
from lapsewise.sources.warehouse import StagedWrite, Table, Warehouse


def ingest_csv(spark: SparkSession, location: str, export: str) -> DataFrame:
    """Read a CSV file, or a folder of files, using the named export's schema.

    Columns are matched by name and types are not inferred. A missing column or a malformed record
    raises an error; use ``csv_folder`` for permissive loading.
    """
    columns = schemas.EXPORTS[export].names
    csv_files = read_csv(spark, location)
    presence_df = csv_files.headers.agg(
        *(F.every(F.array_position("names", c) > 0) for c in columns)
    )
    errors = [
        f"{c} is missing"
        for c, is_present in zip(columns, presence_df.first())
        if not is_present
    ]
    schemas.raise_on_schema_mismatch(export, errors)
    message = F.format_string(
        "A record in %s is malformed: %s", "file_name", "fault.reason"
    )
    validated_columns = (
        F.nvl2("fault", F.raise_error(message), c).alias(c) for c in columns
    )
    return csv_files.parse(columns).select(*validated_columns)


def land_raw(warehouse: Warehouse, csv_folder: str) -> None:
    """Replace all five raw tables in one commit with the exports ``<csv_folder>/<name>.csv``."""
    spark = warehouse.spark
    folder = Folder(spark, csv_folder)
    missing = [name for name in schemas.EXPORTS if not folder.has(f"{name}.csv")]
    if missing:
        raise schemas.ExportError(
            f"Exports missing from {folder.uri}: {', '.join(missing)}"
        )

    def stage_export(name: str) -> StagedWrite:
        df = ingest_csv(spark, folder.locate(f"{name}.csv"), name)
        return warehouse.stage(Table("raw", name), df)

    warehouse.create_layers()
    warehouse.publish(
        *run_concurrently(
            spark, *(partial(stage_export, name) for name in schemas.EXPORTS)
        )
    )


def raw_layer_profile(warehouse: Warehouse) -> DataFrame:
    """Return control totals for each raw column: row, non-null, distinct and character counts."""

    def profile_table(name: str) -> DataFrame:
        df = warehouse.read(Table("raw", name))
        counts_df = (
            df.select(F.posexplode(F.array(*df.columns))).groupBy("pos", "col").count()
        )
        zero_counts = [(pos, None, 0) for pos in range(len(df.columns))]
        padded_df = counts_df.union(
            create_local_df(warehouse.spark, zero_counts, counts_df.schema)
        )
        by_column = padded_df.groupBy("pos")
        return by_column.agg(
            F.lit(name).alias("table_name"),
            F.get(F.lit(df.columns), "pos").alias("column_name"),
            F.sum("count").alias("row_count"),
            F.expr("sum(if(col IS NULL, 0, count))").alias("filled_count"),
            F.count("col").alias("distinct_count"),
            F.expr("sum(coalesce(length(col), 0) * count)").alias("total_chars"),
        ).drop("pos")

    return union_all(map(profile_table, schemas.EXPORTS))
