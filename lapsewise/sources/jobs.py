"""Jobs that ingest CSV files into a warehouse's raw layer and list its storage folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators.frames import create_local_df
from lapsewise.sources import csv_exports, csv_folder
from lapsewise.sources.warehouse import Warehouse, open_target


def land_raw_layer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the five CSV exports unchanged and return control totals for each column."""
    warehouse = open_target(spark, target)
    csv_exports.land_raw(warehouse, source)
    return csv_exports.raw_layer_profile(warehouse)


def ingest_csv_folder(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    export: str = "subscriptions",
) -> DataFrame:
    """Load CSV files with differing headers into one raw table, quarantining malformed records."""
    return csv_folder.load_csv_folder(open_target(spark, target), source, export)


def stored_folders(spark: SparkSession, source: str) -> DataFrame:
    """List the folders of each table in a warehouse and flag the current ones.

    External tools can read current folders as plain Parquet. Patch rows are upserts by key,
    with the highest ``_patch`` taking precedence. The other folders hold superseded versions and
    uncommitted writes, and may be deleted while no job is running.
    """
    schema = "table_name string, location string, is_current boolean, is_patch boolean"
    return create_local_df(spark, sorted(Warehouse(spark, source).inventory()), schema)
