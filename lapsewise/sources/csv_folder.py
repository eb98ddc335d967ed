"""Load a folder of CSV files that differ in column order, quoting and line endings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewise.sources import schemas
from lapsewise.sources.csv_records import read_csv
from lapsewise.sources.scratch import truncate_lineage
from lapsewise.sources.warehouse import Table, Warehouse


def load_csv_folder(warehouse: Warehouse, folder: str, export: str) -> DataFrame:
    """Replace a raw table with a folder's records, and return it with each row's ``file_name``.

    Records with invalid quoting, or a field count that differs from their file's header, are
    written to a quarantine table.
    """
    table = Table("raw", export)
    valid_df, malformed_df = read_csv_folder(
        warehouse.spark, folder, schemas.EXPORTS[export].names
    )
    warehouse.publish(
        *warehouse.stage_all(
            {table: valid_df, malformed_records_table(export): malformed_df}
        )
    )
    return warehouse.read(table)


def malformed_records_table(export: str) -> Table:
    """Return the quarantine table for an export's malformed CSV records."""
    return Table("quarantine", f"malformed_{export}")


def read_csv_folder(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid records parsed into ``columns`` and the malformed records as raw text."""
    # Parsing costs far more than materializing the result, so both outputs share one pass.
    parsed_df = truncate_lineage(read_csv(spark, folder).parse(columns), "csv-fields")
    return (
        parsed_df.filter("fault IS NULL").drop("fault"),
        parsed_df.filter("fault IS NOT NULL").select("file_name", "fault.*"),
    )
