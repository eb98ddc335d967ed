"""Locate, validate and read the Parquet exports and feeds in a source folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lapsewise.sources import schemas
from lapsewise.sources.warehouse import Table, Warehouse

# SQL literals, by type, that never occur in an export. They flag columns missing from a file.
_MISSING_COLUMN_SENTINELS = {
    "string": r"'\U0010FFFF absent'",
    "bigint": "-9223372036854775807L",
    "timestamp": "TIMESTAMP '9999-12-31 23:59:59.999998Z'",
}


def locate_export(source: Warehouse, table: Table) -> list[str]:
    """Return a table's paths in the source's raw layer, falling back to ``raw_<name>.parquet``."""
    if source.has(table):
        return [source.root.locate(folder) for folder in source.folders(table)]
    name = f"raw_{table.name}.parquet"
    if not source.root.has(name):
        raise schemas.ExportError(
            f"Export {table.name} is missing: {source.root.locate(name)}"
        )
    return [source.root.locate(name)]


def read_export(source: Warehouse, table: Table) -> DataFrame:
    """Read a raw table with its declared all-string schema."""
    return read_validated(source.spark, table.name, locate_export(source, table))


def read_feed(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the feed at ``<source>/<name>.parquet`` with its declared schema."""
    return read_validated(spark, name, [f"{source}/{name}.parquet"])


def read_validated(
    spark: SparkSession, name: str, locations: Sequence[str]
) -> DataFrame:
    """Read the named export or feed, raising ``ExportError`` on a schema mismatch.

    Every file must have all declared columns. Without this check, Spark would silently fill
    missing columns with nulls.
    """
    schema = schemas.SOURCE_SCHEMAS[name]
    mismatches = find_schema_mismatches(spark, locations, schema)
    schemas.raise_on_schema_mismatch(
        name, [f"{column} is {actual}" for column, actual in mismatches.items()]
    )
    return spark.read.schema(schema).parquet(*locations)


def find_schema_mismatches(
    spark: SparkSession, locations: Sequence[str], expected_schema: StructType
) -> dict[str, str]:
    """Map each mismatched column to its actual type, or to 'missing' if any file lacks it."""
    inferred_df = spark.read.parquet(*locations)
    actual_types = dict(inferred_df.dtypes)
    mismatches = {
        field.name: actual_types.get(field.name, "missing")
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    }
    if len(inferred_df._jdf.inputFiles()) > 1:
        matched_schema = StructType(
            [field for field in expected_schema if field.name not in mismatches]
        )
        df = spark.read.schema(with_sentinel_defaults(matched_schema)).parquet(
            *locations
        )
        # Parquet statistics rule out the sentinels, so only the footer of a valid file is read.
        invalid_df = df.filter(has_missing_columns(matched_schema))
        missing = (
            invalid_df.select(
                F.explode(F.split(missing_column_names(matched_schema), ","))
            )
            .distinct()
            .collect()
        )
        mismatches |= {column: "missing" for (column,) in sorted(missing)}
    return mismatches


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a schema that makes Spark fill missing columns with sentinels instead of nulls."""
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                metadata={"EXISTS_DEFAULT": _get_sentinel(field)},
            )
            for field in schema
        ]
    )


def has_missing_columns(schema: StructType) -> Column:
    """Flag rows read using ``with_sentinel_defaults`` whose source file is missing any column."""
    return F.expr(" OR ".join(["false", *map(_is_column_missing, schema)]))


def missing_column_names(schema: StructType) -> Column:
    """Return a row's missing column names, comma-separated. Requires ``with_sentinel_defaults``."""
    return F.concat_ws(
        ",",
        *(F.when(F.expr(_is_column_missing(field)), field.name) for field in schema),
    )


def fingerprint(spark: SparkSession, locations: Sequence[str]) -> str:
    """Hash the files' paths, sizes and modification times without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([*locations])
    )
    digest_df = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    file_count, combined_hash = digest_df.first()
    return f"{file_count}:{combined_hash}"


def _get_sentinel(field: StructField) -> str:
    return _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]


def _is_column_missing(field: StructField) -> str:
    return f"{field.name} = {_get_sentinel(field)}"
