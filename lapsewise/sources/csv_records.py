"""A splittable CSV reader that preserves values exactly and reads file splits in parallel.

Spark's CSV source cannot split files with multiline fields, normalizes line breaks in those
fields, applies one header to all files and cannot distinguish missing fields from empty ones.
This module therefore reads files as lines of text and parses them with Spark's string functions.

Fields are delimited by commas and records by LF or CRLF. Fields may be double-quoted, with
embedded quotes escaped by doubling. A byte order mark and empty lines outside quotes are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewise.functions import bitmaps
from lapsewise.operators.joins import MAX_BROADCAST_KEYS
from lapsewise.sources.schemas import ExportError
from lapsewise.sources.scratch import truncate_lineage

_FIELD = r'((?:"[^"]*+")++|[^",]*+)'
_WELL_QUOTED = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_FILES_NAMED = 5


@dataclass(frozen=True)
class CsvFiles:
    """The column ``names`` in each ``file``'s header and the raw text of each data ``record``."""

    headers: DataFrame
    records: DataFrame

    def parse(self, columns: Sequence[str]) -> DataFrame:
        """Parse each record into ``file_name``, ``columns`` and, if malformed, a ``fault``.

        Column positions come from each file's header. Missing columns and empty fields are null.
        The ``fault`` struct holds the raw ``record`` and the error ``reason``.
        """
        positions = [
            (F.array_position("names", column) - 1).cast("int") for column in columns
        ]
        layouts_df = self.headers.select(
            "file",
            "file_name",
            F.size("names").alias("width"),
            F.array(*positions).alias("places"),
        )
        record = F.col("record")
        parsed_df = self.records.join(layouts_df, "file").withColumn(
            "fields", _split_fields(record)
        )
        field_count_error = F.format_string(
            "%d fields instead of %d", F.size("fields"), "width"
        )
        reason = F.when(
            record.contains('"') & ~record.rlike(_WELL_QUOTED), "stray quotes"
        )
        reason = reason.when(F.size("fields") != F.col("width"), field_count_error)
        parsed_df = parsed_df.withColumn("reason", reason)
        values = [
            _unquote(F.get("fields", F.col("places")[i])) for i in range(len(columns))
        ]
        error = F.when(F.col("reason").isNotNull(), F.struct("record", "reason"))
        return parsed_df.select("file_name", *values, error).toDF(
            "file_name", *columns, "fault"
        )


def read_csv(spark: SparkSession, location: str) -> CsvFiles:
    """Read the records of a file or folder, treating each file's first record as its header.

    A multiline record runs from one line with an odd quote count to the next, so a running count
    of those lines per file assigns each line to its record. Only multiline records and the first
    non-empty line of each split are shuffled; all other lines are parsed in their input
    partition. Raises ``ExportError`` if a file ends with an unclosed quote.
    """
    lines = spark.read.text(location, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.expr(
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd"""
        ),
        "value",
    )
    odd_lines_df, splits_df = _count_quotes(lines)
    _check_unclosed_quotes(splits_df)
    masks_df = _build_line_masks(odd_lines_df, splits_df)
    flagged_df = lines.withColumn("block", bitmaps.block(F.col("line"))).join(
        masks_df, "block", "left"
    )
    needs_assembly = F.expr("getbit(coalesce(picked, 0), int(line & 63)) = 1")
    offsets_df = splits_df.select("file", "split", "odd_before")
    assembled_df = _assemble(
        flagged_df.filter(needs_assembly).join(offsets_df, ["file", "split"])
    )

    header = F.min(F.struct("split", "line", "value")).alias("header")
    headers_df = (
        assembled_df.groupBy("file")
        .agg(header)
        .select(
            "file",
            _file_name(),
            F.struct("header.split", "header.line").alias("header_place"),
            F.transform(
                _split_fields(_strip_carriage_return(F.col("header.value"))), _unquote
            ).alias("names"),
        )
    )
    headers_df = truncate_lineage(headers_df, "csv-headers")
    body_df = assembled_df.join(headers_df.select("file", "header_place"), "file")
    body_df = body_df.filter(F.struct("split", "line") != F.col("header_place")).select(
        "file", "value"
    )
    body_df = body_df.union(
        flagged_df.filter(~needs_assembly & _is_non_empty_line()).select(
            "file", "value"
        )
    )
    return CsvFiles(
        headers_df,
        body_df.select("file", _strip_carriage_return(F.col("value")).alias("record")),
    )


def _count_quotes(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines with an odd quote count, and summary statistics for each split.

    The statistics count those lines in the split (``odd_lines``) and earlier in the file
    (``odd_before``), and give the IDs of the split's ``first``, first non-empty
    (``first_filled``) and ``last`` lines.
    """
    # A numeric min allows hash aggregation; a string min would force sort aggregation.
    groups_df = lines.groupBy(
        "file", "split", F.expr("if(odd = 1, line, NULL) AS line")
    ).agg(
        F.min("line").alias("first"),
        F.min(F.when(_is_non_empty_line(), F.col("line"))).alias("first_filled"),
        F.max("line").alias("last"),
    )
    groups_df = truncate_lineage(groups_df, "csv-quotes")
    splits_df = groups_df.groupBy("file", "split").agg(
        F.count("line").alias("odd_lines"),
        *(F.min(column).alias(column) for column in ("first", "first_filled")),
        F.max("last").alias("last"),
    )
    running_total = F.sum("odd_lines").over(Window.partitionBy("file").orderBy("split"))
    splits_df = truncate_lineage(
        splits_df.withColumn("odd_before", running_total - F.col("odd_lines")),
        "csv-splits",
    )
    return (
        groups_df.filter("line IS NOT NULL").select("file", "split", "line"),
        splits_df,
    )


def _build_line_masks(odd_lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Build a ``picked`` bitmask per ``block``, marking multiline records and candidate headers."""
    # Treat a split that starts inside a quoted field as opening the quote on its first line.
    continuations_df = splits_df.filter("odd_before % 2 = 1").selectExpr(
        "file", "split", "first AS line"
    )
    window = Window.partitionBy("file", "split").orderBy("line")
    paired_df = odd_lines_df.union(continuations_df).withColumns(
        {
            "opens": F.row_number().over(window) % 2 == 1,
            "until": F.lead("line").over(window),
        }
    )
    spans_df = paired_df.filter("opens").join(splits_df, ["file", "split"])
    spans_df = spans_df.selectExpr("line", "coalesce(until, last) AS until").union(
        splits_df.filter("first_filled IS NOT NULL").select(
            "first_filled", "first_filled"
        )
    )
    blocks = F.sequence(bitmaps.block(F.col("line")), bitmaps.block(F.col("until")))
    line_ids_df = spans_df.withColumn("block", F.explode(blocks)).selectExpr(
        "block",
        "explode(sequence(greatest(line, block * 64), least(until, block * 64 + 63))) AS n",
    )
    masks_df = line_ids_df.groupBy("block").agg(
        bitmaps.bitmask_agg(F.col("n")).alias("picked")
    )
    masks_df = truncate_lineage(masks_df, "csv-picks")
    return F.broadcast(masks_df) if masks_df.count() <= MAX_BROADCAST_KEYS else masks_df


def _check_unclosed_quotes(splits_df: DataFrame) -> None:
    files_df = splits_df.groupBy("file").agg(F.sum("odd_lines").alias("odd_lines"))
    invalid_files = [
        row.file
        for row in files_df.filter("odd_lines % 2 = 1").sort("file").take(_FILES_NAMED)
    ]
    if invalid_files:
        raise ExportError(f"A quote is never closed in {', '.join(invalid_files)}")


def _assemble(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each record, keeping the position of its first line."""
    window = Window.partitionBy("file", "split").orderBy("line")
    cumulative_df = lines.withColumn(
        "odd_so_far", F.col("odd_before") + F.sum("odd").over(window)
    )
    record_key = F.expr(
        "if(odd = 1 OR odd_so_far % 2 = 1, array((odd_so_far + 1) div 2), array(split, line))"
    )
    parts = F.sort_array(F.collect_list(F.struct("split", "line", "value"))).alias(
        "parts"
    )
    records_df = (
        cumulative_df.groupBy("file", record_key)
        .agg(parts)
        .selectExpr(
            "file",
            "parts[0].split AS split",
            "parts[0].line AS line",
            r"array_join(parts.value, '\n') AS value",
        )
    )
    return truncate_lineage(records_df, "csv-records").filter(_is_non_empty_line())


def _is_non_empty_line() -> Column:
    return ~F.col("value").isin("", "\r")


def _file_name() -> Column:
    # Spark percent-encodes the path but leaves "+" as is, so escape it before decoding.
    return F.expr(
        "url_decode(replace(substring_index(file, '/', -1), '+', '%2B')) AS file_name"
    )


def _split_fields(record: Column) -> Column:
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G{_FIELD},"), 1
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
