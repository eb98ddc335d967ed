"""Helpers for writing small exports and comparing results."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lapsewise.sources import schemas
from lapsewise.sources.warehouse import Warehouse

SOURCE_SCHEMAS = {
    f"raw_{name}": schema for name, schema in schemas.EXPORTS.items()
} | schemas.FEEDS


class Stopped(Exception):
    """Raised by a test to simulate a job being killed at that point."""


def reopen(warehouse: Warehouse) -> Warehouse:
    """Open a new Warehouse on the same root to simulate a job restart."""
    return Warehouse(warehouse.spark, warehouse.root.uri)


@contextmanager
def setting(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_rows(path: Path, name: str, rows: Sequence[Sequence]) -> None:
    """Write rows of the named export or feed as one Parquet file."""
    schema = to_arrow_schema(SOURCE_SCHEMAS[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_source(folder: Path, rows_by_table: Mapping[str, Sequence[Sequence]]) -> str:
    """Write a complete source folder, using empty tables for omitted exports and feeds."""
    for name in SOURCE_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, rows_by_table.get(name, ()))
    return str(folder)


def run_sql(query: str, source: str) -> pa.Table:
    """Run a DuckDB query against the Parquet files in a source folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(source).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return pa.table(connection.sql(query))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in ascending order, nulls last."""
    return sorted(rows(result), key=_sort_key)


def format_rows(result: DataFrame) -> list[str]:
    """Format each row as one line, preserving order, for comparison with hand-written expected values."""
    return [
        " ".join("-" if value is None else str(value) for value in row)
        for row in rows(result)
    ]


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, comparing floats with a small tolerance."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    actual_rows, expected_rows = map(
        rows if ordered else sorted_rows, (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not all(map(_is_close, a, b))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def documented_columns(job_name: str) -> list[str]:
    """Return the output columns listed for a job in ``docs/jobs.md``."""
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    section = docs.split(f"### {job_name}\n")[1].split("\n#")[0]
    return re.findall(r"`(\w+)`", section.partition("Columns:")[2])


def physical_plan(result: DataFrame) -> str:
    """Return the physical plan as a string, whether or not it has been executed."""
    return result._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(result: DataFrame) -> int:
    """Execute a copy of the plan and return the total number of shuffle records written."""
    with setting(result.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = result.select("*")._jdf.queryExecution().executedPlan()
    plan.execute().count()

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    return sum_shuffle_records(plan)


def generated_code(result: DataFrame) -> str:
    """Return the Java code that Spark generates for a plan, including method sizes."""
    # Disable AQE, because an adaptive plan has no generated code until it is executed.
    aqe_disabled = setting(result.sparkSession, {"spark.sql.adaptive.enabled": "false"})
    with aqe_disabled, redirect_stdout(io.StringIO()) as output:
        result.select("*").explain("codegen")
    return output.getvalue()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, round(v, 6) if isinstance(v, float) else v) for v in row)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
