"""Test that batch UDFs receive size-limited slices and process each row exactly once."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from lapsewise.llm.execution import make_batch_udf


def test_slices_large_batch_and_keeps_columns_aligned(spark):
    def echo(texts: pa.Array, ids: pa.Array) -> pa.Array:
        sizes = pa.array([texts.nbytes] * len(texts))
        return pa.StructArray.from_arrays([ids, sizes], ["number", "bytes"])

    echo_col = make_batch_udf(spark, echo, "number long, bytes long")(
        F.lpad("id", 1000, "x"), "id"
    )
    result = spark.range(0, 5001, 1, 1).select("id", echo_col.alias("echo")).collect()
    assert [(row.id, row.echo.number) for row in result] == [
        (n, n) for n in range(5001)
    ]
    assert max(row.echo.bytes for row in result) < 1_100_000
