"""Test that partition count scales with table size so rows per task stay bounded."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lapsewise.operators import spreading
from lapsewise.plans.model import open_model
from lapsewise.plans.tables import FACT_USAGE_DAILY
from lapsewise.quality.gate import build_unvalidated_tables
from tests.support import rows, write_source


@pytest.mark.parametrize("customers", [1500, 4500])
def test_daily_usage_aggregation_bounds_partition_size(
    spark, tmp_path, monkeypatch, customers
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 300)
    records = [(str(i), "2026-07-01", "1", "5", "1", "true") for i in range(customers)]
    model = open_model(spark, write_source(tmp_path, {"raw_usage": records * 2}))
    for usage_df in (
        model[FACT_USAGE_DAILY],
        build_unvalidated_tables(model)[FACT_USAGE_DAILY],
    ):
        assert rows(usage_df.groupBy("minutes_used_clean").count()) == [(10, customers)]
        partition_sizes_df = (
            usage_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        assert max(count for _, count in rows(partition_sizes_df)) <= 300
