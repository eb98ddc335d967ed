"""Test that the quantiles job joins daily usage to customers in bounded-size partitions."""

from __future__ import annotations

import re

from lapsewise.operators import spreading
from lapsewise.sketches.jobs import approx_usage_quantiles
from tests.support import physical_plan, rows, setting, write_source


def test_join_partition_count_scales_with_usage_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 5)
    ids = [str(i) for i in range(1, 101)]
    exports = {
        "raw_customers": [(id_, *[None] * 6) for id_ in ids],
        "raw_usage": [(id_, "2026-07-01", "1", id_, "1", "true") for id_ in ids],
    }
    with setting(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        quantiles_df = approx_usage_quantiles(spark, write_source(tmp_path, exports))
        plan = physical_plan(quantiles_df)
        assert [row[2:] for row in rows(quantiles_df)] == [(100, 100, 50, 90, 99)]
    assert len(re.findall(r"hashpartitioning\(customer_id#\w+, 20\)", plan)) == 2
