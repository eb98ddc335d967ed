"""Test that a rebuild parses each large export once and diffs tables without sorting."""

from __future__ import annotations

import pytest

from lapsewise.operators import spreading
from lapsewise.operators.frames import create_local_df
from lapsewise.plans import staging, tables
from lapsewise.plans.model import open_model
from lapsewise.quality.comparison import _diff_rows
from tests.support import assert_frames_equal, physical_plan, sorted_rows


@pytest.mark.parametrize("view", [staging.USAGE, staging.PAYMENTS])
def test_splits_valid_and_rejected_rows_in_single_pass(spark, messy, view):
    raw_df = open_model(spark, messy)[view.raw]
    with view.sorted_out(raw_df) as (valid_df, rejected_df):
        assert set(raw_df.inputFiles()).isdisjoint(
            valid_df.inputFiles() + rejected_df.inputFiles()
        )
        assert_frames_equal(valid_df, view.keyed(view.clean(raw_df)))
        assert_frames_equal(rejected_df, view.unkeyed(raw_df))


@pytest.mark.parametrize(
    "table, kept", [(tables.DIM_CUSTOMER, 0), (tables.USAGE_SUMMARY, None)]
)
def test_versions_are_compared_without_sorting(spark, monkeypatch, table, kept):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1)
    schema = "customer_id bigint, figure int"
    old_df = create_local_df(spark, [(kept, None), (1, None), (2, None)], schema)
    new_df = create_local_df(spark, [(kept, None), (2, 5), (3, None)], schema)
    diff_df = _diff_rows(table, old_df, new_df)
    assert "Sort" not in physical_plan(diff_df)
    assert sorted_rows(diff_df.drop("table_name")) == [
        ("added", '{"customer_id":3}'),
        ("changed", '{"customer_id":2}'),
        ("removed", '{"customer_id":1}'),
    ]
