"""Test the generic operators for correctness and data skew handling."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapsewise.operators import joins, keys, ordering, timelines
from lapsewise.operators.frames import create_local_df
from lapsewise.plans import tables
from lapsewise.plans.model import open_model
from tests.support import (
    format_rows,
    assert_frames_equal,
    generated_code,
    physical_plan,
    rows,
    setting,
    sorted_rows,
)

CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


def make_skewed_df(spark, num_rows: int = 24_000):
    """Return a DataFrame with key 5 in about a third of its rows and a few null keys."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 5, nullif(id % 101, 7)) AS key"
    )


def largest_task_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_surrogate_keys_match_global_row_number_and_split_ties_across_partitions(spark):
    df = make_skewed_df(spark).select("key")
    expected = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("key"))).cast("bigint") + 99
    )
    with setting(spark, CLUSTER_LIKE_CONF):
        result_df = ordering.assign_surrogate_key(df, ["key"], "number", start=100)
        rows_per_file_df = result_df.groupBy(F.input_file_name()).count()
        assert max(size for _, size in rows_per_file_df.collect()) < 24_000 / 6
    assert_frames_equal(result_df, df.select(expected.alias("number"), "key"))


def test_cumulative_counts_match_window_running_total(spark):
    frequencies_df = spark.range(400).selectExpr(
        "id % 2 AS side", "id - 150 AS value", "id % 7 AS count"
    )
    window = Window.partitionBy("side")
    expected_df = frequencies_df.withColumns(
        {
            "below": F.sum("count").over(window.orderBy("value")) - F.col("count"),
            "population": F.sum("count").over(window),
        }
    )
    result_df = ordering.with_cumulative_counts(
        frequencies_df, "value", F.expr("floor(value / 30)"), ["side"]
    )
    assert_frames_equal(result_df, expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(spark, how):
    lookup_df = spark.range(120).selectExpr("id % 60 AS key", "id AS attribute")
    with setting(spark, CLUSTER_LIKE_CONF):
        unsalted_df = (
            make_skewed_df(spark)
            .join(lookup_df, "key", how)
            .select("id", "key", "attribute")
        )
        salted_df = joins.salted_join(
            make_skewed_df(spark), lookup_df, ["key"], "id", how, rows_per_slice=200
        )
        assert_frames_equal(salted_df, unsalted_df)
        assert (
            largest_task_share(salted_df)
            < 0.2
            < 1 / 3
            < largest_task_share(unsalted_df)
        )


def test_salted_anti_join_distributes_hot_and_null_keys(spark):
    df = make_skewed_df(spark).selectExpr("id", "if(id % 3 = 1, NULL, key) AS key")
    lookup_df = spark.range(6, 60).selectExpr("id AS key", "id AS attribute")
    with setting(spark, CLUSTER_LIKE_CONF):
        salted_df = joins.salted_join(
            df, lookup_df, ["key"], "id", "left_anti", rows_per_slice=200
        )
        assert_frames_equal(
            salted_df, df.join(lookup_df, "key", "left_anti").select("id", "key")
        )
        assert largest_task_share(salted_df) < 0.2


def test_salted_join_handles_lookup_side_skew(spark):
    df = spark.range(120).selectExpr("id AS row", "id % 60 AS key")
    options = {"rows_per_slice": 200, "spread_lookup_by": "id"}
    with setting(spark, CLUSTER_LIKE_CONF):
        salted_df = joins.salted_join(
            df, make_skewed_df(spark), ["key"], "row", **options
        )
        assert_frames_equal(
            salted_df, df.join(make_skewed_df(spark), "key").select("row", "key", "id")
        )
        assert largest_task_share(salted_df) < 0.2
    with pytest.raises(ValueError, match="Only an inner join"):
        joins.salted_join(df, make_skewed_df(spark), ["key"], "row", "left", **options)


def test_salted_join_is_correct_when_hot_keys_exceed_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    lookup_df = spark.range(101).selectExpr("id AS key", "-id AS attribute")
    salted_df = joins.salted_join(
        make_skewed_df(spark), lookup_df, ["key"], "id", rows_per_slice=10
    )
    assert_frames_equal(
        salted_df,
        make_skewed_df(spark).join(lookup_df, "key").select("id", "key", "attribute"),
    )


def test_deduplicate_by_key_collapses_duplicates_and_drops_conflicts(spark):
    df = create_local_df(
        spark,
        [(1, "a", None), (1, "a", None), (2, "a", None), (2, "a", 0), (3, None, None)],
        "key int, text string, number int",
    )
    assert sorted_rows(keys.deduplicate_by_key(df, "key")) == [
        (1, "a", None),
        (3, None, None),
    ]


def test_primary_key_audit_counts_null_and_duplicate_keys_separately(spark):
    df = create_local_df(
        spark, [(1, 1)] * 3 + [(1, None)] * 2 + [(2, 1)], "a int, b int"
    )
    assert rows(keys.audit_primary_key(df, ["a", "b"])) == [(6, 2, 1, False)]
    assert rows(keys.audit_primary_key(df.limit(0), ["a", "b"])) == [(0, 0, 0, True)]
    with pytest.raises(keys.PrimaryKeyError, match=r"pairs breaks its key \(a, b\)"):
        keys.enforce_primary_key(df, ["a", "b"], "pairs")


@pytest.mark.parametrize("last", ["b", "date_from_unix_date(b)", "string(b)"])
@pytest.mark.parametrize("fault", [None, (1, 63), (1, -1), (2, None), (None, 7)])
def test_fast_primary_key_check_detects_single_violation(spark, last, fault):
    valid_rows = [(a, b) for a in (1, 2) for b in range(-70, 130)]
    df = create_local_df(
        spark, [*valid_rows, fault] if fault else valid_rows, "a int, b int"
    )
    assert keys.holds_key(df.withColumn("b", F.expr(last)), ["a", "b"]) == (
        fault is None
    )


def test_as_of_join_uses_latest_state_including_same_day_and_null_values(spark):
    events_df = create_local_df(
        spark, [(1, 1), (1, 2), (1, 4), (1, 6), (2, 9)], "key int, day int"
    )
    changes = [(1, 2, "a"), (1, 5, None), (3, 0, "c")]
    states_df = create_local_df(spark, changes, "key int, day int, state string")
    joined_df = timelines.as_of_join(events_df, states_df, "key", "day")
    assert format_rows(joined_df.orderBy("key", "day")) == [
        "1 1 -",
        "1 2 a",
        "1 4 a",
        "1 6 -",
        "2 9 -",
    ]


def test_merge_intervals_handles_max_gap_and_nested_intervals(spark):
    day_offsets = [(0, 100), (10, 20), (10, 15), (130, 130), (161, 170)]
    start = date(2024, 1, 1)
    intervals_df = create_local_df(
        spark,
        [
            (1, start + timedelta(first), start + timedelta(last), 1)
            for first, last in day_offsets
        ],
        "key int, first_day date, last_day date, pieces int",
    )
    assert format_rows(
        timelines.merge_intervals(intervals_df, "key", 30).orderBy("number")
    ) == [
        "1 1 2024-01-01 - 2024-05-10 4",
        "1 2 2024-06-10 31 2024-06-19 1",
    ]


def test_accumulate_changes_fills_missing_steps(spark):
    changes_df = create_local_df(
        spark,
        [(3, 2, 1), (3, 1, 1), (6, -3, 5), (9, 4, 4)],
        "step int, level int, flow int",
    )
    result_df = timelines.accumulate_changes(changes_df, "step", ["level"], F.lit(7))
    assert sorted_rows(result_df) == [
        (3, 3, 2),
        (4, 3, 0),
        (5, 3, 0),
        (6, 0, 5),
        (7, 0, 0),
    ]


def test_cleaning_parses_each_key_once_and_prunes_unused_columns(spark, six):
    model = open_model(spark, six)
    for table in (tables.USAGE_SUMMARY, tables.MONTHLY_REVENUE):
        code = generated_code(model[table])
        assert (code.count("toLongExact"), code.count("stringToDate")) == (1, 1)
    assert "logins" not in physical_plan(model[tables.USAGE_SUMMARY])
    assert "SortAggregate" not in physical_plan(model[tables.FACT_USAGE_DAILY])


@pytest.mark.parametrize("view", tables.STAGING, ids=str)
def test_cleaning_codegen_produces_small_methods(spark, six, view):
    sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", generated_code(open_model(spark, six)[view])
    )
    assert 0 < max(map(int, sizes)) < 2000
