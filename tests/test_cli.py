"""Tests that the CLI exposes the job functions and their parameters."""

from __future__ import annotations

from datetime import date

import pytest

from lapsewise import cli
from tests.support import documented_columns


def test_job_names_are_unique_and_documented():
    names = [name for package in cli.PACKAGES for name in cli.discover_jobs(package)]
    assert len(names) == len(set(names))
    assert [name for name in names if not documented_columns(name)] == ["run_sql"]


def test_option_types_match_job_parameters():
    parse = cli.build_parser().parse_args
    args = parse("build_warehouse in --analysis-date 2026-01-01 --grace-days 7".split())
    assert (args.analysis_date, args.grace_days) == (date(2026, 1, 1), 7)
    assert parse("usage_clean in --strict".split()).strict is True
    assert parse("customer_snapshots in --cutoffs 2025-01-01".split()).cutoffs == [
        date(2025, 1, 1)
    ]
    assert parse("validation_suite in".split()).today == date.today()
    with pytest.raises(SystemExit):
        parse("resume_warehouse_build in".split())


def test_result_is_printed_or_written_to_output_path(
    spark, six_built, tmp_path, capsys
):
    cli.main(["panel_scorecard", six_built])
    assert "33.3" in capsys.readouterr().out

    output = str(tmp_path / "out")
    options = ["--length", "1", "--output", output, "--format", "csv"]
    cli.main(["at_risk_customers", six_built, *options])
    assert [
        row.customer_id for row in spark.read.csv(output, header=True).collect()
    ] == ["6"]


def test_run_sql_queries_views_and_stored_tables(spark, six_built, capsys):
    statement = "SELECT sum(amount_clean) FROM payments_clean JOIN dim_customer USING (customer_id)"
    cli.main(["run_sql", six_built, "--statement", statement])
    assert "79.99" in capsys.readouterr().out
