"""Physical plans: pruned scans, partial aggregation, one scan for all reports."""

from __future__ import annotations

import pytest

from tests.conftest import tables
from tradelens.plans import clean_table, delivered_reports, feed_reports, file_checks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_count_reads_one_column(spark):
    plan = _plan(feed_reports.transactions_by_year_records(spark, tables("sf0.001")))
    assert "ReadSchema: struct<year:string>" in plan
    assert "partial_count" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_mean_reads_only_needed_columns(spark):
    plan = _plan(feed_reports.country_flow_avg_price_by_year_records(spark, tables("sf0.001")))
    assert "ReadSchema: struct<year:string,flow:string,price:string,country:string>" in plan or (
        "ReadSchema: struct<country:string,year:string,flow:string,price:string>" in plan
    )
    assert "partial_avg" in plan


def test_all_reports_scan_lines_once_and_shuffle_once(spark):
    plan = _plan(delivered_reports.all_reports_one_scan(spark, tables("sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<line_no:bigint,line:string>" in plan


def test_copied_files_are_compared_in_one_scan(spark):
    plan = _plan(file_checks.duplicate_file_deliveries(spark, tables("odd")))
    assert plan.count("FileScan parquet") == 1


def test_clean_table_splits_each_kept_line_once(spark):
    kept = clean_table.clean_trade_table(spark, tables("odd"))._jdf.queryExecution().optimizedPlan().toString().partition("Join LeftAnti")[0]
    assert kept.count("split(") == 1


PYTHON_ALLOWED = {
    "report_files_text": "ArrowEvalPython",  # number text on aggregated report rows
    "iterative_trimmed_mean_price_by_category": "FlatMapGroupsInPandas",  # sums of each group's blocks of values
}
