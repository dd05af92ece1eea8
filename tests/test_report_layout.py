"""The combined eight-report result against each report computed alone."""

from __future__ import annotations

import pytest

from tests.compare import same_rows
from tests.conftest import tables
from tradelens.plans import delivered_reports as reports
from tradelens.sources.lines import read_trade_lines


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_filtering_the_combined_result_gives_each_report(spark, data):
    fields = reports.delivered_fields(read_trade_lines(spark, tables(data)))
    combined = reports.all_reports_from_fields(fields).cache()
    try:
        for name in reports.REPORT_NAMES:
            alone = [tuple(r) for r in reports.report_rows(name, fields).collect()]
            filtered = [tuple(r) for r in combined.where(f"report = '{name}'").collect()]
            assert alone and same_rows(filtered, alone) is None, name
    finally:
        combined.unpersist()


def test_monthly_reports_equal_reports_of_each_month(spark):
    """Each delivery month's rows equal the eight reports over that month's files alone."""
    from pyspark.sql import functions as F

    from tradelens.plans import file_checks
    from tradelens.sources.lines import read_trade_files_table

    folder = tables("odd")
    monthly = reports.report_changes_between_periods(spark, folder).cache()
    try:
        years = monthly.where("report = 'transactions_by_year'").select(
            "period", F.col("key_1").alias("year"), "n_transactions", "previous_period",
            F.col("change_1").cast("long").alias("change"),
        )
        expected = file_checks.transactions_by_year_and_period(spark, folder)
        assert same_rows([tuple(r) for r in years.collect()], [tuple(r) for r in expected.collect()]) is None
        files = read_trade_files_table(spark, folder).select(
            "file_id", F.trunc(F.to_date(F.regexp_extract("file_name", r"tx_([0-9]{8})", 1), "yyyyMMdd"), "month").alias("p")
        )
        lines = read_trade_lines(spark, folder).join(files, "file_id")
        for (period,) in monthly.select("period").distinct().collect():
            alone = reports.all_reports_from_fields(reports.delivered_fields(lines.where(F.col("p") == period).drop("p")))
            got = monthly.where(F.col("period") == period).select(*alone.columns)
            assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in alone.collect()]) is None, period
    finally:
        monthly.unpersist()
