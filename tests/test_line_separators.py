"""Texts that end in a Unicode line separator are neither numbers nor years."""

from __future__ import annotations

import pytest

from tradelens.plans import feed_reports, file_checks, learning
from tradelens.sources.records import ALL_COLUMNS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up rows: good ones, and ones whose year or price ends in U+0085, U+2028 or U+2029."""
    import datetime as dt

    root = tmp_path_factory.mktemp("separators")
    at = dt.datetime(2024, 1, 1)
    texts = [("2015", "10"), ("2016", "12"), *((f"2016{c}", "12") for c in "\x85\u2028\u2029"), *(("2016", f"12{c}") for c in "\x85\u2028\u2029")]
    rows = []
    for i, (year, price) in enumerate(texts):
        values = {"record_id": i, "batch_id": 1, "reported_at": at, "loaded_at": at, "country": "Chile", "year": year, "price": price}
        rows.append(tuple(values.get(c) for c in ALL_COLUMNS))
    rows.append(tuple({"record_id": 99, "batch_id": 1, "reported_at": at, "loaded_at": at, "country": "Peru", "year": "2010"}.get(c) for c in ALL_COLUMNS))
    spark.createDataFrame(rows, "record_id long, batch_id long, reported_at timestamp, loaded_at timestamp, " + ", ".join(f"{c} string" for c in ALL_COLUMNS[4:])).write.parquet(str(root / "trade_records.parquet"))
    lines = [(1, 1, "header")] + [(1, n + 2, f"Chile;{year};c;d;Export;{price};1;u;3;x") for n, (year, price) in enumerate(texts)]
    spark.createDataFrame(lines, "file_id long, line_no long, line string").write.parquet(str(root / "trade_lines.parquet"))
    files = [(1, "monthly/undated.csv", "monthly", at, 9)]
    spark.createDataFrame(files, "file_id long, file_name string, feed string, delivered_at timestamp, declared_lines long").write.parquet(str(root / "trade_files.parquet"))
    return str(root)


def test_years_and_prices_end_where_the_text_ends(spark, folder):
    trend = feed_reports.price_trend_by_country(spark, folder).collect()
    assert [(r.country_key, r.n_years, r.slope) for r in trend] == [("chile", 2, 2.0)]
    forecast = {r.country_key: r.forecast_year for r in learning.forecast_country_year_counts(spark, folder).collect()}
    assert forecast == {"chile": 2017, "peru": 2017}
    assert file_checks.invalid_measure_values(spark, folder).count() == 3
    assert file_checks.parse_failure_rates_by_file(spark, folder).first().n_price_valid == 5


def test_undated_files_count_under_a_null_month(spark, folder):
    rows = file_checks.transactions_by_year_and_period(spark, folder).collect()
    assert sum(r.n_transactions for r in rows) == 8
    assert all(r.period is None and r.previous_period is None for r in rows)
