"""Byte order of report keys and gap-free positions."""

from __future__ import annotations

from tradelens.operators.ordering import sequence_numbers
from tradelens.plans.delivered_reports import report_text_lines


def test_positions_follow_byte_order_without_gaps(spark):
    # Made-up country and year texts, with non-ASCII and case variants.
    pairs = [("brazil", "2016"), ("Zambia", "999"), ("Zambia", "2016"), ("Ísafjord", "1990"),
             ("BRAZIL", "2016"), ("Brazil", "2016.0"), ("Brazil", "16")]
    df = spark.createDataFrame(pairs, "country string, year string")
    got = [(r.country, r.year) for r in sequence_numbers(df, "country", ["year"]).orderBy("pos").collect()]
    expected = sorted(pairs, key=lambda p: (p[0].encode(), p[1].encode()))
    assert got == expected
    assert sorted(r.pos for r in sequence_numbers(df, "country", ["year"]).collect()) == list(range(1, 8))


def test_report_lines_sort_by_key_bytes(spark):
    rows = [("transactions_by_year", y, None, n, None, None) for y, n in
            [("999", 1), ("2016", 2), ("", 3), ("year", 4), ("16", 5)]]
    rows += [("amount_range_by_country_year", c, y, None, lo, hi) for c, y, lo, hi in
             [("brazil", "2016", 1.0, 2.0), ("Zambia", "2016", -8.0, -3.0), ("Ísafjord", "1990", float("nan"), float("nan"))]]
    df = spark.createDataFrame(
        rows, "report string, key_1 string, key_2 string, n_transactions long, value_1 double, value_2 double"
    )
    got = {}
    for r in report_text_lines(df).orderBy("report", "seq").collect():
        got.setdefault(r.report, []).append(r.line)
    assert got["transactions_by_year"] == ["\t3", "16\t5", "2016\t2", "999\t1", "year\t4"]
    assert got["amount_range_by_country_year"] == [
        "Zambia\t2016\tMinAmount: -8.00, MaxAmount: -3.00",
        "brazil\t2016\tMinAmount: 1.00, MaxAmount: 2.00",
        "Ísafjord\t1990\tMinAmount: NaN, MaxAmount: NaN",
    ]
