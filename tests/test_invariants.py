"""Laws the results obey whatever the data."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import same_rows
from tests.conftest import tables
from tradelens.functions.numbers import parse_number
from tradelens.operators import analyses
from tradelens.plans import delivered_reports, feed_reports
from tradelens.sources.lines import read_trade_lines
from tradelens.sources.records import read_trade_records


def test_counts_sum_to_rows(spark):
    folder = tables("odd")
    rows = read_trade_records(spark, folder).count()
    assert feed_reports.count_by_country_year(spark, folder).agg(F.sum("n_transactions")).first()[0] == rows
    rollup = feed_reports.counts_rollup_country_year_flow(spark, folder)
    sums = {r.level: r.total for r in rollup.groupBy("level").agg(F.sum("n_rows").alias("total")).collect()}
    assert sums == {0: rows, 1: rows, 2: rows, 3: rows}


def test_year_counts_sum_to_lines_with_a_year(spark):
    folder = tables("odd")
    fields = delivered_reports.delivered_fields(read_trade_lines(spark, folder), ("year",))
    expected = fields.where("year <> ''").count()
    got = delivered_reports.transactions_by_year(spark, folder).agg(F.sum("n_transactions")).first()[0]
    assert got == expected


def test_mean_lies_within_range_on_finite_groups(spark):
    folder = tables("sf0.01")
    means = feed_reports.avg_price_by_country_year(spark, folder)
    ranges = feed_reports.price_range_by_country_year(spark, folder)
    joined = means.join(ranges, ["country_key", "year"]).where(
        ~F.isnan("avg_price") & (F.abs("avg_price") != float("inf"))
    )
    rows = joined.collect()
    assert rows
    for r in rows:
        slack = 1e-12 * max(abs(r.min_price), abs(r.max_price), 1.0)
        assert r.min_price - slack <= r.avg_price <= r.max_price + slack, r


def test_results_do_not_depend_on_partitioning(spark):
    lines = read_trade_lines(spark, tables("odd"))
    one = delivered_reports.delivered_fields(lines)
    many = delivered_reports.delivered_fields(lines.repartition(13, "line"))
    for name in ("amount_range_by_country_year", "transactions_by_flow"):
        a = [tuple(r) for r in getattr(analyses, name)(one).collect()]
        b = [tuple(r) for r in getattr(analyses, name)(many).collect()]
        assert same_rows(a, b) is None, name
    a = [tuple(r) for r in delivered_reports.all_reports_from_fields(one).collect()]
    b = [tuple(r) for r in delivered_reports.all_reports_from_fields(many).collect()]
    assert same_rows(a, b, rel=1e-12) is None


# Java's accepted number spellings, written independently of the library's pattern.
_DIGITS = r"[0-9]+"
_JAVA_DECIMAL = re.compile(rf"[+-]?(({_DIGITS}(\.[0-9]*)?)|(\.{_DIGITS}))([eE][+-]?{_DIGITS})?[fFdD]?")
_JAVA_HEX = re.compile(r"[+-]?0[xX](([0-9a-fA-F]+\.?)|([0-9a-fA-F]*\.[0-9a-fA-F]+))[pP][+-]?[0-9]+[fFdD]?")
_JAVA_WORDS = re.compile(r"[+-]?(NaN|Infinity)")


def _java_value(text: str):
    t = text.strip("".join(chr(i) for i in range(33)))
    if _JAVA_WORDS.fullmatch(t):
        return float(t.replace("Infinity", "inf"))
    if _JAVA_DECIMAL.fullmatch(t):
        return float(t.rstrip("fFdD"))
    if _JAVA_HEX.fullmatch(t):
        body = t.rstrip("fFdD")
        sign = -1.0 if body.startswith("-") else 1.0
        return sign * float.fromhex(body.lstrip("+-"))
    return None


_pieces = st.sampled_from(
    ["", "+", "-", "0", "1", "7", "12", ".", "e", "E", "-", "+", "5", "x", "X", "p", "P", "a", "F", "d", "f", "D",
     "NaN", "Infinity", "inf", "nan", ",", " ", "\t", " ", "0x", "1e3", ".5", "9"]
)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(_pieces, min_size=1, max_size=6).map("".join), min_size=1, max_size=40))
def test_parsing_matches_java_grammar(spark, texts):
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number("t")).collect()]
    for text, value in zip(texts, got):
        expected = _java_value(text)
        if expected is None:
            assert value is None, text
        else:
            assert value is not None, text
            assert (math.isnan(value) and math.isnan(expected)) or value == expected, text


_field_text = st.text(alphabet=st.sampled_from(list('ab ";\t,.1-') + [" ", "é"]), max_size=6)


@settings(max_examples=40, deadline=None)
@given(st.lists(_field_text, min_size=1, max_size=25))
def test_split_matches_python_split(spark, lines):
    from tradelens.sources.lines import FIELDS, split_fields, trimmed_line_fields

    rows = [(1, i + 2, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_id long, line_no long, line string")
    raw = {r.line_no: r for r in split_fields(df).collect()}
    clean = {r.line_no: r for r in trimmed_line_fields(df, FIELDS, keep=("line_no",)).collect()}
    blank = "".join(chr(i) for i in range(33))
    for _, line_no, line in rows:
        parts = line.split(";")
        assert raw[line_no].n_fields == len(parts)
        for i, name in enumerate(FIELDS):
            piece = parts[i] if i < len(parts) else ""
            assert raw[line_no][name] == (piece or None)
            assert clean[line_no][name] == piece.strip(blank)
