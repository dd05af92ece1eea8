"""Filled-in quantities and expected records: small cases worked out by hand, and their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tradelens.functions.numbers import parse_positive
from tradelens.plans.estimates import complete_amounts, expected_by_month
from tradelens.sources.records import read_trade_records
from tradelens.streaming.common import RECORD_SCHEMA

T0 = dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc)


def test_missing_amounts_come_from_the_closest_group(spark):
    # Made-up records: five with 2 to 6 a unit in 2016, then ones without an amount that have less and less in common.
    row = lambda n, price, amount, code=" C1 ", unit="kg", year="2016", category="k": (
        n, 1, T0, T0, "Chile", year, code, None, unit and "Export", price, None, unit, amount, category
    )
    rows = [row(n, str(10.0 * n), "10") for n in range(2, 7)] + [
        row(10, "8", None), row(11, "8", "-1", code="c1", year="2015"), row(12, "8", "N/A", code="other"),
        row(13, "8", None, unit="t"), row(14, "NaN", None), row(15, "8", "0", code="", category=" K "), row(16, None, "3"),
        row(17, "8", None, unit=None),
    ]
    found = {r[0]: (r[1], r[2]) for r in complete_amounts(spark.createDataFrame([*rows, *rows], RECORD_SCHEMA)).collect()}
    assert len(found) == len(rows) and found[2] == (10.0, "reported") and found[16] == (3.0, "reported")
    assert [found[n] for n in (10, 11, 12, 15)] == [(2.0, "year"), (2.0, "code"), (2.0, "category"), (2.0, "category")]
    assert found[13] == found[14] == found[17] == (None, None)


def test_amounts_ignore_the_scale_of_prices(spark):
    records = read_trade_records(spark, tables("odd"))
    doubled = records.withColumn("price", (parse_positive("price") * 2).cast("string"))
    found = {r[0]: r[1:] for r in complete_amounts(records).collect()}
    assert {basis for _, basis in found.values()} >= {"reported", "year", "code", None}
    assert {r[0]: r[1:] for r in complete_amounts(doubled).collect()} == found


def test_recent_months_grow_as_earlier_ones_did(spark):
    month = lambda m: dt.datetime(2024, m, 20, tzinfo=dt.timezone.utc)
    # Made-up arrivals: (month reported, month loaded, records). January doubles after a month, February too.
    arrivals = [(1, 1, 10), (1, 2, 10), (2, 2, 6), (2, 3, 6), (3, 3, 5)]
    rows = [(m, at) for m, at, n in arrivals for _ in range(n)]
    record = lambda n, batch, reported, loaded: (n, batch, reported, loaded, *[None] * 10)
    feed = [record(n, at, month(m), month(at)) for n, (m, at) in enumerate(rows)]
    later = [record(n, 9, month(m), month(3)) for n, (m, _) in enumerate(rows)]
    early = [record(900, 1, month(2), month(1)), record(901, 1, month(1) - dt.timedelta(days=60), month(1))]
    for extra in ([], later, feed, early):
        found = {r[0].month: (r[1], r[2]) for r in expected_by_month(spark.createDataFrame([*feed, *extra], RECORD_SCHEMA)).collect()}
        assert found == {1: (20, 20.0), 2: (12, 12.0), 3: (5, pytest.approx(10.0))}
    assert expected_by_month(spark.createDataFrame([], RECORD_SCHEMA)).count() == 0
