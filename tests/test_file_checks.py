"""File checks on small made-up deliveries with odd rows."""

from __future__ import annotations

import datetime as dt

from tradelens.operators import file_checks as checks

UTC = dt.timezone.utc
FILES_SCHEMA = "file_id long, file_name string, feed string, delivered_at timestamp, declared_lines long"
LINES_SCHEMA = "file_id long, line_no long, line string"


def _files(spark, rows):
    return spark.createDataFrame(rows, FILES_SCHEMA)


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_late_deliveries_boundary_and_bad_dates(spark):
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    # Made-up delivery records: exactly 30 days, one second more, invalid and missing dates.
    files = _files(spark, [
        (1, "monthly/tx_20240301_1.csv", "monthly", base + dt.timedelta(days=30), 1),
        (2, "monthly/tx_20240301_2.csv", "monthly", base + dt.timedelta(days=30, seconds=1), 1),
        (3, "monthly/tx_20240230_3.csv", "monthly", base + dt.timedelta(days=400), 1),
        (4, "adhoc/report.csv", "adhoc", base + dt.timedelta(days=400), 1),
        (5, "annual/tx_20230101_5.csv", "annual", base, 1),
    ])
    got = sorted(tuple(r) for r in checks.late_deliveries(files).collect())
    assert got == [(2, "monthly/tx_20240301_2.csv", 30), (5, "annual/tx_20230101_5.csv", 425)]


def test_manifest_statuses(spark):
    now = dt.datetime(2024, 1, 1, tzinfo=UTC)
    files = _files(spark, [
        (1, "a", "monthly", now, 2), (2, "b", "monthly", now, None), (3, "c", "monthly", now, 5), (4, "d", "monthly", now, None),
    ])
    lines = _lines(spark, [(1, 1, "h"), (1, 2, ""), (2, 1, "h"), (3, 1, "h")])
    got = {r.file_id: (r.declared_lines, r.actual_lines, r.status) for r in checks.manifest_check(files, lines).collect()}
    assert got == {1: (2, 2, "ok"), 2: (None, 1, "undeclared"), 3: (5, 1, "mismatch"), 4: (None, 0, "empty")}


def test_duplicates_need_equal_text_at_every_position(spark):
    t = [dt.datetime(2024, 1, d, tzinfo=UTC) for d in range(1, 6)]
    files = _files(spark, [(i + 1, f"f{i + 1}", "monthly", t[i], None) for i in range(5)] + [(9, "f9", "resend", t[0], None)])
    body = ["h", "Brazil;2016", "Chile;2015"]
    lines = _lines(spark, [
        *[(1, i + 1, x) for i, x in enumerate(body)],
        *[(2, i + 1, x) for i, x in enumerate(body)],           # a copy of file 1
        *[(3, i + 1, x) for i, x in enumerate(reversed(body))],  # same lines, other order
        *[(4, i + 1, x) for i, x in enumerate(body[:2])],        # a prefix
        *[(5, i + 1, x.upper()) for i, x in enumerate(body)],    # case differs
        *[(9, i + 1, x) for i, x in enumerate(body)],            # same time as file 1, larger id
    ])
    got = sorted(tuple(r) for r in checks.duplicate_deliveries(files, lines).collect())
    assert got == [(2, 1), (9, 1)]


def test_null_and_repeated_lines_never_make_a_copy(spark):
    # Made-up deliveries: pairs of files with equal content that holds a null line, a null place, or one row twice.
    now = dt.datetime(2024, 1, 1, tzinfo=UTC)
    bodies = [[(1, "h"), (2, None)], [(1, "h"), (None, "x")], [(1, "h"), (2, "x"), (2, "x")], [(1, "h"), (2, "y")]]
    files = _files(spark, [(i, f"f{i}", "monthly", now, None) for i in range(8)])
    lines = _lines(spark, [(2 * i + k, *row) for i, body in enumerate(bodies) for k in (0, 1) for row in body])
    assert [tuple(r) for r in checks.duplicate_deliveries(files, lines).collect()] == [(7, 6)]


def test_quarantine_reasons(spark):
    lines = _lines(spark, [
        (1, 1, ""), (1, 2, ""), (1, 3, " ;\t; ;;;;;;;"), (1, 4, "a;b"), (1, 5, "1;2;3;4;5;6;7;8;9;10;11"),
        (1, 6, "a;;;;;;;;;"), (1, 7, "country;year;a;b;c;d;e;f;g;h"),
    ])
    got = {r.line_no: r.reason for r in checks.classify_lines(lines).collect()}
    assert got == {2: "empty", 3: "no_values", 4: "short", 5: "long", 6: None, 7: None}


def test_repeated_lines_and_invalid_spellings(spark):
    lines = _lines(spark, [(1, 1, "x"), (1, 2, "x"), (1, 3, "x"), (1, 4, "X"), (1, 5, ""), (1, 6, ""), (2, 2, "x")])
    got = sorted(tuple(r) for r in checks.repeated_lines(lines).collect())
    assert got == [(1, "x", 2, 2)]
    fields = spark.createDataFrame(
        [("N/A", "1"), ("inf", "1,5"), ("N/A", ""), ("NaN", "-"), ("2e3", "nan")], "price string, amount string"
    )
    got = sorted(tuple(r) for r in checks.invalid_measures(fields).collect())
    assert got == [("amount", "-", 1), ("amount", "1,5", 1), ("amount", "nan", 1), ("price", "N/A", 2), ("price", "inf", 1)]
