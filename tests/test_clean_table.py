"""The clean table: repeats, spellings, a second delivery, and the job that writes it."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import tables
from tradelens import cli
from tradelens.operators.clean_lines import clean_records
from tradelens.sources.lines import read_trade_files_table, read_trade_lines

HEADER = "Country;Year;a;b;c;d;e;f;g;h"


def _tables(spark, files: dict[int, list[str]]):
    start = dt.datetime(2024, 1, 1)
    delivered = spark.createDataFrame([(i, start + dt.timedelta(days=i)) for i in files], "file_id long, delivered_at timestamp")
    lines = [(i, n, line) for i, body in files.items() for n, line in enumerate(body, 1)]
    return delivered, spark.createDataFrame(lines, "file_id long, line_no long, line string")


def test_fields_are_typed_and_take_the_common_spelling(spark):
    # Made-up lines: a repeated header, a repeated line, a short line, padding, and names in several spellings.
    first = [
        HEADER, " BRAZIL ;2016.0;01;x;export;1e3;;kg;N/A;Food", "Brazil;16;01; ;Export;NaN;5;kg;-2;food",
        "Brazil;16;01; ;Export;NaN;5;kg;-2;food", HEADER.upper(), "short;2016", "brazil;2017;;;Export;1,5;;;;food",
    ]
    files, lines = _tables(spark, {1: first, 2: [HEADER, "brazil;2015;;;;;;;;"], 3: first})
    found = {(r.file_id, r.line_no): tuple(r)[2:] for r in clean_records(files, lines).collect()}
    assert found.keys() == {(1, 2), (1, 3), (1, 7), (2, 2)}
    assert found[1, 2] == ("brazil", 2016, "01", "x", "Export", 1000.0, None, "kg", None, "food")
    assert str(found[1, 3]) == "('brazil', None, '01', None, 'Export', nan, 5.0, 'kg', -2.0, 'food')"
    assert found[2, 2] == ("brazil", 2015, *[None] * 8)


def test_a_second_delivery_changes_nothing(spark):
    files, lines = (read(spark, tables("odd")) for read in (read_trade_files_table, read_trade_lines))
    again = F.col("file_id") + 10**12
    later = F.col("delivered_at") + F.expr("interval 10 years")
    both = clean_records(
        files.union(files.withColumn("file_id", again).withColumn("delivered_at", later)),
        lines.union(lines.withColumn("file_id", again)),
    )
    once = clean_records(files, lines)
    assert sorted(map(str, both.collect())) == sorted(map(str, once.collect()))


def test_clean_table_job_writes_both_tables_and_refuses_existing_output(spark, scratch_dir):
    out = os.path.join(scratch_dir, "clean")
    written = cli.run(spark, "clean_table", tables("odd"), out)
    lines = read_trade_lines(spark, tables("odd")).where("line_no > 1").count()
    malformed = spark.read.parquet(written["malformed"])
    assert malformed.where("reason is null").count() == 0
    assert 0 < spark.read.parquet(written["records"]).count() < lines - malformed.count()
    assert cli.main(["clean_table", tables("odd"), out]) == 1
