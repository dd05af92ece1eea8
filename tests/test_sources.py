"""Delivered files on disk and the one-pass split of clean and malformed lines."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import tables
from tradelens.plans.file_checks import split_malformed_lines
from tradelens.sources.delimited import read_delivered_files
from tradelens.sources.lines import read_trade_lines


def test_round_trip_through_text_files(spark, scratch_dir):
    """Lines written one folder per file read back without each first line."""
    lines = read_trade_lines(spark, tables("sf0.001"))
    folder = os.path.join(scratch_dir, "delivered")
    (
        lines.repartition("file_id")
        .sortWithinPartitions("file_id", "line_no")
        .select("file_id", "line")
        .write.partitionBy("file_id")
        .text(folder)
    )
    # Small splits put parts of one file into different tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        back = read_delivered_files(spark, folder).select(
            F.regexp_extract("file_path", r"file_id=([0-9]+)", 1).cast("long").alias("file_id"), "line"
        )
        assert back.rdd.getNumPartitions() > 3
        got = sorted(tuple(r) for r in back.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = sorted(tuple(r) for r in lines.where("line_no > 1").select("file_id", "line").collect())
    assert got == expected


def test_split_writes_clean_and_quarantine_tables(spark, scratch_dir):
    lines = read_trade_lines(spark, tables("odd"))
    written = split_malformed_lines(lines, os.path.join(scratch_dir, "split"))
    clean = spark.read.parquet(written["clean"])
    quarantine = spark.read.parquet(written["quarantine"])
    assert clean.count() + quarantine.count() == lines.where("line_no > 1").count()
    assert clean.where("reason is not null").count() == 0
    assert {r[0] for r in quarantine.select("reason").distinct().collect()} <= {"empty", "no_values", "short", "long"}
    ten = clean.select(F.size(F.split("line", ";", -1)).alias("n")).distinct().collect()
    assert [r.n for r in ten] == [10]


def test_read_transactions_splits_raw_fields(spark, scratch_dir):
    from tradelens.sources.delimited import read_transactions

    folder = os.path.join(scratch_dir, "files")
    os.makedirs(folder)
    # Made-up delivered file: header, a quoted ';', a short line, an extra field.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as handle:
        handle.write('h\nPeru;2014;x;"a;b";Export;5;x;x;6;fish\n Brazil \nChile;2016;x;x;Import;9;x;x;-8;fish;extra\n')
    rows = read_transactions(spark, folder).drop("file_path").collect()
    got = sorted((r.n_fields, r.country, r.field_3, r.flow, r.category) for r in rows)
    assert got == [(1, " Brazil ", None, None, None), (11, "Chile", "x", "Import", "fish"), (11, "Peru", '"a', 'b"', "6")]
