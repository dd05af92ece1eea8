"""Streaming jobs on small made-up landings, stopped and restarted between waves."""

from __future__ import annotations

import datetime as dt
import math
import os
from tradelens.plans.delivered_reports import delivered_fields
from tradelens.streaming import feed
from tradelens.streaming.common import LINE_SCHEMA, RECORD_SCHEMA

# Made-up delivered files: (file_id, [lines]); line 1 is dropped whatever it holds.
WAVES = [
    [
        (1, ["country;year;a;b;flow;price;c;d;amount;category", "Brazil;2016;x;x;Export;10;x;x;1;k", "brazil; 2016 ;x;x;EXPORT;NaN;x;x;-5;k"]),
        (2, ["Brazil;2015;x;x;Export;7;x;x;2;k", "Chile;2015;x;x;Import;N/A;x;x;3;k", ""]),
    ],
    [
        (3, ["", "country;year;a;b;flow;price;c;d;amount;category", "Brazil;2015;x;x;Export;1e1;x;x;inf;k"]),
        (4, ["h", "Brazil;;x;x;Export;4;x;x;4;k", "BRAZIL;2016;x;x;Re-Export;3;x;x;9;k", ";;;;;;;;;"]),
    ],
]


def _land_lines(spark, landing, wave, files):
    rows = [(fid, i + 1, line) for fid, lines in files for i, line in enumerate(lines)]
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"wave={wave}"))


def _all_lines(spark):
    rows = [(fid, i + 1, line) for files in WAVES for fid, lines in files for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _record(rid, batch, reported, loaded):
    return (rid, batch, reported, loaded, "Brazil", "2016", None, None, "Export", "1", None, None, "1", "k")


def test_late_rows_follow_load_order_across_batches(spark, scratch_dir):
    day = dt.timedelta(days=1)
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up feed rows; the second wave repeats the first wave's last load time.
    first = [_record(1, 1, t0, t0), _record(2, 1, t0 + 40 * day, t0 + 41 * day), _record(3, 1, t0, t0 + 41 * day)]
    second = [_record(4, 2, t0 + 5 * day, t0 + 41 * day), _record(5, 2, t0 + 5 * day, t0 + 42 * day),
              _record(5, 2, t0 + 5 * day, t0 + 42 * day), _record(6, 2, t0 + 11 * day, t0 + 43 * day)]
    landing, out, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "out", "ckpt"))
    for wave, rows in enumerate((first, second)):
        spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(os.path.join(landing, f"wave={wave}"))
        feed.run_daily_counts(spark, landing, out, ckpt)
    # Greatest reported_at loaded strictly earlier: row 3 and 4 see only t0 (same load
    # time as row 2), row 5 sees t0+40d (late), row 6 sees t0+40d (not late: 29 days).
    late = sorted(r.record_id for r in feed.late_rows(spark, out).collect())
    assert late == [5, 5]
    counts = {r.day: r.n_rows for r in feed.daily_counts(spark, out).collect()}
    assert counts == {t0.date(): 2, (t0 + 40 * day).date(): 1, (t0 + 5 * day).date(): 1, (t0 + 11 * day).date(): 1}


def test_daily_counts_compute_load_times_once_per_batch(spark, scratch_dir, monkeypatch):
    # Made-up feed rows: one comes twice, one has no time of report, and one has no load time and so is left out.
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [_record(1, 1, t0, t0), _record(1, 1, t0, t0), _record(2, 1, None, t0), _record(3, 1, t0, None)]
    landing, out, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "out", "ckpt"))
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(os.path.join(landing, "wave=0"))
    read, plans, write = {}, [], feed.write_parquet_once

    def spy(df, path):
        read[os.path.basename(os.path.dirname(path))] = df._jdf.queryExecution().withCachedData().collectLeaves().size()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, path)

    monkeypatch.setattr(feed, "write_parquet_once", spy)
    # The one threshold is below this limit, but not what a plan expects before it has been computed.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        feed.run_daily_counts(spark, landing, out, ckpt)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert read == {"counts": 1, "late": 1, "state": 1}
    assert "BroadcastHashJoin [loaded_at" in plans[0] and "SortMergeJoin [loaded_at" not in plans[0]
    assert {r.day: r.n_rows for r in feed.daily_counts(spark, out).collect()} == {t0.date(): 2, None: 1}


def test_dedup_stream_keeps_first_copy_only(spark, scratch_dir):
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    landing, table, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "table", "ckpt"))
    waves = [[_record(1, 1, t0, t0), _record(1, 1, t0, t0), _record(2, 1, t0, t0)],
             [_record(1, 1, t0, t0), _record(1, 2, t0, t0), _record(3, 2, t0, t0)]]
    for wave, rows in enumerate(waves):
        spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(os.path.join(landing, f"wave={wave}"))
        feed.run_record_dedup(spark, landing, table, ckpt)
    got = sorted((r.record_id, r.batch_id) for r in spark.read.parquet(table).collect())
    assert got == [(1, 1), (1, 2), (2, 1), (3, 2)]
