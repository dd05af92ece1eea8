"""Merging the feed: stops, resumption, repeated and late rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import tables
from tradelens.sources.records import ALL_COLUMNS, read_trade_records
from tradelens.streaming.merge import  merged, merged_records


def _held(spark, table):
    return {r.record_id: (r.batch_id, r.n_versions) for r in merged_records(spark, table).collect()}


def test_later_load_wins_ties_by_batch(spark):
    t = dt.datetime(2024, 1, 1)
    later = dt.datetime(2024, 2, 1)
    # Made-up versions of two records; record 1 gets a same-time version in a larger batch.
    base = [None] * 10
    rows = [
        (1, 10, t, t, *base), (1, 11, t, t, *base), (2, 10, t, later, *base), (2, 12, t, t, *base),
    ]
    schema = "record_id long, batch_id long, reported_at timestamp, loaded_at timestamp, " + ", ".join(
        f"{c} string" for c in ALL_COLUMNS[4:]
    )
    df = spark.createDataFrame(rows, schema)
    state = None
    for batch in (10, 11, 12):
        state = merged(state, df.where(f"batch_id = {batch}"))
    got = {r.record_id: (r.batch_id, list(r.batch_ids)) for r in state.collect()}
    assert got == {1: (11, [10, 11]), 2: (10, [10, 12])}


def test_written_current_table_is_keyed_by_record(spark, scratch_dir):
    import glob

    import pyarrow.parquet as pq

    from tradelens.plans.feed_versions import write_current_version

    path = write_current_version(spark, tables("odd"), os.path.join(scratch_dir, "current"), partitions=4)
    records = read_trade_records(spark, tables("odd"))
    written = spark.read.parquet(path)
    assert written.count() == records.select("record_id").distinct().count()
    seen = set()
    for part in glob.glob(os.path.join(path, "part-*.parquet")):
        ids = pq.read_table(part, columns=["record_id"]).column(0).to_pylist()
        assert ids == sorted(ids) and not (seen & set(ids))
        seen |= set(ids)
    with pytest.raises(Exception):
        write_current_version(spark, tables("odd"), path)
