"""Delivered ';'-separated text files read from a file system.

``read_delivered_files`` reads a file, a folder or a glob (plain or
compressed) with Spark's text source, so files are split across tasks like
any other input, and drops the first line of every file whatever it holds --
also when it is blank, in which case the header on line 2 stays as data.

Spark's CSV reader with ``header=True`` would skip blank lines before taking
the header, and it drops empty lines, so this reader works on raw lines: each
task sees the lines of its file splits in order, and the first line of a file
is the first line of the split starting at byte 0. That test runs in an
Arrow-batched ``mapInArrow`` step over the tasks' own rows; the fields are
then split with the same JVM expressions as ``sources.lines``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.shipping import ship_by_value

ship_by_value(__name__)

FILE_LINES_SCHEMA = "file_path string, line string"


def drop_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each file from a task's ordered rows.

    Rows arrive as (file_path, block_start, line) in file order; a new
    (file_path, block_start) run that starts at byte 0 begins a file. All
    columns but block_start are passed on, also any after these three.
    """
    previous = (None, None)
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        paths, starts = batch.column(0), batch.column(1)
        first_path, first_start = paths[0].as_py(), starts[0].as_py()
        head_is_new = (first_path, first_start) != previous
        if n > 1:
            changed = pc.or_(
                pc.not_equal(paths.slice(1), paths.slice(0, n - 1)),
                pc.not_equal(starts.slice(1), starts.slice(0, n - 1)),
            )
            new_run = pa.concat_arrays([pa.array([head_is_new]), changed])
        else:
            new_run = pa.array([head_is_new])
        first_line = pc.and_(new_run, pc.equal(starts, 0))
        keep = pc.invert(first_line)
        yield batch.filter(keep).drop_columns([batch.schema.names[1]])
        previous = (paths[n - 1].as_py(), starts[n - 1].as_py())


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every delivered file under ``path`` except each file's first:
    file_path, line (empty lines kept)."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )
    return raw.mapInArrow(drop_first_lines, FILE_LINES_SCHEMA)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Delivered files as records: file_path, n_fields and the ten text fields.

    Each file's first line is dropped; fields are split at every ';' with
    quotes as ordinary characters, kept untrimmed, and null when empty or
    beyond the end of the line. Short lines keep the fields they have and
    fields after the tenth are ignored.
    """
    from tradelens.sources.lines import split_fields

    return split_fields(read_delivered_files(spark, path), keep=("file_path",))
