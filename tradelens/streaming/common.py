"""Shared pieces of the streaming jobs: schemas, sources and result publishing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tradelens.sources.lines import FIELDS
from tradelens.sources.tables import write_parquet_once

LINE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# Landed lines may say when their file was delivered.
DATED_LINE_SCHEMA = StructType([*LINE_SCHEMA, StructField("delivered_at", TimestampType())])

RECORD_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("reported_at", TimestampType()),
        StructField("loaded_at", TimestampType()),
        *[StructField(name, StringType()) for name in FIELDS],
    ]
)


def landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    *,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """New Parquet files in ``landing_dir`` as a stream, oldest first.

    A micro-batch may be limited by files or by bytes, not by both.
    Subfolders named ``key=value`` are discovered as partition columns.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(landing_dir).select(*schema.fieldNames())


def publish_complete_result(output_dir: str):
    """``foreachBatch`` function writing each micro-batch's full result.

    Micro-batch ``n`` is written to ``output_dir/batch=n``; a batch replayed
    after a failure finds its committed folder and keeps it, so publishing is
    idempotent. The result of a complete-mode aggregate is bounded by its
    distinct keys.
    """

    def publish(result: DataFrame, batch_id: int) -> None:
        write_parquet_once(result, os.path.join(output_dir, f"batch={batch_id}"))

    return publish


def published_batches(spark: SparkSession, output_dir: str) -> list[int]:
    """Batch ids with a committed result under ``output_dir`` (folder listing only)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(output_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    batches = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                batches.append(int(name.split("=", 1)[1]))
    return sorted(batches)


def latest_published(spark: SparkSession, output_dir: str) -> DataFrame:
    """The most recently published full result under ``output_dir``.

    Only the newest committed batch folder is read.
    """
    batches = published_batches(spark, output_dir)
    if not batches:
        raise FileNotFoundError(f"no published result under {output_dir}")
    return spark.read.parquet(os.path.join(output_dir, f"batch={batches[-1]}"))


def run_until_caught_up(writer, checkpoint_dir: str) -> None:
    """Process everything available now, then stop (restart resumes from the checkpoint)."""
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
