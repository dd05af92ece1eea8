"""Upsert of the feed into a current table keyed by record.

Each run reads the current table and the offered rows, keeps the latest version
of every record in one aggregation, and writes the result as the table's next
version in a new folder: ``<table>/<number>-<run>``. A version counts once its
write is complete, so a run that was stopped leaves the last one in place and
the next run starts from there. Earlier versions stay until someone removes them.

The table holds, for each record, the ids of all batches that brought it. Merging
the same rows again therefore changes nothing, in whatever order or grouping
batches are offered, and rows that reach a known batch late are taken too.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.sources.records import ALL_COLUMNS
from tradelens.sources.tables import is_committed


def merged(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Latest version of each record over the ``current`` table and ``incoming`` feed rows, with its ``batch_ids``.

    The greatest loaded_at wins, ties by batch_id. One shuffle by record_id.
    """
    rows = incoming.select(*ALL_COLUMNS, F.array("batch_id").alias("batch_ids"))
    if current is not None:
        rows = current.select(*ALL_COLUMNS, "batch_ids").unionByName(rows)
    rest = [c for c in ALL_COLUMNS if c not in ("record_id", "loaded_at", "batch_id")]
    latest = rows.groupBy("record_id").agg(
        F.max(F.struct("loaded_at", "batch_id", *rest)).alias("_row"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("batch_ids")))).alias("batch_ids"),
    )
    return latest.select(*[F.col(c if c == "record_id" else f"_row.{c}").alias(c) for c in ALL_COLUMNS], "batch_ids")


def latest_version(spark: SparkSession, table_dir: str) -> tuple[int, str | None]:
    """Number and folder of the last completely written version; 0 and None if there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_dir)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    complete = [name for name in names if is_committed(spark, os.path.join(table_dir, name))]
    last = max(complete, key=lambda name: int(name.split("-")[0]), default=None)
    return (int(last.split("-")[0]), os.path.join(table_dir, last)) if last else (0, None)


def current_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current table, or None before the first merge."""
    folder = latest_version(spark, table_dir)[1]
    return spark.read.parquet(folder) if folder else None


def merge_records(spark: SparkSession, records: DataFrame, table_dir: str) -> str:
    """Merge feed rows into the table; returns the folder of the version that holds them."""
    number = latest_version(spark, table_dir)[0] + 1
    folder = os.path.join(table_dir, f"{number:08d}-{uuid.uuid4().hex}")
    merged(current_table(spark, table_dir), records).write.parquet(folder)
    return folder


def merged_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """record_id, batch_id of the held row, and the number of versions seen."""
    return current_table(spark, table_dir).select(
        "record_id", "batch_id", F.size("batch_ids").cast("bigint").alias("n_versions")
    )
