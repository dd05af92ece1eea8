"""Merging the feed into its current table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.sources.records import read_trade_records
from tradelens.sources.tables import work_folder
from tradelens.streaming.merge import merge_records, merged_records


def records_merge_into_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into a new current table and report, per record, the
    batch of the row it holds and its number of versions."""
    table_dir = work_folder(spark, "records_merge_into_current")
    merge_records(spark, read_trade_records(spark, tables_dir), table_dir)
    return merged_records(spark, table_dir)
