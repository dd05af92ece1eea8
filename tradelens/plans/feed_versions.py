"""Current state, exact de-duplication and load auditing of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.versions import batch_audit, current_version, exact_dedup
from tradelens.plans.feed_reports import avg_price_by_country_year_of
from tradelens.sources.records import read_trade_records


def records_current_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every record, all fourteen columns as stored."""
    return current_version(read_trade_records(spark, tables_dir))


def records_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct row of the feed once; revisions are all kept."""
    return exact_dedup(read_trade_records(spark, tables_dir))


def current_avg_price_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per country and year over current versions only."""
    return avg_price_by_country_year_of(current_version(read_trade_records(spark, tables_dir)))


def batch_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct records, repeats and revisions per load batch."""
    return batch_audit(read_trade_records(spark, tables_dir))


LATE_LOAD_DAYS = 60
_DAY_MICROS = 86_400_000_000


def late_rows_by_batch(spark: SparkSession, tables_dir: str, days: int = LATE_LOAD_DAYS) -> DataFrame:
    """Per load batch: rows, rows loaded more than ``days`` days after they
    were reported, and the longest delay in whole days."""
    records = read_trade_records(spark, tables_dir)
    delay = F.unix_micros("loaded_at") - F.unix_micros("reported_at")
    return records.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(delay > F.lit(days * _DAY_MICROS), True)).alias("n_late"),
        F.floor(F.max(delay) / F.lit(_DAY_MICROS)).cast("bigint").alias("max_delay_days"),
    )


def write_current_version(
    spark: SparkSession, tables_dir: str, path: str, *, partitions: int | None = None
) -> str:
    """Write the current version of every record to ``path``, keyed by record_id.

    Rows are hash-partitioned by record_id and sorted within each file, so a
    record lives in exactly one file and lookups or later joins by record_id
    read sorted runs. An existing ``path`` is refused.
    """
    current = current_version(read_trade_records(spark, tables_dir))
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        current.repartition(count, "record_id")
        .sortWithinPartitions("record_id")
        .write.mode("errorifexists")
        .parquet(path)
    )
    return path
