"""Data-quality jobs over delivered files (``trade_files``, ``trade_lines``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.operators import file_checks as checks
from tradelens.sources.lines import body_lines, read_trade_files_table, read_trade_lines


def late_file_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than 30 days after the period their name covers."""
    return checks.late_deliveries(read_trade_files_table(spark, tables_dir))


def file_manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announced against received line counts for every delivered file."""
    return checks.manifest_check(
        read_trade_files_table(spark, tables_dir), read_trade_lines(spark, tables_dir)
    )


def duplicate_file_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose content exactly repeats an earlier delivery, with the original."""
    return checks.duplicate_deliveries(
        read_trade_files_table(spark, tables_dir), read_trade_lines(spark, tables_dir)
    )


def repeated_lines_in_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts occurring more than once within one delivered file."""
    return checks.repeated_lines(read_trade_lines(spark, tables_dir))


def invalid_measure_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid spellings of prices and amounts with their line counts."""
    fields = checks.trimmed_fields_of(body_lines(read_trade_lines(spark, tables_dir)), ("price", "amount"))
    return checks.invalid_measures(fields)


def parse_failure_rates_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, full records, valid prices and valid amounts."""
    fields = checks.trimmed_fields_of(body_lines(read_trade_lines(spark, tables_dir)), ("price", "amount"))
    return checks.parse_rates(fields)


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed delivered lines with the reason they were set aside."""
    classified = checks.classify_lines(read_trade_lines(spark, tables_dir))
    return classified.where(F.col("reason").isNotNull())


def split_malformed_lines(lines: DataFrame, output_dir: str) -> dict[str, str]:
    """Write well-formed and malformed lines to two tables in one pass.

    The lines are classified once and written as Parquet partitioned by
    ``outcome``: ``outcome=clean`` holds well-formed lines and
    ``outcome=quarantine`` the malformed ones with their reason. An existing
    ``output_dir`` is refused.
    """
    classified = checks.classify_lines(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    )
    classified.write.mode("errorifexists").partitionBy("outcome").parquet(output_dir)
    return {
        "clean": os.path.join(output_dir, "outcome=clean"),
        "quarantine": os.path.join(output_dir, "outcome=quarantine"),
    }


def transactions_by_year_and_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery month and year text: lines, and the change from the
    previous delivery month that had that year.

    The delivery month is the month of the YYYYMMDD date after 'tx_' in the
    file name; files without a valid date are reported under a null month, which
    has no previous one. Lines count as in
    transactions_by_year (first line of each file dropped, non-blank year).
    """
    files = read_trade_files_table(spark, tables_dir)
    day = F.date_from_unix_date((checks.period_start_micros(F.col("file_name")) / F.lit(checks.DAY_MICROS)).cast("int"))
    periods = files.select("file_id", F.trunc(day, "month").alias("period"))
    fields = checks.trimmed_fields_of(body_lines(read_trade_lines(spark, tables_dir)), ("year",))
    counts = (
        fields.where(F.col("year") != "")
        .join(periods, "file_id")
        .groupBy("period", "year")
        .agg(F.count(F.lit(1)).alias("n_transactions"))
    )
    earlier = Window.partitionBy("year", F.col("period").isNull()).orderBy("period")
    return counts.select(
        "period",
        "year",
        "n_transactions",
        F.lag("period").over(earlier).alias("previous_period"),
        (F.col("n_transactions") - F.lag("n_transactions").over(earlier)).alias("change"),
    )
