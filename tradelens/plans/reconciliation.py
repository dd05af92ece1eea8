"""Comparing the two deliveries of trade records.

The columnar feed and the delivered text files carry the same kind of
record. Counting both per (country_key, year) and setting the counts side by
side shows where they disagree. Both sides are aggregated before the (full
outer) join, so the join only meets one row per key from each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.text import folded
from tradelens.operators.cleaning import non_blank
from tradelens.plans.delivered_reports import delivered_fields
from tradelens.sources.lines import read_trade_lines
from tradelens.sources.records import read_trade_records, trimmed_record_fields


def _counts(fields: DataFrame, alias: str) -> DataFrame:
    rows = fields.where(non_blank("country", "year"))
    return rows.groupBy(folded(F.col("country")).alias("country_key"), "year").agg(
        F.count(F.lit(1)).alias(alias)
    )


def feed_lines_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (country_key, year): feed rows, delivered records and their difference."""
    feed = _counts(trimmed_record_fields(read_trade_records(spark, tables_dir), ("country", "year"), keep=()), "n_feed")
    lines = _counts(delivered_fields(read_trade_lines(spark, tables_dir), ("country", "year")), "n_lines")
    both = feed.join(lines, ["country_key", "year"], "full_outer")
    n_feed = F.coalesce(F.col("n_feed"), F.lit(0)).cast("bigint")
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint")
    return both.select(
        "country_key", "year", n_feed.alias("n_feed"), n_lines.alias("n_lines"), (n_feed - n_lines).alias("difference")
    )
