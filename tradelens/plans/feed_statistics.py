"""Sketches, robust statistics and iterative estimates over the feed.

* distinct commodity codes per country: HyperLogLog++ (``approx_count_distinct``),
  mergeable across tasks, relative standard deviation 1%;
* median price per country and year: Greenwald-Khanna quantile sketch
  (``percentile_approx``), whose rank error is bounded by n / accuracy;
* frequent codes per country: exact grouped counts (partial aggregation makes
  them as cheap as a sketch), listed from 5% of the country's rows;
* trimmed mean per category and robust outlier flags per category and year:
  see ``operators.statistics``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.numbers import parse_number
from tradelens.functions.text import folded
from tradelens.operators.cleaning import non_blank
from tradelens.operators.lineage import cut_lineage
from tradelens.operators.statistics import iterative_trimmed_mean_by, robust_outliers_by
from tradelens.sources.records import read_trade_records, trimmed_record_fields

MEDIAN_ACCURACY = 10_000
FREQUENT_SHARE = 0.05
OUTLIER_DISTANCE = 5.0


def _finite_prices(spark: SparkSession, tables_dir: str, fields: tuple[str, ...], keep=()) -> DataFrame:
    rows = trimmed_record_fields(read_trade_records(spark, tables_dir), fields + ("price",), keep=keep)
    price = parse_number(F.col("price"), is_trimmed=True)
    return rows.select(*keep, *fields, price.alias("price")).where(
        F.col("price").isNotNull()
        & ~F.isnan("price")
        & (F.abs(F.col("price")) != F.lit(float("inf")))
    )


def _country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = trimmed_record_fields(read_trade_records(spark, tables_dir), ("country", "field_2"), keep=())
    return rows.where(non_blank("country", "field_2")).select(
        folded(F.col("country")).alias("country_key"), F.col("field_2").alias("code")
    )


def approx_distinct_codes_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct commodity codes per country (any case)."""
    return _country_codes(spark, tables_dir).groupBy("country_key").agg(
        F.approx_count_distinct("code", rsd=0.01).cast("double").alias("approx_codes")
    )


def approx_frequent_codes_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes holding at least 5% of a country's rows, with their counts."""
    codes = _country_codes(spark, tables_dir)
    per_code = codes.groupBy("country_key", "code").agg(F.count(F.lit(1)).alias("n_code"))
    per_country = per_code.groupBy("country_key").agg(F.sum("n_code").alias("n"))
    return (
        per_code.join(per_country, "country_key")
        .where(F.col("n_code") >= F.lit(FREQUENT_SHARE) * F.col("n"))
        .select("country_key", "code", F.col("n_code").cast("double").alias("approx_count"))
    )


def approx_median_price_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count and sketch median of finite prices per country and year."""
    rows = _finite_prices(spark, tables_dir, ("country", "year")).where(non_blank("country", "year"))
    return rows.groupBy(folded(F.col("country")).alias("country_key"), "year").agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.percentile_approx("price", 0.5, MEDIAN_ACCURACY).alias("median_price"),
    )


def iterative_trimmed_mean_price_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean finite price per category after repeated 3-sigma trimming."""
    rows = _finite_prices(spark, tables_dir, ("category",)).where(F.col("category") != "")
    return iterative_trimmed_mean_by(rows, "category", "price", width=3.0)


def price_outlier_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose price is more than 5 median absolute deviations from the
    median of its (category, year)."""
    keys = ["category", "year"]
    # The cleaned projection is read by the group sizing and by the scoring
    # passes; it is materialized once instead of re-scanning the feed.
    rows = cut_lineage(
        _finite_prices(spark, tables_dir, ("category", "year"), keep=("record_id", "batch_id")).where(
            non_blank("category", "year")
        )
    )
    return robust_outliers_by(rows, keys, distance=OUTLIER_DISTANCE).select(
        "record_id", "batch_id", "category", "year", "price", "robust_z"
    )
