"""Jobs over the columnar feed ``trade_records``.

Every row counts -- repeated copies and superseded versions included -- unless
a job says otherwise. Text fields are read trimmed of U+0000..U+0020 with
null as blank. ``country_key`` (and ``flow_key``) is the trimmed text folded
to lower case one character at a time, so ``BRAZIL`` and ``Brazil`` meet.

All jobs are scans with JVM-side expressions followed by grouped aggregates
with partial (map-side) aggregation: a country holding a large share of the
rows is combined inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.numbers import parse_number
from tradelens.functions.text import equals_ignore_case, folded, trimmed
from tradelens.operators import analyses
from tradelens.operators.aggregates import count_by
from tradelens.operators.cleaning import non_blank
from tradelens.operators.lineage import cut_lineage
from tradelens.operators.ordering import sequence_numbers
from tradelens.sources.records import TEXT_FIELDS, read_trade_records, trimmed_record_fields

COUNTRY = "Brazil"
YEAR = "2016"
FLOW = "Export"


def _fields(spark: SparkSession, tables_dir: str, fields: tuple[str, ...], keep=()) -> DataFrame:
    return trimmed_record_fields(read_trade_records(spark, tables_dir), fields, keep=keep)


def country_key(c: str | Column = "country") -> Column:
    return folded(F.col(c) if isinstance(c, str) else c)


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


# --- row-level projections and filters -----------------------------------------


def trimmed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """record_id, batch_id and the ten text fields trimmed, null as ''."""
    return _fields(spark, tables_dir, TEXT_FIELDS, keep=("record_id", "batch_id"))


def non_blank_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose trimmed country and year are both non-blank."""
    rows = _fields(spark, tables_dir, ("country", "year"), keep=("record_id", "batch_id"))
    return rows.where(non_blank("country", "year"))


def brazil_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose country is Brazil and flow is Export, both ignoring case."""
    rows = _fields(spark, tables_dir, ("country", "flow"), keep=("record_id", "batch_id"))
    return rows.where(equals_ignore_case("country", COUNTRY) & equals_ignore_case("flow", FLOW))


def year_2016_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose trimmed year is exactly 2016."""
    rows = _fields(spark, tables_dir, ("year",), keep=("record_id", "batch_id"))
    return rows.where(F.col("year") == YEAR)


def parsed_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """record_id, batch_id and the price as a double; invalid prices dropped."""
    records = read_trade_records(spark, tables_dir)
    return records.select("record_id", "batch_id", parse_number("price").alias("price")).where(
        F.col("price").isNotNull()
    )


# --- the eight analyses over the feed -------------------------------------------


def country_transaction_count_records(
    spark: SparkSession, tables_dir: str, country: str = COUNTRY
) -> DataFrame:
    return analyses.country_transaction_count(_fields(spark, tables_dir, ("country",)), country)


def transactions_by_year_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.transactions_by_year(_fields(spark, tables_dir, ("year",)))


def transactions_by_category_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.transactions_by_category(_fields(spark, tables_dir, ("category",)))


def transactions_by_flow_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.transactions_by_flow(_fields(spark, tables_dir, ("flow",)))


def country_avg_price_by_year_records(
    spark: SparkSession, tables_dir: str, country: str = COUNTRY
) -> DataFrame:
    fields = _fields(spark, tables_dir, ("country", "year", "price"))
    return analyses.country_avg_price_by_year(fields, country)


def country_year_price_range_records(
    spark: SparkSession, tables_dir: str, country: str = COUNTRY, year: str = YEAR
) -> DataFrame:
    fields = _fields(spark, tables_dir, ("country", "year", "price"))
    return analyses.country_year_price_range(fields, country, year)


def country_flow_avg_price_by_year_records(
    spark: SparkSession, tables_dir: str, country: str = COUNTRY, flow: str = FLOW
) -> DataFrame:
    fields = _fields(spark, tables_dir, ("country", "flow", "year", "price"))
    return analyses.country_flow_avg_price_by_year(fields, country, flow)


def amount_range_by_country_year_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = _fields(spark, tables_dir, ("country", "year", "amount"))
    return analyses.amount_range_by_country_year(fields)


# --- generalized groupings -----------------------------------------------------


def count_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (trimmed country, trimmed year), blanks included, case kept."""
    return count_by(_fields(spark, tables_dir, ("country", "year")), ["country", "year"])


def _priced(records: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Trimmed ``fields`` and the price as a double (null when invalid).

    Rows with an invalid price are kept here; aggregates count and average
    only non-null prices and drop groups without one, so the price text is
    parsed once per row.
    """
    return trimmed_record_fields(records, fields + ("price",), keep=()).select(
        *fields, parse_number(F.col("price"), is_trimmed=True).alias("price")
    )


def _priced_mean(rows: DataFrame, *keys) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(F.count("price").alias("n_prices"), F.avg("price").alias("avg_price"))
        .where(F.col("n_prices") > 0)
    )


def avg_price_by_country_year_of(records: DataFrame) -> DataFrame:
    """Mean price per (country_key, year) over rows with a country and a valid price."""
    rows = _priced(records, ("country", "year")).where(F.col("country") != "")
    return _priced_mean(rows, country_key().alias("country_key"), "year")


def avg_price_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per country (any case) and year text, for every country."""
    return avg_price_by_country_year_of(read_trade_records(spark, tables_dir))


def avg_price_by_country_flow_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per country, flow (both any case) and year text."""
    rows = _priced(read_trade_records(spark, tables_dir), ("country", "flow", "year")).where(
        non_blank("country", "flow")
    )
    return _priced_mean(rows, country_key().alias("country_key"), folded(F.col("flow")).alias("flow_key"), "year")


def price_range_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest non-NaN price per country (any case) and year."""
    rows = _priced(read_trade_records(spark, tables_dir), ("country", "year")).where(non_blank("country", "year"))
    real = F.when(~F.isnan("price"), F.col("price"))
    return (
        rows.groupBy(country_key().alias("country_key"), "year")
        .agg(F.min(real).alias("min_price"), F.max(real).alias("max_price"), F.count(real).alias("_n"))
        .where(F.col("_n") > 0)
        .drop("_n")
    )


def country_year_sort_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct non-blank (country, year) with its 1-based report position."""
    # Distinct pairs are few; they are materialized once because numbering
    # reads them twice (positions inside a country, sizes of countries).
    pairs = cut_lineage(
        _fields(spark, tables_dir, ("country", "year"))
        .where(non_blank("country", "year"))
        .select("country", "year")
        .distinct()
    )
    return sequence_numbers(pairs, "country", ["year"], alias="pos")


def brazil_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-blank year: rows, Brazil's rows and Brazil's share."""
    rows = _fields(spark, tables_dir, ("country", "year")).where(F.col("year") != "")
    counts = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(equals_ignore_case("country", COUNTRY), True)).alias("n_brazil"),
    )
    return counts.select(
        "year", "n_rows", "n_brazil", (F.col("n_brazil") / F.col("n_rows")).alias("share")
    )


def flow_totals_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export and import value (sum of finite prices) and balance per country, year."""
    rows = _priced(read_trade_records(spark, tables_dir), ("country", "year", "flow")).where(
        non_blank("country", "year")
    ).where(finite(F.col("price")))
    exports = equals_ignore_case("flow", "Export")
    imports = equals_ignore_case("flow", "Import")
    totals = rows.where(exports | imports).groupBy(country_key().alias("country_key"), "year").agg(
        F.coalesce(F.sum(F.when(exports, F.col("price"))), F.lit(0.0)).alias("export_value"),
        F.coalesce(F.sum(F.when(imports, F.col("price"))), F.lit(0.0)).alias("import_value"),
    )
    return totals.withColumn("balance", F.col("export_value") - F.col("import_value"))


def price_trend_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares slope of each country's yearly mean price over the years."""
    rows = _priced(read_trade_records(spark, tables_dir), ("country", "year")).where(
        (F.col("country") != "") & F.col("year").rlike(r"^[0-9]{4}\z")
    ).where(finite(F.col("price")))
    yearly = rows.groupBy(country_key().alias("country_key"), "year").agg(
        F.avg("price").alias("mean_price")
    )
    trend = yearly.groupBy("country_key").agg(
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.regr_slope(F.col("mean_price"), F.col("year").cast("double")).alias("slope"),
    )
    return trend.where(F.col("n_years") >= 2)


def top_countries_by_year(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` countries by rows in each year; ties by country_key bytes."""
    rows = _fields(spark, tables_dir, ("country", "year")).where(non_blank("country", "year"))
    counts = rows.groupBy("year", country_key().alias("country_key")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    rank = F.row_number().over(
        Window.partitionBy("year").orderBy(F.col("n_rows").desc(), F.col("country_key"))
    )
    ranked = counts.withColumn("rank", rank.cast("int"))
    return ranked.where(F.col("rank") <= top).select("year", "rank", "country_key", "n_rows")


def counts_rollup_country_year_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per (country, year, flow) with rollup subtotals and a total.

    The rollup runs on the finest-level counts, so its row expansion is over
    aggregated groups rather than over the input.
    """
    rows = _fields(spark, tables_dir, ("country", "year", "flow"))
    finest = rows.groupBy(
        country_key().alias("country_key"), F.col("year"), folded(F.col("flow")).alias("flow_key")
    ).agg(F.count(F.lit(1)).alias("n"))
    rolled = finest.rollup("country_key", "year", "flow_key").agg(
        F.sum("n").alias("n_rows"), F.grouping_id().alias("_gid")
    )
    level = F.lit(3) - F.bit_count(F.col("_gid"))
    return rolled.select(
        level.cast("int").alias("level"), "country_key", "year", "flow_key", "n_rows"
    )


def country_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (country_key, country text exactly as stored)."""
    records = read_trade_records(spark, tables_dir)
    rows = records.select(trimmed("country").alias("t"), F.col("country").alias("spelling")).where(
        F.col("t") != ""
    )
    return rows.groupBy(country_key("t").alias("country_key"), "spelling").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
