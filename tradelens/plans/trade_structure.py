"""What countries export, and at which prices: structure and price jobs over the feed.

All jobs take the current version of each record, and of those the rows whose
price (and quantity, where it is used) is a finite number above 0. Multiplying
every price by one factor changes none of their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.numbers import parse_positive
from tradelens.functions.text import FOUR_DIGITS, equals_ignore_case, folded, text_key, trimmed
from tradelens.operators.price_levels import owner_levels
from tradelens.operators.specialities import mutual_scores, openings, specialities
from tradelens.operators.versions import current_version
from tradelens.sources.records import read_trade_records


def export_values(records: DataFrame, item: str) -> DataFrame:
    """country_key, item_key and price of current export rows; ``item`` is the field that says what is exported."""
    return current_version(records).where(equals_ignore_case(trimmed("flow"), "export")).select(
        text_key("country").alias("country_key"), text_key(item).alias("item_key"), parse_positive("price").alias("price")
    ).where("country_key != '' and item_key != '' and price is not null")


def country_export_fitness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: the categories it specialises in exporting, and a score that
    is high when these are many and few other countries share them."""
    values = export_values(read_trade_records(spark, tables_dir), "category")
    return mutual_scores(specialities(values, "country_key", "item_key", "price"), "country_key", "item_key")


def export_openings_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: the commodity codes it doesn't specialise in exporting yet, scored
    by how closely they are related to those it does."""
    values = export_values(read_trade_records(spark, tables_dir), "field_2").withColumnRenamed("item_key", "code_key")
    return openings(specialities(values, "country_key", "code_key", "price"), "country_key", "code_key")


def unit_values(records: DataFrame, *keys: str) -> DataFrame:
    """Quantity and price per unit of each traded item and year, by flow.

    An item is a commodity code in one unit. Columns: flow_key, code, unit,
    year, quantity and unit_value. Fields named in ``keys`` group too, each as
    ``<field>_key``; rows where one is blank are left out.
    """
    extra = [f"{name}_key" for name in keys]
    rows = current_version(records).select(
        *[text_key(name).alias(key) for name, key in zip(keys, extra)],
        folded(trimmed("flow")).alias("flow_key"), trimmed("field_2").alias("code"), trimmed("field_7").alias("unit"),
        trimmed("year").alias("year"), parse_positive("price").alias("price"), parse_positive("amount").alias("amount"),
    ).where(
        F.col("flow_key").isin("export", "import") & (F.col("code") != "") & F.col("year").rlike(FOUR_DIGITS)
        & F.col("price").isNotNull() & F.col("amount").isNotNull()
    )
    for key in extra:
        rows = rows.where(F.col(key) != "")
    return rows.groupBy(*extra, "flow_key", "code", "unit", F.col("year").cast("int").alias("year")).agg(
        F.sum("amount").alias("quantity"), (F.sum("price") / F.sum("amount")).alias("unit_value")
    )


def chained_price_index(items: DataFrame) -> DataFrame:
    """Yearly price index of each flow from its items' ``unit_values``.

    Only items that the calendar year before has too are compared, weighted once
    by that year's quantities and once by this year's; ``price_change`` is the
    geometric mean of both. The changes multiply up from 100. A year without
    such items starts again at 100 and becomes the ``base_year`` of those after it.
    """
    history = Window.partitionBy("flow_key", "code", "unit").orderBy("year")
    follows = F.lag("year").over(history) == F.col("year") - 1
    compared = items.select(
        "flow_key", "year", F.col("quantity").alias("q1"), F.col("unit_value").alias("u1"),
        F.when(follows, F.lag("quantity").over(history)).alias("q0"),
        F.when(follows, F.lag("unit_value").over(history)).alias("u0"),
    )
    value = lambda u, q: F.sum(F.when(F.col("u0").isNotNull(), F.col(u) * F.col(q)))
    by_year = compared.groupBy("flow_key", "year").agg(
        F.count("u0").alias("n_items"),
        F.sqrt(value("u1", "q0") / value("u0", "q0") * (value("u1", "q1") / value("u0", "q1"))).alias("price_change"),
    )
    # One row for each year from here on.
    years = Window.partitionBy("flow_key").orderBy("year")
    based = by_year.withColumn(
        "base_year", F.last(F.when(F.col("price_change").isNull(), F.col("year")), ignorenulls=True).over(years)
    )
    chain = Window.partitionBy("flow_key", "base_year").orderBy("year")
    return based.select(
        "flow_key", "year", "n_items", "price_change", "base_year",
        (100 * F.product(F.coalesce("price_change", F.lit(1.0))).over(chain)).alias("price_index"),
    )


def trade_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly price index of exports and of imports over items traded in neighbouring years."""
    return chained_price_index(unit_values(read_trade_records(spark, tables_dir)))


def export_price_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each country charges for exports that others sell too, whatever mix of goods it sells.

    1 is the geometric mean of the countries in the group, which are those that
    shared items link.
    """
    items = unit_values(read_trade_records(spark, tables_dir), "country").where("flow_key = 'export'")
    prices = items.select("country_key", "code", "unit", "year", F.log("unit_value").alias("price"))
    return owner_levels(prices, "country_key", ["code", "unit", "year"], "price").select(
        "country_key", F.col("group").alias("group_key"), F.col("n_shared").alias("n_shared_items"), F.exp("level").alias("price_level")
    )
