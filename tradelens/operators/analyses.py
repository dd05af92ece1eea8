"""The eight trade analyses, over trimmed text fields.

Each function takes a DataFrame whose text fields are already trimmed with
blanks as '' (see ``sources.trimmed_line_fields`` and
``sources.trimmed_record_fields``), so the same definitions serve delivered
text lines and the columnar feed. Literal defaults (``Brazil``, ``2016``,
``Export``) are parameters.

======================================  ===========================================
analysis                                 rows admitted
======================================  ===========================================
country_transaction_count               country equals the parameter, any case
transactions_by_year/category/flow      that field non-blank
country_avg_price_by_year               country matches, valid price; blank year kept
country_year_price_range                country matches, year exact, price not NaN
country_flow_avg_price_by_year          as the mean, and flow matches
amount_range_by_country_year            country and year non-blank, valid amount
======================================  ===========================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.numbers import parse_number
from tradelens.operators.aggregates import count_by, mean_by, range_by
from tradelens.operators.cleaning import (
    filter_equals,
    filter_equals_ignore_case,
    filter_non_blank,
)


def _parsed(df: DataFrame, col: str) -> DataFrame:
    """``col`` as a double, null where the text is not a valid number.

    Rows are not filtered here: the aggregates skip nulls and drop groups
    without values, so each measure is parsed once per row.
    """
    others = [c for c in df.columns if c != col]
    return df.select(*others, parse_number(F.col(col), is_trimmed=True).alias(col))


def country_transaction_count(df: DataFrame, country: str = "Brazil") -> DataFrame:
    """One row (country parameter, count) or no row when nothing matches."""
    rows = filter_equals_ignore_case(df.select("country"), country=country)
    return count_by(rows, [F.lit(country).alias("country")])


def transactions_by(df: DataFrame, field: str) -> DataFrame:
    """Rows per non-blank value of ``field`` (case-sensitive)."""
    return count_by(filter_non_blank(df.select(field), field), [field])


def transactions_by_year(df: DataFrame) -> DataFrame:
    return transactions_by(df, "year")


def transactions_by_category(df: DataFrame) -> DataFrame:
    return transactions_by(df, "category")


def transactions_by_flow(df: DataFrame) -> DataFrame:
    return transactions_by(df, "flow")


def country_avg_price_by_year(df: DataFrame, country: str = "Brazil") -> DataFrame:
    """Mean price per year text (blank included) for one country, all flows."""
    rows = filter_equals_ignore_case(df.select("country", "year", "price"), country=country)
    return mean_by(_parsed(rows, "price"), ["year"], "price")


def country_flow_avg_price_by_year(
    df: DataFrame, country: str = "Brazil", flow: str = "Export"
) -> DataFrame:
    """Mean price per year text for one country and one flow."""
    rows = filter_equals_ignore_case(
        df.select("country", "flow", "year", "price"), country=country, flow=flow
    )
    return mean_by(_parsed(rows, "price"), ["year"], "price")


def price_range_label(country: str, year: str) -> str:
    return f"{country}{year}Stats"


def country_year_price_range(
    df: DataFrame, country: str = "Brazil", year: str = "2016"
) -> DataFrame:
    """At most one row: label, lowest and highest non-NaN price."""
    rows = filter_equals(
        filter_equals_ignore_case(df.select("country", "year", "price"), country=country),
        year=year,
    )
    return range_by(
        _parsed(rows, "price"),
        [F.lit(price_range_label(country, year)).alias("label")],
        "price",
        skip_nan=True,
        names=("min_price", "max_price"),
    )


def amount_range_by_country_year(df: DataFrame) -> DataFrame:
    """Lowest and highest amount per (country, year) texts; NaN propagates."""
    rows = filter_non_blank(df.select("country", "year", "amount"), "country", "year")
    return range_by(
        _parsed(rows, "amount"),
        ["country", "year"],
        "amount",
        skip_nan=False,
        names=("min_amount", "max_amount"),
    )
