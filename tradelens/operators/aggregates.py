"""Grouped counts, means and ranges.

All of them are single-pass Spark aggregates with map-side partial
aggregation, so a hot key (one country holding a large share of the rows)
is combined inside each task before the shuffle and never lands as a whole
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Keys = Sequence[Column | str]


def count_by(df: DataFrame, keys: Keys, *, alias: str = "n_transactions") -> DataFrame:
    """Rows per key; duplicates count and keys are case-sensitive."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def mean_by(df: DataFrame, keys: Keys, col: str, *, alias: str = "avg_price") -> DataFrame:
    """Double sum over count of the measure; NaN propagates.

    Null values (invalid measures) are skipped, and a group without any
    value gives no row; the condition is on groups, so the measure is parsed
    once per row.
    """
    return (
        df.groupBy(*keys)
        .agg(F.avg(col).alias(alias), F.count(col).alias("_values"))
        .where(F.col("_values") > 0)
        .drop("_values")
    )


def nan_propagating_range(col: str) -> tuple[Column, Column]:
    """Aggregates (min, max) where one NaN in the group makes both NaN.

    Spark orders NaN above every other double, so the plain maximum is NaN
    exactly when the group holds a NaN; the minimum is then replaced by it.
    """
    top = F.max(col)
    return F.when(F.isnan(top), top).otherwise(F.min(col)), top


def range_by(
    df: DataFrame,
    keys: Keys,
    col: str,
    *,
    skip_nan: bool,
    names: tuple[str, str] = ("min_value", "max_value"),
) -> DataFrame:
    """Lowest and highest value per key, true extremes (negatives kept).

    Null values (invalid measures) are skipped. With ``skip_nan`` NaN values
    are ignored too; otherwise a NaN makes both bounds NaN. A group left
    without values gives no row.
    """
    low_name, high_name = names
    if skip_nan:
        value = F.when(~F.isnan(col), F.col(col))
        aggregates = [F.min(value).alias(low_name), F.max(value).alias(high_name), F.count(value).alias("_values")]
    else:
        low, high = nan_propagating_range(col)
        aggregates = [low.alias(low_name), high.alias(high_name), F.count(col).alias("_values")]
    return df.groupBy(*keys).agg(*aggregates).where(F.col("_values") > 0).drop("_values")
