"""Report order and gap-free positions.

Reports sort ascending by the UTF-8 bytes of their keys, which is Spark's
default (binary) string order. :func:`sequence_numbers` assigns 1-based
positions in a total order without a window over the whole table: rows are
numbered inside coarse buckets that respect the order (e.g. the country for
(country, year) pairs, the day for delivery times), and each bucket is offset
by the sizes of the buckets before it. Only the small table of bucket sizes is
ordered as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_by_keys(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Ascending byte order of the keys, first key first."""
    return df.orderBy(*keys)


def sequence_numbers(
    df: DataFrame,
    bucket: str,
    order: Sequence[str | Column],
    *,
    alias: str = "pos",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``alias``: 1..n by (``bucket``, ``order``) without gaps.

    ``order`` must make rows unique within a bucket. The number of distinct
    buckets is what gets ordered in one task, so pick a bucket whose count is
    bounded (countries, days), never a row identifier. With ``within``, each
    combination of those columns is numbered on its own. Bucket and ``within``
    columns must not be null.
    """
    inside = Window.partitionBy(*within, bucket).orderBy(*order)
    numbered = df.withColumn("_inside", F.row_number().over(inside))
    # Sizes come from the numbered rows, so both branches share one shuffle.
    sizes = numbered.groupBy(*within, bucket).agg(F.max("_inside").alias("_bucket_rows"))
    before = Window.partitionBy(*within).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *within, bucket, F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset")
    )
    return numbered.join(offsets, [*within, bucket]).select(
        *df.columns, (F.col("_offset") + F.col("_inside")).cast("bigint").alias(alias)
    ).drop("_offset", "_inside")
