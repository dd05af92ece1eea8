"""Running totals inside groups of any size.

A window over a whole group would put a group holding a third of all rows
into one task. Here every group is dealt into blocks by a hash of the rows'
unique key, rows are accumulated inside their block, and each block starts
from the total of the group's earlier blocks. With as many blocks as the
square root of the number of rows, neither a block nor a group's list of
blocks is long. The resulting order is shuffled but the same in every run.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame, group: Sequence[str], key: Sequence[str], value: Column, alias: str, *, rows: int
) -> DataFrame:
    """Add ``alias``: the sum of ``value`` over the rows of the group that come before.

    ``group`` columns must not be null, ``key`` columns make rows unique in
    their group, and ``rows`` is the number of rows of ``df``, from which the
    number of blocks follows. With ``value`` = 1 the result numbers each
    group from 0 without gaps. ``df`` is read twice; pass materialized rows.
    """
    blocks = math.isqrt(rows) + 1
    dealt = df.withColumn("_value", value.cast("bigint")).withColumn(
        "_block", F.pmod(F.xxhash64(F.lit("block"), *key), F.lit(blocks))
    )
    inside = Window.partitionBy(*group, "_block").orderBy(F.xxhash64(*key), *key)
    placed = dealt.withColumn(
        "_inside", F.sum("_value").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_value")
    )
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*group, "_block").agg(F.sum("_value").alias("_total"))
        .select(*group, "_block", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    )
    return placed.join(starts, [*group, "_block"]).select(
        *df.columns, (F.col("_start") + F.col("_inside")).alias(alias)
    )
