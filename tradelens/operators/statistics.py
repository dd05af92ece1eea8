"""Robust and iterative statistics as distributed Spark jobs, one way for groups of every size.

``exact_median_by`` gives exact medians. A mergeable quantile sketch brackets
each group's middle ranks, and only the distinct values inside the bracket are
ranked, each with its count, so values that many rows share cost one row. A
bracket that misses the middle is widened.

``iterative_trimmed_mean_by`` repeats mean and standard deviation rounds until
no value is removed. What a group keeps is always a range of values. So the
values are sorted once, into blocks with their sums, and a round needs the sums
of the blocks inside its bounds and the values of the two blocks that the
bounds cut. One pass over the blocks runs rounds until a bound reaches a block
whose values have not been sent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.operators.lineage import cut_lineage

# The sketch's rank error is at most one in this many rows; the first bracket reaches four times as far.
SKETCH_ACCURACY = 10_000
FIRST_BAND = 4 / SKETCH_ACCURACY

# Distinct values that a block of a sorted group holds at most.
BLOCK_VALUES = 10_000


def exact_median_by(
    df: DataFrame, keys: Sequence[str], value: str, *, alias: str = "median", count: str | None = None, band: float = FIRST_BAND
) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values when even).

    ``band`` is the share of ranks on either side of the middle that the first
    bracket covers; the sketch's error bound lies well inside the default.
    ``count`` names a column for the number of the group's rows, if wanted.
    """
    keys = list(keys)
    rows, v = df.select(*keys, value), F.col(value)
    found = None
    while True:
        shares = [max(0.0, 0.5 - band), min(1.0, 0.5 + band)]
        bracket = rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"), F.percentile_approx(value, shares, SKETCH_ACCURACY).alias("_q")
        )
        # Values below the bracket count under null, which sorts first.
        counted = (
            rows.join(bracket, keys).where(v <= F.col("_q")[1])
            .groupBy(*keys, "_n", F.when(v >= F.col("_q")[0], v).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
        )
        order = Window.partitionBy(*keys).orderBy(F.col("_value").asc_nulls_first())
        ranked = counted.withColumn("_until", F.sum("_rows").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        lower, upper = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
        middle = cut_lineage(ranked.groupBy(*keys).agg(
            F.max("_n").alias("_n"),
            F.min_by("_value", F.when(F.col("_until") >= lower, F.col("_until"))).alias("_low"),
            F.min_by("_value", F.when(F.col("_until") >= upper, F.col("_until"))).alias("_high"),
        ))
        hit = F.col("_low").isNotNull() & F.col("_high").isNotNull()
        size = [F.col("_n").alias(count)] if count else []
        medians = middle.where(hit).select(*keys, ((F.col("_low") + F.col("_high")) / 2).alias(alias), *size)
        found = medians if found is None else found.unionByName(medians)
        missed = middle.where(~hit).select(*keys)
        if band >= 0.5 or missed.isEmpty():
            return found
        rows, band = rows.join(missed, keys, "left_semi"), band * 100


def value_blocks(rows: DataFrame, size: int = BLOCK_VALUES) -> DataFrame:
    """The distinct values of each group of ``rows`` (group, value) in order, as blocks of at most ``size``.

    Each block has its values with the number of rows that share them, and its
    lowest and highest value, number of rows, mean, and sum of squared
    distances from that mean. A group of any size spreads over many blocks.
    """
    # Materialized, because range partitioning reads its input twice.
    counted = cut_lineage(rows.dropna().groupBy("group", "value").count())
    kind = T.DoubleType()
    schema = T.StructType([
        rows.schema["group"], T.StructField("low", kind), T.StructField("high", kind),
        T.StructField("rows", T.LongType()), T.StructField("mean", kind), T.StructField("squares", kind),
        T.StructField("values", T.ArrayType(kind)), T.StructField("counts", T.ArrayType(T.LongType())),
    ])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values, counts = batch.columns
            if not len(keys):
                continue
            changes = pc.not_equal(keys.slice(1), keys.slice(0, len(keys) - 1)).to_numpy(zero_copy_only=False)
            first = np.union1d(np.flatnonzero(changes) + 1, np.arange(0, len(keys), size))
            bounds = np.append(first, len(keys))
            x, n = values.to_numpy(), counts.to_numpy()
            rows, low = np.add.reduceat(n, first), x[first]
            mean = low + np.add.reduceat(n * (x - np.repeat(low, np.diff(bounds))), first) / rows
            squares = np.add.reduceat(n * (x - np.repeat(mean, np.diff(bounds))) ** 2, first)
            offsets = pa.array(bounds, pa.int32())
            yield pa.RecordBatch.from_arrays([
                keys.take(pa.array(first)), *map(pa.array, (low, x[bounds[1:] - 1], rows, mean, squares)),
                pa.ListArray.from_arrays(offsets, values), pa.ListArray.from_arrays(offsets, counts),
            ], names=schema.names)

    order = ["group", "value"]
    return counted.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(summed, schema)


def iterative_trimmed_mean_by(
    df: DataFrame, key: str, value: str, *, width: float = 3.0, block: int = BLOCK_VALUES
) -> DataFrame:
    """Per ``key``: remove values more than ``width`` population standard
    deviations from the mean, recompute, and stop when a round removes nothing.

    Returns key, n_kept, n_rounds (rounds that removed something), trimmed_mean.
    Rows with a null key or value don't count; a key that loses all its values
    (possible for a ``width`` below 1) has no row.
    """
    values = df.select(F.col(key).alias("group"), F.col(value).cast("double").alias("value"))
    blocks = cut_lineage(value_blocks(values, block))
    schema = T.StructType([
        blocks.schema["group"], T.StructField("n_kept", T.LongType()), T.StructField("n_rounds", T.IntegerType()),
        T.StructField("trimmed_mean", T.DoubleType()), T.StructField("reach", T.DoubleType()),
        T.StructField("lowest", T.DoubleType()), T.StructField("highest", T.DoubleType()),
        T.StructField("finished", T.BooleanType()),
    ])

    given = ["group", "n_rounds", "trimmed_mean", "reach", "lowest", "highest"]

    def trim(rows: pd.DataFrame) -> pd.DataFrame:
        """Rounds of one group, until it is finished or a bound falls inside a block whose values are not here."""
        name, rounds, centre, reach, lowest, highest = rows.iloc[0][given]
        opened = rows["values"].notna()
        x = np.concatenate([[], *rows.loc[opened, "values"]])
        closed = rows.loc[~opened, ["low", "high", "rows", "mean", "squares"]].to_numpy(float).T
        single = np.stack([x, x, np.concatenate([[], *rows.loc[opened, "counts"]]), x, np.zeros(len(x))])
        parts = np.concatenate([closed, single], axis=1)
        while True:
            low, high = parts[:2]
            inside = (low >= lowest) & (high <= highest) & (abs(low - centre) <= reach) & (abs(high - centre) <= reach)
            outside = (high < lowest) | (low > highest) | (low - centre > reach) | (centre - high > reach)
            if not (inside | outside).all():
                return pd.DataFrame([[name, 0, rounds, centre, reach, lowest, highest, False]], columns=schema.names)
            parts = parts[:, inside]
            low, high, n, mean, squares = parts
            if not len(n):
                return pd.DataFrame(columns=schema.names)
            lowest, highest, total = low.min(), high.max(), n.sum()
            # Equal values have that value as their mean, without rounding.
            centre = lowest if lowest == highest else mean[0] + (n * (mean - mean[0])).sum() / total
            reach = width * np.sqrt((squares + n * (mean - centre) ** 2).sum() / total)
            if max(centre - lowest, highest - centre) <= reach:
                return pd.DataFrame([[name, int(total), rounds, centre, reach, lowest, highest, True]], columns=schema.names)
            rounds += 1

    low, high, centre, reach = (F.col(c) for c in ("low", "high", "trimmed_mean", "reach"))
    outside = (high < F.col("lowest")) | (low > F.col("highest")) | (low - centre > reach) | (centre - high > reach)
    inside = (
        (low >= F.col("lowest")) & (high <= F.col("highest")) & (F.abs(low - centre) <= reach) & (F.abs(high - centre) <= reach)
    )
    infinite = F.lit(float("inf"))
    state = blocks.select("group").distinct().select(
        "group", F.lit(0).alias("n_rounds"), F.lit(0.0).alias("trimmed_mean"), infinite.alias("reach"),
        (-infinite).alias("lowest"), infinite.alias("highest"),
    )
    result = None
    while True:
        # Only blocks that a bound cuts send their values; at most two of a group.
        met = blocks.join(state, "group").where(~outside)
        for column in ("values", "counts"):
            met = met.withColumn(column, F.when(~inside, F.col(column)))
        reached = cut_lineage(met.groupBy("group").applyInPandas(trim, schema))
        done = reached.where("finished").select(F.col("group").alias(key), "n_kept", "n_rounds", "trimmed_mean")
        result = done if result is None else result.unionByName(done)
        state = reached.where("not finished").drop("n_kept", "finished")
        if state.isEmpty():
            return result


def robust_outliers_by(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    distance: float = 5.0,
) -> DataFrame:
    """Rows whose ``price`` is more than ``distance`` median absolute
    deviations from its group's median, with ``robust_z``.

    ``rows`` holds record_id, batch_id, the ``keys`` and ``price``.
    """
    keys = list(keys)
    med = exact_median_by(rows, keys, "price", alias="_med")
    deviations = rows.join(med, keys).select(*keys, F.abs(F.col("price") - F.col("_med")).alias("_dev"))
    mad = exact_median_by(deviations, keys, "_dev", alias="_mad")
    scored = rows.join(med.join(mad, keys), keys)
    gap = F.abs(F.col("price") - F.col("_med"))
    return scored.where((F.col("_mad") > 0) & (gap > F.lit(distance) * F.col("_mad"))).select(
        "record_id", "batch_id", *keys, "price", ((F.col("price") - F.col("_med")) / F.col("_mad")).alias("robust_z")
    )
