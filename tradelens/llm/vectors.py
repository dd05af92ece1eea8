"""Groups of embedding vectors by cosine similarity: an epsilon grid order join.

Unit vectors with a cosine of at least c lie within epsilon = sqrt(2 - 2c) of
each other. Vectors are turned to their principal directions, and the leading
coordinates are cut into cells of width epsilon. Sorted by cell, a vector's
partners lie in one interval of the sequence: no further than the next cell of
the first coordinate. The sequence is cut into blocks of bounded size, blocks
whose bounding boxes are further apart than epsilon are skipped, and each
remaining pair of blocks is joined in a task, which halves the two intervals
again and again and skips distant halves in the same way.

Equal vectors are compared once. A pair of blocks returns one row for each
vector at most: how many others it is linked with, and one link into each
group found there, so large groups don't multiply.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.components import components
from tradelens.llm.settings import read_table
from tradelens.operators.lineage import cut_lineage
from tradelens.operators.ordering import sequence_numbers

COSINE = 0.9
BLOCK_VECTORS = 4096
TILE = 512
GRID_DIMENSIONS = 4
SAMPLE_VECTORS = 5_000


def usable(vector: Column) -> Column:
    """Whether a vector is not null or empty, has only finite components, and is not zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of length 1 in double precision, shorter ones filled with zeros."""
    rows = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        rows[i, : len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_directions(vectors: DataFrame, width: int, sample: int = SAMPLE_VECTORS) -> np.ndarray:
    """Leading principal directions of about ``sample`` vectors, drawn by a hash.

    They only decide which blocks can be skipped, never what is linked.
    """
    share = sample / max(1, vectors.count())
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30) < share
    rows = _unit(vectors.where(drawn).select("embedding").toPandas()["embedding"], width)
    return np.linalg.eigh(np.cov(rows.T) if len(rows) > 1 else np.eye(width))[1][:, ::-1][:, :GRID_DIMENSIONS]


class _Groups:
    """Disjoint sets of row numbers; the smallest row names its set."""

    def __init__(self, rows: int):
        self.parent = np.arange(rows)

    def names(self) -> np.ndarray:
        while not np.array_equal(self.parent, up := self.parent[self.parent]):
            self.parent = up
        return self.parent

    def join(self, one: int, other: int) -> None:
        while self.parent[one] != one:
            one = self.parent[one]
        while self.parent[other] != other:
            other = self.parent[other]
        self.parent[max(one, other)] = min(one, other)


def join_intervals(
    rows: np.ndarray, box: np.ndarray, weight: np.ndarray, size: np.ndarray,
    one: tuple[int, int], other: tuple[int, int], cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Links between two intervals of ``rows``: linked weight of each row, and its group's first row.

    ``box`` has the rows' leading coordinates and ``size`` their dimensions;
    only vectors of equal dimensions are compared. An interval joined with
    itself counts each pair once for either side.
    """
    reach = math.sqrt(2 - 2 * cosine) + 1e-9
    linked, groups = np.zeros(len(rows), np.int64), _Groups(len(rows))
    waiting = [(one, other)]
    while waiting:
        (a, b), (c, d) = waiting.pop()
        gap = np.maximum(box[a:b].min(axis=0) - box[c:d].max(axis=0), box[c:d].min(axis=0) - box[a:b].max(axis=0))
        if np.linalg.norm(np.maximum(gap, 0)) > reach:
            continue
        if max(b - a, d - c) > TILE:
            if (a, b) == (c, d):
                m = (a + b) // 2
                waiting += [((a, m), (a, m)), ((a, m), (m, b)), ((m, b), (m, b))]
            elif b - a >= d - c:
                waiting += [((a, (a + b) // 2), (c, d)), (((a + b) // 2, b), (c, d))]
            else:
                waiting += [((a, b), (c, (c + d) // 2)), ((a, b), ((c + d) // 2, d))]
            continue
        close = (rows[a:b] @ rows[c:d].T >= cosine) & (size[a:b, None] == size[c:d])
        if (a, b) == (c, d):
            np.fill_diagonal(close, False)
        if not close.any():
            continue
        linked[a:b] += close @ weight[c:d]
        if (a, b) != (c, d):
            linked[c:d] += weight[a:b] @ close
        names = groups.names()
        i, j = np.nonzero(close)
        for pair in np.unique(names[a + i] * len(rows) + names[c + j]).tolist():
            groups.join(*divmod(pair, len(rows)))
    return linked, groups.names()


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, block: int = BLOCK_VECTORS) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts all other vectors at ``cosine`` or more, in double
    precision; ``component_id`` is the smallest vec_id reachable. Vectors that
    are null, empty or zero or hold a null or non-finite component are linked
    with nothing, and so are vectors of different dimensions.
    """
    vectors = vectors.select("vec_id", "embedding")
    good = vectors.where(usable(F.col("embedding")))
    distinct = cut_lineage(good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    total, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    directions = principal_directions(distinct, width)
    dimensions = directions.shape[1]
    cell_width = math.sqrt(2 - 2 * cosine)

    @F.pandas_udf("array<double>")
    def turned(embedding: pd.Series) -> pd.Series:
        return pd.Series(list(_unit(embedding, width) @ directions))

    cells = [f"cell{k}" for k in range(dimensions)]
    placed = distinct.withColumn("place", turned("embedding")).select(
        "*", *[F.floor(F.col("place")[k] / cell_width).alias(c) for k, c in enumerate(cells)]
    )
    intervals = max(1, -(-total // block))
    ordered = cut_lineage(
        placed.repartitionByRange(intervals, *cells, "vec_id").withColumn("interval", F.spark_partition_id())
    )
    numbered = cut_lineage(
        sequence_numbers(ordered, "interval", [*cells, "vec_id"]).withColumn("block", F.floor((F.col("pos") - 1) / block))
    )

    ends = [f(F.col("place")[k]).alias(f"{name}{k}") for k in range(dimensions) for name, f in (("min", F.min), ("max", F.max))]
    boxes = cut_lineage(numbered.groupBy("block").agg(*ends, F.min("cell0").alias("from"), F.max("cell0").alias("to")))
    last = numbered.groupBy(F.col("cell0").alias("cell")).agg(F.max("block").alias("until"))
    reached = boxes.select("block", F.explode(F.array("to", F.col("to") + 1)).alias("cell")).join(last, "cell")
    partners = reached.groupBy("block").agg(F.max("until").alias("until")).select(
        F.col("block").alias("one"), F.explode(F.sequence("block", "until")).alias("other")
    )
    gaps = [
        F.greatest(F.lit(0.0), F.col(f"a.min{k}") - F.col(f"b.max{k}"), F.col(f"b.min{k}") - F.col(f"a.max{k}"))
        for k in range(dimensions)
    ]
    near = (
        partners.join(boxes.alias("a"), F.col("one") == F.col("a.block"))
        .join(boxes.alias("b"), F.col("other") == F.col("b.block"))
        .where(F.sqrt(sum((g * g for g in gaps), F.lit(0.0))) <= cell_width + 1e-9)
        .select("one", "other")
    )
    sides = near.select("one", "other", F.explode(F.array_distinct(F.array("one", "other"))).alias("block"))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("pos", ignore_index=True)
        one, other = pair["one"].iloc[0], pair["other"].iloc[0]
        rows = _unit(pair["embedding"], width)
        cut = int((pair["block"] == one).sum())
        first, second = (0, cut), (cut, len(pair)) if one != other else (0, cut)
        linked, group = join_intervals(
            rows, rows @ directions, pair["copies"].to_numpy(), pair["embedding"].str.len().to_numpy(), first, second, cosine
        )
        found = linked > 0
        ids = pair["vec_id"].to_numpy()
        return pd.DataFrame({"vec_id": ids[found], "linked": linked[found], "with": ids[group[found]]})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    links = cut_lineage(
        sides.join(numbered.select("block", "pos", "vec_id", "embedding", "copies"), "block")
        .groupBy("one", "other").applyInPandas(compare, f"vec_id {kind}, linked long, with {kind}")
    )
    counts = links.groupBy("vec_id").agg(F.sum("linked").alias("linked"))
    groups = components(links.select("vec_id", "with"))
    result = (
        distinct.select("embedding", "copies", F.col("vec_id").alias("same_id"))
        .join(counts.withColumnRenamed("vec_id", "same_id"), "same_id", "left")
        .join(groups.withColumnRenamed("node", "same_id"), "same_id", "left")
        .select("embedding", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "same_id").alias("component_id"))
    )
    linked = good.join(result, "embedding").select("vec_id", "n_links", "component_id")
    others = vectors.where(~usable(F.col("embedding"))).select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.union(others).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups over the whole ``embeddings`` table."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
