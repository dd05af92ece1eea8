"""Clusters of vectors around centroids, with exact distances that are only updated.

Components are whole numbers, so the squared distance |x|^2 - 2 x.c + |c|^2 is
exact. Every vector keeps its products x.c with all centroids. After a round a
product changes by the components in which its centroid moved, and by nothing
else: late rounds, in which few centroids move in few components, cost little.

A round reads the table of the round before and passes over it once: products,
nearest centroid, and each task's sums by cluster. Only the sums, one row for
each centroid and component, reach the driver. No round shuffles vectors, so what a
lost executor held is computed again from its own part of the input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.settings import read_table
from tradelens.llm.whole_numbers import complete, whole_rows
from tradelens.operators.lineage import cut_lineage

CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
WIDTH = 64
SEED = 3


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def first_centroids(vectors: DataFrame, clusters: int, seed: int, scale: int, width: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these hashes."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(draw.asc_nulls_last(), F.col("embedding")).limit(clusters).select("embedding").toArrow()
    return whole_rows(chosen.column(0).combine_chunks(), scale, width).astype(np.int64)


def _moved(rows: DataFrame, moves: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """``rows`` with their products after the centroids moved, their cluster and its distance."""
    changed = [(k, np.flatnonzero(move)) for k, move in enumerate(moves) if move.any()]
    lengths = (centroids**2).sum(axis=1)
    clusters, width = moves.shape

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, products = _rows(batch.column(1), width), _rows(batch.column(2), clusters).copy()
            for k, components in changed:
                products[:, k] += x[:, components].astype(np.int64) @ moves[k, components]
            distances = lengths - 2 * products
            nearest = distances.argmin(axis=1)
            distance = (x.astype(np.int64) ** 2).sum(axis=1) + distances[np.arange(len(x)), nearest]
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * clusters)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(offsets, pa.array(products.ravel())),
                 pa.array(nearest.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "x", "products", "cluster", "distance"],
            )

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.select("vec_id", "x", "products").mapInArrow(
        update, f"vec_id {kind}, x array<int>, products array<long>, cluster int, distance long"
    )


def _means(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Exact floor of each cluster's mean; an empty cluster keeps its centroid."""
    clusters, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, count = np.zeros((clusters, width), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            x, cluster = _rows(batch.column(1), width), batch.column(0).to_numpy()
            for k in np.unique(cluster):
                sums[k] += x[cluster == k].sum(axis=0, dtype=np.int64)
            count += np.bincount(cluster, minlength=clusters)
        at = np.repeat(np.arange(clusters), width), np.tile(np.arange(width), clusters)
        yield pa.RecordBatch.from_arrays(
            [pa.array(at[0]), pa.array(at[1]), pa.array(sums.ravel()), pa.array(count[at[0]])], names=["k", "j", "total", "n"]
        )

    parts = rows.select("cluster", "x").mapInArrow(add, "k long, j long, total long, n long")
    means = centroids.copy()
    for k, j, total, n in parts.groupBy("k", "j").agg(F.sum("total"), F.sum("n")).collect():
        if n:
            means[k, j] = total // n
    return means


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, width: int = WIDTH, seed: int = SEED
) -> DataFrame:
    """Cluster of each of ``vectors`` (vec_id, embedding) after ``rounds`` rounds of assignment and new means.

    Vectors of other than ``width`` components and those with a null or
    non-finite one are left out; the others count with the whole numbers
    floor(``scale`` * x). Equally near centroids: the smaller number wins. With
    fewer vectors than ``clusters`` there are as many clusters as vectors. Rows
    that repeat a vec_id count each on their own.

    Columns: vec_id, cluster, distance (squared, to its centroid),
    cluster_inertia and inertia (distances added up over the cluster and over
    all) and centroid_sha256 (digest of the centroid's components).
    """
    good = vectors.select("vec_id", "embedding").where((F.size("embedding") == width) & complete(F.col("embedding")))
    centroids = first_centroids(good, clusters, seed, scale, width)
    found = len(centroids)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_rows(batch.column(1), scale, width).astype(np.int32)
            lists = lambda values, n: pa.ListArray.from_arrays(
                pa.array(np.arange(len(x) + 1, dtype=np.int32) * n), pa.array(values.ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), lists(x, width), lists(np.zeros((len(x), found), np.int64), found)], names=["vec_id", "x", "products"]
            )

    kind = good.schema["vec_id"].dataType.simpleString()
    state = good.mapInArrow(start, f"vec_id {kind}, x array<int>, products array<long>")
    moves = centroids
    for _ in range(rounds):
        before, state = state, _moved(state, moves, centroids).persist(StorageLevel.MEMORY_AND_DISK)
        means = _means(state, centroids)
        before.unpersist()
        moves, centroids = means - centroids, means
        if not moves.any():
            break
    result = cut_lineage(_moved(state, moves, centroids).select("vec_id", "cluster", "distance"))
    state.unpersist()
    sums = {k: total for k, total in result.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = lambda values, kind: F.element_at(F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>"), F.col("cluster") + 1)
    return result.select(
        "vec_id", "cluster", "distance",
        of_cluster([sums.get(k, 0) for k in range(found)], "bigint").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("bigint").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters over the whole ``embeddings`` table."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
