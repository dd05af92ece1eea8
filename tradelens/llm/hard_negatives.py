"""Hard negatives: vectors of another label that score nearly as high as a true match.

For contrastive training each anchor is paired with its best matches of the same
label (positives), and each pair with the best rows of other labels whose score lies
in a window below the positive's: close enough to teach something, not so close
that they are probably unlabelled matches.

Scores are inner products of whole numbers. Most need not be computed: every row
stores its angles to a few reference directions, and by the triangle inequality
two rows' angle lies between the difference and the sum of their angles to any of
them. Times the norms this bounds the score. Rows lie sorted by their nearest
direction, so that a tile of neighbours has narrow bounds, and only tiles whose
bounds overlap what an anchor still looks for are scored.

Anchors are a set of queries of their own. They pass in groups of bounded size, each
over all rows in place, and a task hands on only its own best few for a query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.whole_numbers import complete, whole_rows
from tradelens.operators.lineage import cut_lineage

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
WINDOW = (50, 95)
DIRECTIONS = 16
ANCHORS_AT_ONCE = 4096
TILE = 1024
QUERIES_AT_ONCE = 1024
# Angles are rounded; bounds are widened by this share of the norms' product.
MARGIN = 1e-6


@dataclass
class Queries:
    """What to look for: for query ``q``, rows scoring ``low[q]`` to ``high[q]`` with the vector ``of[q]`` of a group."""

    vectors: np.ndarray
    angles: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    of: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool


def angles_to(rows: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each row to each direction; a zero row counts as perpendicular."""
    norms = np.linalg.norm(rows, axis=1)[:, None] * np.linalg.norm(directions, axis=1)
    cosines = np.divide(rows @ directions.T, norms, out=np.zeros(norms.shape), where=norms > 0)
    return np.arccos(np.clip(cosines, -1, 1))


def score_bounds(
    norm: np.ndarray, angles: np.ndarray, tile_norm: np.ndarray, tile_angles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each vector can have with any row of a tile."""
    low, high = tile_angles.min(axis=0), tile_angles.max(axis=0)
    least = np.maximum(angles - high, low - angles).max(axis=1, initial=0)
    most = np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=1, initial=np.pi)
    near, far = np.cos(least), np.cos(most)
    short, long = tile_norm.min(), tile_norm.max()
    margin = MARGIN * (norm * long + 1)
    return (
        norm * np.where(far < 0, long, short) * far - margin,
        norm * np.where(near > 0, long, short) * near + margin,
    )


class _Best:
    """The best ``k`` rows found so far for each of ``n`` queries: highest score, then smallest id."""

    def __init__(self, n: int, k: int):
        self.k, self.query = k, np.zeros(0, np.int64)
        self.score, self.id = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.worst = np.full(n, -np.inf)

    def add(self, query: np.ndarray, score: np.ndarray, id: np.ndarray) -> None:
        query, score, id = (np.concatenate(pair) for pair in ((self.query, query), (self.score, score), (self.id, id)))
        order = np.lexsort((id, -score, query))
        query, score, id = query[order], score[order], id[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        self.query, self.score, self.id = query[kept], score[kept], id[kept]
        full = place[kept] == self.k - 1
        self.worst[self.query[full]] = self.score[full]


def search_tile(queries: Queries, best: _Best, rows: np.ndarray, angles: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
    """Add the tile's rows that belong to the best of any query."""
    lowest, highest = score_bounds(np.linalg.norm(queries.vectors, axis=1), queries.angles, np.linalg.norm(rows, axis=1), angles)
    least = np.maximum(queries.low, best.worst)
    open_ = np.flatnonzero((highest[queries.of] >= least) & (lowest[queries.of] <= queries.high))
    for begin in range(0, len(open_), QUERIES_AT_ONCE):
        q = open_[begin : begin + QUERIES_AT_ONCE]
        vectors, own = np.unique(queries.of[q], return_inverse=True)
        score = (queries.vectors[vectors] @ rows.T)[own]
        of = queries.of[q]
        fits = ((queries.labels[of, None] == labels) == queries.same_label) & (queries.ids[of, None] != ids)
        fits &= (score >= least[q, None]) & (score <= queries.high[q, None])
        if best.k < len(rows):
            # Of very many rows that fit, only the best and those equal to the last of them can count.
            score[~fits] = -np.inf
            fits &= score >= np.partition(score, -best.k, axis=1)[:, -best.k, None]
        query, row = np.nonzero(fits)
        if len(query):
            best.add(q[query], score[query, row].astype(np.int64), ids[row])


def best_rows(rows: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(query, score, vec_id, rank): the best ``k`` of ``rows`` for each query, ranked from 1."""
    width, directions = queries.vectors.shape[1], queries.angles.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(queries.of), k)
        for batch in batches:
            for begin in range(0, batch.num_rows, TILE):
                part = batch.slice(begin, TILE)
                x = part.column(2).flatten().to_numpy().reshape(-1, width).astype(np.float64)
                angles = part.column(3).flatten().to_numpy().reshape(-1, directions)
                search_tile(queries, best, x, angles, part.column(0).to_numpy(), part.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (best.query, best.score, best.id)], names=["query", "score", "vec_id"])

    found = rows.mapInArrow(search, "query long, score long, vec_id long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, *, scale: int = SCALE, positives: int = POSITIVES, negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW, anchors_at_once: int = ANCHORS_AT_ONCE,
) -> DataFrame:
    """The best negatives of each anchor and each of its positives, among ``vectors``.

    Both tables have vec_id, embedding and label (whole numbers but for the
    embedding). Components count as floor(``scale`` * x); a score is the inner
    product, higher ones first, equal ones by smaller vec_id. An anchor's positives are its best
    ``positives`` rows of the same label, itself excepted; a pair's negatives are
    the best ``negatives`` rows of other labels with a score within the ``window``,
    in percent of the positive's.

    Rows with a null id, label or vector or a null or non-finite component take
    no part. Shorter vectors count as filled up with zeros. Every row that
    repeats an anchor's vec_id is an anchor of its own, and none is its own positive.
    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    taking_part = lambda df: df.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")
    ).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & complete(F.col("embedding")))
    good = taking_part(vectors)
    width = good.agg(F.max(F.size("embedding"))).first()[0] or 1
    filled = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding")))
    whole = lambda df: df.withColumn("embedding", filled)
    drawn = whole(good).orderBy(F.xxhash64(F.lit("direction"), "vec_id"), "vec_id", "embedding").limit(DIRECTIONS)
    directions = whole_rows(drawn.select("embedding").toArrow().column(0).combine_chunks(), scale, width)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_rows(batch.column(2), scale, width)
            angles = angles_to(x, directions)
            lists = lambda values: pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1])
            nearest = angles.argmin(axis=1) if len(directions) else np.zeros(len(x), np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), lists(x.astype(np.int32)).cast(pa.list_(pa.int32())),
                lists(angles).cast(pa.list_(pa.float64())), pa.array(nearest), pa.array(angles[np.arange(len(x)), nearest]),
            ], names=["vec_id", "label", "x", "angles", "nearest", "angle"])

    schema = "vec_id long, label long, x array<int>, angles array<double>, nearest long, angle double"
    order = ["nearest", "angle", "vec_id"]
    rows = cut_lineage(
        whole(good).mapInArrow(measured, schema).repartitionByRange(*order).sortWithinPartitions(*order)
        .select("vec_id", "label", "x", "angles")
    )
    asked = cut_lineage(whole(taking_part(anchors).where(F.size("embedding") <= width)))
    groups = -(-asked.count() // anchors_at_once)
    result = None
    for group in range(groups):
        mine = asked.where(F.pmod(F.xxhash64(F.lit("anchor"), "vec_id"), F.lit(groups)) == group).toArrow().combine_chunks()
        if not mine.num_rows:
            continue
        x = whole_rows(mine.column("embedding").combine_chunks(), scale, width)
        ids, labels = mine.column("vec_id").to_numpy(), mine.column("label").to_numpy()
        endless = np.full(len(x), np.inf)
        queries = Queries(x, angles_to(x, directions), ids, labels, np.arange(len(x)), -endless, endless, True)
        pairs = best_rows(rows, queries, positives).select("query", "vec_id", "score").toArrow()
        of, positive, score = (pairs.column(i).to_numpy() for i in range(3))
        low, high = -(-window[0] * score // 100), window[1] * score // 100
        queries = Queries(x, queries.angles, ids, labels, of, low, high, False)
        named = vectors.sparkSession.createDataFrame(
            pa.table({"query": np.arange(len(of)), "anchor_id": ids[of], "positive_id": positive, "positive_score": score})
        )
        found = cut_lineage(
            best_rows(rows, queries, negatives).join(F.broadcast(named), "query").select(
                "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
                "positive_score", F.col("score").alias("negative_score"),
            )
        )
        result = found if result is None else result.union(found)
    if result is None:
        columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return vectors.sparkSession.createDataFrame([], columns)
    return result
