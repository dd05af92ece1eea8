"""Groups of documents whose sets of word shingles nearly agree.

Two documents are linked when their sets of distinct five-word shingles have
a Jaccard similarity of at least a threshold. Candidates come from min-max
hashing: each permutation of the hash space keeps both the smallest and the
largest value of a set, so half as many permutations give a signature. Bands
of the signature are bucket keys; with the default 32 bands of six values, two
sets at similarity 0.85 share no bucket with a probability below one in a
million. Every link is confirmed on the full sets.

Buckets may hold any number of documents, so no step pairs a bucket's members:

1. Equal sets are one set from the start.
2. A set whose own shingles, those found in no other candidate, make up more
   than the threshold leaves is linked with nothing and goes. This removes
   documents that only share a passage.
3. Every remaining set is compared with the smallest document of each of its
   buckets, and links become components.
4. Only buckets that still span several components are compared within,
   in blocks of bounded size, and only across components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.components import components
from tradelens.llm.settings import read_table
from tradelens.llm.shingles import mix, shingles
from tradelens.operators.lineage import cut_lineage, free_finished_steps

THRESHOLD_PERCENT = 85
BANDS = 32
PERMUTATIONS_PER_BAND = 3
BLOCK_SETS = 500
COPY_PARTS = 256
_COLUMNS = 4096


def _permutations(number: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and offsets of ``number`` permutations of 32-bit values."""
    drawn = mix(np.arange(1, 2 * number + 1, dtype=np.uint64)).astype(np.uint32)
    return (drawn[:number] | np.uint32(1))[:, None], drawn[number:, None]


def min_max_signature(hashes: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Smallest and largest value of a set under each permutation, side by side."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    high = np.zeros(len(factors), np.uint32)
    for at in range(0, len(values), _COLUMNS):
        permuted = values[None, at : at + _COLUMNS] * factors + offsets
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    return np.stack([low, high], axis=1).ravel()


def signatures(docs: DataFrame, bands: int = BANDS, permutations: int = PERMUTATIONS_PER_BAND) -> DataFrame:
    """Set size, a 128-bit key of the whole set and the band keys of each document."""
    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("n_shingles", T.LongType()),
        T.StructField("set_a", T.LongType()), T.StructField("set_b", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, offsets = _permutations(bands * permutations)
        weights = mix(np.arange(1, 2 * permutations + 1, dtype=np.uint64)) | np.uint64(1)
        number = mix(np.arange(bands, dtype=np.uint64) + np.uint64(77))
        for batch in batches:
            for part in shingles(batch.column(1)):
                rows = len(part.first) - 1
                size, key = np.zeros(rows, np.int64), np.zeros((rows, 2), np.uint64)
                keys = np.zeros((rows, bands), np.uint64)
                for t in range(rows):
                    own = np.unique(part.hashes[part.first[t] : part.first[t + 1]])
                    if len(own):
                        size[t] = len(own)
                        key[t] = own.sum(), mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum()
                        values = min_max_signature(own, factors, offsets).reshape(bands, -1)
                        keys[t] = mix((values * weights).sum(axis=1) + number)
                filled = np.flatnonzero(size)
                lists = np.zeros(rows + 1, np.int32)
                lists[1:] = np.cumsum((size > 0) * bands)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.row, rows), pa.array(size),
                    pa.array(key[:, 0].view(np.int64)), pa.array(key[:, 1].view(np.int64)),
                    pa.ListArray.from_arrays(lists, keys[filled].ravel().view(np.int64)),
                ], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """The full set of shingle hashes of each document."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("shingles", T.ArrayType(T.LongType()))])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in shingles(batch.column(1)):
                rows = len(part.first) - 1
                own = [np.unique(part.hashes[part.first[t] : part.first[t + 1]]) for t in range(rows)]
                lists = np.append(0, np.cumsum([len(s) for s in own])).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.row, rows),
                    pa.ListArray.from_arrays(lists, np.concatenate(own).view(np.int64)),
                ], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(collect, schema)


def _alike(shared: Column, one: Column, other: Column, percent: int) -> Column:
    return 100 * shared >= percent * (one + other - shared)


def _crowded(buckets: DataFrame, what: str = "doc_id") -> DataFrame:
    """Buckets that hold more than one value of ``what``, each with its smallest document."""
    return (
        buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("first_id"), F.min(what).alias("_low"), F.max(what).alias("_high"),
             F.count("*").alias("_rows"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("_members"))
        .where(F.col("_low") != F.col("_high"))
    )


def _pairs_across(percent: int):
    """Links across components inside one pair of blocks: at most one for each component met."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc_id")
        component = pd.factorize(rows["component"])[0]
        sizes = rows["shingles"].str.len().to_numpy()
        codes = np.unique(np.concatenate(rows["shingles"].to_numpy()), return_inverse=True)[1]
        starts = np.append(0, np.cumsum(sizes)[:-1])
        largest = np.bincount(component).argmax()
        mark = np.zeros(codes.max() + 1, bool)
        found = []
        for i in np.flatnonzero(component != largest):
            own = codes[starts[i] : starts[i] + sizes[i]]
            mark[own] = True
            shared = np.add.reduceat(mark[codes].astype(np.int64), starts)
            mark[own] = False
            linked = np.flatnonzero(
                (100 * shared >= percent * (sizes + sizes[i] - shared)) & (component != component[i])
            )
            first = np.unique(component[linked], return_index=True)[1]
            found += [(i, j) for j in linked[first]]
        i, j = np.array(found, np.int64).reshape(-1, 2).T
        labels = rows["component"].to_numpy()
        return pd.DataFrame({"a": labels[i], "b": labels[j]})

    return compare


def near_duplicate_groups(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    ``docs`` has doc_id and text; other columns are ignored. ``component_id``
    is the smallest doc_id reachable over links, and ``kept`` marks that
    document. A null, empty or blank text has no shingles and is linked with
    nothing. Texts may be of any length.
    """
    docs = docs.select("doc_id", "text")
    signed = cut_lineage(signatures(docs))
    # Copies of one text may be a third of all rows, so each learns its first copy from its own part of them.
    same = ["set_a", "set_b", "n_shingles"]
    part = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(COPY_PARTS)).alias("part")
    parts = signed.groupBy(*same, part).agg(F.min("doc_id").alias("same_id"))
    firsts = parts.groupBy(*same).agg(F.min("same_id").alias("same_id"))
    members = signed.select("doc_id", *same, part).join(
        parts.drop("same_id").join(firsts, same), [*same, "part"]
    ).select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("same_id")).otherwise(F.col("doc_id")).alias("same_id"))
    distinct = signed.join(firsts.select(F.col("same_id").alias("doc_id")), "doc_id", "left_semi")
    buckets = distinct.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = cut_lineage(buckets.join(_crowded(buckets).select("bucket"), "bucket", "left_semi"))

    sets = cut_lineage(shingle_sets(docs.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi")))
    free_finished_steps(docs.sparkSession)
    alone = (
        sets.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")).where("n = 1")
        .groupBy("doc_id").agg(F.count("*").alias("own"))
    )
    sets = cut_lineage(
        sets.join(alone, "doc_id", "left")
        .where(100 * (F.size("shingles") - F.coalesce("own", F.lit(0))) >= percent * F.size("shingles"))
        .select("doc_id", "shingles")
    )
    del alone
    free_finished_steps(docs.sparkSession)
    buckets = cut_lineage(buckets.join(sets.select("doc_id"), "doc_id", "left_semi"))

    pairs = (
        buckets.join(_crowded(buckets).select("bucket", "first_id"), "bucket")
        .where(F.col("doc_id") != F.col("first_id")).select("doc_id", "first_id").distinct()
    )
    compared = pairs.join(sets, "doc_id").join(
        sets.select(F.col("doc_id").alias("first_id"), F.col("shingles").alias("first_shingles")), "first_id"
    )
    shared = F.size(F.array_intersect("shingles", "first_shingles"))
    links = compared.where(
        _alike(shared, F.size("shingles"), F.size("first_shingles"), percent)
    ).select("doc_id", "first_id")
    found = components(links)

    def labelled(rows: DataFrame, labels: DataFrame, id_column: str) -> DataFrame:
        return rows.join(labels.withColumnRenamed("node", id_column), id_column, "left").withColumn(
            "component", F.coalesce("component", id_column)
        )

    open_buckets = labelled(buckets, found, "doc_id")
    spanning = _crowded(open_buckets, "component")
    spanning = spanning.groupBy("_rows", "_members").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.col("_rows") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    across = (
        open_buckets.join(spanning.select("bucket", blocks.alias("blocks")), "bucket")
        .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
                "doc_id", "component")
        .join(sets, "doc_id")
        .groupBy("bucket", "one", "two")
        .applyInPandas(_pairs_across(percent), T.StructType([
            T.StructField("a", docs.schema["doc_id"].dataType), T.StructField("b", docs.schema["doc_id"].dataType)
        ]))
    )
    found = _relabel(found, components(across))
    result = members.join(found.withColumnRenamed("node", "same_id"), "same_id", "left")
    component = F.coalesce("component", "same_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _relabel(found: DataFrame, merged: DataFrame) -> DataFrame:
    """Components after some of them were linked with each other."""
    merged = merged.select(F.col("node").alias("component"), F.col("component").alias("into"))
    moved = found.join(merged, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
    return moved.union(merged.select(F.col("component").alias("node"), F.col("into").alias("component")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
