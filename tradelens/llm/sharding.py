"""Dealing documents into shards of nearly equal size.

Documents are ordered by a hash of their text, so equal texts lie together and
any range holds an even mix. A sample in which a document's chance grows with
its size gives the splitters: quantiles that cut the order into ranges of
nearly equal weight. Ranges heavier than a whole shard, which only very many
copies of one text can cause, are subdivided: a text that outweighs a shard by
document, the others by text. The measured ranges then go to shards, heaviest
first, each to the lightest shard.

Only the splitters and the ranges' sizes, whose number is a parameter, reach
the driver.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.running import running_totals
from tradelens.llm.settings import read_table
from tradelens.operators.lineage import cut_lineage

SHARDS = 16
RANGES = 1024
SAMPLES_PER_RANGE = 50
PARTS = 8


def splitters(sized: DataFrame, ranges: int = RANGES) -> list[int]:
    """Up to ``ranges`` - 1 ascending keys that cut ``sized`` (doc_id, key, size) into ranges of like weight."""
    total = sized.agg(F.sum("size")).first()[0] or 1
    chance = F.col("size") * (ranges * SAMPLES_PER_RANGE / total)
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "doc_id", "key"), F.lit(1 << 30)) / (1 << 30)
    quantiles = [i / ranges for i in range(1, ranges)]
    found = sized.where(drawn < chance).agg(F.percentile_approx("key", quantiles, 100_000)).first()[0]
    return sorted(set(found or []))


def deal(weights: dict[tuple[int, int], int], shards: int) -> dict[tuple[int, int], int]:
    """Shard of each part, heaviest part first, each to the shard that is lightest then."""
    filled = [(0, shard) for shard in range(shards)]
    out = {}
    for part, weight in sorted(weights.items(), key=lambda item: (-item[1], item[0])):
        size, shard = heapq.heappop(filled)
        out[part] = shard
        heapq.heappush(filled, (size + weight, shard))
    return out


def shard_documents(docs: DataFrame, shards: int = SHARDS, ranges: int = RANGES) -> DataFrame:
    """Put each document of ``docs`` (doc_id, text) into a shard.

    Columns: doc_id, size (UTF-8 bytes of the text plus 1; a null text has
    none), text_crc32, shard (from 0) and slot (its place in the shard, from
    0 without gaps). Shards are nearly equal in total size. Equal texts share
    a shard unless together they outweigh one. The result is the same in every run.
    """
    text = F.coalesce("text", F.lit(""))
    sized = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"),
    ))
    cuts = np.array(splitters(sized, ranges), np.int64)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy(), "right").astype(np.int32))

    ranged = sized.select("*", range_of("key").alias("range"))
    measured = ranged.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    share = sum(row["size"] for row in measured) / shards
    weights = {(row["range"], -1): row["size"] for row in measured if row["size"] <= share}
    # Fewer ranges than shards can outweigh a shard, and fewer texts.
    heavy = [row["range"] for row in measured if row["size"] > share]
    part = F.lit(0)
    if heavy:
        crowded = ranged.where(F.col("range").isin(heavy))
        texts = [row["key"] for row in crowded.groupBy("key").agg(F.sum("size").alias("size")).where(F.col("size") > share).collect()]
        dealt_by = F.when(F.col("key").isin(texts), F.xxhash64(F.lit("part"), "doc_id")).otherwise(F.xxhash64(F.lit("part"), "key"))
        part = F.pmod(dealt_by, F.lit(PARTS * shards)).cast("int")
        sizes = crowded.groupBy("range", part.alias("part")).agg(F.sum("size").alias("size")).collect()
        weights |= {(row["range"], row["part"]): row["size"] for row in sizes}
    ranged = ranged.withColumn("part", part)
    shard = np.zeros((len(cuts) + 1, PARTS * shards), np.int32)
    for (r, p), where in deal(weights, shards).items():
        shard[r, slice(None) if p < 0 else p] = where

    @F.pandas_udf("int")
    def shard_of(ranges: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series(shard[ranges.to_numpy(), parts.to_numpy()])

    dealt = cut_lineage(ranged.select("doc_id", "size", "text_crc32", shard_of("range", "part").alias("shard")))
    return running_totals(
        dealt, ["shard"], ["doc_id", "text_crc32"], F.lit(1), "slot", rows=sum(row["rows"] for row in measured)
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the ``documents`` table in one of 16 shards of nearly equal bytes."""
    return shard_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
