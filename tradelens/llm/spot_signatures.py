"""Fingerprints of texts from chains of words behind common words.

Function words such as "the" or "und" are spread evenly over running text and
rare in menus and lists. Each one anchors a signature: the anchor and the next
two content words behind it. A text's fingerprint is its set of signatures.
Copies share it, edited copies share the part that was not edited, and other
texts share next to nothing. Two fingerprints are compared by the Jaccard
similarity of their sets. It cannot exceed the ratio of the sets' sizes, so
search partitions fingerprints by size and compares only neighbours.

Everything is a built-in column expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common function words of English, German, French and Spanish.
ANCHORS = [
    "the", "of", "and", "to", "in", "is", "was", "for", "that", "with", "by", "from",
    "der", "die", "das", "und", "von", "mit", "ist", "den",
    "le", "la", "les", "des", "et", "que", "un", "dans",
    "el", "los", "las", "y", "con", "por", "una",
]
CHAIN_WORDS = 2
REACH_WORDS = 6
# White space, punctuation and control characters of ASCII end a word.
_BETWEEN = r"[\x00-/:-@\[-`{-\x7F]+"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def signatures(text: Column) -> Column:
    """The set of a text's signatures as ascending 32-bit hashes.

    A signature is an anchor and the next content words, the words that are no
    anchors, among the few words behind it, all in lower case. A text without
    anchors has every run of three words instead; one without words has none.
    """

    def anchored(words: Column) -> Column:
        def spot(word: Column, at: Column) -> Column:
            behind = F.filter(F.slice(words, at + 2, REACH_WORDS), lambda w: ~w.isin(ANCHORS))
            return F.when(word.isin(ANCHORS), F.hash(word, F.slice(behind, 1, CHAIN_WORDS)))

        return F.filter(F.transform(words, spot), lambda s: s.isNotNull())

    def every(words: Column) -> Column:
        return F.transform(words, lambda word, at: F.hash(F.slice(words, at + 1, CHAIN_WORDS + 1)))

    def chosen(words: Column) -> Column:
        return _once(anchored(words), lambda spots: F.when(F.size(spots) > 0, spots).otherwise(every(words)))

    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN), lambda w: w != "")
    return F.array_sort(F.array_distinct(_once(words, chosen)))


def fingerprint(signatures: Column) -> Column:
    """A set of signatures as text: eight hexadecimal digits for each."""
    digits = F.transform(signatures, lambda s: F.lpad(F.hex(s.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.array_join(digits, "")


def likeness(one: Column, other: Column) -> Column:
    """Jaccard similarity of two sets of signatures, 0 to 1; two empty sets are alike."""
    shared = F.size(F.array_intersect(one, other))
    return F.when((F.size(one) == 0) & (F.size(other) == 0), 1.0).otherwise(
        shared / (F.size(one) + F.size(other) - shared)
    ).cast("double")


def size_partition(signatures: Column, least: float) -> Column:
    """Partition of a set by its size: sets at likeness ``least`` or more are at most one apart."""
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1)).cast("double")) / -math.log(least)).cast("int")


def matches(queries: DataFrame, texts: DataFrame, least: float = 0.5) -> DataFrame:
    """Rows of ``texts`` whose likeness to a query is at least ``least``.

    Both have an id and a signatures column. Only sets in the same or a
    neighbouring size partition meet, and only over a signature among the
    smallest hashes of both: if n signatures must be shared, one lies in the
    first size - n + 1 of either set. Columns: query_id, id, likeness.
    """

    def prefixes(rows: DataFrame) -> DataFrame:
        size = F.size("signatures")
        first = F.slice("signatures", F.lit(1), (size - F.ceil(size * least) + 1).cast("int"))
        return rows.where(size > 0).select(
            "id", "signatures", size_partition(F.col("signatures"), least).alias("part"), F.explode(first).alias("spot")
        )

    near = prefixes(queries).select(
        F.col("id").alias("query_id"), F.col("signatures").alias("wanted"), "spot",
        F.explode(F.array(F.col("part") - 1, "part", F.col("part") + 1)).alias("part"),
    )
    alike = likeness(F.col("wanted"), F.col("signatures"))
    return near.join(prefixes(texts), ["part", "spot"]).withColumn("likeness", alike).where(
        F.col("likeness") >= least
    ).select("query_id", "id", "likeness").distinct()


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike they are.

    ``texts`` has doc_id, text, signatures (of the text), edited, and
    next_signatures, those of another document. Columns: doc_id, n_chars,
    edited_sha256, both fingerprints, near_edited and near_next.
    """
    changed = texts.withColumn("edited_signatures", signatures(F.col("edited")))
    return changed.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("signatures")).alias("fingerprint"),
        fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
        likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"),
    )
