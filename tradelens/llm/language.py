"""Language of a text by prediction by partial matching.

For every language, a tree of byte contexts of up to three bytes counts which
byte followed. A text's code length under a language adds up, byte by byte,
the cost of that byte after its longest context: seen there, it costs its
share of the counts; unseen, it costs an escape and is looked up in the next
shorter context, and at last among all byte values. The language that codes
the text in the fewest bits wins. Counts are frozen after fitting.

The fitted trees become one sorted table for each length of context, with a row for
each byte that any language has seen after a context. Rows hold the finished costs
of all languages, so a byte is mostly looked up once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.settings import read_table
from tradelens.llm.shingles import text_bytes

ORDER = 3
SAMPLE_TEXTS = 2_000
UNDETERMINED = "und"
CHUNK_BYTES = 1 << 19
_PAD = 0x20
_SPREAD = np.uint32(0x9E3779B1)


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte of texts laid end to end with the three before it, as one number whose lowest byte is its own.

    Each text follows three spaces, so that its first bytes have contexts too.
    """
    lengths = np.diff(offsets)
    place = np.arange(len(data)) + np.repeat((np.arange(len(lengths)) + 1) * ORDER, lengths)
    padded = np.full(len(data) + ORDER * len(lengths), _PAD, np.uint32)
    padded[place] = data
    run = padded[place]
    for back in range(1, ORDER + 1):
        run |= padded[place - back] << np.uint32(8 * back)
    return run


@dataclass
class Contexts:
    """What followed the contexts of one length: ``bits[i]`` are the languages' costs of the run ``runs[i]``.

    ``slots`` finds most runs in one step. ``escapes`` are the costs of leaving each of ``known`` contexts.
    """

    runs: np.ndarray
    bits: np.ndarray
    slots: np.ndarray
    known: np.ndarray
    escapes: np.ndarray

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Row of each wanted run, -1 where no language has seen it."""
        at = self.slots[(wanted * _SPREAD) >> np.uint32(33 - len(self.slots).bit_length())]
        others = np.flatnonzero(self.runs[at] != wanted)
        place = np.minimum(np.searchsorted(self.runs, wanted[others]), len(self.runs) - 1)
        at[others] = np.where(self.runs[place] == wanted[others], place, -1)
        return at


@dataclass
class LanguageModel:
    """``contexts[n]`` are those of n bytes."""

    languages: list[str]
    contexts: list[Contexts]

    def costs(self, runs: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits that the last byte of each run costs after at most ``order`` bytes, under each language."""
        if order < 0:
            return np.full((len(runs), len(self.languages)), 8.0, np.float32)
        table = self.contexts[order]
        at = table.find(runs)
        bits = table.bits[at]
        new = np.flatnonzero(at < 0)
        if len(new):
            before = runs[new] >> np.uint32(8)
            place = np.minimum(np.searchsorted(table.known, before), len(table.known) - 1)
            escape = np.where((table.known[place] == before)[:, None], table.escapes[place], 0)
            bits[new] = escape + self.costs(runs[new] & _mask(order - 1), order - 1)
        return bits

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each text (rows) under each language, for texts laid end to end."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        filled = np.flatnonzero(np.diff(offsets))
        if len(filled):
            total[filled] = np.add.reduceat(self.costs(byte_runs(data, offsets)), offsets[filled], axis=0, dtype=np.float64)
        return total


def _mask(order: int) -> np.uint32:
    return np.uint32((1 << 8 * (order + 1)) - 1)


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run of four bytes occurs, by language, within a batch."""
    for batch in batches:
        languages = batch.column(1).to_pylist()
        for language in sorted(set(languages)):
            chosen = batch.filter(pa.array([x == language for x in languages]))
            for _, data, offsets in text_bytes(chosen.column(0), CHUNK_BYTES):
                runs, counts = np.unique(byte_runs(data, offsets), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(runs), pa.string()), pa.array(runs.astype(np.int64)), pa.array(counts)],
                    names=["lang", "run", "n"],
                )


def fit(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel | None:
    """Fit on about ``sample_texts`` whole texts of each language of ``labelled`` (doc_id, text, lang).

    The sample is drawn by a hash of doc_id, so it is the same in every run.
    None if nothing is labelled.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    texts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not texts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in texts.items() for x in (lang, sample_texts / n)])
    drawn = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    languages = sorted(texts)
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1
    counts = (
        labelled.where(drawn < share[F.col("lang")]).select("text", "lang")
        .mapInArrow(_count_runs, "lang string, run long, n long")
        .groupBy(number.cast("int").alias("language"), "run").agg(F.sum("n").alias("n")).toArrow()
    )
    language, run, n = (counts.column(i).to_numpy() for i in range(3))
    return build(languages, language, run.astype(np.uint32), n.astype(float))


def build(languages: list[str], language: np.ndarray, run: np.ndarray, n: np.ndarray) -> LanguageModel:
    """Turn counts of runs of four bytes into the tables of costs, shortest contexts first."""
    model = LanguageModel(languages, [])
    if not len(run):
        # Labelled texts were all empty: every byte costs the same.
        language, run, n = np.arange(len(languages)), np.zeros(len(languages), np.uint32), np.zeros(len(languages))
    for order in range(ORDER + 1):
        runs, at = np.unique(run & _mask(order), return_inverse=True)
        seen = np.zeros((len(runs), len(languages)))
        np.add.at(seen, (at, language), n)
        known, context = np.unique(runs >> np.uint32(8), return_inverse=True)
        total, different = np.zeros((2, len(known), len(languages)))
        np.add.at(total, context, seen)
        np.add.at(different, context, seen > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            # A language that never saw the context leaves it at no cost.
            escapes = np.where(total > 0, -np.log2(different / (total + different)), 0).astype(np.float32)
            own = -np.log2(seen / (total + different)[context])
        shorter = escapes[context] + model.costs(runs & _mask(order - 1), order - 1)
        slots = np.zeros(1 << max(4, (4 * len(runs)).bit_length()), np.int32)
        slots[(runs * _SPREAD) >> np.uint32(33 - len(slots).bit_length())] = np.arange(len(runs))
        bits = np.where(seen > 0, own, shorter).astype(np.float32)
        model.contexts.append(Contexts(runs, bits, slots, known, escapes))
    return model


def language_of(text: str, model: LanguageModel | None) -> Column:
    """``lang_pred`` and ``score`` of a text column, as one struct.

    ``score`` is the language's share of the likelihood over all languages of
    the model. A text that is null or has no letter gets ``und`` and 0.
    """

    @F.arrow_udf("lang_pred string, score double")
    def likeliest(texts: pa.Array) -> pa.Array:
        best, likely = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for row, data, offsets in text_bytes(texts, CHUNK_BYTES):
            lengths = model.code_lengths(data, offsets)
            fewest = lengths.min(axis=1, keepdims=True)
            best[row : row + len(lengths)] = lengths.argmin(axis=1)
            likely[row : row + len(lengths)] = 1 / np.exp2(fewest - lengths).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(model.languages).take(pa.array(best)), pa.array(likely)], names=["lang_pred", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    # Not marked as deterministic, so that a filter on the result doesn't predict twice.
    return F.when(has_letter(text), likeliest.asNondeterministic()(F.col(text))).otherwise(unknown)


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred and score to ``docs``, which has a text column; columns of these names are replaced."""
    given = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*given, language_of("text", model).alias("_found")).select(*given, "_found.lang_pred", "_found.score")


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def held_out() -> Column:
    """A quarter of the documents, by their ids, from which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from its labelled rows that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs.where(~held_out()))
    predicted = predict(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
