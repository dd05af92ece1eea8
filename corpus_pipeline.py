"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and
returns a DataFrame that is written as Parquet and read again as the next
step's ``docs``. All but the last return the columns of ``documents``.

    from corpus_pipeline import run
    sequences = run(spark, "/warehouse/corpus")
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.language import UNDETERMINED, fit, has_letter, held_out, language_of
from tradelens.llm.mixing import WORD, mix
from tradelens.llm.near_duplicates import near_duplicate_groups
from tradelens.llm.packing import pack_documents
from tradelens.llm.passages import repeated_passages, without_passages
from tradelens.llm.settings import read_table, tokenizer_file
from tradelens.operators.lineage import cut_lineage, free_finished_steps
from tradelens.sources.tables import work_folder


def keep_written_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; ``lang`` becomes the predicted one.

    Texts that are null, blank or without a letter go. If no document is
    labelled, all others stay as they are.
    """
    model = fit(docs.where(~held_out()))
    if model is None:
        return docs.where(has_letter("text"))
    found = docs.select(F.struct("*").alias("doc"), language_of("text", model)["lang_pred"].alias("lang"))
    return _with(found.where(F.col("lang") != UNDETERMINED), docs.columns, lang=F.col("lang"))


def _with(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The ``columns`` of the struct ``doc`` of each row, some of them changed."""
    return rows.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group whose shingles agree to 80%.

    Of rows that repeat both doc_id and text, one stays.
    """
    repeated = cut_lineage(near_duplicate_groups(docs, percent=80).where(~F.col("kept")).select("doc_id"))
    free_finished_steps(spark)
    kept = docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    shared = cut_lineage(kept.groupBy(F.col("doc_id").alias("_shared")).count().where("count > 1").select("_shared"))
    if shared.isEmpty():
        return kept
    same = F.col("doc_id").eqNullSafe(F.col("_shared"))
    return kept.join(shared, same, "left_anti").union(kept.join(shared, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the long passages that a document before them has; ``n_chars`` follows the text."""
    passages = cut_lineage(repeated_passages(docs))
    free_finished_steps(spark)
    return without_passages(docs, passages).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The words that the mix takes: each document once, twice or not at all.

    Of the document in which its source's target ends, the first words that are still
    due come as a row of their own, with ``n_chars`` to match. Rows that share a
    doc_id are taken in the same proportion.
    """
    taken = mix(docs).where("size > 0").groupBy("doc_id").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"))
    taken = cut_lineage(taken.where("taken > 0"))
    rows = docs.select(F.struct("*").alias("doc")).join(taken, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")))
    copies = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size"))))
    text = F.col("doc.text")
    due = F.expr("(taken % size) * regexp_count(doc.text, '[^\\\\x20\\\\x09-\\\\x0D]+') div size").cast("int")
    words = F.split(F.ltrim(text), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    is_part = F.col("copy") * F.col("size") > F.col("taken")
    mixed = rows.withColumn("copy", copies).withColumn(
        "text", F.when(is_part, F.array_join(F.slice(words, F.lit(1), due), "")).otherwise(text)
    )
    chars = F.when(is_part, F.length("text").cast("bigint")).otherwise(F.col("doc.n_chars"))
    return _with(mixed.where("text != ''"), docs.columns, text=F.col("text"), n_chars=chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token pieces and their places in packed sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_written_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; their results stay in the session's work folder."""
    folder = work_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
