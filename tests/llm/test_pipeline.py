"""The corpus pipeline from end to end on small made-up documents with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, doc string, taken long, size long"


def _prose(seed: int, vowels: str, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bdklmn") + rng.choice(vowels) for _ in range(3)) for _ in range(n))


def _rows(labelled: bool):
    """Made up for the test: two languages, a near copy, a shared passage, null and repeated ids, texts without letters."""
    rows = [[i, _prose(i, ("aei", "aou")[i % 2], 120), ("xx", "yy")[i % 2], f"s{i % 3}"] for i in range(60)]
    rows[50][1] = rows[3][1].replace(" ", "\n", 1) + " more"
    passage = _prose(999, "aei", 70)
    rows[51][1], rows[52][1] = f"{rows[51][1]} {passage}", f"{rows[52][1]} {passage}"
    rows += [[None, _prose(100, "aei", 80), None, None], [None, _prose(101, "aou", 80), None, "s1"], [3, rows[3][1], "yy", "s0"]]
    rows += [[70, None, "xx", "s1"], [71, "12 34 !", "xx", "s1"], [72, "", None, None]]
    return [(i, t, lang if labelled else None, s, len(t or ""), 0.5, "d", 7, 8) for i, t, lang, s in rows]


def test_stages_keep_columns_and_clean_documents(spark):
    docs = spark.createDataFrame(_rows(True), SCHEMA).repartition(4)
    expected = {(i, t) for i, t, *_ in _rows(True) if i not in (50, 70, 71, 72)}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").persist()
        assert docs.columns == [part.split()[0] for part in SCHEMA.split(", ")]
        rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
        if name == "language":
            assert len(rows) == 63 and {r["score"] for r in docs.collect()} == {0.5}
            assert all(r["lang"] == ("xx", "yy")[r["doc_id"] % 2] for r in docs.collect() if r["doc_id"] not in (None, 50))
        elif name == "near_duplicates":
            assert len(rows) == len(expected) and set(rows) == expected
        elif name == "passages":
            assert len(rows) == len(expected) and {t for i, t in rows if i != 52} == {t for i, t in expected if i != 52}
            words = sum(len(t.split()) for _, t in rows)
        else:
            # The mix asks for half as many words again, to the word but for rounding by source.
            assert abs(sum(len(t.split()) for _, t in rows) - 1.5 * words) < 8
            assert all(r["n_chars"] == len(r["text"]) for r in docs.collect())


def test_run_without_labels(spark, scratch_dir):
    spark.createDataFrame(_rows(False), SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r["doc_id"] for r in pieces} >= {0, 1, 2}
