"""Operators on documents against brute-force versions, on small made-up texts."""

from __future__ import annotations

import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T

import corpus_pipeline
from tradelens.llm import language, mixing, near_duplicates, packing, passages, sharding, spot_signatures
from tradelens.llm.settings import tokenizer_file
from tradelens.llm.shingles import shingles

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size long"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)]


def sample_texts() -> list[str | None]:
    """Made up for the tests: unrelated texts, exact and near copies, a shared passage, and odd ones."""
    texts: list[str | None] = [" ".join(words(i, 60 + i)) for i in range(12)]
    base = words(100, 200)
    for i in range(8):
        edited = list(base)
        edited[10 * i + 3] = f"edit{i}"
        texts.append(" ".join(edited))
    texts += [" ".join(base[: 100 + 20 * i]) for i in range(5)]
    shared = words(200, 70)
    texts += [" ".join([*words(300 + i, 90), *shared, *words(400 + i, 80)]) for i in range(4)]
    texts += [texts[0], texts[0].upper(), None, "", " \n\t ", "one", "one two", "one two", "é ü 漢字", " ".join(words(9, 20_000))]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("aa", "bb", None)[i % 3], ("s1", "s2", None, "s1")[i % 4], None, 0.5, 7) for i, t in enumerate(sample_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    low = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(low[i : i + 5]) for i in range(max(1, len(low) - 4))} if low else set()


def test_near_duplicate_groups_match_all_pairs(docs):
    sets = [shingle_set(t) for t in sample_texts()]
    component = list(range(len(sets)))
    linked = [
        (i, j) for i, j in itertools.combinations(range(len(sets)), 2)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])
    ]
    for _ in sets:
        for i, j in linked:
            component[i] = component[j] = min(component[i], component[j])
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert len(linked) > 10
    assert [found[i]["component_id"] for i in range(len(sets))] == component
    assert [found[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    assert all(found[i]["kept"] == (component[i] == i) for i in found)


def test_corpus_keeps_one_of_documents_alike_to_80_percent(spark):
    text = words(1, 104)
    edited = [f"edit{i}" if i in (30, 70) else word for i, word in enumerate(text)]
    one, other = (shingle_set(" ".join(t)) for t in (text, edited))
    assert 0.8 < len(one & other) / len(one | other) < 0.85
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(edited))], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()] == [1]


def test_blocks_within_a_bucket_find_links_across_components(monkeypatch, spark):
    """A chain of near copies whose ends differ is one group, also in blocks of two sets."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 2)
    base = words(1, 300)
    rows = [(i, " ".join(base[4 * i : 4 * i + 150])) for i in range(25)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_passages_cover_every_exact_repeat_and_nothing_else(docs):
    texts = [WORD.findall((t or "").lower()) for t in sample_texts()]
    seen, expected = {}, set()
    for i, text in enumerate(texts):
        for at in range(len(text) - 49):
            if seen.setdefault(tuple(text[at : at + 50]), i) != i:
                expected |= {(i, w) for w in range(at, at + 50)}
    rows = passages.repeated_passages(docs).collect()
    found = {(r["doc_id"], w) for r in rows for w in range(r["start_word"], r["end_word"])}
    assert expected <= found
    assert {i for i, _ in found} == {i for i, _ in expected}
    assert all(r["first_id"] < r["doc_id"] for r in rows)


def test_passage_common_to_many_documents_is_found_in_each(spark):
    # Made up for the test: 60 documents of own words around one passage, in no order of doc_id.
    passage = " ".join(f"common{i}" for i in range(60))
    own = lambda n, part: " ".join(f"own{n}{part}{i}" for i in range(30))
    rows = [(n * 37 % 61, f"{own(n, 'a')} {passage} {own(n, 'b')}") for n in range(1, 61)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r["doc_id"] for r in found} == {doc_id for doc_id, _ in rows} - {1}
    assert all(r["first_id"] < r["doc_id"] and (r["start_word"], r["end_word"]) == (30, 90) for r in found)


def test_earlier_excerpts_do_not_hide_a_passage(spark):
    # Made up for the test: of each passage, two documents have all 50 words and two before them only 40.
    rows = []
    for n in range(40):
        passage = words(5000 + n, 50)
        for k, part in enumerate((passage[:40], passage[10:], passage, passage)):
            own = [words(10_000 + 10 * n + 2 * k + side, 60) for side in (0, 1)]
            rows.append((4 * n + k, " ".join([*own[0], *part, *own[1]])))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    whole = {(r["doc_id"], r["first_id"]) for r in found if r["start_word"] <= 60 and r["end_word"] >= 110}
    assert whole == {(4 * n + 3, 4 * n + 2) for n in range(40)}


def test_passages_do_not_depend_on_the_order_of_hits():
    """Windows that begin together and end apart are joined alike, whichever arrives first."""
    ends = [(0, 60), (0, 90), (70, 120)]
    hits = [((f << 32) + begin, (begin << 32) + end) * 2 for f, (begin, end) in enumerate(ends)]
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("centre", "reach", "other", "other_reach")]))
    names = ["doc_id", "first_id", "begin", "end", "first_begin", "first_end"]
    schema = T.StructType([T.StructField(name, T.LongType()) for name in names])
    join, found = passages._join_intervals(1, schema), []
    for order in itertools.permutations(hits):
        columns = [pa.array([2]), pa.array([1]), pa.array([list(order)], kind)]
        batch = pa.RecordBatch.from_arrays(columns, names=["doc_id", "first_id", "hits"])
        found.append([row for part in join(iter([batch])) for row in part.to_pylist()])
    assert found[0] == [dict(zip(names, [2, 1, 0, 121, 0, 121], strict=True))]
    assert all(rows == found[0] for rows in found)


def test_cutting_passages_keeps_the_rest(docs):
    left = {r["doc_id"]: r["text"] for r in passages.without_passages(docs, passages.repeated_passages(docs)).collect()}
    texts = sample_texts()
    assert left[0] == texts[0] and 29 not in left and left[31] is None
    assert left[26] == " ".join([*words(301, 90), ""]) + " " + " ".join(words(401, 80))


def test_packing_is_gapless_and_keeps_the_ids(docs):
    from tokenizers import Tokenizer

    vocabulary = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    rows = packing.pack_documents(docs, vocabulary, 256).collect()
    texts, sequences = sample_texts(), {}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids)
        for r in own:
            part = np.array(ids[r["start"] : r["start"] + r["length"]], "<u4")
            assert zlib.crc32(part.tobytes()) == r["ids_crc32"]
            sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = [0, *itertools.accumulate(length for _, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    bins: list[int] = []
    for length in sorted((r["length"] for r in rows), reverse=True):
        at = next((i for i, filled in enumerate(bins) if filled + length <= 256), None)
        if at is None:
            bins.append(length)
        else:
            bins[at] += length
    assert len(sequences) <= len(bins)


def test_fullest_combination_matches_all_subsets():
    rng = random.Random(3)
    for _ in range(50):
        counts = {rng.randint(1, 30): rng.randint(1, 2) for _ in range(5)}
        items = [length for length, n in counts.items() for _ in range(n)]
        best = max(s for k in range(len(items) + 1) for c in itertools.combinations(items, k) if (s := sum(c)) <= 40)
        chosen = packing.fullest(sorted(counts, reverse=True), counts, 40)
        assert sum(length * n for length, n in chosen.items()) == best
        assert all(n <= counts[length] for length, n in chosen.items())


def test_language_on_held_out_texts(spark):
    vowels = {"xx": "aei", "yy": "aou"}
    rng = random.Random(5)
    rows = [
        (i, " ".join("".join(rng.choice("bdklmn") + rng.choice(vowels[lang]) for _ in range(3)) for _ in range(30)), lang)
        for i, lang in enumerate(["xx", "yy"] * 100)
    ]
    table = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 !?", "yy"), (902, "", None)], "doc_id long, text string, lang string")
    model = language.fit(table.where(~language.held_out()))
    found = {r["doc_id"]: r for r in language.predict(table, model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {found[i]["lang_pred"] for i in (900, 901, 902)} == {"und"}


def _code_length(text: bytes, learned: bytes) -> float:
    """Bits of ``text`` after ``learned``: each byte in its longest known context, with escapes to shorter ones."""
    follows: dict[bytes, dict[int, int]] = {}
    padded = b"   " + learned
    for at in range(3, len(padded)):
        for order in range(4):
            after = follows.setdefault(padded[at - order : at], {})
            after[padded[at]] = after.get(padded[at], 0) + 1
    bits, padded = 0.0, b"   " + text
    for at in range(3, len(padded)):
        for order in (3, 2, 1, 0):
            seen = follows.get(padded[at - order : at])
            if seen and padded[at] in seen:
                bits -= np.log2(seen[padded[at]] / (sum(seen.values()) + len(seen)))
                break
            if seen:
                bits -= np.log2(len(seen) / (sum(seen.values()) + len(seen)))
        else:
            bits += 8
    return bits


def test_code_lengths_match_context_trees(spark):
    learned = {"xx": "abcabcabd é", "yy": "aabbab zab", "zz": ""}
    table = spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate(learned.items())], "doc_id long, text string, lang string")
    model = language.fit(table)
    texts = ["abcabd", "", "bab zé", "ÿ?", "cab" * 50]
    data = [t.encode() for t in texts]
    offsets = np.append(0, np.cumsum([len(d) for d in data]))
    found = model.code_lengths(np.frombuffer(b"".join(data), np.uint8), offsets)
    for k, name in enumerate(model.languages):
        assert found[:, k] == pytest.approx([_code_length(d, learned[name].encode()) for d in data], rel=1e-5)


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs).collect()
    size = {i: len(WORD.findall(t or "")) for i, t in enumerate(sample_texts())}
    by_source = {}
    for r in rows:
        assert r["size"] == size[r["doc_id"]] and 0 <= r["taken"] <= 2 * r["size"]
        by_source.setdefault(r["source"], []).append(r)
    left, targets = 1.5 * sum(size.values()), {}
    weight = dict(zip(["s1", "s2", None], (3, 1, 2), strict=True))
    limit = {s: 2 * sum(r["size"] for r in own) for s, own in by_source.items()}
    while open_ := [s for s in weight if s not in targets]:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > limit[s]]
        targets |= {s: limit[s] for s in over} or share
        left -= sum(limit[s] for s in over)
    for source, own in by_source.items():
        assert own[0]["target"] == pytest.approx(targets[source])
        assert sum(r["taken"] for r in own) == pytest.approx(targets[source], rel=0.01)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))


def test_small_sources_beside_a_large_one_meet_their_targets(spark):
    large = spark.range(20).selectExpr("id as doc_id", "'a' as source", "repeat('x ', 1000000) as text")
    small = spark.range(20, 32).selectExpr("id as doc_id", "concat('s', id) as source", "repeat('y ', 20) as text")
    taken = {r["source"]: r["taken"] for r in mixing.mix(large.union(small)).where("source != 'a'").collect()}
    assert taken == {f"s{n}": 40 for n in range(20, 32)}


def test_shards_are_even_and_gapless(spark):
    texts = [" ".join(words(i % 400, 20 + i % 50)) for i in range(3000)]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).collect()
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(sizes) < 1.02 * min(sizes)
    for s in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))
    assert all(r["text_crc32"] == zlib.crc32(texts[r["doc_id"]].encode()) for r in rows)


def test_one_text_heavier_than_a_shard_is_divided(spark):
    rows = [(i, "the same text again" if i % 2 else " ".join(words(i, 3))) for i in range(2000)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    sizes = [sum(r["size"] for r in found if r["shard"] == s) for s in range(8)]
    assert len(found) == 2000 and max(sizes) < 1.1 * min(sizes)


def test_light_texts_beside_a_heavy_one_stay_together(spark):
    # Made up for the test: one text holds half of all bytes, 700 others come twice each, and few ranges mix them.
    rows = [(i, "one text with very many copies") for i in range(1400)]
    rows += [(2000 + i, " ".join(words(i % 700, 6))) for i in range(1400)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, ranges=5).collect()
    shard = {r["doc_id"]: r["shard"] for r in found}
    assert len(shard) == len(rows) and {shard[i] for i in range(1400)} == {0, 1, 2, 3}
    assert all(shard[2000 + i] == shard[2700 + i] for i in range(700))


def test_fingerprints(spark):
    from pyspark.sql import functions as F

    text = "The house of the old king was cold, and the garden with tall trees stood in deep snow."
    table = spark.createDataFrame([(0, text), (1, text), (2, text + " More of it."), (3, "zzz yyy"), (4, None)], "id long, text string")
    signed = table.select("id", spot_signatures.signatures(F.col("text")).alias("signatures"))
    sets = {r["id"]: r["signatures"] for r in signed.collect()}
    assert sets[0] == sets[1] and sets[3] and sets[4] == []
    found = {(r[0], r[1]): r[2] for r in spot_signatures.matches(signed, signed, 0.5).collect()}
    expected = {
        (a, b): len({*x} & {*y}) / len({*x} | {*y}) for a, x in sets.items() for b, y in sets.items() if {*x} & {*y}
    }
    assert found == {pair: pytest.approx(v) for pair, v in expected.items() if v >= 0.5}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert packing.pack_documents(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert passages.repeated_passages(none).count() == 0
    assert language.predict(none, language.fit(none)).count() == 0
    assert mixing.mix(none).count() == 0
    assert sharding.shard_documents(none).count() == 0


def test_every_prefix_of_the_mix_is_near_the_target_shares(spark):
    # Made up for the test: three sources of unlike size and twenty tiny ones.
    sizes = {"a": 400, "b": 90, "c": 30} | {f"t{i:02}": 1 for i in range(20)}
    rows = [(i, s, "w " * 50) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    pieces = mixing.mix_pieces(docs, block_words=40).where("position is not null").collect()
    target = {r["source"]: r["target"] for r in pieces}
    total, at = sum(target.values()), dict.fromkeys(target, 0)
    by_position = sorted(pieces, key=lambda r: r["position"])
    assert sorted({r["position"] for r in pieces}) == list(range(max(r["position"] for r in pieces) + 1))
    done = 0
    for _, block in itertools.groupby(by_position, key=lambda r: r["position"]):
        for r in block:
            at[r["source"]] += r["n_words"]
            done += r["n_words"]
        assert all(abs(at[s] - done * target[s] / total) < 40 * 8 for s in "abc")
    assert at == {s: round(t) for s, t in target.items()}
    # Each word of a document is taken equally often, but for the one in which its source's target ends.
    taken = {}
    for r in pieces:
        taken.setdefault((r["source"], r["doc_id"]), [0] * 50)
        for w in range(r["start_word"], r["start_word"] + r["n_words"]):
            taken[r["source"], r["doc_id"]][w] += 1
    uneven = [source for (source, _), words_taken in taken.items() if len(set(words_taken)) > 1]
    assert len(uneven) == len(set(uneven))


def test_near_repeats_are_found_behind_earlier_excerpts(spark):
    # Made up for the test: two versions of each passage differ in one word; documents before them hold 45 of its words.
    rows, n = [], 100
    for p in range(n):
        passage = words(7000 + p, 60)
        edited = [*passage[:30], "changed", *passage[31:]]
        for k, part in enumerate((passage[:45], passage[15:], passage, edited)):
            own = [words(20_000 + 10 * p + 2 * k + side, 60) for side in (0, 1)]
            rows.append((4 * p + k, " ".join([*own[0], *part, *own[1]])))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    whole = {r["doc_id"] for r in found if r["first_id"] == r["doc_id"] - 1 and r["end_word"] - r["start_word"] >= 55}
    assert len({i for i in whole if i % 4 == 3}) >= 0.9 * n


def test_one_changed_word_is_found_behind_many_excerpts(spark):
    # Made up for the test: before and between two versions of each passage come documents with 40 of its words.
    rows, changes = [], ("changed", "added", "left out")
    for p in range(60):
        passage, at = words(50_000 + p, 60), 8 + p % 44
        edited = [*passage[:at], *(["new"] if p % 3 < 2 else []), *passage[at + (p % 3 != 1) :]]
        excerpts = [passage[k : k + 40] for k in (0, 4, 8, 12, 16, 20)]
        for k, part in enumerate((*excerpts, passage, *excerpts, edited)):
            own = [words(100_000 + 40 * p + 2 * k + side, 60) for side in (0, 1)]
            rows.append((14 * p + k, " ".join([*own[0], *part, *own[1]])))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    covered = {}
    for r in found:
        covered.setdefault(r["doc_id"], set()).update(range(r["start_word"], r["end_word"]))
    missed = [(p, changes[p % 3]) for p in range(60) if len(covered.get(14 * p + 13, ())) < 50]
    assert missed == []


def test_copies_that_known_passages_cover_are_not_looked_up_again(spark):
    # Made up for the test: six copies of one text, and two texts that share 40 words of their own.
    text, part = words(900, 300), words(901, 40)
    rows = [(i, " ".join(text)) for i in range(6)]
    rows += [(6 + i, " ".join([*words(902 + i, 60), *part, *words(904 + i, 60)])) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([(i, 0, 300) for i in range(1, 6)], "doc_id long, start_word int, end_word int")
    news = lambda *run: np.logical_or(*passages._unknown_changes(*run, 50))
    wanted = passages._shared_windows(docs, passages._known_spans(known), 25, news).collect()
    assert {r["doc_id"] for r in wanted} == {6, 7}


def test_windows_meet_known_passages_without_their_texts(spark):
    # Made up for the test: texts that are null, blank or too short, and two that share a doc_id but not their length.
    texts = [(0, " ".join(words(950, 200))), (1, " ".join(words(951, 90))), (1, " ".join(words(952, 40))), (2, None), (3, " \n"), (4, "one two")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(2)
    known = [(0, 20, 120), (0, 130, 200), (1, 0, 60)]
    spans = passages._known_spans(spark.createDataFrame(known, "doc_id long, start_word int, end_word int"))
    marked = passages._marked_windows(docs, spans, 25, lambda *run: passages._unknown_stretches(*run, words=25))
    expected = []
    for doc_id, text in texts:
        hashes = next(shingles(pa.array([text]))).hashes.tolist()
        centres = [min(range(at, at + 21), key=lambda i: (hashes[i] >> 32, i)) for at in range(len(hashes) - 20)]
        for centre in sorted(set(centres)):
            inside = [at for at, c in enumerate(centres) if c == centre]
            news = any(not any(d == doc_id and low <= at and at + 25 <= high for d, low, high in known) for at in inside)
            expected.append((np.uint64(hashes[centre]).astype(np.int64).item(), doc_id, inside[0], inside[-1], news))
    assert sorted(map(tuple, marked.collect())) == sorted(expected)
    assert {row[4] for row in expected} == {True, False}
    joined = marked._jdf.queryExecution().executedPlan().toString().partition("MapInArrow windows(")
    assert "Join" in joined[0] and "text" in joined[2] and "text" not in joined[0]
