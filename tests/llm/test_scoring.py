"""Hard negatives, quality verdicts and clusters against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tradelens.llm import centroids, hard_negatives, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _vectors(rng, n, width):
    """Vectors in loose groups, with equal ones and a zero one."""
    base = rng.normal(size=(6, width))
    rows = [base[i % 6] * rng.uniform(0.5, 2) + rng.normal(size=width) * 0.3 for i in range(n)]
    rows[5] = rows[11] = rows[17]
    rows[20] = np.zeros(width)
    return [[float(x) for x in row] for row in rows]


def test_hard_negatives_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE", 16)
    rng = np.random.default_rng(4)
    rows = [(i, v, i // 6 % 3) for i, v in enumerate(_vectors(rng, 200, 7))]
    odd = [(300, None, 1), (301, [1.0] * 7, None), (302, [None, *[1.0] * 6], 1), (303, [float("inf")] * 7, 1), (304, [0.5], 2)]
    table = spark.createDataFrame([(*r, "x", 0.1) for r in rows + odd], "vec_id long, embedding array<double>, label int, score string, rank double")
    x = np.zeros((201, 7))
    x[:200], x[200, 0] = np.floor(256 * np.array([v for _, v, _ in rows])), 128
    ids, labels = np.append(np.arange(200), 304), np.append(np.arange(200) // 6 % 3, 2)
    expected = []
    for a in range(0, 200, 10):
        score = (x @ x[a]).astype(int)
        order = np.lexsort((ids, -score))
        for p in [k for k in order if labels[k] == labels[a] and k != a][:5]:
            fits = [k for k in order if labels[k] != labels[a] and 50 * score[p] <= 100 * score[k] <= 95 * score[p]]
            expected += [(a, ids[p], n, ids[k], score[p], score[k]) for n, k in enumerate(fits[:3], 1)]
    anchors = table.where("vec_id % 10 = 0")
    for at_once in (4096, 7):
        found = hard_negatives.hard_negatives(table, anchors, anchors_at_once=at_once)
        assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 100
    assert hard_negatives.hard_negatives(table, anchors.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), anchors.limit(0)).count() == 0


def test_score_bounds_hold_and_exclude():
    rng = np.random.default_rng(8)
    x = np.floor(256 * np.array(_vectors(rng, 300, 5)))
    directions = x[:4]
    angles, norms = hard_negatives.angles_to(x, directions), np.linalg.norm(x, axis=1)
    order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1)))
    distant = 0
    for tile in np.split(order, 30):
        low, high = hard_negatives.score_bounds(norms, angles, norms[tile], angles[tile])
        scores = x @ x[tile].T
        assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all()
        distant += (high < 0.5 * norms * norms[tile].max()).sum()
    assert distant > 1000


@pytest.mark.parametrize("n", [60, 5, 0])
def test_clusters_match_plain_rounds(spark, n):
    rng = np.random.default_rng(2)
    vectors = _vectors(rng, 60, 4)[:n]
    odd = [(100, None), (101, [1.0] * 3), (102, [None] * 4), (103, [float("nan")] * 4)]
    table = spark.createDataFrame([(i, v, 9) for i, v in [*enumerate(vectors), *odd]], "vec_id long, embedding array<double>, cluster int")
    found = {r["vec_id"]: r for r in centroids.cluster_vectors(table.repartition(3), width=4).collect()}
    assert found.keys() == set(range(n))
    if not n:
        return
    x = np.floor(1024 * np.array(vectors)).astype(int)
    centre = x[sorted(range(n), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]]
    for turn in range(11):
        distance = ((x[:, None] - centre) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        for k in set(cluster) if turn < 10 else ():
            centre[k] = x[cluster == k].sum(axis=0) // (cluster == k).sum()
    least = distance.min(axis=1)
    for i in range(n):
        own = found[i]
        assert (own["cluster"], own["distance"], own["inertia"]) == (cluster[i], least[i], least.sum())
        assert own["cluster_inertia"] == least[cluster == cluster[i]].sum()
        assert own["centroid_sha256"] == hashlib.sha256(",".join(map(str, centre[cluster[i]])).encode()).hexdigest()


def _counts(text: str | None) -> tuple[int, ...]:
    words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
    runs = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(again)


def test_verdicts_on_prose_and_junk(spark):
    # Made up for the test: sentences, the same with symbols after each word, tables of fragments, and odd texts.
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8)))
    prose = lambda n: "\n".join(" ".join(word() for _ in range(9)) + "." for _ in range(n))
    texts = [prose(20) for _ in range(80)]
    junk = [" ".join(w + "$$$" for w in prose(10).split()) for _ in range(10)]
    junk += [" | ".join(prose(10).split()) for _ in range(10)]
    odd = [None, "", " \n\t", "one", "a b c a b c", "A b c a b c", "é ü\x0b漢字 <|>", "x y\nx y\n x y\n\nx y", prose(5) + "\n" + prose(1) * 9, prose(3000)]
    rows = list(enumerate([*texts, *junk, *odd]))
    table = spark.createDataFrame([(i, t, 0.5, 3) for i, t in rows], "doc_id long, text string, quality double, votes int")
    found = {r["doc_id"]: r for r in quality.judge(table.repartition(3)).collect()}
    for i, text in rows:
        counts = _counts(text)
        assert tuple(found[i][c] for c in quality.COUNTS) == counts
        assert found[i]["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    assert all(found[i]["kept"] for i in range(80))
    assert not any(found[i]["kept"] for i in range(80, 100))
    assert quality.judge(table.limit(0)).count() == 0


def test_rules_learn_their_accuracies():
    """Votes drawn from known error rates: the estimate finds each text's side nearly as well as the true rates do."""
    rng = np.random.default_rng(3)
    rules = len(quality.RULES)
    good = rng.random(20_000) < 0.7
    blame = np.where(good[:, None], 0.05, np.linspace(0.3, 0.9, rules))
    votes = np.where(rng.random((20_000, rules)) < blame, quality.BAD, quality.GOOD)
    votes[rng.random(votes.shape) < 0.1] = quality.ABSTAIN
    patterns, of, n = np.unique(votes @ 3 ** np.arange(rules)[::-1], return_inverse=True, return_counts=True)
    found = quality.probability_good(patterns, n)[of] > 0.5
    log = np.where(votes == quality.BAD, np.log(np.linspace(0.3, 0.9, rules) / 0.05), np.log((1 - np.linspace(0.3, 0.9, rules)) / 0.95))
    best = np.log(0.3 / 0.7) + np.where(votes == quality.ABSTAIN, 0, log).sum(axis=1) < 0
    assert (found == good).mean() > (best == good).mean() - 0.005 > 0.9
