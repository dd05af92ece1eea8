"""Export fitness and price levels, price index and restated answers against brute force and their laws."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tradelens.operators.price_levels import owner_levels
from tradelens.operators.specialities import mutual_scores, openings, specialities
from tradelens.plans.trade_structure import chained_price_index, export_price_levels, export_values, unit_values
from tradelens.sources.records import read_trade_records


def _fitness(values):
    return {r[0]: r[1:] for r in mutual_scores(
        specialities(values, "country_key", "item_key", "price"), "country_key", "item_key"
    ).collect()}


def test_fitness_equals_a_dense_solution_and_ignores_scale(spark):
    values = export_values(read_trade_records(spark, tables("odd")), "category").persist()
    found = _fitness(values)
    table = values.toPandas().pivot_table(index="country_key", columns="item_key", values="price", aggfunc="sum").fillna(0)
    x = table.to_numpy()
    special = x / x.sum(1, keepdims=True) >= x.sum(0) / x.sum() * (1 - 1e-9)
    fitness = np.ones(len(x))
    for _ in range(2000):
        fitness = 1 + special @ (1 / (1 + special.T @ (1 / fitness)))
    assert found.keys() == set(table.index)
    assert [found[c][0] for c in table.index] == special.sum(1).tolist()
    assert [found[c][1] for c in table.index] == pytest.approx(fitness.tolist(), rel=1e-10)
    scaled = _fitness(values.withColumn("price", F.col("price") * 0.001))
    assert {c: r[0] for c, r in scaled.items()} == {c: r[0] for c, r in found.items()}
    assert [scaled[c][1] for c in found] == pytest.approx([r[1] for r in found.values()], rel=1e-10)


def test_scores_that_do_not_settle_are_an_error(spark):
    pairs = spark.range(40).selectExpr("id as a", "explode(sequence(0, 39)) as b")
    with pytest.raises(RuntimeError, match="still move"):
        mutual_scores(pairs, "a", "b", most_steps=1)
    assert mutual_scores(pairs.limit(0), "a", "b").count() == 0


def test_price_index_restarts_after_a_gap(spark):
    # Made-up yearly items: A doubles in price, B halves; nothing is traded in 2003, and 2005 shares no item with 2004.
    rows = [("A", 2000, 10.0, 1.0), ("B", 2000, 10.0, 4.0), ("A", 2001, 10.0, 2.0), ("B", 2001, 10.0, 2.0),
            ("A", 2002, 5.0, 6.0), ("A", 2004, 5.0, 6.0), ("B", 2005, 1.0, 9.0), ("B", 2006, 3.0, 18.0)]
    items = spark.createDataFrame(
        [("export", code, "kg", *rest) for code, *rest in rows],
        "flow_key string, code string, unit string, year int, quantity double, unit_value double",
    )
    found = {r.year: (r.n_items, r.price_change, r.base_year, r.price_index) for r in chained_price_index(items).collect()}
    assert found[2000] == (0, None, 2000, 100.0)
    assert found[2001] == (2, pytest.approx(40 / 50), 2000, pytest.approx(80.0))
    assert found[2002] == (1, pytest.approx(3.0), 2000, pytest.approx(240.0))
    assert found[2004] == (0, None, 2004, 100.0) and found[2005] == (0, None, 2005, 100.0)
    assert found[2006] == (1, pytest.approx(2.0), 2005, pytest.approx(200.0))


def _least_squares(rows):
    """Levels by a dense solution of least length, and the smallest owner linked with each."""
    owners, items = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    a = np.zeros((len(rows), len(owners) + len(items)))
    for n, (owner, item, _) in enumerate(rows):
        a[n, owners.index(owner)] = a[n, len(owners) + items.index(item)] = 1
    level = dict(zip(owners, np.linalg.lstsq(a, np.array([r[2] for r in rows]), rcond=None)[0]))
    group, label = dict(zip(owners, owners)), {}
    for _ in owners:
        for owner, item, _ in rows:
            label[item] = min(label.get(item, owner), group[owner])
        for owner, item, _ in rows:
            group[owner] = min(group[owner], label[item])
    mean = {g: np.mean([level[o] for o in owners if group[o] == g]) for g in set(group.values())}
    return {o: (group[o], pytest.approx(level[o] - mean[group[o]], abs=1e-9)) for o in owners}


def test_price_levels_equal_a_dense_solution(spark):
    # Made-up values: a chain of owners a-f, a pair x-y, and z, whose only item nobody else has.
    rng = np.random.default_rng(8)
    links = [("a", 0), ("b", 0), ("b", 1), ("c", 1), ("c", 2), ("d", 2), ("a", 3), ("d", 3), ("e", 3), ("e", 4), ("f", 4), ("f", 5),
             ("x", 6), ("y", 6), ("x", 7), ("y", 7), ("z", 8)]
    rows = [(owner, item, float(rng.normal(3, 2))) for owner, item in links]
    found = owner_levels(spark.createDataFrame(rows, "owner string, item int, value double"), "owner", ["item"], "value").collect()
    assert {r["owner"]: (r["group"], r["level"]) for r in found} == _least_squares(rows)
    assert {r["owner"]: r["n_shared"] for r in found} == {"a": 2, "b": 2, "c": 2, "d": 2, "e": 2, "f": 1, "x": 2, "y": 2, "z": 0}
    with pytest.raises(RuntimeError, match="do not settle"):
        owner_levels(spark.createDataFrame(rows, "owner string, item int, value double"), "owner", ["item"], "value", most_rounds=1)
    none = spark.createDataFrame([], "owner string, item int, value double")
    assert owner_levels(none, "owner", ["item"], "value").count() == 0


def test_export_price_levels_of_the_feed(spark):
    found = {r["country_key"]: (r["group_key"], math.log(r["price_level"])) for r in export_price_levels(spark, tables("odd")).collect()}
    items = unit_values(read_trade_records(spark, tables("odd")), "country").where("flow_key = 'export'").collect()
    assert found == _least_squares([(r["country_key"], (r["code"], r["unit"], r["year"]), math.log(r["unit_value"])) for r in items])


def test_openings_of_a_small_table(spark):
    # Made-up specialities: A and B share x and y; C has y and z; D has w alone.
    pairs = spark.createDataFrame([*zip("AABBCCD", "xyxyyzw")], "owner string, item string")
    found = {(r[0], r[1]): r[2] for r in openings(pairs, "owner", "item").collect()}
    # r(x,y) = 2/3 and r(y,z) = 1/3.
    assert found == {("A", "z"): pytest.approx(1.0), ("B", "z"): pytest.approx(1.0), ("C", "x"): pytest.approx(1.0)}
