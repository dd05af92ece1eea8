"""Estimates and iterative statistics against brute-force versions in pandas."""

from __future__ import annotations

import math
import re

import duckdb
import numpy as np
import pytest

from tests.conftest import tables
from tradelens.functions.text import WHITESPACE
from tradelens.plans import feed_statistics as fs
from tradelens.plans import learning

NUMBER = re.compile(
    r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)$"
)


def _number(text: str):
    if not NUMBER.match(text):
        return None
    if text.lstrip("+-")[:2].lower() == "0x":
        return float.fromhex(text.rstrip("fFdD"))
    return float(re.sub(r"[fFdD]$", "", text))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request):
    folder = tables(request.param)
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{folder}/trade_records.parquet')").df()
    for name in ("country", "year", "field_2", "price", "category"):
        rows[name] = rows[name].map(lambda v: v.strip(WHITESPACE) if isinstance(v, str) else "")
    rows["p"] = rows["price"].map(_number)
    finite = rows[rows.p.notna()].copy()
    finite["p"] = finite.p.astype(float)
    finite = finite[np.isfinite(finite.p)]
    return folder, rows, finite


def test_iterative_trimmed_mean(spark, feed):
    folder, _, finite = feed
    got = {r.category: r for r in fs.iterative_trimmed_mean_price_by_category(spark, folder).collect()}
    groups = finite[finite.category != ""].groupby("category")
    assert set(got) == set(groups.groups)
    for category, group in groups:
        values, rounds = group.p.to_numpy(), 0
        while True:
            kept = values[np.abs(values - values.mean()) <= 3 * values.std()]
            if len(kept) == len(values):
                break
            values, rounds = kept, rounds + 1
        row = got[category]
        assert (row.n_kept, row.n_rounds) == (len(values), rounds), category
        assert math.isclose(row.trimmed_mean, values.mean(), rel_tol=1e-9), category


def test_price_outlier_flags(spark, feed):
    folder, _, finite = feed
    got = sorted((r.record_id, r.batch_id, r.category, r.year, r.price, round(r.robust_z, 9))
                 for r in fs.price_outlier_flags(spark, folder).collect())
    expected = []
    for (category, year), group in finite[(finite.category != "") & (finite.year != "")].groupby(["category", "year"]):
        med = float(np.median(group.p))
        mad = float(np.median(np.abs(group.p - med)))
        if mad > 0:
            for row in group.itertuples():
                if abs(row.p - med) > 5 * mad:
                    expected.append((row.record_id, row.batch_id, category, year, row.p, round((row.p - med) / mad, 9)))
    assert got == sorted(expected)


def test_median_rank_within_bound(spark, feed):
    folder, _, finite = feed
    got = {(r.country_key, r.year): (r.n_prices, r.median_price)
           for r in fs.approx_median_price_by_country_year(spark, folder).collect()}
    rows = finite[(finite.country != "") & (finite.year != "")].copy()
    rows["key"] = rows.country.str.lower()
    groups = rows.groupby(["key", "year"])
    assert len(got) == len(groups)
    for key, group in groups:
        values = np.sort(group.p.to_numpy())
        n, target, slack = len(values), math.ceil(len(values) / 2), max(1, len(values) / 100)
        count, median = got[key]
        ranks = np.nonzero(values == median)[0] + 1
        assert count == n and any(abs(r - target) <= slack for r in ranks), key


def test_distinct_codes_within_five_percent(spark, feed):
    folder, rows, _ = feed
    got = {r.country_key: r.approx_codes for r in fs.approx_distinct_codes_by_country(spark, folder).collect()}
    chosen = rows[(rows.country != "") & (rows.field_2 != "")]
    exact = chosen.groupby(chosen.country.str.lower()).field_2.nunique()
    assert set(got) == set(exact.index)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_frequent_codes(spark, feed):
    folder, rows, _ = feed
    got = {(r.country_key, r.code): r.approx_count for r in fs.approx_frequent_codes_by_country(spark, folder).collect()}
    chosen = rows[(rows.country != "") & (rows.field_2 != "")].copy()
    chosen["key"] = chosen.country.str.lower()
    totals = chosen.groupby("key").size()
    counts = chosen.groupby(["key", "field_2"]).size()
    must = {k for k, v in counts.items() if v >= 0.05 * totals[k[0]]}
    never = {k for k, v in counts.items() if v < 0.04 * totals[k[0]]}
    assert must <= set(got) and not (set(got) & never)
    assert all(abs(v - counts[k]) <= totals[k[0]] / 100 for k, v in got.items())


def test_category_model_is_accurate_on_held_out_rows(spark, feed):
    folder, rows, _ = feed
    result = learning.category_model_accuracy(spark, folder).first()
    assert result.n_held_out > 0 and result.accuracy >= 0.95
    predicted = learning.category_from_description(spark, folder)
    labels = {r[0] for r in rows[rows.category != ""][["category"]].itertuples(index=False)}
    described = rows["field_3"].map(lambda v: v.strip(WHITESPACE) if isinstance(v, str) else "") != ""
    assert predicted.count() == int(described.sum())
    assert {r[0] for r in predicted.select("predicted_category").distinct().collect()} <= labels


def test_clusters_cover_every_country_once(spark, feed):
    folder, rows, _ = feed
    result = learning.country_trade_profile_clusters(spark, folder)
    keys = [r.country_key for r in result.collect()]
    chosen = rows[(rows.country != "") & (rows.category != "")]
    assert sorted(keys) == sorted(set(chosen.country.str.lower()))
    assert result.where("cluster < 0 or top_share <= 0 or top_share > 1").count() == 0
    assert result.where(f"n_iterations >= {learning.MAX_KMEANS_ITERATIONS}").count() == 0


def test_forecast_follows_the_fitted_line(spark, feed):
    folder, rows, _ = feed
    got = {r.country_key: r for r in learning.forecast_country_year_counts(spark, folder).collect()}
    chosen = rows[(rows.country != "") & rows.year.str.fullmatch(r"[0-9]{4}")].copy()
    chosen["key"] = chosen.country.str.lower()
    last = chosen.year.astype(int).max()
    for key, group in chosen.groupby("key"):
        per_year = group.groupby(group.year.astype(int)).size()
        row = got[key]
        assert row.last_year == per_year.index.max() and row.forecast_year == last + 1
        if len(per_year) >= 2:
            slope, intercept = np.polyfit(per_year.index.to_numpy(float), per_year.to_numpy(float), 1)
            assert math.isclose(row.forecast_n, max(0.0, intercept + slope * row.forecast_year), rel_tol=1e-6, abs_tol=1e-6)
        else:
            assert row.forecast_n == float(per_year.iloc[0])
        assert row.last_count == float(per_year.iloc[-1])
        before = per_year.iloc[:-1]
        if len(before) >= 2:
            slope, intercept = np.polyfit(before.index.to_numpy(float), before.to_numpy(float), 1)
            expected = max(0.0, intercept + slope * row.last_year)
            assert math.isclose(row.backtest_forecast, expected, rel_tol=1e-6, abs_tol=1e-6)
        else:
            assert row.backtest_forecast is None


def _trimmed(values):
    values, rounds = np.array(values), 0
    while True:
        kept = values[np.abs(values - values.mean()) <= 3 * values.std()] if values.min() < values.max() else values
        if len(kept) == len(values):
            return len(values), rounds, values.mean()
        values, rounds = kept, rounds + 1


def test_trimmed_mean_and_median_of_tied_values(spark):
    """Made-up groups: equal prices, mostly equal ones, and outliers behind outliers."""
    from tradelens.operators.statistics import exact_median_by, iterative_trimmed_mean_by

    rng = np.random.default_rng(4)
    groups = {
        "equal": [0.1] * 3, "one": [5.0], "two": [1.0, 2.0], "tied": [7.0] * 700 + rng.normal(7, 3, 300).tolist(),
        "steps": [float(10**k) for k in range(12)] + [1.0] * 400, "even": [1.0] * 50 + [3.0] * 50,
    }
    rows = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, v double").repartition(4)
    odd = spark.createDataFrame([(None, 1.0), ("two", None), ("nothing", None)], "g string, v double")
    # Blocks of a few values make the bounds pass through many of them.
    for block in (10_000, 7, 1):
        got = {r.g: r for r in iterative_trimmed_mean_by(rows.union(odd), "g", "v", block=block).collect()}
        assert set(got) == set(groups)
        for g, values in groups.items():
            n, rounds, mean = _trimmed(values)
            assert (got[g].n_kept, got[g].n_rounds) == (n, rounds)
            assert math.isclose(got[g].trimmed_mean, mean, rel_tol=1e-9)
    for band in (4e-6, 1e-9, 0.5):
        medians = {r.g: r.m for r in exact_median_by(rows, ["g"], "v", alias="m", band=band).collect()}
        assert medians == {g: float(np.median(values)) for g, values in groups.items()}


def test_clusters_are_a_fixed_point(spark, feed):
    """Every country is nearest to the mean of its own cluster (k-means has converged)."""
    folder, rows, _ = feed
    result = {r.country_key: r.cluster for r in learning.country_trade_profile_clusters(spark, folder).collect()}
    chosen = rows[(rows.country != "") & (rows.category != "")].copy()
    chosen["key"] = chosen.country.str.lower()
    shares = chosen.groupby(["key", "category"]).size().unstack(fill_value=0)
    shares = shares.div(shares.sum(axis=1), axis=0)
    vectors = shares.div(np.sqrt((shares ** 2).sum(axis=1)), axis=0)
    labels = np.array([result[k] for k in vectors.index])
    centers = {c: vectors[labels == c].mean(axis=0).to_numpy() for c in set(labels)}
    data = vectors.to_numpy()
    misplaced = 0
    for i, label in enumerate(labels):
        distances = {c: float(((data[i] - center) ** 2).sum()) for c, center in centers.items()}
        if distances[label] > min(distances.values()) + 1e-9:
            misplaced += 1
    assert misplaced == 0
