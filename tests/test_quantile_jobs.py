"""Box-plot figures and approximate quantiles against brute force."""

from __future__ import annotations

import numpy as np

from shelfscope import jobs
from shelfscope.sources.catalog import read_catalog


def _prices_by_category(spark, folder):
    cat = read_catalog(spark, folder)
    rows = cat.products.where("price > 0 AND category_id IS NOT NULL").select("category_id", "price").collect()
    out: dict[int, list[float]] = {}
    for r in rows:
        out.setdefault(r.category_id, []).append(float(r.price))
    return out


def test_boxplot_matches_numpy(spark, sf001):
    prices = _prices_by_category(spark, sf001)
    for r in jobs.category_price_boxplot(spark, sf001).collect():
        v = np.array(sorted(prices[r.category_id]))
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert r.n == len(v)
        assert abs(r.q1 - q1) < 1e-9 and abs(r.median - med) < 1e-9 and abs(r.q3 - q3) < 1e-9
        assert r.lower_whisker == v[v >= low].min() and r.upper_whisker == v[v <= high].max()
        assert r.outliers == int(((v < low) | (v > high)).sum())


def _rank_ok(values, x, p):
    v = sorted(values)
    n = len(v)
    ranks = [i + 1 for i, y in enumerate(v) if y == x]
    return any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)


def test_approx_quartiles_within_rank_bound(spark, sf001):
    prices = _prices_by_category(spark, sf001)
    rows = jobs.approx_category_price_quartiles(spark, sf001).collect()
    assert {r.category_id for r in rows} == set(prices)
    for r in rows:
        vals = prices[r.category_id]
        assert r.n == len(vals)
        assert r.q1 <= r.q2 <= r.q3
        for p, q in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            assert _rank_ok(vals, float(q), p)
