"""Quantiles against a brute force, unique ids, and key changes against a
sequential replay."""

from __future__ import annotations

import random
from decimal import Decimal
from shelfscope.operators.quantiles import exact_quantiles


def _interp(values, p):
    v = sorted(values)
    h = (len(v) - 1) * p
    lo, hi = int(h // 1), int(-(-h // 1))
    return float(Decimal(str(v[lo])) + (Decimal(str(h)) - lo) * (Decimal(str(v[hi])) - Decimal(str(v[lo]))))


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        n = [1, 2, 3, 10, 57, 400][g]
        rows += [(g, Decimal(f"{rng.choice([1, 2, 2, 3.5, rng.randint(1, 999) / 100]):.2f}")) for _ in range(n)]
    rows.append((9, None))  # a NULL value is ignored
    df = spark.createDataFrame(rows, "g int, v decimal(10,2)")
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    for g in range(6):
        vals = [float(v) for gg, v in rows if gg == g]
        assert got[g].n == len(vals)
        for name, p in probs.items():
            assert abs(getattr(got[g], name) - _interp(vals, p)) < 1e-9
    assert 9 not in got


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from shelfscope import jobs

    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(
                sorted(tuple(r) for name in ("category_price_rating", "company_insights", "category_median_price")
                       for r in getattr(jobs, name)(spark, sf001).collect())
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_only_refused_listings_are_looked_up_as_unknown_products(spark):
    from shelfscope.operators.quarantine import unknown_product_keys

    long_url = "u" * 1001
    rows = [("New-1", "n", long_url), ("New-2", "n", long_url), ("new-2", "n", "u"), ("Stored", "n", long_url), ("New-3", "n", "u")]
    clean = spark.createDataFrame([(*r, None) for r in rows], "product_id string, name string, url string, price decimal(18,2)")
    known = spark.createDataFrame([("stored",), ("new-2",)], "_key string")
    assert [r[0] for r in unknown_product_keys(clean, known).collect()] == ["new-1"]
