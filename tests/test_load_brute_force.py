"""A whole load against a plain pandas re-statement of the upsert rules.

The cleaned listings (checked against SQL elsewhere) are loaded both ways;
surrogate ids are compared through the names they point to, since only
their uniqueness is promised.
"""

from __future__ import annotations

import datetime as dt
import os
import unicodedata
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfscope.operators.clean import clean_listings
from shelfscope.plans.load import load_batch
from shelfscope.sources.catalog import read_catalog, read_raw_listings

TS = dt.datetime(2026, 6, 1)


def fold(s: str) -> str:
    decomposed = unicodedata.normalize("NFD", s.casefold())
    return "".join(c for c in decomposed if not unicodedata.combining(c)).casefold()


def order_key(r):
    return (r.run_date, r.category_ord, r.page_no, r.card_idx, r.batch_id)


def brute_force(stored, clean: pd.DataFrame):
    rows = list(clean.itertuples(index=False))
    rows_sorted = sorted(rows, key=order_key)

    def dims(stored_df, value, name_col):
        names = {fold(n): n for n in stored_df[name_col]}
        for r in rows_sorted:
            v = getattr(r, value)
            if v != "" and len(v) <= 255 and fold(v) not in names:
                names[fold(v)] = v
        return names

    cats = dims(stored["categories"], "category", "category_name")
    comps = dims(stored["companies"], "company", "company_name")
    cat_of_id = dict(zip(stored["categories"].category_id, stored["categories"].category_name))
    comp_of_id = dict(zip(stored["companies"].company_id, stored["companies"].company_name))

    def product_ok(r):
        return len(r.product_id) <= 100 and len(r.name) <= 500 and len(r.url) <= 1000 and (
            r.price is None or pd.isna(r.price) or float(r.price) < 1e8
        )

    winners = {}
    for r in rows_sorted:
        if product_ok(r):
            winners[fold(r.product_id)] = r
    products = []
    stored_keys = set()
    for p in stored["products"].itertuples(index=False):
        k = fold(p.product_id)
        stored_keys.add(k)
        w = winners.get(k)
        if w is None:
            products.append((p.product_id, p.name, cat_of_id.get(p.category_id), comp_of_id.get(p.company_id),
                             p.description, None if pd.isna(p.price) else float(p.price), p.url, p.updated_at == TS))
        else:
            products.append((p.product_id, w.name, cats.get(fold(w.category)) if w.category and len(w.category) <= 255 else None,
                             comps.get(fold(w.company)) if w.company and len(w.company) <= 255 else None,
                             w.description, None if pd.isna(w.price) else float(w.price), w.url, True))
    spelling = {fold(p.product_id): p.product_id for p in stored["products"].itertuples(index=False)}
    for k, w in winners.items():
        if k not in stored_keys:
            products.append((w.product_id, w.name, cats.get(fold(w.category)) if w.category and len(w.category) <= 255 else None,
                             comps.get(fold(w.company)) if w.company and len(w.company) <= 255 else None,
                             w.description, None if pd.isna(w.price) else float(w.price), w.url, True))
            spelling[k] = w.product_id
    mw = {}
    for r in sorted(rows, key=lambda r: (r.category_ord, r.page_no, r.card_idx, r.batch_id)):
        if len(r.product_id) <= 100 and r.reviews_count <= 2147483647 and fold(r.product_id) in spelling:
            mw[(fold(r.product_id), r.run_date)] = r
    metrics = []
    for m in stored["product_metrics"].itertuples(index=False):
        w = mw.pop((fold(m.product_id), m.snapshot_date), None)
        if w is None:
            reviews = None if pd.isna(m.reviews_count) else int(m.reviews_count)
            metrics.append((m.product_id, m.snapshot_date, reviews, None if pd.isna(m.avg_rating) else float(m.avg_rating)))
        else:
            metrics.append((m.product_id, m.snapshot_date, int(w.reviews_count), None if pd.isna(w.avg_rating) else float(w.avg_rating)))
    for (k, day), w in mw.items():
        metrics.append((spelling[k], day, int(w.reviews_count), None if pd.isna(w.avg_rating) else float(w.avg_rating)))
    return sorted(cats.values()), sorted(comps.values()), products, metrics


def _norm(rows):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_matches_brute_force(spark, scratch, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    stored = read_catalog(spark, path)
    raw = read_raw_listings(spark, path)
    result = load_batch(spark, stored, raw, f"{scratch}/{uuid.uuid4().hex[:8]}", F.lit(TS))
    out = result.catalog
    stored_pd = {n: df.toPandas() for n, df in stored.tables().items()}
    clean_pd = clean_listings(raw).toPandas()
    cats, comps, products, metrics = brute_force(stored_pd, clean_pd)
    assert sorted(r.category_name for r in out.categories.collect()) == cats
    assert sorted(r.company_name for r in out.companies.collect()) == comps
    names = (
        out.products.join(out.categories, "category_id", "left")
        .join(out.companies.select("company_id", "company_name"), "company_id", "left")
        .select("product_id", "name", "category_name", "company_name", "description",
                F.col("price").cast("double"), "url", (F.col("updated_at") == F.lit(TS)).alias("touched"))
    )
    assert _norm(names.collect()) == _norm(products)
    got_metrics = out.product_metrics.select("product_id", "snapshot_date", "reviews_count", F.col("avg_rating").cast("double"))
    assert _norm(got_metrics.collect()) == _norm(metrics)
    ids = [r.id for r in out.products.select("id").collect()]
    assert len(ids) == len(set(ids))
