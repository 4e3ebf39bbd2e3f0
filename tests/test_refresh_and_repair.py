"""The daily run and the repair of a damaged catalog."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfscope import schemas
from shelfscope.operators.clean import clean_listings
from shelfscope.plans import history, refresh, repair
from shelfscope.plans.load import live_catalog
from shelfscope.sources.catalog import read_catalog, read_crawl_targets, read_listing_pages, read_raw_listings


def test_refresh_publishes_each_load_and_keeps_the_first_if_the_second_stops(spark, sf0001, scratch, monkeypatch):
    stored, raw = read_catalog(spark, sf0001), read_raw_listings(spark, sf0001)
    pages, targets = read_listing_pages(spark, sf0001), read_crawl_targets(spark, sf0001)

    def stops(*args):
        raise RuntimeError("the crawl's pages cannot be read")

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "ingest_listing_pages", stops)
        with pytest.raises(RuntimeError):
            refresh.refresh_catalog(spark, scratch, stored, raw, pages, targets)
    first = {r["table"]: r for r in spark.read.parquet(f"{scratch}/runs/*/load_counts.parquet").collect()}
    live = {name: rows.count() for name, rows in live_catalog(spark, scratch, stored).tables().items()}
    assert live == {name: r.rows_after for name, r in first.items()}
    assert first["products"].inserted > 0

    # Now without any listing to load: only the pages change the tables.
    counts = refresh.refresh_catalog(spark, scratch, stored, raw.limit(0), pages, targets).collect()
    found = {(r["load"], r["table"]): r for r in counts}
    assert len(counts) == len(found) == 8
    after = live_catalog(spark, scratch, stored)
    for name, rows in after.tables().items():
        idle, loaded = found["listings", name], found["pages", name]
        assert (idle.rows_before, idle.inserted, idle.updated, idle.rejected, idle.rows_after) == (live[name], 0, 0, 0, live[name])
        assert loaded.rows_before == live[name] and loaded.rows_after == loaded.rows_before + loaded.inserted == rows.count()
    last_day = pages.agg(F.to_date(F.max("fetched_at"))).first()[0]
    assert after.product_metrics.where(F.col("snapshot_date") == F.lit(last_day)).count() > 0
    assert spark.read.parquet(f"{scratch}/runs/*/validation/validation_status.parquet").count() > 0
    assert spark.read.parquet(f"{scratch}/runs/*/analytics/key_findings.parquet").columns


RAW = [f.name for f in schemas.RAW_LISTINGS.fields]


def listing(batch, day, place, product_id, price, **more):
    when = dt.datetime(2026, 5, day)
    row = dict.fromkeys(RAW) | {"batch_id": batch, "run_date": when.date(), "category_ord": 1, "page_no": place // 2, "card_idx": place % 2}
    row |= {"scraped_at": when, "ingested_at": when, "product_id": product_id, "name": f"Item {product_id}", "url": "/x", "price": price}
    return tuple((row | more)[c] for c in RAW)


def test_history_of_a_product_that_a_run_misses(spark):
    rows = [
        listing(1, 1, 0, "p1", "$12.99"), listing(1, 1, 3, "P2", "$5"),
        listing(2, 2, 0, "p2", "6"), listing(2, 2, 1, "", "7"),
        listing(3, 3, 0, "p3", "1"), listing(3, 3, 1, "P1", "€1299"), listing(3, 3, 1, "P1", "€1299"),
        listing(4, 4, 5, "P1", None), listing(5, 5, 0, "P1", "$13.49"),
    ]
    raw = spark.createDataFrame(rows, schemas.RAW_LISTINGS)
    products = spark.createDataFrame([], schemas.PRODUCTS)
    ranks = {(r.batch_id, r.product_id): (r.rank, r.previous_rank) for r in history.bestseller_rank_history(raw, products).collect()}
    assert ranks == {(1, "p1"): (1, None), (1, "P2"): (2, None), (2, "P2"): (1, 2), (3, "p3"): (1, None), (3, "p1"): (2, None), (4, "p1"): (1, 2), (5, "p1"): (1, 1)}
    prices = [(r.batch_id, r.price and float(r.price), r.previous_price and float(r.previous_price)) for r in history.price_history(raw, products).orderBy("batch_id").collect() if r.product_id == "p1"]
    assert prices == [(1, 12.99, None), (3, 1299.0, 12.99), (4, None, 1299.0), (5, 13.49, None)]
    assert [(r.product_id, r.batch_id, r.price_text) for r in history.suspect_prices(raw, products).collect()] == [("p1", 3, "€1299")]


def test_recovered_listings_load_under_their_product(spark):
    rows = [
        listing(1, 1, 0, "B1", "1"), listing(1, 1, 1, " unknown_x_1", "2", name="item  b1"), listing(1, 1, 2, None, "3", url="http://a/dp/b7?x=1"),
        listing(1, 1, 3, "", "4", name="Unknown Product"), listing(1, 1, 3, "", "4", name="Unknown Product"),
    ]
    raw = spark.createDataFrame(rows, schemas.RAW_LISTINGS)
    recovered = history.recover_listing_ids(raw, spark.createDataFrame([], schemas.PRODUCTS))
    assert {(r.page_no, r.card_idx, r.found_id, r.evidence) for r in recovered.collect()} == {(0, 1, "B1", "name"), (1, 0, "B7", "url"), (1, 1, None, None)}
    ready = clean_listings(history.recovered_listings(raw, recovered))
    assert sorted((r.product_id, float(r.price)) for r in ready.collect()) == [("B1", 2.0), ("B7", 3.0)]
