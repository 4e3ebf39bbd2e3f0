"""Load scenarios: upserts, reruns, collation, rejects, and key changes."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from shelfscope import schemas
from shelfscope.operators.clean import clean_listings, filter_required_fields
from shelfscope.plans.changes import apply_changes, key_mapping
from shelfscope.plans.load import live_catalog, load_and_publish, load_batch
from shelfscope.sources.catalog import Catalog, read_catalog

DAY1 = dt.date(2026, 5, 1)
DAY2 = dt.date(2026, 5, 2)
TS = dt.datetime(2026, 5, 1, 0, 0)


def empty_catalog(spark) -> Catalog:
    return Catalog(**{n: spark.createDataFrame([], s) for n, s in schemas.CATALOG_TABLES.items()})


def raw(spark, rows, run_date=DAY1, batch_id=0):
    """Made-up listings: (product_id, name, category, company, price, reviews, rating) per row."""
    out = []
    for i, (pid, name, cat, comp, price, reviews, rating) in enumerate(rows):
        out.append(
            (batch_id, run_date, 0, 1, i, TS, TS, pid, name, cat, comp, name, price, f"https://shop.example/dp/{pid}", reviews, rating)
        )
    return spark.createDataFrame(out, schemas.RAW_LISTINGS)


def run(spark, scratch, stored, rows, **kw):
    folder = f"{scratch}/{uuid.uuid4().hex[:8]}"
    return load_batch(spark, stored, rows, folder, F.lit(kw.get("ts", TS)).cast("timestamp"))


def test_last_arrival_wins_even_with_null_price(spark, scratch):
    rows = raw(spark, [("P1", "Drill", "Tools", "Acme", "$10.00", "5", "4.0"), ("P1", "Drill", "Tools", "Acme", None, "6", "4.1")])
    out = run(spark, scratch, empty_catalog(spark), rows).catalog
    prods = out.products.collect()
    assert len(prods) == 1 and prods[0].price is None
    metrics = out.product_metrics.collect()
    assert len(metrics) == 1 and metrics[0].reviews_count == 6


def test_rerun_same_day_changes_only_updated_at(spark, scratch):
    rows = raw(spark, [("P1", "Drill", "Tools", "Acme", "$10.00", "5", "4.0"), ("P2", "Saw", "Tools", "Acme", "$20", "7", "4.9")])
    first = run(spark, scratch, empty_catalog(spark), rows).catalog
    second = run(spark, scratch, first, rows, ts=dt.datetime(2026, 5, 1, 6, 0)).catalog
    cols = [c for c in schemas.PRODUCTS.fieldNames() if c != "updated_at"]
    assert sorted(first.products.select(cols).collect()) == sorted(second.products.select(cols).collect())
    assert sorted(first.product_metrics.collect()) == sorted(second.product_metrics.collect())
    assert {r.updated_at for r in second.products.collect()} == {dt.datetime(2026, 5, 1, 6, 0)}


def test_new_day_appends_snapshots(spark, scratch):
    rows = [("P1", "Drill", "Tools", "Acme", "$10.00", "5", "4.0")]
    first = run(spark, scratch, empty_catalog(spark), raw(spark, rows)).catalog
    second = run(spark, scratch, first, raw(spark, rows, run_date=DAY2, batch_id=1)).catalog
    assert second.products.count() == 1
    assert sorted(r.snapshot_date for r in second.product_metrics.collect()) == [DAY1, DAY2]


def test_names_match_ignoring_case_and_accents(spark, scratch):
    rows = raw(
        spark,
        [
            ("P1", "A", "Tools", "Sony", "1", "1", "1"),
            ("P2", "B", "TOOLS", "SONY", "1", "1", "1"),
            ("P3", "C", "tööls", "Söny", "1", "1", "1"),
        ],
    )
    out = run(spark, scratch, empty_catalog(spark), rows).catalog
    assert [r.company_name for r in out.companies.collect()] == ["Sony"]
    assert [r.category_name for r in out.categories.collect()] == ["Tools"]
    assert {r.company_id for r in out.products.collect()} == {out.companies.first().company_id}


def test_empty_category_keeps_product_without_link(spark, scratch):
    out = run(spark, scratch, empty_catalog(spark), raw(spark, [("P1", "Drill", "  ", "Acme", "1", "1", "1")])).catalog
    assert out.products.first().category_id is None
    assert out.categories.count() == 0


def test_invalid_later_row_keeps_earlier_product_but_writes_metrics(spark, scratch):
    long_name = "x" * 501
    rows = raw(spark, [("P1", "Drill", "Tools", "Acme", "$10", "5", "4.0"), ("P1", long_name, "Tools", "Acme", "$11", "9", "4.2")])
    result = run(spark, scratch, empty_catalog(spark), rows)
    prod = result.catalog.products.collect()
    assert len(prod) == 1 and prod[0].name == "Drill"
    assert result.catalog.product_metrics.first().reviews_count == 9
    reasons = {(r.target, r.reason) for r in result.rejects.collect()}
    assert ("products", "name_too_long") in reasons


def test_new_product_with_invalid_name_adds_only_dimensions(spark, scratch):
    result = run(spark, scratch, empty_catalog(spark), raw(spark, [("P9", "y" * 501, "Garden", "Leafco", "$5", "1", "3")]))
    assert result.catalog.products.count() == 0 and result.catalog.product_metrics.count() == 0
    assert result.catalog.categories.count() == 1 and result.catalog.companies.count() == 1
    assert {(r.target, r.reason) for r in result.rejects.collect()} == {
        ("products", "name_too_long"), ("product_metrics", "unknown_product")
    }


def test_cleaning_partitions_the_raw_rows(spark):
    rows = raw(spark, [("P1", "A", "T", "C", "1", "1", "1"), ("", "A", "T", "C", "1", "1", "1"), ("P3", None, "T", "C", "1", "1", "1")])
    kept, dropped = clean_listings(rows).count(), filter_required_fields(rows).collect()
    assert kept + len(dropped) == rows.count()
    assert sorted(r.reason for r in dropped) == ["missing_name", "missing_product_id"]


def _sequential_changes(products, changes):
    """Brute force: apply the log one change at a time to a list of keys."""
    present = {p.lower(): p for p in products}
    for entity, op, key, new in changes:
        k = key.lower()
        if k not in present:
            continue
        if op == "delete":
            del present[k]
        elif new.lower() not in present:
            del present[k]
            present[new.lower()] = new
    return sorted(present.values())


@pytest.mark.parametrize(
    "log",
    [
        [("product", "rekey", "A", "B"), ("product", "delete", "B", None)],
        [("product", "rekey", "A", "B"), ("product", "rekey", "B", "C"), ("product", "rekey", "C", "D")],
        [("product", "delete", "A", None), ("product", "rekey", "X", "A")],
        [("product", "rekey", "A", "X"), ("product", "rekey", "Y", "A")],
        [("product", "rekey", "a", "Q"), ("product", "delete", "nothing", None), ("product", "rekey", "Q", "X")],
    ],
)
def test_key_changes_match_sequential_replay(spark, log):
    keys = ["A", "X", "Y", "Z"]
    products = spark.createDataFrame(
        [(i + 1, k, k, None, None, k, None, "u", TS, TS) for i, k in enumerate(keys)], schemas.PRODUCTS
    )
    catalog = Catalog(
        categories=spark.createDataFrame([], schemas.CATEGORIES),
        companies=spark.createDataFrame([], schemas.COMPANIES),
        products=products,
        product_metrics=spark.createDataFrame([(1, "a", 3, None, False, DAY1, TS)], schemas.PRODUCT_METRICS),
    )
    changes = spark.createDataFrame(
        [(i, e, op, k, n, TS + dt.timedelta(minutes=i)) for i, (e, op, k, n) in enumerate(log)], schemas.CATALOG_CHANGES
    )
    out = apply_changes(catalog, key_mapping(changes, catalog))
    assert sorted(r.product_id for r in out.products.collect()) == _sequential_changes(keys, log)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_catalog_changes_match_sequential_replay_on_real_tables(spark, folder):
    """The whole change log of the test tables, replayed one change at a time in Python."""
    import os

    from shelfscope import jobs

    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    from shelfscope.sources.catalog import read_catalog, read_catalog_changes

    catalog = read_catalog(spark, sf001)
    log = sorted({r.change_id: r for r in read_catalog_changes(spark, sf001).collect()}.values(),
                 key=lambda r: (r.changed_at, r.change_id))
    products = [r.asDict() for r in catalog.products.collect()]
    present = {
        "product": {p["product_id"].lower(): True for p in products},
        "company": {str(r.company_id): True for r in catalog.companies.collect()},
        "category": {str(r.category_id): True for r in catalog.categories.collect()},
    }
    where = {e: {k: k for k in keys} for e, keys in present.items()}  # original key -> current key or None
    spelled: dict[str, str] = {}
    for ch in log:
        keys = present[ch.entity]
        norm = (lambda s: s.lower()) if ch.entity == "product" else (lambda s: str(int(s)) if s.strip().lstrip("-").isdigit() else None)
        key = norm(ch.entity_key)
        if key is None or not keys.get(key):
            continue
        if ch.op == "delete":
            keys[key] = False
            moved = None
        else:
            new = norm(ch.new_key)
            if new is None or keys.get(new):
                continue
            keys[key], keys[new] = False, True
            spelled[new] = ch.new_key
            moved = new
        for orig, cur in where[ch.entity].items():
            if cur == key:
                where[ch.entity][orig] = moved
    expected = []
    for p in products:
        cur = where["product"][p["product_id"].lower()]
        if cur is None:
            continue
        pid = p["product_id"] if cur == p["product_id"].lower() else spelled[cur]
        comp = None if p["company_id"] is None else where["company"].get(str(p["company_id"]), str(p["company_id"]))
        cat = None if p["category_id"] is None else where["category"].get(str(p["category_id"]), str(p["category_id"]))
        expected.append((p["id"], pid, None if comp is None else int(comp), None if cat is None else int(cat)))
    got = [(r.id, r.product_id, r.company_id, r.category_id) for r in jobs.apply_catalog_changes(spark, sf001).collect()]
    assert sorted(got) == sorted(expected)


def test_resolved_names_are_the_stored_spellings(spark, sf001):
    from shelfscope import jobs
    from shelfscope.sources.catalog import read_catalog

    stored = {r.company_name: r.company_id for r in read_catalog(spark, sf001).companies.collect()}
    rows = jobs.resolve_dimension_keys(spark, sf001).where(F.col("company_id").isNotNull()).collect()
    assert rows
    for r in rows:
        if r.company_name in stored:
            assert stored[r.company_name] == r.company_id
    clean = jobs.clean_listings(spark, sf001).select("company").distinct().collect()
    upper_brand = [c.company for c in clean if c.company == "BRIGHTLANE HOME BASICS"]
    if upper_brand:
        hits = {r.company_name for r in rows if r.company_id == stored.get("Brightlane Home Basics")}
        assert hits == {"Brightlane Home Basics"}


def test_a_published_load_is_where_the_next_one_starts(spark, scratch, monkeypatch):
    stored, store = empty_catalog(spark), f"{scratch}/store"
    first = raw(spark, [("A1", "Lamp", "Home", "Lumo", "9.99", "10", "4.0 out of 5 stars")])
    second = raw(spark, [("B2", "Desk", "Home", "Holz", "80", "3", "4.5 out of 5 stars")], DAY2, 1)
    before = load_and_publish(spark, store, stored, first)
    after = load_and_publish(spark, store, stored, second)
    sizes = {r["table"]: r["rows_after"] for r in before.counts.collect()}
    assert {r["table"]: r["rows_before"] for r in after.counts.collect()} == sizes

    # A load that fails on its way leaves the last published one live.
    def fail(*args):
        raise OSError("storage is gone")

    monkeypatch.setattr("shelfscope.plans.load._mark_committed", fail)
    with pytest.raises(OSError, match="storage is gone"):
        load_and_publish(spark, store, stored, first)
    live = live_catalog(spark, store, stored)
    assert live.products.count() == 2
    assert sorted(live.products.collect()) == sorted(after.catalog.products.collect())


def test_a_load_writes_only_its_own_snapshot_dates(spark, scratch, monkeypatch):
    stored, store = empty_catalog(spark), f"{scratch}/store"
    lamp, desk = ("A1", "Lamp", "Home", "Lumo", "9.99", "10", "4.0 out of 5 stars"), ("B2", "Desk", "Home", "Holz", "80", "3", "4.5 out of 5 stars")
    dearer = ("a1", "Lamp", "Home", "Lumo", "12", "25", "3.0 out of 5 stars")
    loads = [
        (raw(spark, [lamp]), DAY1),
        (raw(spark, [lamp, desk], DAY2, 1), DAY2),
        (raw(spark, [dearer, desk], DAY1, 2), DAY1),  # a day that an earlier load wrote
    ]
    whole = stored
    for turn, (listings, day) in enumerate(loads):
        after = load_and_publish(spark, store, stored, listings)
        whole = load_batch(spark, whole, listings, f"{scratch}/whole-{turn}").catalog
        if turn:
            written = spark.read.parquet(f"{after.folder}/product_metrics_changed.parquet")
            assert [str(r[0]) for r in written.select("snapshot_date").distinct().collect()] == [str(day)]
        assert sorted(after.catalog.product_metrics.collect()) == sorted(whole.product_metrics.collect())
    assert read_catalog(spark, after.folder).product_metrics.count() == 4

    # Dates spread over too many folders are put together again.
    monkeypatch.setattr("shelfscope.plans.load.MOST_FOLDERS", 1)
    after = load_and_publish(spark, store, stored, raw(spark, [lamp], DAY1, 3))
    assert spark.read.parquet(f"{after.folder}/product_metrics.parquet").count() == 4
