"""Run-by-run loading: a restart after a stop equals an uninterrupted replay."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from shelfscope.functions.keys import fold
from shelfscope.operators.clean import clean_listings
from shelfscope.operators.quarantine import product_ok, rejects_of
from shelfscope.plans import replay
from shelfscope.plans.load import load_batch
from shelfscope.plans.replay import RUNS, catalog_after, committed_runs, pending_runs, replay_runs
from shelfscope.sources.catalog import read_catalog, read_raw_listings


def test_resume_after_partial_run_equals_replay(spark, scratch):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stored = read_catalog(spark, path)
    runs = pending_runs(read_raw_listings(spark, path))[:2]
    raw = read_raw_listings(spark, path).where(F.col("batch_id").isin([b for b, _ in runs]))

    straight = replay_runs(spark, stored, raw, f"{scratch}/straight")

    state = f"{scratch}/stopped"
    replay_runs(spark, stored, raw, state, max_runs=1)
    # a stop in the middle of the second run's writes: one table, no commit record
    stored.categories.write.parquet(f"{state}/{RUNS}/run-{runs[1][0]}-interrupted/categories.parquet")
    resumed = replay_runs(spark, stored, raw, state)
    again = replay_runs(spark, stored, raw, state)  # nothing left to do

    assert [r["batch_id"] for r in committed_runs(spark, state)] == [b for b, _ in runs]
    for name in ("products", "product_metrics", "companies", "categories"):
        a = sorted(getattr(straight, name).collect())
        assert a == sorted(getattr(resumed, name).collect()) == sorted(getattr(again, name).collect()), name


def test_listings_do_not_move_to_be_checked(spark, scratch, monkeypatch):
    """The few listings of unknown products are sent to the others, not all to each other."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = read_raw_listings(spark, path)
    plans = []

    def planned(flagged):
        plans.append(flagged._jdf.queryExecution().executedPlan().toString())
        return rejects_of(flagged)

    monkeypatch.setattr(replay, "rejects_of", planned)
    replay.replay_runs(spark, read_catalog(spark, path), raw, f"{scratch}/planned", max_runs=1)
    assert "Exchange hashpartitioning" not in plans[0]


def test_long_texts_move_once(spark, scratch, monkeypatch):
    """Listings are cleaned where they lie, and ids are given without names and descriptions."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    staged, plans, columns = replay._staged, {}, {}

    def planned(df, folder, name):
        plans[name], columns[name] = df._jdf.queryExecution().executedPlan().toString(), df.columns
        return staged(df, folder, name)

    monkeypatch.setattr(replay, "_staged", planned)
    replay.replay_runs(spark, read_catalog(spark, path), read_raw_listings(spark, path), f"{scratch}/moved", max_runs=2)
    assert "Exchange hashpartitioning" not in plans["clean_listings"]
    assert not {"name", "description", "url"} & set(columns["id_winners"])


def test_all_runs_equal_one_whole_load(spark, scratch):
    """Only snapshots dated before their product's first valid run may be missing."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stored, raw = read_catalog(spark, path), read_raw_listings(spark, path)
    replayed = replay_runs(spark, stored, raw, f"{scratch}/runs")
    whole = load_batch(spark, stored, raw, f"{scratch}/whole").catalog
    assert len(committed_runs(spark, f"{scratch}/runs")) == len(pending_runs(raw))

    def snapshots(catalog):
        rows = catalog.product_metrics.select(
            fold("product_id"), "snapshot_date", "reviews_count", "avg_rating", "is_featured"
        ).collect()
        return Counter(map(tuple, rows))

    def products(catalog):
        rows = catalog.products.select(fold("product_id"), "name", "description", "price", "url", "company_id").collect()
        names = {r["company_id"]: r["company_name"] for r in catalog.companies.collect()}
        return Counter((*r[:5], names.get(r["company_id"])) for r in rows)

    assert products(replayed) == products(whole)
    assert not snapshots(replayed) - snapshots(whole)
    first_valid = {
        r["_key"]: r["day"]
        for r in clean_listings(raw).where(product_ok()).groupBy(fold("product_id").alias("_key")).agg(F.min("run_date").alias("day")).collect()
    }
    assert all(day < first_valid[key] for key, day, *_ in snapshots(whole) - snapshots(replayed))


def test_tables_as_of_an_earlier_run(spark, scratch):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stored, raw = read_catalog(spark, path), read_raw_listings(spark, path)
    first = replay_runs(spark, stored, raw, f"{scratch}/first", max_runs=1)
    replay_runs(spark, stored, raw, f"{scratch}/three", max_runs=3)
    earlier = catalog_after(spark, stored, f"{scratch}/three", last_seq=0)
    for name, table in first.tables().items():
        assert sorted(table.collect(), key=str) == sorted(earlier.tables()[name].collect(), key=str), name
