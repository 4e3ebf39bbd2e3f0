"""Streams end where the batch jobs end, whatever order pages arrive in."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from shelfscope import jobs
from shelfscope.functions.keys import fold
from shelfscope.plans.load import live_catalog
from shelfscope.plans.load import load_batch
from shelfscope.sources.catalog import read_catalog, read_raw_listings


def test_page_ingest_is_repeatable(spark, scratch):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    runs = [
        jobs.ingest_listing_pages(spark, path, snapshot_date="2026-05-31", load_ts="2026-05-31 06:00:00", out_dir=f"{scratch}/ingest-{i}")
        for i in range(2)
    ]
    first, second = (sorted(r.collect()) for r in runs)
    assert first == second and len(first) > 0
    metrics = [sorted(live_catalog(spark, f"{scratch}/ingest-{i}", None).product_metrics.collect()) for i in range(2)]
    assert metrics[0] == metrics[1]


def test_listing_stream_equals_one_load(spark, scratch):
    """Late and repeated rows and a stop between files change nothing."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw, stored = read_raw_listings(spark, path), read_catalog(spark, path)
    middle = raw.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    late = F.col("card_idx") % 10 == 3
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    raw.where((F.col("batch_id") > middle) | ((F.col("batch_id") == middle) & late)).coalesce(1).write.parquet(f"{landing}/first")
    jobs.stream_listing_ingest(spark, path, landing, state)
    raw.where((F.col("batch_id") <= middle) | late).coalesce(1).write.parquet(f"{landing}/second")
    streamed = jobs.stream_listing_ingest(spark, path, landing, state)
    whole = load_batch(spark, stored, raw, f"{scratch}/whole")

    def figures(metrics):
        return Counter(map(tuple, metrics.select(fold("product_id"), "snapshot_date", "reviews_count", "avg_rating", "is_featured").collect()))

    assert figures(streamed) == figures(whole.catalog.product_metrics)
    rejected = spark.read.parquet(f"{state}/epochs/*/rejects.parquet").where("target is null").distinct()
    expected = whole.rejects.where("target is null").distinct()
    assert expected.count() > 0 and rejected.exceptAll(expected).count() == 0 and expected.exceptAll(rejected).count() == 0
