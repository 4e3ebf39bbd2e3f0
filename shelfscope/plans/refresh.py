"""The daily run: load, publish, load again on top, publish, then report.

Landed listings come first, then the pages of the latest crawl, which are newer.  Each
load reads the tables that are live and makes its own live as a whole.  If one
fails, the tables before it stay live and the run stops there.  Validation and
analysis describe the final tables; whatever they find, the tables stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.clean import missing_reason
from shelfscope.plans.ingest import ingest_listing_pages
from shelfscope.plans.load import LoadResult, live_catalog, load_batch, publish
from shelfscope.plans.report import analyze_catalog, validate_catalog
from shelfscope.sources.catalog import Catalog


def _unchanged(catalog: Catalog) -> DataFrame:
    """The counts of a load that had nothing to load."""
    zero = F.lit(0).cast("long")
    parts = [
        rows.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table"), F.col("n").alias("rows_before"), zero.alias("inserted"), zero.alias("updated"), zero.alias("rejected"), F.col("n").alias("rows_after")
        )
        for name, rows in catalog.tables().items()
    ]
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    return counts


def refresh_catalog(
    spark: SparkSession,
    store: str,
    initial: Catalog,
    raw: DataFrame,
    pages: DataFrame,
    targets: DataFrame,
    load_ts: Column | None = None,
) -> DataFrame:
    """Bring the live tables of ``store`` up to date; the counts per load and table.

    ``initial`` stands in for a store in which nothing is live yet.  Counts, validation and
    analysis are written below ``<store>/runs``.
    """

    def from_listings(stored: Catalog, folder: str) -> LoadResult | None:
        if raw.where(missing_reason(raw).isNull()).isEmpty():
            return None
        return load_batch(spark, stored, raw, folder, load_ts)

    def from_pages(stored: Catalog, folder: str) -> LoadResult | None:
        day = F.to_date(pages.agg(F.max("fetched_at")).scalar())
        return ingest_listing_pages(spark, stored, pages, targets, folder, day, load_ts)[1]

    run = f"{store}/runs/run-{uuid.uuid4().hex[:12]}"
    for name, load in (("listings", from_listings), ("pages", from_pages)):
        result = publish(spark, store, initial, load)
        counts = _unchanged(live_catalog(spark, store, initial)) if result is None else result.counts
        counts.withColumn("load", F.lit(name)).write.mode("append").parquet(f"{run}/load_counts.parquet")

    final = live_catalog(spark, store, initial)
    validate_catalog(spark, final, None, f"{run}/validation")
    analyze_catalog(spark, final, f"{run}/analytics")
    return spark.read.parquet(f"{run}/load_counts.parquet").select("load", "table", "rows_before", "inserted", "updated", "rejected", "rows_after")
