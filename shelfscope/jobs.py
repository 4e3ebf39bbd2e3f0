"""Runnable jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls.  Each reads the tables it
needs from ``data_dir`` with declared schemas and returns a lazy DataFrame;
jobs with side effects (loads, reports) write below the shared folder named
by ``spark.checkpoint.dir`` unless an output folder is given.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import clean as C
from shelfscope.operators import quarantine as Q
from shelfscope.operators.dimensions import resolve_keys, upsert_dimension
from shelfscope.plans import analytics as A
from shelfscope.plans import brands as B
from shelfscope.plans import changes as CH
from shelfscope.plans import history as H
from shelfscope.plans import ingest as I
from shelfscope.plans import load as L
from shelfscope.plans import refresh as RF
from shelfscope.plans import repair as RE
from shelfscope.plans import replay as R
from shelfscope.plans import report_history as RH
from shelfscope.plans import report as RP
from shelfscope.plans import trends as T
from shelfscope.plans import validation as V
from shelfscope.session import scratch_dir
from shelfscope.streaming import listings as SL
from shelfscope.streaming import pages as SP
from shelfscope.sources import pages as P
from shelfscope.sources.catalog import (
    read_catalog,
    read_catalog_changes,
    read_catalog_lenient,
    read_crawl_targets,
    read_listing_pages,
    read_raw_listings,
)


def _catalog(spark: SparkSession, data_dir: str):
    return read_catalog(spark, data_dir)


# ---------------------------------------------------------------- analytics


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.catalog_profile(_catalog(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.catalog_coverage(_catalog(spark, data_dir))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_distribution(_catalog(spark, data_dir))


def category_top_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_top_share(_catalog(spark, data_dir))


def category_price_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_price_rating(_catalog(spark, data_dir))


def category_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_median_price(_catalog(spark, data_dir))


def category_price_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_price_boxplot(_catalog(spark, data_dir))


def approx_category_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_category_median_price(_catalog(spark, data_dir))


def approx_category_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_category_price_quartiles(_catalog(spark, data_dir))


def category_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_price_summary(_catalog(spark, data_dir))


def category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_rating_summary(_catalog(spark, data_dir))


def company_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.company_insights(_catalog(spark, data_dir))


def company_rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.company_rating_bands(_catalog(spark, data_dir))


def company_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.company_leaders(_catalog(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.market_concentration(_catalog(spark, data_dir))


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.key_findings(_catalog(spark, data_dir))


def products_above_rating(spark: SparkSession, data_dir: str, min_rating: float = 4.5, limit: int = 20) -> DataFrame:
    return A.products_above_rating(_catalog(spark, data_dir), min_rating, limit)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_performance(_catalog(spark, data_dir))


def company_analysis(spark: SparkSession, data_dir: str, min_products: int = 3) -> DataFrame:
    return A.company_analysis(_catalog(spark, data_dir), min_products)


def company_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.company_performance(_catalog(spark, data_dir))


def metric_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.metric_changes(_catalog(spark, data_dir))


def company_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.company_share_by_category(_catalog(spark, data_dir))


def category_price_rating_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.category_price_rating_by_day(_catalog(spark, data_dir))


def price_rating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_rating_points(_catalog(spark, data_dir))


def overall_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.overall_correlation(_catalog(spark, data_dir))


def category_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_correlation(_catalog(spark, data_dir))


def category_correlation_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_correlation_chart(_catalog(spark, data_dir))


def assign_price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.assign_price_segments(_catalog(spark, data_dir))


def price_segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_segment_stats(_catalog(spark, data_dir))


def correlation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.correlation_summary(_catalog(spark, data_dir))


def price_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_rating_trend(_catalog(spark, data_dir))


def correlation_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.correlation_label(_catalog(spark, data_dir))


# ---------------------------------------------------------------- validation


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, readable = read_catalog_lenient(spark, data_dir)
    return V.table_counts(catalog, readable)


def missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.missing_prices(_catalog(spark, data_dir))


def missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.missing_ratings(_catalog(spark, data_dir))


def duplicate_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.duplicate_product_ids(_catalog(spark, data_dir))


def orphaned_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.orphaned_metrics(_catalog(spark, data_dir))


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.category_price_stats(_catalog(spark, data_dir))


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.top_rated_products(_catalog(spark, data_dir))


def top_rated_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.top_rated_companies(_catalog(spark, data_dir))


def validation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, readable = read_catalog_lenient(spark, data_dir)
    return V.validation_status(catalog, readable)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, readable = read_catalog_lenient(spark, data_dir)
    return V.validation_report(catalog, readable)


# ---------------------------------------------------------------- cleaning


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_listings(spark, data_dir)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_text_fields(_raw(spark, data_dir))


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_prices(_raw(spark, data_dir))


def normalize_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_review_counts(_raw(spark, data_dir))


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_ratings(_raw(spark, data_dir))


def derive_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.derive_brands(_raw(spark, data_dir))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_listings(_raw(spark, data_dir))


def filter_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.filter_required_fields(_raw(spark, data_dir))


def flag_featured(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.flag_featured(C.clean_listings(_raw(spark, data_dir)))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = C.clean_listings(_raw(spark, data_dir))
    return Q.quarantine_invalid_rows(clean, _catalog(spark, data_dir).products)


# ---------------------------------------------------------------- loading


def _load_ts(spark: SparkSession, data_dir: str, load_ts) -> Column:
    if load_ts is not None:
        return F.lit(load_ts).cast("timestamp")
    return L.default_load_ts(_raw(spark, data_dir))


def _write_back(spark: SparkSession, df: DataFrame, purpose: str, out_dir: str | None) -> DataFrame:
    path = f"{out_dir or scratch_dir(spark, purpose)}/{purpose}.parquet"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _dimensions(spark: SparkSession, data_dir: str, load_ts=None):
    catalog = _catalog(spark, data_dir)
    clean = C.clean_listings(_raw(spark, data_dir))
    ts = _load_ts(spark, data_dir, load_ts)
    cats = upsert_dimension(
        catalog.categories, clean, "category", "category_id", "category_name", Q.CATEGORY_NAME_MAX, ts, L.LISTING_ORDER
    )
    comps = upsert_dimension(
        catalog.companies, clean, "company", "company_id", "company_name", Q.COMPANY_NAME_MAX, ts, L.LISTING_ORDER
    )
    return catalog, clean, ts, cats, comps


def upsert_categories(spark: SparkSession, data_dir: str, load_ts=None, out_dir: str | None = None) -> DataFrame:
    _, _, _, cats, _ = _dimensions(spark, data_dir, load_ts)
    return _write_back(spark, cats, "categories", out_dir)


def upsert_companies(spark: SparkSession, data_dir: str, load_ts=None, out_dir: str | None = None) -> DataFrame:
    _, _, _, _, comps = _dimensions(spark, data_dir, load_ts)
    return _write_back(spark, comps, "companies", out_dir)


def resolve_dimension_keys(spark: SparkSession, data_dir: str, load_ts=None) -> DataFrame:
    _, clean, _, cats, comps = _dimensions(spark, data_dir, load_ts)
    keys = ["batch_id", "category_ord", "page_no", "card_idx"]
    return resolve_keys(clean, cats, comps).select(
        *keys, "product_id", "category_id", "category_name", "company_id", "company_name"
    )


def upsert_products(spark: SparkSession, data_dir: str, load_ts=None, out_dir: str | None = None) -> DataFrame:
    """The products table after a whole load of the raw listings."""
    return _load(spark, data_dir, load_ts, out_dir).catalog.products


def upsert_metric_snapshots(spark: SparkSession, data_dir: str, load_ts=None, out_dir: str | None = None) -> DataFrame:
    """The product_metrics table after a whole load of the raw listings."""
    return _load(spark, data_dir, load_ts, out_dir).catalog.product_metrics


def _load(spark: SparkSession, data_dir: str, load_ts, out_dir: str | None) -> L.LoadResult:
    raw = _raw(spark, data_dir)
    ts = _load_ts(spark, data_dir, load_ts)
    return L.load_batch(spark, _catalog(spark, data_dir), raw, out_dir or scratch_dir(spark, "load"), ts)


def load_listing_batch(spark: SparkSession, data_dir: str, load_ts=None, out_dir: str | None = None) -> DataFrame:
    """Per-table counts of a whole load of the raw listings."""
    return _load(spark, data_dir, load_ts, out_dir).counts


def load_listing_batch_rejects(spark: SparkSession, data_dir: str, load_ts=None, out_dir: str | None = None) -> DataFrame:
    """Every listing that a whole load drops (no target) or that a table refuses, with the reason."""
    return _load(spark, data_dir, load_ts, out_dir).rejects


def refresh_catalog(spark: SparkSession, data_dir: str, load_ts=None, out_dir: str | None = None) -> DataFrame:
    """Load the landed listings, then the latest crawl's pages, and report on the result."""
    ts = F.lit(load_ts).cast("timestamp") if load_ts is not None else None
    pages, targets = _pages(spark, data_dir)
    return RF.refresh_catalog(spark, out_dir or scratch_dir(spark, "refresh"), _catalog(spark, data_dir), _raw(spark, data_dir), pages, targets, ts)


def repair_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair double keys and lost links of the catalog; one row per repair."""
    store, stored = out_dir or scratch_dir(spark, "repair"), _catalog(spark, data_dir)
    return L.publish(spark, store, stored, lambda live, folder: RE.repair_catalog(spark, live, folder)).repairs


def unify_companies(spark: SparkSession, data_dir: str, load_ts=None, out_dir: str | None = None) -> DataFrame:
    """Load the raw listings, then merge companies whose name is a brand with words too many."""
    store = out_dir or scratch_dir(spark, "brands")
    L.load_and_publish(spark, store, _catalog(spark, data_dir), _raw(spark, data_dir), _load_ts(spark, data_dir, load_ts))
    return L.publish(spark, store, _catalog(spark, data_dir), lambda live, folder: B.unify_companies(spark, live, folder)).merged


# ---------------------------------------------------------------- history of crawl runs


def price_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The prices that successive crawl runs loaded for each product, written as a table."""
    return _write_back(spark, H.price_history(_raw(spark, data_dir), _catalog(spark, data_dir).products), "price_history", out_dir)


def suspect_prices(spark: SparkSession, data_dir: str, factor: float = H.SUSPECT_FACTOR) -> DataFrame:
    return H.suspect_prices(_raw(spark, data_dir), _catalog(spark, data_dir).products, factor)


def bestseller_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.bestseller_rank_history(_raw(spark, data_dir), _catalog(spark, data_dir).products)


def crawl_run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.crawl_run_quality(_raw(spark, data_dir), read_crawl_targets(spark, data_dir), _catalog(spark, data_dir).products)


def recover_listing_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The products behind listings without an id; the recovered listings are written for a load."""
    folder, raw = _out(spark, out_dir, "recovered"), _raw(spark, data_dir)
    recovered = _write_back(spark, H.recover_listing_ids(raw, _catalog(spark, data_dir).products), "recovered_ids", folder)
    H.recovered_listings(raw, recovered).write.mode("errorifexists").parquet(f"{folder}/raw_listings.parquet")
    return recovered


def category_metric_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.category_metric_trends(_catalog(spark, data_dir))


# ---------------------------------------------------------------- pages


def _pages(spark: SparkSession, data_dir: str):
    return read_listing_pages(spark, data_dir), read_crawl_targets(spark, data_dir)


def scan_listing_pages(spark: SparkSession, data_dir: str, num_pages: int | None = None) -> DataFrame:
    return P.scan_listing_pages(*_pages(spark, data_dir), num_pages)


def extract_listings(spark: SparkSession, data_dir: str, num_pages: int | None = None) -> DataFrame:
    return I.extract_listings(*_pages(spark, data_dir), num_pages)


def fill_listing_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.fill_listing_fallbacks(I.extract_listings(*_pages(spark, data_dir)))


def resolve_listing_urls(spark: SparkSession, data_dir: str, origin: str | None = None) -> DataFrame:
    return I.resolve_listing_urls(I.extract_listings(*_pages(spark, data_dir)), origin)


def ingest_listing_pages(
    spark: SparkSession,
    data_dir: str,
    snapshot_date=None,
    load_ts=None,
    num_pages: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    pages, targets = _pages(spark, data_dir)
    day = F.lit(snapshot_date).cast("date") if snapshot_date is not None else None
    ts = F.lit(load_ts).cast("timestamp") if load_ts is not None else None
    store, initial = out_dir or scratch_dir(spark, "ingest"), _catalog(spark, data_dir)
    L.publish(spark, store, initial, lambda stored, folder: I.ingest_listing_pages(spark, stored, pages, targets, folder, day, ts, num_pages)[1])
    return L.live_catalog(spark, store, initial).products


# ---------------------------------------------------------------- run-by-run loads


def replay_listing_batches(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load every crawl run alone, in run order; the final metric snapshots."""
    final = R.replay_runs(spark, _catalog(spark, data_dir), _raw(spark, data_dir), state_dir or scratch_dir(spark, "replay"))
    return final.product_metrics


def resume_listing_loads(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Continue a run-by-run load from its commit log in ``state_dir``."""
    final = R.replay_runs(spark, _catalog(spark, data_dir), _raw(spark, data_dir), state_dir)
    return final.product_metrics


def catalog_report_history(spark: SparkSession, data_dir: str, state_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Load every crawl run alone, in run order; the report's figures after each of them."""
    state, stored = state_dir or scratch_dir(spark, "replay"), _catalog(spark, data_dir)
    R.replay_runs(spark, stored, _raw(spark, data_dir), state)
    return RH.report_history(spark, stored, state, out_dir or scratch_dir(spark, "report-history"))


# ---------------------------------------------------------------- whole runs


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir or scratch_dir(spark, purpose)


def catalog_report_figures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report's figures; also written as a dated text report."""
    folder = _out(spark, out_dir, "report")
    figures = RP.catalog_report_figures(_catalog(spark, data_dir))
    path = f"{folder}/catalog_report_figures.parquet"
    figures.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    day = datetime.date.today()
    RP.write_text_report(RP.figure_lines(written, "Catalog analytics report", day), f"{folder}/catalog_report_{day}.txt")
    return written


def analyze_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return RP.analyze_catalog(spark, _catalog(spark, data_dir), _out(spark, out_dir, "analytics"))


def validate_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    catalog, readable = read_catalog_lenient(spark, data_dir)
    return RP.validate_catalog(spark, catalog, readable, _out(spark, out_dir, "validation"))


def apply_catalog_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the logged key changes with cascades; the products table after."""
    changes = read_catalog_changes(spark, data_dir)
    final = CH.apply_catalog_changes(spark, _catalog(spark, data_dir), changes, _out(spark, out_dir, "changes"))
    return final.products


# ---------------------------------------------------------------- streams


def stream_listing_ingest(spark: SparkSession, data_dir: str, landing_dir: str, state_dir: str | None = None) -> DataFrame:
    """Upsert raw listing files arriving in ``landing_dir`` until none are left;
    the metric snapshots after the last micro-batch."""
    stored = _catalog(spark, data_dir)
    state = state_dir or scratch_dir(spark, "listing-stream")
    stream = SL.read_listing_stream(spark, f"{landing_dir}/*")
    SL.start_listing_ingest(spark, stream, stored, state).awaitTermination()
    return SL.latest_catalog(spark, state, stored).product_metrics


def stream_listing_pages(spark: SparkSession, data_dir: str, landing_dir: str, state_dir: str | None = None) -> DataFrame:
    """Turn page fetches arriving in ``landing_dir`` into card listings."""
    state = state_dir or scratch_dir(spark, "page-stream")
    stream = SP.read_page_stream(spark, f"{landing_dir}/*")
    SP.start_page_stream(spark, stream, read_crawl_targets(spark, data_dir), state).awaitTermination()
    return SP.current_cards(spark, state)


def price_rating_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_rating_fit(_catalog(spark, data_dir))
