"""Report figures on small hand-built tables, and checks on damaged input."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from shelfscope import schemas
from shelfscope.plans import analytics as A
from shelfscope.plans import report as RP
from shelfscope.sources.catalog import Catalog

# Made up for these tests: per-category rows of a price/rating analysis.
CATEGORY_ROWS = [
    (1, "Lamps", 10, 20.00, 18.00, 4.10),
    (2, "Rugs", 40, 50.00, 44.00, 3.50),
    (3, "Clocks", 30, 80.00, 90.00, 4.80),
    (4, "Vases", 20, 10.00, 8.00, 3.60),
]


def _cpr(spark):
    return spark.createDataFrame(
        CATEGORY_ROWS,
        "category_id bigint, category_name string, product_count bigint, avg_price double, median_price double, avg_rating double",
    )


def test_category_summaries_are_unweighted(spark):
    row = A.category_price_summary(None, _cpr(spark)).first()
    assert round(row.mean_avg_price, 2) == 40.00
    assert row.median_median_price == 31.00
    assert (row.highest_category, row.lowest_category) == ("Clocks", "Vases")
    rating = A.category_rating_summary(None, _cpr(spark)).first()
    assert round(rating.mean_avg_rating, 2) == 4.00
    assert (rating.highest_category, rating.lowest_category) == ("Clocks", "Rugs")


def test_company_leaders_and_concentration(spark):
    # Made up for this test: company, products, rating, reviews.
    rows = [
        (1, "Alder", 50, 4.0, 100),
        (2, "Birch", 30, 4.9, 700),
        (3, "Cedar", 20, None, None),
        (4, "Dogwood", 10, 3.0, 900),
    ]
    insights = spark.createDataFrame(
        rows, "company_id bigint, company_name string, product_count bigint, avg_rating double, total_reviews bigint"
    )
    leaders = A.company_leaders(None, insights).first()
    assert leaders.most_products_company == "Alder" and leaders.product_count == 50
    assert leaders.highest_rated_company == "Birch" and leaders.avg_rating == 4.9
    assert leaders.most_reviewed_company == "Dogwood" and leaders.total_reviews == 900
    profile = spark.createDataFrame([(440,)], "total_products bigint")
    market = A.market_concentration(None, insights=insights, profile=profile).first()
    assert market.top10_products == 110 and round(market.concentration_pct, 1) == 25.0
    assert market.verdict == "healthy competition"


def _catalog(spark, products, metrics):
    ts = dt.datetime(2026, 1, 1)
    return Catalog(
        categories=spark.createDataFrame([(1, "Tools", ts)], schemas.CATEGORIES),
        companies=spark.createDataFrame([(1, "Acme", None, ts)], schemas.COMPANIES),
        products=spark.createDataFrame([(i, pid, "n", 1, 1, "d", price, "u", ts, ts) for i, (pid, price) in enumerate(products)], schemas.PRODUCTS),
        product_metrics=spark.createDataFrame(
            [(i, pid, 1, rating, False, dt.date(2026, 1, 1), ts) for i, (pid, rating) in enumerate(metrics)], schemas.PRODUCT_METRICS
        ),
    )


def _status(df):
    return {r.check: (r.value, r.status) for r in df.collect()}


def test_missing_table_counts_zero_and_fails(spark, scratch):
    from shelfscope.sources.catalog import read_catalog_lenient

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    catalog, readable = read_catalog_lenient(spark, folder)
    readable = {**readable, "product_metrics": False}
    catalog = Catalog(**{**catalog.tables(), "product_metrics": spark.createDataFrame([], schemas.PRODUCT_METRICS)})
    out = RP.validate_catalog(spark, catalog, readable, f"{scratch}/{uuid.uuid4().hex[:8]}", dt.date(2026, 6, 1))
    s = _status(out)
    assert s["product_metrics_count"] == (0, "FAIL") and s["overall"][1] == "FAIL"


def test_analytics_run_writes_tables_and_report(spark, scratch):
    from shelfscope.sources.catalog import read_catalog

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out_dir = f"{scratch}/{uuid.uuid4().hex[:8]}"
    findings = RP.analyze_catalog(spark, read_catalog(spark, folder), out_dir, dt.date(2026, 6, 1))
    assert {r.finding for r in findings.collect()} >= {"price_signal", "market_concentration"}
    for name in ("category_price_rating", "company_insights", "price_rating_points", "catalog_report_figures"):
        assert os.path.isdir(f"{out_dir}/{name}.parquet")
    text = spark.read.text(f"{out_dir}/catalog_report_2026-06-01.txt").collect()
    assert text[0].value == "Catalog analytics report" and len(text) == 17
