"""Cleaning jobs against their reference SQL on DuckDB."""

from __future__ import annotations

import os

import pytest

from shelfscope import jobs
from shelfscope.operators import clean as C
from tests.compare import duck, same_rows

CASES = {
    "normalize_prices": C.NORMALIZE_PRICES_SQL,
    "normalize_review_counts": C.NORMALIZE_REVIEW_COUNTS_SQL,
    "normalize_ratings": C.NORMALIZE_RATINGS_SQL,
    "normalize_text": C.NORMALIZE_TEXT_SQL,
    "derive_brands": C.DERIVE_BRANDS_SQL,
    "filter_required_fields": C.FILTER_REQUIRED_FIELDS_SQL,
    "clean_listings": C.CLEAN_LISTINGS_SQL,
    "flag_featured": C.FLAG_FEATURED_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_cleaning_matches_reference_sql(spark, name, folder):
    path = os.path.join(os.environ.get("TEST_DATA_DIR", ""), folder)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    got = [tuple(r) for r in getattr(jobs, name)(spark, path).collect()]
    want = duck(path, CASES[name])
    problem = same_rows(got, want)
    assert problem is None, f"{name}: {problem}"


def test_texts_cleaned_together_are_the_same(spark):
    # Listings made up for this test, with missing fields and odd white space.
    rows = [(1, " B1\t", "a\u00a0 b", None, "x", "\n", "u", "$1"), (1, "B2", " ", "c", "y", "d", "u", None), (1, None, "n", "c", "y", "d", "u", "2")]
    raw = spark.createDataFrame(rows, "batch_id long, product_id string, name string, category string, company string, description string, url string, price string")
    raw = raw.selectExpr("*", "'7' AS reviews_count", "'4.5 out of 5' AS avg_rating")
    apart, together = C.clean_listings(raw), C.clean_listings(raw, together=True)
    assert together.dtypes == apart.dtypes
    assert together.collect() == apart.collect()
    assert together.first()[1:6] == ("B1", "a b", "", "x", "")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_reference_sql(spark, folder):
    from shelfscope.operators.quarantine import QUARANTINE_INVALID_ROWS_SQL

    path = os.path.join(os.environ.get("TEST_DATA_DIR", ""), folder)
    got = [tuple(r) for r in jobs.quarantine_invalid_rows(spark, path).collect()]
    want = duck(path, QUARANTINE_INVALID_ROWS_SQL)
    assert same_rows(got, want) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_counts_match_reference_sql(spark, folder):
    from shelfscope.plans.load import LOAD_COUNTS_SQL

    path = os.path.join(os.environ.get("TEST_DATA_DIR", ""), folder)
    got = [tuple(r) for r in jobs.load_listing_batch(spark, path).collect()]
    want = duck(path, LOAD_COUNTS_SQL)
    assert same_rows(got, want) is None, (got, want)
