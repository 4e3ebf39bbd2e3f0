"""Each analytics and validation job against its reference SQL on DuckDB."""

from __future__ import annotations

import pytest
from shelfscope.plans import analytics as A
from shelfscope.plans import trends as T

# Statistics that go through floating point on both sides.
LOOSE = {"price_rating_fit", "catalog_report_figures", "category_correlation", "price_rating_trend", "overall_correlation", "catalog_profile", "category_price_boxplot", "correlation_summary"}


@pytest.mark.parametrize("name", ["category_price_rating", "price_rating_points", "company_insights"])
def test_shared_snapshot_join_gives_the_same_rows(spark, sf001, name):
    from shelfscope.sources.catalog import read_catalog

    catalog = read_catalog(spark, sf001)
    snaps = A.product_snapshots(catalog)
    fn = getattr(A, name)
    alone = [tuple(r) for r in fn(catalog).collect()]
    shared = [tuple(r) for r in (fn(catalog, snapshots=snaps) if name != "price_rating_points" else fn(catalog, snaps)).collect()]
    assert sorted(alone, key=str) == sorted(shared, key=str)
