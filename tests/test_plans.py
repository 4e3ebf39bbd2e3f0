"""Plan shape: filters reach the scan, and Python runs only where it must."""

from __future__ import annotations

import pytest

from shelfscope import jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "category_price_rating",
        "category_median_price",
        "company_insights",
        "price_rating_points",
        "category_correlation",
        "validation_status",
        "clean_listings",
        "quarantine_invalid_rows",
    ],
)
def test_no_python_stage(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_extraction_has_one_python_stage(spark, sf001):
    plan = plan_of(jobs.extract_listings(spark, sf001))
    assert plan.count("MapInArrow") == 1


def test_price_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_of(jobs.price_rating_points(spark, sf001))
    products_scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "products.parquet" in line]
    assert products_scan, plan
    scan = products_scan[0]
    assert "GreaterThan(price,0.00)" in scan
    read_schema = scan.split("ReadSchema: ")[1]
    assert "url" not in read_schema and "description" not in read_schema


def test_metric_snapshot_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.missing_ratings(spark, sf001))
    scan = [line for line in plan.splitlines() if "product_metrics.parquet" in line][0]
    assert "ReadSchema: struct<avg_rating:decimal(3,2)>" in scan
