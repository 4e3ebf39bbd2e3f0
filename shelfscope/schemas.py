"""Declared schemas of every table the jobs read or write.

Reading with a declared schema keeps a job's plan stable whatever the files
hold, and lets Parquet prune columns before anything is decoded.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(10, 2)
WIDE_PRICE = T.DecimalType(18, 2)
RATING = T.DecimalType(3, 2)

CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.LongType(), False),
        T.StructField("category_name", T.StringType(), False),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

COMPANIES = T.StructType(
    [
        T.StructField("company_id", T.LongType(), False),
        T.StructField("company_name", T.StringType(), False),
        T.StructField("company_industry", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("product_id", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("category_id", T.LongType(), True),
        T.StructField("company_id", T.LongType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("price", PRICE, True),
        T.StructField("url", T.StringType(), False),
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)

PRODUCT_METRICS = T.StructType(
    [
        T.StructField("metric_id", T.LongType(), False),
        T.StructField("product_id", T.StringType(), False),
        T.StructField("reviews_count", T.IntegerType(), True),
        T.StructField("avg_rating", RATING, True),
        T.StructField("is_featured", T.BooleanType(), True),
        T.StructField("snapshot_date", T.DateType(), False),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

CATALOG_TABLES = {
    "categories": CATEGORIES,
    "companies": COMPANIES,
    "products": PRODUCTS,
    "product_metrics": PRODUCT_METRICS,
}

CRAWL_TARGETS = T.StructType(
    [
        T.StructField("category_ord", T.IntegerType(), False),
        T.StructField("category", T.StringType(), False),
        T.StructField("base_url", T.StringType(), False),
    ]
)

LISTING_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType(), False),
        T.StructField("url", T.StringType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("status", T.IntegerType(), False),
        T.StructField("html", T.StringType(), True),
    ]
)

# Arrival order of a card within a crawl: run, category, page, position.
ARRIVAL_COLUMNS = ["batch_id", "run_date", "category_ord", "page_no", "card_idx"]

LISTING_TEXT_FIELDS = [
    "product_id",
    "name",
    "category",
    "company",
    "description",
    "price",
    "url",
    "reviews_count",
    "avg_rating",
]

RAW_LISTINGS = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("run_date", T.DateType(), False),
        T.StructField("category_ord", T.IntegerType(), False),
        T.StructField("page_no", T.IntegerType(), False),
        T.StructField("card_idx", T.IntegerType(), False),
        T.StructField("scraped_at", T.TimestampType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
    + [T.StructField(name, T.StringType(), True) for name in LISTING_TEXT_FIELDS]
)

CATALOG_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType(), False),
        T.StructField("entity", T.StringType(), False),
        T.StructField("op", T.StringType(), False),
        T.StructField("entity_key", T.StringType(), False),
        T.StructField("new_key", T.StringType(), True),
        T.StructField("changed_at", T.TimestampType(), False),
    ]
)
