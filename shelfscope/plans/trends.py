"""Products over time, and companies within categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.functions.keys import fold
from shelfscope.operators.quantiles import exact_median
from shelfscope.plans.analytics import exact_mean, rounded
from shelfscope.sources.catalog import Catalog


def counted_snapshots(metrics: DataFrame) -> DataFrame:
    """The snapshot that counts for each product key (``_key``) and date.

    Of repeated ones that is the latest created, then the one with the greatest id.
    """
    row = F.struct("created_at", "metric_id", "product_id", "reviews_count", "avg_rating")
    return metrics.groupBy(fold("product_id").alias("_key"), "snapshot_date").agg(F.max(row).alias("_row")).select("_key", "snapshot_date", "_row.*")


def metric_changes(catalog: Catalog) -> DataFrame:
    """Each snapshot with the change in reviews and rating since the one before."""
    before = Window.partitionBy("_key").orderBy("snapshot_date")
    return counted_snapshots(catalog.product_metrics).select(
        "metric_id",
        "product_id",
        "snapshot_date",
        "reviews_count",
        "avg_rating",
        F.lag("snapshot_date").over(before).alias("previous_date"),
        (F.col("reviews_count").cast("long") - F.lag("reviews_count").over(before)).alias("reviews_change"),
        (F.col("avg_rating") - F.lag("avg_rating").over(before)).cast("decimal(4,2)").alias("rating_change"),
    )


def category_metric_trends(catalog: Catalog) -> DataFrame:
    """Per snapshot date and category the reviews and ratings of all products measured so far.

    Each product counts with its latest snapshot.  A snapshot is taken as the change
    against the one before, so a date adds up what changed since the date before it and no
    product is carried through the days on which nobody measured it.
    """
    before = Window.partitionBy("_key").orderBy("snapshot_date")
    known = F.lag("snapshot_date").over(before).isNotNull()
    figures = {
        "measured_products": F.lit(1),
        "total_reviews": F.coalesce(F.col("reviews_count").cast("long"), F.lit(0)),
        "rated_products": F.col("avg_rating").isNotNull().cast("int"),
        "ratings": F.coalesce(F.col("avg_rating"), F.lit(0).cast("decimal(3,2)")),
    }
    now = counted_snapshots(catalog.product_metrics).select("_key", "snapshot_date", *[value.alias(name) for name, value in figures.items()])
    changes = now.select("_key", "snapshot_date", *[(F.col(c) - F.when(known, F.lag(c).over(before)).otherwise(0)).alias(c) for c in figures])

    products = catalog.products.select(fold("product_id").alias("_key"), "category_id").where("category_id is not null")
    by_day = changes.join(products, "_key").groupBy("snapshot_date", "category_id").agg(*[F.sum(c).alias(c) for c in figures])
    # A row for each date from a category's first one on: few dates, few categories.
    dates = catalog.product_metrics.agg(F.collect_set("snapshot_date")).scalar()
    first = by_day.groupBy("category_id").agg(F.min("snapshot_date").alias("first"))
    begun = first.select("category_id", "first", F.explode(dates).alias("snapshot_date")).where("snapshot_date >= first")
    so_far = Window.partitionBy("category_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = begun.join(by_day, ["category_id", "snapshot_date"], "left").select("snapshot_date", "category_id", *[F.sum(c).over(so_far).alias(c) for c in figures])
    mean = F.when(F.col("rated_products") > 0, F.col("ratings").cast("double") / F.col("rated_products")).alias("avg_rating")
    return totals.join(catalog.categories.select("category_id", "category_name"), "category_id").select(
        "snapshot_date", "category_id", "category_name", "measured_products", "total_reviews", "rated_products", mean
    )


def company_share_by_category(catalog: Catalog) -> DataFrame:
    """Each company's share of the products in each category."""
    pairs = catalog.products.where(F.col("category_id").isNotNull()).groupBy("category_id", "company_id").agg(F.count(F.lit(1)).alias("product_count"))
    whole = pairs.groupBy("category_id").agg(F.sum("product_count").alias("category_products"))
    return (
        pairs.join(whole, "category_id")
        .join(catalog.categories.select("category_id", "category_name"), "category_id")
        .join(catalog.companies.select("company_id", "company_name"), "company_id")
        .select(
            "category_id",
            "category_name",
            "company_id",
            "company_name",
            "product_count",
            "category_products",
            (100.0 * F.col("product_count") / F.col("category_products")).alias("share_pct"),
        )
    )


def category_price_rating_by_day(catalog: Catalog, min_rows: int = 5) -> DataFrame:
    """The price/rating analysis per snapshot date; a product counts once a day."""
    priced = catalog.products.where((F.col("price") > 0) & F.col("category_id").isNotNull()).select("category_id", "price", fold("product_id").alias("_key"))
    rows = priced.join(counted_snapshots(catalog.product_metrics), "_key")
    by = ["snapshot_date", "category_id"]
    figures = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("product_count"),
        rounded(exact_mean("price"), 2).alias("avg_price"),
        rounded(F.stddev_pop("price"), 2).alias("std_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        rounded(exact_mean("avg_rating"), 2).alias("avg_rating"),
        rounded(F.avg("reviews_count"), 0).alias("avg_reviews"),
    )
    median = exact_median(rows.select(*by, "price"), by, "price", "median_price", as_double=False)
    return (
        figures.where(F.col("product_count") >= min_rows)
        .join(median.select(*by, rounded(F.col("median_price"), 2).alias("median_price")), by)
        .join(catalog.categories.select("category_id", "category_name"), "category_id")
        .select(*by, "category_name", *[c for c in figures.columns if c not in by], "median_price")
    )


# DuckDB statements over the catalog tables that state the same results.
METRIC_CHANGES_SQL = """
WITH counted AS (
  SELECT lower(strip_accents(product_id)) AS k, * FROM product_metrics
  QUALIFY row_number() OVER (PARTITION BY lower(strip_accents(product_id)), snapshot_date ORDER BY created_at DESC, metric_id DESC) = 1)
SELECT metric_id, product_id, snapshot_date, reviews_count, avg_rating, lag(snapshot_date) OVER w AS previous_date,
       CAST(reviews_count AS BIGINT) - lag(reviews_count) OVER w AS reviews_change,
       CAST(avg_rating - lag(avg_rating) OVER w AS DECIMAL(4, 2)) AS rating_change
FROM counted WINDOW w AS (PARTITION BY k ORDER BY snapshot_date)
"""

COMPANY_SHARE_BY_CATEGORY_SQL = """
SELECT p.category_id, category_name, p.company_id, company_name, count(*) AS product_count, any_value(n) AS category_products,
       100.0 * count(*) / any_value(n) AS share_pct
FROM products p JOIN (SELECT category_id, count(*) AS n FROM products GROUP BY 1) USING (category_id)
JOIN categories USING (category_id) JOIN companies ON companies.company_id = p.company_id
GROUP BY ALL
"""

CATEGORY_PRICE_RATING_BY_DAY_SQL = """
WITH counted AS (
  SELECT lower(strip_accents(product_id)) AS k, * FROM product_metrics
  QUALIFY row_number() OVER (PARTITION BY lower(strip_accents(product_id)), snapshot_date ORDER BY created_at DESC, metric_id DESC) = 1)
SELECT snapshot_date, category_id, category_name, count(*) AS product_count,
       round(CAST(sum(price) AS DECIMAL(28, 10)) / count(*), 2)::DOUBLE AS avg_price, round(stddev_pop(price), 2) AS std_price,
       min(price) AS min_price, max(price) AS max_price,
       round(CAST(CAST(sum(avg_rating) AS DOUBLE) / count(avg_rating) AS DECIMAL(18, 10)), 2)::DOUBLE AS avg_rating, round(avg(reviews_count), 0) AS avg_reviews,
       round(CAST(median(CAST(price AS DOUBLE)) AS DECIMAL(18, 6)), 2)::DOUBLE AS median_price
FROM products p JOIN counted c ON c.k = lower(strip_accents(p.product_id)) JOIN categories USING (category_id)
WHERE price > 0 GROUP BY ALL HAVING count(*) >= 5
"""


# DuckDB statement over the catalog tables stating what category_metric_trends returns.
CATEGORY_METRIC_TRENDS_SQL = """
WITH counted AS (
  SELECT lower(strip_accents(product_id)) AS key, snapshot_date, reviews_count, avg_rating FROM product_metrics
  QUALIFY row_number() OVER (PARTITION BY lower(strip_accents(product_id)), snapshot_date ORDER BY created_at DESC, metric_id DESC) = 1),
latest AS (
  SELECT d.snapshot_date AS day, c.* FROM (SELECT DISTINCT snapshot_date FROM product_metrics) d JOIN counted c ON c.snapshot_date <= d.snapshot_date
  QUALIFY row_number() OVER (PARTITION BY d.snapshot_date, c.key ORDER BY c.snapshot_date DESC) = 1)
SELECT l.day AS snapshot_date, c.category_id, c.category_name, count(*) AS measured_products,
       CAST(sum(coalesce(l.reviews_count, 0)) AS BIGINT) AS total_reviews, count(l.avg_rating) AS rated_products, avg(CAST(l.avg_rating AS DOUBLE)) AS avg_rating
FROM latest l JOIN products p ON lower(strip_accents(p.product_id)) = l.key JOIN categories c ON c.category_id = p.category_id
GROUP BY ALL
"""
