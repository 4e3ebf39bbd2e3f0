"""Repairing a damaged catalog so that its keys hold again.

Repairs depend on each other.  Of rows that share a product id one survives;
links are judged on the survivors; snapshots are judged by the products that are left,
and only then does one snapshot per product and day survive.  The list of repairs is
written first, and the repaired tables are the stored ones with that list applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.keys import fold
from shelfscope.sources.catalog import Catalog, read_catalog, write_catalog

REPAIR_COLUMNS = ["table", "row_id", "problem", "kept_id"]


def _repair(table: str, row_id: str, problem: str, kept_id: Column | None = None) -> list[Column]:
    kept = F.lit(None) if kept_id is None else kept_id
    return [F.lit(table).alias("table"), F.col(row_id).alias("row_id"), F.lit(problem).alias("problem"), kept.cast("bigint").alias("kept_id")]


def _duplicates(rows: DataFrame, keys: list[str], id_col: str, latest: str) -> DataFrame:
    """``id_col`` of each row but the latest of its key, with the latest's as ``_kept``.

    Only keys that occur more than once are joined back.
    """
    kept = rows.groupBy(*keys).agg(F.max(F.struct(latest, id_col)).alias("_last"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    again = rows.select(*keys, id_col).join(kept.select(*keys, F.col(f"_last.{id_col}").alias("_kept")), keys)
    return again.where(F.col(id_col) != F.col("_kept")).select(id_col, "_kept")


def _unknown_links(products: DataFrame, dimension: DataFrame, id_col: str, problem: str) -> DataFrame:
    """Products whose link leads nowhere; the distinct links are checked first."""
    lost = products.select(id_col).where(F.col(id_col).isNotNull()).distinct().join(dimension.select(id_col), id_col, "left_anti")
    return products.join(lost, id_col, "left_semi").select(*_repair("products", "id", problem))


def catalog_repairs(catalog: Catalog) -> DataFrame:
    """One row per repair: ``table``, ``row_id``, ``problem`` and ``kept_id``."""
    keyed = catalog.products.select("id", "category_id", "company_id", "updated_at", fold("product_id").alias("_key"))
    doubles = _duplicates(keyed, ["_key"], "id", "updated_at")
    left = keyed.join(doubles, "id", "left_anti")
    snapshots = catalog.product_metrics.select("metric_id", "snapshot_date", "created_at", fold("product_id").alias("_key"))
    orphans = snapshots.join(keyed.select("_key"), "_key", "left_anti")
    again = _duplicates(snapshots.join(keyed.select("_key"), "_key", "left_semi"), ["_key", "snapshot_date"], "metric_id", "created_at")
    return (
        doubles.select(*_repair("products", "id", "duplicate_product", F.col("_kept")))
        .unionByName(_unknown_links(left, catalog.categories, "category_id", "unknown_category"))
        .unionByName(_unknown_links(left, catalog.companies, "company_id", "unknown_company"))
        .unionByName(orphans.select(*_repair("product_metrics", "metric_id", "unknown_product")))
        .unionByName(again.select(*_repair("product_metrics", "metric_id", "duplicate_snapshot", F.col("_kept"))))
    )


def apply_repairs(catalog: Catalog, repairs: DataFrame) -> Catalog:
    """The catalog without the removed rows and with lost links emptied."""

    def of(table: str, *problems: str) -> DataFrame:
        return repairs.where((F.col("table") == table) & F.col("problem").isin(*problems)).select("row_id")

    products = catalog.products
    products = products.join(of("products", "duplicate_product"), F.col("id") == F.col("row_id"), "left_anti")
    for link, problem in (("category_id", "unknown_category"), ("company_id", "unknown_company")):
        lost = of("products", problem)
        products = products.join(lost, F.col("id") == F.col("row_id"), "left").withColumn(link, F.when(F.col("row_id").isNull(), F.col(link))).drop("row_id")
    removed = of("product_metrics", "unknown_product", "duplicate_snapshot")
    metrics = catalog.product_metrics.join(removed, F.col("metric_id") == F.col("row_id"), "left_anti")
    return Catalog(catalog.categories, catalog.companies, products.select(catalog.products.columns), metrics.select(catalog.product_metrics.columns))


@dataclass(frozen=True)
class Repaired:
    folder: str
    catalog: Catalog
    repairs: DataFrame


def repair_catalog(spark: SparkSession, stored: Catalog, folder: str) -> Repaired:
    """Write the list of repairs and the repaired tables to a new folder.

    The stored tables are only read, so a repair that stops on the way changes nothing.
    """
    path = f"{folder}/repairs.parquet"
    catalog_repairs(stored).write.mode("errorifexists").parquet(path)
    repairs = spark.read.parquet(path)
    write_catalog(apply_repairs(stored, repairs), folder)
    return Repaired(folder, read_catalog(spark, folder), repairs)


# DuckDB statement over the catalog tables stating the repairs.
REPAIR_CATALOG_SQL = """
WITH p AS (
  SELECT *, first_value(id) OVER (PARTITION BY lower(strip_accents(product_id)) ORDER BY updated_at DESC, id DESC) AS keeper FROM products),
m AS (
  SELECT *, first_value(metric_id) OVER (
    PARTITION BY lower(strip_accents(product_id)), snapshot_date ORDER BY created_at DESC, metric_id DESC) AS keeper,
    lower(strip_accents(product_id)) IN (SELECT lower(strip_accents(product_id)) FROM products) AS known
  FROM product_metrics)
SELECT 'products' AS "table", id AS row_id, 'duplicate_product' AS problem, keeper AS kept_id FROM p WHERE id <> keeper
UNION ALL
SELECT 'products', id, 'unknown_category', NULL FROM p WHERE id = keeper AND category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories)
UNION ALL
SELECT 'products', id, 'unknown_company', NULL FROM p WHERE id = keeper AND company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM companies)
UNION ALL
SELECT 'product_metrics', metric_id, 'unknown_product', NULL FROM m WHERE NOT known
UNION ALL
SELECT 'product_metrics', metric_id, 'duplicate_snapshot', keeper FROM m WHERE known AND metric_id <> keeper
"""
