"""Merging companies that are one brand with words too many.

Company names are cut from listing titles, so ``Acme Heavy Duty`` arises beside
``Acme``.  A company goes to another one if its name begins with the whole name of that
one and goes on, and if that one has at least as many products.  Each name is
joined by its own beginnings, so names are never compared pair by pair.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.keys import fold
from shelfscope.functions.text import normalize_text
from shelfscope.sources.catalog import Catalog, read_catalog, write_catalog


def merged_companies(catalog: Catalog) -> DataFrame:
    """One row per company that goes to another: its products, and the brand.

    Of several possible brands the one with the fewest words is taken (ties: the lowest id).
    That one has no brand itself, or the company would go there too.
    """
    owned = catalog.products.where("company_id is not null").groupBy("company_id").agg(F.count(F.lit(1)).alias("product_count"))
    words = F.filter(F.split(fold(normalize_text("company_name")), " "), lambda w: w != "")
    named = catalog.companies.select("company_id", "company_name", words.alias("words")).where(F.size("words") > 0)
    named = named.join(owned, "company_id", "left").select("*", F.coalesce("product_count", F.lit(0)).alias("n")).drop("product_count")

    shorter = F.sequence(F.lit(1), F.size("words") - 1)
    begins = named.where(F.size("words") > 1).select("company_id", "company_name", "n", "words", F.explode(shorter).alias("length"))
    begins = begins.select("company_id", "company_name", "n", F.array_join(F.slice("words", F.lit(1), F.col("length")), " ").alias("brand"))
    brands = named.select(
        F.array_join("words", " ").alias("brand"), F.size("words").alias("length"), F.col("company_id").alias("brand_id"), F.col("company_name").alias("brand_name"), F.col("n").alias("brand_n")
    )
    chosen = F.min(F.struct("length", "brand_id", "brand_name")).alias("chosen")
    return (
        begins.join(brands, "brand")
        .where("brand_n >= n")
        .groupBy("company_id", "company_name", F.col("n").alias("product_count"))
        .agg(chosen)
        .select("company_id", "company_name", "product_count", "chosen.brand_id", "chosen.brand_name")
    )


@dataclass(frozen=True)
class Unified:
    folder: str
    catalog: Catalog
    merged: DataFrame


def unify_companies(spark: SparkSession, stored: Catalog, folder: str) -> Unified:
    """Write the merged companies and the tables without them to a new folder."""
    path = f"{folder}/merged_companies.parquet"
    merged_companies(stored).write.mode("errorifexists").parquet(path)
    merged = spark.read.parquet(path)
    moves = merged.select("company_id", "brand_id")
    companies = stored.companies.join(moves, "company_id", "left_anti").select(stored.companies.columns)
    products = stored.products.join(moves, "company_id", "left").withColumn("company_id", F.coalesce("brand_id", "company_id"))
    write_catalog(Catalog(stored.categories, companies, products.select(stored.products.columns), stored.product_metrics), folder)
    return Unified(folder, read_catalog(spark, folder), merged)
