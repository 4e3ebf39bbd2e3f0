"""Reading and writing the four catalog tables and the crawl inputs.

Tables live as ``<folder>/<name>.parquet``.  Every read declares its schema,
so a job's plan does not depend on what a file happens to hold, and Parquet
column pruning and filter pushdown start at the scan.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope import schemas
from shelfscope.sources.commits import read_commits

log = logging.getLogger(__name__)

# A load that leaves most snapshot dates alone writes this list instead of the whole
# table: each date with the folder that holds its snapshots.
SNAPSHOT_DATES = "product_metrics_dates"
SNAPSHOT_DATES_SCHEMA = "snapshot_date date, folder string"
SnapshotDates = dict[dt.date, str]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet table with a declared schema, in its column order.

    (A date-partitioned table would otherwise list its partition column last.)
    """
    try:
        return spark.read.schema(schema).parquet(table_path(folder, name)).select(*schema.fieldNames())
    except AnalysisException as error:
        dates = _listed_dates(spark, folder) if name == "product_metrics" and error.getCondition() == "PATH_NOT_FOUND" else {}
        if not dates:
            raise
    return _read_dates(spark, dates, schema)


def _listed_dates(spark: SparkSession, folder: str) -> SnapshotDates:
    listed = read_commits(spark, f"{folder.rstrip('/')}/{SNAPSHOT_DATES}", SNAPSHOT_DATES_SCHEMA, "snapshot_date")
    return {row["snapshot_date"]: row["folder"] for row in listed}


def _read_dates(spark: SparkSession, dates: SnapshotDates, schema: T.StructType) -> DataFrame:
    """The snapshots of each date from its folder; other dates in a folder are outdated."""
    parts = [
        spark.read.schema(schema).parquet(folder).where(F.col("snapshot_date").isin([d for d, f in dates.items() if f == folder]))
        for folder in dict.fromkeys(dates.values())
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.select(*schema.fieldNames())


def snapshot_dates(spark: SparkSession, folder: str) -> SnapshotDates:
    """Each snapshot date of a written catalog with the folder that holds it.

    Empty if some snapshots have no date, as no list of dates would name them.
    """
    listed = _listed_dates(spark, folder)
    if listed:
        return listed
    path = table_path(folder, "product_metrics")
    found = spark.read.schema(schemas.PRODUCT_METRICS).parquet(path).select("snapshot_date").distinct().collect()
    dates = {row["snapshot_date"]: path for row in found}
    return {} if None in dates else dates


def write_changed_dates(df: DataFrame, folder: str, kept: SnapshotDates, changed: list[dt.date]) -> None:
    """Write the snapshots of the ``changed`` dates; those ``kept`` stay in the files that hold them."""
    path = f"{folder.rstrip('/')}/product_metrics_changed.parquet"
    _write_by_date(df, path)
    dates = kept | dict.fromkeys(changed, path)
    listed = df.sparkSession.createDataFrame(sorted(dates.items()), SNAPSHOT_DATES_SCHEMA)
    listed.coalesce(1).write.mode("errorifexists").json(f"{folder.rstrip('/')}/{SNAPSHOT_DATES}")


def _write_by_date(df: DataFrame, path: str) -> None:
    laid_out = df.hint("rebalance", "snapshot_date").sortWithinPartitions("snapshot_date", "product_id")
    laid_out.write.mode("errorifexists").partitionBy("snapshot_date").parquet(path)


def read_table_or_empty(
    spark: SparkSession, folder: str, name: str, schema: T.StructType
) -> tuple[DataFrame, bool]:
    """Read a table; a missing or unreadable one comes back empty.

    Returns the DataFrame and whether the table was readable, so validation
    can count a missing table as zero rows instead of failing the job.
    """
    try:
        df = read_table(spark, folder, name, schema)
        df.count()  # reads every footer, so missing and damaged files are caught here
        return df, True
    except Exception as exc:  # absent paths and damaged files fail in different ways
        log.warning("table %s in %s is unreadable: %s", name, folder, exc)
        return spark.createDataFrame([], schema), False


@dataclass(frozen=True)
class Catalog:
    """The four stored catalog tables.

    ``folder`` is set for tables that a published load wrote.  They are never changed
    in place, so later loads may go on using their files.
    """

    categories: DataFrame
    companies: DataFrame
    products: DataFrame
    product_metrics: DataFrame
    folder: str | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {
            "categories": self.categories,
            "companies": self.companies,
            "products": self.products,
            "product_metrics": self.product_metrics,
        }


def read_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Read the four catalog tables of a folder with their declared schemas."""
    return Catalog(
        **{name: read_table(spark, folder, name, schema) for name, schema in schemas.CATALOG_TABLES.items()}
    )


def read_catalog_lenient(spark: SparkSession, folder: str) -> tuple[Catalog, dict[str, bool]]:
    """Like :func:`read_catalog`, but a missing table comes back empty."""
    found: dict[str, DataFrame] = {}
    readable: dict[str, bool] = {}
    for name, schema in schemas.CATALOG_TABLES.items():
        found[name], readable[name] = read_table_or_empty(spark, folder, name, schema)
    return Catalog(**found), readable


def read_raw_listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_listings", schemas.RAW_LISTINGS)


def read_crawl_targets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_targets", schemas.CRAWL_TARGETS)


def read_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_pages", schemas.LISTING_PAGES)


def read_catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_changes", schemas.CATALOG_CHANGES)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write one catalog table into ``folder`` and read it back.

    Metric snapshots are partitioned by ``snapshot_date`` (so date filters
    prune files) after a rebalance on that column: one writer per date
    instead of one file per task and date, while adaptive execution still
    splits a large date.  Products and snapshots are sorted by key inside
    each file, so Parquet min/max statistics prune key lookups.  Reading the table back cuts the lineage, so later
    steps plan against a file, not against the whole load.
    """
    path = table_path(folder, name)
    if name == "product_metrics":
        _write_by_date(df, path)
    elif name == "products":
        # Files sorted by key keep tight min/max statistics, so key lookups skip files.
        df.sortWithinPartitions("product_id").write.mode("errorifexists").parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    schema = schemas.CATALOG_TABLES[name]
    return df.sparkSession.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_catalog(catalog: Catalog, folder: str) -> str:
    """Write the four tables into a new folder and return it.

    Categories, companies, products, then metrics (partitioned by
    ``snapshot_date`` so date filters prune files).  The folder must be new:
    a load never overwrites the folder its input came from, and readers switch
    to the new folder only once all four writes have succeeded.
    """
    catalog.categories.write.mode("errorifexists").parquet(table_path(folder, "categories"))
    catalog.companies.write.mode("errorifexists").parquet(table_path(folder, "companies"))
    catalog.products.write.mode("errorifexists").parquet(table_path(folder, "products"))
    # Rebalance on the partition column: one writer per date instead of one
    # file per (task, date), while adaptive execution still splits a large date.
    (
        catalog.product_metrics.hint("rebalance", "snapshot_date")
        .write.mode("errorifexists")
        .partitionBy("snapshot_date")
        .parquet(table_path(folder, "product_metrics"))
    )
    return folder
