"""One load of cleaned listings into the four catalog tables.

Clean, check, upsert categories and companies, resolve their ids, upsert
products, then metric snapshots; write all four tables to a new folder and
mark it committed last.  A failed load leaves the previous folder as it was,
which stands in for a rolled-back transaction.

The cleaned batch feeds six derived tables, so it is written once to the
load folder (``staging/clean_listings``) and read back: lineage is cut, a lost
executor recomputes from that file instead of re-parsing the raw text, and
the file doubles as the record of what the load saw.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Protocol, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import schemas
from shelfscope.operators.clean import clean_listings, filter_required_fields
from shelfscope.operators.dimensions import upsert_dimension
from shelfscope.operators.ids import max_id
from shelfscope.operators.quarantine import (
    CATEGORY_NAME_MAX,
    COMPANY_NAME_MAX,
    refusal_flags,
    rejects_of,
    unknown_product_keys,
    with_unknown_flag,
)
from shelfscope.operators.upsert import metric_winners, product_winners, upsert_metric_snapshots, upsert_products
from shelfscope.functions.keys import fold
from shelfscope.sources.catalog import Catalog, read_catalog, snapshot_dates, table_path, write_changed_dates, write_table
from shelfscope.sources.commits import read_commits

log = logging.getLogger(__name__)

LISTING_ORDER = ["run_date", "category_ord", "page_no", "card_idx", "batch_id"]
METRIC_ORDER = ["category_ord", "page_no", "card_idx", "batch_id"]
COMMIT_MARKER = "_load_commit"
# Snapshot dates are read from at most this many folders before they are put together again.
MOST_FOLDERS = 16
PUBLISHED = "published"
PUBLISHED_SCHEMA = "seq bigint, folder string"


@dataclass(frozen=True)
class LoadResult:
    folder: str
    catalog: Catalog
    counts: DataFrame
    rejects: DataFrame


def default_load_ts(raw: DataFrame) -> Column:
    """Midnight UTC of the batch's last run date, so reruns are repeatable."""
    return raw.agg(F.max("run_date")).scalar().cast("timestamp")


def stage_clean(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """Write the cleaned batch into the load folder and read it back."""
    path = f"{folder}/staging/clean_listings.parquet"
    clean_listings(raw, together=True).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def incomplete_rows(raw: DataFrame) -> DataFrame:
    """Rejects for the listings that cleaning drops, with the missing field.

    They reach no table, so their target is NULL.
    """
    return filter_required_fields(raw).select(
        "batch_id", "run_date", "category_ord", "page_no", "card_idx", "product_id",
        F.lit(None).cast("string").alias("target"), "reason",
    )


def _mark_committed(spark: SparkSession, folder: str, info: dict) -> None:
    spark.createDataFrame([(json.dumps(info, default=str),)], "info string").coalesce(1).write.mode(
        "errorifexists"
    ).json(f"{folder}/{COMMIT_MARKER}")


def load_batch(
    spark: SparkSession,
    stored: Catalog,
    raw: DataFrame,
    folder: str,
    load_ts: Column | None = None,
    info: dict | None = None,
    metric_order: list[str] | None = None,
) -> LoadResult:
    """Load raw listings (one or many crawl runs) into a new catalog folder.

    ``raw`` needs the arrival columns and the nine listing texts; each row's
    snapshot date is its ``run_date``.  Returns the written tables, the
    per-table counts and the rejects with reasons.
    """
    ts = (load_ts if load_ts is not None else default_load_ts(raw)).cast("timestamp")
    ts_value = spark.range(1).select(ts.alias("ts")).first()["ts"]
    ts = F.lit(ts_value).cast("timestamp")

    clean = stage_clean(spark, raw, folder)

    # Each table is written to its final place in dependency order and read
    # back, so every step plans against files: dimensions, then the product
    # winners and products, then the snapshot winners and snapshots.
    categories = write_table(
        upsert_dimension(
            stored.categories, clean, "category", "category_id", "category_name", CATEGORY_NAME_MAX, ts, LISTING_ORDER
        ).select(*schemas.CATEGORIES.fieldNames()),
        folder,
        "categories",
    )
    companies = write_table(
        upsert_dimension(
            stored.companies, clean, "company", "company_id", "company_name", COMPANY_NAME_MAX, ts, LISTING_ORDER
        ).select(*schemas.COMPANIES.fieldNames()),
        folder,
        "companies",
    )
    p_winners = _stage(spark, product_winners(clean, categories, companies, LISTING_ORDER), folder, "product_winners")
    products = write_table(
        upsert_products(stored.products, clean, categories, companies, ts, LISTING_ORDER, winners=p_winners).select(
            *schemas.PRODUCTS.fieldNames()
        ),
        folder,
        "products",
    )
    order = metric_order or METRIC_ORDER
    m_winners = _stage(spark, metric_winners(clean, products, order), folder, "metric_winners")
    _write_snapshots(spark, stored, clean, products, m_winners, ts, order, folder)

    # Written first: their size is then known, and while they are few no listing has to move.
    known = products.select(fold("product_id").alias("_key"))
    checked = with_unknown_flag(clean, _stage(spark, unknown_product_keys(clean, known), folder, "unknown_products"))
    rejects = rejects_of(checked).unionByName(incomplete_rows(raw))
    rejects.write.mode("errorifexists").parquet(f"{folder}/rejects.parquet")

    written = read_catalog(spark, folder)
    counts = _load_counts(spark, stored, written, refusal_flags(checked), p_winners, m_winners)
    counts.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/load_counts.parquet")
    _mark_committed(spark, folder, {**(info or {}), "load_ts": ts_value})
    counts = spark.read.parquet(f"{folder}/load_counts.parquet")
    for row in counts.collect():
        log.info("load %s: %s", row["table"], row.asDict())
    return LoadResult(
        folder=folder,
        catalog=written,
        counts=counts,
        rejects=spark.read.parquet(f"{folder}/rejects.parquet"),
    )


def _write_snapshots(
    spark: SparkSession, stored: Catalog, clean: DataFrame, products: DataFrame, winners: DataFrame, ts: Column, order: list[str], folder: str
) -> None:
    """Write the snapshots after the load, only those of the dates in the batch if a load wrote the others.

    Once the dates lie in many folders they are all written anew.
    """
    columns = schemas.PRODUCT_METRICS.fieldNames()
    changed = [row["snapshot_date"] for row in winners.select("snapshot_date").distinct().collect()]
    dates = snapshot_dates(spark, stored.folder) if stored.folder and None not in changed else {}
    kept = {day: place for day, place in dates.items() if day not in changed}
    if not kept or len(set(kept.values())) >= MOST_FOLDERS:
        rows = upsert_metric_snapshots(stored.product_metrics, clean, products, ts, order, winners=winners)
        write_table(rows.select(columns), folder, "product_metrics")
        return
    touched = stored.product_metrics.where(F.col("snapshot_date").isin(changed))
    last_id = max_id(stored.product_metrics, "metric_id")
    rows = upsert_metric_snapshots(touched, clean, products, ts, order, winners=winners, last_id=last_id)
    write_changed_dates(rows.select(columns), folder, kept, changed)


def live_catalog(spark: SparkSession, store: str, initial: Catalog) -> Catalog:
    """The tables of the last load published in ``store``, or ``initial``."""
    published = read_commits(spark, f"{store}/{PUBLISHED}", PUBLISHED_SCHEMA, "seq")
    return _published(spark, published[-1]["folder"]) if published else initial


def _published(spark: SparkSession, folder: str) -> Catalog:
    return replace(read_catalog(spark, folder), folder=folder)


class Written(Protocol):
    """A result that left the four tables in a folder of its own."""

    folder: str


Result = TypeVar("Result", bound=Written)


def publish(spark: SparkSession, store: str, initial: Catalog, load: Callable[[Catalog, str], Result | None]) -> Result | None:
    """Run ``load`` on the live tables of ``store``, then make its result live.

    ``load`` takes those tables and a new folder to write to.  The record that makes a
    folder live is written last, so a load that stops on the way leaves the tables
    before it live, and so does one that returns None because it had nothing to load.
    Of two loads that started from the same tables only the first can be published;
    the other one fails.
    """
    published = read_commits(spark, f"{store}/{PUBLISHED}", PUBLISHED_SCHEMA, "seq")
    stored = _published(spark, published[-1]["folder"]) if published else initial
    result = load(stored, f"{store}/loads/load-{uuid.uuid4().hex[:12]}")
    if result is None:
        return None
    seq = published[-1]["seq"] + 1 if published else 0
    record = spark.createDataFrame([(seq, result.folder)], PUBLISHED_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").json(f"{store}/{PUBLISHED}/load-{seq:08d}")
    return result


def load_and_publish(
    spark: SparkSession, store: str, initial: Catalog, raw: DataFrame, load_ts: Column | None = None
) -> LoadResult:
    """Load raw listings on top of the live tables of ``store`` and publish the result."""
    return publish(spark, store, initial, lambda stored, folder: load_batch(spark, stored, raw, folder, load_ts))


def _stage(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write an intermediate of the load under ``staging`` and read it back."""
    path = f"{folder}/staging/{name}.parquet"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _load_counts(
    spark: SparkSession,
    stored: Catalog,
    written: Catalog,
    flagged: DataFrame,
    product_winners: DataFrame,
    metric_winners: DataFrame,
) -> DataFrame:
    """rows_before, inserted, updated, rejected and rows_after per table.

    Updated rows are the stored rows whose key has a winner in the batch.
    A handful of one-row aggregates are brought to the driver; nothing
    row-level is.
    """
    names = list(stored.tables())

    def table_sizes(catalog: Catalog) -> dict[str, int]:
        parts = [df.select(F.lit(n).alias("t")) for n, df in catalog.tables().items()]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        return {r["t"]: int(r["n"]) for r in union.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}

    before, after = table_sizes(stored), table_sizes(written)
    refused = flagged.agg(
        *[F.count_if(f"{flag}_refused").alias(n) for n, flag in zip(names, ["category", "company", "product", "metric"])]
    ).first()
    p_keys = product_winners.select("_key")
    m_keys = metric_winners.select("_key", "snapshot_date")
    touched_products = stored.products.select(fold("product_id").alias("_key")).join(p_keys, "_key", "left_semi")
    touched_metrics = stored.product_metrics.select(fold("product_id").alias("_key"), "snapshot_date").join(
        m_keys, ["_key", "snapshot_date"], "left_semi"
    )
    updated = {
        "products": touched_products.count(),
        "product_metrics": touched_metrics.count(),
    }
    rows = [
        (n, before.get(n, 0), after.get(n, 0) - before.get(n, 0), updated.get(n, 0), int(refused[n]), after.get(n, 0))
        for n in names
    ]
    return spark.createDataFrame(
        rows, "table string, rows_before bigint, inserted bigint, updated bigint, rejected bigint, rows_after bigint"
    )


def read_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "load_counts"))


def _load_counts_sql() -> str:
    from shelfscope.operators.clean import CLEAN_LISTINGS_SQL
    from shelfscope.operators.quarantine import (
        PRICE_LIMIT,
        PRODUCT_ID_MAX,
        PRODUCT_NAME_MAX,
        REVIEWS_MAX,
        URL_MAX,
    )

    k = "lower(strip_accents({}))"
    product_ok = (
        f"length(product_id) <= {PRODUCT_ID_MAX} AND length(name) <= {PRODUCT_NAME_MAX} "
        f"AND length(url) <= {URL_MAX} AND (price IS NULL OR price < {PRICE_LIMIT})"
    )
    metric_ok = f"length(product_id) <= {PRODUCT_ID_MAX} AND reviews_count <= {REVIEWS_MAX}"

    def dimension(table: str, value: str, name_col: str, max_len: int) -> str:
        return f"""
SELECT '{table}' AS "table",
       (SELECT count(*) FROM {table}) AS rows_before,
       (SELECT count(DISTINCT {k.format(value)}) FROM c
        WHERE {value} <> '' AND length({value}) <= {max_len}
          AND {k.format(value)} NOT IN (SELECT {k.format(name_col)} FROM {table})) AS inserted,
       0 AS updated,
       (SELECT count(*) FROM c WHERE length({value}) > {max_len}) AS rejected"""

    return f"""
WITH c AS ({CLEAN_LISTINGS_SQL}),
valid AS (SELECT DISTINCT {k.format("product_id")} AS key FROM c WHERE {product_ok}),
known AS (SELECT {k.format("product_id")} AS key FROM products UNION SELECT key FROM valid),
snap AS (SELECT DISTINCT {k.format("product_id")} AS key, run_date AS snapshot_date FROM c
         WHERE {metric_ok} AND {k.format("product_id")} IN (SELECT key FROM known)),
counts AS (
{dimension("categories", "category", "category_name", CATEGORY_NAME_MAX)}
UNION ALL
{dimension("companies", "company", "company_name", COMPANY_NAME_MAX)}
UNION ALL
SELECT 'products', (SELECT count(*) FROM products),
       (SELECT count(*) FROM valid WHERE key NOT IN (SELECT {k.format("product_id")} FROM products)),
       (SELECT count(*) FROM products WHERE {k.format("product_id")} IN (SELECT key FROM valid)),
       (SELECT count(*) FROM c WHERE NOT ({product_ok}))
UNION ALL
SELECT 'product_metrics', (SELECT count(*) FROM product_metrics),
       (SELECT count(*) FROM snap s WHERE NOT EXISTS (
          SELECT 1 FROM product_metrics m WHERE {k.format("m.product_id")} = s.key AND m.snapshot_date = s.snapshot_date)),
       (SELECT count(*) FROM product_metrics m WHERE EXISTS (
          SELECT 1 FROM snap s WHERE {k.format("m.product_id")} = s.key AND m.snapshot_date = s.snapshot_date)),
       (SELECT count(*) FROM c WHERE NOT ({metric_ok}) OR {k.format("product_id")} NOT IN (SELECT key FROM known)))
SELECT "table", rows_before, inserted, updated, rejected, rows_before + inserted AS rows_after FROM counts
"""


# DuckDB statement over the raw listings and the stored tables stating the
# per-table counts that load_listing_batch returns.
LOAD_COUNTS_SQL = _load_counts_sql()
