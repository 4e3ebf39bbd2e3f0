"""Run-by-run loading of crawl runs with a durable commit log.

Crawl runs load in ascending ``run_date`` (ties by ``batch_id``), each on the
tables that the runs before it left, dated by its run date.  A run never
rewrites the stored tables: it writes the rows that it adds or overwrites in
each of the four tables, and its rejects, to a partition of its own
(``run_seq=<n>``).  The tables after a run are the stored ones with the changes of
all committed runs on top (:func:`catalog_after`).

Which run wins a row, which one first spelled a key and which product already
existed are all minima or maxima over the run order.  So any number of waiting
runs is cleaned and grouped in one pass: thirty runs take as many Spark jobs as
one, and give the same changes as thirty loads.

Commit records are written last, to ``<state>/commits``.  A restart reads them,
skips the committed runs and never reads the files of an unfinished attempt.
"""

from __future__ import annotations

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope import schemas
from shelfscope.functions.keys import fold
from shelfscope.operators.clean import clean_listings, featured
from shelfscope.operators.dimensions import name_mapping
from shelfscope.operators.ids import assign_ids, max_id
from shelfscope.operators.quarantine import (
    CATEGORY_NAME_MAX,
    COMPANY_NAME_MAX,
    metric_rules_ok,
    product_ok,
    rejects_of,
)
from shelfscope.operators.upsert import METRIC_FIELDS, PRODUCT_FIELDS
from shelfscope.plans.load import incomplete_rows
from shelfscope.sources.catalog import Catalog
from shelfscope.sources.commits import read_commits

log = logging.getLogger(__name__)

COMMITS = "commits"
RUNS = "runs"
SEQ = "run_seq"
CARD_ORDER = ["category_ord", "page_no", "card_idx"]
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("run_date", T.StringType()),
        T.StructField("folder", T.StringType()),
    ]
)
_RUN = f"{SEQ} int, run_date date"
CHANGE_SCHEMAS = {
    "categories": f"category_id bigint, category_name string, {_RUN}",
    "companies": f"company_id bigint, company_name string, {_RUN}",
    "products": "_key string, id bigint, product_id string, name string, category_id bigint, company_id bigint, "
    f"description string, price decimal(10,2), url string, {_RUN}",
    "product_metrics": "_key string, metric_id bigint, product_id string, reviews_count int, avg_rating decimal(3,2), "
    f"is_featured boolean, {_RUN}",
}


def pending_runs(raw: DataFrame) -> list[tuple[int, object]]:
    """The crawl runs of ``raw`` in load order: one small row per run."""
    runs = raw.select("batch_id", "run_date").distinct().orderBy("run_date", "batch_id").collect()
    return [(int(r["batch_id"]), r["run_date"]) for r in runs]


def committed_runs(spark: SparkSession, state_dir: str) -> list[dict]:
    """Commit records in commit order; empty when nothing was committed."""
    return read_commits(spark, f"{state_dir}/{COMMITS}", COMMIT_SCHEMA, "seq")


def _record_commits(spark: SparkSession, state_dir: str, records: list[dict]) -> None:
    """One file with a record per run, so an attempt commits whole or not at all."""
    path = f"{state_dir}/{COMMITS}/commit-{records[0]['seq']:08d}"
    lines = [(json.dumps(r),) for r in records]
    spark.createDataFrame(lines, "value string").coalesce(1).write.mode("errorifexists").text(path)


# ------------------------------------------------------------ reading the log


def read_changes(spark: SparkSession, done: list[dict], table: str) -> DataFrame:
    """The rows that the committed runs ``done`` added or overwrote in one table."""
    parts = [spark.read.schema(CHANGE_SCHEMAS[table]).parquet(f"{folder}/{table}") for folder in dict.fromkeys(d["folder"] for d in done)]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.where(F.col(SEQ) <= done[-1]["seq"])


def catalog_after(spark: SparkSession, initial: Catalog, state_dir: str, last_seq: int | None = None) -> Catalog:
    """The four tables after the committed runs, or after those up to ``last_seq``."""
    done = [d for d in committed_runs(spark, state_dir) if last_seq is None or d["seq"] <= last_seq]
    if not done:
        return initial
    categories, companies, products, metrics = (read_changes(spark, done, table) for table in CHANGE_SCHEMAS)
    return Catalog(
        categories=_with_names(initial.categories, categories),
        companies=_with_names(initial.companies, companies),
        products=_with_products(initial.products, products),
        product_metrics=_with_metrics(initial.product_metrics, metrics),
    )


def _with_names(stored: DataFrame, added: DataFrame) -> DataFrame:
    rows = added.withColumn("created_at", F.col("run_date").cast("timestamp")).drop(SEQ, "run_date")
    return stored.unionByName(rows, allowMissingColumns=True).select(stored.columns)


def _last_and_first(changes: DataFrame, keys: list[str], id_col: str, fields: list[str]) -> DataFrame:
    """Per key: the fields of its last run; the spelling, id and date of its first."""
    return changes.groupBy(*keys).agg(
        F.max_by(F.struct(*fields), SEQ).alias("_last"),
        F.max(id_col).alias("_id"),
        F.min_by("product_id", SEQ).alias("_spelling"),
        F.min_by("run_date", SEQ).cast("timestamp").alias("_created"),
        F.max_by("run_date", SEQ).cast("timestamp").alias("_updated"),
    )


def _with_products(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Every stored row of a changed key takes the last values; other keys are new rows."""
    latest = _last_and_first(changes, ["_key"], "id", PRODUCT_FIELDS)
    joined = stored.withColumn("_key", fold("product_id")).join(latest, "_key", "full_outer")
    hit = F.col("_last").isNotNull()
    return joined.select(
        F.coalesce("id", "_id").alias("id"),
        F.coalesce("product_id", "_spelling").alias("product_id"),
        *[F.when(hit, F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) for c in PRODUCT_FIELDS],
        F.when(F.col("id").isNull(), F.col("_created")).otherwise(F.col("created_at")).alias("created_at"),
        F.when(hit, F.col("_updated")).otherwise(F.col("updated_at")).alias("updated_at"),
    ).select(schemas.PRODUCTS.fieldNames())


def _with_metrics(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """As for products, with a key per product and snapshot date."""
    dated = changes.withColumn("snapshot_date", F.col("run_date"))
    latest = _last_and_first(dated, ["_key", "snapshot_date"], "metric_id", METRIC_FIELDS)
    joined = stored.withColumn("_key", fold("product_id")).join(latest, ["_key", "snapshot_date"], "full_outer")
    hit = F.col("_last").isNotNull()
    return joined.select(
        F.coalesce("metric_id", "_id").alias("metric_id"),
        F.coalesce("product_id", "_spelling").alias("product_id"),
        *[F.when(hit, F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) for c in METRIC_FIELDS],
        "snapshot_date",
        F.when(F.col("metric_id").isNull(), F.col("_created")).otherwise(F.col("created_at")).alias("created_at"),
    ).select(schemas.PRODUCT_METRICS.fieldNames())


# ------------------------------------------------------------ writing the log


def _write_changes(df: DataFrame, folder: str, table: str) -> DataFrame:
    """Write the rows that each run changes in one table; read them back."""
    columns = T.StructType.fromDDL(CHANGE_SCHEMAS[table]).fieldNames()
    path = f"{folder}/{table}"
    df.select(columns).hint("rebalance", SEQ).write.mode("errorifexists").partitionBy(SEQ).parquet(path)
    return df.sparkSession.read.schema(CHANGE_SCHEMAS[table]).parquet(path)


def _staged(df: DataFrame, folder: str, name: str) -> DataFrame:
    path = f"{folder}/staging/{name}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _new_names(stored: DataFrame, clean: DataFrame, value: str, id_col: str, name_col: str, max_len: int) -> DataFrame:
    """Names that no table holds yet, spelled and dated as they first arrived."""
    usable = clean.where((F.col(value) != "") & (F.length(value) <= max_len))
    first = usable.groupBy(fold(value).alias("_key")).agg(
        F.min_by(F.struct(F.col(value).alias(name_col), SEQ, "run_date"), F.struct(SEQ, *CARD_ORDER)).alias("_first")
    )
    new = first.join(stored.select(fold(name_col).alias("_key")), "_key", "left_anti").select("_first.*")
    return assign_ids(new, [name_col], id_col, max_id(stored, id_col), group=SEQ)


def _number_new_keys(winners: DataFrame, stored: DataFrame, keys: list[str], id_col: str, folder: str) -> DataFrame:
    """Give each key that ``stored`` lacks an id, on the row of its first run."""
    held = stored.withColumn("_key", fold("product_id")).select(*keys).distinct().withColumn("_held", F.lit(True))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(SEQ))
    marked = winners.join(held, keys, "left").withColumn("_new", F.col("_held").isNull() & (place == 1)).drop("_held")
    marked = _staged(marked, folder, f"{id_col}_winners")
    order = ["product_id", *[k for k in keys if k != "_key"]]
    new = assign_ids(marked.where("_new"), order, id_col, max_id(stored, id_col), group=SEQ)
    return new.unionByName(marked.where("not _new").withColumn(id_col, F.lit(None).cast("long")))


def _product_winners(clean: DataFrame, categories: DataFrame, companies: DataFrame) -> DataFrame:
    """Each run's last valid arrival per product, with dimension ids.

    The long texts stay behind in ``clean``, in the row named by ``_row``.
    """
    value = F.struct("product_id", "category", "company", "price", "_row")
    winners = (
        clean.where(product_ok())
        .groupBy("_key", SEQ, "run_date")
        .agg(F.max_by(value, F.struct(*CARD_ORDER)).alias("_w"))
        .select("_key", SEQ, "run_date", "_w.*")
    )
    category_ids = name_mapping(clean, "category", categories, "category_id", "category_name", CATEGORY_NAME_MAX)
    company_ids = name_mapping(clean, "company", companies, "company_id", "company_name", COMPANY_NAME_MAX)
    return (
        winners.join(category_ids.drop("category_name"), "category", "left")
        .join(company_ids.drop("company_name"), "company", "left")
        .drop("category", "company")
        .withColumn("price", F.col("price").cast(schemas.PRICE))
    )


def _metric_winners(clean: DataFrame, known: DataFrame) -> DataFrame:
    """Each run's last valid snapshot per product that exists after the run."""
    winners = (
        clean.where(metric_rules_ok())
        .groupBy("_key", SEQ, "run_date")
        .agg(F.max_by(F.struct("reviews_count", "avg_rating"), F.struct(*CARD_ORDER)).alias("_w"))
        .select("_key", SEQ, "run_date", "_w.*")
    )
    return (
        winners.join(known, "_key")
        .where(F.col(SEQ) >= F.col("_since"))
        .withColumn("reviews_count", F.col("reviews_count").cast("int"))
        .withColumn("is_featured", featured(F.col("avg_rating"), F.col("reviews_count")))
        .withColumn("snapshot_date", F.col("run_date"))
        .drop("_since")
    )


def _rejects(raw: DataFrame, clean: DataFrame, runs: DataFrame, known: DataFrame, folder: str) -> DataFrame:
    """Refused listings with target and reason, and listings without a required field."""
    # A listing that passes every products rule makes its product known from its run on.
    seen = clean.where(~product_ok()).select("_key", SEQ).distinct().join(known, "_key", "left")
    unknown = seen.where(F.col("_since").isNull() | (F.col(SEQ) < F.col("_since"))).select("_key", SEQ, F.lit(True).alias("_unknown"))
    # Written first: their size is then known, and while they are few no listing has to move.
    unknown = _staged(unknown, folder, "unknown_products")
    flagged = clean.join(unknown, ["_key", SEQ], "left").withColumn("unknown_product", F.col("_unknown").isNotNull())
    return rejects_of(flagged).unionByName(incomplete_rows(raw)).join(runs, ["batch_id", "run_date"])


def _write_runs(spark: SparkSession, stored: Catalog, raw: DataFrame, runs: DataFrame, folder: str) -> None:
    """Write what the given runs change in each table, then their rejects."""
    clean = clean_listings(raw, together=True).join(runs, ["batch_id", "run_date"]).withColumn("_key", fold("product_id"))
    clean = _staged(clean.withColumn("_row", F.monotonically_increasing_id()), folder, "clean_listings")

    new = _new_names(stored.categories, clean, "category", "category_id", "category_name", CATEGORY_NAME_MAX)
    categories = _with_names(stored.categories, _write_changes(new, folder, "categories"))
    new = _new_names(stored.companies, clean, "company", "company_id", "company_name", COMPANY_NAME_MAX)
    companies = _with_names(stored.companies, _write_changes(new, folder, "companies"))

    winners = _number_new_keys(_product_winners(clean, categories, companies), stored.products, ["_key"], "id", folder)
    products = _write_changes(winners.join(clean.select("_row", "name", "description", "url"), "_row"), folder, "products")

    # Each product key, the run since which it exists and its spelling.
    held = stored.products.groupBy(fold("product_id").alias("_key")).agg(F.min("product_id").alias("product_id"))
    added = products.where("id is not null").select("_key", "product_id", F.col(SEQ).alias("_since"))
    known = held.withColumn("_since", F.lit(-1)).unionByName(added)

    snapshots = _number_new_keys(
        _metric_winners(clean, known), stored.product_metrics, ["_key", "snapshot_date"], "metric_id", folder
    )
    _write_changes(snapshots, folder, "product_metrics")
    rejects = _rejects(raw, clean, runs, known.drop("product_id"), folder)
    rejects.hint("rebalance", SEQ).write.mode("errorifexists").partitionBy(SEQ).parquet(f"{folder}/rejects")


def replay_runs(
    spark: SparkSession,
    initial: Catalog,
    raw: DataFrame,
    state_dir: str,
    max_runs: int | None = None,
) -> Catalog:
    """Load every not-yet-committed run of ``raw`` in order; return the tables.

    ``initial`` is the catalog before the first run.  Calling this again with
    the same ``state_dir`` resumes after the last committed run; ``max_runs``
    bounds how many runs this call loads.
    """
    done = committed_runs(spark, state_dir)
    done_ids = {d["batch_id"] for d in done}
    waiting = [run for run in pending_runs(raw) if run[0] not in done_ids][:max_runs]
    if waiting:
        start = done[-1]["seq"] + 1 if done else 0
        folder = f"{state_dir}/{RUNS}/runs-{start:08d}-{uuid.uuid4().hex[:8]}"
        runs = spark.createDataFrame(
            [(batch_id, run_date, start + i) for i, (batch_id, run_date) in enumerate(waiting)],
            f"batch_id bigint, run_date date, {SEQ} int",
        )
        # A row per run: the listings stay where they are instead of meeting by run.
        runs = F.broadcast(runs)
        rows = raw.where(F.col("batch_id").isin([batch_id for batch_id, _ in waiting]))
        _write_runs(spark, catalog_after(spark, initial, state_dir), rows, runs, folder)
        records = [
            {"seq": start + i, "batch_id": batch_id, "run_date": str(run_date), "folder": folder}
            for i, (batch_id, run_date) in enumerate(waiting)
        ]
        _record_commits(spark, state_dir, records)
        log.info("committed %d runs, %s to %s, in %s", len(waiting), waiting[0], waiting[-1], folder)
    return catalog_after(spark, initial, state_dir)
