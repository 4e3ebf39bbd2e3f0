"""Applying logged key deletions and key changes, with their cascades.

Changes apply in ``changed_at`` order (ties by ``change_id``) and depend on
each other only through the keys they touch: a rekey A -> B followed by a
delete of B removes what was A; a rekey onto a key that is present at that
moment does nothing.  So the log is split into connected components of keys
(keys linked by rekeys), found over the rekey edges.  Each component's changes
are sorted by Spark and replayed row by row in ``mapInPandas``.  Only keys that a
later change still names are held, so a component may be longer than memory.  The outcome is a mapping from each original key to
its final key (or to deletion), applied to the tables with ordinary joins:

* product delete/rekey: products rows whose ``product_id`` equals the key
  ignoring case, and their metric rows;
* company/category delete: the dimension row goes, products' link is NULL;
* company/category rekey: the dimension id and the products' links follow.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import schemas
from shelfscope.operators.components import connected_components
from shelfscope.sources.catalog import Catalog, read_catalog, write_catalog

log = logging.getLogger(__name__)

ENTITIES = {"product": None, "company": "company_id", "category": "category_id"}

MAPPING_SCHEMA = "entity string, original string, final string, deleted boolean"


def _norm_key(entity: Column, key: Column) -> Column:
    """Product keys compare ignoring case; dimension keys are integers."""
    as_id = key.try_cast("long").cast("string")
    return F.when(entity == "product", F.lower(key)).otherwise(as_id)


def _present_keys(catalog: Catalog) -> DataFrame:
    """Every key present in the tables, as (entity, node)."""
    return (
        catalog.products.select(F.lit("product").alias("entity"), F.lower("product_id").alias("node"))
        .unionByName(catalog.companies.select(F.lit("company").alias("entity"), F.col("company_id").cast("string").alias("node")))
        .unionByName(catalog.categories.select(F.lit("category").alias("entity"), F.col("category_id").cast("string").alias("node")))
        .distinct()
    )


def components(changes: DataFrame) -> DataFrame:
    """(entity, node, component) for every key the log mentions."""

    def node(key: str) -> Column:
        return F.concat_ws(":", "entity", key)

    nodes = (
        changes.select("entity", F.col("key").alias("node"))
        .unionByName(changes.where(F.col("new").isNotNull()).select("entity", F.col("new").alias("node")))
        .distinct()
        .withColumn("_id", node("node"))
    )
    edges = changes.where((F.col("op") == "rekey") & F.col("new").isNotNull()).select(node("key").alias("a"), node("new").alias("b"))
    linked = connected_components(edges).withColumnRenamed("node", "_id")
    return nodes.join(linked, "_id", "left").select("entity", "node", F.coalesce("component", "_id").alias("component"))


def _mentions(log_rows: DataFrame, present: DataFrame) -> DataFrame:
    """Per key the first and the last change that names it, and whether the tables hold it."""
    named = log_rows.select("entity", F.explode(F.array("key", "new")).alias("node"), F.struct("changed_at", "change_id").alias("at"))
    ends = named.where(F.col("node").isNotNull()).groupBy("entity", "node").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    return ends.join(present, ["entity", "node"], "left").select("entity", "node", "first", "last", F.coalesce("present", F.lit(False)).alias("present"))


class _Replay:
    """Replays the changes of linked keys in order, holding only keys that matter later.

    A stored key enters with the first change that names it and leaves with the last.
    """

    def __init__(self) -> None:
        self.origin: dict[str, str] = {}  # current key -> the key it had at first
        self.spelled: dict[str, str] = {}  # current key -> its spelling, once it was changed

    def apply(self, row) -> list[tuple]:
        key, new, out = row.key, None if pd.isna(row.new) else row.new, []
        for node, enters in ((key, row.key_enters), (new, row.new_enters)):
            if enters:
                self.origin[node] = node
        if key in self.origin:
            if row.op == "delete":
                out.append((row.entity, self.origin.pop(key), None, True))
                self.spelled.pop(key, None)
            elif new is not None and new not in self.origin:
                self.origin[new] = self.origin.pop(key)
                self.spelled.pop(key, None)
                self.spelled[new] = row.new_text
        for node, leaves in ((key, row.key_leaves), (new, row.new_leaves)):
            if leaves and node in self.origin:
                first = self.origin.pop(node)
                if node in self.spelled:
                    out.append((row.entity, first, self.spelled.pop(node), False))
        return out


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay rows that arrive by component and in order, one at a time."""
    component, replay = None, _Replay()
    for rows in batches:
        out = []
        for row in rows.itertuples(index=False):
            if (row.entity, row.component) != component:
                component, replay = (row.entity, row.component), _Replay()
            out += replay.apply(row)
        yield pd.DataFrame(out, columns=["entity", "original", "final", "deleted"])


def key_mapping(changes: DataFrame, catalog: Catalog) -> DataFrame:
    """(entity, original key, final key, deleted) for keys the log moves or removes."""
    log_rows = (
        changes.dropDuplicates(["change_id"])
        .where(F.col("op").isin("delete", "rekey") & F.col("entity").isin(*ENTITIES))
        .select(
            "change_id",
            "changed_at",
            "entity",
            "op",
            _norm_key(F.col("entity"), F.col("entity_key")).alias("key"),
            _norm_key(F.col("entity"), F.col("new_key")).alias("new"),
            F.col("new_key").alias("new_text"),
        )
        .where(F.col("key").isNotNull())
    )
    comp = components(log_rows)
    mentions = _mentions(log_rows, _present_keys(catalog).withColumn("present", F.lit(True)))
    at = F.struct("changed_at", "change_id")

    def of(key: str) -> DataFrame:
        return mentions.select("entity", F.col("node").alias(key), *[F.col(c).alias(f"{key}_{c}") for c in ("first", "last", "present")])

    def flags(key: str) -> list[Column]:
        enters = F.col(f"{key}_present") & (F.col(f"{key}_first") == at)
        return [F.coalesce(enters, F.lit(False)).alias(f"{key}_enters"), F.coalesce(F.col(f"{key}_last") == at, F.lit(False)).alias(f"{key}_leaves")]

    ordered = (
        log_rows.join(comp.withColumnRenamed("node", "key"), ["entity", "key"])
        .join(of("key"), ["entity", "key"])
        .join(of("new"), ["entity", "new"], "left")
        .select("entity", "component", "changed_at", "change_id", "op", "key", "new", "new_text", *flags("key"), *flags("new"))
        .repartition("entity", "component")
        .sortWithinPartitions("entity", "component", "changed_at", "change_id")
    )
    # Ship the replay function by value so executors need only pandas.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return ordered.mapInPandas(_replay, MAPPING_SCHEMA)


def apply_changes(catalog: Catalog, mapping: DataFrame) -> Catalog:
    """The four tables after the mapped deletions and key changes."""
    prod = mapping.where(F.col("entity") == "product").select(
        F.col("original").alias("_k"), F.col("final").alias("_new_pid"), F.col("deleted").alias("_gone")
    )

    def rekey_products(df: DataFrame) -> DataFrame:
        joined = df.join(prod, F.lower(df.product_id) == prod._k, "left").where(~F.coalesce(F.col("_gone"), F.lit(False)))
        return joined.withColumn("product_id", F.coalesce(F.col("_new_pid"), F.col("product_id"))).drop(
            "_k", "_new_pid", "_gone"
        )

    def dim(entity: str) -> DataFrame:
        return mapping.where(F.col("entity") == entity).select(
            F.col("original").cast("long").alias("_old"), F.col("final").cast("long").alias("_new"), F.col("deleted").alias("_gone")
        )

    products = rekey_products(catalog.products)
    metrics = rekey_products(catalog.product_metrics)
    tables = {"companies": catalog.companies, "categories": catalog.categories}
    for entity, table in (("company", "companies"), ("category", "categories")):
        id_col = ENTITIES[entity]
        m = dim(entity)
        t = tables[table].join(m, F.col(id_col) == F.col("_old"), "left").where(~F.coalesce(F.col("_gone"), F.lit(False)))
        tables[table] = t.withColumn(id_col, F.coalesce(F.col("_new"), F.col(id_col))).drop("_old", "_new", "_gone")
        p = products.join(m, F.col(id_col) == F.col("_old"), "left")
        products = p.withColumn(
            id_col, F.when(F.col("_gone"), F.lit(None).cast("long")).otherwise(F.coalesce(F.col("_new"), F.col(id_col)))
        ).drop("_old", "_new", "_gone")
    return Catalog(
        categories=tables["categories"].select(*schemas.CATEGORIES.fieldNames()),
        companies=tables["companies"].select(*schemas.COMPANIES.fieldNames()),
        products=products.select(*schemas.PRODUCTS.fieldNames()),
        product_metrics=metrics.select(*schemas.PRODUCT_METRICS.fieldNames()),
    )


def apply_catalog_changes(spark: SparkSession, catalog: Catalog, changes: DataFrame, out_dir: str) -> Catalog:
    """Apply the change log and write the four tables to ``out_dir``."""
    mapping = key_mapping(changes, catalog)
    path = f"{out_dir}/key_mapping.parquet"
    mapping.write.mode("errorifexists").parquet(path)
    written = apply_changes(catalog, spark.read.parquet(path))
    write_catalog(written, out_dir)
    return read_catalog(spark, out_dir)
