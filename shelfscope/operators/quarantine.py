"""Constraint checks of cleaned listings against the catalog tables.

Each catalog table refuses some rows: names and keys over their column
lengths, prices beyond ``DECIMAL(10,2)``, review counts beyond ``INT`` and
metric rows of products that exist nowhere.  Rows are checked one by one,
before any deduplication, so an invalid later arrival never displaces a valid
earlier one.  A refused category or company only empties that link; a
refused product row does not block its metrics when the product exists from
another row or an earlier load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.keys import fold

# Column limits of the catalog tables, in characters.
CATEGORY_NAME_MAX = 255
COMPANY_NAME_MAX = 255
PRODUCT_ID_MAX = 100
PRODUCT_NAME_MAX = 500
URL_MAX = 1000
# DECIMAL(10,2) holds prices below 10^8; INT holds review counts up to 2^31 - 1.
PRICE_LIMIT = 100_000_000
REVIEWS_MAX = 2_147_483_647

ROW_KEY = ["batch_id", "run_date", "category_ord", "page_no", "card_idx"]


def category_refused(c: Column | None = None) -> Column:
    return F.length(F.col("category") if c is None else c) > CATEGORY_NAME_MAX


def company_refused(c: Column | None = None) -> Column:
    return F.length(F.col("company") if c is None else c) > COMPANY_NAME_MAX


# Rules per target table: (reason, predicate that marks a refused row).
def product_rules() -> list[tuple[str, Column]]:
    return [
        ("product_id_too_long", F.length("product_id") > PRODUCT_ID_MAX),
        ("name_too_long", F.length("name") > PRODUCT_NAME_MAX),
        ("url_too_long", F.length("url") > URL_MAX),
        ("price_out_of_range", F.col("price") >= PRICE_LIMIT),
    ]


def metric_rules() -> list[tuple[str, Column]]:
    return [
        ("product_id_too_long", F.length("product_id") > PRODUCT_ID_MAX),
        ("reviews_out_of_range", F.col("reviews_count") > REVIEWS_MAX),
    ]


def _any(preds: list[Column]) -> Column:
    out = F.lit(False)
    for p in preds:
        out = out | F.coalesce(p, F.lit(False))
    return out


def product_ok() -> Column:
    """True when a listing passes every products rule."""
    return ~_any([p for _, p in product_rules()])


def metric_rules_ok() -> Column:
    """True when a listing passes the row-level product_metrics rules."""
    return ~_any([p for _, p in metric_rules()])


def known_product_keys(stored_products: DataFrame, clean: DataFrame) -> DataFrame:
    """Distinct product keys that exist in the stored table or in a listing
    passing every products rule, one row per key (column ``_key``)."""
    stored = stored_products.select(fold("product_id").alias("_key"))
    loaded = clean.where(product_ok()).select(fold("product_id").alias("_key"))
    return stored.unionByName(loaded).distinct()


def unknown_product_keys(clean: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct keys of listings whose product is in ``known`` nowhere.

    A listing that passes every products rule makes its product known, so only
    the keys of refused listings are looked up.
    """
    keys = clean.where(~product_ok()).select(fold("product_id").alias("_key")).distinct()
    return keys.join(known, "_key", "left_anti").select(F.col("_key").alias("_unknown_key"))


def with_unknown_flag(clean: DataFrame, unknown: DataFrame) -> DataFrame:
    """Add ``unknown_product``: the listing's key is one of ``unknown_product_keys``."""
    flagged = clean.join(unknown, fold(clean.product_id) == unknown._unknown_key, "left")
    return flagged.withColumn("unknown_product", F.col("_unknown_key").isNotNull()).drop("_unknown_key")


def flag_rows(clean: DataFrame, stored_products: DataFrame) -> DataFrame:
    """Clean listings with one boolean per target table: refused or not."""
    flagged = with_unknown_flag(clean, unknown_product_keys(clean, known_product_keys(stored_products, clean)))
    return refusal_flags(flagged)


def refusal_flags(flagged: DataFrame) -> DataFrame:
    """Add one refused-or-not boolean per target table."""
    return flagged.select(
        "*",
        F.coalesce(category_refused(), F.lit(False)).alias("category_refused"),
        F.coalesce(company_refused(), F.lit(False)).alias("company_refused"),
        (~product_ok()).alias("product_refused"),
        ((~metric_rules_ok()) | F.col("unknown_product")).alias("metric_refused"),
    )


def quarantine_invalid_rows(clean: DataFrame, stored_products: DataFrame) -> DataFrame:
    """One row per cleaned listing and broken rule, with target and reason."""
    return rejects_of(with_unknown_flag(clean, unknown_product_keys(clean, known_product_keys(stored_products, clean))))


def rejects_of(flagged: DataFrame) -> DataFrame:
    """One row per listing and broken rule, with target table and reason.

    ``flagged`` is cleaned listings carrying the ``unknown_product`` flag.
    """
    rules: list[tuple[str, str, Column]] = [
        ("categories", "category_name_too_long", category_refused()),
        ("companies", "company_name_too_long", company_refused()),
    ]
    rules += [("products", reason, pred) for reason, pred in product_rules()]
    rules += [("product_metrics", reason, pred) for reason, pred in metric_rules()]
    rules.append(("product_metrics", "unknown_product", F.col("unknown_product")))
    broken = F.filter(
        F.array(
            *[
                F.when(F.coalesce(pred, F.lit(False)), F.struct(F.lit(t).alias("target"), F.lit(r).alias("reason")))
                for t, r, pred in rules
            ]
        ),
        lambda x: x.isNotNull(),
    )
    keys = [c for c in ROW_KEY if c in flagged.columns]
    # Few listings break a rule: only those are given a list of reasons.
    refused = flagged.where(_any([pred for _, _, pred in rules]))
    return refused.select(*keys, "product_id", F.explode(broken).alias("_b")).select(
        *keys, "product_id", "_b.target", "_b.reason"
    )


def _quarantine_sql() -> str:
    from shelfscope.operators.clean import CLEAN_LISTINGS_SQL

    keys = "batch_id, run_date, category_ord, page_no, card_idx, product_id"
    rule_rows = [
        ("categories", "category_name_too_long", f"length(category) > {CATEGORY_NAME_MAX}"),
        ("companies", "company_name_too_long", f"length(company) > {COMPANY_NAME_MAX}"),
        ("products", "product_id_too_long", f"length(product_id) > {PRODUCT_ID_MAX}"),
        ("products", "name_too_long", f"length(name) > {PRODUCT_NAME_MAX}"),
        ("products", "url_too_long", f"length(url) > {URL_MAX}"),
        ("products", "price_out_of_range", f"price >= {PRICE_LIMIT}"),
        ("product_metrics", "product_id_too_long", f"length(product_id) > {PRODUCT_ID_MAX}"),
        ("product_metrics", "reviews_out_of_range", f"reviews_count > {REVIEWS_MAX}"),
        ("product_metrics", "unknown_product", "lower(strip_accents(product_id)) NOT IN (SELECT k FROM known)"),
    ]
    unions = "\nUNION ALL\n".join(
        f"SELECT {keys}, '{target}' AS target, '{reason}' AS reason FROM c WHERE {cond}" for target, reason, cond in rule_rows
    )
    return f"""
WITH c AS ({CLEAN_LISTINGS_SQL}),
known AS (
  SELECT lower(strip_accents(product_id)) AS k FROM products
  UNION
  SELECT lower(strip_accents(product_id)) FROM c
  WHERE length(product_id) <= {PRODUCT_ID_MAX} AND length(name) <= {PRODUCT_NAME_MAX} AND length(url) <= {URL_MAX}
    AND (price IS NULL OR price < {PRICE_LIMIT}))
{unions}
"""


# DuckDB statement over raw_listings and products stating what
# quarantine_invalid_rows returns.
QUARANTINE_INVALID_ROWS_SQL = _quarantine_sql()
