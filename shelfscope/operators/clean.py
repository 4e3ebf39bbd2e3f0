"""Cleaning of raw listings: one projection and one filter, no deduplication.

Raw listings are all text.  Cleaning normalises the six text fields, parses
price, review count and rating, and keeps rows that still have a product id,
a name and a URL.  Rows are never merged here: later stages decide which
arrival wins.  Everything is a native expression, so the whole job is one
codegen stage with no shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.parse import derive_brand, parse_price, parse_rating, parse_review_count
from shelfscope.functions.text import is_blank, normalize_text
from shelfscope.operators.parallel import spread_for_cpu

log = logging.getLogger(__name__)

TEXT_FIELDS = ["product_id", "name", "category", "company", "description", "url"]

# Defaults for a field that is absent from the input altogether (a NULL
# value is not absent: it normalises to '').
FIELD_DEFAULTS = {"name": "Unknown", "company": "Unknown", "category": "Uncategorized"}

ARRIVAL = ["batch_id", "run_date", "category_ord", "page_no", "card_idx"]
REQUIRED_FIELDS = ["product_id", "name", "url"]

FEATURED_MIN_RATING = 4.5
FEATURED_MIN_REVIEWS = 100


def _field(df: DataFrame, name: str) -> Column:
    if name in df.columns:
        return F.col(name)
    return F.lit(FIELD_DEFAULTS.get(name, ""))


def _arrival(df: DataFrame) -> list[str]:
    return [c for c in ARRIVAL if c in df.columns]


def normalize_text_fields(raw: DataFrame) -> DataFrame:
    """Arrival columns plus the six text fields, normalised."""
    raw = spread_for_cpu(raw)
    return raw.select(*_arrival(raw), *[normalize_text(_field(raw, f)).alias(f) for f in TEXT_FIELDS])


def normalize_prices(raw: DataFrame) -> DataFrame:
    """Arrival columns, the raw price text and the parsed price."""
    keys = [c for c in _arrival(raw) if c != "run_date"]
    return raw.select(*keys, F.col("price").alias("price_text"), parse_price("price").alias("price"))


def normalize_review_counts(raw: DataFrame) -> DataFrame:
    """Arrival columns, the raw review text and the parsed count."""
    keys = [c for c in _arrival(raw) if c != "run_date"]
    return raw.select(
        *keys, F.col("reviews_count").alias("reviews_text"), parse_review_count("reviews_count").alias("reviews_count")
    )


def normalize_ratings(raw: DataFrame) -> DataFrame:
    """Arrival columns, the raw rating text and the parsed rating."""
    keys = [c for c in _arrival(raw) if c != "run_date"]
    return raw.select(*keys, F.col("avg_rating").alias("rating_text"), parse_rating("avg_rating").alias("avg_rating"))


def derive_brands(raw: DataFrame) -> DataFrame:
    """Company derived from each title; the raw company column is ignored."""
    keys = [c for c in _arrival(raw) if c != "run_date"]
    return raw.select(*keys, "name", derive_brand("name").alias("company"))


def _typed(raw: DataFrame, together: bool) -> DataFrame:
    numbers = [
        parse_price(_field(raw, "price")).alias("price"),
        parse_review_count(_field(raw, "reviews_count")).alias("reviews_count"),
        parse_rating(_field(raw, "avg_rating")).alias("avg_rating"),
    ]
    if not together:
        return raw.select(*_arrival(raw), *[normalize_text(_field(raw, f)).alias(f) for f in TEXT_FIELDS], *numbers)
    texts = F.transform(F.array(*[_field(raw, f) for f in TEXT_FIELDS]), normalize_text)
    return raw.select(*_arrival(raw), texts.alias("_texts"), *numbers).select(
        "*", *[F.col("_texts")[i].alias(f) for i, f in enumerate(TEXT_FIELDS)]
    )


def missing_reason(raw: DataFrame) -> Column:
    """The first required field that normalises to '', else NULL."""
    return (
        F.when(is_blank(_field(raw, "product_id")), "missing_product_id")
        .when(is_blank(_field(raw, "name")), "missing_name")
        .when(is_blank(_field(raw, "url")), "missing_url")
    )


def clean_listings(raw: DataFrame, together: bool = False) -> DataFrame:
    """Typed, normalised listings that have a product id, name and URL.

    The required-field test is a cheap character-table check on the raw
    text, done before the rows are spread over the cluster for the parsing.

    ``together`` normalises the text fields as one array.  That is faster when
    every field is written; otherwise unused fields are better left out.
    """
    kept = spread_for_cpu(raw.where(missing_reason(raw).isNull()))
    typed = _typed(kept, together)
    order = _arrival(raw) + ["product_id", "name", "category", "company", "description", "price", "url"]
    return typed.select(*order, "reviews_count", "avg_rating")


def filter_required_fields(raw: DataFrame) -> DataFrame:
    """Raw listings that cleaning drops, with the first missing field."""
    return (
        raw.select(*_arrival(raw), _field(raw, "product_id").alias("_pid"), missing_reason(raw).alias("reason"))
        .where(F.col("reason").isNotNull())
        .select(*_arrival(raw), normalize_text("_pid").alias("product_id"), "reason")
    )


def clean_with_rejects(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both halves of cleaning: kept listings and dropped rows with a reason."""
    return clean_listings(raw), filter_required_fields(raw)


def featured(rating: Column, reviews: Column) -> Column:
    """Featured: rated at least 4.5 with at least 100 reviews; never NULL."""
    return F.coalesce((rating >= F.lit(FEATURED_MIN_RATING)) & (reviews >= F.lit(FEATURED_MIN_REVIEWS)), F.lit(False))


def flag_featured(clean: DataFrame) -> DataFrame:
    """Each cleaned listing with its featured flag."""
    keys = [c for c in _arrival(clean) if c != "run_date"]
    return clean.select(
        *keys,
        "product_id",
        "avg_rating",
        "reviews_count",
        featured(F.col("avg_rating"), F.col("reviews_count")).alias("is_featured"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over raw_listings that state what the cleaning jobs return.

_WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+"


def _norm_sql(col: str) -> str:
    return f"trim(regexp_replace(coalesce({col}, ''), '{_WS}', ' ', 'g'), ' ')"


def _token_sql(expr: str, as_type: str = "DECIMAL(38,18)") -> str:
    return f"try_cast(nullif(regexp_extract({expr}, '[0-9.]+'), '') AS {as_type})"


NORMALIZE_PRICES_SQL = f"""
WITH t AS (SELECT *, translate(price, '$,€£', '') AS s FROM raw_listings),
v AS (SELECT *,
        CASE WHEN len(string_split(s, '-')) = 2 THEN {_token_sql("string_split(s, '-')[1]")} END AS lo,
        CASE WHEN len(string_split(s, '-')) = 2 THEN {_token_sql("string_split(s, '-')[2]")} END AS hi,
        {_token_sql("s")} AS single
      FROM t)
SELECT batch_id, category_ord, page_no, card_idx, price AS price_text,
       CASE WHEN price IS NULL OR price = '' THEN NULL ELSE
         CAST(round(coalesce(CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN (lo + hi) * 0.5 END,
                             CASE WHEN single > 0 AND single < 1000000 THEN single END), 2) AS DECIMAL(18,2)) END AS price
FROM v
"""

_NO_COMMAS = "replace(reviews_count, ',', '')"
_REVIEWS_EXPR = (
    "CASE WHEN reviews_count IS NULL OR reviews_count = '' THEN 0 ELSE coalesce("
    f"CASE WHEN contains(lower({_NO_COMMAS}), 'k') THEN try_cast(trunc({_token_sql(_NO_COMMAS, 'DOUBLE')} * 1000.0) AS BIGINT) "
    f"WHEN contains(lower({_NO_COMMAS}), 'm') THEN try_cast(trunc({_token_sql(_NO_COMMAS, 'DOUBLE')} * 1000000.0) AS BIGINT) "
    f"ELSE try_cast(nullif(regexp_extract({_NO_COMMAS}, '[0-9]+'), '') AS BIGINT) END, 0) END"
)

NORMALIZE_REVIEW_COUNTS_SQL = f"""
SELECT batch_id, category_ord, page_no, card_idx, reviews_count AS reviews_text, {_REVIEWS_EXPR} AS reviews_count
FROM raw_listings
"""

_RATING_EXPR = (
    f"CASE WHEN avg_rating IS NULL OR avg_rating = '' THEN NULL "
    f"WHEN {_token_sql('avg_rating')} BETWEEN 0 AND 5 THEN CAST(round({_token_sql('avg_rating')}, 2) AS DECIMAL(3,2)) END"
)

NORMALIZE_RATINGS_SQL = f"""
SELECT batch_id, category_ord, page_no, card_idx, avg_rating AS rating_text, {_RATING_EXPR} AS avg_rating
FROM raw_listings
"""

NORMALIZE_TEXT_SQL = f"""
SELECT batch_id, run_date, category_ord, page_no, card_idx,
       {_norm_sql("product_id")} AS product_id, {_norm_sql("name")} AS name, {_norm_sql("category")} AS category,
       {_norm_sql("company")} AS company, {_norm_sql("description")} AS description, {_norm_sql("url")} AS url
FROM raw_listings
"""

_BRAND_WORDS = (
    "regexp_extract(" + _norm_sql("split_part(split_part(coalesce(name, ''), '-', 1), ',', 1)") + ", '^[^ ]+( [^ ]+){0,2}')"
)

DERIVE_BRANDS_SQL = f"""
SELECT batch_id, category_ord, page_no, card_idx, name,
       CASE WHEN {_BRAND_WORDS} = '' THEN 'Unknown' ELSE {_BRAND_WORDS} END AS company
FROM raw_listings
"""

FILTER_REQUIRED_FIELDS_SQL = f"""
SELECT batch_id, run_date, category_ord, page_no, card_idx, {_norm_sql("product_id")} AS product_id,
       CASE WHEN {_norm_sql("product_id")} = '' THEN 'missing_product_id'
            WHEN {_norm_sql("name")} = '' THEN 'missing_name' ELSE 'missing_url' END AS reason
FROM raw_listings
WHERE {_norm_sql("product_id")} = '' OR {_norm_sql("name")} = '' OR {_norm_sql("url")} = ''
"""

CLEAN_LISTINGS_SQL = f"""
WITH prices AS ({NORMALIZE_PRICES_SQL})
SELECT r.batch_id, r.run_date, r.category_ord, r.page_no, r.card_idx,
       {_norm_sql("r.product_id")} AS product_id, {_norm_sql("r.name")} AS name, {_norm_sql("r.category")} AS category,
       {_norm_sql("r.company")} AS company, {_norm_sql("r.description")} AS description, p.price,
       {_norm_sql("r.url")} AS url,
       {_REVIEWS_EXPR.replace("reviews_count", "r.reviews_count")} AS reviews_count,
       {_RATING_EXPR.replace("avg_rating", "r.avg_rating")} AS avg_rating
FROM raw_listings r POSITIONAL JOIN prices p
WHERE {_norm_sql("r.product_id")} <> '' AND {_norm_sql("r.name")} <> '' AND {_norm_sql("r.url")} <> ''
"""

FLAG_FEATURED_SQL = f"""
SELECT batch_id, category_ord, page_no, card_idx, product_id, avg_rating, reviews_count,
       coalesce(avg_rating >= 4.5 AND reviews_count >= 100, false) AS is_featured
FROM ({CLEAN_LISTINGS_SQL})
"""
