"""What crawl runs saw over time: prices, best-seller ranks and the quality of the runs.

The catalog keeps one price per product and no rank.  Both are still in the landed
listings, so they are read from there, run by run.  A product counts in a run if
a listing of it passes every check that the products table makes.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope import schemas
from shelfscope.functions.keys import fold
from shelfscope.functions.parse import parse_price, parse_rating
from shelfscope.functions.text import normalize_text
from shelfscope.operators.clean import (
    CLEAN_LISTINGS_SQL,
    FILTER_REQUIRED_FIELDS_SQL,
    NORMALIZE_PRICES_SQL,
    NORMALIZE_RATINGS_SQL,
    NORMALIZE_TEXT_SQL,
    clean_listings,
    missing_reason,
)
from shelfscope.operators.quarantine import PRICE_LIMIT, PRODUCT_ID_MAX, PRODUCT_NAME_MAX, URL_MAX, product_ok

CARD = ["category_ord", "page_no", "card_idx"]
RUN = ["batch_id", "run_date"]
UNKNOWN_ID = "UNKNOWN_"
UNKNOWN_NAME = "unknown product"
SUSPECT_FACTOR = 10


def product_candidates(raw: DataFrame) -> DataFrame:
    """Cleaned listings that the products table accepts, with their folded key (``_key``)."""
    return clean_listings(raw).where(product_ok()).withColumn("_key", fold("product_id"))


def id_is_missing(product_id: Column) -> Column:
    """Whether a normalised product id is empty or made up for want of one."""
    return (product_id == "") | F.upper(product_id).startswith(UNKNOWN_ID)


def _run_winners(raw: DataFrame) -> DataFrame:
    """Per product and run its last listing: ``_key``, the run, id, price and card."""
    last = F.max_by(F.struct("product_id", F.col("price").cast(schemas.PRICE).alias("price"), *CARD), F.struct(*CARD))
    return product_candidates(raw).groupBy("_key", *RUN).agg(last.alias("_last")).select("_key", *RUN, "_last.*")


def _spelled(products: DataFrame, by_run: DataFrame) -> DataFrame:
    """``_key`` and ``product_id`` as stored, or else as the product's first run spells it."""
    stored = products.groupBy(fold("product_id").alias("_key")).agg(F.min_by("product_id", "id").alias("stored"))
    seen = by_run.groupBy("_key").agg(F.min_by("product_id", F.struct("run_date", "batch_id")).alias("seen"))
    return seen.join(stored, "_key", "left").select("_key", F.coalesce("stored", "seen").alias("product_id"))


def _priced_runs(raw: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`price_history` with the card that gave each price."""
    by_run = _run_winners(raw)
    before = Window.partitionBy("_key").orderBy("run_date", "batch_id")
    prices = by_run.withColumn("previous_price", F.lag("price").over(before)).drop("product_id")
    return prices.join(_spelled(products, by_run), "_key")


def price_history(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and crawl run the price that the run loads, beside the one before."""
    return _priced_runs(raw, products).select("product_id", *RUN, "price", "previous_price")


def suspect_prices(raw: DataFrame, products: DataFrame, factor: float = SUSPECT_FACTOR) -> DataFrame:
    """Prices ``factor`` times above or below the product's median over all runs.

    A comma read as a thousands separator makes such prices.  Products with
    fewer than three prices, or a median of 0, have no usual price.
    """
    times = F.lit(Decimal(str(factor)))
    priced = _priced_runs(raw, products).where("price is not null")
    # One price per run: the list is as long as the product has runs.
    prices = F.array_sort(F.collect_list("price")).alias("prices")
    middle = (F.size("prices") - 1) / 2
    usual = ((F.get("prices", F.floor(middle).cast("int")) + F.get("prices", F.ceil(middle).cast("int"))) * F.lit(Decimal("0.5"))).cast("decimal(11,3)")
    typical = priced.groupBy("_key").agg(prices).where(F.size("prices") >= 3).select("_key", usual.alias("usual_price")).where("usual_price > 0")
    suspects = priced.join(typical, "_key").where((F.col("price") >= F.col("usual_price") * times) | (F.col("price") * times <= F.col("usual_price")))
    texts = raw.select(*RUN, *CARD, F.col("price").alias("price_text"), fold(normalize_text("product_id")).alias("_key")).distinct()
    return suspects.join(texts, [*RUN, *CARD, "_key"]).select("product_id", *RUN, "price", "price_text", "usual_price")


def bestseller_rank_history(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Each product's place in every best-seller list, beside its place in the run before.

    Places count the different cards of a list from 1 on.  Cards are numbered within their
    page, on top of the cards of the pages before, so no list passes through one task.
    """
    page = ["batch_id", "category_ord", "page_no"]
    cards = raw.select(*RUN, *CARD).distinct()
    sizes = cards.groupBy(*page).agg(F.count(F.lit(1)).alias("_cards"))
    pages_before = Window.partitionBy("batch_id", "category_ord").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*page, F.coalesce(F.sum("_cards").over(pages_before), F.lit(0)).alias("_before"))
    places = cards.withColumn("_place", F.row_number().over(Window.partitionBy(*page).orderBy("card_idx"))).join(offsets, page)
    places = places.select("batch_id", *CARD, (F.col("_before") + F.col("_place")).alias("rank"))

    listed = product_candidates(raw).select("_key", *RUN, *CARD).distinct().join(places, ["batch_id", *CARD])
    ranks = listed.groupBy("_key", *RUN, "category_ord").agg(F.min("rank").alias("rank"))
    # The runs of each category in order; a run without any card of it does not count.
    order = Window.partitionBy("category_ord").orderBy("run_date", "batch_id")
    runs = cards.select(*RUN, "category_ord").distinct().withColumn("_run", F.row_number().over(order))
    own = Window.partitionBy("category_ord", "_key").orderBy("_run")
    follows = F.lag("_run").over(own) == F.col("_run") - 1
    ranked = ranks.join(runs, [*RUN, "category_ord"]).withColumn("previous_rank", F.when(follows, F.lag("rank").over(own)))
    return ranked.join(_spelled(products, _run_winners(raw)), "_key").select(*RUN, "category_ord", "product_id", "rank", "previous_rank")


def crawl_run_quality(raw: DataFrame, targets: DataFrame, products: DataFrame) -> DataFrame:
    """Per crawl run and category what the scraper read, and what it missed.

    A category without a card in a run is listed with zeros: a layout that changed
    shows there first.
    """
    group = [*RUN, "category_ord"]
    product_id = normalize_text("product_id")
    flags = {
        "dropped": missing_reason(raw).isNotNull(),
        "without_id": id_is_missing(product_id),
        "without_price": parse_price("price").isNull(),
        "without_rating": parse_rating("avg_rating").isNull(),
    }
    cards = raw.select(*RUN, *CARD, *[flag.alias(name) for name, flag in flags.items()]).distinct()
    read = cards.groupBy(*group).agg(F.count(F.lit(1)).alias("cards"), *[F.count_if(name).alias(name) for name in flags])

    seen = product_candidates(raw).select("_key", *group).distinct()
    known = products.select(fold("product_id").alias("_key")).distinct()
    first = seen.join(known, "_key", "left_anti").groupBy("_key").agg(F.min(F.struct("run_date", "batch_id")).alias("_first")).select("_key", "_first.*")
    new = seen.join(first, ["_key", *RUN]).groupBy(*group).agg(F.count(F.lit(1)).alias("new_products"))

    # Few runs and few categories: each run is paired with the list of all categories.
    categories = targets.select("category_ord").unionByName(raw.select("category_ord")).agg(F.collect_set("category_ord")).scalar()
    grid = raw.select(*RUN).distinct().select(*RUN, F.explode(categories).alias("category_ord"))
    counts = ["cards", *flags, "new_products"]
    return grid.join(read, group, "left").join(new, group, "left").select(*group, *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def recover_listing_ids(raw: DataFrame, products: DataFrame) -> DataFrame:
    """The product behind each listing that was scraped without an id, and what tells so.

    ``evidence`` is ``url`` where the link names the product, or ``name`` where
    just one known product has the listing's name.
    """
    texts = [normalize_text(c).alias(c) for c in ("product_id", "name", "url")]
    nameless = raw.select(*RUN, *CARD, *texts).where(id_is_missing(F.col("product_id"))).distinct()
    linked = F.upper(F.nullif(F.regexp_extract("url", "/dp/([^/?#]*)", 1), F.lit("")))

    named = products.select(*texts[:2]).unionByName(clean_listings(raw).select("product_id", "name"))
    named = named.where(~id_is_missing(F.col("product_id"))).select(fold("name").alias("_name"), F.upper("product_id").alias("_id"))
    # The smallest and the greatest id of a name are equal if it has just one.
    ids = named.groupBy("_name").agg(F.min("_id").alias("_named"), F.max("_id").alias("_other")).where("_named = _other")
    ids = ids.where(~F.col("_name").isin("", UNKNOWN_NAME)).drop("_other")
    found = nameless.withColumn("_linked", linked).withColumn("_name", fold("name")).join(ids, "_name", "left")
    evidence = F.when(F.col("_linked").isNotNull(), "url").when(F.col("_named").isNotNull(), "name")
    return found.select(*RUN, *CARD, "product_id", F.coalesce("_linked", "_named").alias("found_id"), evidence.alias("evidence"))


def recovered_listings(raw: DataFrame, recovered: DataFrame) -> DataFrame:
    """The raw listings whose product was found, under its id and ready for a load."""
    found = recovered.where("found_id is not null").select(*RUN, *CARD, "found_id")
    missing = raw.where(id_is_missing(normalize_text("product_id")))
    return missing.join(found, [*RUN, *CARD]).withColumn("product_id", F.col("found_id")).select(raw.columns).distinct()


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over raw_listings, crawl_targets and products that state what the jobs return.

_CANDIDATES = f"""
SELECT *, lower(strip_accents(product_id)) AS key FROM ({CLEAN_LISTINGS_SQL})
WHERE length(product_id) <= {PRODUCT_ID_MAX} AND length(name) <= {PRODUCT_NAME_MAX} AND length(url) <= {URL_MAX}
  AND (price IS NULL OR price < {PRICE_LIMIT})
"""

_RUN_PRICES = f"""
candidates AS ({_CANDIDATES}),
by_run AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY key, batch_id ORDER BY category_ord DESC, page_no DESC, card_idx DESC) = 1),
spelled AS (
  SELECT key, coalesce((SELECT arg_min(p.product_id, p.id) FROM products p WHERE lower(strip_accents(p.product_id)) = key),
                       arg_min(product_id, (run_date, batch_id))) AS spelling
  FROM by_run GROUP BY key)
"""

PRICE_HISTORY_SQL = f"""
WITH {_RUN_PRICES}
SELECT spelling AS product_id, batch_id, run_date, CAST(price AS DECIMAL(10,2)) AS price,
       CAST(lag(price) OVER (PARTITION BY key ORDER BY run_date, batch_id) AS DECIMAL(10,2)) AS previous_price
FROM by_run JOIN spelled USING (key)
"""

SUSPECT_PRICES_SQL = f"""
WITH {_RUN_PRICES},
sorted AS (
  SELECT key, list_sort(list(CAST(price AS DECIMAL(10,2)))) AS l, len(l) AS n FROM by_run WHERE price IS NOT NULL GROUP BY key HAVING count(*) >= 3),
usual AS (SELECT key, CAST((l[(n + 1) // 2] + l[n // 2 + 1]) * 0.5 AS DECIMAL(11,3)) AS usual_price FROM sorted)
SELECT DISTINCT spelling AS product_id, b.batch_id, b.run_date, CAST(b.price AS DECIMAL(10,2)) AS price, r.price AS price_text, usual_price
FROM by_run b JOIN spelled USING (key) JOIN usual u USING (key) JOIN raw_listings r USING (batch_id, category_ord, page_no, card_idx)
WHERE usual_price > 0 AND (b.price >= {SUSPECT_FACTOR} * usual_price OR b.price * {SUSPECT_FACTOR} <= usual_price)
"""

BESTSELLER_RANK_HISTORY_SQL = f"""
WITH {_RUN_PRICES},
cards AS (SELECT DISTINCT batch_id, run_date, category_ord, page_no, card_idx FROM raw_listings),
placed AS (SELECT *, row_number() OVER (PARTITION BY batch_id, category_ord ORDER BY page_no, card_idx) AS place FROM cards),
ranks AS (
  SELECT c.batch_id, c.run_date, c.category_ord, c.key, min(place) AS rank
  FROM candidates c JOIN placed USING (batch_id, category_ord, page_no, card_idx) GROUP BY ALL),
runs AS (
  SELECT batch_id, category_ord, lag(batch_id) OVER (PARTITION BY category_ord ORDER BY run_date, batch_id) AS before
  FROM (SELECT DISTINCT batch_id, run_date, category_ord FROM cards))
SELECT r.batch_id, r.run_date, r.category_ord, spelling AS product_id, r.rank, p.rank AS previous_rank
FROM ranks r JOIN runs USING (batch_id, category_ord) JOIN spelled USING (key)
LEFT JOIN ranks p ON p.batch_id = runs.before AND p.category_ord = r.category_ord AND p.key = r.key
"""

_NO_ID = "({0} = '' OR starts_with(upper({0}), 'UNKNOWN_'))"

CRAWL_RUN_QUALITY_SQL = f"""
WITH candidates AS ({_CANDIDATES}),
card_key AS (SELECT DISTINCT batch_id, run_date, category_ord, page_no, card_idx FROM raw_listings),
dropped AS (SELECT DISTINCT batch_id, category_ord, page_no, card_idx FROM ({FILTER_REQUIRED_FIELDS_SQL})),
without_id AS (SELECT DISTINCT batch_id, category_ord, page_no, card_idx FROM ({NORMALIZE_TEXT_SQL}) WHERE {_NO_ID.format("product_id")}),
without_price AS (SELECT DISTINCT batch_id, category_ord, page_no, card_idx FROM ({NORMALIZE_PRICES_SQL}) WHERE price IS NULL),
without_rating AS (SELECT DISTINCT batch_id, category_ord, page_no, card_idx FROM ({NORMALIZE_RATINGS_SQL}) WHERE avg_rating IS NULL),
first_seen AS (
  SELECT key, arg_min(batch_id, (run_date, batch_id)) AS batch_id FROM candidates
  WHERE key NOT IN (SELECT lower(strip_accents(product_id)) FROM products) GROUP BY key),
fresh AS (SELECT batch_id, category_ord, count(DISTINCT key) AS n FROM candidates JOIN first_seen USING (key, batch_id) GROUP BY ALL),
grid AS (
  SELECT * FROM (SELECT DISTINCT batch_id, run_date FROM raw_listings),
                (SELECT category_ord FROM crawl_targets UNION SELECT category_ord FROM raw_listings)),
counts AS (
  SELECT batch_id, category_ord, count(*) AS cards, count(d.batch_id) AS dropped, count(i.batch_id) AS without_id,
         count(p.batch_id) AS without_price, count(r.batch_id) AS without_rating
  FROM card_key c LEFT JOIN dropped d USING (batch_id, category_ord, page_no, card_idx) LEFT JOIN without_id i USING (batch_id, category_ord, page_no, card_idx)
  LEFT JOIN without_price p USING (batch_id, category_ord, page_no, card_idx) LEFT JOIN without_rating r USING (batch_id, category_ord, page_no, card_idx)
  GROUP BY ALL)
SELECT batch_id, run_date, category_ord, coalesce(cards, 0) AS cards, coalesce(dropped, 0) AS dropped, coalesce(without_id, 0) AS without_id,
       coalesce(without_price, 0) AS without_price, coalesce(without_rating, 0) AS without_rating, coalesce(n, 0) AS new_products
FROM grid LEFT JOIN counts USING (batch_id, category_ord) LEFT JOIN fresh USING (batch_id, category_ord)
"""

RECOVER_LISTING_IDS_SQL = f"""
WITH texts AS (SELECT DISTINCT * FROM ({NORMALIZE_TEXT_SQL})),
named AS (
  SELECT trim(name) AS name, product_id FROM products UNION ALL SELECT name, product_id FROM ({CLEAN_LISTINGS_SQL})),
ids AS (
  SELECT lower(strip_accents(name)) AS folded, min(upper(product_id)) AS id FROM named WHERE NOT {_NO_ID.format("product_id")}
  GROUP BY 1 HAVING count(DISTINCT upper(product_id)) = 1 AND folded NOT IN ('', '{UNKNOWN_NAME}')),
missing AS (SELECT *, upper(nullif(regexp_extract(url, '/dp/([^/?#]*)', 1), '')) AS linked FROM texts WHERE {_NO_ID.format("product_id")})
SELECT DISTINCT batch_id, run_date, category_ord, page_no, card_idx, product_id, coalesce(linked, id) AS found_id,
       CASE WHEN linked IS NOT NULL THEN 'url' WHEN id IS NOT NULL THEN 'name' END AS evidence
FROM missing LEFT JOIN ids ON folded = lower(strip_accents(name))
"""
