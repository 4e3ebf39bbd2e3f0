"""Parsers of scraped price, review-count, rating and brand texts.

All are native Spark expressions (regex extraction, ``translate`` and
``try_cast``), so cleaning runs inside whole-stage code generation with no
Python.  The quirks of the catalog's parsing rules are kept on purpose:

* A *token* is the first run of ASCII digits and dots; it counts only when it
  reads as a number (``49.`` and ``.5`` do, ``.`` and ``1.2.3`` do not).
* Prices lose ``$``, ``,``, ``€`` and ``£`` first, so ``€12,99`` is 1299.00.
  A text with exactly one ``-`` and a number on both sides is a range and
  gives its midpoint, with no bounds check; otherwise the token must lie
  strictly between 0 and 1,000,000.
* Review counts multiply by 1,000 when a ``k`` appears anywhere (any case),
  else by 1,000,000 when an ``m`` does, in binary floating point truncated
  toward zero: ``32.3K`` is 32,299 and ``12 customer reviews`` is 12,000,000.
* Ratings keep a token between 0 and 5 inclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.text import col_of, first_words

TOKEN = r"[0-9.]+"
# Exactly one "-", with a token before it.
RANGE = r"^[^-0-9.]*[0-9.][^-]*-[^-]*$"
# Wide enough that no token a page could hold is rounded before its checks.
EXACT = T.DecimalType(38, 18)
WIDE_PRICE = T.DecimalType(18, 2)
RATING = T.DecimalType(3, 2)

# Currency symbols removed from price texts, and the thousands separator.
PRICE_STRIP = "$,€£"

PRICE_MAX_EXCLUSIVE = 1_000_000
RATING_MIN = 0
RATING_MAX = 5
THOUSAND = 1_000.0
MILLION = 1_000_000.0

# Brands are the first three words of a title before any '-' or ','.
BRAND_WORDS = 3
UNKNOWN_BRAND = "Unknown"


def token(c: Column) -> Column:
    """The first run of ASCII digits and dots, or '' when there is none."""
    return F.regexp_extract(c, TOKEN, 0)


def token_value(c: Column, as_type: T.DataType = EXACT) -> Column:
    """The token read as a number, NULL when there is none or it does not read as one."""
    return token(c).try_cast(as_type)


def parse_price(c: str | Column) -> Column:
    """Price text to a two-place decimal; ranges give their midpoint."""
    text = F.translate(col_of(c), PRICE_STRIP, "")
    # In a range the first token of the text is the lower price.
    first = token_value(text)
    midpoint = F.when(text.rlike(RANGE), (first + token_value(F.substring_index(text, "-", -1))) / 2)
    bounded = F.when((first > 0) & (first < PRICE_MAX_EXCLUSIVE), first)
    return F.round(F.coalesce(midpoint, bounded), 2).try_cast(WIDE_PRICE)


def parse_review_count(c: str | Column) -> Column:
    """Review-count text to a whole number; K and M multiply, 0 on failure."""
    text = F.replace(col_of(c), F.lit(","), F.lit(""))
    lower = F.lower(text)
    scaled = token_value(text, T.DoubleType())
    digits = F.regexp_extract(text, "[0-9]+", 0).try_cast(T.LongType())
    value = (
        F.when(lower.contains("k"), (scaled * F.lit(THOUSAND)).try_cast(T.LongType()))
        .when(lower.contains("m"), (scaled * F.lit(MILLION)).try_cast(T.LongType()))
        .otherwise(digits)
    )
    return F.coalesce(value, F.lit(0).cast(T.LongType()))


def parse_rating(c: str | Column) -> Column:
    """Rating text to a 0-5 rating with two decimals, else NULL."""
    r = token_value(col_of(c))
    return F.when((r >= RATING_MIN) & (r <= RATING_MAX), F.round(r, 2).try_cast(RATING))


def derive_brand(title: str | Column) -> Column:
    """Company from a title: first three words before the first '-' or ','."""
    head = F.substring_index(F.substring_index(F.coalesce(col_of(title), F.lit("")), "-", 1), ",", 1)
    words = first_words(head, BRAND_WORDS)
    return F.when(words == "", F.lit(UNKNOWN_BRAND)).otherwise(words)
