"""Text normalisation and field parsing, case by case."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shelfscope.functions import parse as P
from shelfscope.functions import text as X

PRICES = [
    ("$99.99", "99.99"), ("$1,234.56", "1234.56"), ("$50-$100", "75.00"), ("10-20-30", "10.00"),
    ("-5", "5.00"), ("€12,99", "1299.00"), ("49.", "49.00"), ("$0", None), ("1000000", None),
    ("$0-$0", "0.00"), ("2000000-4000000", "3000000.00"), ("0.001", "0.00"), ("Rs. 499", None),
    ("1.2.3", None), ("2.675", "2.68"), ("", None), (None, None), ("$40.00 - $60.00", "50.00"),
    ("£5", "5.00"), ("words", None), (".5", "0.50"),
]
REVIEWS = [
    ("1,234 reviews", 1234), ("1.2K", 1200), ("500", 500), ("32.3K", 32299), ("4.1M", 4099999),
    ("12 customer reviews", 12000000), ("2Pack", 2000), ("3 marks", 3000), ("4.7", 4), ("Kindle", 0),
    ("5000 items", 5000000000), ("", 0), (None, 0), ("1,234 ratings", 1234),
]
RATINGS = [
    ("4.5 out of 5 stars", "4.50"), ("0", "0.00"), ("5", "5.00"), ("5.1", None), ("4,5 von 5", "4.00"),
    ("no rating", None), ("9.0 out of 10", None), ("", None), (None, None), ("No ratings yet", None),
]
BRANDS = [
    ("Apple AirPods Pro (2nd Gen)", "Apple AirPods Pro"), ("Twin-Blade Razor", "Twin"), ("Bolt, steel", "Bolt"),
    ("- clearance", "Unknown"), (None, "Unknown"), ("A  B\tC D", "A B C"), (" Söny Pro,x", "Söny Pro"),
]


def _run(spark, fn, cases):
    df = spark.createDataFrame([(a,) for a, _ in cases], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


@pytest.mark.parametrize("fn,cases", [(P.parse_price, PRICES), (P.parse_rating, RATINGS)])
def test_decimal_parsers(spark, fn, cases):
    got = _run(spark, fn, cases)
    want = [None if e is None else Decimal(e) for _, e in cases]
    assert got == want


def test_review_counts(spark):
    assert _run(spark, P.parse_review_count, REVIEWS) == [e for _, e in REVIEWS]


def test_brands(spark):
    assert _run(spark, P.derive_brand, BRANDS) == [e for _, e in BRANDS]


def test_normalize_text_laws(spark):
    # Made-up strings with every kind of white space the scraper leaves behind.
    samples = [" a  b\r\n", None, "x​y", "  lead", "tab\tin\x1cside\x85", "  ", "ok"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    once = [r[0] for r in df.select(X.normalize_text("s")).collect()]
    assert once == ["a b", "", "x​y", "lead", "tab in side", "", "ok"]
    twice = [r[0] for r in spark.createDataFrame([(s,) for s in once], "s string").select(X.normalize_text("s")).collect()]
    assert twice == once
    for s in once:
        assert s == s.strip(" ") and "  " not in s


def test_translate_normalisation_equals_unicode_regex(spark, sf001):
    """The character-table normalisation agrees with the Unicode regex on real rows."""
    from pyspark.sql import functions as F

    from shelfscope.sources.catalog import read_raw_listings

    raw = read_raw_listings(spark, sf001)
    for field in ["product_id", "name", "category", "company", "description", "url"]:
        by_regex = F.btrim(F.regexp_replace(F.coalesce(F.col(field), F.lit("")), X.WHITESPACE_RUN, " "), F.lit(" "))
        differing = raw.where(X.normalize_text(field) != by_regex).count()
        blank_mismatch = raw.where(X.is_blank(field) != (by_regex == "")).count()
        assert differing == 0 and blank_mismatch == 0, field
