"""Whitespace normalisation of scraped text, as native Spark expressions.

Scraped fields carry tabs, line breaks and no-break spaces.  Java's ``\\s``
and Spark's ``trim`` know only ASCII whitespace, so the character class below
spells out Unicode white space: the ASCII controls tab to carriage return,
the information separators U+001C to U+001F, next line U+0085 and every space,
line and paragraph separator (``\\p{Z}``).  U+200B is not white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as a Java regex character class.
WHITESPACE = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
WHITESPACE_RUN = WHITESPACE + "+"
NOT_WHITESPACE = "[^" + WHITESPACE[1:]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: str | Column) -> Column:
    """NULL to '', whitespace runs to one space, no space at either end."""
    return F.btrim(F.regexp_replace(F.coalesce(col_of(c), F.lit("")), WHITESPACE_RUN, " "), F.lit(" "))


def is_blank(c: str | Column) -> Column:
    """True when ``normalize_text(c)`` would be '': NULL or only white space."""
    return ~F.coalesce(col_of(c), F.lit("")).rlike(NOT_WHITESPACE)


def first_words(c: str | Column, n: int) -> Column:
    """The first ``n`` whitespace-separated words, joined by single spaces."""
    text = normalize_text(c)
    return F.regexp_extract(text, "^[^ ]+(?: [^ ]+){0,%d}" % (n - 1), 0)
