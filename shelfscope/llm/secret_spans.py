"""Secrets in texts: known formats, and strings too random to be prose.

Known formats are assignments to names like ``password``, access keys and long
hexadecimal strings.  Other strings without spaces are candidates: over a
window that slides along each one, the Shannon entropy of the characters is kept
up to date from the counts of the two characters that change.  A candidate is
reported if a window reaches the limit of its character class, unless an
allow-list entry fits it or it overlaps a known format.

Everything runs as SQL expressions, in time that grows with the length of the text.

Defined results: a null text has no spans.  Spans count code points, end
exclusive, in the order of their start, then ``assign``, ``access``, ``hex``,
``entropy``.  Rows that repeat get the same spans.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "entropy"]
LEAST_VALUE = 12

WINDOW = 20
# Least entropy in bits of a 20-character window, by character class.
HEX_LIMIT, MIXED_LIMIT = 2.9, 3.8
# File paths: short first folders, and only names made of words, numbers and short
# codes.  Keys in base64 have slashes too, but mix capitals, small letters and digits.
WORDS = r"(?:[A-Z]*+[a-z]{3,}+|[A-Z]{2,}+|[0-9]++)++"
NAME = rf"(?:(?:[a-z0-9]{{1,12}}|[A-Z0-9]{{1,12}}|[A-Za-z]{{1,12}}|{WORDS})(?![A-Za-z0-9])|[_=+-])++"
FILE_PATH = rf"^(?=/?(?:[A-Za-z0-9_-]{{1,15}}/){{2}})/?(?:{NAME}(?:/|$))++$"
# Random-looking strings that are no secrets: UUIDs, placeholders, separators, file paths.
ALLOWED = [r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"(?i)example|placeholder|changeme", r"[-_=]{4,}", FILE_PATH]


BLOCK = 256
SPAN = "struct<start:int,kind:int,end:int>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(items: Column, begin: int, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """What ``step`` gives for each item and the running number before it.

    ``step`` returns a struct of the next number (``at``) and the result
    (``out``, of type ``kind``).  Results are gathered in blocks, as appending to
    one long array would copy it every time.
    """
    none = F.array().cast(f"array<{kind}>")

    def one(state: Column, item: Column) -> Column:
        return _bound(step(state["at"], item), lambda moved: F.struct(moved["at"].alias("at"), F.concat(state["found"], F.array(moved["out"])).alias("found")))

    def over(whole: Column) -> Column:
        def block(state: Column, first: Column) -> Column:
            within = F.aggregate(F.slice(whole, first, F.lit(BLOCK)), F.struct(state["at"].alias("at"), none.alias("found")), one)
            return _bound(within, lambda done: F.struct(done["at"].alias("at"), F.concat(state["found"], F.array(done["found"])).alias("found")))

        start = F.struct(F.lit(begin).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("found"))
        blocks = F.aggregate(F.sequence(F.lit(1), F.size(whole), F.lit(BLOCK)), start, block)
        return F.when(F.size(whole) > 0, F.flatten(blocks["found"])).otherwise(none)

    return _bound(items, over)


def _places(text: str, matches: str, pattern: str, kind: int) -> Column:
    """Start, kind and end of each match, from the lengths of what is between."""
    gaps = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)), F.length)
    pairs = F.arrays_zip(gaps.alias("gap"), F.transform(matches, F.length).alias("size"))

    def step(at: Column, pair: Column) -> Column:
        start = at + pair["gap"]
        end = start + pair["size"]
        return F.struct(end.alias("at"), F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")).alias("out"))

    return F.when(F.size(matches) > 0, _running(pairs, 0, step, SPAN)).otherwise(F.array().cast(f"array<{SPAN}>"))


def _apart(assigned: Column, others: Column) -> Column:
    """``others`` without those that overlap one of ``assigned``.

    Spans of one kind are apart from each other, so one pass forward finds those
    that an earlier assignment reaches and one pass backward those that reach a later one.
    """
    first = len(KINDS)  # stands for the kind of spans that are dropped

    def mark(span: Column, hit: Column) -> Column:
        return F.struct(span["start"].alias("start"), F.when(hit, first).otherwise(span["kind"]).alias("kind"), span["end"].alias("end")).alias("out")

    def forward(reached: Column, span: Column) -> Column:
        assign = span["kind"] == 0
        return F.struct(F.when(assign, span["end"]).otherwise(reached).alias("at"), mark(span, ~assign & (reached > span["start"])))

    def backward(begins: Column, span: Column) -> Column:
        assign = span["kind"] == 0
        return F.struct(F.when(assign, span["start"]).otherwise(begins).alias("at"), mark(span, ~assign & (begins < span["end"])))

    once = _running(F.array_sort(F.concat(assigned, others)), 0, forward, SPAN)
    both = _running(F.reverse(once), 2**31 - 1, backward, SPAN)
    return F.filter(both, lambda s: (s["kind"] > 0) & (s["kind"] < first))


def _times(window: Column, character: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, character, F.lit("")))


def _gains(width: int) -> tuple[Column, Column]:
    """By a character's count: what count * log2(count) gains if it leaves, and if it enters."""
    weight = [n * math.log2(n) if n else 0.0 for n in range(width + 2)]
    leaves = [0.0] + [weight[n - 1] - weight[n] for n in range(1, width + 1)]
    enters = [weight[n + 1] - weight[n] for n in range(width + 1)]
    return F.array(*map(F.lit, leaves)), F.array(*map(F.lit, enters))


def highest_entropy(value: Column, width: int = WINDOW) -> Column:
    """The highest Shannon entropy of any ``width`` characters in a row."""
    first = F.substring(value, 1, width)
    leaving, entering = _gains(width)
    # The sum of count * log2(count) over the characters of the first window.
    begin = F.aggregate(F.split(first, ""), F.lit(0.0), lambda total, c: total + F.log2(_times(first, c)))

    def slide(state: Column, enters: Column) -> Column:
        window = state["window"]
        leaves = F.substring(window, 1, 1)
        moved = state["sum"] + F.get(leaving, _times(window, leaves)) + F.get(entering, _times(window, enters))
        return F.struct(
            F.concat(F.substring(window, 2, width - 1), enters).alias("window"),
            F.when(leaves == enters, state["sum"]).otherwise(moved).alias("sum"),
            F.least(state["least"], state["sum"]).alias("least"),
        )

    more = F.slice(F.split(value, ""), F.lit(width + 1), F.greatest(F.length(value) - width, F.lit(0)))
    start = F.struct(first.alias("window"), begin.alias("sum"), F.lit(float("inf")).alias("least"))
    least = F.aggregate(more, start, slide, lambda end: F.least(end["least"], end["sum"]))
    return F.log2(F.lit(float(width))) - least / width


def looks_random(value: Column, allowed: list[str]) -> Column:
    """Whether a candidate reaches the entropy limit of its character class."""
    limit = F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_LIMIT).otherwise(MIXED_LIMIT)
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    # A candidate that holds one of the other formats is reported as that.
    listed = value.rlike(ACCESS) | value.rlike(HEX)
    for pattern in allowed:
        listed = listed | value.rlike(pattern)
    return F.when(mixed & ~listed, highest_entropy(value) >= limit).otherwise(False)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed: list[str] | None = None) -> DataFrame:
    """``id_col`` and ``spans``, an array of (start, kind, end) with the kind's place in ``KINDS``.

    ``allowed`` lists patterns of candidates to leave out.
    """
    allowed = ALLOWED if allowed is None else allowed
    found = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    patterns = [ASSIGN, ACCESS, HEX, CANDIDATE]
    found = found.select("id", "body", *[F.regexp_extract_all("body", F.lit(p), F.lit(0)).alias(f"m{i}") for i, p in enumerate(patterns)])
    # Spans of assignments are kept by the length of the assigned value.
    long_enough = F.transform("m0", lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= LEAST_VALUE)
    random = F.transform("m3", lambda m: looks_random(m, allowed))

    def chosen(i: int, wanted: Column) -> Column:
        pairs = F.arrays_zip(_places("body", f"m{i}", patterns[i], i).alias("span"), wanted.alias("wanted"))
        return F.transform(F.filter(pairs, lambda p: p["wanted"]), lambda p: p["span"])

    assigned, others = chosen(0, long_enough), chosen(3, random)
    free = _bound(F.struct(assigned.alias("a"), others.alias("o")), lambda s: F.concat(s["a"], F.when((F.size(s["a"]) > 0) & (F.size(s["o"]) > 0), _apart(s["a"], s["o"])).otherwise(s["o"])))
    spans = F.concat(free, _places("body", "m1", ACCESS, 1), _places("body", "m2", HEX, 2))
    return found.select(F.col("id").alias(id_col), F.array_sort(spans).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"], s["end"])), ",")
