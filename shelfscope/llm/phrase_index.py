"""Benchmark phrases in training texts, through a positional inverted index.

The index stores a posting (term, document, position) for every training token
whose term occurs in the benchmark, and the length of each document.  A phrase
is looked up from its rarest terms: their posting lists, shifted by the place of
the term in the phrase, meet where the phrase may begin.  Only there are the
lists of the other terms read.  A window that is matched word for word is an
exact match; one that misses a few words is a proximity match.  A window that
misses at most ``m`` words has two of its ``m + 2`` rarest in place, so looking
where any two of them meet finds every match.

Everything runs as DataFrame operations.

Defined results: words are compared with A-Z in lower case.  A null or empty text
has no words and matches nothing.  An item shorter than the window is one window.
A proximity match has at least two words in place, however short the item is.
Items that repeat a text all count.  Items without an id are left out.  With an
empty benchmark no document is hit.  Rows that repeat an id, or have none, are
documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.common import written

WINDOW = 13
MISSING_WORDS = 3
# Words that must be in place for a match; an item of one word needs that one.
LEAST_FOUND = 2
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LENGTH_TERM = -1

# Rows of a few words each: broadcast up to some tens of MB, shuffled beyond.
BROADCAST_TERMS = 500_000
BROADCAST_DOCUMENTS = 2_000_000


def words_of(text: Column) -> Column:
    """The words of a text; the first and the last may be an empty string."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    # lower() would change letters beyond A-Z, but is much faster where there are none.
    small = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, upper, lower)).otherwise(F.lower(text))
    return F.split(F.coalesce(small, F.lit("")), SEPARATORS)


def _at_most(df: DataFrame, rows: int) -> DataFrame:
    """``df``, a written table, marked for broadcast if it is small enough."""
    return F.broadcast(df) if df.count() <= rows else df


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings ``term``, ``doc``, ``at`` of all tokens in ``terms`` (``word``, ``term``).

    ``doc`` numbers the rows of ``docs``.  One more posting for each, with
    ``LENGTH_TERM``, has its number of words and its ``id``.
    """
    end = F.lit("\n")  # no word looks like this
    words = docs.select(F.monotonically_increasing_id().alias("doc"), F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    blank = (F.get("words", F.lit(0)) == "").cast("int") + ((F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("int")
    tokens = words.select("doc", "id", (F.size("words") - blank).alias("length"), F.posexplode(F.concat("words", F.array(end))).alias("at", "word"))
    known = terms.unionByName(terms.sparkSession.createDataFrame([("\n", LENGTH_TERM)], "word string, term bigint"))
    known = _at_most(written(known, "index-terms"), BROADCAST_TERMS)
    whole = F.col("term") == LENGTH_TERM
    at = F.when(whole, F.col("length")).otherwise(F.col("at"))
    return written(tokens.join(known, "word").select("term", "doc", at.alias("at"), F.when(whole, F.col("id")).alias("id")), "postings")


def benchmark_words(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Words of each item (``item``, ``item_id``, ``words``) and their ``terms``."""
    words = F.filter(words_of(F.col(text_col)), lambda w: w != "")
    rows = items.where(F.col(id_col).isNotNull()).select(F.monotonically_increasing_id().alias("item"), F.col(id_col).alias("item_id"), words.alias("words"))
    rows = written(rows.where(F.size("words") > 0), "items")
    distinct = rows.select(F.explode("words").alias("word")).distinct()
    # Numbered by partition, then by row: no global sort.
    numbered = written(distinct.withColumn("term", F.monotonically_increasing_id()), "terms")
    return rows, numbered


def find_phrases(index: DataFrame, items: DataFrame, terms: DataFrame, window: int = WINDOW, missing: int = MISSING_WORDS) -> DataFrame:
    """Places where windows of an item occur, exactly or nearly.

    One row for each document, item and ``shift`` (document position minus item
    position): ``starts`` of exact windows in the item, their ``size``, and
    ``best``, the most words that any window there has in place.  Rows with
    ``best >= size - missing`` are returned, if ``LEAST_FOUND`` words are in place.
    """
    seen = index.where(F.col("term") != LENGTH_TERM).groupBy("term").agg(F.count(F.lit(1)).alias("frequency"))
    placed = written(
        items.select("item", F.size("words").alias("length"), F.posexplode("words").alias("in_item", "word"))
        .join(terms, "word")
        .join(seen, "term", "left")
        .select("item", "length", "in_item", "term", F.coalesce("frequency", F.lit(0)).alias("frequency")),
        "item-words",
    )
    size = F.least(F.lit(window), F.col("length"))
    ordered = placed.groupBy("item", "length").agg(F.array_sort(F.collect_list(F.struct("in_item", "frequency", "term"))).alias("words"))
    begins = F.explode(F.sequence(F.lit(1), F.col("length") - size + 1)).alias("begin")
    rarest = F.slice(F.array_sort(F.transform(F.slice("words", F.col("begin"), size), lambda w: F.struct(w["frequency"], w["in_item"], w["term"]))), 1, missing + LEAST_FOUND)
    found_terms = F.filter(rarest, lambda w: w["frequency"] > 0)
    anchors = (
        ordered.select("item", "length", "words", begins)
        .select("item", "length", F.explode(found_terms).alias("word"))
        .select("item", "length", F.col("word.in_item").alias("in_item"), F.col("word.term").alias("term"))
        .distinct()
    )
    anchors = _at_most(written(anchors, "rarest-words"), BROADCAST_TERMS)
    shift = (F.col("at") - F.col("in_item")).alias("shift")
    meets = (
        index.join(anchors, "term")
        .groupBy("doc", "item", "length", shift)
        .agg(F.count(F.lit(1)).alias("found"))
        .where(F.col("found") >= F.least(F.lit(LEAST_FOUND), F.col("length")))
        .select("doc", "item", "shift")
    )
    meets = written(meets, "phrase-candidates")

    # The other words: postings of the candidate documents at the expected places.
    expected = meets.join(placed, "item").select("doc", "item", "length", "shift", "in_item", "term", (F.col("shift") + F.col("in_item")).alias("at"))
    nearby = index.join(_at_most(written(meets.select("doc").distinct(), "candidate-documents"), BROADCAST_DOCUMENTS), "doc", "left_semi")
    matched = expected.join(nearby, ["doc", "at", "term"]).groupBy("doc", "item", "length", "shift").agg(F.array_sort(F.collect_list("in_item")).alias("places"))

    last = size - 1
    exact = F.filter("places", lambda p, i: F.get("places", i + last) == p + last)
    best = F.array_max(F.transform("places", lambda p: F.size(F.filter("places", lambda q: (q >= p) & (q <= p + last)))))
    matched = matched.select("doc", "item", "shift", size.alias("size"), exact.alias("starts"), best.alias("best"))
    return matched.where(F.col("best") >= F.greatest(F.col("size") - missing, F.least(F.lit(LEAST_FOUND), F.col("size"))))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, least_share: float = 0.05) -> DataFrame:
    """Per document the words inside exact windows, and the items they come from.

    A document is contaminated if at least ``least_share`` of its words are hit.
    ``n_near_items`` counts items that only have proximity matches.
    """
    items, terms = benchmark_words(benchmark)
    index = build_index(docs, terms)
    matches = written(find_phrases(index, items, terms, window), "phrases")
    exact = matches.where(F.size("starts") > 0)
    covered = F.array_distinct(F.flatten(F.transform("starts", lambda s: F.sequence(F.col("shift") + s, F.col("shift") + s + F.col("size") - 1))))
    hits = exact.select("doc", F.explode(covered).alias("at")).distinct().groupBy("doc").agg(F.count(F.lit(1)).alias("n_hit"))
    named = matches.join(items.select("item", F.col("item_id").cast("string").alias("item_id")), "item")
    named = named.groupBy("doc", "item_id").agg(F.max((F.size("starts") > 0).cast("int")).alias("exact"))
    named = named.groupBy("doc").agg(
        F.array_sort(F.collect_list(F.when(F.col("exact") == 1, F.col("item_id")))).alias("item_ids"), F.sum(1 - F.col("exact")).alias("n_near_items")
    )
    lengths = index.where(F.col("term") == LENGTH_TERM).select("doc", "id", F.col("at").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return lengths.join(hits, "doc", "left").join(named, "doc", "left").select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * least_share)).alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"),
    )
