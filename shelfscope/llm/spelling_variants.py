"""Spelling variants: words that differ by one letter, grouped under the commoner one.

Every word is taken as the multiset of its letters, a binary vector in which one
inserted, deleted or replaced letter changes at most two places.  The letters are dealt
to a few parts.  A change of two places leaves all but two parts as they
were, and a change of one place all but one.  So two close words agree in one
of the signatures that leave out that many parts, and an equi-join on
signatures finds every close pair.  One half of a word is also untouched by a single change,
so signatures hold that half and the length too, which keeps their groups small.
Pairs that meet are compared letter by letter.

Defined results: null texts have no words.  Words are runs of Latin letters with
A-Z in lower case.  Rows that repeat count again.  An empty table gives no words.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.common import map_arrow, text_batches, written

LETTER_RUNS = re.compile("[A-Za-z\xc0-\xff]+")
# Different words that a task counts before it hands on their numbers.
COUNTED_WORDS = 500_000
PARTS = 4
# A word takes the form of a near word that is at least this many times as common.
COMMONER = 2


def latin_words(text: bytes) -> list[str]:
    """The runs of Latin letters in a text, with A-Z, and no other letters, in lower case."""
    return LETTER_RUNS.findall(text.lower().decode())


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its number in all texts, for words long and frequent enough.

    Tasks add up their own words first, so frequent ones cost no shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for _, texts in text_batches(batches):
            for text in texts:
                counts.update(latin_words(text))
            if len(counts) > COUNTED_WORDS:
                yield counted()
                counts.clear()
        yield counted()

    found = map_arrow(docs.select(F.lit(0).alias("none"), text_col), run, "word string, n bigint")
    return found.where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _signatures(kind: str, length: Column, halves: tuple[Column, Column], parts: list[Column], left_out: int) -> list[Column]:
    """Hashes of each half with the letters of all parts but ``left_out``."""
    kept = itertools.combinations(parts, len(parts) - left_out)
    return [F.xxhash64(F.lit(f"{kind}{side}{i}"), length, half, *some) for i, some in enumerate(kept) for side, half in enumerate(halves)]


def signed_words(words: DataFrame) -> DataFrame:
    """``word`` and ``n`` with ``shorter`` and ``longer``, its signatures in either role of a pair.

    Words of equal length have the same signatures in both roles.
    """
    word, length = F.col("word"), F.length("word")

    def part(number: int) -> Column:
        return F.array_join(F.filter("letters", lambda letter: F.ascii(letter) % PARTS == number), "").alias(f"part{number}")

    letters = words.select("word", "n", F.array_sort(F.split("word", "")).alias("letters"))
    dealt = letters.select("word", "n", *map(part, range(PARTS)))
    parts = [F.col(f"part{number}") for number in range(PARTS)]
    coarse = [F.concat_ws(" ", *parts[: PARTS // 2]), F.concat_ws(" ", *parts[PARTS // 2 :])]
    middle = F.floor(length / 2).cast("int")
    same = _signatures("same", length, (F.left(word, middle), F.substring(word, middle + 1, length)), parts, 2)
    shorter = _signatures("one more", length + 1, (F.left(word, middle), F.substring(word, middle + 1, length)), coarse, 1)
    middle = F.floor((length - 1) / 2).cast("int")
    longer = _signatures("one more", length, (F.left(word, middle), F.substring(word, middle + 2, length)), coarse, 1)
    return dealt.select("word", "n", F.array(*same, *shorter).alias("shorter"), F.array(*same, *longer).alias("longer"))


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of words that differ by one letter, in both directions.

    Columns ``word``, ``near`` and ``near_n``, the count of the near word.
    """
    signed = written(signed_words(words), "signed-words")
    a = signed.select(F.explode("shorter").alias("signature"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = signed.select(F.explode("longer").alias("signature"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    ordered = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    met = a.join(b, (a["signature"] == b["signature"]) & ordered & (F.levenshtein("a", "b", 1) == 1))
    pairs = met.groupBy("a", "b").agg(F.first("a_n").alias("a_n"), F.first("b_n").alias("b_n"))
    directions = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return pairs.select(F.inline(directions))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its chain of forms leads to.

    Each pass doubles the steps taken.  Forms get commoner at every step, so chains end.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Every word with the commoner word that it is taken for, if any.

    Columns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  ``form`` is the
    commonest word one letter away (ties: the first in code-point order) where it is at least
    twice as common; ``root`` follows forms to the last.
    """
    words = written(count_words(docs, text_col, least_letters, least_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    nearest = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    commoner = -F.col("best.less") >= COMMONER * F.col("n")
    judged = words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(commoner, F.col("best.form")).alias("form"), F.when(commoner, -F.col("best.less")).alias("form_n")
    )
    judged = written(judged, "word-forms")
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
