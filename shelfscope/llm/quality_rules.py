"""Rules that good texts keep, asked in the order that rejects most for its cost.

Every rule looks at a whole text and says whether it rejects it.  A text is kept if no
rule does, so the order never changes a verdict, only how soon it is known: the
cascade stops at the first rejection.  On a small sample each rule is timed alone
and its rejections are counted; then the rules run by rejections per second.

Measures that several rules share are taken once per text, when first asked for.

Defined results: words are separated by ASCII white space.  A null, empty or blank
text has no words and fails.  Rows that repeat get the same verdict.  An empty table
gives no rows.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscope.llm.common import map_arrow, text_batches

SYMBOLS = b"#*$%&|<>"
SPACES = b"\t\n\x0b\x0c\r "
# The order of the rules is measured on this share of the rows, and on no more than so many.
SAMPLE_SHARE, MAX_SAMPLE = 0.05, 1_000


class Text:
    """A text and what rules measure on it."""

    def __init__(self, data: bytes) -> None:
        self.data = data

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def word_chars(self) -> int:
        """Characters in words."""
        return len(self.data.decode("utf-8", "replace")) - sum(map(self.data.count, [SPACES[i : i + 1] for i in range(len(SPACES))]))

    @cached_property
    def symbols(self) -> int:
        return sum(map(self.data.count, [SYMBOLS[i : i + 1] for i in range(len(SYMBOLS))]))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def repeated_lines(self) -> int:
        """Lines that equal an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words in windows of three that occur more than once."""
        if len(self.words) < 4:
            return 0
        numbers: dict[bytes, int] = {}
        ids = np.array([numbers.setdefault(w, len(numbers)) for w in self.words], dtype=np.int64)
        pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
        _, which, counts = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
        again = np.concatenate((counts[which] > 1, [False, False]))
        return int(np.count_nonzero(again | np.roll(again, 1) | np.roll(again, 2)))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


_SHOUTED = re.compile(rb"(?<![^\s])[A-Z][A-Z]+(?![a-z])").findall
_WITH_LETTER = re.compile(rb"[^\s]*[A-Za-z\x80-\xff][^\s]*").findall
_DOTTED_END = (b"...", "…".encode())

# Rules that decide alone whether a text can be used at all.
FEW_WORDS = Rule("few words", lambda t: len(t.words) < 50)
REPETITIVE = Rule("repetitive", lambda t: 100 * t.repeated_words > 50 * len(t.words))
BASE_RULES = (FEW_WORDS, REPETITIVE)
RULES = (
    *BASE_RULES,
    Rule("many symbols", lambda t: 10 * t.symbols > len(t.words)),
    Rule("repeated lines", lambda t: 2 * t.repeated_lines > len(t.lines)),
    Rule("very short words", lambda t: t.word_chars < 2 * len(t.words)),
    Rule("few words with letters", lambda t: 10 * len(_WITH_LETTER(t.data)) < 7 * len(t.words)),
    Rule("mostly capitals", lambda t: 2 * len(_SHOUTED(t.data)) > len(t.words)),
    Rule("lines cut short", lambda t: 10 * sum(line.rstrip().endswith(_DOTTED_END) for line in t.lines) > 3 * len(t.lines)),
)


def rank_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> list[Rule]:
    """``rules`` with those first that reject most texts per second of work.

    Both are measured in a task on a bounded sample of ``docs``.  Rules that reject nothing
    there come last, cheap ones first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_batches(batches):
            for place, rule in enumerate(rules):
                fresh = [Text(t) for t in texts]
                begun = time.perf_counter()
                rejected = sum(map(rule.rejects, fresh))
                yield pa.RecordBatch.from_pydict({"rule": [place], "seconds": [time.perf_counter() - begun], "rejected": [float(rejected)]})

    sample = docs.select(docs[text_col].isNull().alias("none"), text_col).sample(SAMPLE_SHARE, seed=1).limit(MAX_SAMPLE)
    measured = map_arrow(sample, run, "rule bigint, seconds double, rejected double").groupBy("rule").sum("seconds", "rejected").collect()
    figures = {r["rule"]: (r["sum(seconds)"], r["sum(rejected)"]) for r in measured}

    def rank(place: int) -> tuple[float, float]:
        seconds, rejected = figures.get(place, (0.0, 0.0))
        return -rejected / max(seconds, 1e-9), seconds

    return [rules[place] for place in sorted(range(len(rules)), key=rank)]


def judge_texts(docs: DataFrame, rules: Sequence[Rule] = RULES, base: Sequence[Rule] = BASE_RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the measures of each text, ``base_failed`` and ``kept``.

    Columns in between: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``.  ``base_failed`` tells whether a rule of ``base`` rejects the text, ``kept``
    whether none of ``base`` and ``rules`` does.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    cascade = [r for r in rank_rules(docs, rules, text_col) if r not in base]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            rows = []
            for text in map(Text, texts):
                failed = any(rule.rejects(text) for rule in base)
                kept = not failed and not any(rule.rejects(text) for rule in cascade)
                rows.append((len(text.words), text.word_chars, text.symbols, text.repeated_lines, text.repeated_words, failed, kept))
            columns = [pa.array(c) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"])

    measures = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    return map_arrow(docs.select(id_col, text_col), run, f"`{id_col}` {id_type}, {measures}, base_failed boolean, kept boolean")
