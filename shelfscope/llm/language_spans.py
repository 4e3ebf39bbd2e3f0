"""Language identification of mixed-language texts.

A word's script narrows the languages it can belong to.  Each remaining language
scores the word by its letter trigrams, and the best path through the words of a
text (Viterbi), which pays a fixed penalty for every change of language, labels
spans.  The text takes the language with the most letters.

Most texts stay in one language.  That is proven first, without walking the
path: no run of words may gain more in another language than half of what one
change costs.  A path of n spans then gains at most n halves and pays n - 1 changes.

Defined results: a text that is null or has no letter is ``und`` with score 0.
If nothing can be learned every text is ``und``.  Ties go to the language that
sorts first.  Rows that repeat are labelled alike.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.common import WORKER_ROWS, map_arrow, short_enough

# For each language, so that rare ones are learned too.
MAX_TRAINING_DOCUMENTS = 1_500
SWITCH_PENALTY = 12.0
UNKNOWN = "und"
KNOWN_WORDS = 1_000_000

# First code points of Unicode ranges and the script that starts there.
SCRIPTS = [
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0900, "indic"),
    (0x0E00, "thai"),
    (0x1000, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x3040, "kana"),
    (0x3100, "han"),
    (0xAC00, "hangul"),
    (0xD7B0, "other"),
    (0xF900, "han"),
    (0xFB00, "other"),
]
_SCRIPT_STARTS = [start for start, _ in SCRIPTS]

words_of = re.compile(r"[^\W\d_]+").findall


def script_of(word: str) -> str:
    return SCRIPTS[bisect_right(_SCRIPT_STARTS, ord(word[0])) - 1][1]


def trigrams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


class WordScores:
    """Log-likelihood of words under each language, from counts of words."""

    def __init__(self, counts: list[tuple[str, str, int]]) -> None:
        self.languages = sorted({lang for lang, _, _ in counts})
        self.index: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.languages)))
        self.scripts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(self.languages)))
        seen: dict[str, Counter] = {lang: Counter() for lang in self.languages}
        for lang, word, n in counts:
            self.scripts[script_of(word)][self.languages.index(lang)] += n
            for gram in trigrams(word):
                seen[lang][gram] += n
        grams = sorted(set().union(*seen.values()))
        table = np.array([[seen[lang][g] for lang in self.languages] for g in grams], dtype=np.float64).reshape(len(grams), len(self.languages)) + 0.5
        total = table.sum(axis=0)
        self.grams = {gram: row for row, gram in enumerate(grams)}
        # The last row is for trigrams that no language has.
        unseen = np.log(0.5 / total) if len(grams) else np.zeros(len(self.languages))
        self.table = np.vstack([np.log(table / total), unseen]) if len(grams) else unseen[None]
        usual = sum(self.scripts.values(), np.zeros(len(self.languages)))
        # A language writes a script if a hundredth of its words are in it.
        self.outside = {name: np.where(n >= 0.01 * np.maximum(usual, 1), 0.0, -50.0) for name, n in self.scripts.items()}

    def of(self, words: list[str]) -> np.ndarray:
        """A row of scores for each word; each word is scored once."""
        new = [w for w in dict.fromkeys(words) if w not in self.index]
        if new:
            self._score(new)
        return self.scores[[self.index[w] for w in words]]

    def _score(self, words: list[str]) -> None:
        row_of, unseen = self.grams.get, len(self.grams)
        rows, starts = [], []
        for word in words:
            starts.append(len(rows))
            rows += [row_of(gram, unseen) for gram in trigrams(word)]
        score = np.add.reduceat(self.table[rows], starts, axis=0)
        score -= score.max(axis=1, keepdims=True)
        for at, word in enumerate(words):
            allowed = self.outside.get(script_of(word))
            # No language has this script: the word tells nothing.
            score[at] = 0 if allowed is None else score[at] + allowed
        first, last = len(self.index), len(self.index) + len(words)
        if last > len(self.scores):
            self.scores = np.vstack([self.scores, np.zeros((last, len(self.languages)))])
        self.scores[first:last] = np.maximum(score, -50)
        self.index.update(zip(words, range(first, last)))

    def forget(self) -> None:
        self.index.clear()


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the path with the highest total."""
    whole = int(np.argmax(scores.sum(axis=0)))
    gain = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores - scores[:, whole : whole + 1], axis=0)])
    if (gain - np.minimum.accumulate(gain, axis=0)).max() <= penalty / 2:
        return np.full(len(scores), whole)
    came_from, total = [], scores[0].tolist()
    languages = range(len(total))
    for word in scores[1:].tolist():
        best = max(languages, key=total.__getitem__)
        change = total[best] - penalty
        came_from.append([k if total[k] >= change else best for k in languages])
        total = [max(total[k], change) + word[k] for k in languages]
    at = max(languages, key=total.__getitem__)
    path = [at, *accumulate(reversed(came_from), lambda here, step: step[here], initial=at)][1:]
    return np.array(path[::-1])


def spans_of(text: str, known: WordScores, penalty: float) -> tuple[str, float, int]:
    """Main language, its share of the letters, and the number of spans."""
    words = words_of(text.lower())
    # Words may consist of fractions or Roman numeral signs alone.
    if not known.languages or not any(c.isalpha() for w in words for c in w):
        return UNKNOWN, 0.0, 0
    path = best_path(known.of(words), penalty)
    letters = np.bincount(path, weights=[len(w) for w in words], minlength=len(known.languages))
    main = int(np.argmax(letters))
    return known.languages[main], float(letters[main] / letters.sum()), int(np.count_nonzero(np.diff(path))) + 1


def learn(labelled: DataFrame) -> list[tuple[str, str, int]]:
    """Counts of words per language (``lang``, ``text``), counted in Spark."""
    word = F.explode(F.split(F.lower("text"), r"[^\p{L}]+"))
    rows = labelled.select("lang", word.alias("word")).where("word != ''").groupBy("lang", "word").count()
    return [tuple(r) for r in rows.collect()]


def label_texts(docs: DataFrame, counts: list[tuple[str, str, int]], penalty: float = SWITCH_PENALTY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` and ``n_spans`` of every text."""
    # A Python worker keeps this dictionary, and so its scored words, between tasks.
    shared = docs.sparkSession.sparkContext.broadcast({"counts": counts})
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "scores" not in shared.value:
            shared.value["scores"] = WordScores(shared.value["counts"])
        known = shared.value["scores"]
        for whole in batches:
            for start in range(0, whole.num_rows, WORKER_ROWS):
                batch = whole.slice(start, WORKER_ROWS)
                found = []
                for text in batch.column(1).to_pylist():
                    if len(known.index) > KNOWN_WORDS:
                        known.forget()
                    found.append(spans_of(text or "", known, penalty))
                lang, score, spans = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(spans, pa.int64())], names=[id_col, "lang_pred", "score", "n_spans"])

    return map_arrow(docs.select(id_col, text_col), run, f"`{id_col}` {id_type}, lang_pred string, score double, n_spans bigint")


def document_languages(docs: DataFrame, withheld: Column, max_training: int = MAX_TRAINING_DOCUMENTS) -> DataFrame:
    """Label every document by what at most ``max_training`` others of each language teach.

    ``withheld`` is a condition on ``doc_id`` for rows never to learn from.
    """
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 32)
    learnable = docs.where(F.col("lang").isNotNull() & ~withheld).select("doc_id", "lang", draw.alias("draw"))
    # A common language only sends the lowest draws on, several times as many as are taken.
    sizes = learnable.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    few = learnable.join(F.broadcast(sizes), "lang").where(F.col("draw").cast("double") * F.col("texts") <= 4.0 * max_training * 2**32)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id"))
    chosen = few.withColumn("place", place).where(F.col("place") <= max_training).select("doc_id", "lang").distinct()
    counts = learn(docs.where(short_enough()).select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]))
    return label_texts(docs, counts).select("doc_id", F.coalesce(withheld, F.lit(False)).alias("held_out"), "lang_pred", "score", "n_spans")
