"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What a line looks like (length, symbols, capitals,
words said twice in a row, ...) and what its neighbours look like gives each
label a potential; a second set of weights scores label changes between lines.
The forward-backward marginals of the lines, weighted by their length, make the
score of the document.

The field is fitted on labelled documents, at most ``MAX_TRAINING_DOCUMENTS`` of
them and none over 64 KB, whose lines all take the document's label.

Defined results: a null or empty text is one empty line and gets that line's
marginal.  Lines of a text keep their order; the score never depends on other
documents.  Rows that repeat score alike, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.common import WORKER_ROWS, map_arrow, short_enough

MAX_TRAINING_DOCUMENTS = 3_000
THRESHOLD = 0.3
LINE_FEATURES = 11


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of each line of all texts, and lines per text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    lines = np.diff(np.searchsorted(ends, text_ends, side="left"), prepend=0)

    def count(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
        return (total[ends] - total[starts]).astype(np.float64)

    upper = (data >= 65) & (data <= 90)
    lower = (data >= 97) & (data <= 122)
    digit = (data >= 48) & (data <= 57)
    space = data <= 32
    wide = data >= 128
    stop = np.isin(data, np.frombuffer(b".,;:'\"?-()", dtype=np.uint8))
    symbol = ~(upper | lower | digit | space | wide | stop)

    # Words as (length, sum of bytes): equal neighbours are a word said twice.
    edge = np.flatnonzero(np.diff(space.astype(np.int8), prepend=1))
    word_starts, word_ends = edge[::2], edge[1::2]
    weight = np.concatenate(([0], np.cumsum(data, dtype=np.int64)))
    word = (weight[word_ends] - weight[word_starts]) * 4096 + (word_ends - word_starts)
    said_twice = np.zeros(len(data), dtype=bool)
    said_twice[word_starts[1:][word[1:] == word[:-1]]] = True
    begins = np.zeros(len(data), dtype=bool)
    begins[word_starts] = True

    size = (ends - starts).astype(np.float64)
    some = np.maximum(size, 1)
    words = count(begins)
    letters = np.maximum(count(upper | lower | wide), 1)
    last = data[np.maximum(ends - 1, starts)]
    features = np.column_stack(
        [
            np.ones(len(size)),
            np.log1p(size) / 5,
            size == 0,
            np.minimum(count(symbol) / np.maximum(words, 1), 2),
            np.minimum(count(stop) / np.maximum(words, 1), 2),
            count(upper) / letters,
            count(digit) / some,
            words / some * 4,
            count(said_twice) / np.maximum(words, 1) * 3,
            np.isin(last, np.frombuffer(b".!?", dtype=np.uint8)),
            np.minimum(count(data == 124), 5) / 5,
        ]
    )
    return features, size, lines


def with_neighbours(features: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the line before and the line after."""
    first = np.cumsum(lines) - lines
    before = np.roll(features, 1, axis=0)
    before[first] = 0
    after = np.roll(features, -1, axis=0)
    after[first + lines - 1] = 0
    return np.hstack([features, before, after])


def marginals(potential: np.ndarray, change: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(good) of every line, and the expected label changes as a 2 x 2 table.

    ``potential`` holds log potentials per line and label, ``change`` those of
    neighbouring labels.  All texts advance together, line by line.
    """
    order = np.argsort(-lines, kind="stable")
    first = (np.cumsum(lines) - lines)[order]
    lines = lines[order]
    longest = int(lines[0])
    active = np.searchsorted(-lines, -np.arange(longest), side="left")  # texts with more lines than that
    local = np.exp(potential - potential.max(axis=1, keepdims=True))
    step = np.exp(change)
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[first] = local[first] / local[first].sum(axis=1, keepdims=True)
    for t in range(1, longest):
        at = first[: active[t]] + t
        state = (forward[at - 1] @ step) * local[at]
        forward[at] = state / state.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = first[: active[t]] + t
        ahead = local[at] * backward[at]
        pair = forward[at - 1][:, :, None] * step * ahead[:, None, :]
        expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        state = ahead @ step.T
        backward[at - 1] = state / state.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), expected


def fit_field(features: np.ndarray, lines: np.ndarray, good: np.ndarray, steps: int = 300, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the line features and of label changes, by gradient ascent.

    ``good`` holds the label of each text.  Both labels count the same in sum.
    """
    label = np.repeat(good.astype(np.float64), lines)
    share = np.clip(good.mean(), 0.01, 0.99)
    importance = np.repeat(np.where(good, 0.5 / share, 0.5 / (1 - share)), lines)
    same = np.array([((lines - 1) * ~good).sum(), ((lines - 1) * good).sum()], dtype=np.float64)
    weights, change = np.zeros(features.shape[1]), np.zeros((2, 2))
    speed_w, speed_c = np.zeros_like(weights), np.zeros_like(change)
    for _ in range(steps):
        potential = np.column_stack([np.zeros(len(features)), features @ weights])
        p, expected = marginals(potential, change, lines)
        slope_w = features.T @ ((label - p) * importance) / len(features) - ridge * weights
        slope_c = (np.diag(same) - expected) / len(features) - 0.05 * change
        speed_w = 0.9 * speed_w + slope_w
        speed_c = 0.9 * speed_c + slope_c
        weights += 0.5 * speed_w
        change += 0.5 * speed_c
    return weights, change


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for whole in batches:
        for start in range(0, whole.num_rows, WORKER_ROWS):
            batch = whole.slice(start, WORKER_ROWS)
            yield batch, [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> tuple[np.ndarray, np.ndarray]:
    """The field of a bounded set of labelled texts; features are made in tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _batches(batches):
            features, _, lines = line_features(texts)
            ends = np.concatenate(([0], np.cumsum(lines))) * LINE_FEATURES
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(features.ravel(), pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["good", "lines"])

    rows = map_arrow(labelled.select((F.col(label_col) == 1).alias("good"), text_col), run, "good boolean, lines array<float>").toPandas()
    if rows["good"].nunique() < 2:
        return np.zeros(3 * LINE_FEATURES), np.zeros((2, 2))
    lines = np.array([len(x) // LINE_FEATURES for x in rows["lines"]])
    features = np.concatenate(rows["lines"].to_list()).reshape(-1, LINE_FEATURES).astype(np.float64)
    return fit_field(with_neighbours(features, lines), lines, rows["good"].to_numpy(dtype=bool))


def score_texts(docs: DataFrame, field: tuple[np.ndarray, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1, higher is better) and ``bad_lines``."""
    weights, change = field
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _batches(batches):
            features, size, lines = line_features(texts)
            potential = np.column_stack([np.zeros(len(size)), with_neighbours(features, lines) @ weights])
            good, _ = marginals(potential, change, lines)
            first = np.cumsum(lines) - lines
            score = np.add.reduceat(good * (size + 1), first) / np.add.reduceat(size + 1, first)
            bad = np.add.reduceat((good < 0.5).astype(np.int64), first)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.clip(score, 0, 1)), pa.array(bad)], names=[id_col, "score", "bad_lines"])

    return map_arrow(docs.select(id_col, text_col), run, f"`{id_col}` {id_type}, score double, bad_lines bigint")


def learn_quality(docs: DataFrame, labels: DataFrame, withheld: Column, max_training: int = MAX_TRAINING_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """The field fitted on labelled documents that are not ``withheld``.

    ``withheld`` is a condition on ``doc_id``.  Labelled rows are chosen for
    training by a hash of their id, so the choice is the same in every run.
    """
    chosen = labels.where(F.col("quality").isNotNull() & ~withheld).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training)
    return train(docs.where(short_enough()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def quality_scores(docs: DataFrame, labels: DataFrame, withheld: Column, threshold: float = THRESHOLD, max_training: int = MAX_TRAINING_DOCUMENTS) -> DataFrame:
    """Score every document by what ``learn_quality`` learns from the others."""
    return score_texts(docs, learn_quality(docs, labels, withheld, max_training)).select(
        "doc_id", F.coalesce(withheld, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "bad_lines"
    )
