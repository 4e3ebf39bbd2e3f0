"""Passages of a text that repeat the same words over and over.

A run is a stretch of words that repeats with a period, at least four times over and
at least six words long, and that its neighbours do not continue.  In a segment of text,
a word that occurs less than four times cannot belong to a run there, so it splits the
segment.  The pieces are split again, since words get rarer within them, until
nothing changes.  Only what is left is compared with itself at each
distance (lag) that fits four times.

Defined results: words are separated by ASCII white space and compared as they are.
A null, empty or blank text has no words and no runs, and collapses to the empty
text.  Rows that repeat get the same runs.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.common import map_arrow, text_batches

LEAST_WORDS, LEAST_PERIODS = 6, 4
# Words compared after a place where a lag looks promising, before all are.
TRIAL_WORDS = 64
RUN_TYPE = "struct<start:bigint,length:bigint,period:bigint>"


def surviving_segments(words: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """The places of each segment in which every word is frequent enough for a run.

    ``words`` numbers the words of many texts in a row; ``text`` tells whose they are.
    """
    places, segment = np.arange(len(words)), text
    while len(places):
        _, which, counts = np.unique(segment * np.int64(len(words)) + words[places], return_inverse=True, return_counts=True)
        stays = (counts[which] >= LEAST_PERIODS) & (np.bincount(segment)[segment] >= LEAST_WORDS)
        if stays.all():
            break
        places, segment = places[stays], segment[stays]
        segment = np.cumsum((np.diff(places, prepend=-1) != 1) | (np.diff(segment, prepend=-1) != 0))
    return np.split(places, np.flatnonzero(np.diff(segment)) + 1) if len(places) else []


def promising(words: np.ndarray, lag: int, until: np.ndarray, period: np.ndarray) -> bool:
    """Whether there may be a run with period ``lag`` that is not known yet.

    A run holds three multiples of its period in a row, and two more periods of
    equal words from the first of them on.  Within a known run (``until`` its end, with
    ``period``), multiples of its period would only find the same run again.
    """
    every = words[::lag]
    same = every[1:] == every[:-1]
    at = np.flatnonzero(same[1:] & same[:-1]) * lag
    at = at[(until[at] <= at + 2 * lag) | (lag % period[at] != 0)]
    for step in range(1, min(2 * lag, TRIAL_WORDS)):
        if not len(at):
            break
        at = at[at + lag + step < len(words)]
        at = at[words[at + step] == words[at + lag + step]]
    return len(at) > 0


def segment_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in a segment."""
    size = len(words)
    runs: dict[tuple[int, int], int] = {}
    # The run found last at each place: where it ends, and its period.
    until, period = np.zeros(size, dtype=np.int64), np.ones(size, dtype=np.int64)
    for lag in range(1, size // LEAST_PERIODS + 1):
        if not promising(words, lag, until, period):
            continue
        same = np.concatenate(([False], words[lag:] == words[:-lag], [False]))
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        lengths = edges[:, 1] - edges[:, 0] + lag
        long_enough = lengths >= max(LEAST_WORDS, LEAST_PERIODS * lag)
        for start, length in zip(edges[long_enough, 0].tolist(), lengths[long_enough].tolist()):
            if runs.setdefault((start, length), lag) == lag:
                until[start : start + length], period[start : start + length] = start + length, lag
    return [(start, length, lag) for (start, length), lag in runs.items()]


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``runs`` (``start``, ``length`` and ``period`` in words) and ``collapsed``.

    Runs are in the order of their start, then period.  ``collapsed`` is the text with one
    space between words, and of each run only the first period.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            split = [t.split() for t in texts]
            numbers: dict[bytes, int] = {}
            words = np.array([numbers.setdefault(w, len(numbers)) for ws in split for w in ws], dtype=np.int64)
            sizes = np.array([len(ws) for ws in split])
            first = np.cumsum(sizes) - sizes
            text = np.repeat(np.arange(len(split)), sizes)
            found: list[list[tuple[int, int, int]]] = [[] for _ in split]
            for places in surviving_segments(words, text):
                owner = text[places[0]]
                shift = int(places[0] - first[owner])
                found[owner] += [(start + shift, length, period) for start, length, period in segment_runs(words[places])]
            collapsed = []
            for ws, runs in zip(split, found):
                runs.sort(key=lambda r: (r[0], r[2]))
                if runs:
                    stays = np.ones(len(ws), dtype=bool)
                    for start, length, period in runs:
                        stays[start + period : start + length] = False
                    ws = [ws[i] for i in np.flatnonzero(stays)]
                collapsed.append(b" ".join(ws))
            flat = np.array([r for runs in found for r in runs], dtype=np.int64).reshape(-1, 3)
            fields = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], names=["start", "length", "period"])
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, fields), pa.array(collapsed, pa.binary()).cast(pa.string())], names=[id_col, "runs", "collapsed"])

    return map_arrow(docs.select(id_col, text_col), run, f"`{id_col}` {id_type}, runs array<{RUN_TYPE}>, collapsed string")


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text its number of runs, the run with most periods, and digests of all runs and of the collapsed text."""
    # Quotients of two numbers of this size are equal only if the fractions are.
    rank = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("before"), (-r["period"]).alias("less"), r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = find_runs(docs, id_col, text_col).select("*", F.array_max(rank)["run"].alias("most"))
    return found.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
