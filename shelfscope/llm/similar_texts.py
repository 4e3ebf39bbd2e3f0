"""Near duplicates by the Jaccard similarity of word shingles, without a miss.

Two sets as similar as asked share one of their first few shingles, if all sets
list theirs in one order; rare shingles (those with many letters) come first, and
those of passages that many texts quote come last.  Texts that share one are
brought together in groups, so a common passage alone brings no texts together.  In a group, a
signature tree holds the OR of the members' shingle bitmaps and their range of
sizes.  Two subtrees are only opened against each other if their
bitmaps and sizes leave room for enough common shingles; pairs of leaves that
pass are compared exactly.  Pairs already linked through others are not compared.

Texts with the same set of shingles are one class and compared once.  A group
too large for one task is cut into tiles, so that each pair of its members still
meets in one of them.

Defined results: words are compared with A-Z in lower case.  A text with fewer
words than a shingle is one shingle; null, empty or blank texts have none and are
linked with nothing.  Shingles are compared by 64 bits: their length and a hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

import shelfscope
from shelfscope.llm.common import WORKER_ROWS, map_arrow, written
from shelfscope.operators.components import connected_components

LEAST_BITS, MOST_BITS = 1024, 16_384
FANOUT = 8
# Words of bitmap that are compared at a time: 32 MB.
PAIR_WORDS = 4_000_000
# Shingles in a group that one task compares: about 250 MB.
TILE_SHINGLES = 3_000_000
BROADCAST_MEMBERS = 1_000_000
# A shingle among the first ones of more texts than this is frequent.
FREQUENT_TEXTS = 200
# So many of the most frequent shingles are listed last: 8 MB.
MOST_FREQUENT = 1_000_000
LAST = np.uint64(255 << 56)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, rare ones first.

    A shingle is a number: 255 less its letters (8 bits), then a hash (56 bits).
    """
    words = [t.lower().split() for t in texts]
    flat = [w for ws in words for w in ws]
    if not flat:
        return [np.empty(0, dtype=np.uint64) for _ in texts]
    hashes = pd.util.hash_array(np.array([*flat, b""], dtype=object)[:-1], categorize=False)
    sizes = np.fromiter(map(len, flat), dtype=np.int64, count=len(flat))
    sets, at = [], 0
    for ws in words:
        n = len(ws)
        taken = min(width, n)
        count = n - taken + 1 if n else 0
        mixed, letters = np.zeros(count, dtype=np.uint64), np.zeros(count, dtype=np.int64)
        for k in range(taken):
            mixed = (mixed ^ hashes[at + k : at + k + count]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            letters += sizes[at + k : at + k + count]
        rarity = (255 - np.minimum(letters, 255)).astype(np.uint64) << np.uint64(56)
        sets.append(np.unique(rarity | (mixed >> np.uint64(8))))
        at += n
    return sets


def frequent_last(sets: list[np.ndarray], frequent: np.ndarray) -> list[np.ndarray]:
    """The sets with the shingles in ``frequent``, which is sorted, at their end."""
    if not len(frequent) or not sets:
        return sets
    flat = np.concatenate(sets)
    places = np.minimum(np.searchsorted(frequent, flat), len(frequent) - 1)
    flat = np.where(frequent[places] == flat, flat | LAST, flat)
    return [np.sort(s) for s in np.split(flat, np.cumsum([len(s) for s in sets])[:-1])]


def prefix_length(size: int, percent: int) -> int:
    """How many first shingles two sets this similar cannot both do without."""
    return size - -(-size * percent // 100) + 1 if size else 0


def signature(tokens: np.ndarray) -> np.ndarray:
    """A bitmap with a bit for each shingle, wider for larger sets."""
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << int(len(tokens)).bit_length()))
    flags = np.zeros(bits, dtype=np.uint8)
    flags[(tokens % np.uint64(bits)).astype(np.int64)] = 1
    return np.packbits(flags).view(np.uint64)


def leaves(bitmaps: list[np.ndarray], sizes: np.ndarray) -> Level:
    """Level 0 of a tree; narrow bitmaps are repeated to the width of the widest.

    A shingle's place in the wide bitmap is then set wherever it can be.
    """
    surplus = sizes - np.array([np.bitwise_count(b).sum(dtype=np.int64) for b in bitmaps])
    widths = np.array([len(b) for b in bitmaps])
    repeats = widths.max() // widths
    return Level(np.array([np.tile(b, n) for b, n in zip(bitmaps, repeats, strict=True)]), repeats, sizes, sizes, surplus)


class Level:
    """One level of a signature tree; the leaves are level 0."""

    def __init__(self, bitmap: np.ndarray, repeats: np.ndarray, least: np.ndarray, most: np.ndarray, surplus: np.ndarray) -> None:
        self.bitmap, self.least, self.most = bitmap, least, most
        self.repeats = repeats  # how often the widest bitmap of a member was repeated
        self.surplus = surplus  # most shingles of a member beyond its own bits

    def above(self) -> Level:
        starts = np.arange(0, len(self.least), FANOUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmap, starts, axis=0),
            np.minimum.reduceat(self.repeats, starts),
            np.minimum.reduceat(self.least, starts),
            np.maximum.reduceat(self.most, starts),
            np.maximum.reduceat(self.surplus, starts),
        )

    def may_match(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether members of nodes ``a`` and ``b`` can be similar enough."""
        needed = np.maximum(self.least[a], self.least[b]) * percent
        fits = np.minimum(self.most[a], self.most[b]) * 100 >= needed
        at = np.flatnonzero(fits)
        common = np.bitwise_count(self.bitmap[a[at]] & self.bitmap[b[at]]).sum(axis=1, dtype=np.int64)
        common //= np.minimum(self.repeats[a[at]], self.repeats[b[at]])
        fits[at] = (common + np.minimum(self.surplus[a[at]], self.surplus[b[at]])) * 100 >= needed[at]
        return fits


def possible_pairs(bottom: Level, percent: int, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of leaves that their signatures do not rule out, in batches.

    The tree is walked against itself from the top.  ``wanted`` tells which
    pairs are still of interest by the time they are reached.
    """
    levels = [bottom]
    while len(levels[-1].least) > FANOUT:
        levels.append(levels[-1].above())
    top = len(levels) - 1
    waiting = [(top, *np.triu_indices(len(levels[top].least)))]
    step = np.arange(FANOUT)
    while waiting:
        level, a, b = waiting.pop()
        if level == 0:
            open_pairs = (a != b) & wanted(a, b)
            a, b = a[open_pairs], b[open_pairs]
        fits = levels[level].may_match(a, b, percent)
        a, b = a[fits], b[fits]
        if level == 0:
            if len(a):
                yield a, b
            continue
        below = len(levels[level - 1].least)
        batch = max(1, PAIR_WORDS // (FANOUT * FANOUT * bottom.bitmap.shape[1]))
        for start in range(0, len(a), batch):
            x = (a[start : start + batch, None, None] * FANOUT + step[:, None] + 0 * step).ravel()
            y = (b[start : start + batch, None, None] * FANOUT + step + 0 * step[:, None]).ravel()
            inside = (x <= y) & (y < below)
            waiting.append((level - 1, x[inside], y[inside]))


def with_possible_partner(bitmaps: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets have another that may be similar, as far as signatures tell."""
    order = np.argsort(sizes, kind="stable")
    found = np.zeros(len(sizes), dtype=bool)
    for a, b in possible_pairs(leaves([bitmaps[i] for i in order], sizes[order]), percent, lambda a, b: ~(found[a] & found[b])):
        found[a] = found[b] = True
    back = np.empty_like(found)
    back[order] = found
    return back


def link_similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, one and the same set of those it is linked with, directly or not."""
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort([[s[0] for s in sets], sizes])
    sets, sizes = [sets[i] for i in order], sizes[order]
    tokens, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    marked = np.zeros(len(tokens), dtype=bool)
    root = np.arange(len(sets))
    for a, b in possible_pairs(leaves([signature(s) for s in sets], sizes), percent, lambda a, b: root[a] != root[b]):
        by = np.argsort(a, kind="stable")
        a, b = a[by], b[by]
        for one, first, last in zip(*_runs(a), strict=True):
            others = b[first:last]
            others = others[root[others] != root[one]]
            if not len(others):
                continue
            own = flat[ends[one] - sizes[one] : ends[one]]
            marked[own] = True
            counts = sizes[others]
            starts = np.cumsum(counts) - counts
            places = np.repeat(ends[others] - counts - starts, counts) + np.arange(counts.sum())
            common = np.add.reduceat(marked[flat[places]], starts, dtype=np.int64)
            marked[own] = False
            for other in others[common * 100 >= percent * (sizes[one] + counts - common)]:
                if root[other] != root[one]:
                    root[root == root[other]] = root[one]
    linked = np.empty(len(sets), dtype=np.int64)
    linked[order] = order[root]
    return linked


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The values of runs of equal values, and where each run starts and ends."""
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return values[starts], starts, np.append(starts[1:], len(values))


def _bytes(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def frequent_shingles(docs: DataFrame, width: int, percent: int, texts: int) -> np.ndarray:
    """The shingles that are among the first ones of more than ``texts`` texts, sorted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, WORKER_ROWS):
                sets = shingle_sets(_bytes(whole.column(0).slice(start, WORKER_ROWS)), width)
                firsts = np.concatenate([s[: prefix_length(len(s), percent)] for s in sets])
                yield pa.RecordBatch.from_arrays([pa.array(firsts.view(np.int64))], names=["shingle"])

    counts = map_arrow(docs.select("body"), run, "shingle bigint").groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"))
    found = counts.where(F.col("texts") > texts).orderBy(F.desc("texts"), "shingle").limit(MOST_FREQUENT).select("shingle").toArrow()
    return np.sort(found.column("shingle").to_numpy().view(np.uint64))


def summarise(docs: DataFrame, width: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``id``, number of shingles, digest and signature of the set, and its first shingles."""
    id_type = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, WORKER_ROWS):
                batch = whole.slice(start, WORKER_ROWS)
                sets = frequent_last(shingle_sets(_bytes(batch.column(1)), width), frequent)
                firsts = [s[: prefix_length(len(s), percent)].view(np.int64) for s in sets]
                ends = np.cumsum([0, *map(len, firsts)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(firsts)))
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array([signature(s).tobytes() for s in sets], pa.binary()), lists], names=["id", "size", "same", "signature", "firsts"])

    return map_arrow(docs, run, f"id {id_type}, size bigint, same binary, signature binary, firsts array<bigint>")


def _without_covered(members: DataFrame) -> DataFrame:
    """The groups (``leader``, ``id``) without those that lie within another.

    Near copies share many shingles and so meet under several leaders.  If all
    members of a group also follow the smallest leader that its own leader
    follows, every pair of them meets there already.
    """
    above = members.groupBy(F.col("id").alias("leader")).agg(F.min("leader").alias("above")).where("above < leader")
    follows = members.select(F.col("leader").alias("above"), "id", F.lit(True).alias("follows"))
    covered = (
        members.join(above, "leader")
        .join(follows, ["above", "id"], "left")
        .groupBy("leader")
        .agg(F.count(F.lit(1)).alias("size"), F.count("follows").alias("follow"))
        .where("size = follow")
    )
    return members.join(covered.select("leader"), "leader", "left_anti")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", tile_shingles: int = TILE_SHINGLES, frequent_texts: int = FREQUENT_TEXTS) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id``, the smallest id it is linked with.

    Texts are linked if their shingles of ``width`` words have a Jaccard
    similarity of at least ``percent`` hundredths.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    sets = written(summarise(texts, width, percent, frequent_shingles(texts, width, percent, frequent_texts)), "shingles")
    classes = written(sets.where("size > 0").groupBy("same").agg(F.min("id").alias("first")), "shingle-classes")

    # Members of a group share a shingle with its leader, their smallest id, and
    # one with a text of about their size.
    shared = Window.partitionBy("shingle").orderBy("size", "id")
    heads = sets.select("id", "size", "firsts").join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    members = (
        heads.select("id", "size", F.explode("firsts").alias("shingle"))
        .select(
            "id",
            "size",
            F.min("id").over(shared.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("leader"),
            F.lag("size").over(shared).alias("smaller"),
            F.lead("size").over(shared).alias("larger"),
        )
        .where((F.col("smaller") * 100 >= F.col("size") * percent) | (F.col("size") * 100 >= F.col("larger") * percent))
        .groupBy("leader", "id")
        .agg(F.first("size").alias("size"))
    )
    members = written(_without_covered(written(members, "shingle-groups")), "needed-groups")
    large = members.groupBy("leader").agg(F.least(F.ceil(F.sum("size") / (tile_shingles / 2)), F.count(F.lit(1))).cast("int").alias("cuts")).where("cuts > 2")
    cuts = F.coalesce("cuts", F.lit(1))
    own = F.pmod(F.xxhash64("id"), cuts).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), cuts - 1), lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    tiled = members.join(large, "leader", "left").select("leader", "id", F.explode(tiles).alias("tile")).select("leader", "id", "tile.low", "tile.high")

    id_type = texts.schema["id"].dataType.simpleString()

    def possible(group: pa.Table) -> pa.Table:
        bitmaps = [np.frombuffer(b, dtype=np.uint64) for b in group.column("signature").to_pylist()]
        found = with_possible_partner(bitmaps, group.column("size").to_numpy(), percent)
        return group.select(["leader", "low", "high", "id"]).filter(pa.array(found))

    def links(group: pa.Table) -> pa.Table:
        ids = group.column("id")
        root = link_similar(shingle_sets(_bytes(group.column("body").combine_chunks()), width), percent)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": ids.take(pa.array(linked)), "b": ids.take(pa.array(root[linked]))})

    # Signatures first: only texts that may have a partner in the group are sent there.
    cloudpickle.register_pickle_by_value(shelfscope)
    signed = tiled.join(sets.select("id", "size", "signature"), "id")
    close = written(signed.groupBy("leader", "low", "high").applyInArrow(possible, f"leader {id_type}, low int, high int, id {id_type}"), "possible-partners")
    close = F.broadcast(close) if close.count() <= BROADCAST_MEMBERS else close
    edges = texts.join(close, "id").groupBy("leader", "low", "high").applyInArrow(links, f"a {id_type}, b {id_type}")
    components = connected_components(edges)
    return (
        sets.select("id", "size", "same")
        .join(classes, "same", "left")
        .join(components.withColumnRenamed("node", "first"), "first", "left")
        .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id"))
    )
