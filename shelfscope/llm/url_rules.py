"""Allow and block lists for URLs.

A listed entry is a host and the start of a path, ``example.org/news/``; it
fits that host, its subdomains, and every path that starts like this.  The
possible entries of each distinct URL are looked up in a blocked Bloom filter:
one 64-byte block per entry, one bit in each of its eight words.  What passes is
joined with the list itself, so false positives change nothing.

Defined results: a URL that is null or has no ``://`` has an empty host and path
and fits no entry.  The longest entry that fits wins; of repeated entries the
verdict that sorts last (``block`` before ``allow``).  A URL without an entry
gets the default verdict.  With an empty list all URLs get it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import shelfscope

# Blocks are made for 20 bits an entry, up to this size; a longer list
# only lets more false positives through to the join.
MAX_FILTER_BLOCKS = 1 << 20
WORDS = 8

HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_host_and_path(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """``url_col`` with ``host`` (A-Z in lower case) and ``path``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return urls.select(url_col, F.translate(F.regexp_extract(url, HOST_AND_PATH, 1), upper, lower).alias("host"), F.regexp_extract(url, HOST_AND_PATH, 2).alias("path"))


def _block(entry: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(blocks)).cast("int")


def _bits(entry: Column) -> Column:
    """48 bits of a second hash: six for each word of the block."""
    return F.xxhash64(entry, F.lit("bits")).bitwiseAND(F.lit((1 << 48) - 1))


def bloom_filter(listed: DataFrame, entries: int) -> np.ndarray:
    """The filter of column ``entry``, built in tasks: one row per used block."""
    blocks = min(MAX_FILTER_BLOCKS, max(1, entries * 20 // 512 + 1))
    bit = [F.expr(f"shiftleft(1L, cast(shiftright(bits, {6 * i}) & 63 as int))") for i in range(WORDS)]
    used = listed.select(_block(F.col("entry"), blocks).alias("block"), _bits(F.col("entry")).alias("bits"))
    rows = used.groupBy("block").agg(*[F.bit_or(b).alias(f"w{i}") for i, b in enumerate(bit)]).toPandas()
    words = np.zeros((blocks, WORDS), dtype=np.int64)
    words[rows["block"]] = rows.drop(columns="block").to_numpy(dtype=np.int64)
    return words


def judge_urls(urls: DataFrame, listed: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Each distinct URL with ``host``, ``path``, the ``rule`` that fits and the ``verdict``.

    ``listed`` has columns ``rule`` (host/path) and ``verdict``.
    """
    spark = urls.sparkSession
    entries = listed.where(F.instr("rule", "/") > 0).groupBy(F.col("rule").alias("entry")).agg(F.max("verdict").alias("verdict"))
    path_length = F.length("entry") - F.instr("entry", "/") + 1
    labels = F.size(F.split(F.substring_index("entry", "/", 1), r"\."))
    shape = entries.agg(F.count(F.lit(1)), F.collect_set(path_length), F.max(labels)).first()
    known = with_host_and_path(urls.select(url_col).distinct(), url_col)
    if not shape[0]:
        return known.select(url_col, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    shared = spark.sparkContext.broadcast(bloom_filter(entries, shape[0]))

    def may_be_listed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        words = shared.value
        shift = np.arange(WORDS) * 6
        for block, bits in batches:
            wanted = np.int64(1) << ((bits.to_numpy()[:, None] >> shift) & 63)
            yield pd.Series(((words[block.to_numpy()] & wanted) == wanted).all(axis=1))

    cloudpickle.register_pickle_by_value(shelfscope)
    passes = F.pandas_udf(may_be_listed, "boolean")

    # The URL's host with up to as many labels as the list has, by the path
    # cut to each length that the list has.
    parts = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(shape[2]))), lambda n: F.array_join(F.slice(parts, -n, n), "."))
    lengths = F.filter(F.array(*[F.lit(n) for n in sorted(shape[1])]), lambda n: n <= F.length("path"))
    starts = F.transform(lengths, lambda n: F.substring(F.col("path"), F.lit(1), n))
    possible = (
        known.where("host != ''")
        .select(url_col, F.explode(hosts).alias("suffix"), starts.alias("starts"))
        .select(url_col, F.explode(F.transform("starts", lambda p: F.concat("suffix", p))).alias("entry"))
    )
    hits = possible.where(passes(_block(F.col("entry"), len(shared.value)), _bits(F.col("entry"))))
    best = hits.join(entries, "entry").groupBy(url_col).agg(F.max(F.struct(F.length("entry").alias("size"), "entry", "verdict")).alias("best"))
    return known.join(best, url_col, "left").select(url_col, "host", "path", F.col("best.entry").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
