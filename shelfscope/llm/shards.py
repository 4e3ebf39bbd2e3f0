"""Shards of nearly equal size from sampled splitters.

Rows are ordered by a hash of their text.  A sample in which each row is drawn
with a chance that follows its size gives the quantiles at which that order is
cut into ranges.  A text with very many copies gets a range of its own, and
where such a range is overfull it is subdivided by a hash of the id.  The exact
sizes of the ranges then place every row, and shards are equal stretches
of the whole order.

Copies of a text share a shard unless they hold more than ``1 / 200`` of one;
only such large groups are cut, where one shard ends and the next begins.

Defined results: the size of a row is the UTF-8 length of its text plus one, so
null and empty texts count 1.  Every row gets a place, rows that repeat included
(their order among each other is arbitrary).  With fewer rows than shards some
shards stay empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.llm.common import written

ROWS_PER_RANGE = 1_000_000
LEAST_RANGES, MOST_RANGES = 64, 10_000
DRAWS_PER_RANGE = 100


def _share(column: str, salt: str) -> Column:
    """A number in [0, 1) that depends on the column alone."""
    return F.pmod(F.xxhash64(column, F.lit(salt)), F.lit(1 << 31)) / float(1 << 31)


def splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Quantiles of ``text_hash`` in a sample weighted by size.

    A hash that fills several quantiles is cut off on both sides.
    """
    drawn = rows.where(_share("row_hash", "draw") < F.col("size") * (float(ranges * DRAWS_PER_RANGE) / total))
    quantiles = drawn.agg(F.percentile_approx("text_hash", [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0] or []
    frequent = {a + 1 for a, b in zip(quantiles, quantiles[1:]) if a == b}
    return sorted({*quantiles, *frequent})


def _range_of(bounds: list[int]) -> Column:
    """How many bounds are at or below the hash, by binary search."""
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    table = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda at, step: F.when((at + step <= len(bounds)) & (F.get(table, at + step - 1) <= F.col("text_hash")), at + step).otherwise(at),
    )


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (from 0, without gaps)."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            F.xxhash64(F.col(id_col), text).alias("row_hash"),
        ),
        "shard-keys",
    )
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = min(MOST_RANGES, max(LEAST_RANGES, count // ROWS_PER_RANGE))
    bounds = splitters(rows, max(total, 1), ranges)
    ranged = rows.withColumn("range", _range_of(bounds) if bounds else F.lit(0))

    # At most one row for each range: small enough for the driver.
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), (F.min("text_hash") == F.max("text_hash")).alias("one_text"))
    full = 2 * total / ranges
    overfull = {r["range"]: int(r["bytes"] / full) + 1 for r in sizes.collect() if r["one_text"] and r["bytes"] > full}
    parts = F.create_map(*[F.lit(x) for pair in overfull.items() for x in pair])[F.col("range")] if overfull else F.lit(1)
    ranged = ranged.withColumn("part", F.floor(_share("row_hash", "part") * F.coalesce(parts, F.lit(1))))

    offsets, bytes_before, rows_before = [], 0, 0
    for r in sorted(ranged.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()):
        offsets.append((r["range"], r["part"], bytes_before, rows_before))
        bytes_before, rows_before = bytes_before + r["bytes"], rows_before + r["rows"]
    table = spark.createDataFrame(offsets, "range int, part bigint, bytes_before bigint, rows_before bigint")

    ordered = Window.partitionBy("range", "part").orderBy("text_hash", "row_hash")
    copies = Window.partitionBy("range", "part", "text_hash")
    placed = (
        ranged.join(F.broadcast(table), ["range", "part"])
        .withColumn("at", F.col("bytes_before") + F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("place", F.col("rows_before") + F.row_number().over(ordered) - 1)
        .withColumn("at", F.when(F.sum("size").over(copies) * (200 * shards) <= total, F.min("at").over(copies)).otherwise(F.col("at")))
        .select("id", "size", "text_crc32", "place", F.least(F.lit(shards - 1), F.floor(F.col("at") / (total / shards if total else 1))).cast("int").alias("shard"))
    )
    placed = written(placed, "shard-places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
