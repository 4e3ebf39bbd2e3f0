"""Exact deduplication with streaming state.

Digests of the normalised texts arrive as a stream.  A keyed state on disk
(RocksDB, checkpointed to the shared folder, never expired) retains for every
digest the smallest id seen, the file that holds that copy, and the number of
copies.  Partial aggregation folds a text with very many copies before the
shuffle.  Where a digest was hit more than once the texts themselves are then
compared in full, so two texts that share a digest are still told apart.

Defined results: null counts as the empty text, and empty texts are copies of
each other.  The smallest id of a group stays; a null id stays only where the
group has no other.  Rows that repeat an id with the same text count as copies
and carry the same mark.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.common import written
from shelfscope.session import scratch_dir

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Else each partition of the state reserves some megabytes of disk ahead.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# One row of the group table takes under 200 bytes: at most 40 MB are broadcast.
BROADCAST_GROUPS = 200_000


def normalised(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as the empty text."""
    # Single spaces, nearly all of the runs, need no replacement.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][\t-\r ]*| [\t-\r ]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def first_copies(spark: SparkSession, arrivals: str, files_per_batch: int = 10_000) -> DataFrame:
    """Per ``digest``: ``keep_id`` and ``keep_file`` of the retained copy, and ``copies``.

    ``arrivals`` is a folder of Parquet files with id, digest and file.  It is
    read as a stream, ``files_per_batch`` files to a micro-batch.
    """
    state = scratch_dir(spark, "seen-digests")
    landed = spark.read.parquet(arrivals)
    groups = (
        spark.readStream.schema(landed.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(arrivals)
        .groupBy("digest")
        .agg(F.min(F.struct(F.col("id").isNull().alias("unset"), "id", "file")).alias("first"), F.count(F.lit(1)).alias("copies"))
    )
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        # The state is the result, so the rows that each batch emits go nowhere.
        query = groups.writeStream.format("noop").outputMode("update").option("checkpointLocation", state).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return spark.read.format("statestore").load(state).select(
        "key.digest", F.col("value.min.id").alias("keep_id"), F.col("value.min.file").alias("keep_file"), F.col("value.count").alias("copies")
    )


def mark_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
    files_per_batch: int = 10_000,
    file: Column | None = None,
) -> DataFrame:
    """One row per input row: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``keep_file``.

    ``keep_file`` is the file the retained copy was read from, for texts that
    have copies; it is null where the input did not come from files.  ``file`` names
    each row's file where Spark cannot tell it, as after a join.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("body"))
    arrivals = scratch_dir(spark, "digests")
    source = F.input_file_name() if file is None else file
    docs.select(F.col(id_col).alias("id"), digest(normalised(F.col(text_col))).alias("digest"), source.alias("file")).write.parquet(arrivals)
    landed = spark.read.parquet(arrivals)
    if landed.isEmpty():
        return _marked(landed.select("id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("copies"), F.lit("").alias("keep_file")), id_col)

    hits = written(first_copies(spark, arrivals, files_per_batch).where("copies > 1"), "digest-hits")
    small = hits.count() <= BROADCAST_GROUPS
    hits = F.broadcast(hits) if small else hits

    # Every hit is checked on the whole text: texts are equal if they group together.
    members = texts.withColumn("digest", digest(F.col("body"))).join(hits.select("digest"), "digest")
    checked = written(members.groupBy("digest", "body").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("copies")).drop("body"), "checked-hits")
    clashes = written(checked.groupBy("digest").count().where("count > 1").select("digest"), "digest-clashes")

    sound = hits if clashes.isEmpty() else hits.join(clashes, "digest", "left_anti")
    sound = F.broadcast(sound) if small else sound
    marked = landed.drop("file").join(sound, "digest", "left")
    if clashes.isEmpty():
        return _marked(marked, id_col)
    same_text = Window.partitionBy("digest", "body")
    apart = members.join(clashes, "digest").select(
        "digest", "id", F.min("id").over(same_text).alias("keep_id"), F.lit(None).cast("string").alias("keep_file"), F.count(F.lit(1)).over(same_text).alias("copies")
    )
    return _marked(marked.join(clashes, "digest", "left_anti").unionByName(apart), id_col)


def _marked(rows: DataFrame, id_col: str) -> DataFrame:
    keep = F.when(F.col("copies") > 1, F.col("keep_id")).otherwise(F.col("id"))
    return rows.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "digest",
        F.when(F.col("keep_file") != "", F.col("keep_file")).alias("keep_file"),
    )
