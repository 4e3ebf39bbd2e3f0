"""From raw documents to training tokens, in five stages.

Each stage is a function of (spark, docs, data folder).  Its result is written to
the shared checkpoint folder and read again as the next stage's documents, so a
lost executor never costs more than the stage at work.  All stages but the last
keep the columns of the documents.

Rows are judged one by one, also those that repeat an id or have none: each stage
numbers them first.  Of a group of copies the smallest id stays, and a row without
an id only where the group has no other.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.bpe import encode_texts
from shelfscope.llm.common import documents, held_out, written
from shelfscope.llm.jobs import tokenizer_file
from shelfscope.llm.line_quality import THRESHOLD, learn_quality, score_texts
from shelfscope.llm.phrase_index import contamination
from shelfscope.llm.similar_texts import similar_groups
from shelfscope.llm.stream_dedup import mark_copies


ROW, FILE = "_row", "_file"
# Rows of a file take this many numbers; more rows than any file holds.
FILE_ROWS = 1 << 40
BROADCAST_FILES = 100_000


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with their file and a number for each row, the same whenever they are read.

    A row of stored files is known by its file and its place there, so the texts
    are not written again.  Only documents that do not come straight from files are.
    """
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(ROW))
    except AnalysisException:
        return written(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents").withColumn(FILE, F.input_file_name())
    files = written(placed.select(FILE).distinct().select(FILE, F.row_number().over(Window.orderBy(FILE)).alias("_place")), "document-files")
    files = F.broadcast(files) if files.count() <= BROADCAST_FILES else files
    return placed.join(files, FILE).select(*docs.columns, FILE, (F.col("_place") * FILE_ROWS + F.col(ROW)).alias(ROW))


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose row number is in ``kept``."""
    return rows.join(kept.select(ROW), ROW, "left_semi").drop(ROW, FILE)


def _first_of_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The row with the smallest id of each ``group``."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    return rows.select("doc_id", ROW).join(groups.select(ROW, "group"), ROW).groupBy("group").agg(first.alias(ROW))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the line classifier does not reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = _numbered(docs)
    field = learn_quality(rows, labels, held_out("doc_id", 5, 0))
    return _only(rows, score_texts(rows, field, ROW).where(F.col("score") >= THRESHOLD))


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    rows = _numbered(docs)
    return _only(rows, _first_of_each(rows, mark_copies(rows, ROW, file=F.col(FILE)).withColumnRenamed("keep_id", "group")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by 80 % common five-word shingles."""
    rows = _numbered(docs)
    return _only(rows, _first_of_each(rows, similar_groups(rows, id_col=ROW).withColumnRenamed("component_id", "group")))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark phrases."""
    rows = _numbered(docs)
    found = contamination(rows.select(F.col(ROW).alias("doc_id"), "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _only(rows, found.where("not contaminated").withColumnRenamed("doc_id", ROW))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_texts(docs, tokenizer_file()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_first_copies),
    ("near duplicates", keep_one_of_similar),
    ("benchmark phrases", keep_uncontaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
