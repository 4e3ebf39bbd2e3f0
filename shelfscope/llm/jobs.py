"""Ready-made jobs over a folder of tables; each takes (spark, data folder)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.bpe import token_digests
from shelfscope.llm.common import documents, held_out
from shelfscope.llm.language_spans import document_languages
from shelfscope.llm.line_quality import quality_scores
from shelfscope.llm.phrase_index import contamination
from shelfscope.llm.pseudonyms import pseudonymise
from shelfscope.llm.quality_rules import judge_texts
from shelfscope.llm.secret_spans import KINDS, find_secrets, span_list
from shelfscope.llm.shards import assign_shards
from shelfscope.llm.similar_texts import similar_groups
from shelfscope.llm.stream_dedup import mark_copies
from shelfscope.llm.url_rules import judge_urls

SHARDS = 8
TOKENIZER = "byte_bpe_50k.json"

# Name of the setting that holds the secret key of pseudonyms.
PSEUDONYM_KEY = "spark.shelfscope.pseudonymKey"

URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder`` or else in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document; a fifth of the ids is never learned from."""
    return quality_scores(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"), held_out("doc_id", 5, 0))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in windows of benchmark items."""
    found = contamination(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        "n_near_items",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard of near-equal bytes and a slot in it for every document."""
    placed = assign_shards(documents(spark, data_dir), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with pseudonyms for personal values.

    Without a key in the session each call draws one that nobody knows: values are
    then linked within its result alone, and cannot be restored.
    """
    key = spark.conf.get(PSEUDONYM_KEY, None)
    return pseudonymise(documents(spark, data_dir), key.encode() if key else secrets.token_bytes(32))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used, and the list entry that says so."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    judged = judge_urls(pages, spark.createDataFrame(URL_RULES, "rule string, verdict string"))
    judged = judged.withColumnRenamed("url", "judged_url")
    return pages.join(judged, pages["url"].eqNullSafe(judged["judged_url"])).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 90 % common three-word shingles."""
    return similar_groups(documents(spark, data_dir), width=3, percent=90)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document."""
    spans = F.col("spans")

    def of_kind(name: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(name))).cast("long").alias(f"n_{name}")

    known = F.filter(spans, lambda s: s["kind"] < KINDS.index("entropy"))
    return find_secrets(documents(spark, data_dir)).select(
        "doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"), F.sha2(span_list(known).cast("binary"), 256).alias("base_sha256"), span_list(spans).alias("spans")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, equal but for white space."""
    return mark_copies(documents(spark, data_dir)).select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"), "keep_file")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    return token_digests(documents(spark, data_dir), tokenizer_file())


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document; a quarter of the ids is never learned from."""
    return document_languages(documents(spark, data_dir), held_out("doc_id", 4, 2))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, symbols and repetitions of every document, and whether quality rules keep it."""
    return judge_texts(documents(spark, data_dir))
