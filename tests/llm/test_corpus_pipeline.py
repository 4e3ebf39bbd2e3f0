"""The filter stages on rows that repeat an id or have none.  All texts are made up."""

from __future__ import annotations

import os
import random
import uuid

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string"


def prose(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices([a + b for a in ("ka", "lo", "mi", "ne") for b in ("ta", "po", "dal", "vern")], k=words))


@pytest.mark.parametrize("stored", [False, True])
def test_stages_judge_each_row(spark, scratch, stored):
    def left(stage, rows):
        docs = spark.createDataFrame([(*r, "en") for r in rows], SCHEMA)
        if stored:
            folder = f"{scratch}/docs-{uuid.uuid4().hex}"
            docs.repartition(3).write.parquet(folder)
            docs = spark.read.parquet(folder)
        found = stage(spark, docs, scratch)
        assert found.columns == ["doc_id", "text", "lang"]
        return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)

    good = [(i, f"{prose(i)}.") for i in range(40)]
    bad = [(i, "|| ## 77 || ## 77\n" * 9) for i in range(40, 80)]
    spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")
    phrase = prose(100, 30)
    spark.createDataFrame([(1, phrase)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")

    # A bad text with the id of a good one, and a good and a bad one without an id.
    odd = [(None, good[0][1]), (None, bad[0][1]), (1, bad[0][1])]
    assert left(corpus_pipeline.keep_good, good + bad + odd) == sorted([*good, odd[0]], key=str)

    a, b, c = prose(101), prose(102), prose(103)
    copies = [(5, a), (3, a), (3, a), (None, a), (None, b), (None, b), (3, c)]
    once = sorted([(3, a), (None, b), (3, c)], key=str)
    assert left(corpus_pipeline.keep_first_copies, copies) == once
    assert left(corpus_pipeline.keep_one_of_similar, copies) == once

    mixed = [(1, phrase), (1, a), (None, phrase), (None, b)]
    assert left(corpus_pipeline.keep_uncontaminated, mixed) == sorted([(1, a), (None, b)], key=str)


def test_whole_run(spark, scratch):
    """Good texts become tokens once; bad, repeated, similar and contaminated ones go."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    phrase = prose(200, 40)
    good = [(i, f"{prose(i)}.") for i in range(40)]
    bad = [(i, "|| ## 77 || ## 77\n" * 9) for i in range(40, 80)]
    more = [(80, good[3][1]), (81, good[4][1] + " ka"), (82, phrase), (83, None), (84, "")]
    spark.createDataFrame([*good, *bad, *more], "doc_id bigint, text string").repartition(2).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, phrase)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(range(40)) <= set(tokens) <= {*range(40), 83}
    assert all(tokens[i].n_tokens == len(tokens[i].ids) > 0 for i in range(40))
