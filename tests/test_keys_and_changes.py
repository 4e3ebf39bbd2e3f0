"""Key comparison, long chains of key changes, and safe reads of state."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfscope import schemas
from shelfscope.functions.keys import fold
from shelfscope.operators.components import connected_components
from shelfscope.plans.analytics import exact_mean
from shelfscope.plans.changes import key_mapping
from shelfscope.sources.catalog import Catalog
from shelfscope.sources.commits import read_commits


def test_keys_ignore_case_and_accents_only(spark):
    same = [("Söny", "SONY"), ("STRASSE", "straße"), ("é", "É"), ("ΟΔΟΣ", "οδος")]
    apart = [("Łódz", "Lodz"), ("Model ²", "Model 2"), ("Brand™", "Brandtm"), ("カ", "か"), ("a​", "a")]
    rows = spark.createDataFrame(same + apart, "a string, b string").select(fold("a") == fold("b")).collect()
    assert [r[0] for r in rows] == [True] * len(same) + [False] * len(apart)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(300, 301), (5, 5), (None, 7)], "a int, b int")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(2, 201)}, 301: 300}


def _mapping(spark, keys, log):
    ts = dt.datetime(2026, 1, 1)
    catalog = Catalog(
        categories=spark.createDataFrame([], schemas.CATEGORIES),
        companies=spark.createDataFrame([], schemas.COMPANIES),
        products=spark.createDataFrame([(i, k, "n", None, None, "d", None, "u", ts, ts) for i, k in enumerate(keys)], schemas.PRODUCTS),
        product_metrics=spark.createDataFrame([], schemas.PRODUCT_METRICS),
    )
    changes = spark.createDataFrame([(i, "product", *c, ts + dt.timedelta(seconds=i)) for i, c in enumerate(log)], schemas.CATALOG_CHANGES)
    return {r.original: (r.final, r.deleted) for r in key_mapping(changes, catalog).collect()}


def test_a_chain_of_200_key_changes_ends_at_the_last(spark):
    assert _mapping(spark, ["P0"], [("rekey", f"P{i}", f"P{i + 1}") for i in range(200)]) == {"p0": ("P200", False)}


def test_ignored_changes_leave_no_spelling(spark):
    assert _mapping(spark, ["A", "C"], [("rekey", "A", "b1"), ("rekey", "C", "B1")]) == {"a": ("b1", False)}
    assert _mapping(spark, ["A"], [("rekey", "A", "B"), ("rekey", "B", "a")]) == {"a": ("a", False)}


def test_means_are_rounded_once(spark):
    prices = spark.range(20_001).select(F.when(F.col("id") < 9999, F.lit("1.01")).otherwise("1.00").cast("decimal(10,2)").alias("price"))
    assert str(prices.select(F.round(exact_mean("price"), 2)).first()[0]) == "1.00"


def test_unreadable_state_is_not_taken_for_none(spark, scratch):
    assert read_commits(spark, f"{scratch}/nothing", "seq bigint", "seq") == []
    folder = f"{scratch}/state"
    os.makedirs(folder)
    with open(f"{folder}/commit.json.gz", "wb") as damaged:
        damaged.write(b"cut off")
    with pytest.raises(Exception, match="gzip|FAILED_READ_FILE"):
        read_commits(spark, folder, "seq bigint", "seq")


def test_replay_holds_only_keys_that_are_named_again():
    """A long chain of key changes keeps one key in memory, not one per change."""
    import pandas as pd

    from shelfscope.plans.changes import _Replay

    replay, n = _Replay(), 5_000
    rows = pd.DataFrame(
        {
            "entity": "product", "op": "rekey", "key": [f"k{i}" for i in range(n)], "new": [f"k{i + 1}" for i in range(n)],
            "new_text": [f"K{i + 1}" for i in range(n)], "key_enters": [i == 0 for i in range(n)], "new_enters": False,
            "key_leaves": True, "new_leaves": [i == n - 1 for i in range(n)],
        }
    )
    out = []
    for row in rows.itertuples(index=False):
        out += replay.apply(row)
        assert len(replay.origin) <= 1
    assert out == [("product", "k0", f"K{n}", False)]
