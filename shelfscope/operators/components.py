"""Connected components of a graph that does not fit one machine.

Alternating large-star and small-star steps point every node at the smallest
node it can reach.  The number of rounds grows with the logarithm of the longest
chain.  Each round is written to the shared checkpoint folder, so plans stay
short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.session import scratch_dir


def _written(df: DataFrame) -> DataFrame:
    folder = scratch_dir(df.sparkSession, "components")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node of its component.

    Nodes may be of any type that can be ordered.  Nodes without an edge to
    another node do not appear; edges with a null end are ignored.
    """
    high, low = F.greatest(a, b).alias("node"), F.least(a, b).alias("component")
    links = _written(edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).select(high, low).distinct())
    around = Window.partitionBy("node")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        smallest = F.least("node", F.min("component").over(around))
        large = both.select("node", "component", smallest.alias("smallest")).where("component > node")
        large = large.select(F.col("component").alias("node"), F.col("smallest").alias("component")).distinct()
        small = large.select("node", "component", F.min("component").over(around).alias("smallest"))
        small = small.select(F.explode(F.array("node", "component")).alias("node"), F.col("smallest").alias("component"))
        links = _written(small.where("node != component").distinct())
