"""Spreading CPU-heavy stages over the whole cluster.

A scan yields one task per file split; a small table stored as one row group
is read by a single task.  Parsing stages (regex cleaning, HTML parsing) are
CPU-bound, so when their input has fewer partitions than the cluster has
cores the rows are dealt round-robin first.  Inputs that already have
enough splits, as at scale, are left alone and pay no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame) -> DataFrame:
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
