"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import shelfscope
from shelfscope.session import scratch_dir

WORKER_ROWS = 1024
# Longer texts are not learned from, so that a number of documents bounds their size too.
MAX_TRAINING_BYTES = 64 << 10


def map_arrow(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with this package's code shipped by value.

    Executors then need PySpark, PyArrow, pandas and NumPy, not this package.
    """
    cloudpickle.register_pickle_by_value(shelfscope)
    return df.mapInArrow(function, schema)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts the lineage with files that survive a lost executor.
    """
    folder = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that models never learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def short_enough(text_col: str = "text") -> Column:
    """Whether a text may be learned from; a missing one is as good as an empty one."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)) <= MAX_TRAINING_BYTES


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_batches(batches: Iterator[pa.RecordBatch], most_bytes: int = 8 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows with the bytes of their text, the second column, in small portions.

    A portion ends once it holds ``most_bytes``; a longer text is one of its own.
    Null is no text.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1).cast(pa.binary())), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        portion = np.cumsum(sizes) // most_bytes
        cuts = np.unique([0, *np.flatnonzero(np.diff(portion)) + 1, *range(0, batch.num_rows, WORKER_ROWS), batch.num_rows])
        for start, end in zip(cuts, cuts[1:]):
            part = batch.slice(start, end - start)
            yield part, [t or b"" for t in part.column(1).cast(pa.binary()).to_pylist()]
