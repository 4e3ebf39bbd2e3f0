"""Commit records of run-by-run loads and streams."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def read_commits(spark: SparkSession, folder: str, schema: str, order: str) -> list[dict]:
    """The records below ``folder`` in order; empty if the folder does not exist.

    Any other failure is raised: state that cannot be read is not lost state.
    """
    try:
        records = spark.read.schema(schema).option("recursiveFileLookup", "true").json(folder)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return [r.asDict() for r in records.orderBy(order).collect()]
