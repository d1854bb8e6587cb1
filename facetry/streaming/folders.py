"""Folders that a stream writes to, which may not be there yet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table in ``path``, or None if nothing was written to it yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # Only a folder that isn't there, or holds no finished file, means that nothing was written yet.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
