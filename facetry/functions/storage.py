"""Intermediate tables in the shared folder, so that a lost executor costs one task and not the whole lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from facetry.session import new_output_dir


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the session's shared folder and return the written table."""
    path = new_output_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
