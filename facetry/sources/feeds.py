"""JSON Lines feeds: write one JSON document per row and read the feed back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_json_lines(docs: DataFrame, folder: str, key: str = "id", key_type: str = "string") -> DataFrame:
    """Write the ``document`` column of ``docs`` as JSON Lines (one text line per document) into a new
    folder, and return (key, document) rows read back from it, the key taken from each document's ``id``."""
    docs.select("document").write.mode("errorifexists").text(folder)
    return read_json_lines(docs.sparkSession, folder, key, key_type)


def read_json_lines(spark, folder: str, key: str = "id", key_type: str = "string") -> DataFrame:
    """(key, document) rows of a JSON Lines folder."""
    lines = spark.read.text(folder)
    return lines.select(F.get_json_object("value", "$.id").cast(key_type).alias(key), F.col("value").alias("document"))
