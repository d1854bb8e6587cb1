"""Named streaming jobs over a folder of shop tables: each runs its stream to the end of the available
input, into a new output folder, and returns the resulting state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetry.session import new_output_dir
from facetry.sources.tables import load_tables
from facetry.streaming import logins, orders


def stream_source(data_dir: str, name: str) -> str:
    """Path pattern a file stream reads a table from. A stream source takes a folder or a glob, not a single
    file, so the table's file (or folder of files) is matched by pattern."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def stream_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = load_tables(spark, data_dir, ("shoppers", "shop_orders", "order_lines"))
    out = new_output_dir(spark, "stream_orders")
    return orders.stream_orders(spark, stream_source(data_dir, "checkouts"), tables, out)


def stream_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "stream_logins")
    return logins.stream_logins(spark, stream_source(data_dir, "account_events"), out)
