"""Named snapshot, audit and export jobs over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.operators import catalog, orders, quality
from facetry.session import new_output_dir, prepare_session
from facetry.sources.feeds import write_json_lines
from facetry.sources.media import media_intake
from facetry.sources.schemas import ALL_TABLES, SNAPSHOT_TABLES
from facetry.sources.tables import load_tables, table_inventory, write_snapshot


def load_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scan of all twelve tables: row and column counts per table (fails on a schema mismatch)."""
    return table_inventory(load_tables(spark, data_dir, ALL_TABLES))


def write_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight snapshot tables unchanged to a new folder and report the rows read back."""
    tables = load_tables(spark, data_dir, SNAPSHOT_TABLES)
    return write_snapshot(tables, new_output_dir(spark, "snapshot"))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_constraints(load_tables(spark, data_dir, SNAPSHOT_TABLES))


def export_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public product documents of published products as a JSON Lines feed; returns (id, document) rows
    read back from the written feed."""
    tables = load_tables(spark, data_dir, ("products", "categories", "collections", "product_images"))
    docs = catalog.product_documents(tables, only_published=True)
    feed = catalog.product_feed_documents(docs)
    return write_json_lines(feed, new_output_dir(spark, "product_feed"), "id")


def export_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order as a nested camelCase JSON document; returns (order_id, customer_id, item_count,
    document) for the written feed."""
    tables = load_tables(spark, data_dir, ("shop_orders", "order_lines"))
    docs = orders.order_documents(tables["shop_orders"], tables["order_lines"])
    written = write_json_lines(docs, new_output_dir(spark, "order_feed"), "order_id", "bigint")
    owners = tables["shop_orders"].select(F.col("id").alias("order_id"), "customer_id")
    return written.join(owners, "order_id").select(
        "order_id", "customer_id", F.json_array_length(F.get_json_object("document", "$.items")).alias("item_count"), "document")


def screen_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen every uploaded image file: its storage path if its request is accepted, or the reason if not.

    Each upload has a row, files sent under one path too; rows of one ``seq`` are deliveries of the same upload.
    """
    prepare_session(spark)
    uploads = spark.read.parquet(f"{data_dir}/media_uploads.parquet").dropDuplicates(["seq"])
    accepted, rejects = media_intake(uploads.select("seq", "request_id", "path", "length"), uploads.drop("length"))
    nothing, names = F.lit(None).cast("string"), ("seq", "request_id", "path")
    return accepted.select(*names, F.lit("accepted").alias("outcome"), "storage_path", nothing.alias("reason")).unionByName(
        rejects.select(*names, F.lit("rejected").alias("outcome"), nothing.alias("storage_path"), "reason"))
