"""Named admin catalogue jobs over a folder of shop tables: each takes (spark, data_dir), applies the product
change feed, writes the next tables and rejects to a new folder, and returns its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.operators import products as ops
from facetry.plans.publish import publish
from facetry.sources.tables import load_tables


def _t(spark, data_dir, *names):
    return load_tables(spark, data_dir, names)


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every validation failure of the product saves and patches in the feed."""
    return ops.validate_products(_t(spark, data_dir, "product_changes")["product_changes"])


def create_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir, "products", "product_changes")
    new_products, drafts = ops.create_drafts(t["products"], t["product_changes"])
    report = drafts.select(
        "seq", F.col("id").alias("product_id"), "name", (F.col("slug") == F.col("id")).alias("slug_is_id"),
        "is_published", "price", "stock_qty", "created_at",
    )
    return publish(spark, "create_drafts", {"products": new_products}, report)


def patch_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir, "products", "product_changes")
    new_products, rejects, touched = ops.patch_products(t["products"], t["product_changes"])
    report = touched.select("id", "name", "slug", "price", "old_price", "stock_qty", "category_id",
                            "is_featured", "is_published", "updated_at")
    return publish(spark, "patch_products", {"products": new_products, "rejects": rejects}, report)


def save_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir, "products", "product_changes")
    new_products, rejects, touched = ops.save_products(t["products"], t["product_changes"])
    report = touched.select("id", "name", "slug", "price", "brand", "is_published", "is_new", "updated_at")
    return publish(spark, "save_products", {"products": new_products, "rejects": rejects}, report)


def bulk_patch_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir, "products", "product_changes")
    new_products, outcomes = ops.bulk_patch_products(t["products"], t["product_changes"])
    return publish(spark, "bulk_patch_products", {"products": new_products}, outcomes)


def delete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir, "products", "product_images", "product_changes")
    new_products, new_images, removed, rejects = ops.delete_products(
        t["products"], t["product_images"], t["product_changes"])
    return publish(spark, "delete_products",
                   {"products": new_products, "product_images": new_images, "rejects": rejects},
                   removed.select("product_id", "removed_images"))


def duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir, "products", "product_images", "product_changes")
    new_products, new_images, report, rejects = ops.duplicate_products(
        t["products"], t["product_images"], t["product_changes"])
    return publish(spark, "duplicate_products",
                   {"products": new_products, "product_images": new_images, "rejects": rejects}, report)


def apply_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole admin product feed applied to new product and image tables, with one report row per seq."""
    t = _t(spark, data_dir, "products", "product_images", "product_changes")
    new_products, new_images, report = ops.apply_product_changes(
        t["products"], t["product_images"], t["product_changes"])
    return publish(spark, "apply_product_changes", {"products": new_products, "product_images": new_images},
                   report)


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slug, price and visibility each product had, for old links, price disputes and reports as of a moment."""
    t = _t(spark, data_dir, "products", "product_changes")
    return ops.product_history(t["products"], t["product_changes"]).select(
        "product_id", "from_seq", "to_seq", "slug", "price", "is_published")
