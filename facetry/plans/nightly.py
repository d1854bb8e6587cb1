"""The nightly refresh: every feed applied to the current snapshot, the next snapshot written and audited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.functions.storage import materialise
from facetry.operators import accounts, checkout, imports, products, quality
from facetry.session import new_output_dir
from facetry.sources.schemas import SNAPSHOT_TABLES
from facetry.sources.tables import load_tables, write_snapshot


def refresh_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import catalogue files, apply the product feed, the checkout feed and the account feed, write the next
    snapshot to a new folder and audit it. Everything refused is written beside it, as (feed, seq, reason), with the report
    of the imports. Returns (table_name, rows_written, violations) per table."""
    t = load_tables(spark, data_dir)
    catalog, import_report, unreadable = imports.import_catalog(t, t["catalog_imports"])
    cats, cols, prods, images = (materialise(catalog[name], name) for name in ("categories", "collections", "products", "product_images"))
    prods, images, edits = products.apply_product_changes(prods, images, t["product_changes"])
    orders, lines, _, refused_orders = checkout.place_orders(t, t["checkouts"])
    shoppers, addresses, refused_events = accounts.apply_account_events(t["shoppers"], t["addresses"], t["account_events"])
    nxt = {"categories": cats, "collections": cols, "products": prods, "product_images": images,
           "shoppers": shoppers, "addresses": addresses, "shop_orders": orders, "order_lines": lines}
    out = new_output_dir(spark, "nightly")
    refused = {"product_changes": edits.where("outcome <> 'applied'").withColumn("reason", F.coalesce("reason", "outcome")),
               "checkouts": refused_orders, "account_events": refused_events}
    for feed, rows in refused.items():
        rows.select(F.lit(feed).alias("feed"), "seq", "reason").write.mode("append").parquet(f"{out}/rejects")
    import_report.write.parquet(f"{out}/import_report")
    unreadable.write.parquet(f"{out}/unreadable_imports")
    written = write_snapshot({name: nxt[name] for name in SNAPSHOT_TABLES}, f"{out}/snapshot")
    reread = load_tables(spark, f"{out}/snapshot", SNAPSHOT_TABLES)
    audit = quality.check_constraints(reread).groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
    return written.join(audit, "table_name", "left").select(
        "table_name", "rows_written", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))
