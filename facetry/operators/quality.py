"""Data-quality audit of a snapshot: the unique, foreign-key, not-null and length rules of the shop schema.

Each rule is a set operation: a uniqueness rule counts values per key (a partial aggregate) and joins the
duplicated keys back; a foreign key is an anti-join; each row lists the not-null and length rules that it breaks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIQUE = {
    "categories": ("id", "slug"), "collections": ("id", "slug"), "products": ("id", "slug"),
    "product_images": ("id",), "shoppers": ("id", "email", "google_id"), "addresses": ("id",),
    "shop_orders": ("id", "order_number"), "order_lines": ("id",),
}
FOREIGN_KEYS = (
    ("product_images", "product_id", "products"), ("products", "category_id", "categories"),
    ("products", "collection_id", "collections"), ("addresses", "customer_id", "shoppers"),
    ("shop_orders", "customer_id", "shoppers"), ("order_lines", "order_id", "shop_orders"),
)
# Columns the schema declares NOT NULL.
REQUIRED = {
    "categories": ("id", "slug", "name", "hidden", "display_order", "created_at", "updated_at"),
    "collections": ("id", "slug", "name", "hidden", "display_order", "created_at", "updated_at"),
    "products": ("id", "slug", "name", "price", "cost_price", "stock_qty", "rating", "review_count", "tags",
                 "specs", "delivery_days", "return_days", "cod_available", "variants", "is_best_seller",
                 "is_new_arrival", "is_featured", "is_trending", "is_coming_soon", "is_published", "created_at",
                 "updated_at"),
    "product_images": ("id", "product_id", "image_path", "is_thumbnail", "display_order", "created_at"),
    "shoppers": ("id", "google_id", "email", "full_name", "status", "created_at", "updated_at", "last_login"),
    "addresses": ("id", "customer_id", "label", "recipient_name", "recipient_phone", "address_line", "city",
                  "state", "pincode", "is_default", "created_at", "updated_at"),
    "shop_orders": ("id", "order_number", "customer_id", "recipient_name", "recipient_phone", "address_line",
                    "city", "state", "pincode", "subtotal", "discount", "shipping_fee", "grand_total", "status",
                    "created_at", "updated_at"),
    "order_lines": ("id", "order_id", "product_id", "product_name", "quantity", "price", "line_total"),
}
# Character limits of the schema's VARCHAR columns.
LENGTHS = {
    "categories": {"slug": 150, "name": 150},
    "collections": {"slug": 150, "name": 150},
    "products": {"id": 50, "slug": 200, "name": 255, "sku": 100, "brand": 150, "occasion": 50, "material": 100,
                 "stone": 100, "color": 100},
    "product_images": {"product_id": 50},
    "shoppers": {"google_id": 255, "email": 255, "full_name": 255, "phone": 20, "status": 20},
    "addresses": {"label": 50, "recipient_name": 255, "recipient_phone": 20, "city": 100, "state": 100,
                  "pincode": 10, "landmark": 255},
    "shop_orders": {"order_number": 20, "recipient_name": 255, "recipient_phone": 20, "city": 100, "state": 100,
                    "pincode": 10, "landmark": 255, "coupon": 50, "status": 20},
    "order_lines": {"product_id": 50, "product_name": 255, "variant_label": 100},
}


def _violations(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col(df.columns[0]).cast("string").alias("row_key"),
                     F.lit(rule).alias("rule"))


def check_constraints(tables: dict) -> DataFrame:
    """(table_name, row_key, rule) for every violated rule. row_key is the row's first column as text."""
    parts = []
    for table, columns in UNIQUE.items():
        df = tables[table]
        for c in columns:
            dupes = df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
            parts.append(_violations(df.join(dupes.select(c), c, "left_semi").select(df.columns), table, f"unique:{c}"))
    for child, column, parent in FOREIGN_KEYS:
        df = tables[child]
        parents = tables[parent].select(F.col("id").alias(column))
        orphans = df.filter(F.col(column).isNotNull()).join(parents, column, "left_anti").select(df.columns)
        parts.append(_violations(orphans, child, f"fk:{column}"))
    # One scan of each table tells all its missing and overlong values.
    for table, columns in REQUIRED.items():
        df = tables[table]
        broken = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in columns]
        broken += [F.when(F.length(c) > limit, F.lit(f"length:{c}")) for c, limit in LENGTHS[table].items()]
        parts.append(df.select(
            F.lit(table).alias("table_name"), F.col(df.columns[0]).cast("string").alias("row_key"),
            F.explode(F.array_compact(F.array(*broken))).alias("rule")))
    return reduce(DataFrame.unionByName, parts)
