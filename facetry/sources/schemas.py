"""Declared schemas of the shop tables and change feeds. Scans use these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(2, 1)
TS = T.TimestampType()
S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TAXONOMY = _struct(
    ("id", L), ("slug", S), ("name", S), ("description", S), ("image", S), ("hidden", B),
    ("display_order", I), ("created_at", TS), ("updated_at", TS),
)

PRODUCTS = _struct(
    ("id", S), ("slug", S), ("name", S), ("sku", S), ("brand", S), ("category_id", L), ("collection_id", L),
    ("occasion", S), ("price", MONEY), ("old_price", MONEY), ("cost_price", MONEY), ("stock_qty", I),
    ("material", S), ("stone", S), ("color", S), ("rating", RATING), ("review_count", I), ("description", S),
    ("short_description", S), ("care_instructions", S), ("tags", T.ArrayType(S)), ("specs", S),
    ("delivery_days", I), ("return_days", I), ("cod_available", B), ("variants", S), ("ring_sizes", S),
    ("is_best_seller", B), ("is_new_arrival", B), ("is_featured", B), ("is_trending", B),
    ("is_coming_soon", B), ("is_published", B), ("created_at", TS), ("updated_at", TS),
)

PRODUCT_IMAGES = _struct(
    ("id", L), ("product_id", S), ("image_path", S), ("is_thumbnail", B), ("display_order", I),
    ("created_at", TS),
)

SHOPPERS = _struct(
    ("id", L), ("google_id", S), ("email", S), ("full_name", S), ("profile_image", S), ("phone", S),
    ("status", S), ("created_at", TS), ("updated_at", TS), ("last_login", TS),
)

ADDRESS_FIELDS = (
    ("label", S), ("recipient_name", S), ("recipient_phone", S), ("address_line", S), ("city", S),
    ("state", S), ("pincode", S), ("landmark", S),
)

ADDRESSES = _struct(
    ("id", L), ("customer_id", L), *ADDRESS_FIELDS, ("is_default", B), ("created_at", TS), ("updated_at", TS),
)

SHOP_ORDERS = _struct(
    ("id", L), ("order_number", S), ("customer_id", L), ("recipient_name", S), ("recipient_phone", S),
    ("address_line", S), ("city", S), ("state", S), ("pincode", S), ("landmark", S), ("subtotal", MONEY),
    ("discount", MONEY), ("shipping_fee", MONEY), ("grand_total", MONEY), ("coupon", S), ("notes", S),
    ("status", S), ("created_at", TS), ("updated_at", TS),
)

ORDER_LINES = _struct(
    ("id", L), ("order_id", L), ("product_id", S), ("product_name", S), ("product_image", S),
    ("variant_label", S), ("quantity", I), ("price", MONEY), ("line_total", MONEY),
)

CHECKOUT_ITEM = _struct(
    ("product_id", S), ("name", S), ("image", S), ("variant_label", S), ("quantity", I), ("price", MONEY),
    ("line_total", MONEY),
)

CHECKOUTS = _struct(
    ("seq", L), ("event_ts", TS), ("customer_id", L), ("recipient_name", S), ("recipient_phone", S),
    ("address", S), ("city", S), ("state", S), ("pincode", S), ("landmark", S), ("subtotal", MONEY),
    ("discount", MONEY), ("shipping_fee", MONEY), ("grand_total", MONEY), ("coupon", S), ("notes", S),
    ("items", T.ArrayType(CHECKOUT_ITEM)),
)

EVENT_ADDRESS = _struct(*ADDRESS_FIELDS, ("is_default", B))

ACCOUNT_EVENTS = _struct(
    ("seq", L), ("event_ts", TS), ("kind", S), ("customer_id", L), ("email", S), ("google_id", S),
    ("full_name", S), ("profile_image", S), ("phone", S), ("address_id", L), ("address", EVENT_ADDRESS),
)

PRODUCT_CHANGES = _struct(
    ("seq", L), ("event_ts", TS), ("op", S), ("product_id", S), ("product_ids", T.ArrayType(S)), ("body", S),
)

CATALOG_IMPORTS = _struct(
    ("import_id", L), ("seq", L), ("event_ts", TS), ("file_name", S), ("document", S),
)

SNAPSHOT_TABLES: dict[str, T.StructType] = {
    "categories": TAXONOMY,
    "collections": TAXONOMY,
    "products": PRODUCTS,
    "product_images": PRODUCT_IMAGES,
    "shoppers": SHOPPERS,
    "addresses": ADDRESSES,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
}

FEED_TABLES: dict[str, T.StructType] = {
    "checkouts": CHECKOUTS,
    "account_events": ACCOUNT_EVENTS,
    "product_changes": PRODUCT_CHANGES,
    "catalog_imports": CATALOG_IMPORTS,
}

ALL_TABLES: dict[str, T.StructType] = {**SNAPSHOT_TABLES, **FEED_TABLES}
