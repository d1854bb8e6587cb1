"""Small hand-made tables with the declared schemas; unspecified columns take neutral values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from facetry.sources import schemas

T0 = dt.datetime(2025, 1, 1)


def _row(schema, values: dict, defaults: dict) -> tuple:
    merged = {**defaults, **values}
    return tuple(merged.get(f.name) for f in schema.fields)


def frame(spark, schema, rows: list[dict], defaults: dict | None = None):
    return spark.createDataFrame([_row(schema, r, defaults or {}) for r in rows], schema)


PRODUCT_DEFAULTS = {
    "name": "Item", "price": Decimal("100.00"), "cost_price": Decimal("0.00"), "stock_qty": 10,
    "rating": Decimal("0.0"), "review_count": 0, "tags": [], "specs": "{}", "delivery_days": 5, "return_days": 7,
    "cod_available": True, "variants": "[]", "is_best_seller": False, "is_new_arrival": False,
    "is_featured": False, "is_trending": False, "is_coming_soon": False, "is_published": True,
    "created_at": T0, "updated_at": T0,
}


def products(spark, rows):
    rows = [{"slug": r.get("slug", r["id"]), **r} for r in rows]
    return frame(spark, schemas.PRODUCTS, rows, PRODUCT_DEFAULTS)


def taxonomy(spark, rows):
    return frame(spark, schemas.TAXONOMY, rows, {"hidden": False, "display_order": 0, "created_at": T0,
                                                 "updated_at": T0})


def images(spark, rows):
    return frame(spark, schemas.PRODUCT_IMAGES, rows, {"is_thumbnail": False, "created_at": T0})


def changes(spark, rows):
    return frame(spark, schemas.PRODUCT_CHANGES, rows, {"event_ts": T0})


def shoppers(spark, rows):
    return frame(spark, schemas.SHOPPERS, rows, {"status": "active", "created_at": T0, "updated_at": T0,
                                                 "last_login": T0, "full_name": "A", "google_id": None})


def orders(spark, rows):
    return frame(spark, schemas.SHOP_ORDERS, rows, {"status": "Pending", "created_at": T0, "updated_at": T0,
                                                    "grand_total": Decimal("0.00")})


def lines(spark, rows):
    return frame(spark, schemas.ORDER_LINES, rows, {})


def account_events(spark, rows):
    return frame(spark, schemas.ACCOUNT_EVENTS, rows, {"event_ts": T0})


def addresses(spark, rows):
    return frame(spark, schemas.ADDRESSES, rows, {"label": "Home", "recipient_name": "R", "recipient_phone": "1",
                                                  "address_line": "L", "city": "C", "state": "S", "pincode": "1",
                                                  "is_default": False, "created_at": T0, "updated_at": T0})


def address(**over):
    base = {"label": None, "recipient_name": "R", "recipient_phone": "1", "address_line": "L", "city": "C",
            "state": "S", "pincode": "1", "landmark": None, "is_default": None}
    base.update(over)
    return base
