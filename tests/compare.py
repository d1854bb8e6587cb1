"""Row comparison helpers: Spark results against DuckDB results or hand-written expectations."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb

TABLES = (
    "categories", "collections", "products", "product_images", "shoppers", "addresses", "shop_orders",
    "order_lines", "checkouts", "account_events", "product_changes", "catalog_imports",
)


def normalize(value):
    """Plain comparable Python values: rows and structs become dicts, timestamps naive UTC."""
    if hasattr(value, "asDict"):
        return {k: normalize(v) for k, v in value.asDict(recursive=False).items()}
    if isinstance(value, dict):
        return {k: normalize(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [normalize(v) for v in value]
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return Decimal(value).normalize()
    if isinstance(value, float):
        return round(value, 9)
    return value


def _key(row):
    return repr(row)


def spark_rows(df) -> list:
    return sorted((normalize(list(r)) for r in df.collect()), key=_key)


def duck_rows(data_dir: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return sorted((normalize(list(r)) for r in rows), key=_key)


def assert_same_rows(actual: list, expected: list, context: str = "") -> None:
    if actual == expected:
        return
    missing = [r for r in expected if r not in actual][:5]
    extra = [r for r in actual if r not in expected][:5]
    raise AssertionError(
        f"{context}: {len(actual)} rows vs {len(expected)} expected\n missing: {missing}\n extra: {extra}"
    )
