"""Typed scans fail on schema drift; snapshots round-trip; uploads are screened by type, size and batch."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from facetry.plans.admin_jobs import export_order_feed, screen_uploads
from facetry.sources import media
from facetry.sources.tables import SchemaMismatch, load_tables, read_table, write_snapshot

from .compare import spark_rows


def test_scan_fails_on_missing_column_or_changed_type(spark, tmp_path):
    pq.write_table(pa.table({"id": pa.array([1], pa.int64()), "slug": ["a"]}), tmp_path / "categories.parquet")
    with pytest.raises(SchemaMismatch, match="missing column name"):
        read_table(spark, str(tmp_path), "categories")
    pq.write_table(pa.table({"id": ["1"], "order_id": pa.array([1], pa.int64())}), tmp_path / "order_lines.parquet")
    with pytest.raises(SchemaMismatch, match="column id is string"):
        read_table(spark, str(tmp_path), "order_lines")


def test_snapshot_round_trip_and_no_overwrite(spark, sf001, tmp_path):
    tables = load_tables(spark, sf001, ("categories", "products", "order_lines"))
    out = str(tmp_path / "snap")
    counts = {r.table_name: r.rows_written for r in write_snapshot(tables, out).collect()}
    assert counts == {name: df.count() for name, df in tables.items()}
    again = load_tables(spark, out, tables)
    for name, df in tables.items():
        assert again[name].schema == df.schema
        assert spark_rows(again[name]) == spark_rows(df)
    with pytest.raises(Exception):
        write_snapshot(tables, out)


def test_upload_screening(spark, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    sizes = {"a.jpg": 10, "b.png": 20, "big.webp": media.MAX_FILE_BYTES + 1, "c.gif": 5, "d.webp": 7, "e.png": 3}
    for name, size in sizes.items():
        (folder / name).write_bytes(b"\0" * size)
    files = media.list_upload_files(spark, str(folder))
    assert {os.path.basename(r.path): r.length for r in files.collect()} == sizes
    by_name = {os.path.basename(r.path): r.path for r in files.collect()}
    ts = dt.datetime(2025, 1, 1)
    rows = [
        ("r1", by_name["a.jpg"], "image/jpeg", "products", "p1", "Rings & Co", ts),
        ("r1", by_name["b.png"], "image/png", "products", "p1", "Rings & Co", ts),
        ("r2", by_name["big.webp"], "image/webp", "products", "p2", None, ts),
        ("r2", by_name["d.webp"], "image/webp", "products", "p2", None, ts),
        ("r3", by_name["c.gif"], "image/gif", "banners", None, None, ts),
        ("r4", by_name["e.png"], "image/png", "banners", None, None, ts),
        ("r5", by_name["d.webp"], "image/webp", "widgets", None, None, ts),
    ] + [("r6", f"/nowhere/{i}.png", "image/png", "products", "p6", None, ts) for i in range(21)]
    manifest = spark.createDataFrame(rows, "request_id string, path string, mime_type string, entity_type string, "
                                           "product_id string, folder string, event_ts timestamp")
    accepted, rejects = media.media_intake(files, manifest)
    got = {(r.request_id, os.path.basename(r.path)): r.reason for r in rejects.collect()}
    assert got[("r2", "big.webp")] == "too_large" and got[("r2", "d.webp")] == "bad_file"
    assert got[("r3", "c.gif")] == "unsupported_type" and got[("r5", "d.webp")] == "invalid_target"
    assert got[("r6", "0.png")] == "missing_file"
    paths = {r.request_id + ":" + os.path.basename(r.path): r.storage_path for r in accepted.collect()}
    assert set(paths) == {"r1:a.jpg", "r1:b.png", "r4:e.png"}
    assert paths["r1:a.jpg"].startswith("/uploads/products/RingsCo/product_1735689600000_")
    assert paths["r1:a.jpg"].endswith(".jpg")
    assert paths["r4:e.png"].startswith("/uploads/banners/banner_")


def test_every_upload_has_a_row(spark, tmp_path):
    """Made-up uploads: two files under one path, one of them too large, and a repeated delivery."""
    row = {"event_ts": dt.datetime(2025, 12, 1), "entity_type": "products", "product_id": "p", "folder": "rings", "mime_type": "image/png"}
    sent = [(1, 7, "a.png", 10), (2, 7, "a.png", 20), (2, 7, "a.png", 20), (3, 8, "a.png", 10), (4, 8, "a.png", media.MAX_FILE_BYTES + 1)]
    rows = [{**row, "seq": seq, "request_id": request, "path": path, "length": length} for seq, request, path, length in sent]
    spark.createDataFrame(rows).write.parquet(str(tmp_path / "media_uploads.parquet"))
    found = {r["seq"]: r for r in screen_uploads(spark, str(tmp_path)).collect()}
    assert {seq: r["reason"] for seq, r in found.items()} == {1: None, 2: None, 3: "bad_file", 4: "too_large"}
    assert found[1]["storage_path"] != found[2]["storage_path"]


def test_uploads_of_the_shop_all_count(spark, sf001):
    uploads = spark.read.parquet(f"{sf001}/media_uploads.parquet")
    found = screen_uploads(spark, sf001)
    assert found.count() == found.select("seq").distinct().count() == uploads.select("seq").distinct().count()


def test_order_feed_holds_each_order_once(spark, sf001):
    tables = load_tables(spark, sf001, ("shop_orders", "order_lines"))
    lines = {r["order_id"]: r["count"] for r in tables["order_lines"].groupBy("order_id").count().collect()}
    want = {r["id"]: (r["customer_id"], r["order_number"], lines.get(r["id"], 0)) for r in tables["shop_orders"].collect()}
    found = export_order_feed(spark, sf001).collect()
    assert len(found) == len(want)
    for r in found:
        document = json.loads(r["document"])
        assert (r["customer_id"], document["orderNumber"], r["item_count"]) == want[r["order_id"]]
        assert document["id"] == r["order_id"] and len(document["items"]) == r["item_count"] and "coupon" in document
        assert [i["id"] for i in document["items"]] == sorted(i["id"] for i in document["items"])
