"""Hand-worked cases for the column rules, filters, paging and the maintenance jobs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from facetry.functions.expressions import discount_percent, slugify
from facetry.operators import catalog, checkout, customers, galleries, orders, recommend

from . import builders as b

T1 = dt.datetime(2025, 1, 2)
T2 = dt.datetime(2025, 1, 3)


def test_discount_is_rounded_half_away_in_exact_decimal(spark):
    df = b.products(spark, [
        {"id": "a", "price": Decimal("75"), "old_price": Decimal("100")},
        {"id": "b", "price": Decimal("100"), "old_price": Decimal("100")},
        {"id": "c", "price": Decimal("100"), "old_price": None},
        {"id": "d", "price": Decimal("17"), "old_price": Decimal("40")},
        {"id": "e", "price": Decimal("90.50"), "old_price": Decimal("100")},
        {"id": "f", "price": Decimal("5"), "old_price": Decimal("0")},
    ])
    got = dict(df.select("id", discount_percent().alias("d")).collect())
    assert got == {"a": 25, "b": 0, "c": 0, "d": 58, "e": 10, "f": 0}
    kept = catalog.filter_discount(df, 10).select("id").collect()
    assert sorted(r.id for r in kept) == ["a", "d", "e"]


def test_stock_filters(spark):
    df = b.products(spark, [{"id": str(q), "stock_qty": q} for q in (-1, 0, 1, 5, 6)])

    def ids(d):
        return sorted(int(r.id) for r in d.select("id").collect())

    assert ids(catalog.filter_stock(df, availability="in-stock")) == [1, 5, 6]
    assert ids(catalog.filter_stock(df, availability="out-of-stock")) == [-1, 0]
    assert ids(catalog.filter_stock(df, stock_status="out")) == [-1, 0]
    assert ids(catalog.filter_stock(df, stock_status="low")) == [1, 5]
    assert ids(catalog.filter_stock(df, availability="anything")) == [-1, 0, 1, 5, 6]


def test_text_search_keeps_wildcards_and_ignores_other_fields(spark):
    prods = b.products(spark, [
        {"id": "a", "name": "Gold Ring"},
        {"id": "b", "name": "Plain", "tags": ["ring"], "description": "a ring", "collection_id": 1},
        {"id": "c", "name": "Plain", "category_id": 1},
    ])
    cats = b.taxonomy(spark, [{"id": 1, "slug": "rings", "name": "Rings"}])
    cols = b.taxonomy(spark, [{"id": 1, "slug": "ring-col", "name": "Ring collection"}])
    enriched = catalog.enrich_products(prods, cats, cols)
    assert sorted(r.id for r in catalog.filter_text(enriched, "d_r").collect()) == ["a"]
    assert sorted(r.id for r in catalog.filter_text(enriched, "ring").collect()) == ["a", "c"]
    assert sorted(r.id for r in catalog.filter_text(enriched, "RING").collect()) == ["a", "c"]


def test_page_sizes_are_defaulted_and_clamped():
    assert catalog.page_bounds(1, 0) == (0, 12)
    assert catalog.page_bounds(1, -5) == (0, 1)
    assert catalog.page_bounds(2, 100) == (60, 60)
    assert catalog.page_bounds(0, None) == (0, 12)


def test_search_page_past_the_end_is_empty_and_public_has_no_cost(spark):
    tables = {"products": b.products(spark, [{"id": f"p{i}"} for i in range(3)]),
              "categories": b.taxonomy(spark, []), "collections": b.taxonomy(spark, []),
              "product_images": b.images(spark, [{"id": 1, "product_id": "p1", "image_path": "x.webp",
                                                  "display_order": 0}])}
    page = catalog.search_products(tables, catalog.SearchCriteria(page=1, page_size=2))
    rows = page.collect()
    assert [r.position for r in rows] == [1, 2] and all(r.total == 3 for r in rows)
    assert "cost_price" not in page.columns
    assert catalog.search_products(tables, catalog.SearchCriteria(page=5)).count() == 0


def test_facets_of_an_empty_catalogue(spark):
    df = b.products(spark, [{"id": "a", "is_published": False, "material": "Gold"}])
    row = catalog.catalog_facets(df).first()
    assert (row.min_price, row.max_price) == (Decimal("0.00"), Decimal("0.00"))
    assert row.materials == [] and row.stones == [] and row.colors == [] and row.occasions == []


def test_facets_compare_values_exactly(spark):
    df = b.products(spark, [{"id": "a", "material": "Gold"}, {"id": "b", "material": "gold"},
                            {"id": "c", "material": "Gold"}, {"id": "d", "occasion": "Daily "},
                            {"id": "e", "occasion": "daily"}, {"id": "f", "material": ""}])
    row = catalog.catalog_facets(df).first()
    assert row.materials == ["", "Gold", "gold"] and row.occasions == ["Daily ", "daily"]


def test_customer_spend_counts_every_status(spark):
    people = b.shoppers(spark, [{"id": 1, "email": "a"}, {"id": 2, "email": "b", "last_login": T1}])
    o = b.orders(spark, [{"id": 9, "customer_id": 2, "status": "Cancelled", "grand_total": Decimal("50.00")},
                         {"id": 10, "customer_id": 99, "grand_total": Decimal("5.00")}])
    got = {r.id: (r.position, r.order_count, r.total_spent) for r in orders.customer_spend(people, o).collect()}
    assert got == {2: (1, 1, Decimal("50.00")), 1: (2, 0, Decimal("0.00"))}


def test_slug_then_id_resolution(spark):
    prods = b.products(spark, [{"id": "A", "slug": "x", "is_published": False}, {"id": "x", "slug": "bslug"}])
    keys = spark.createDataFrame([("x",), ("A",), ("bslug",), ("nope",)], "key string")
    got = dict(catalog.resolve_products(keys, prods).collect())
    assert got == {"x": "x", "A": None, "bslug": "x", "nope": None}


def test_complete_the_look_compares_null_categories_as_values(spark):
    prods = b.products(spark, [
        {"id": "anchor", "collection_id": 1, "category_id": None},
        {"id": "same_null", "collection_id": 1, "category_id": None, "created_at": T2},
        {"id": "cat3", "collection_id": 1, "category_id": 3, "created_at": T1},
    ])
    got = recommend.complete_the_look(prods).filter("product_id = 'anchor'").collect()
    assert [(r.rank, r.related_id) for r in got] == [(1, "cat3")]


def test_related_products_exclude_the_anchor_and_keep_eight(spark):
    rows = [{"id": f"p{i:02d}", "category_id": 1, "created_at": b.T0 + dt.timedelta(days=i)} for i in range(12)]
    rows.append({"id": "draft", "category_id": 1, "is_published": False, "created_at": T2 + dt.timedelta(days=99)})
    got = recommend.related_products(b.products(spark, rows)).filter("product_id = 'p11'").orderBy("rank").collect()
    assert [r.related_id for r in got] == [f"p{i:02d}" for i in range(10, 2, -1)]


def test_slugs():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([("Rose Gold & Pearl!!",), ("Café Élan",), ("हार",), (None,)], "t string")
    assert [r[0] for r in df.select(slugify("t")).collect()] == ["rose-gold-pearl", "caf-lan", "", None]


def test_gallery_slots_follow_the_count(spark):
    imgs = b.images(spark, [{"id": i, "product_id": "p", "image_path": f"{i}.webp", "display_order": i,
                             "is_thumbnail": i == 0} for i in range(3)])
    remaining, released = galleries.delete_images(imgs, spark.createDataFrame([(0,)], "id bigint"))
    adds = spark.createDataFrame([(1, T1, "p", "new.webp")], "seq bigint, event_ts timestamp, product_id string, image_path string")
    new_images, appended = galleries.append_images(remaining, adds)
    assert sorted(r.display_order for r in new_images.collect()) == [1, 2, 2]
    assert new_images.filter("is_thumbnail").count() == 0
    assert [tuple(r) for r in released.collect()] == [("0.webp", 1, 0)]


def test_reorder_and_thumbnail_picks(spark):
    imgs = b.images(spark, [{"id": 1, "product_id": "p", "image_path": "a", "display_order": 0, "is_thumbnail": True},
                            {"id": 2, "product_id": "p", "image_path": "b", "display_order": 1},
                            {"id": 3, "product_id": "p", "image_path": "c", "display_order": 2}])
    order = spark.createDataFrame([(1, "p", [3])], "seq bigint, product_id string, image_ids array<bigint>")
    reordered, _ = galleries.reorder_galleries(imgs, order)
    assert {r.id: (r.display_order, r.is_thumbnail) for r in reordered.collect()} == {
        1: (0, True), 2: (1, False), 3: (0, True)}
    picks = spark.createDataFrame([(3, 1)], "image_id bigint, seq bigint")
    new_images, _ = galleries.set_thumbnails(imgs, picks)
    assert {r.id: (r.display_order, r.is_thumbnail) for r in new_images.collect()} == {
        3: (0, True), 1: (1, False), 2: (2, False)}


def test_order_numbers_pad_to_at_least_four_digits(spark):
    df = spark.createDataFrame([(7,), (9999,), (10000,)], "n bigint")
    assert [r[0] for r in df.select(checkout.format_order_number(F.col("n"))).collect()] == [
        "OR0007", "OR9999", "OR10000"]


def test_one_bad_item_rejects_the_whole_checkout(spark):
    item = {"product_id": "p", "name": "n", "image": None, "variant_label": None, "quantity": 1,
            "price": Decimal("1.00"), "line_total": Decimal("1.00")}
    rows = [{"seq": 1, "customer_id": 1, "recipient_name": "R", "recipient_phone": " ", "address": "A", "city": "C",
             "state": "S", "pincode": "1", "items": [item, {**item, "quantity": None}]},
            {"seq": 2, "customer_id": 1, "recipient_name": "R", "recipient_phone": "1", "address": "A", "city": "C",
             "state": "S", "pincode": "1", "items": [item]},
            {"seq": 3, "customer_id": 1, "recipient_name": "", "recipient_phone": "1", "address": "A", "city": "C",
             "state": "S", "pincode": "1", "items": [item]}]
    from facetry.sources.schemas import CHECKOUTS

    co = b.frame(spark, CHECKOUTS, rows, {"event_ts": T1})
    tables = {"shoppers": b.shoppers(spark, [{"id": 1, "email": "a"}]),
              "shop_orders": b.orders(spark, [{"id": 5, "order_number": "OR0041", "customer_id": 1}]),
              "order_lines": b.lines(spark, [])}
    _, _, results, _ = checkout.place_orders(tables, co)
    got = {r.seq: (r.outcome, r.order_number) for r in results.collect()}
    assert got == {1: ("bad_item", None), 2: ("accepted", "OR0042"), 3: ("missing_delivery_details", None)}


def test_gate_passes_other_statuses(spark):
    people = b.shoppers(spark, [{"id": 1, "email": "a", "status": "suspended"},
                                {"id": 2, "email": "b", "status": "disabled"}])
    rows = spark.createDataFrame([(1, 1), (2, 2), (3, None), (3, None), (4, 7)], "seq bigint, customer_id bigint")
    got = {r.seq: r.outcome for r in customers.active_customer_rows(rows, people).collect()}
    assert got == {1: "accepted", 2: "disabled", 3: "unknown_customer", 4: "unknown_customer"}
