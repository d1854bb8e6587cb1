"""Plan shape: no Python evaluation, no Cartesian products, filters and column pruning reach the scans."""

from __future__ import annotations

import pytest

from facetry.plans import reads

READS = [name for name in (
    "search_products", "admin_search_products", "catalog_facets", "related_products", "complete_the_look",
    "product_pages", "product_documents", "product_galleries", "category_listing_pages", "enrich_products",
    "resolve_products", "products_by_ids", "order_history", "customer_spend", "customer_details",
    "address_books", "next_gallery_slots", "address_counts", "active_customer_rows", "orphan_image_report",
    "replacement_impact",
)]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READS)
def test_reads_stay_in_the_jvm_without_cartesian_products(spark, sf001, name):
    text = plan_text(getattr(reads, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_catalogue_scan_gets_filters_and_pruned_columns(spark, sf001):
    from facetry.operators import catalog
    from facetry.sources.tables import load_tables

    tables = load_tables(spark, sf001, ("products", "categories", "collections", "product_images"))
    enriched = catalog.enrich_products(tables["products"], tables["categories"], tables["collections"])
    matches = catalog.matching_products(enriched, reads.STOREFRONT_SEARCH)
    text = plan_text(matches.select("id"))
    scan = next(line for line in text.split("\n") if "products.parquet" in line)
    assert "is_published" in scan and "stock_qty" in scan
    assert "description" not in scan and "cost_price" not in scan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    text = plan_text(reads.related_products(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text
