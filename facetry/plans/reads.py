"""Named read jobs over a folder of shop tables: each takes (spark, data_dir) and returns a DataFrame.

These are the storefront and admin reads, answered for every key at once, with the options a shop runs
them with. They are thin compositions of the operators; the operators take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.operators import catalog, customers, fulfilment, galleries, orders, recommend, reports
from facetry.sources.tables import load_tables, read_table

CATALOG = ("products", "categories", "collections", "product_images")


def _tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return load_tables(spark, data_dir, names)


# Storefront search: published, in stock, at least 10% off, matching "ring", by discount, first page.
STOREFRONT_SEARCH = catalog.SearchCriteria(
    term="ring", availability="in-stock", min_discount=10, sort="discount", page=1, page_size=12
)
# Admin search: drafts included, low stock, cheapest first, third page with the default size.
ADMIN_LOW_STOCK_SEARCH = catalog.SearchCriteria(stock_status="low", sort="price-asc", page=3, page_size=0)


def search_products(spark: SparkSession, data_dir: str, criteria=STOREFRONT_SEARCH) -> DataFrame:
    """One storefront search page with match total, category name and gallery URLs."""
    page = catalog.search_products(_tables(spark, data_dir, CATALOG), criteria)
    return page.select(
        F.col("position").cast("int"), "id", "name", "price", "discount", "category_name",
        F.col("total").cast("bigint"), "images",
    )


def admin_search_products(spark: SparkSession, data_dir: str, criteria=ADMIN_LOW_STOCK_SEARCH) -> DataFrame:
    """One admin search page: drafts included, cost price shown."""
    page = catalog.search_products(_tables(spark, data_dir, CATALOG), criteria, admin=True)
    return page.select(
        F.col("position").cast("int"), "id", "price", "cost_price", "stock_qty", "is_published",
        F.col("total").cast("bigint"),
    )


def catalog_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_facets(read_table(spark, data_dir, "products"))


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.related_products(read_table(spark, data_dir, "products"))


def complete_the_look(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.complete_the_look(read_table(spark, data_dir, "products"))


def product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.product_pages(_tables(spark, data_dir, CATALOG)).select(
        "product_id", "slug", "discount", "category_slug", "collection_slug", "images", "related_ids",
        "look_ids",
    )


def product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = catalog.product_documents(_tables(spark, data_dir, CATALOG))
    return docs.select(
        "id", "slug", "name", "category", "collection", "price", "old_price", "in_stock", "low_stock",
        "discount", "tags", "specs", "variants", "ring_sizes", "images",
    )


def product_galleries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ("products", "product_images"))
    return catalog.product_galleries(t["product_images"], t["products"]).select(
        "product_id", "images", F.col("image_count").cast("int")
    )


def category_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ("products", "categories"))
    return recommend.category_listing_pages(t["products"], t["categories"])


def enrich_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ("products", "categories", "collections"))
    enriched = catalog.enrich_products(t["products"], t["categories"], t["collections"])
    return enriched.select(
        "id", F.col("category_ref_id").alias("category_id"), "category_slug", "category_name",
        F.col("collection_ref_id").alias("collection_id"), "collection_slug", "collection_name",
    )


def resolve_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every slug and id string in the catalogue as a storefront key."""
    products = read_table(spark, data_dir, "products")
    keys = products.select(F.col("slug").alias("key")).union(products.select(F.col("id").alias("key")))
    keys = keys.filter(F.col("key").isNotNull()).distinct()
    return catalog.resolve_products(keys, products)


def products_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published products named in order lines."""
    t = _tables(spark, data_dir, ("products", "order_lines"))
    ids = t["order_lines"].select(F.col("product_id").alias("id"))
    return catalog.products_by_ids(t["products"], ids).select("id", "slug", "name", "price")


def list_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = catalog.list_taxonomy(read_table(spark, data_dir, "categories"))
    return rows.select("position", "id", "slug", "name", "image_url", "display_order")


def list_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = catalog.list_taxonomy(read_table(spark, data_dir, "collections"), include_hidden=True)
    return rows.select("position", "id", "slug", "name", "hidden", "image_url")


def gallery_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return galleries.gallery_rows(read_table(spark, data_dir, "product_images"))


def search_media(spark: SparkSession, data_dir: str, term: str = ".JPG") -> DataFrame:
    rows = galleries.search_media(read_table(spark, data_dir, "product_images"), term)
    return rows.select("position", "id", "product_id", "image_path")


def search_customers(spark: SparkSession, data_dir: str, term: str = "rao") -> DataFrame:
    return customers.search_customers(read_table(spark, data_dir, "shoppers"), term).select(
        "id", "email", "full_name"
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_profiles(read_table(spark, data_dir, "shoppers"))


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ("shop_orders", "order_lines"))
    return orders.order_history(t["shop_orders"], t["order_lines"])


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ("shoppers", "shop_orders"))
    return orders.customer_spend(t["shoppers"], t["shop_orders"]).select(
        "position", "id", "email", "full_name", "status", "order_count", "total_spent"
    )


def customer_details(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ("shoppers", "shop_orders"))
    return orders.customer_details(t["shoppers"], t["shop_orders"])


def address_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.address_books(read_table(spark, data_dir, "addresses"))


def next_gallery_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ("products", "product_images"))
    return galleries.next_gallery_slots(t["products"], t["product_images"])


def address_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ("shoppers", "addresses"))
    return customers.address_counts(t["shoppers"], t["addresses"])


def active_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate the checkout feed by its customers."""
    t = _tables(spark, data_dir, ("checkouts", "shoppers"))
    return customers.active_customer_rows(t["checkouts"], t["shoppers"])


def orphan_image_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ("products", "product_images"))
    return galleries.orphan_image_report(t["product_images"], t["products"])


def replacement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impact of replacing every image file that more than one row references."""
    images = read_table(spark, data_dir, "product_images")
    return galleries.replacement_impact(images, galleries.shared_path_rows(images))


def repair_galleries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber every irregular gallery (not exactly one thumbnail, or slots not exactly 0..n-1); writes the
    new image table and returns the rows of the repaired galleries."""
    from facetry.plans.publish import publish

    images = read_table(spark, data_dir, "product_images")
    new_images, changed = galleries.repair_galleries(images)
    return publish(spark, "repair_galleries", {"product_images": new_images},
                   changed.select("id", "product_id", "display_order", "is_thumbnail"))


# Storefront filter pages that the shop links to, by name.
SHOP_FILTERS = {
    "gold": catalog.SearchCriteria(categories=("rings", "necklaces"), materials=("Gold", "Rose Gold"), sort="price-desc"),
    "gifts": catalog.SearchCriteria(occasions=("gift", "festive"), min_price=1000, max_price=5000),
    "rated": catalog.SearchCriteria(collections=("moonlit", "noir", "temple-gold"), min_rating=4.5, sort="rating"),
    "pale": catalog.SearchCriteria(stones=("Pearl", "Opal"), colors=("White", "Rose"), sort="price-asc"),
    "picks": catalog.SearchCriteria(best_seller=True, trending=False),
}
CUSTOMER_TERMS = ["rao", "JOSÉ", "@example.org", "+91 98", "d_s"]


def shop_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result page of the shop's filter links."""
    t = _tables(spark, data_dir, ("products", "categories", "collections"))
    return catalog.filter_results(t["products"], t["categories"], t["collections"], SHOP_FILTERS)


def customer_search_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The admin customer list for several search terms at once."""
    t = _tables(spark, data_dir, ("shoppers", "shop_orders"))
    return orders.customer_search_lists(t["shoppers"], t["shop_orders"], CUSTOMER_TERMS)


def audit_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose amounts do not add up."""
    t = _tables(spark, data_dir, ("shop_orders", "order_lines"))
    return reports.audit_order_totals(t["shop_orders"], t["order_lines"])


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales report per month, category and order status."""
    t = _tables(spark, data_dir, ("shop_orders", "order_lines", "products", "categories"))
    return reports.monthly_category_sales(t["shop_orders"], t["order_lines"], t["products"], t["categories"])


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations from what customers order together."""
    t = _tables(spark, data_dir, ("order_lines", "products"))
    return reports.bought_together(t["order_lines"], t["products"])


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each month come back later, and for how much."""
    return reports.customer_retention(read_table(spark, data_dir, "shop_orders"))


def allocate_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of open orders the stock covers, and which orders can be sent."""
    t = _tables(spark, data_dir, ("shop_orders", "order_lines", "products"))
    return fulfilment.allocate_stock(t["shop_orders"], t["order_lines"], t["products"])


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that seem to belong to one buyer or household."""
    t = _tables(spark, data_dir, ("shoppers", "addresses", "shop_orders"))
    return customers.linked_accounts(t["shoppers"], t["addresses"], t["shop_orders"])
