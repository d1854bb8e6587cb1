"""Per-product recommendation lists and per-category listing pages, computed for every product at once.

A naive self-join is quadratic in the group size. Instead each group is first cut to the few rows that can
appear in any list: Spark's window group limit runs a partial top-k before the shuffle, so even a category
holding most products sends only k rows per task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetry.config import DEFAULT_PAGE_SIZE, LOOK_COUNT, RELATED_COUNT, UPLOAD_BASE_URL
from facetry.functions.expressions import discount_percent
from facetry.operators.catalog import attach_galleries

def newest_first():
    return [F.col("created_at").desc(), F.col("id").asc()]


def _published(products: DataFrame) -> DataFrame:
    return products.filter(F.col("is_published")).select("id", "category_id", "collection_id", "created_at")


def _top_per_group(df: DataFrame, group: list[str], k: int, order: list[Column] | None = None) -> DataFrame:
    order = order or newest_first()
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.filter(F.col("_rank") <= k)


def _candidate_lists(top: DataFrame, group: str) -> DataFrame:
    """One row per group with its kept candidates as an array in list order (newest first)."""
    # Sort by created_at descending, then id ascending: negate the time and sort the structs ascending.
    entry = F.struct(
        (-F.unix_micros(F.col("created_at"))).alias("neg_t"), F.col("id").alias("id"),
        F.col("category_id").alias("category_id"),
    )
    return top.groupBy(group).agg(F.array_sort(F.collect_list(entry)).alias("_cands"))


def related_id_lists(products: DataFrame, k: int = RELATED_COUNT) -> DataFrame:
    """(product_id, related_ids): for each published product with a category, the newest k other
    published products of that category. Keeping k + 1 per category is enough, since only the anchor itself
    can drop out of its own list."""
    pub = _published(products).filter(F.col("category_id").isNotNull())
    lists = _candidate_lists(_top_per_group(pub, ["category_id"], k + 1), "category_id")
    anchors = pub.select(F.col("id").alias("product_id"), "category_id")
    joined = anchors.join(lists, "category_id")
    others = F.filter("_cands", lambda e: e["id"] != F.col("product_id"))
    return joined.select("product_id", F.transform(F.slice(others, 1, k), lambda e: e["id"]).alias("related_ids"))


def look_id_lists(products: DataFrame, k: int = LOOK_COUNT) -> DataFrame:
    """(product_id, look_ids): for each published product with a collection, the newest k published
    products of that collection whose category differs from the anchor's (NULL compared as a value).

    Keeping k per (collection, category) and then 2k per collection is enough: at most k of the 2k share the
    anchor's category, so the rest include the anchor's top k from other categories.
    """
    pub = _published(products).filter(F.col("collection_id").isNotNull())
    per_pair = _top_per_group(pub, ["collection_id", "category_id"], k).drop("_rank")
    per_collection = _top_per_group(per_pair, ["collection_id"], 2 * k)
    lists = _candidate_lists(per_collection, "collection_id")
    anchors = pub.select(F.col("id").alias("product_id"), "collection_id", "category_id")
    joined = anchors.join(lists, "collection_id")
    others = F.filter("_cands", lambda e: ~e["category_id"].eqNullSafe(F.col("category_id"))
                      & (e["id"] != F.col("product_id")))
    return joined.select("product_id", F.transform(F.slice(others, 1, k), lambda e: e["id"]).alias("look_ids"))


def _explode_ranked(lists: DataFrame, column: str, out: str = "related_id") -> DataFrame:
    return lists.select("product_id", F.posexplode(column).alias("_pos", out)).select(
        "product_id", (F.col("_pos") + 1).cast("int").alias("rank"), out
    )


def related_products(products: DataFrame, k: int = RELATED_COUNT) -> DataFrame:
    """(product_id, rank, related_id): newest other published products of the same category."""
    return _explode_ranked(related_id_lists(products, k), "related_ids")


def complete_the_look(products: DataFrame, k: int = LOOK_COUNT) -> DataFrame:
    """(product_id, rank, related_id): newest published products of the same collection and another
    category."""
    return _explode_ranked(look_id_lists(products, k), "look_ids")


def product_pages(tables: dict, related_k: int = RELATED_COUNT, look_k: int = LOOK_COUNT,
                  base_url: str = UPLOAD_BASE_URL) -> DataFrame:
    """Detail page data of every published product: slug, discount, taxonomy slugs, gallery and both
    recommendation id lists ([] when the anchor has no category or collection)."""
    products = tables["products"]
    pub = products.filter(F.col("is_published"))
    cats = tables["categories"].select(F.col("id").alias("_cid"), F.col("slug").alias("category_slug"))
    cols = tables["collections"].select(F.col("id").alias("_lid"), F.col("slug").alias("collection_slug"))
    pages = (
        pub.join(cats, pub["category_id"] == cats["_cid"], "left")
        .join(cols, pub["collection_id"] == cols["_lid"], "left")
        .select(F.col("id").alias("product_id"), "slug", discount_percent().alias("discount"),
                "category_slug", "collection_slug")
    )
    pages = attach_galleries(pages, tables["product_images"], "product_id", base_url)
    empty = F.array().cast("array<string>")
    return (
        pages.join(related_id_lists(products, related_k), "product_id", "left")
        .join(look_id_lists(products, look_k), "product_id", "left")
        .withColumn("related_ids", F.coalesce("related_ids", empty))
        .withColumn("look_ids", F.coalesce("look_ids", empty))
    )


def category_listing_pages(products: DataFrame, categories: DataFrame,
                           page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """First listing page of every category: newest published products with the category's match total."""
    pub = products.filter(F.col("is_published") & F.col("category_id").isNotNull()).select(
        "id", "category_id", "created_at"
    )
    totals = pub.groupBy("category_id").agg(F.count(F.lit(1)).alias("total"))
    top = _top_per_group(pub, ["category_id"], page_size)
    cats = categories.select(F.col("id").alias("category_id"), F.col("slug").alias("category_slug"))
    return top.join(totals, "category_id").join(cats, "category_id").select(
        "category_slug", F.col("_rank").cast("int").alias("position"), F.col("id").alias("product_id"), "total"
    )
