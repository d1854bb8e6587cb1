"""Catalogue reads: taxonomy enrichment, search filters, sorting, paging, facets, galleries and documents."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetry.config import DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE, UPLOAD_BASE_URL
from facetry.functions.expressions import any_contains, discount_percent, image_url, taxonomy_image_url
from facetry.functions.numbering import ordered_positions

TAXONOMY_REF = "struct<id:bigint,slug:string,name:string>"


# ---------------------------------------------------------------------------------------------- joins


def enrich_products(products: DataFrame, categories: DataFrame, collections: DataFrame) -> DataFrame:
    """Add id, slug and name of the product's category and collection (NULL when absent or unknown).

    Left joins keep unassigned products; taxonomy ids are unique, so no product is repeated. The hidden flag
    is ignored. Taxonomies are small dimensions: Spark broadcasts them when their estimated size is under the
    broadcast threshold and falls back to a sort-merge join otherwise.
    """
    cats = categories.select(
        F.col("id").alias("category_ref_id"), F.col("slug").alias("category_slug"),
        F.col("name").alias("category_name"),
    )
    cols = collections.select(
        F.col("id").alias("collection_ref_id"), F.col("slug").alias("collection_slug"),
        F.col("name").alias("collection_name"),
    )
    return (
        products.join(cats, products["category_id"] == cats["category_ref_id"], "left")
        .join(cols, products["collection_id"] == cols["collection_ref_id"], "left")
    )


def taxonomy_struct(prefix: str) -> Column:
    """{id, slug, name} of a joined taxonomy, or NULL when the join found no row."""
    return F.when(
        F.col(f"{prefix}_ref_id").isNotNull(),
        F.struct(
            F.col(f"{prefix}_ref_id").alias("id"), F.col(f"{prefix}_slug").alias("slug"),
            F.col(f"{prefix}_name").alias("name"),
        ),
    ).otherwise(F.lit(None).cast(TAXONOMY_REF))


# -------------------------------------------------------------------------------------------- filters


def filter_published(df: DataFrame, only_published: bool = True) -> DataFrame:
    return df.filter(F.col("is_published")) if only_published else df


def filter_stock(df: DataFrame, availability: str | None = None, stock_status: str | None = None) -> DataFrame:
    """'in-stock' keeps quantity > 0; 'out-of-stock' and 'out' keep <= 0; 'low' keeps 1..5; others keep all."""
    q = F.col("stock_qty")
    if stock_status == "low":
        df = df.filter((q > 0) & (q <= 5))
    elif stock_status == "out":
        df = df.filter(q <= 0)
    if availability == "in-stock":
        df = df.filter(q > 0)
    elif availability == "out-of-stock":
        df = df.filter(q <= 0)
    return df


def filter_flags(df: DataFrame, best_seller=None, new_arrival=None, featured=None, trending=None) -> DataFrame:
    """Each flag is True, False or None (no filter)."""
    for column, value in (("is_best_seller", best_seller), ("is_new_arrival", new_arrival),
                          ("is_featured", featured), ("is_trending", trending)):
        if value is not None:
            df = df.filter(F.col(column) == F.lit(bool(value)))
    return df


def filter_discount(df: DataFrame, min_discount=None) -> DataFrame:
    """Keeps products whose rounded discount is at least the bound; ignored unless the bound is > 0."""
    if min_discount is None or min_discount == "" or float(min_discount) <= 0:
        return df
    return df.filter(discount_percent() >= F.lit(Decimal(str(min_discount))))


TEXT_SEARCH_COLUMNS = ("name", "sku", "material", "stone", "category_name")
#: Characters of a search term by which it is looked up in the catalogue's texts.
GROUP_LETTERS = 3


def filter_text(df: DataFrame, term: str | None) -> DataFrame:
    """Case-insensitive substring of name, SKU, material, stone or the joined category name.

    '%' and '_' in the term keep their LIKE meaning. Needs the ``category_name`` column of enrich_products.
    """
    if not term:
        return df
    return df.filter(any_contains(TEXT_SEARCH_COLUMNS, term))


def filter_taxonomy(df: DataFrame, categories=(), collections=()) -> DataFrame:
    """The joined slug is in the list; an empty list filters nothing."""
    if categories:
        df = df.filter(F.col("category_slug").isin(list(categories)))
    if collections:
        df = df.filter(F.col("collection_slug").isin(list(collections)))
    return df


def filter_attributes(df: DataFrame, materials=(), stones=(), colors=(), occasions=()) -> DataFrame:
    """Exact, case-sensitive membership: OR within a list, AND across lists."""
    for column, values in (("material", materials), ("stone", stones), ("color", colors),
                           ("occasion", occasions)):
        if values:
            df = df.filter(F.col(column).isin(list(values)))
    return df


def filter_price(df: DataFrame, min_price=None, max_price=None) -> DataFrame:
    """Inclusive bounds, each optional; zero is a real bound."""
    if min_price is not None:
        df = df.filter(F.col("price") >= F.lit(Decimal(str(min_price))))
    if max_price is not None:
        df = df.filter(F.col("price") <= F.lit(Decimal(str(max_price))))
    return df


def filter_rating(df: DataFrame, min_rating=None) -> DataFrame:
    if min_rating is not None:
        df = df.filter(F.col("rating") >= F.lit(Decimal(str(min_rating))))
    return df


# -------------------------------------------------------------------------------------- sort and page

SORTS = ("newest", "price-asc", "price-desc", "rating", "discount")


def sort_keys(sort: str = "newest") -> list[Column]:
    """Sort keys of a named catalogue order, always ending with id ascending. Unknown names mean newest."""
    keys = {
        "newest": [F.col("created_at").desc()],
        "price-asc": [F.col("price").asc()],
        "price-desc": [F.col("price").desc()],
        "rating": [F.col("rating").desc()],
        "discount": [discount_percent().desc()],
    }.get(sort, [F.col("created_at").desc()])
    return keys + [F.col("id").asc()]


def page_bounds(page=1, page_size=DEFAULT_PAGE_SIZE) -> tuple[int, int]:
    """(offset, size): pages start at 1; a size of 0 or none means the default, then clamped to 1..60."""
    try:
        size = int(page_size) if page_size else 0
    except (TypeError, ValueError):
        size = 0
    size = min(max(size or DEFAULT_PAGE_SIZE, 1), MAX_PAGE_SIZE)
    try:
        number = int(page) if page else 1
    except (TypeError, ValueError):
        number = 1
    number = max(number, 1)
    return (number - 1) * size, size


def paginate(df: DataFrame, order: list[Column], page=1, page_size=DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of ``df`` in ``order`` with ``position`` 1..size.

    Spark plans the offset and limit as a top-k (TakeOrderedAndProject): each task keeps offset + size rows,
    so no full sort happens. The page holds at most 60 rows, so numbering it in one partition is cheap.
    """
    offset, size = page_bounds(page, page_size)
    sorted_page = df.orderBy(*order)
    if offset:
        sorted_page = sorted_page.offset(offset)
    sorted_page = sorted_page.limit(size)
    return sorted_page.withColumn("position", F.row_number().over(Window.orderBy(*order)))


# --------------------------------------------------------------------------------------------- search


@dataclass
class SearchCriteria:
    """The options of a catalogue search. Flags are True, False or None (unset)."""

    term: str | None = None
    categories: tuple = ()
    collections: tuple = ()
    materials: tuple = ()
    stones: tuple = ()
    colors: tuple = ()
    occasions: tuple = ()
    min_price: object = None
    max_price: object = None
    min_rating: object = None
    min_discount: object = None
    availability: str | None = None
    stock_status: str | None = None
    best_seller: bool | None = None
    new_arrival: bool | None = None
    featured: bool | None = None
    trending: bool | None = None
    sort: str = "newest"
    page: int = 1
    page_size: int = DEFAULT_PAGE_SIZE


def matching_products(enriched: DataFrame, criteria: SearchCriteria, admin: bool = False) -> DataFrame:
    """All products matching the criteria. The public form shows published products only and takes
    discount, availability and flag options; the admin form shows drafts and takes the stock status."""
    df = filter_published(enriched, not admin)
    if admin:
        df = filter_stock(df, stock_status=criteria.stock_status)
    else:
        df = filter_stock(df, availability=criteria.availability)
        df = filter_flags(df, criteria.best_seller, criteria.new_arrival, criteria.featured, criteria.trending)
        df = filter_discount(df, criteria.min_discount)
    df = filter_text(df, criteria.term)
    df = filter_taxonomy(df, criteria.categories, criteria.collections)
    df = filter_attributes(df, criteria.materials, criteria.stones, criteria.colors, criteria.occasions)
    df = filter_price(df, criteria.min_price, criteria.max_price)
    return filter_rating(df, criteria.min_rating)


def gallery_urls(images: DataFrame, base_url: str = UPLOAD_BASE_URL) -> DataFrame:
    """(product_id, images, image_count): each product's image URLs by display_order, created_at, id.

    Repeated paths stay; is_thumbnail is ignored. The sort happens inside each product's array after a
    partial-aggregated collect, so no global sort is needed.
    """
    entries = F.struct(
        F.col("display_order").alias("o"), F.col("created_at").alias("t"), F.col("id").alias("i"),
        image_url("image_path", base_url).alias("u"),
    )
    return images.groupBy("product_id").agg(F.array_sort(F.collect_list(entries)).alias("_g")).select(
        "product_id", F.transform("_g", lambda e: e["u"]).alias("images"), F.size("_g").alias("image_count")
    )


def product_galleries(images: DataFrame, products: DataFrame, base_url: str = UPLOAD_BASE_URL) -> DataFrame:
    """Gallery URL list for every catalogue product with image rows; orphan rows are ignored."""
    known = images.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    return gallery_urls(known, base_url)


def attach_galleries(df: DataFrame, images: DataFrame, key: str = "id",
                     base_url: str = UPLOAD_BASE_URL) -> DataFrame:
    """Add an ``images`` URL array to each row of ``df`` ([] when the product has none).

    For jobs over the whole catalogue: every gallery is built once, and ``df`` is evaluated once."""
    galleries = gallery_urls(images, base_url).select(F.col("product_id").alias("_gid"), F.col("images"))
    return df.join(galleries, df[key] == galleries["_gid"], "left").select(
        *[df[c] for c in df.columns],
        F.coalesce(F.col("images"), F.array().cast("array<string>")).alias("images"),
    )


def search_products(tables: dict, criteria: SearchCriteria, admin: bool = False,
                    base_url: str = UPLOAD_BASE_URL) -> DataFrame:
    """One page of a catalogue search with the match total, taxonomy names and galleries.

    Matches are counted by a separate aggregate (a scalar subquery) rather than a window over all rows.
    Galleries are loaded for the page's products only (at most 60 ids) and the page is re-sorted by
    position at the end.
    """
    enriched = enrich_products(tables["products"], tables["categories"], tables["collections"])
    matches = matching_products(enriched, criteria, admin)
    total = matches.agg(F.count(F.lit(1))).scalar()
    page = paginate(matches, sort_keys(criteria.sort), criteria.page, criteria.page_size)
    page = page.withColumn("total", total).withColumn("discount", discount_percent())
    # The page (at most 60 rows) feeds both the result and the gallery lookup; materialise it once so the
    # catalogue is scanned for it only once.
    page = page.checkpoint()
    page_ids = page.select(F.col("id").alias("product_id"))
    # The page has at most 60 rows, so broadcasting its ids is bounded.
    wanted = tables["product_images"].join(F.broadcast(page_ids), "product_id", "left_semi")
    galleries = gallery_urls(wanted, base_url).select(F.col("product_id").alias("_gid"), "images")
    result = page.join(F.broadcast(galleries), page["id"] == galleries["_gid"], "left").withColumn(
        "images", F.coalesce(F.col("images"), F.array().cast("array<string>"))
    ).drop("_gid")
    if not admin:
        result = result.drop("cost_price")
    return result.orderBy("position")


def filter_results(products: DataFrame, categories: DataFrame, collections: DataFrame, requests: dict[str, SearchCriteria]) -> DataFrame:
    """``request, page, position, product_id, total``: every page of every named storefront search."""
    enriched = enrich_products(products, categories, collections)

    def matches(name: str, criteria: SearchCriteria) -> DataFrame:
        # One number that rises in the requested order, so that all requests are numbered in one pass.
        place = {
            "price-asc": F.col("price"), "price-desc": -F.col("price"), "rating": -F.col("rating"),
            "discount": -discount_percent(),
        }.get(criteria.sort, -F.unix_micros("created_at"))
        size = page_bounds(1, criteria.page_size)[1]
        return matching_products(enriched, criteria).select(
            F.lit(name).alias("request"), F.lit(size).alias("_size"), place.cast("decimal(22,2)").alias("_place"),
            F.col("id").alias("product_id"))

    found = reduce(DataFrame.unionByName, [matches(name, criteria) for name, criteria in requests.items()])
    numbered = ordered_positions(found, [F.col("_place").asc_nulls_last(), F.col("product_id").asc()], ["request"], "_n", "bigint")
    totals = numbered.groupBy("request").agg(F.max("_n").alias("total"))
    before = F.col("_n") - 1
    return numbered.join(totals, "request").select(
        "request", (F.floor(before / F.col("_size")) + 1).cast("int").alias("page"),
        (before % F.col("_size") + 1).cast("int").alias("position"), "product_id", "total")


# ------------------------------------------------------------------------------------------- facets


def catalog_facets(products: DataFrame, only_published: bool = True) -> DataFrame:
    """One row: price bounds (0 when nothing matches) and sorted distinct materials, stones, colors and
    occasions. Values compare exactly, so case and white space variants are separate entries."""
    df = filter_published(products, only_published)

    def distinct_sorted(c):
        return F.coalesce(F.array_sort(F.collect_set(c)), F.array().cast("array<string>"))

    return df.agg(
        F.coalesce(F.min("price"), F.lit(0).cast("decimal(10,2)")).alias("min_price"),
        F.coalesce(F.max("price"), F.lit(0).cast("decimal(10,2)")).alias("max_price"),
        distinct_sorted("material").alias("materials"),
        distinct_sorted("stone").alias("stones"),
        distinct_sorted("color").alias("colors"),
        distinct_sorted("occasion").alias("occasions"),
    )


# ----------------------------------------------------------------------------------------- documents


def product_documents(tables: dict, include_cost: bool = False, only_published: bool = False,
                      base_url: str = UPLOAD_BASE_URL) -> DataFrame:
    """Every product as its storefront document fields (snake_case): nested taxonomy, stock flags, discount,
    defaulted containers and gallery URLs. ``cost_price`` only when asked for."""
    enriched = enrich_products(tables["products"], tables["categories"], tables["collections"])
    enriched = filter_published(enriched, only_published)
    docs = enriched.select(
        "id", "slug", "name", "sku", "brand",
        taxonomy_struct("category").alias("category"),
        taxonomy_struct("collection").alias("collection"),
        "occasion", "price", "old_price", "cost_price", "stock_qty",
        (F.col("stock_qty") > 0).alias("in_stock"),
        ((F.col("stock_qty") >= 1) & (F.col("stock_qty") <= 5)).alias("low_stock"),
        discount_percent().alias("discount"),
        "material", "stone", "color", "rating", "review_count", "description", "short_description",
        "care_instructions",
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
        F.coalesce("specs", F.lit("{}")).alias("specs"),
        "delivery_days", "return_days", "cod_available",
        F.coalesce("variants", F.lit("[]")).alias("variants"),
        "ring_sizes", "is_best_seller", "is_new_arrival", "is_featured", "is_trending", "is_coming_soon",
        "is_published", "created_at", "updated_at",
    )
    docs = attach_galleries(docs, tables["product_images"], "id", base_url)
    return docs if include_cost else docs.drop("cost_price")


# ------------------------------------------------------------------------------------------- lookups


def resolve_products(keys: DataFrame, products: DataFrame, only_published: bool = True) -> DataFrame:
    """(key, product_id): each key read first as a slug, then as an id, among visible products.

    Two equi-joins and a coalesce, instead of one OR condition that would force a nested-loop join.
    Visibility applies before precedence, so an unpublished slug match falls through to the id.
    """
    visible = filter_published(products, only_published)
    by_slug = visible.select(F.col("slug").alias("key"), F.col("id").alias("_slug_hit"))
    by_id = visible.select(F.col("id").alias("key"), F.col("id").alias("_id_hit"))
    return (
        keys.select("key")
        .join(by_slug, "key", "left")
        .join(by_id, "key", "left")
        .select("key", F.coalesce("_slug_hit", "_id_hit").alias("product_id"))
    )


def products_by_ids(products: DataFrame, ids: DataFrame, only_published: bool = True) -> DataFrame:
    """Set lookup: products whose id is in ``ids`` (column ``id``); unknown ids drop, repeats collapse."""
    return filter_published(products, only_published).join(ids.select("id"), "id", "left_semi")


# ------------------------------------------------------------------------------------------ taxonomy


def list_taxonomy(df: DataFrame, include_hidden: bool = False, base_url: str = UPLOAD_BASE_URL) -> DataFrame:
    """Entries by display_order, then name (binary order), then id, with ``position`` and ``image_url``."""
    rows = df if include_hidden else df.filter(~F.col("hidden"))
    rows = rows.withColumn("image_url", taxonomy_image_url("image", base_url))
    return ordered_positions(rows, [F.col("display_order").asc(), F.col("name").asc(), F.col("id").asc()])


def _letter_groups(text: Column, size: Column) -> Column:
    """The distinct runs of ``size`` characters in ``text``; of size 0 there is one, the empty text."""
    starts = F.sequence(F.lit(1), F.length(text) - size + 1)
    return F.when(F.length(text) >= size, F.array_distinct(F.transform(starts, lambda at: F.substring(text, at, size))))


def search_text_matches(products: DataFrame, categories: DataFrame, terms: DataFrame,
                        only_published: bool = True) -> DataFrame:
    """(term, product_id) for every published product each search term matches, once each.

    A text that matches a term holds every letter group of the term's longest part without wildcards. Terms
    therefore meet only the texts that hold their rarest group, and ILIKE decides on those. Each distinct text
    is tested once, however many products have it. An empty term matches every product with a text; a null
    term matches none.
    """
    cats = categories.select(F.col("id").alias("category_ref_id"), F.col("name").alias("category_name"))
    visible = filter_published(products, only_published).join(
        cats, F.col("category_id") == F.col("category_ref_id"), "left")
    fields = visible.select("id", F.explode(F.array(*TEXT_SEARCH_COLUMNS)).alias("text")).where("text IS NOT NULL")
    sizes = [_letter_groups(F.lower("text"), F.lit(size)) for size in range(GROUP_LETTERS + 1)]
    groups = fields.select("text").distinct().select("text", F.explode(F.array(*sizes)).alias("_of_size")).select(
        "text", F.explode("_of_size").alias("_group"))

    # A backslash that escapes no wildcard has no meaning in a term.
    escaped = F.regexp_replace("term", r"(\\[%_\\])|\\", "$1")
    patterns = terms.where("term IS NOT NULL").select("term").distinct().select(
        "term", F.concat(F.lit("%"), escaped, F.lit("%")).alias("_pattern"))
    plain_parts = F.split(F.lower("_pattern"), r"\\.|[%_]")
    longest = F.aggregate(plain_parts, F.lit(""), lambda best, part: F.when(F.length(part) > F.length(best), part).otherwise(best))
    wanted = patterns.withColumn("_part", longest).select(
        "term", "_pattern", F.explode(_letter_groups(F.col("_part"), F.least(F.length("_part"), F.lit(GROUP_LETTERS)))).alias("_group"))
    sized = groups.groupBy("_group").agg(F.count(F.lit(1)).alias("_texts"))
    rarest = wanted.join(sized, "_group").groupBy("term", "_pattern").agg(F.min(F.struct("_texts", "_group")).alias("_rarest")).select(
        "term", "_pattern", F.col("_rarest._group").alias("_group"))
    matched = groups.join(rarest, "_group").where(F.ilike(F.col("text"), F.col("_pattern"))).select("term", "text")
    return matched.join(fields, "text").select("term", F.col("id").alias("product_id")).distinct()


# camelCase key and source column of every public product field, in document order.
PRODUCT_DOCUMENT_FIELDS = (
    ("id", "id"), ("slug", "slug"), ("name", "name"), ("sku", "sku"), ("brand", "brand"),
    ("category", "category"), ("collection", "collection"), ("occasion", "occasion"), ("price", "price"),
    ("oldPrice", "old_price"), ("stockQty", "stock_qty"), ("inStock", "in_stock"), ("lowStock", "low_stock"),
    ("discount", "discount"), ("material", "material"), ("stone", "stone"), ("color", "color"),
    ("rating", "rating"), ("reviewCount", "review_count"), ("description", "description"),
    ("shortDescription", "short_description"), ("careInstructions", "care_instructions"), ("tags", "tags"),
    ("specs", "specs"), ("deliveryDays", "delivery_days"), ("returnDays", "return_days"),
    ("codAvailable", "cod_available"), ("variants", "variants"), ("ringSizes", "ring_sizes"),
    ("isBestSeller", "is_best_seller"), ("isNewArrival", "is_new_arrival"), ("isFeatured", "is_featured"),
    ("isTrending", "is_trending"), ("isComingSoon", "is_coming_soon"), ("isPublished", "is_published"),
    ("images", "images"), ("createdAt", "created_at"), ("updatedAt", "updated_at"),
)
JSON_TEXT_FIELDS = ("specs", "variants", "ring_sizes")


def product_feed_documents(docs: DataFrame) -> DataFrame:
    """(id, document): each product document as camelCase JSON with explicit nulls. The JSON text columns
    nest as JSON values rather than quoted strings; cost price is never included."""
    fields = [
        (F.try_parse_json(c) if c in JSON_TEXT_FIELDS else F.col(c)).alias(key)
        for key, c in PRODUCT_DOCUMENT_FIELDS
    ]
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return docs.select("id", F.to_json(F.struct(*fields), options).alias("document"))
