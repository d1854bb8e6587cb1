"""Order and customer reporting: nested order history, owned-order lookups, spend and order summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.functions.numbering import ordered_positions

LINE_FIELDS = ("id", "product_id", "product_name", "quantity", "price", "line_total")


def order_items(lines: DataFrame, fields=LINE_FIELDS) -> DataFrame:
    """(order_id, items, item_count): each order's lines as an array sorted by line id."""
    entry = F.struct(*[F.col(c) for c in fields])
    return lines.groupBy("order_id").agg(F.array_sort(F.collect_list(entry)).alias("items")).withColumn(
        "item_count", F.size("items")
    )


def order_history(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order with its customer position (newest first, ties by id) and nested lines ([] when none).

    Amounts are as stored. Lines are grouped per order before the join, and positions are computed by a
    range-partitioned numbering so one very active account does not land in a single task.
    """
    items = order_items(lines)
    empty = F.array().cast(items.schema["items"].dataType)
    keys = orders.select("id", "customer_id", "created_at")
    ranked = ordered_positions(keys, [F.col("created_at").desc(), F.col("id").asc()], ["customer_id"])
    joined = orders.join(ranked.select(F.col("id").alias("_rid"), "position"), orders["id"] == F.col("_rid"))
    joined = joined.join(items.withColumnRenamed("order_id", "_oid"), F.col("id") == F.col("_oid"), "left")
    ranked = joined.withColumn("items", F.coalesce("items", empty)).drop("_oid", "_rid", "item_count")
    return ranked.select(
        "customer_id", "position", F.col("id").alias("order_id"), "order_number", "status", "subtotal",
        "grand_total", "created_at", "items",
    )


def owned_orders(requests: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Answer (order_id, customer_id) requests: an order is returned only to its owner.

    A request for someone else's order and one for a missing order produce the same row.
    """
    counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    owners = orders.select(F.col("id").alias("_oid"), F.col("customer_id").alias("_cid"), "grand_total")
    hit = requests.join(
        owners, (requests["order_id"] == owners["_oid"]) & (requests["customer_id"] == owners["_cid"]), "left"
    ).join(counts.withColumnRenamed("order_id", "_coid"), F.col("_oid") == F.col("_coid"), "left")
    found = F.col("_oid").isNotNull()
    return hit.select(
        requests["order_id"], requests["customer_id"], found.alias("found"),
        F.when(found, F.coalesce("_lines", F.lit(0))).cast("bigint").alias("line_count"),
        F.when(found, F.col("grand_total")).alias("grand_total"),
    )


def spend_per_customer(orders: DataFrame) -> DataFrame:
    """(customer_id, order_count, total_spent) over orders of every status."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("grand_total").alias("total_spent")
    )


def customer_spend(shoppers: DataFrame, orders: DataFrame, term: str | None = None) -> DataFrame:
    """Admin customer list: profile, order count and lifetime spend, latest login first.

    Orders are aggregated per customer before the join (partial aggregation shrinks them map-side), so the
    join sees one row per customer. Customers without orders get 0 and 0.00.
    """
    from facetry.operators.customers import search_customers

    people = search_customers(shoppers, term) if term else shoppers
    spend = spend_per_customer(orders).withColumnRenamed("customer_id", "_cid")
    joined = people.join(spend, people["id"] == spend["_cid"], "left").select(
        *[people[c] for c in people.columns],
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("total_spent", F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("total_spent"),
    )
    ranked = ordered_positions(joined, [F.col("last_login").desc(), F.col("id").asc()])
    return ranked.withColumn("position", F.col("position").cast("bigint"))


def customer_search_lists(shoppers: DataFrame, orders: DataFrame, terms: list[str]) -> DataFrame:
    """``term, position, id, full_name, order_count, total_spent``: the customers that each search term finds, latest
    login first."""
    from facetry.operators.customers import search_customers

    found = reduce(DataFrame.unionByName, [
        search_customers(shoppers, term).select(F.lit(term).alias("term"), "id", "full_name", "last_login") for term in terms])
    ranked = ordered_positions(found, [F.col("last_login").desc(), F.col("id").asc()], ["term"], kind="bigint")
    spend = spend_per_customer(orders).withColumnRenamed("customer_id", "id")
    return ranked.join(spend, "id", "left").select(
        "term", "position", "id", "full_name", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("total_spent", F.lit(0)).cast("decimal(20,2)").alias("total_spent"))


def customer_details(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each customer's profile plus {id, order_number, status, grand_total, created_at} per order,
    newest first ([] when none)."""
    # Newest first with ties by id ascending: sort (created_at, -id) descending inside the array.
    entry = F.struct(
        F.col("created_at").alias("_t"), (-F.col("id")).alias("_k"), F.col("id").alias("id"),
        "order_number", "status", "grand_total", "created_at",
    )
    summary = orders.groupBy(F.col("customer_id").alias("_cid")).agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("_orders")
    )
    summary = summary.select(
        "_cid",
        F.transform("_orders", lambda e: F.struct(
            e["id"].alias("id"), e["order_number"].alias("order_number"), e["status"].alias("status"),
            e["grand_total"].alias("grand_total"), e["created_at"].alias("created_at"),
        )).alias("orders"),
    )
    empty = F.array().cast(summary.schema["orders"].dataType)
    return shoppers.join(summary, shoppers["id"] == summary["_cid"], "left").select(
        "id", "email", "full_name", "phone", "status", F.coalesce("orders", empty).alias("orders")
    )


ORDER_DOCUMENT_FIELDS = (
    ("id", "id"), ("orderNumber", "order_number"), ("status", "status"), ("recipientName", "recipient_name"),
    ("recipientPhone", "recipient_phone"), ("addressLine", "address_line"), ("city", "city"),
    ("state", "state"), ("pincode", "pincode"), ("landmark", "landmark"), ("subtotal", "subtotal"),
    ("discount", "discount"), ("shippingFee", "shipping_fee"), ("grandTotal", "grand_total"),
    ("coupon", "coupon"), ("notes", "notes"), ("createdAt", "created_at"), ("updatedAt", "updated_at"),
)
ITEM_DOCUMENT_FIELDS = (
    ("id", "id"), ("productId", "product_id"), ("productName", "product_name"),
    ("productImage", "product_image"), ("variantLabel", "variant_label"), ("quantity", "quantity"),
    ("price", "price"), ("lineTotal", "line_total"),
)


def order_documents(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(order_id, customer_id, item_count, document): each order as camelCase JSON with its lines in id
    order. NULLs are written as explicit nulls."""
    items = order_items(lines, fields=[c for _, c in ITEM_DOCUMENT_FIELDS])
    item_type = items.schema["items"].dataType
    joined = orders.join(items.withColumnRenamed("order_id", "_oid"), orders["id"] == F.col("_oid"), "left")
    lines_json = F.transform(
        F.coalesce("items", F.array().cast(item_type)),
        lambda e: F.struct(*[e[c].alias(k) for k, c in ITEM_DOCUMENT_FIELDS]),
    )
    doc = F.struct(*[F.col(c).alias(k) for k, c in ORDER_DOCUMENT_FIELDS], lines_json.alias("items"))
    return joined.select(
        F.col("id").alias("order_id"), "customer_id",
        F.coalesce("item_count", F.lit(0)).cast("int").alias("item_count"),
        F.to_json(doc, {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
        .alias("document"),
    )
