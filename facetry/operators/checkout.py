"""Checkout processing: validate whole checkouts, number the accepted ones, split them into orders and lines.

Each checkout is validated while its items are still an array, so an order is all-or-nothing without a
transaction. Numbers are dense in seq order and continue after the highest existing order number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.config import ORDER_PREFIX
from facetry.functions.expressions import is_blank
from facetry.functions.numbering import assign_ids
from facetry.functions.storage import materialise
from facetry.operators.customers import customer_gate
from facetry.sources.schemas import ORDER_LINES, SHOP_ORDERS

DELIVERY_FIELDS = ("recipient_name", "recipient_phone", "address", "city", "state", "pincode")
ITEM_FIELDS = ("product_id", "name", "quantity", "price", "line_total")
RESULT_COLUMNS = ("seq", "outcome", "order_number", "customer_id", "line_count", "grand_total")


def checkout_failure() -> Column:
    """First failing rule of a gated checkout row, NULL when it passes (customer gate first)."""
    missing = F.lit(False)
    for c in DELIVERY_FIELDS:
        missing = missing | is_blank(c)
    no_items = F.col("items").isNull() | (F.size("items") == 0)
    bad_item = F.exists("items", _item_incomplete)
    return (
        F.when(F.col("gate").isNotNull(), F.col("gate"))
        .when(missing, F.lit("missing_delivery_details"))
        .when(no_items, F.lit("no_items"))
        .when(bad_item, F.lit("bad_item"))
    )


def _item_incomplete(item: Column) -> Column:
    lacking = F.lit(False)
    for c in ITEM_FIELDS:
        lacking = lacking | item[c].isNull()
    return lacking


def order_number_high_water(orders: DataFrame, prefix: str = ORDER_PREFIX) -> Column:
    """Largest number after the prefix among existing order numbers (0 when none), as a scalar subquery."""
    number = F.regexp_extract("order_number", f"^{prefix}([0-9]+)$", 1)
    return orders.agg(F.coalesce(F.max(F.when(number != "", number.cast("bigint"))), F.lit(0))).scalar()


def format_order_number(n, prefix: str = ORDER_PREFIX) -> Column:
    """Prefix plus the number padded to at least four digits (never truncated)."""
    return F.format_string(f"{prefix}%04d", n)


def validate_checkouts(checkouts: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Distinct checkouts with ``outcome``: 'accepted' or the first failing rule."""
    rows = checkouts.dropDuplicates(["seq"])
    gated = customer_gate(rows, shoppers)
    return gated.withColumn("outcome", F.coalesce(checkout_failure(), F.lit("accepted"))).drop("gate")


def number_checkouts(accepted: DataFrame, number_start: Column, order_id_start: Column,
                     prefix: str = ORDER_PREFIX) -> DataFrame:
    """Give accepted checkouts consecutive numbers and order ids in seq order after the given marks."""
    numbered = assign_ids(accepted, [F.col("seq").asc()], number_start, "_number")
    return numbered.withColumn("order_id", (order_id_start + F.col("_number") - number_start).cast("bigint")) \
        .withColumn("order_number", format_order_number(F.col("_number"), prefix))


def split_orders(numbered: DataFrame, line_id_start: Column) -> tuple[DataFrame, DataFrame]:
    """Pending order headers and one line per item. Missing header amounts become 0; totals are as sent."""
    zero = F.lit(0).cast("decimal(10,2)")
    headers = numbered.select(
        F.col("order_id").alias("id"), "order_number", "customer_id", "recipient_name", "recipient_phone",
        F.col("address").alias("address_line"), "city", "state", "pincode", "landmark",
        *[F.coalesce(c, zero).alias(c) for c in ("subtotal", "discount", "shipping_fee", "grand_total")],
        "coupon", "notes", F.lit("Pending").alias("status"), F.col("event_ts").alias("created_at"),
        F.col("event_ts").alias("updated_at"),
    )
    items = numbered.select("seq", "order_id", F.posexplode("items").alias("_pos", "_item"))
    items = assign_ids(items, [F.col("seq").asc(), F.col("_pos").asc()], line_id_start)
    lines = items.select(
        "id", "order_id", F.col("_item.product_id").alias("product_id"), F.col("_item.name").alias("product_name"),
        F.col("_item.image").alias("product_image"), F.col("_item.variant_label").alias("variant_label"),
        F.col("_item.quantity").alias("quantity"), F.col("_item.price").alias("price"),
        F.col("_item.line_total").alias("line_total"),
    )
    return (headers.select(*[F.col(f.name).cast(f.dataType) for f in SHOP_ORDERS.fields]),
            lines.select(*[F.col(f.name).cast(f.dataType) for f in ORDER_LINES.fields]))


def checkout_results(validated: DataFrame, numbered: DataFrame) -> DataFrame:
    """(seq, outcome, order_number, customer_id, line_count, grand_total) per distinct seq."""
    done = numbered.select(F.col("seq").alias("_nseq"), "order_number")
    accepted = F.col("outcome") == "accepted"
    return validated.join(done, F.col("seq") == F.col("_nseq"), "left").select(
        "seq", "outcome", "order_number", "customer_id",
        F.when(accepted, F.size("items")).cast("int").alias("line_count"),
        F.when(accepted, F.coalesce("grand_total", F.lit(0).cast("decimal(10,2)"))).alias("grand_total"),
    )


def place_orders(tables: dict, checkouts: DataFrame, prefix: str = ORDER_PREFIX):
    """Turn checkouts into numbered Pending orders with lines.

    Returns (new shop_orders, new order_lines, results, rejects (seq, reason)). New order and line ids
    continue after the current largest ids, so no id is reused.
    """
    orders, lines = tables["shop_orders"], tables["order_lines"]
    validated = materialise(validate_checkouts(checkouts, tables["shoppers"]), "checkouts")
    accepted = validated.filter(F.col("outcome") == "accepted")
    start = order_number_high_water(orders, prefix)
    order_start = orders.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    line_start = lines.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = materialise(number_checkouts(accepted, start, order_start, prefix), "numbered-checkouts")
    headers, new_lines = split_orders(numbered, line_start)
    results = checkout_results(validated, numbered)
    rejects = validated.filter(F.col("outcome") != "accepted").select("seq", F.col("outcome").alias("reason"))
    return orders.unionByName(headers), lines.unionByName(new_lines), results, rejects


def validate_required(checkouts: DataFrame, account_events: DataFrame) -> DataFrame:
    """(source, seq, field): the first missing required field of every checkout and every address_add
    event. Text fails when NULL or ''; white space passes. A NULL address struct fails at recipient_name."""
    def first_missing(values: list[tuple[str, Column]]) -> Column:
        result = F.lit(None).cast("string")
        for name, failed in reversed(values):
            result = F.when(failed, F.lit(name)).otherwise(result)
        return result

    co = checkouts.dropDuplicates(["seq"])
    co_checks = [(c, is_blank(c)) for c in DELIVERY_FIELDS]
    co_checks.append(("items", F.col("items").isNull() | (F.size("items") == 0)))
    co_out = co.select(F.lit("checkouts").alias("source"), "seq", first_missing(co_checks).alias("field"))
    adds = account_events.filter(F.col("kind") == "address_add").dropDuplicates(["seq"])
    addr_fields = [("recipient_name", "recipient_name"), ("recipient_phone", "recipient_phone"),
                   ("address", "address_line"), ("city", "city"), ("state", "state"), ("pincode", "pincode")]
    add_checks = [(name, F.col("address").isNull() | is_blank(F.col("address")[c])) for name, c in addr_fields]
    add_out = adds.select(F.lit("account_events").alias("source"), "seq", first_missing(add_checks).alias("field"))
    return co_out.unionByName(add_out).filter(F.col("field").isNotNull())
