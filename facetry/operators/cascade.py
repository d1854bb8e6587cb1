"""Deletes with the schema's cascades: a customer's addresses and orders go with it, an order's lines with
the order. Each step is a semi-join (what goes) and an anti-join (what stays)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cascade_delete(tables: dict, customer_ids: DataFrame, order_ids: DataFrame):
    """Delete customers (``id``) and orders (``id``) with their dependants.

    Returns (remaining shoppers, addresses, shop_orders and order_lines as a dict, removed rows
    (table_name, id)). Ids that match nothing remove nothing.
    """
    shoppers, addresses = tables["shoppers"], tables["addresses"]
    orders, lines = tables["shop_orders"], tables["order_lines"]
    gone_customers = shoppers.join(customer_ids.select("id"), "id", "left_semi").select("id")
    gone_addresses = addresses.join(gone_customers.select(F.col("id").alias("customer_id")), "customer_id",
                                    "left_semi").select("id")
    by_customer = orders.join(gone_customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    by_id = orders.join(order_ids.select("id"), "id", "left_semi")
    gone_orders = by_customer.select("id").unionByName(by_id.select("id")).distinct()
    gone_lines = lines.join(gone_orders.select(F.col("id").alias("order_id")), "order_id", "left_semi").select("id")
    removed = reduce(DataFrame.unionByName, [
        gone_customers.select(F.lit("shoppers").alias("table_name"), "id"),
        gone_addresses.select(F.lit("addresses").alias("table_name"), "id"),
        gone_orders.select(F.lit("shop_orders").alias("table_name"), "id"),
        gone_lines.select(F.lit("order_lines").alias("table_name"), "id"),
    ])
    remaining = {
        "shoppers": shoppers.join(gone_customers, "id", "left_anti"),
        "addresses": addresses.join(gone_addresses, "id", "left_anti"),
        "shop_orders": orders.join(gone_orders, "id", "left_anti"),
        "order_lines": lines.join(gone_lines, "id", "left_anti"),
    }
    return remaining, removed
