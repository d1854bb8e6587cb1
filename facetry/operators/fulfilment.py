"""Which open orders the stock can serve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.functions.running import sum_before

OPEN_STATUSES = ("Pending", "Confirmed", "Processing", "Ready")


def allocate_stock(orders: DataFrame, lines: DataFrame, products: DataFrame, open_statuses=OPEN_STATUSES) -> DataFrame:
    """Share out each product's stock among the lines of open orders, oldest order first.

    A line gets what earlier lines of its product left, so it may be filled in part; ``order_ready`` says that every line of
    the order is filled. Negative stock and unknown products count as no stock; a line that asks for nothing holds no order
    back. Only products with more demand than stock need their lines in order; a product that everyone orders is then split
    across tasks.
    """
    waiting = orders.where(F.col("status").isin(*open_statuses)).select(F.col("id").alias("order_id"), "created_at")
    wanted = F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).cast("bigint")
    demand = lines.select(F.col("id").alias("line_id"), "order_id", "product_id", "quantity", wanted.alias("wanted")).join(
        waiting, "order_id")
    stock = products.select(F.col("id").alias("product_id"), F.greatest("stock_qty", F.lit(0)).cast("bigint").alias("stock"))
    short = demand.groupBy("product_id").agg(F.sum("wanted").alias("total")).join(stock, "product_id", "left").select(
        "product_id", F.coalesce("stock", F.lit(0)).alias("stock"), "total").where("total > stock").select("product_id", "stock")
    contested = demand.join(short, "product_id").select(
        "line_id", "product_id", "wanted", "stock", F.struct("created_at", "order_id", "line_id").alias("turn"))
    left = F.greatest(F.col("stock") - F.col("before"), F.lit(0))
    served = sum_before(contested, ["product_id"], "turn", "wanted", "before").select(
        "line_id", F.least("wanted", left).alias("served"))
    filled = demand.join(served, "line_id", "left").withColumn("allocated", F.coalesce("served", "wanted"))
    ready = filled.groupBy("order_id").agg(F.every(F.col("allocated") == F.col("wanted")).alias("order_ready"))
    return filled.join(ready, "order_id").select("line_id", "order_id", "product_id", "quantity", "allocated", "order_ready")
